"""Detect and redact credentials, scanning for all rules in a single pass over the bytes."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.automaton import SEPARATOR, Automaton
from gaugeline.llm.batches import as_list, map_texts, lengths_to_offsets
from gaugeline.llm.spans import SPANS_TYPE, Span, mask_spans, spans_to_arrow


@dataclass(frozen=True)
class SecretRule:
    """A detection rule. The ``value`` group, or the whole match if absent, must be at least ``min_length`` bytes."""

    kind: str
    pattern: str
    min_length: int = 1
    base: bool = False


# Three generic secret patterns, followed by the published formats of common services.
RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        base=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20, base=True),
    SecretRule("hex", r"[0-9a-f]{24,}", base=True),
    SecretRule("session_key", r"\bASIA[A-Z0-9]{16}\b"),
    SecretRule("github", r"\b(?:gh[pousr]|github_pat)_[A-Za-z0-9_]+", min_length=40),
    SecretRule("gitlab", r"\bglpat-[A-Za-z0-9_-]+", min_length=26),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]+", min_length=24),
    SecretRule(
        "slack_hook", r"hooks\.slack\.com/services/[A-Za-z0-9/]+", min_length=60
    ),
    SecretRule("stripe", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]+", min_length=24),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]+", min_length=39),
    SecretRule("npm", r"\bnpm_[A-Za-z0-9]+", min_length=40),
    SecretRule("pypi", r"\bpypi-AgE[A-Za-z0-9_-]+", min_length=60),
    SecretRule(
        "jwt", r"\beyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", min_length=40
    ),
    SecretRule("bearer", r"\bBearer +(?P<value>[A-Za-z0-9+/_.=-]+)", min_length=24),
    SecretRule(
        "url_password",
        r"(?<=://)[A-Za-z0-9_.%-]+:(?P<value>[A-Za-z0-9_.%!$*+=-]+)@",
        min_length=4,
    ),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\r\n]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)
BASE_KINDS = tuple(rule.kind for rule in RULES if rule.base)


class SecretScanner:
    """Scans texts for secrets. Rules are compiled once on the driver, and tasks receive the transition arrays."""

    def __init__(self, rules: Sequence[SecretRule] = RULES) -> None:
        self.rules = tuple(rules)
        self.patterns = [re.compile(rule.pattern.encode()) for rule in rules]
        self.automaton = Automaton.compile(
            [pattern.pattern for pattern in self.patterns]
        )

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Find match starts with the automaton, then run the regex only at those offsets to get the end and value."""
        contents = as_list(texts.cast(pa.large_binary()))
        text_starts = lengths_to_offsets([len(content) + 1 for content in contents])
        starts, rule_ids = self.automaton.match_starts(
            bytes([SEPARATOR]).join(contents)
        )
        rows = np.searchsorted(text_starts, starts, side="right") - 1

        spans_by_text: list[list[Span]] = [[] for _ in contents]
        last_match_ends = [(0, 0)] * len(self.rules)
        for row, start, rule_id in zip(
            rows.tolist(), (starts - text_starts[rows]).tolist(), rule_ids.tolist()
        ):
            if (row, start) >= last_match_ends[rule_id] and (
                match := self.patterns[rule_id].match(contents[row], start)
            ):
                last_match_ends[rule_id], rule = (row, match.end()), self.rules[rule_id]
                if len(match.groupdict().get("value") or match[0]) >= rule.min_length:
                    spans_by_text[row].append(
                        Span(rule.kind, start, match.end(), rule.base)
                    )
        return [
            _to_code_point_offsets(spans, content)
            for spans, content in zip(spans_by_text, contents)
        ]


def with_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, text: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column of full-match spans, sorted by start, then by rule order.

    Matches of one rule are leftmost and non-overlapping; a match that is too short is dropped but still consumes
    its input. Matches of different rules may overlap. Null or empty texts have no spans. Runs in linear time.
    """
    scanner = SecretScanner(rules)
    kinds = [rule.kind for rule in rules]
    return docs.withColumn(
        "secrets",
        map_texts(
            lambda texts: spans_to_arrow(scanner.scan(texts), kinds), text, SPANS_TYPE
        ),
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    text: str = "text",
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace the spans that ``with_secrets`` detects with ``mask``. Nulls and texts without secrets are unchanged."""
    scanner = SecretScanner(rules)

    def redact_batch(texts: pa.Array) -> pa.Array:
        scanned = zip(texts, scanner.scan(texts))
        return pa.array(
            [
                mask_spans(value.as_py(), spans, mask) if spans else None
                for value, spans in scanned
            ],
            pa.string(),
        )

    return docs.withColumn(
        text, F.coalesce(map_texts(redact_batch, text, "string"), text)
    )


def _to_code_point_offsets(spans: list[Span], content: bytes) -> list[Span]:
    if not spans or content.isascii():
        return spans
    leading_bytes = np.flatnonzero(np.frombuffer(content, np.uint8) & 0xC0 != 0x80)
    bounds = np.searchsorted(
        leading_bytes, [(span.start, span.end) for span in spans]
    ).tolist()
    return [
        span._replace(start=start, end=end) for span, (start, end) in zip(spans, bounds)
    ]
