"""Tests for secret detection and redaction. All credentials are fake."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.llm import jobs
from gaugeline.llm.automaton import Automaton
from gaugeline.llm.secret_scan import RULES, redact_secrets, with_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_to_texts,
    generate_random_texts,
    prose,
    read_document_texts,
)
from tests.support import rows_of

PATTERNS = {
    "assign": (
        r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
REGEX_STRATEGY = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", "[^bc]", "(?i:C)", "[b-c]"]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("(?:{}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}c".format,
        inner,
        st.sampled_from(["?", "*", "+", "{2}", "{1,2}", "{2,}"]),
    ),
    max_leaves=4,
)


def by_plain_patterns(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None)
@given(st.lists(REGEX_STRATEGY, min_size=1, max_size=3))
def test_automaton_start_offsets_match_regex_reference(expressions):
    content = b"\xff".join(
        text.encode() for text in generate_random_texts("abcC", 120, 12)
    )
    patterns = [re.compile(expression.encode()) for expression in expressions]
    actual = Automaton.compile([pattern.pattern for pattern in patterns]).match_starts(
        content
    )
    ends = [(content + b"\xff").index(b"\xff", pos) for pos in range(len(content))]
    expected = [
        (pos, i)
        for pos, end in enumerate(ends)
        for i, pattern in enumerate(patterns)
        if pattern.match(content, pos, end)
    ]
    assert list(zip(*actual)) == expected


def test_equivalent_patterns_have_same_state_count():
    assert [
        len(Automaton.compile([pattern]).transitions)
        for pattern in (b"ab", b"(?:ab)|(?:ab+)|a[b]c?")
    ] == [3, 3]


@pytest.mark.parametrize("pattern", [b"a*", rb"(a)\1", b"[ab]{20}a"])
def test_automaton_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        Automaton.compile([pattern])


def test_base_spans_match_regex_reference(spark):
    fragments = ["token", "API_key", "Secret", "to\u212aen", "=", ":", " ", '"']
    fragments += ["AKIA", "ZZZZ0000", "0123abcdef", "é😀", "\n"]
    long_runs = [
        "token" + " " * 5_000 + "=" + "z" * 300_000,
        "0" * 100_000 + " é " + "f" * 24,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token: token: madeup",
        "a" * 12,
        "a" * 12,
        *long_runs,
        *generate_random_texts(fragments, 4_000, 25),
    ]
    spans_by_text = apply_to_texts(with_secrets, spark, texts, "secrets")
    assert [
        [span[:3] for span in spans if span.base] for spans in spans_by_text
    ] == list(map(by_plain_patterns, texts))
    assert {span.kind for spans in spans_by_text for span in spans} == set(PATTERNS)


def test_each_non_base_rule_detects_its_secret_format(spark):
    examples = {
        "session_key": "ASIA" + "X" * 16,
        "github": "ghp_" + "x" * 36,
        "gitlab": "glpat-" + "x" * 20,
        "slack": "xoxb-" + "x" * 30,
        "slack_hook": "hooks.slack.com/services/" + "X" * 44,
        "stripe": "sk_test_" + "x" * 24,
        "google": "AIza" + "x" * 35,
        "npm": "npm_" + "x" * 36,
        "pypi": "pypi-AgE" + "x" * 60,
        "jwt": ".".join(["eyJ" + "x" * 12] * 3),
        "bearer": "Bearer " + "x" * 24,
        "url_password": "ftp://nobody:madeup@example.org",
        "private_key": "\nxxxx\n".join(
            f"-----{marker} RSA PRIVATE KEY-----" for marker in ("BEGIN", "END")
        ),
    }
    assert list(examples) == [rule.kind for rule in RULES if not rule.base]
    spans_by_text = apply_to_texts(
        with_secrets,
        spark,
        [*examples.values(), "EUR" + examples["session_key"], "ghp_short"],
        "secrets",
    )
    assert [[span.kind for span in spans] for spans in spans_by_text] == [
        *([kind] for kind in examples),
        [],
        [],
    ]


def test_redaction_merges_overlapping_secrets_and_preserves_other_text(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1), f"é token={'0' * 30} und {'f' * 24}!"]
    redacted = apply_to_texts(
        lambda df: redact_secrets(df.withColumn("body", df.text), RULES, "body"),
        spark,
        texts,
        "body",
    )
    assert redacted == [*texts[:-1], "é [REDACTED] und [REDACTED]!"]


def test_secret_report_matches_reference_on_sample(spark, sample_dir):
    expected = []
    for doc_id, text in sorted(read_document_texts(sample_dir).items()):
        serialized = ",".join(
            ":".join(map(str, span)) for span in by_plain_patterns(text)
        )
        expected.append(
            (
                doc_id,
                *map(serialized.count, PATTERNS),
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert sorted(rows_of(jobs.secret_report(spark, sample_dir))) == expected
