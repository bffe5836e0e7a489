"""Telling under which licenses a text says it stands, by ordered signature rules and built-in functions only."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.fence import pushdown_barrier
from gaugeline.llm.expressions import (
    ascii_lower,
    let,
    extract_matches,
    null_to_empty,
    running,
)
from gaugeline.llm.license_rules import RULES, LicenseRule

# A word is a run of anything but ASCII controls, blanks and punctuation.
WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"
RULES_TYPE = "array<struct<label: string, keyword: string, pattern: string, priority: int, base: boolean, place: int>>"


def with_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] = RULES, text: str = "text"
) -> DataFrame:
    """Add the struct ``licenses``.

    A rule runs only on texts that have its keyword. A detection that lies within another is suppressed, so the
    lesser GPL is not also the GPL; for equal intervals priority decides, and then the order of the rules. Of
    the rest, those go that partly overlap one of higher priority.

    * ``detections``: ``label, start, end, priority`` of those that remain, in words from 0.
    * ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe all matches of the base rules.
    * ``labels``: the sorted, distinct labels of both. ``score``: the highest priority, as a share of 100.
    * ``n_words``.

    A null or empty text has no words or labels, null positions and a score of 0. Texts are scanned whole.
    """
    table = json.dumps(
        [rule._asdict() | {"place": place} for place, rule in enumerate(rules)]
    )
    keywords = F.from_json(
        F.lit(json.dumps(sorted({rule.keyword for rule in rules}))), "array<string>"
    )

    def detect(present: Column) -> Column:
        gated = F.filter(
            F.from_json(F.lit(table), RULES_TYPE),
            lambda rule: F.array_contains(present, rule.keyword),
        )
        joined = F.concat(
            F.lit(" "),
            F.concat_ws(" ", extract_matches(ascii_lower(F.col(text)), WORD_PATTERN)),
            F.lit(" "),
        )
        found = let(
            joined,
            lambda words: F.flatten(
                F.transform(gated, lambda rule: _find_rule_matches(rule, words))
            ),
        )
        return F.when(F.size(present) > 0, found).otherwise(F.array())

    # Unicode lower case is much faster than that of A-Z alone. It gives as many words and hides no keyword.
    report = let(
        extract_matches(F.lower(null_to_empty(text)), WORD_PATTERN),
        lambda words: let(
            let(F.array_intersect(words, keywords), detect),
            lambda found: _build_report(words, found),
        ),
    )
    return docs.withColumn("licenses", pushdown_barrier(report))


def _find_rule_matches(rule: Column, words: Column) -> Column:
    """The rule's matches in ``words``, each of which has a space before it. They sort with containers first."""
    marked = F.regexp_replace(
        words, F.concat(F.lit(" (?:"), rule.pattern, F.lit(")(?= )")), F.lit("\n$0\n")
    )
    word_counts = F.transform(
        F.split(marked, "\n"),
        lambda piece: F.octet_length(piece)
        - F.octet_length(F.replace(piece, F.lit(" "))),
    )

    def between(bounds: Column) -> Column:
        return F.transform(
            F.filter(bounds, lambda _, at: at % 2 == 1),
            lambda end, number: F.struct(
                bounds[2 * number].alias("start"),
                F.array(-end, -rule.priority, rule.place).alias("precedence"),
                end.alias("end"),
                *(rule[field].alias(field) for field in ("label", "priority", "base")),
            ),
        )

    return let(
        let(
            word_counts,
            lambda counts: running(counts, lambda left, right: left + right),
        ),
        between,
    )


def _drop_nested_matches(ordered: Column) -> Column:
    """A detection lies within another if one that sorts before it reaches as far."""
    return let(
        running(ordered["end"], F.greatest),
        lambda reach: F.filter(
            ordered,
            lambda one, at: one.end > F.coalesce(F.get(reach, at - 1), F.lit(0)),
        ),
    )


def _resolve_overlaps(outermost: Column) -> Column:
    """Starts and ends both ascend here, so what overlaps a detection of n words is within n places of it."""

    def is_outranked(one: Column, at: Column) -> Column:
        length = one.end - one.start
        nearby = F.slice(
            outermost, F.greatest(at + 1 - length, F.lit(1)), 2 * length + 1
        )
        return F.exists(
            nearby,
            lambda other: (other.priority > one.priority)
            & (other.start < one.end)
            & (one.start < other.end),
        )

    return F.filter(outermost, lambda one, at: ~is_outranked(one, at))


def _build_report(words: Column, found: Column) -> Column:
    def summary(base: Column, kept: Column) -> Column:
        fields = ("label", "start", "end", "priority")
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.size(base).cast("long").alias("n_base"),
            F.array_min(base["start"]).cast("long").alias("first_word"),
            F.array_max(base["start"]).cast("long").alias("last_word"),
            F.sort_array(F.array_distinct(base["label"])).alias("base_labels"),
            F.sort_array(F.array_union(base["label"], kept["label"])).alias("labels"),
            (F.coalesce(F.array_max(kept["priority"]), F.lit(0)) / 100).alias("score"),
            F.transform(
                kept, lambda one: F.struct(*(one[name].alias(name) for name in fields))
            ).alias("detections"),
        )

    resolved = let(let(F.sort_array(found), _drop_nested_matches), _resolve_overlaps)
    return let(
        F.filter(found, lambda one: one.base),
        lambda base: let(resolved, lambda kept: summary(base, kept)),
    )
