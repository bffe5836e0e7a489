import re

from gaugeline.llm import jobs
from gaugeline.llm.license_rules import RULES, LicenseRule
from gaugeline.llm.licenses import with_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    apply_to_texts,
    generate_random_texts,
    read_document_texts,
)
from tests.support import rows_of

LICENSE_PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}


def tokenize_license_text(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def base_facts(text):
    words = tokenize_license_text(text)
    matches = [
        (start, label)
        for label, phrase in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        sorted({m[1] for m in matches}),
    )


def detect_licenses_brute_force(text, rules):
    """Detect licenses without the keyword prefilter, resolving overlaps by pairwise comparison."""
    normalized = f" {' '.join(tokenize_license_text(text))} "
    detections = [
        (
            rule.label,
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule.priority,
        )
        for rule in rules
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]
    detections.sort(key=lambda span: (span[1], -span[2], -span[3]))
    outermost = [
        span
        for i, span in enumerate(detections)
        if not any(other[2] >= span[2] for other in detections[:i])
    ]
    return [
        a
        for a in outermost
        if not any(b[3] > a[3] and b[1] < a[2] and a[1] < b[2] for b in outermost)
    ]


def test_overlap_resolution_matches_brute_force(spark):
    signatures = [
        ("<a> b", 1),
        ("<b> c", 2),
        ("a <b> c d", 1),
        ("<c> d(?: e)*", 3),
        ("a <b>", 2),
        ("<e> a", 2),
    ]
    rules = [
        LicenseRule.of(f"rule{i}", *rule)
        for i, rule in enumerate([*signatures, signatures[1]])
    ]
    texts = generate_random_texts(
        ["a b ", "c d ", "A ", "b, ", "c-", "e\n", "ab "], 500, 14
    )
    reports = apply_to_texts(
        lambda df: with_licenses(df, rules), spark, texts, "licenses"
    )
    assert [list(map(tuple, report.detections)) for report in reports] == [
        detect_licenses_brute_force(text, rules) for text in texts
    ]


def test_keyword_prefilter_is_lossless_and_base_phrases_are_always_counted(spark):
    fragments = [
        "MIT ",
        "MİT ",
        "license ",
        "License, v2.0 ",
        "Apache_",
        "GNU Lesser ",
        "General Public ",
        "sub",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(
            [*fragments, "under CC BY-", "NC-", "SA ", "SPDX-License-Identifier: "],
            400,
            10,
        ),
    ]
    reports = apply_to_texts(with_licenses, spark, texts, "licenses")
    assert [report[:5] for report in reports] == list(map(base_facts, texts))
    assert [list(map(tuple, report.detections)) for report in reports] == [
        detect_licenses_brute_force(text, RULES) for text in texts
    ]


def test_detects_common_license_notices(spark):
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    cases = {
        "Released under the MIT License.": (["mit"], 0.5),
        "Licensed under the Apache License, Version 2.0.": (
            ["apache", "apache-2.0"],
            0.8,
        ),
        "See the GNU Lesser General Public License, version 2.1.": (
            ["gpl", "lgpl-2.1"],
            0.8,
        ),
        "Licensed under CC BY-NC 4.0.": (["cc-by-nc"], 0.8),
        "// SPDX-License-Identifier: BSD-3-Clause-Clear": (["bsd-3-clause-clear"], 1.0),
        bsd: (["bsd-2-clause"], 0.95),
        f"{bsd} no name may be used to endorse or promote products.": (
            ["bsd-3-clause"],
            0.95,
        ),
        "An Apache helicopter needs a licensed pilot.": ([], 0.0),
    }
    reports = apply_to_texts(with_licenses, spark, list(cases), "licenses")
    assert [(report.labels, report.score) for report in reports] == list(cases.values())


def test_every_rule_pattern_requires_its_keyword():
    assert len(RULES) > 300
    for rule in RULES:
        stripped_pattern = rule.pattern
        while "(" in stripped_pattern:
            stripped_pattern = re.sub(
                r"\([^()]*\)(\?|\{[\d,]+\}\??)?", " ", stripped_pattern
            )
        assert (
            rule.keyword in stripped_pattern.split() and "|" not in stripped_pattern
        ), rule


def test_handles_long_text_with_many_detections(spark):
    (report,) = apply_to_texts(
        with_licenses, spark, ["the MIT license " * 30_000], "licenses"
    )
    assert (report.n_base, report.last_word, len(report.detections)) == (
        30_000,
        89_998,
        30_000,
    )


def test_license_report_matches_reference_on_sample(spark, sample_dir):
    stats = {
        doc_id: base_facts(text)
        for doc_id, text in read_document_texts(sample_dir).items()
    }
    expected = [
        (doc_id, *counts, ",".join(labels))
        for doc_id, (*counts, labels) in sorted(stats.items())
    ]
    assert (
        sorted(row[:6] for row in rows_of(jobs.license_report(spark, sample_dir)))
        == expected
    )
