"""Tests for PII detection. All names, addresses and numbers are synthetic."""

import hashlib
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from gaugeline.llm import jobs
from gaugeline.llm.pii.crf import ConditionalRandomField, Graph
from gaugeline.llm.pii.examples import generate_labelled_examples
from gaugeline.llm.pii.tagger import (
    default_model,
    find_spans,
    fit_annotated,
    with_personal_data,
)
from gaugeline.llm.spans import SPANS_TYPE
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_to_texts,
    generate_random_texts,
    read_document_texts,
    table,
)
from tests.support import rows_of

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind, match):
    digits = re.findall("[0-9]", match)
    if kind == "card":
        luhn_digits = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return (
        max(map(int, match.split("."))) <= 255
        if kind == "ip"
        else kind == "email" or 10 <= len(digits) <= 15
    )


def by_plain_patterns(text):
    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        (
            (kind, *match.span())
            for kind, match in matches
            if is_valid_match(kind, match[0])
        ),
        key=lambda span: span[1],
    )


def added(text, model=None):
    (spans,) = find_spans(pa.array([text]), model or default_model())
    return [(span.kind, text[span.start : span.end]) for span in spans if not span.base]


def test_base_spans_match_regex_reference(spark):
    fragments = [
        "a",
        "é",
        "😀",
        "@",
        "b.c",
        ".",
        "-",
        " ",
        "+",
        "1",
        "025",
        "256",
        "1.2.",
        "(555) 010",
        "4111111111111111",
    ]
    texts = [*EDGE_CASE_TEXTS, *generate_random_texts(fragments, 4_000, 25)]
    spans_by_text = apply_to_texts(with_personal_data, spark, texts, "personal_data")
    assert [
        [span[:3] for span in spans if span.base] for spans in spans_by_text
    ] == list(map(by_plain_patterns, texts))
    assert {span.kind for spans in spans_by_text for span in spans} >= set(PATTERNS)


def test_detects_pii_after_long_character_runs(spark):
    text = f"{'a' * 500_000} {'7' * 500_000}.1.1.1 {'Word ' * 50_000}x@example.org"
    (spans,) = apply_to_texts(with_personal_data, spark, [text], "personal_data")
    assert [text[span.start : span.end] for span in spans] == ["x@example.org"]


def test_skip_edges_propagate_labels_to_repeated_mentions():
    text = (
        "Okafor flew to Lisbon. 😀 "
        + "So it went on. " * 200
        + "We met Dr. Okafor. It was OKAFOR's day in Lisbon."
    )
    assert added(text) == [("name", "Okafor"), ("name", "Okafor"), ("name", "OKAFOR")]
    linear_chain_model = replace(
        default_model(),
        pairwise=default_model().pairwise * np.array([1, 0])[:, None, None],
    )
    assert added(text, linear_chain_model) == [("name", "Okafor")]


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "My name is Zoë Müller. Later Müller left.",
            [("name", "Zoë Müller"), ("name", "Müller")],
        ),
        ("Please call 020 7946 0123 tomorrow.", [("phone", "020 7946 0123")]),
        (
            "Paid with 4111111111111111 once. So 1111 expired in 2024.",
            [("card", "1111")],
        ),
        ("Dear Customer, Paris Central opened in 1999 with order 555-0199.", []),
        ("Word " * 300, []),
        ("It rang. +1 (555) 555-0100 Nobody came.", []),
    ],
)
def test_model_detects_pii_missed_by_base_patterns(text, expected):
    assert added(text) == expected


def test_context_does_not_leak_across_documents():
    first, second = find_spans(
        pa.array(["Dear Ms Okafor, ask Mr", "Okafor left."]), default_model()
    )
    assert len(first) == 1 and second == []


def test_model_fitted_on_annotations_generalizes_to_unseen_texts(spark):
    rows = [*generate_labelled_examples(300, seed=2), (None, None), ("", None)]
    annotated_df = table(spark, rows, f"text string, spans {SPANS_TYPE}")
    texts, expected_spans = zip(*generate_labelled_examples(200, seed=3))

    def get_covered_positions(spans_by_text):
        positions = (
            (row, pos)
            for row, spans in enumerate(spans_by_text)
            for span in spans
            for pos in range(*span[1:3])
        )
        return {(row, pos) for row, pos in positions if texts[row][pos].isalnum()}

    predicted = get_covered_positions(
        find_spans(pa.array(texts), fit_annotated(annotated_df))
    )
    expected = get_covered_positions(expected_spans)
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


@pytest.mark.parametrize(
    "skips, tolerance", [([[0], [3]], 1e-9), ([[0, 1], [3, 4]], 0.02)]
)
def test_belief_propagation_is_exact_on_tree_and_approximate_on_loopy_graph(
    skips, tolerance
):
    rng = np.random.default_rng(1)
    graph = Graph(
        np.arange(5)[None], (np.array([[0, 1, 3], [1, 2, 4]]), np.array(skips))
    )
    crf = ConditionalRandomField(rng.normal(size=(3, 5)), -rng.random((2, 3, 3)))
    labelings = np.array(list(product(range(3), repeat=5)))
    scores = crf.unary[labelings, np.arange(5)].sum(axis=1)
    for potentials, (sources, targets) in zip(crf.pairwise, graph.edges):
        scores += potentials[labelings[:, sources], labelings[:, targets]].sum(axis=1)
    exact_marginals = [
        np.exp(scores) @ (labelings == label) / np.exp(scores).sum()
        for label in range(3)
    ]
    assert np.allclose(crf.marginals(graph), exact_marginals, atol=tolerance)
    assert crf.decode(graph).tolist() == labelings[scores.argmax()].tolist()


def test_pii_report_has_only_base_spans_on_sample_without_context_cues(
    spark, sample_dir
):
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
    assert sorted(rows_of(jobs.pii_report(spark, sample_dir))) == expected
