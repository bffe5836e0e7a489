"""Train the conditional random field (CRF) and use it to tag PII in a corpus."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.batches import map_texts
from gaugeline.llm.pii.crf import ConditionalRandomField
from gaugeline.llm.pii.examples import generate_labelled_examples
from gaugeline.llm.pii.mentions import LABELS, Mentions, weight_bounds
from gaugeline.llm.pii.patterns import find_base_spans
from gaugeline.llm.spans import SPANS_TYPE, Span, spans_to_arrow


def with_personal_data(
    docs: DataFrame, model: ConditionalRandomField | None = None, text: str = "text"
) -> DataFrame:
    """Add a ``personal_data`` column of PII spans: regex matches, flagged ``base``, plus the model's predictions.

    Spans are sorted by start, then kind. Base spans of different kinds may overlap; predicted spans never overlap
    any span. Null or empty texts have no spans. Each text is tagged in full and independently, in linear time.
    """
    model = model or default_model()
    spans = map_texts(
        lambda texts: spans_to_arrow(find_spans(texts, model), LABELS), text, SPANS_TYPE
    )
    return docs.withColumn("personal_data", spans)


def fit_annotated(
    annotated_df: DataFrame, max_texts: int = 2_000
) -> ConditionalRandomField:
    """Train on the ``max_texts`` rows (``text, spans``) with the lowest text hashes. Null texts are skipped."""
    sample_df = (
        annotated_df.where(F.col("text").isNotNull())
        .orderBy(F.xxhash64("text"))
        .limit(max_texts)
    )
    rows = sample_df.select("text", "spans").collect()
    return fit(
        [
            (
                text,
                [Span(span.kind, span.start, span.end, False) for span in spans or ()],
            )
            for text, spans in rows
        ]
    )


@cache
def default_model() -> ConditionalRandomField:
    return fit(generate_labelled_examples(count=400, seed=1))


def fit(examples: Sequence[tuple[str, list[Span]]]) -> ConditionalRandomField:
    texts = pa.array([text for text, _ in examples], pa.string())
    mentions = Mentions.of(texts, _find_base_spans_batch(texts))
    return ConditionalRandomField.fit(
        mentions.graph,
        mentions.labels_of([spans for _, spans in examples]),
        *weight_bounds(),
    )


def find_spans(texts: pa.Array, model: ConditionalRandomField) -> list[list[Span]]:
    base_spans = _find_base_spans_batch(texts)
    mentions = Mentions.of(texts, base_spans)

    # Edges only penalize label disagreement, so texts with no positive entity score can skip decoding.
    has_evidence = np.zeros(len(texts), bool)
    has_evidence[mentions.rows[model.scores(mentions.graph).max(axis=0) > 0]] = True
    decode_mask = has_evidence[mentions.rows]
    labels = np.zeros(len(mentions.rows), np.int64)
    labels[decode_mask] = model.decode(mentions.graph.restricted_to(decode_mask))
    predicted_spans = mentions.spans_of(labels * (mentions.labels_of(base_spans) == 0))
    return [base + predicted for base, predicted in zip(base_spans, predicted_spans)]


def _find_base_spans_batch(texts: pa.Array) -> list[list[Span]]:
    may_match = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    return [
        find_base_spans(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, may_match)
    ]
