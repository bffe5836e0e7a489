"""Spans that represent detections in a text, with helpers to convert, mask and summarize them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, base: boolean>>"


class Span(NamedTuple):
    """A detected text range. ``base`` distinguishes base pattern matches, which reports count, from other detections."""

    kind: str
    start: int
    end: int
    base: bool


def spans_to_arrow(
    spans_by_text: Iterable[list[Span]], kinds: Sequence[str]
) -> pa.Array:
    """Build an Arrow array of ``SPANS_TYPE``, sorting each text's spans by start, then by position in ``kinds``."""
    fields = [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("base", pa.bool_()),
    ]
    sorted_spans = [
        sorted(spans, key=lambda span: (span.start, kinds.index(span.kind)))
        for spans in spans_by_text
    ]
    return pa.array(sorted_spans, pa.list_(pa.struct(fields)))


def mask_spans(text: str, spans: Iterable[Span], mask: str) -> str:
    """Replace each span in ``text`` with ``mask``, merging overlapping spans."""
    pieces, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            pieces += [text[cursor : span.start], mask]
        cursor = max(cursor, span.end)
    return "".join([*pieces, text[cursor:]])


def span_summary_columns(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Return report columns: base span counts per kind, a checksum of the base spans, and all spans as a string."""

    def serialize(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(spans, lambda span: span.base & (span.kind == kind)))
            .cast("long")
            .alias(f"n_{kind}")
        )

    checksum = F.sha2(serialize(F.filter(spans, lambda span: span.base)), 256)
    return [
        *map(count_base_spans, base_kinds),
        checksum.alias("base_sha256"),
        serialize(spans).alias("spans"),
    ]
