"""Range partitioning of a sort order into roughly equal-sized ranges.

Boundaries are sampled once and embedded as literals, so a row's range depends only on the row
itself. Assignment is deterministic across repeated scans and retries after executor loss. A poor
sample can skew the range sizes but never affects correctness.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

MAX_RANGES = 16_384
SAMPLES_PER_RANGE = 32
MIN_SAMPLES = 1_024
SAMPLE_SEED = 17
LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def compute_range_boundaries(
    df: DataFrame, order: Sequence[str], num_ranges: int, row_count: int
) -> list[str]:
    """Return ascending boundaries, as JSON objects, that split ``order`` into at most ``num_ranges`` ranges.

    ``num_ranges`` is capped at ``MAX_RANGES`` and alone determines the sample size. ``row_count`` may be an estimate.
    """
    num_ranges = min(num_ranges, MAX_RANGES)
    if num_ranges < 2 or row_count == 0:
        return []
    fraction = min(1.0, max(MIN_SAMPLES, num_ranges * SAMPLES_PER_RANGE) / row_count)
    sample_df = df.select(*order).sample(fraction, SAMPLE_SEED)
    sorted_keys_df = sample_df.agg(
        F.sort_array(F.collect_list(F.struct(*order))).alias("points")
    )
    boundaries = F.transform(
        F.sequence(F.lit(1), F.lit(num_ranges - 1)),
        lambda i: F.to_json(
            F.get("points", (i / num_ranges * F.size("points")).cast("int")),
            LOSSLESS_JSON_OPTIONS,
        ),
    )
    return sorted_keys_df.select(F.array_distinct(F.array_compact(boundaries))).first()[
        0
    ]


def with_range_index(
    df: DataFrame,
    output_col: str,
    order: Sequence[str],
    boundaries: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Add ``output_col``: the number of ``boundaries`` <= the row's sort key, or 0 where ``condition`` is not met.

    Runs a binary search with one projection per step so that it stays in generated code. Do not filter
    on this column: predicate pushdown would inline every branch of the search.
    """
    key_type = df.select(*order).schema.toNullable()
    sort_key = F.struct(*order).cast(key_type)
    df = df.withColumns(
        {
            "_point": sort_key if condition is None else F.when(condition, sort_key),
            output_col: F.lit(0),
        }
    )
    for bit in reversed(range(len(boundaries).bit_length())):
        candidates = ",".join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])
        boundary = F.get(
            F.from_json(
                F.lit(f"[{candidates}]"), ArrayType(key_type), LOSSLESS_JSON_OPTIONS
            ),
            output_col,
        )
        df = df.withColumn(
            output_col,
            F.col(output_col) * 2 + F.when(boundary <= F.col("_point"), 1).otherwise(0),
        )
    return df.drop("_point")


def with_row_numbers(df: DataFrame, output_col: str, order: Sequence[str]) -> DataFrame:
    """Add global 1-based row numbers without a single-partition sort. ``order`` must be a unique sort key.

    Rows are numbered within each range, then offset by the total row count of the preceding ranges.
    """
    row_count = df.count()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(8 * num_partitions, math.isqrt(row_count))
    indexed_df = with_range_index(
        df, "_range", order, compute_range_boundaries(df, order, num_ranges, row_count)
    )

    # At most MAX_RANGES rows, regardless of input size.
    counts_df = indexed_df.groupBy("_range").count()
    offsets_df = counts_df.select(
        "_range",
        (F.sum("count").over(Window.orderBy("_range")) - F.col("count")).alias(
            "_offset"
        ),
    )
    return (
        indexed_df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy("_range").orderBy(*order)),
        )
        .join(F.broadcast(offsets_df), "_range")
        .withColumn(output_col, F.col("_offset") + F.col(output_col))
        .drop("_range", "_offset")
    )
