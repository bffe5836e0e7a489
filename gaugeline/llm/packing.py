"""Length-bucketed batching that minimizes padding."""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.llm.scaling import stored

MAX_SLICES = 65_536
SLICES_PER_PARTITION = 16


def pack_sequences(
    docs: DataFrame,
    max_length: int = 4096,
    buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Assign every token of ``docs`` (``doc_id, n_tokens``) to a batch.

    Documents are split into sequences of at most ``max_length`` tokens. Each sequence is padded to its bucket's
    length, and bucket lengths are chosen to minimize total padding across the corpus. A batch holds as many padded
    sequences from one bucket as fit in ``token_budget``; only a bucket's last batch may be partial.

    Returns ``doc_id, token_start, n_tokens, bucket, padded_length, batch_id, slot`` for each sequence, with
    consecutive batch IDs starting at 0. Sequences within a bucket are ordered by a hash, which also breaks ties.
    Duplicate rows and null IDs are packed like any other row. A null or zero token count produces no sequences,
    and empty input produces no batches. Other columns are ignored.
    """
    if not 0 < max_length <= token_budget or buckets < 1:
        raise ValueError(
            "packing needs a bucket, and a budget that holds a sequence of max_length"
        )
    sequences = stored(_split_into_sequences(docs, max_length), "sequences")
    histogram = dict(
        sequences.groupBy("n_tokens").count().collect()
    )  # Collects at most max_length rows.
    lengths = optimal_bucket_lengths(histogram, buckets) or [max_length]
    sizes = [
        sum(n for length, n in histogram.items() if low < length <= high)
        for low, high in pairwise([0, *lengths])
    ]
    capacities = [token_budget // length for length in lengths]
    batch_offsets = np.cumsum(
        [0, *(-(-size // capacity) for size, capacity in zip(sizes, capacities))]
    ).tolist()

    bucket = sum(
        ((F.col("n_tokens") > length).cast("int") for length in lengths[:-1]), F.lit(0)
    )
    ranked_df = _with_rank_in_bucket(sequences.withColumn("bucket", bucket), sizes)
    capacity = _lookup_by_bucket(capacities)
    return ranked_df.select(
        "doc_id",
        "token_start",
        "n_tokens",
        "bucket",
        _lookup_by_bucket(lengths).alias("padded_length"),
        (
            _lookup_by_bucket(batch_offsets)
            + F.call_function("div", F.col("rank"), capacity)
        ).alias("batch_id"),
        (F.col("rank") % capacity).cast("int").alias("slot"),
    )


def optimal_bucket_lengths(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to ``buckets`` ascending lengths that minimize the cost of padding each sequence up to the nearest."""
    lengths = sorted(histogram)
    buckets = min(buckets, len(lengths))
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])

    # costs[k, end]: the minimum padded token count for the first ``end`` lengths using k buckets.
    costs = np.full((buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    costs[0, 0] = 0
    backpointers = np.zeros_like(costs)
    for end, length in enumerate(lengths, 1):
        candidate_costs = costs[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        backpointers[1:, end] = candidate_costs.argmin(axis=1)
        costs[1:, end] = candidate_costs.min(axis=1)

    bucket_lengths, end = [], len(lengths)
    for k in range(buckets, 0, -1):
        bucket_lengths.append(lengths[end - 1])
        end = backpointers[k, end]
    return bucket_lengths[::-1]


def _split_into_sequences(docs: DataFrame, max_length: int) -> DataFrame:
    n_tokens = F.col("n_tokens").cast("long")
    starts = F.explode(F.sequence(F.lit(0), n_tokens - 1, F.lit(max_length)))
    sequences = docs.where(n_tokens > 0).select(
        "doc_id", starts.alias("token_start"), "n_tokens"
    )
    return sequences.withColumn(
        "n_tokens", F.least(n_tokens - F.col("token_start"), F.lit(max_length))
    )


def _with_rank_in_bucket(sequences: DataFrame, bucket_sizes: list[int]) -> DataFrame:
    """Add a zero-based ``rank`` within each bucket.

    Each bucket is salted into slices in proportion to its size, to avoid sorting a whole bucket in one task.
    """
    num_partitions = int(
        sequences.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_slice = max(
        1, sum(bucket_sizes) / min(MAX_SLICES, SLICES_PER_PARTITION * num_partitions)
    )
    row_hash = F.xxhash64("doc_id", "token_start", "n_tokens")
    num_slices = _lookup_by_bucket(
        [max(1, math.ceil(size / rows_per_slice)) for size in bucket_sizes]
    )
    salted_df = sequences.withColumn("slice", F.pmod(row_hash, num_slices))

    # The offsets are small enough to broadcast: at most MAX_SLICES rows, plus one per bucket.
    offset = F.sum("count").over(Window.partitionBy("bucket").orderBy("slice")) - F.col(
        "count"
    )
    offsets_df = (
        salted_df.groupBy("bucket", "slice")
        .count()
        .select("bucket", "slice", offset.alias("earlier"))
    )
    slice_window = Window.partitionBy("bucket", "slice").orderBy(
        row_hash, "doc_id", "token_start", "n_tokens"
    )
    ranked_df = salted_df.withColumn("rank", F.row_number().over(slice_window) - 1)
    return ranked_df.join(F.broadcast(offsets_df), ["bucket", "slice"]).withColumn(
        "rank", F.col("rank") + F.col("earlier")
    )


def _lookup_by_bucket(values: list[int]):
    return F.lit(values).cast("array<bigint>")[F.col("bucket")]
