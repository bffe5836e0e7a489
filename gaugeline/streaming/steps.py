"""Split a stateful job's backlog into steps.

Each step scans the state, and both the state and the backlog grow with the fleet. Fixed-size steps would
therefore make the cost quadratic in the input, so step size grows with the backlog unless explicitly configured.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.gate import EVENT_ORDER
from gaugeline.operators.ranges import compute_range_boundaries, with_range_index
from gaugeline.session import new_work_folder
from gaugeline.sources.sizes import estimate_input_bytes
from gaugeline.streaming import slices
from gaugeline.streaming.query import SHUFFLE_PARTITIONS_SETTING

GROWTH_PER_STEP = 4
# Up to this many steps, rescanning the backlog for each step is cheaper than staging it partitioned by step.
MAX_REREADS = 4
EVENTS_PER_PARTITION = 1_000_000


def compute_step_boundaries(rows: DataFrame, state_bytes: int = 0) -> list[str]:
    """Return step boundaries for the configured batch size or, if unset, one for each quadrupling of the backlog.

    Growth is measured relative to the default batch size or the state size, whichever is larger.
    """
    spark = rows.sparkSession
    if spark.conf.get(slices.BATCH_BYTES_SETTING, None) is not None:
        return slices.compute_slice_boundaries(rows, EVENT_ORDER)
    base_bytes = max(
        slices.BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism, state_bytes
    )
    if (input_bytes := estimate_input_bytes(rows)) < GROWTH_PER_STEP * base_bytes:
        return []
    row_count = rows.count()
    size_ratio = max(
        1, min(input_bytes, row_count * slices.LARGEST_USUAL_ROW_BYTES) / base_bytes
    )
    return compute_range_boundaries(
        rows, EVENT_ORDER, 1 + int(math.log(size_ratio, GROWTH_PER_STEP)), row_count
    )


def iter_steps_from(
    first: int, rows: DataFrame, boundaries: Sequence[str]
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the index and rows of each step, starting at index ``first``."""
    if first > len(boundaries):
        return
    if not boundaries:
        yield 0, rows
        return
    sliced_df = with_range_index(rows, "slice", EVENT_ORDER, boundaries)
    num_steps = len(boundaries) + 1
    if num_steps <= MAX_REREADS:
        for step_index in range(first, num_steps):
            yield step_index, sliced_df.where(F.col("slice") == step_index).drop(
                "slice"
            )
        return
    staging_folder = new_work_folder(rows.sparkSession, "steps")
    slices.write_slices(sliced_df, staging_folder, expected=num_steps)
    for step_index, folder in slices.list_slices(staging_folder).items():
        if step_index >= first:
            yield step_index, rows.sparkSession.read.schema(rows.schema).parquet(
                folder.path
            )


def choose_shuffle_partitions(rows: DataFrame, count: int) -> int:
    """Return the session's shuffle partition count, increased if needed to sort ``count`` events in memory."""
    return max(
        int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING)),
        math.ceil(count / EVENTS_PER_PARTITION),
    )
