"""Exponential smoothing, the only step in the batch jobs with no built-in Spark function.

The level (the smoothed value) is initialized to the first value and moves toward each subsequent value.
Spark partitions and sorts the rows; these helpers only iterate over them, one Arrow batch at a time.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from gaugeline.functions.runs import find_run_starts

# After this many halvings, the initial level no longer affects whether a sum overflows.
HEAD_VALUES = 64
# Sums of differences cannot overflow for values below this magnitude.
SAFE_MAGNITUDE = 1e300
SUMMARY = pa.struct(
    {
        "count": pa.int64(),
        "head": pa.list_(pa.float64()),
        "from_zero": pa.float64(),
        "restarted": pa.bool_(),
    }
)
SUMMARY_SCHEMA = (
    "struct<count: bigint, head: array<double>, from_zero: double, restarted: boolean>"
)


@dataclass(frozen=True)
class Smoother:
    """Exponential smoother for ``column``. Null values leave the level unchanged.

    ``weight`` is the smoothing factor applied to each new value. Without a weight, the level is the running average
    ``(value + level) / 2``, not the arithmetic mean: 10, 20, 40 give 10, 15, 27.5. A ``lagged`` smoother emits the
    level before each row instead of after it. The level is reset before any row whose ``restarts`` column is true.
    """

    column: str
    lagged: bool = False
    weight: float | None = None
    restarts: str | None = None

    @classmethod
    def weighted(cls, column: str, weight: float, lagged: bool = False) -> Smoother:
        return cls(column, lagged, weight)

    def levels(
        self, level: float | None, values: Iterable[float | None]
    ) -> list[float | None]:
        """Return the initial ``level`` followed by the level after each value."""
        weight, levels = self.weight, [level]
        for value in values:
            if level is None:
                level = value
            elif value is not None:
                level = (
                    (value + level) / 2
                    if weight is None
                    else level + weight * (value - level)
                )
            levels.append(level)
        return levels

    def levels_of_runs(
        self, values: pa.Array, starts: list[int], initial_levels: list[float | None]
    ) -> pa.Array:
        """Return the level after each value, given each run's start index and initial level.

        Weighted smoothing is vectorized across all runs. The running average must be bit-exact, so it is
        computed sequentially, as are batches that contain nulls or could overflow.
        """
        if self.weight is not None:
            np_values = values.to_numpy(zero_copy_only=False)
            seed_levels = [
                np_values[start] if initial is None else initial
                for start, initial in zip(starts, initial_levels)
            ]
            if np.abs(np.append(np_values, seed_levels)).max() < SAFE_MAGNITUDE:
                return pa.array(
                    _compute_ewma_levels(np_values, starts, seed_levels, self.weight)
                )
        value_list, levels = _as_list(values), []
        for initial, (start, end) in zip(
            initial_levels, pairwise([*starts, len(value_list)])
        ):
            levels += self.levels(initial, value_list[start:end])[1:]
        return pa.array(levels, pa.float64())

    def restart_places(self, batch: pa.RecordBatch) -> list[int]:
        return (
            np.flatnonzero(batch[self.restarts].to_numpy(zero_copy_only=False)).tolist()
            if self.restarts
            else []
        )

    def skip_ahead(
        self,
        level: float | None,
        count: int,
        head: list[float],
        from_zero: float,
        restarted: bool = False,
    ) -> float | None:
        """Return the level after a run of ``count`` values, using only the run's summary.

        ``head`` holds the run's first values, and ``from_zero`` is its final level when initialized to zero.
        Smoothing is linear, so any difference remaining after the head decays with each subsequent value.
        """
        level = self.levels(None if restarted else level, head)[-1]
        if count == len(head) or not math.isfinite(level):
            return level
        return from_zero + (level - self.levels(0.0, head)[-1]) * (
            1 - (self.weight or 0.5)
        ) ** (count - len(head))


def opening_column(name: str) -> str:
    """Return the name of the optional column holding each run's initial level for smoother ``name``."""
    return f"_opening_{name}"


def smooth_runs(
    batches: Iterable[pa.RecordBatch],
    run_key: Sequence[str],
    smoothers: Mapping[str, Smoother],
) -> Iterator[pa.RecordBatch]:
    """Append one column per smoother to sorted batches, reinitializing the level whenever ``run_key`` changes."""
    last_key, last_levels = None, {}
    for batch in filter(len, batches):
        keys = batch.select(run_key)
        starts = find_run_starts(keys)
        continues_run = keys.slice(0, 1).to_pylist() == last_key
        for name, smoother in smoothers.items():
            initial_levels = [None] * len(starts)
            if opening_column(name) in batch.column_names:
                initial_levels = batch[opening_column(name)].take(starts).to_pylist()
            if continues_run:
                initial_levels[0] = last_levels[name]
            level_by_start = dict(zip(starts, initial_levels)) | dict.fromkeys(
                smoother.restart_places(batch)
            )
            segment_starts = sorted(level_by_start)
            initial_levels = [level_by_start[start] for start in segment_starts]
            levels = smoother.levels_of_runs(
                batch[smoother.column], segment_starts, initial_levels
            )
            last_levels[name] = levels[-1].as_py()
            batch = batch.append_column(
                name,
                (
                    _lag_levels(levels, segment_starts, initial_levels)
                    if smoother.lagged
                    else levels
                ),
            )
        last_key = keys.slice(len(keys) - 1).to_pylist()
        yield batch


def summarize_runs(
    batches: Iterable[pa.RecordBatch],
    run_key: Sequence[str],
    smoothers: Mapping[str, Smoother],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per run in the sorted batches, with its key and each smoother's summary for ``skip_ahead``."""
    chunks = (
        batch[start:end]
        for batch in filter(len, batches)
        for start, end in pairwise(
            [*find_run_starts(batch.select(run_key)), len(batch)]
        )
    )
    for key, run in groupby(chunks, lambda chunk: chunk.select(run_key)[:1]):
        summaries = {name: _empty_summary(restarted=False) for name in smoothers}
        for chunk in run:
            for name, smoother in smoothers.items():
                values = chunk[smoother.column]
                if restart_indices := smoother.restart_places(chunk):
                    summaries[name], values = (
                        _empty_summary(restarted=True),
                        values[restart_indices[-1] :],
                    )
                summary, values = summaries[name], values.drop_null()
                if len(values):
                    summary["count"] += len(values)
                    summary["head"] += _as_list(
                        values[: HEAD_VALUES - len(summary["head"])]
                    )
                    summary["from_zero"] = smoother.levels_of_runs(
                        values, [0], [summary["from_zero"]]
                    )[-1].as_py()
        columns = [pa.array([summary], SUMMARY) for summary in summaries.values()]
        yield pa.record_batch([*key.columns, *columns], names=[*run_key, *smoothers])


def _compute_ewma_levels(
    values: np.ndarray, starts: list[int], initial_levels: list[float], weight: float
) -> np.ndarray:
    """Compute the EWMA of each run using a segmented prefix scan with doubling strides.

    Each level equals its value minus the exponentially decayed sum of the run's deltas up to that row.
    Summing deltas rather than values keeps the level of a constant run exact.
    """
    prev_values = np.roll(values, 1)
    prev_values[starts] = initial_levels
    run_offsets = np.arange(len(values)) - np.repeat(
        starts, np.diff(starts, append=len(values))
    )
    stride = 1
    decay = 1 - weight
    max_offset = run_offsets.max()
    residuals = decay * (values - prev_values)
    while stride <= max_offset and decay**stride >= sys.float_info.min:
        residuals[stride:] += np.where(
            run_offsets[stride:] >= stride, decay**stride * residuals[:-stride], 0.0
        )
        stride *= 2
    return values - residuals


def _lag_levels(
    levels: pa.Array, starts: list[int], initial_levels: list[float | None]
) -> pa.Array:
    source_indices = np.arange(len(levels)) - 1
    source_indices[starts] = len(levels) + np.arange(len(starts))
    return pa.concat_arrays([levels, pa.array(initial_levels, pa.float64())]).take(
        source_indices
    )


def _empty_summary(restarted: bool) -> dict:
    return {"count": 0, "head": [], "from_zero": 0.0, "restarted": restarted}


def _as_list(column: pa.Array) -> list[float | None]:
    """Convert an Arrow array to a list. Equivalent to ``to_pylist``, but much faster."""
    values = column.to_numpy(zero_copy_only=False)
    if column.null_count:
        values = np.where(
            column.is_valid().to_numpy(zero_copy_only=False), values, None
        )
    return values.tolist()
