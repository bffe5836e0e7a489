"""Per-sensor window functions that stay parallel when the data is heavily skewed towards one sensor.

A window partitioned by sensor processes all of a sensor's rows in one task. A ``Timeline`` first
samples its rows and splits each hot sensor into consecutive *segments*. Windows then run per segment.
The opening values a segment needs from other segments (current settings, a count, the running average)
are computed from one summary row per segment and broadcast. There are at most ``2 * MAX_RANGES`` such rows.

Without hot sensors the plan is an ordinary per-sensor window. Either way, consecutive steps share one
shuffle and one sort, and only the rows of hot sensors are scanned a second time for the summaries.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from gaugeline.functions.smoothing import (
    SUMMARY_SCHEMA,
    Smoother,
    opening_column,
    smooth_runs,
    summarize_runs,
)
from gaugeline.operators.ranges import compute_range_boundaries, with_range_index
from gaugeline.operators.skew import find_hot_sensors, sensor_id_in, get_segment_rows
from gaugeline.session import materialize

SEGMENT_COLUMN = "_segment"
MIN_SEGMENTS_PER_CORE = 3
SEGMENT_KEY = ["sensor_id", SEGMENT_COLUMN]
SEGMENT_SCHEMA = f"sensor_id string, {SEGMENT_COLUMN} int"


@dataclass(frozen=True)
class SegmentedWindowColumn:
    """A per-sensor window expression that can be evaluated segment by segment.

    ``within`` evaluates it inside a segment. ``summarize`` aggregates a segment's non-null values, given
    their sort keys. ``across`` derives each segment's opening value from those summaries,
    and ``combine`` merges that value with the result of ``within``.
    """

    value: Column
    within: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def latest(value: Column) -> SegmentedWindowColumn:
    """Return the last non-null ``value`` up to and including the current row (forward fill)."""
    return SegmentedWindowColumn(
        value,
        _over_cumulative_rows(_last_non_null),
        F.max_by,
        _over_preceding_rows(_last_non_null),
    )


def previous(value: Column) -> SegmentedWindowColumn:
    """Return the last non-null ``value`` before the current row."""
    return SegmentedWindowColumn(
        value,
        _over_preceding_rows(_last_non_null),
        F.max_by,
        _over_preceding_rows(_last_non_null),
    )


def following(value: Column) -> SegmentedWindowColumn:
    """Return the next row's ``value``, like ``lead``. ``value`` must never be null."""

    def next_segment_value(summary: Column, window: WindowSpec) -> Column:
        return _over_preceding_rows(_last_non_null)(
            summary, window.orderBy(F.desc(SEGMENT_COLUMN))
        )

    return SegmentedWindowColumn(
        value,
        lambda column, window: F.lead(column).over(window),
        F.min_by,
        next_segment_value,
    )


def preceding_max(value: Column) -> SegmentedWindowColumn:
    return SegmentedWindowColumn(
        value,
        _over_preceding_rows(F.max),
        lambda column, _: F.max(column),
        _over_preceding_rows(F.max),
        F.greatest,
    )


def overall_max(value: Column) -> SegmentedWindowColumn:
    """Return the maximum ``value`` over all of the sensor's rows, both preceding and following."""
    return SegmentedWindowColumn(
        value,
        _over_all_rows(F.max),
        lambda column, _: F.max(column),
        _over_all_rows(F.max),
        F.greatest,
    )


def overall_min(value: Column) -> SegmentedWindowColumn:
    return SegmentedWindowColumn(
        value,
        _over_all_rows(F.min),
        lambda column, _: F.min(column),
        _over_all_rows(F.min),
        F.least,
    )


def total(value: Column) -> SegmentedWindowColumn:
    """Return the running sum of ``value``, including the current row. ``value`` must never be null."""
    return SegmentedWindowColumn(
        value,
        _over_cumulative_rows(F.sum),
        lambda column, _: F.sum(column),
        _over_preceding_rows(F.sum),
        _add_preceding_total,
    )


def place() -> SegmentedWindowColumn:
    """Return the 1-based row number within the sensor."""
    return total(F.lit(1))


def row_count() -> SegmentedWindowColumn:
    """Return the sensor's total row count."""
    return SegmentedWindowColumn(
        F.lit(1), _over_all_rows(F.count), _count, _over_all_rows(F.sum), F.greatest
    )


@dataclass(frozen=True)
class Timeline:
    """``rows`` with a non-null ``sensor_id`` and a sort key, ``order``, that is unique within each sensor.

    Segments are numbered from 1 across all hot sensors, and ``owners`` holds each segment's sensor id. All
    other sensors use segment 0. ``is_sorted`` records that each sensor's rows are already co-located and sorted,
    which Spark no longer tracks after ``smoothed``.
    """

    rows: DataFrame
    order: Sequence[str]
    owners: Sequence[str] = ()
    is_sorted: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order: Sequence[str] = ("arrival", "seq"),
        like: DataFrame | None = None,
    ) -> Timeline:
        """Build a timeline from ``df``. If it is expensive to compute, ``like`` provides similar rows to sample instead."""
        like = df if like is None else like
        hot_sensors = find_hot_sensors(like.dropna(subset="sensor_id"))
        if not hot_sensors:
            return cls(df, order)

        is_hot = sensor_id_in(hot_sensors)
        hot_row_count = sum(hot_sensors.values())
        sort_cols = ["sensor_id", *order]
        spark = df.sparkSession
        num_segments = max(
            hot_row_count // get_segment_rows(spark),
            MIN_SEGMENTS_PER_CORE * spark.sparkContext.defaultParallelism,
        )
        inner_boundaries = compute_range_boundaries(
            like.where(is_hot), sort_cols, num_segments, hot_row_count
        )
        # Nulls sort first, so a boundary containing only the id sorts before all of that sensor's rows.
        boundaries = sorted(
            [
                *(json.dumps({"sensor_id": sensor_id}) for sensor_id in hot_sensors),
                *inner_boundaries,
            ],
            key=_boundary_sensor_id,
        )
        return cls(
            with_range_index(df, SEGMENT_COLUMN, sort_cols, boundaries, is_hot),
            order,
            [_boundary_sensor_id(boundary) for boundary in boundaries],
        )

    @property
    def key(self) -> list[str]:
        """The partition key columns. Grouping by a superset of them needs no additional shuffle."""
        return SEGMENT_KEY if self.owners else ["sensor_id"]

    def in_parts(
        self,
        transform: Callable[[Timeline], DataFrame],
        persist: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Apply ``transform`` to hot and non-hot sensors separately and union the results.

        Equivalent to ``transform(self)`` if the timeline is newly built and ``transform`` handles sensors independently.
        Non-hot sensors use the ordinary plan, avoiding the joins, materialization and recomputation that hot sensors
        need. ``persist`` can be used to store the hot sensors' rows.
        """
        if not self.owners:
            return transform(self)
        is_hot = sensor_id_in(self.owners)
        non_hot = Timeline(self.rows.where(~is_hot).drop(SEGMENT_COLUMN), self.order)
        return transform(non_hot).unionByName(
            transform(replace(self, rows=persist(self.rows.where(is_hot)))).drop(
                SEGMENT_COLUMN
            )
        )

    def where(self, condition: Column) -> Timeline:
        return replace(self, rows=self.rows.where(condition))

    def with_columns(self, **columns: Column) -> Timeline:
        return replace(self, rows=self.rows.withColumns(columns))

    def keep(self, *columns: str) -> Timeline:
        """Select ``columns`` plus the partition and sort keys. Spark can't prune columns through ``smoothed``."""
        return replace(
            self,
            rows=self.rows.select(*dict.fromkeys([*self.key, *self.order, *columns])),
        )

    def reordered(self, *order: str) -> Timeline:
        """Change the sort order. With hot sensors, the rows are materialized to avoid recomputation, then re-segmented."""
        if not self.owners:
            return replace(self, order=order, is_sorted=False)
        return Timeline.of(
            materialize(self.rows.drop(SEGMENT_COLUMN), "reordered"), order
        )

    def running(self, **columns: SegmentedWindowColumn) -> Timeline:
        """Add or replace per-sensor window columns."""
        window = Window.partitionBy(*self.key).orderBy(*self.order)
        df = self.rows.withColumns(
            {name: spec.within(spec.value, window) for name, spec in columns.items()}
        )
        if self.owners:
            combined = {
                name: spec.combine(F.col(name), F.col(opening_column(name)))
                for name, spec in columns.items()
            }
            df = _with_opening_values(df, self._running_openings(columns)).withColumns(
                combined
            )
        return replace(self, rows=df.drop(*map(opening_column, columns)))

    def smoothed(self, **smoothers: Smoother) -> Timeline:
        """Add one column of exponentially smoothed levels per smoother."""
        df = self.rows
        if self.owners:
            df = _with_opening_values(df, self._opening_levels(smoothers))
        schema = StructType(
            [*df.schema, *(StructField(name, DoubleType()) for name in smoothers)]
        )
        df = self._in_order(df).mapInArrow(
            partial(smooth_runs, run_key=self.key, smoothers=smoothers), schema
        )
        return replace(
            self,
            rows=df.drop(*map(opening_column, smoothers)),
            is_sorted=not self.owners,
        )

    def _in_order(self, df: DataFrame) -> DataFrame:
        if self.is_sorted:
            return df
        return df.repartition(*self.key).sortWithinPartitions(*self.key, *self.order)

    def _running_openings(self, columns: dict[str, SegmentedWindowColumn]) -> DataFrame:
        has_value = reduce(or_, (spec.value.isNotNull() for spec in columns.values()))
        summary_exprs = [
            spec.summarize(
                spec.value, F.when(spec.value.isNotNull(), F.struct(*self.order))
            ).alias(name)
            for name, spec in columns.items()
        ]
        summaries_df = (
            self.rows.where(sensor_id_in(self.owners) & has_value)
            .groupBy(*SEGMENT_KEY)
            .agg(*summary_exprs)
        )
        segment_table = pa.table(
            {"sensor_id": self.owners, SEGMENT_COLUMN: range(1, len(self.owners) + 1)}
        )
        segments_df = self.rows.sparkSession.createDataFrame(
            segment_table, SEGMENT_SCHEMA
        )
        window = Window.partitionBy("sensor_id").orderBy(SEGMENT_COLUMN)
        opening_exprs = [
            spec.across(F.col(name), window).alias(opening_column(name))
            for name, spec in columns.items()
        ]
        return segments_df.join(summaries_df, SEGMENT_KEY, "left").select(
            SEGMENT_COLUMN, *opening_exprs
        )

    def _opening_levels(self, smoothers: dict[str, Smoother]) -> DataFrame:
        input_cols = dict.fromkeys(
            name
            for smoother in smoothers.values()
            for name in (smoother.column, smoother.restarts)
            if name
        )
        hot_df = self._in_order(self.rows.where(sensor_id_in(self.owners))).select(
            *SEGMENT_KEY, *input_cols
        )
        summary_fields = [f"{name} {SUMMARY_SCHEMA}" for name in smoothers]
        level_fields = [f"{opening_column(name)} double" for name in smoothers]
        return (
            hot_df.mapInArrow(
                partial(summarize_runs, run_key=SEGMENT_KEY, smoothers=smoothers),
                ", ".join([SEGMENT_SCHEMA, *summary_fields]),
            )
            .groupBy("sensor_id")
            .applyInArrow(
                lambda summaries: _compute_opening_values(summaries, smoothers),
                ", ".join([SEGMENT_SCHEMA, *level_fields]),
            )
            .drop("sensor_id")
        )


def _boundary_sensor_id(cut: str) -> str:
    return json.loads(cut)["sensor_id"]


def _compute_opening_values(
    summaries: pa.Table, smoothers: dict[str, Smoother]
) -> pa.Table:
    summaries = summaries.sort_by(SEGMENT_COLUMN)
    opening_values = summaries.select(SEGMENT_KEY)
    for name, smoother in smoothers.items():
        levels = [None]
        for summary in summaries[name].to_pylist():
            levels.append(smoother.skip_ahead(levels[-1], **summary))
        opening_values = opening_values.append_column(
            opening_column(name), pa.array(levels[:-1], pa.float64())
        )
    return opening_values


def _with_opening_values(df: DataFrame, opening_values: DataFrame) -> DataFrame:
    return df.join(
        F.broadcast(materialize(opening_values, "segment-openings")),
        SEGMENT_COLUMN,
        "left",
    )


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _add_preceding_total(own: Column, earlier: Column) -> Column:
    return own + F.zeroifnull(earlier)


def _count(value: Column, _: Column) -> Column:
    return F.count(value)


def _over_cumulative_rows(
    aggregate: Callable[[Column], Column],
) -> Callable[[Column, WindowSpec], Column]:
    return lambda value, window: aggregate(value).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def _over_preceding_rows(
    aggregate: Callable[[Column], Column],
) -> Callable[[Column, WindowSpec], Column]:
    return lambda value, window: aggregate(value).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _over_all_rows(
    aggregate: Callable[[Column], Column],
) -> Callable[[Column, WindowSpec], Column]:
    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    return lambda value, window: aggregate(value).over(
        window.rowsBetween(*unbounded_frame)
    )
