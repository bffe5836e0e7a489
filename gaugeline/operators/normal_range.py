"""Estimate each sensor's baseline mean and standard deviation by sigma clipping.

Each iteration removes values more than ``SIGMA_THRESHOLD`` sample standard deviations from the mean of the
remaining values, until no outliers are left. The retained values always form a contiguous interval.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.operators.ranges import compute_range_boundaries, with_range_index
from gaugeline.operators.skew import find_hot_sensors, sensor_id_in, get_segment_rows
from gaugeline.schemas import column_names
from gaugeline.session import materialize

SIGMA_THRESHOLD = 3
MIN_RANGES = 64
MAX_BROADCAST_EDGES = 100_000
GROUP_KEYS = ["sensor_id", "unit"]
SUMMARY_SCHEMA = (
    "readings bigint, kept bigint, rounds int, mean_value double, deviation double"
)


def compute_normal_ranges(
    values: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Sigma-clip ``raw_value`` and return one ``SUMMARY_SCHEMA`` row per sensor and unit.

    A non-hot sensor's values fit in one task, which runs all iterations in memory. Hot sensors' values are
    pre-aggregated by range, and each iteration rescans only the ranges that contain outliers. If given,
    ``like`` is used instead of ``values`` to detect hot sensors.
    """
    values = values.select(*GROUP_KEYS, "raw_value")
    hot_sensors = find_hot_sensors(values if like is None else like)
    if not hot_sensors:
        return _sigma_clip_in_memory(values)
    sort_keys = [*GROUP_KEYS, "raw_value"]
    is_hot = sensor_id_in(hot_sensors)
    hot_row_count = sum(hot_sensors.values())
    values, num_ranges = materialize(values, "values"), max(
        MIN_RANGES, hot_row_count // get_segment_rows(values.sparkSession)
    )
    boundaries = compute_range_boundaries(
        values.where(is_hot), sort_keys, num_ranges, hot_row_count
    )
    indexed_values = with_range_index(
        values.where(is_hot), "range", sort_keys, boundaries
    )
    hot_values = materialize(indexed_values.sortWithinPartitions("range"), "hot-values")
    return _sigma_clip_in_memory(values.where(~is_hot)).unionByName(
        _sigma_clip_distributed(hot_values)
    )


def _sigma_clip_in_memory(values: DataFrame) -> DataFrame:
    summary = F.arrow_udf(_sigma_clip_groups, SUMMARY_SCHEMA)(
        F.sort_array(F.collect_list("raw_value"))
    )
    return (
        values.groupBy(*GROUP_KEYS)
        .agg(summary.alias("summary"))
        .select(*GROUP_KEYS, "summary.*")
    )


def _sigma_clip_groups(groups: pa.Array) -> pa.Array:
    summaries = [_sigma_clip(group.values.to_numpy()) for group in groups]
    fields = [
        ("readings", "int64"),
        ("kept", "int64"),
        ("rounds", "int32"),
        ("mean_value", "f8"),
        ("deviation", "f8"),
    ]
    return pa.array(summaries, pa.struct(fields))


def _sigma_clip(sorted_values: np.ndarray) -> tuple[int, int, int, float, float]:
    inliers, iterations = sorted_values, 0
    while inliers[0] != inliers[-1]:
        mean, stddev = inliers.mean(), inliers.std(ddof=1)
        is_outlier = np.abs(inliers - mean) > SIGMA_THRESHOLD * stddev
        if not is_outlier.any():
            return len(sorted_values), len(inliers), iterations, mean, stddev
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    return len(sorted_values), len(inliers), iterations, inliers[0], 0.0


def _sigma_clip_distributed(values: DataFrame) -> DataFrame:
    window = Window.partitionBy(*GROUP_KEYS)
    ranges = (
        values.groupBy(*GROUP_KEYS, "range")
        .agg(*_moment_aggregates())
        .withColumn("readings", F.sum("size").over(window))
    )
    has_outliers = _is_outlier("low") | _is_outlier("high")
    converged = []
    while True:
        range_stats = _with_group_statistics(ranges).withColumn(
            "goes_on", F.bool_or(has_outliers).over(window)
        )
        range_stats = materialize(range_stats, "clipping-round")
        converged.append(
            range_stats.where(~F.col("goes_on")).withColumn(
                "rounds", F.lit(len(converged))
            )
        )
        edge_ranges = range_stats.where(has_outliers)
        edge_count, edge_range_ids = edge_ranges.agg(
            F.count("*"), F.collect_set("range")
        ).first()
        if edge_count == 0:
            return (
                reduce(DataFrame.unionByName, converged)
                .select(*GROUP_KEYS, *column_names(SUMMARY_SCHEMA))
                .distinct()
            )
        clipped_ranges = (
            values.where(F.col("range").isin(edge_range_ids))
            .join(
                (
                    F.broadcast(edge_ranges)
                    if edge_count <= MAX_BROADCAST_EDGES
                    else edge_ranges
                ),
                [*GROUP_KEYS, "range"],
            )
            .where(
                F.col("raw_value").between(F.col("low"), F.col("high"))
                & ~_is_outlier("raw_value")
            )
            .groupBy(*GROUP_KEYS, "range", "readings")
            .agg(*_moment_aggregates())
        )
        ranges = (
            range_stats.where(F.col("goes_on") & ~has_outliers)
            .select(clipped_ranges.columns)
            .union(clipped_ranges)
        )


def _moment_aggregates() -> list[Column]:
    value = F.col("raw_value")
    moments = {
        "size": F.count,
        "total": F.sum,
        "variance": F.var_pop,
        "low": F.min,
        "high": F.max,
    }
    return [aggregate(value).alias(name) for name, aggregate in moments.items()]


def _with_group_statistics(ranges: DataFrame) -> DataFrame:
    """Add the group-level ``kept``, ``mean_value`` and ``deviation`` statistics to each range."""
    window = Window.partitionBy(*GROUP_KEYS)
    size = F.col("size")
    inlier_count = F.sum(size).over(window)
    all_equal = F.min("low").over(window) == F.max("high").over(window)
    mean = F.when(all_equal, F.col("low")).otherwise(
        F.sum("total").over(window) / inlier_count
    )
    sum_of_squares = F.sum(
        size * (F.col("variance") + (F.col("total") / size - F.col("mean_value")) ** 2)
    ).over(window)
    stddev = F.when(all_equal, 0.0).otherwise(
        F.sqrt(sum_of_squares / (inlier_count - 1))
    )
    return ranges.withColumns({"kept": inlier_count, "mean_value": mean}).withColumn(
        "deviation", stddev
    )


def _is_outlier(column_name: str) -> Column:
    return F.abs(F.col(column_name) - F.col("mean_value")) > SIGMA_THRESHOLD * F.col(
        "deviation"
    )
