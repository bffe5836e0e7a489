"""Build, validate, repair, diff and merge savepoint entries.

``entries`` follow ``ENTRY_SCHEMA``. ``saved_entries`` also have a ``savepoint_id``, and a
``catalog`` lists savepoint ids with their ``taken_at`` timestamps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.validity import all_not_null, is_finite
from gaugeline.schemas import (
    AVERAGE,
    AVERAGER_CONFIG,
    ENTRY_COLUMNS,
    FILTER_CONFIG,
    SETTINGS_COLUMNS,
)

CONFIG_KINDS = (FILTER_CONFIG, AVERAGER_CONFIG)
CONTENT_COLUMNS = (*SETTINGS_COLUMNS, "average")


def make_entry(
    kind: str,
    sensor_name: Column | None = None,
    enabled: Column | None = None,
    unit: Column | None = None,
    average: Column | None = None,
) -> Column:
    """Build an entry struct with every field except ``sensor_id``."""
    return F.struct(
        F.lit(kind).alias("kind"),
        F.lit(sensor_name).cast("string").alias("sensor_name"),
        F.lit(enabled).cast("boolean").alias("enabled"),
        F.lit(unit).cast("string").alias("unit"),
        F.lit(average).cast("double").alias("average"),
    )


def pivot_by_sensor(entries: DataFrame, *extra_keys: str) -> DataFrame:
    """Pivot to one row per sensor, with its ``average`` and a nullable struct column for each config kind."""
    configs = [
        F.max(F.when(F.col("kind") == kind, F.struct(*SETTINGS_COLUMNS))).alias(kind)
        for kind in CONFIG_KINDS
    ]
    return entries.groupBy(*extra_keys, "sensor_id").agg(
        F.max("average").alias("average"), *configs
    )


def explode_entries(df: DataFrame, entries: Column) -> DataFrame:
    """Explode an array of ``make_entry`` structs into rows, skipping nulls."""
    return df.select("sensor_id", F.inline(F.array_compact(entries))).select(
        *ENTRY_COLUMNS
    )


def audit(entries: DataFrame, *extra_keys: str) -> DataFrame:
    """Return one row per sensor and problem that would affect a restore. ``extra_keys`` distinguish savepoints."""
    in_filter = F.col(FILTER_CONFIG).isNotNull()
    in_averager = F.col(AVERAGER_CONFIG).isNotNull()
    checks = {
        "average_not_finite": ~is_finite(F.col("average")),
        "average_without_config": ~in_filter & ~in_averager,
        "missing_in_averager": in_filter & ~in_averager,
        "missing_in_filter": in_averager & ~in_filter,
        "copies_differ": F.col(FILTER_CONFIG) != F.col(AVERAGER_CONFIG),
        "incomplete_config": _is_incomplete(F.col(FILTER_CONFIG))
        | _is_incomplete(F.col(AVERAGER_CONFIG)),
    }
    problems = F.array_compact(
        F.array(*(F.when(condition, problem) for problem, condition in checks.items()))
    )
    return pivot_by_sensor(entries, *extra_keys).select(
        *extra_keys, "sensor_id", F.explode(problems).alias("problem")
    )


def repair(entries: DataFrame) -> DataFrame:
    """Fix or drop entries that would cause problems on restore.

    A non-finite average would never recover, so it is dropped to reset the sensor's average. Both configs
    are reconciled to the job's effective settings: the filter's ``enabled`` flag and the averager's name and
    unit, each falling back to the other config if null. Configs that are still incomplete are dropped.
    """
    filter_config = F.col(FILTER_CONFIG)
    averager_config = F.col(AVERAGER_CONFIG)
    average = F.col("average")
    reconciled = {
        name: F.coalesce(averager_config[name], filter_config[name])
        for name in SETTINGS_COLUMNS
    }
    reconciled["enabled"] = F.coalesce(
        filter_config["enabled"], averager_config["enabled"]
    )
    configs = [
        F.when(
            all_not_null(*SETTINGS_COLUMNS),
            make_entry(kind, *map(F.col, SETTINGS_COLUMNS)),
        )
        for kind in CONFIG_KINDS
    ]
    valid_average = F.when(is_finite(average), make_entry(AVERAGE, average=average))
    return explode_entries(
        pivot_by_sensor(entries).withColumns(reconciled),
        F.array(valid_average, *configs),
    )


def diff_entries(
    before: DataFrame, after: DataFrame, key: Sequence[str] = ("kind", "sensor_id")
) -> DataFrame:
    """Return the ``key`` and ``difference`` (``added``, ``removed`` or ``changed``) of each entry that differs."""
    difference = (
        F.when(F.col("before").isNull(), "added")
        .when(F.col("after").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        after.select(*key, F.struct(*CONTENT_COLUMNS).alias("after"))
        .join(
            before.select(*key, F.struct(*CONTENT_COLUMNS).alias("before")),
            list(key),
            "full",
        )
        .where(~F.col("before").eqNullSafe(F.col("after")))
        .select(*key, difference.alias("difference"))
    )


def diff_savepoints(saved_entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the entries added, removed or changed in each savepoint relative to the previous one."""
    # An unpartitioned window is safe here: the catalog has one row per savepoint, regardless of fleet size.
    savepoint_pairs = (
        catalog.withColumn(
            "previous_id",
            F.lag("savepoint_id").over(Window.orderBy("taken_at", "savepoint_id")),
        )
        .select("savepoint_id", "previous_id")
        .dropna()
    )
    before = saved_entries.withColumnRenamed("savepoint_id", "previous_id").join(
        savepoint_pairs, "previous_id"
    )
    after = saved_entries.join(savepoint_pairs, "savepoint_id")
    return diff_entries(
        before, after, key=("savepoint_id", "kind", "sensor_id", "previous_id")
    )


def get_latest_entries(saved_entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each entry's full record from the latest savepoint that contains it (``from_savepoint``)."""
    return (
        saved_entries.join(catalog, "savepoint_id")
        .groupBy("kind", "sensor_id")
        .agg(
            F.max(F.struct("taken_at", "savepoint_id", *CONTENT_COLUMNS)).alias(
                "newest"
            )
        )
        .select("kind", "sensor_id", "newest.*")
        .select(*ENTRY_COLUMNS, F.col("savepoint_id").alias("from_savepoint"))
    )


def _is_incomplete(config: Column) -> Column:
    return config.isNotNull() & F.greatest(
        *(config[name].isNull() for name in SETTINGS_COLUMNS)
    )
