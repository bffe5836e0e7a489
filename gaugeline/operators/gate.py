"""As-of join of readings to the sensor settings in effect at arrival time.

Events are ordered by arrival, then updates before readings, then by ``seq``. Device timestamps are
never used for ordering. The join unions both logs and forward-fills each update to subsequent
readings, so each reading matches at most one update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.validity import is_valid_reading
from gaugeline.operators.timeline import Timeline, latest, overall_max
from gaugeline.schemas import READING, READING_COLUMNS, SETTINGS_COLUMNS, UPDATE

EVENT_ORDER = ("arrival", "kind", "seq")


def events(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Union readings and updates, tagged by ``kind``. Columns missing from either side are filled with nulls."""
    return readings.withColumn("kind", F.lit(READING)).unionByName(
        updates.withColumn("kind", F.lit(UPDATE)), allowMissingColumns=True
    )


def is_reading() -> Column:
    return F.col("kind") == READING


def events_with_settings(
    readings: DataFrame, updates: DataFrame, like: DataFrame | None = None
) -> Timeline:
    """Union readings and updates, forward-filling the settings and ``update_seq`` of each sensor's latest update.

    These columns are null for readings whose sensor has not been announced yet. If given, ``like`` is
    used instead of ``readings`` to detect hot sensors.
    """
    all_events = events(readings, updates.withColumn("update_seq", F.col("seq")))
    timeline = Timeline.of(
        all_events, EVENT_ORDER, like=None if like is None else events(like, updates)
    )
    return timeline.running(
        **{name: latest(F.col(name)) for name in ("update_seq", *SETTINGS_COLUMNS)}
    )


def accepted(
    readings: DataFrame, updates: DataFrame, like: DataFrame | None = None
) -> Timeline:
    """Return the readings whose sensor is known and enabled at arrival time, with its settings."""
    return events_with_settings(readings, updates, like).where(
        is_reading() & F.col("enabled")
    )


def filter_accepted_readings(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the accepted readings without adding settings columns."""
    return accepted(readings, updates).rows.select(*READING_COLUMNS)


def enrich_readings(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the readings of known sensors, enabled or not, with the settings in effect at arrival time."""
    matched = events_with_settings(readings, updates).where(
        is_reading() & F.col("update_seq").isNotNull()
    )
    return matched.rows.select(
        "seq", "sensor_id", "timestamp_ms", "raw_value", "update_seq", *SETTINGS_COLUMNS
    )


def get_dropped_readings(reading_log: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the raw ``reading_log`` rows dropped by validation or ``filter_accepted_readings``, with the reason."""
    reason = (
        F.when(F.col("update_seq").isNotNull(), "disabled")
        .when(F.col("ever_announced"), "not_yet_announced")
        .otherwise("never_announced")
    )
    rejected = (
        events_with_settings(reading_log.where(is_valid_reading()), updates)
        .running(ever_announced=overall_max(F.when(~is_reading(), True)))
        .where(is_reading() & ~F.col("enabled").eqNullSafe(True))
        .rows.select(
            "seq", "arrival", "sensor_id", reason.alias("reason"), "update_seq"
        )
    )
    invalid = reading_log.where(~is_valid_reading()).select(
        "seq", "arrival", "sensor_id"
    )
    return rejected.unionByName(
        invalid.withColumn("reason", F.lit("invalid")), allowMissingColumns=True
    )


def daily_funnel(
    reading_messages: DataFrame, readings: DataFrame, updates: DataFrame
) -> DataFrame:
    """Count each day's ``reading_messages`` by outcome. ``readings`` are the successfully decoded messages."""
    day = F.to_date("arrival").alias("arrival_day")
    outcomes = {
        "unannounced": F.col("enabled").isNull(),
        "disabled": ~F.col("enabled"),
        "published": F.col("enabled"),
    }
    outcome_counts = (
        events_with_settings(readings, updates)
        .where(is_reading())
        .rows.groupBy(day)
        .agg(
            *(
                F.count_if(condition).alias(outcome)
                for outcome, condition in outcomes.items()
            )
        )
    )
    invalid_count = (
        F.col("received")
        - F.col("unannounced")
        - F.col("disabled")
        - F.col("published")
    )
    return (
        reading_messages.groupBy(day)
        .agg(F.count("*").alias("received"))
        .join(outcome_counts, "arrival_day", "left")
        .fillna(0)
        .select("arrival_day", "received", invalid_count.alias("invalid"), *outcomes)
    )
