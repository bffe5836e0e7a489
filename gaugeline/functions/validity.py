"""Validation predicates for typed rows. All reading and update fields are required."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeline.schemas import SETTINGS_COLUMNS


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither NaN nor infinite.

    Spark orders NaN above infinity, so a range predicate is sufficient and can be pushed down to scans.
    """
    return (value > float("-inf")) & (value < float("inf"))


def all_not_null(*column_names: str) -> Column:
    return reduce(operator.and_, (F.col(name).isNotNull() for name in column_names))


def is_valid_reading() -> Column:
    """Check that a reading has all required fields and a finite value. Never evaluates to null."""
    return all_not_null("sensor_id", "timestamp_ms", "raw_value") & is_finite(
        F.col("raw_value")
    )


def is_valid_update() -> Column:
    """Check that an update has all required fields. Never evaluates to null."""
    return all_not_null("sensor_id", *SETTINGS_COLUMNS)
