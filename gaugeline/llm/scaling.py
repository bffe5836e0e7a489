"""Join and materialization helpers that tolerate data skew and executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.session import materialize, session_settings

BROADCAST_BYTES_SETTING = "spark.gaugeline.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` to shared storage and let Spark clean up its upstream shuffle files."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df, purpose)


def broadcast_if_small(df: DataFrame, measured_bytes: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if its measured size is within the threshold. Larger tables use a shuffle join."""
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return F.broadcast(df) if measured_bytes <= threshold else df


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be skewed on ``key``, to a lookup table with few rows per key. The join is null-safe.

    Adaptive query execution only splits a skewed partition if both sides come directly from a shuffle, which is
    not the case after an aggregation on the join key. The null-safe comparison forces a separate shuffle there.
    """
    lookup_key = f"_{key}"
    return df.join(
        lookup_df.withColumnRenamed(key, lookup_key),
        F.col(key).eqNullSafe(F.col(lookup_key)),
        how,
    ).drop(lookup_key)
