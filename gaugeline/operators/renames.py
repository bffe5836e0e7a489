"""Resolve chains of sensor id renames and migrate saved state to the final ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gaugeline.operators.entries import CONTENT_COLUMNS
from gaugeline.schemas import ENTRY_COLUMNS
from gaugeline.session import materialize


def links(renames: DataFrame) -> DataFrame:
    """Return the latest rename for each ``old_id``, breaking ties by the greatest ``new_id``."""
    return (
        renames.dropna()
        .where(F.col("old_id") != F.col("new_id"))
        .groupBy("old_id")
        .agg(F.max(F.struct("renamed_at", "new_id"))["new_id"].alias("new_id"))
    )


def resolve_renames(renames: DataFrame) -> DataFrame:
    """Resolve each renamed id to its ``final_id`` and ``hops``, or flag it ``circular`` if its chain has a cycle.

    Pointer jumping doubles the distance covered in each iteration, so a chain of n renames takes about
    log2(n) iterations. Each one resolves some ids of every unresolved acyclic chain, so once an
    iteration makes no progress, the remaining ids are in a cycle or lead into one.
    """
    initial_paths = links(renames).select(
        "old_id",
        F.col("new_id").alias("reached"),
        F.lit(1).cast("bigint").alias("hops"),
        F.lit(False).alias("done"),
    )
    paths = materialize(initial_paths, "rename-paths")
    prev_done_count = 0
    while True:
        progress = Observation()
        metrics = F.count_if("done").alias("done"), F.count("*").alias("ids")
        paths = materialize(
            _apply_pointer_jump(paths).observe(progress, *metrics), "rename-paths"
        )
        if progress.get["done"] in (prev_done_count, progress.get["ids"]):
            break
        prev_done_count = progress.get["done"]
    is_resolved = F.col("done")
    return paths.select(
        "old_id",
        F.when(is_resolved, F.col("reached")).alias("final_id"),
        F.when(is_resolved, F.col("hops")).alias("hops"),
        (~is_resolved).alias("circular"),
    )


def migrate_entries(entries: DataFrame, resolved_renames: DataFrame) -> DataFrame:
    """Re-key each entry to its sensor's current id. Entries with a cyclic rename chain keep their id.

    Entries that collide on kind and id are deduplicated by fewest ``hops``, then smallest
    ``source_id``. ``merged`` is the number of entries before deduplication.
    """
    id_mapping = resolved_renames.where(~F.col("circular")).select(
        F.col("old_id").alias("source_id"), "final_id", "hops"
    )
    return (
        entries.withColumnRenamed("sensor_id", "source_id")
        .join(id_mapping, "source_id", "left")
        .fillna({"hops": 0})
        .groupBy("kind", F.coalesce("final_id", "source_id").alias("sensor_id"))
        .agg(
            F.min(F.struct("hops", "source_id", *CONTENT_COLUMNS)).alias("winner"),
            F.count("*").alias("merged"),
        )
        .select("kind", "sensor_id", "winner.*", "merged")
        .select(*ENTRY_COLUMNS, "source_id", "hops", "merged")
    )


def _apply_pointer_jump(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path of the id it has reached.

    The join key may be skewed. Nothing downstream needs the join's partitioning, so Spark can split skewed partitions.
    """
    next_paths = paths.select(
        F.col("old_id").alias("reached"),
        F.struct("reached", "hops", "done").alias("onward"),
    )
    extended_paths = (
        paths.where(~F.col("done"))
        .join(next_paths, "reached", "left")
        .select(
            "old_id",
            F.coalesce("onward.reached", "reached").alias("reached"),
            (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
            F.coalesce("onward.done", F.lit(True)).alias("done"),
        )
    )
    return paths.where("done").unionByName(extended_paths)
