"""Small-file compaction for a stream's daily output."""

from __future__ import annotations

from gaugeline.session import session_settings
from gaugeline.sources.folder import Folder
from gaugeline.sources.output import OutputLog

DAY_COLUMN = "arrival_day"
COMPACTED_PARTITION = "job=compacted"
PLAN_FILENAME = "plan.json"
COMPACTION_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
}


def compact(output: OutputLog) -> list[str]:
    """Run one compaction pass over text output partitioned by day, and return the compacted days.

    A day is complete once a later day has output. The pass stages the new files and its plan in a hidden directory,
    then swaps the files in and archives the replaced ones there. The streaming job can keep writing concurrently.
    If a pass was interrupted, the next call completes it first.
    """
    passes = _passes(output)
    if passes:
        _swap_in_compacted_files(output, passes[-1])
    day_by_partition = {
        partition: partition.rpartition("=")[2]
        for partition in output.folder.matching(
            f"job=*/batch=*/run_no=*/{DAY_COLUMN}=*"
        )
    }
    latest_day = max(day_by_partition.values(), default=None)
    partitions = [
        partition
        for partition, day in day_by_partition.items()
        if day != latest_day and not partition.startswith(COMPACTED_PARTITION)
    ]
    days = sorted({day_by_partition[partition] for partition in partitions})
    pass_folder = output.folder / "_passes" / f"{len(passes) + 1:06d}"

    spark = output.folder.spark
    with pass_folder.staged() as staging, session_settings(spark, COMPACTION_CONF):
        if partitions:
            paths = [(output.folder / partition).path for partition in partitions]
            lines = spark.read.option("basePath", output.folder.path).text(paths)
            lines.select("value", DAY_COLUMN).hint(
                "rebalance", DAY_COLUMN
            ).write.partitionBy(DAY_COLUMN).text((staging / "files").path)
        staging.write_json(
            PLAN_FILENAME,
            {"number": len(passes) + 1, "days": days, "replaces": partitions},
        )
    _swap_in_compacted_files(output, pass_folder)
    return days


def get_compacted_days(output: OutputLog) -> dict[str, int]:
    """Map each compacted day to the number of the latest pass that compacted it."""
    plans = (pass_folder.read_json(PLAN_FILENAME) for pass_folder in _passes(output))
    return {day: plan["number"] for plan in plans for day in plan["days"]}


def _passes(output: OutputLog) -> list[Folder]:
    return [
        output.folder / "_passes" / name for name in (output.folder / "_passes").names()
    ]


def _swap_in_compacted_files(output: OutputLog, pass_folder: Folder) -> None:
    plan = pass_folder.read_json(PLAN_FILENAME)
    moves = [
        (output.folder / partition, pass_folder / "replaced" / partition)
        for partition in plan["replaces"]
    ]
    for source, target in (
        *moves,
        (
            pass_folder / "files",
            output.folder / f"{COMPACTED_PARTITION}/batch={plan['number']}/run_no=0",
        ),
    ):
        if source.exists():
            source.move_to(target)
