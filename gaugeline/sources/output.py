"""Idempotent file sink for streaming jobs.

Spark's file sink tracks batch ids per output folder. A job resumed from a savepoint restarts at batch
zero, so that sink would silently skip its first batches. Here each batch is written to its own partition,
``job=<id>/batch=<number>/run_no=<run>``, where a job corresponds to one checkpoint and a run to one start of any job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from gaugeline.sources.folder import Folder
from gaugeline.sources.tables import create_empty_df

# Takes a micro-batch and its id. Returns True if it wrote the batch, or False if the batch was already committed.
Sink = Callable[[DataFrame, int], bool]

WITHDRAWN_MARKER = "_withdrawn"


@dataclass(frozen=True)
class OutputLog:
    folder: Folder
    schema: str
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()

    def begin_run(self, job_id: str) -> Sink:
        """Register a new run and return a sink that writes each batch exactly once across all runs of the job."""
        runs_folder = self.folder / "_runs"
        run_no = len(runs_folder.names()) + 1
        runs_folder.write_json(f"{run_no:06d}.json", {"job": job_id})

        def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
            target = self.folder / f"job={job_id}" / f"batch={batch_id}"
            if target.exists():
                return False
            with target.staged() as staging:
                writer = batch_df.write.format(self.file_format).option(
                    "ignoreNullFields", False
                )
                writer.partitionBy(*self.partition_by).save(
                    (staging / f"run_no={run_no}").path
                )
            return True

        return write_batch

    def withdraw(self, job_id: str, reason: str) -> None:
        """Hide a stopped job's output from readers. It remains available for auditing through ``withdrawn``."""
        published_folder = self.folder / f"job={job_id}"
        withdrawn_folder = self.withdrawn().folder / f"job={job_id}"
        if published_folder.exists():
            published_folder.move_to(withdrawn_folder)
            withdrawn_folder.write_json("_reason.json", reason)

    def withdrawn(self) -> OutputLog:
        return replace(self, folder=self.folder / WITHDRAWN_MARKER / "output")

    def read(self) -> DataFrame:
        """Read all published rows, each with the ``run_no`` that wrote it."""
        spark = self.folder.spark
        schema = f"{self.schema}, run_no int"
        if not self.folder.names():
            return create_empty_df(spark, schema)
        reader = spark.read.format(self.file_format).schema(
            f"{schema}, job string, batch bigint"
        )
        return reader.load(self.folder.path).drop("job", "batch")
