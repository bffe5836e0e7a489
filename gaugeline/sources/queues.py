"""File-based queues, where producers add files to a folder.

The jobs take DataFrames, so any other streaming source with the same columns also works.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from gaugeline.functions.clock import to_utc_ntz
from gaugeline.operators.ranges import with_row_numbers
from gaugeline.schemas import MESSAGE_SCHEMA
from gaugeline.session import materialize
from gaugeline.sources.folder import Folder

QUEUE_FORMATS = ("parquet", "lines")
LINES_PER_BATCH = 2**36
LINE_ORDER = ("modified", "file", "block", "line")


@dataclass(frozen=True)
class MessageQueue:
    """A queue of raw messages, stored as ``parquet`` with ``MESSAGE_SCHEMA`` or as text ``lines``, one per payload.

    A line's ``arrival`` is its file's modification time. Its ``seq`` is set on ingestion by ``with_sequence_numbers``.
    """

    folder: Folder
    file_format: str = "parquet"

    def stream(self) -> DataFrame:
        return self._read(self.folder.spark.readStream)

    def backlog(self) -> DataFrame:
        """Read all messages currently in the queue as a batch DataFrame."""
        return with_sequence_numbers(self._read(self.folder.spark.read))

    def _read(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        if self.file_format == "parquet":
            return reader.schema(MESSAGE_SCHEMA).parquet(
                self.folder.path, recursiveFileLookup=True
            )
        modified_at = to_utc_ntz(F.col("_metadata.file_modification_time"))
        return reader.text(self.folder.path, recursiveFileLookup=True).select(
            modified_at.alias("arrival"),
            F.col("value").alias("payload"),
            modified_at.alias("modified"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
        )


def with_sequence_numbers(messages: DataFrame, batch_id: int = 0) -> DataFrame:
    """Add a unique ``seq`` if the column is missing, ordered by micro-batch, file modification time, path and line."""
    if "seq" in messages.columns:
        return messages
    lines = materialize(
        messages.withColumn("line", F.monotonically_increasing_id()), "lines"
    )
    numbered_lines = with_row_numbers(lines, "seq", LINE_ORDER).drop(*LINE_ORDER)
    return numbered_lines.withColumn("seq", F.col("seq") + batch_id * LINES_PER_BATCH)


def read_queue(folder: Folder, schema: StructType | str) -> DataFrame:
    """Stream the Parquet files in ``folder`` and its subfolders."""
    return folder.spark.readStream.schema(schema).parquet(
        folder.path, recursiveFileLookup=True
    )


def with_ingestion_time(messages: DataFrame) -> DataFrame:
    """Set ``arrival`` to the micro-batch start time, which is checkpointed and so stable across retries."""
    return messages.withColumn("arrival", to_utc_ntz(F.current_timestamp()))
