"""Range-partition a backlog into ordered slices."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.ranges import compute_range_boundaries
from gaugeline.session import session_settings
from gaugeline.sources.folder import Folder
from gaugeline.sources.sizes import estimate_input_bytes

BATCH_BYTES_SETTING = "spark.gaugeline.batchBytes"
BATCH_BYTES_PER_CORE = 8 * 2**20
# Caps the size estimate for sources that don't report their size.
LARGEST_USUAL_ROW_BYTES = 4_096
MAX_OPEN_FILES = 64


def compute_slice_boundaries(
    rows: DataFrame, order: Sequence[str], min_slices: int = 1
) -> list[str]:
    """Return boundaries on ``order`` for slices of about the configured size. Skips the scan if one slice suffices."""
    spark = rows.sparkSession
    default_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    batch_bytes = int(spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)))
    input_bytes = estimate_input_bytes(rows)
    if input_bytes <= batch_bytes and min_slices == 1:
        return []
    row_count = rows.count()
    num_slices = math.ceil(
        min(input_bytes, row_count * LARGEST_USUAL_ROW_BYTES) / batch_bytes
    )
    return compute_range_boundaries(rows, order, max(num_slices, min_slices), row_count)


def write_slices(
    rows: DataFrame, folder: Folder, *extra_partition_cols: str, expected: int = 1
) -> None:
    """Write ``rows`` as Parquet, partitioned by ``slice`` and any ``extra_partition_cols``.

    Each task writes directly to one file per slice, without a shuffle or sort. If the ``expected`` slice count
    would produce too many small files, the rows are first repartitioned into one file per slice and core.
    """
    spark = rows.sparkSession
    if expected > MAX_OPEN_FILES:
        salt = F.pmod(F.hash("seq", "arrival"), spark.sparkContext.defaultParallelism)
        rows = rows.repartition("slice", *extra_partition_cols, salt)
    with session_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_FILES}
    ):
        rows.write.partitionBy("slice", *extra_partition_cols).parquet(folder.path)


def list_slices(folder: Folder) -> dict[int, Folder]:
    """Return the slice folders keyed by slice index, in ascending order."""
    return dict(
        sorted(
            (int(name.removeprefix("slice=")), folder / name) for name in folder.names()
        )
    )
