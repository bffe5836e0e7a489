"""Spark session configuration and shared storage for intermediate job data."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gaugeline.sources.folder import Folder

logger = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_path: ContextVar[str | None] = ContextVar("scratch_path", default=None)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def scratch_folder(parent: Folder) -> Iterator[None]:
    """Place work folders created in this context under ``parent`` and delete them on exit."""
    with parent.temporary() as folder:
        token = _scratch_path.set(folder.path)
        try:
            yield
        finally:
            _scratch_path.reset(token)


def new_work_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a unique folder that is accessible to all executors and survives executor loss."""
    scratch_path = _scratch_path.get()
    folder = (
        Folder(spark, scratch_path or _get_shared_root(spark))
        / f"{purpose}-{uuid.uuid4().hex}"
    )
    logger.log(
        logging.DEBUG if scratch_path else logging.INFO,
        "Using %s for %s",
        folder.path,
        purpose,
    )
    return folder


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing to shared storage and reading back."""
    path = new_work_folder(rows.sparkSession, purpose).path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"{SHARED_FOLDER_SETTING} must name a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaugeline-"))
    return sc.getCheckpointDir()
