"""Read corpus tables with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugeline.sources.inputs import spread_out

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


@dataclass(frozen=True)
class Corpus:
    """A directory that stores each table as ``<name>.parquet``, either a single file or a directory of part files."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def documents(self) -> DataFrame:
        return spread_out(self.table("documents"), "doc_id")
