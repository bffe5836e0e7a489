"""Store the token ids of a corpus in shards that can be queried without decoding.

A shard is a single-row, Zstandard-compressed Parquet file. It holds the bit planes and rank directories of a
wavelet matrix over the token ids of consecutive documents, plus their document ids and lengths. Each shard is
written by a ``doc_id`` range partition (``part``) and records its token offset within that partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeline.llm.batches import lengths_to_offsets, slices
from gaugeline.llm.tokens import TOKEN_ID, Encoder, Vocabulary
from gaugeline.llm.wavelet import BitPlane, WaveletMatrix

MAX_PARTS = 1_000_000
SHARD_SCHEMA = (
    "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    "planes array<binary>, ranks array<binary>"
)


@dataclass(frozen=True)
class Shard:
    """A shard loaded in a task. ``start`` is the corpus position of its first token."""

    start: int
    doc_ids: pa.Array
    doc_offsets: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> Shard:
        length = row["n_tokens"].as_py()
        planes = [
            BitPlane.from_bytes(*plane, length)
            for plane in zip(row["planes"].as_py(), row["ranks"].as_py())
        ]
        offsets = lengths_to_offsets(row["doc_lengths"].values.to_numpy())
        return cls(
            row["start"].as_py(), row["doc_ids"].values, offsets, WaveletMatrix(planes)
        )

    def places(self, positions: np.ndarray) -> list:
        """Map shard-local positions to corpus positions, document ids and offsets within each document."""
        doc_indices = np.searchsorted(self.doc_offsets, positions, side="right") - 1
        return [
            self.start + positions,
            self.doc_ids.take(doc_indices),
            positions - self.doc_offsets[doc_indices],
        ]


@dataclass(frozen=True)
class TokenShards:
    """A directory of shards. A *position* is a zero-based token index into the whole corpus."""

    spark: SparkSession
    path: str

    def write(
        self, docs: DataFrame, vocabulary: Vocabulary, shard_tokens: int = 2**21
    ) -> None:
        """Tokenize ``docs`` (``doc_id, text``) and write shards in ascending ``doc_id`` order. The path must not exist.

        A shard is closed once it reaches ``shard_tokens``; documents are never split. A null or empty text encodes to
        just the end id. Null ids sort first, ties on ``doc_id`` are ordered by text, and duplicate rows are
        preserved. Empty input produces no shards. Other columns are ignored.
        """
        encode = vocabulary.encoder(self.spark)
        schema = _arrow_schema(SHARD_SCHEMA)

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            offset = 0
            for doc_ids, token_ids in _iter_document_chunks(
                batches, encode, shard_tokens
            ):
                planes = WaveletMatrix.of(np.concatenate(token_ids)).planes
                shard = {
                    "part": TaskContext.get().partitionId(),
                    "offset": offset,
                    "n_tokens": planes[0].length,
                    "doc_ids": doc_ids,
                    "doc_lengths": [len(ids) for ids in token_ids],
                    "planes": [plane.blocks.tobytes() for plane in planes],
                    "ranks": [plane.ones_before.tobytes() for plane in planes],
                }
                yield pa.RecordBatch.from_pylist([shard], schema)
                offset += shard["n_tokens"]

        n_partitions = min(
            MAX_PARTS, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        partitioned_df = docs.select("doc_id", "text").repartitionByRange(
            n_partitions, "doc_id"
        )
        shards_df = partitioned_df.sortWithinPartitions("doc_id", "text").mapInArrow(
            build_shards, SHARD_SCHEMA
        )
        shards_df.write.options(compression="zstd", maxRecordsPerFile=1).parquet(
            self.path
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids`` for each document, with ``ids`` packed as little-endian uint32."""

        def decode(shard: Shard) -> list:
            starts = shard.doc_offsets[:-1]
            token_ids = np.split(shard.matrix.values().astype(TOKEN_ID), starts[1:])
            return [
                shard.doc_ids,
                shard.start + starts,
                np.diff(shard.doc_offsets),
                [ids.tobytes() for ids in token_ids],
            ]

        return self._ask(
            decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return ``position, doc_id, offset, token_id`` for positions in ``[start, end)``."""

        def read_range(shard: Shard) -> list:
            positions = np.arange(
                max(0, start - shard.start), min(len(shard.matrix), end - shard.start)
            )
            return [*shard.places(positions), shard.matrix.access(positions)]

        overlaps = (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
        return self._ask(
            read_range,
            "position bigint, doc_id bigint, offset bigint, token_id bigint",
            overlaps,
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``token_id, count`` for each id. Each costs two rank queries per plane, regardless of shard size."""
        unique_ids = np.unique(np.array(token_ids, np.int64))
        counts_df = self._ask(
            lambda shard: [unique_ids, shard.matrix.count(unique_ids)],
            "token_id bigint, count bigint",
        )
        return counts_df.groupBy("token_id").agg(F.sum("count").alias("count"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return ``position, doc_id, offset`` for every occurrence of ``token_id``."""
        schema = "position bigint, doc_id bigint, offset bigint"
        return self._ask(
            lambda shard: shard.places(shard.matrix.locate(token_id)), schema
        )

    def _ask(
        self,
        query_fn: Callable[[Shard], list],
        schema: str,
        predicate: Column | None = None,
    ) -> DataFrame:
        """Apply ``query_fn``, which returns a list of columns, to each shard matching the optional ``predicate``."""
        arrow_schema = _arrow_schema(schema)

        def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield pa.record_batch(
                        query_fn(Shard.from_row(row)), schema=arrow_schema
                    )

        shards_df = self.spark.read.schema(SHARD_SCHEMA).parquet(self.path)
        sizes_df = shards_df.groupBy("part").agg(
            F.sum("n_tokens").alias("size")
        )  # At most MAX_PARTS rows.
        starts_df = sizes_df.select(
            "part",
            (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("start"),
        )
        positioned_df = shards_df.join(F.broadcast(starts_df), "part").withColumn(
            "start", F.col("start") + F.col("offset")
        )
        return (
            positioned_df if predicate is None else positioned_df.where(predicate)
        ).mapInArrow(query_shards, schema)


def _iter_document_chunks(
    batches: Iterable[pa.RecordBatch], encode: Encoder, target_tokens: int
) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    doc_ids, token_ids, n_tokens = [], [], 0
    for batch in batches:
        batch_doc_ids = iter(batch["doc_id"].to_pylist())
        for encoded, lengths in map(encode, slices(batch["text"])):
            for end, length in zip(np.cumsum(lengths), lengths):
                doc_ids.append(next(batch_doc_ids))
                token_ids.append(encoded[end - length : end])
                n_tokens += length
                if n_tokens >= target_tokens:
                    yield doc_ids, token_ids
                    doc_ids, token_ids, n_tokens = [], [], 0
    if token_ids:
        yield doc_ids, token_ids


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
