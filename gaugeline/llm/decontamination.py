"""Finding benchmark items inside documents by size-partitioned MinHash containment search.

A short item has almost no Jaccard similarity with a long document that quotes it, so the search is asymmetric.
An item is sketched by its k smallest shingle hashes, and the share of those that a document has estimates how
much of the item it contains, whatever its length.

Items are partitioned by size, in powers of two. Each partition has its own k: just above the number of shingles
that a document may lack of its largest item. So a true match always shares part of the sketch, and none is missed.
A document probes only with hashes up to the largest one sketched in the partitions that it is long enough for.
Candidates are then verified on the shingles themselves. Everything is done by built-in functions.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gaugeline.functions.fence import pushdown_barrier
from gaugeline.llm.expressions import (
    to_fraction,
    let,
    extract_matches,
    null_to_empty,
    phrase,
    ceil_fraction_of,
    sliding_windows,
)
from gaugeline.llm.scaling import broadcast_if_small, skew_safe_join, stored

WORD_PATTERN = r"[\p{L}\p{N}]+"
EXTRA_HASHES = 2
SKETCH_ROW_BYTES = 64


def find_leaks(
    docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """``doc_id, item_id, containment`` wherever a document has at least ``threshold`` of an item's shingles.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other columns are ignored. Shingles are runs of
    ``width`` words, regardless of case and punctuation. An item with fewer words must occur whole, and a null or
    wordless text matches nothing. Rows that share an id, or have none, count as one, with their best containment.
    """
    share = to_fraction(threshold)
    sketched = stored(_build_sketches(items, width, share), "benchmark-sketches")

    # One row for each power of two, and for each width below the full one.
    partitions = sketched.groupBy("width", "partition").agg(
        F.min("needed").alias("needed"),
        F.max(F.array_max("sketch")).alias("ceiling"),
        F.sum(F.size("sketch") * SKETCH_ROW_BYTES).alias("sketch_bytes"),
        F.sum(
            F.octet_length(F.concat_ws("", "shingles")) + 16 * F.size("shingles")
        ).alias("shingle_bytes"),
    )
    by_width: dict[int, list[Row]] = {}
    for partition in partitions.collect():
        by_width.setdefault(partition.width, []).append(partition)
    if not by_width:
        return docs.selectExpr(
            "doc_id", "bigint(NULL) AS item_id", "double(NULL) AS containment"
        ).limit(0)

    texts = docs.select("doc_id", "text")
    found = [
        _search_items(texts, sketched.where(F.col("width") == words), words, own)
        for words, own in by_width.items()
    ]
    return (
        reduce(DataFrame.union, found)
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
    )


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """``doc_id, contaminated, n_items, containment, item_ids`` for each row of ``docs``; 0 and empty if it is clean."""
    by_document = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.max("containment").alias("containment"),
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
    )
    return skew_safe_join(docs.select("doc_id"), by_document, "doc_id").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("containment", F.lit(0.0)).alias("containment"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_leaked_docs(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose id has no leak."""
    return docs.alias("docs").join(
        leaks.alias("leaks"), F.expr("docs.doc_id <=> leaks.doc_id"), "left_anti"
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """The rows of ``docs``, with all their columns, in whose own text ``find_leaks`` finds nothing.

    A clean row stays even if it shares its id, or the lack of one, with a row that goes. Null and empty texts stay,
    and repeated rows stay or go together.
    """
    rows = docs.select(
        F.struct("doc_id", F.xxhash64("text")).alias("doc_id"),
        "text",
        F.struct("*").alias("row"),
    )
    return drop_leaked_docs(rows, find_leaks(rows, items, width, threshold)).select(
        "row.*"
    )


def _extract_words() -> Column:
    return extract_matches(F.lower(null_to_empty("text")), WORD_PATTERN)


def _build_sketches(items: DataFrame, width: int, share: Fraction) -> DataFrame:
    worded = (
        items.select("item_id", pushdown_barrier(_extract_words()).alias("words"))
        .where(F.size("words") > 0)
        .distinct()
    )
    own_width = F.least(F.size("words"), F.lit(width))

    def shingled(combine) -> Column:
        options = (
            F.when(own_width == words, sliding_windows(F.col("words"), words, combine))
            for words in range(1, width + 1)
        )
        return F.array_distinct(F.coalesce(*options))

    size = F.size("shingles")
    partition = F.length(F.bin(size))
    largest = (F.pow(2, partition) - 1).cast("long")
    sketch = F.slice(
        F.sort_array("hashes"),
        1,
        (largest - ceil_fraction_of(largest, share) + EXTRA_HASHES).cast("int"),
    )
    return worded.select(
        "item_id",
        own_width.alias("width"),
        shingled(phrase).alias("shingles"),
        shingled(F.xxhash64).alias("hashes"),
    ).select(
        F.xxhash64("item_id", "shingles").alias("item_key"),
        "item_id",
        "width",
        "shingles",
        partition.alias("partition"),
        ceil_fraction_of(size, share).alias("needed"),
        sketch.alias("sketch"),
        (F.size(sketch) - size + ceil_fraction_of(size, share)).alias("needed_hashes"),
    )


def _search_items(
    texts: DataFrame, items: DataFrame, width: int, partitions: list[Row]
) -> DataFrame:
    """Search for the items whose shingles have ``width`` words."""
    hashes = F.array_distinct(
        let(_extract_words(), lambda words: sliding_windows(words, width, F.xxhash64))
    )
    ceilings = (
        F.when(F.size("hashes") >= partition.needed, partition.ceiling)
        for partition in partitions
    )
    probes = (
        texts.select("doc_id", pushdown_barrier(hashes).alias("hashes"))
        .select(
            "doc_id",
            "hashes",
            pushdown_barrier(F.array_max(F.array(*ceilings))).alias("ceiling"),
        )
        .select("doc_id", "ceiling", F.explode("hashes").alias("hash"))
        .where(F.col("hash") <= F.col("ceiling"))
    )
    sketches = items.select(
        "item_key", "needed_hashes", F.explode("sketch").alias("hash")
    )
    candidates = (
        probes.join(
            broadcast_if_small(
                sketches, sum(partition.sketch_bytes for partition in partitions)
            ),
            "hash",
        )
        .groupBy("doc_id", "item_key", "needed_hashes")
        .count()
        .where(F.col("count") >= F.col("needed_hashes"))
        .groupBy("doc_id")
        .agg(F.collect_list("item_key").alias("item_keys"))
    )

    own_shingles = let(
        _extract_words(), lambda words: sliding_windows(words, width, phrase)
    )
    whole_items = items.select("item_key", "item_id", "shingles", "needed")
    return (
        skew_safe_join(texts, candidates, "doc_id", "inner")
        .select("doc_id", "item_keys", pushdown_barrier(own_shingles).alias("own"))
        .select("doc_id", "own", F.explode("item_keys").alias("item_key"))
        .join(
            broadcast_if_small(
                whole_items, sum(partition.shingle_bytes for partition in partitions)
            ),
            "item_key",
        )
        .withColumn(
            "shared", pushdown_barrier(F.size(F.array_intersect("own", "shingles")))
        )
        .where(F.col("shared") >= F.col("needed"))
        .select(
            "doc_id",
            "item_id",
            (F.col("shared") / F.size("shingles")).alias("containment"),
        )
    )
