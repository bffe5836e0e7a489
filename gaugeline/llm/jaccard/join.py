"""Distributed Jaccard similarity join.

1. Identical sets are deduplicated into one representative with a copy count.
2. Shingles are ordered by ascending frequency. Two similar sets must share a shingle in their *prefixes*, so a set
   whose prefix shingles are all *private* (unique to it) is pruned. Counting only a fraction of the hashes is enough
   to prune most of a corpus.
3. Each shingle's posting list is assigned to a *cell*, keyed by one set that contains it (the pivot). Near-duplicates
   usually share a pivot, so each is shuffled to a few cells rather than to one posting list per prefix shingle.
4. In a large cell, the sets within half the distance threshold of the pivot form a *clique*: by the triangle
   inequality they all match each other, so each needs only one comparison. If only cluster membership is required,
   the full distance suffices: edges between sets that already match the pivot do not change connectivity.
5. The remaining comparisons in a cell are split into blocks, and each pair of blocks is a *tile* of bounded size.
   A tile returns a spanning forest and counts, never all pairs. Connected components then merges the forests.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.components import connected_components
from gaugeline.llm.expressions import to_fraction, ceil_fraction_of
from gaugeline.llm.jaccard.shingles import set_summary, shingle_set
from gaugeline.llm.jaccard.tile import LINKS_SCHEMA, link_tile
from gaugeline.llm.scaling import skew_safe_join, stored

SHINGLES_PER_SLOT = 2_048
SCREENED_PREFIXES = 2
SMALLEST_BLOCK = 32
BLOCK_SETS = 512
TILES_PER_TASK = 2


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` for each document in ``docs`` (``doc_id, text``).

    Each document is represented by its distinct ``width``-word shingles, after lowercasing A-Z and splitting on ASCII
    whitespace. Shorter texts yield one shingle. Two documents are linked if their Jaccard similarity is at least
    ``threshold``, and ``component_id`` is the smallest ID in the connected component. There are no false negatives.
    Text that is null or has no words matches nothing. Rows with the same ID are treated as one document, using the
    lexicographically greatest text, and rows with a null ID are dropped. Other columns are ignored.

    ``block_sets`` bounds per-task memory and does not affect the result. A long text counts as several sets.
    """
    min_similarity = to_fraction(threshold)
    return _build_clusters(
        docs, width, min_similarity, (1 + min_similarity) / 2, block_sets
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per cluster, the one with the smallest ID, preserving all columns. All null-ID rows are kept."""
    min_similarity = to_fraction(threshold)
    clusters = _build_clusters(
        docs, width, min_similarity, closeness=min_similarity, block_sets=BLOCK_SETS
    )
    root_ids = clusters.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    keyed_docs = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.struct("*").alias("row")
    )
    deduped = keyed_docs.groupBy("doc_id").agg(
        F.max_by("row", F.struct("row.text")).alias("row")
    )
    return (
        deduped.join(root_ids, "doc_id", "left_semi")
        .select("row.*")
        .union(docs.where(F.col("doc_id").isNull()))
    )


def _build_clusters(
    docs: DataFrame,
    width: int,
    threshold: Fraction,
    closeness: Fraction,
    block_sets: int,
) -> DataFrame:
    """Cluster documents, linking sets with similarity >= ``closeness`` to the same pivot without comparing them.

    Components are exact if ``closeness >= threshold``. ``n_links`` is exact if ``closeness >= (1 + threshold) / 2``.
    """
    texts = (
        docs.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    summaries = stored(
        texts.select("doc_id", set_summary("text", width).alias("set")).select(
            "doc_id", "set.*"
        ),
        "sets",
    )
    unique_sets = summaries.where(F.col("size") > 0).groupBy("digest", "size")
    unique_sets = stored(
        unique_sets.agg(
            F.min("doc_id").cast("long").alias("set_id"), F.count("*").alias("copies")
        ),
        "sets",
    )

    unique_texts = texts.withColumnRenamed("doc_id", "set_id").join(
        unique_sets.drop("digest"), "set_id"
    )
    sets = stored(_candidate_sets(unique_texts, width, threshold), "linkable-sets")
    prefixes = stored(_build_prefixes(sets, threshold), "prefixes")
    cliques = stored(_assign_cliques(sets, prefixes, closeness), "cliques")
    tiles = _assign_tiles(
        sets, prefixes.join(cliques.drop("copies"), "set_id", "left"), block_sets
    )
    tile_links = tiles.groupBy("cell", "low_block", "high_block").applyInArrow(
        lambda tile: link_tile(tile, threshold), LINKS_SCHEMA
    )
    totals = cliques.groupBy("clique").agg(F.sum("copies").alias("total"))
    clique_links = skew_safe_join(cliques, totals, "clique").select(
        "set_id", "clique", F.col("total") - F.col("copies")
    )
    forests = stored(tile_links.union(clique_links), "forests")

    components = connected_components(
        forests.select("set_id", "root")
    ).withColumnRenamed("node", "set_id")
    link_counts = forests.groupBy("set_id").agg(F.sum("links").alias("links"))
    clustered_sets = (
        unique_sets.drop("size")
        .join(components, "set_id", "left")
        .join(link_counts, "set_id", "left")
    )
    return skew_safe_join(summaries, clustered_sets, "digest").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "set_id", "doc_id").alias("component_id"),
        (
            F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
        ).alias("n_links"),
    )


def _prefix_length(threshold: Fraction) -> Column:
    return F.col("size") - ceil_fraction_of(F.col("size"), threshold) + 1


def _candidate_sets(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Build shingle sets, pruning those whose prefix is guaranteed to contain only private shingles.

    Every set is sampled over the same hash range, so a shingle that occurs once in the sample is private.
    """
    sampled_shingles = shingle_set(
        "text", width, float(SCREENED_PREFIXES * (1 - threshold))
    )
    private_counts = (
        texts.select("set_id", F.explode(sampled_shingles).alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), F.count("*").alias("frequency"))
        .where(F.col("frequency") == 1)
        .groupBy("set_id")
        .agg(F.count("*").alias("private"))
    )
    candidates = texts.join(private_counts, "set_id", "left").where(
        F.coalesce("private", F.lit(0)) < _prefix_length(threshold)
    )
    return candidates.select(
        "set_id", "size", "copies", shingle_set("text", width).alias("shingles")
    )


def _cell_key() -> Column:
    """Build a cell key whose maximum selects the set with the most copies, which is most likely to be an original."""
    return F.shiftleft(F.least("copies", F.lit(2**14)), 48) + F.shiftrightunsigned(
        F.xxhash64("set_id"), 16
    )


def _build_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's private shingle count and its remaining prefix shingles, each with its cell."""
    shared_shingles = (
        sets.select(_cell_key().alias("cell"), F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("frequency"), F.max("cell").alias("cell"))
        .where(F.col("frequency") > 1)
    )
    postings = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    sorted_shingles = F.sort_array(
        F.collect_list(F.struct("frequency", "shingle", "cell"))
    )
    remaining_length = (_prefix_length(threshold) - F.col("private")).cast("int")
    return (
        skew_safe_join(postings, shared_shingles, "shingle", "inner")
        .groupBy("set_id", "size")
        .agg(
            sorted_shingles.alias("shared"),
            (F.col("size") - F.count("*")).alias("private"),
        )
        .where(remaining_length > 0)
        .select(
            "set_id",
            "size",
            "private",
            F.slice("shared", 1, remaining_length).alias("prefix"),
        )
    )


def _explode_cells(prefixes: DataFrame) -> DataFrame:
    return prefixes.withColumn("cell", F.explode(F.array_distinct("prefix.cell"))).drop(
        "prefix"
    )


def _assign_cliques(
    sets: DataFrame, prefixes: DataFrame, closeness: Fraction
) -> DataFrame:
    """Return ``set_id, clique, copies`` for sets with similarity >= ``closeness`` to their largest cell's pivot."""
    members = _explode_cells(prefixes).select("set_id", "cell")
    large_cells = members.groupBy("cell").count().where(F.col("count") > SMALLEST_BLOCK)
    pivots = sets.select(
        _cell_key().alias("cell"), F.col("set_id").alias("clique")
    ).join(large_cells, "cell")
    best_pivot = F.max(F.struct("count", "clique"))["clique"].alias("clique")
    assignments = stored(
        skew_safe_join(members, pivots, "cell", "inner")
        .groupBy("set_id")
        .agg(best_pivot),
        "cliques",
    )

    pivot_sets = sets.select(
        F.col("set_id").alias("clique"), F.col("shingles").alias("centre")
    )
    pivot_sets = pivot_sets.join(assignments.select("clique").distinct(), "clique")
    overlap = F.size(F.array_intersect("shingles", "centre"))
    is_close = overlap >= ceil_fraction_of(
        F.col("size") + F.size("centre") - overlap, closeness
    )
    candidates = skew_safe_join(
        sets.join(assignments, "set_id"), pivot_sets, "clique", "inner"
    )
    return candidates.where(is_close).select("set_id", "clique", "copies")


def _plan_cells(members: DataFrame, block_sets: int) -> DataFrame:
    """Return the cells that require comparisons, with their block counts in ``blocks``.

    A cell's ``core`` is its largest clique. Core blocks are numbered after the ``open_blocks`` and are never compared
    with each other.
    """
    slots = F.col("slots")
    open_slots = F.col("slots") - F.zeroifnull("core.slots")
    cells = (
        members.groupBy("cell", "clique")
        .agg(
            F.sum(F.ceil(F.col("size") / SHINGLES_PER_SLOT)).alias("slots"),
            F.count("*").alias("sets"),
        )
        .withColumn(
            "core", F.when(F.col("clique").isNotNull(), F.struct("slots", "clique"))
        )
        .groupBy("cell")
        .agg(
            F.sum("slots").alias("slots"),
            F.sum("sets").alias("sets"),
            F.max("core").alias("core"),
        )
        .where((F.col("sets") > 1) & (open_slots > 0))
    )

    # Use the largest block size that fits in memory, unless a single tile would exceed one task's share of the work.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_pairs = cells.agg(F.sum(open_slots * (slots - open_slots / 2))).first()[0] or 0
    block_size = min(
        block_sets,
        max(
            SMALLEST_BLOCK,
            math.isqrt(int(num_pairs) // (TILES_PER_TASK * num_partitions)),
        ),
    )
    return cells.select(
        "cell",
        F.col("core.clique").alias("core"),
        F.ceil(open_slots / block_size).alias("open_blocks"),
        (
            F.ceil(open_slots / block_size) + F.ceil((slots - open_slots) / block_size)
        ).alias("blocks"),
    )


def _assign_tiles(sets: DataFrame, prefixes: DataFrame, block_sets: int) -> DataFrame:
    """Replicate each set into one row per tile it belongs to."""
    members = _explode_cells(prefixes)
    cells = _plan_cells(members, block_sets)
    cells_by_set = skew_safe_join(
        members.select("set_id", "cell"), cells, "cell", "inner"
    ).groupBy("set_id")
    in_core = F.col("clique") == F.col("core")
    salt = F.xxhash64("set_id", "cell")
    num_open = F.col("open_blocks")
    num_blocks = F.col("blocks")
    block = F.when(in_core, num_open + F.pmod(salt, num_blocks - num_open)).otherwise(
        F.pmod(salt, num_open)
    )
    return (
        sets.join(prefixes.drop("size"), "set_id")
        .join(
            cells_by_set.agg(F.collect_list(F.struct(*cells.columns)).alias("cells")),
            "set_id",
        )
        .select("*", F.inline("cells"))
        .withColumn("block", block)
        .withColumn(
            "other_block",
            F.explode(
                F.sequence(
                    F.lit(0), F.when(in_core, num_open).otherwise(num_blocks) - 1
                )
            ),
        )
        .select(
            "cell",
            F.least("block", "other_block").alias("low_block"),
            F.greatest("block", "other_block").alias("high_block"),
            *("block", "set_id", "size", "copies", "clique", "private", "shingles"),
            F.transform("prefix", lambda entry: entry.cell == F.col("cell")).alias(
                "owned"
            ),
            F.col("prefix.shingle").alias("prefix"),
        )
    )
