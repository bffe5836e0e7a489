from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import duckdb
import numpy as np
import pytest

from gaugeline.llm import jobs, jobs_sql
from gaugeline.llm.components import connected_components
from gaugeline.llm.jaccard import join
from gaugeline.llm.jaccard.join import cluster_near_duplicates, drop_near_duplicates
from gaugeline.llm.jaccard.tile import OverlapCounter, ShingleSet, SkipIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    apply_random_edits,
    generate_random_texts,
    prose,
    table,
    split_words,
)
from tests.support import assert_same_rows, rows_of


def brute_force_jaccard(texts, width, threshold):
    tokenized = [split_words(ascii_lower(text)) for text in texts]
    sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    components, link_counts = list(range(len(sets))), [0] * len(sets)
    for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2):
        if set_a & set_b and len(set_a & set_b) >= Fraction(str(threshold)) * len(
            set_a | set_b
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            min_id, max_id = sorted([components[a], components[b]])
            components = [
                min_id if component == max_id else component for component in components
            ]
    return list(zip(range(len(sets)), map(len, sets), components, link_counts))


def generate_edge_case_corpus():
    edit_chain = [prose("drift", 120)]
    for step in range(30):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, step))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain,
        *(apply_random_edits(prose("hot", 150), seed % 5, seed) for seed in range(120)),
        *(f"{prose('template', 100)} {prose(seed, seed % 15)}" for seed in range(40)),
        *generate_random_texts(["a ", "b ", "A\n"], 80, 16),
        *(" ".join(f"w{i}" for i in range(length)) for length in (8, 9, 11, 12)),
        *(
            "Äpfel",
            "äpfel",
            prose("long", 30_000),
            apply_random_edits(prose("long", 30_000), 200, 1),
        ),
    ]
    Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, threshold, block_sets",
    [(3, 0.9, 512), (5, 0.8, 16), (2, 0.5, 40), (3, 1.0, 512)],
)
def test_clusters_and_link_counts_match_brute_force(
    spark, width, threshold, block_sets
):
    texts = generate_edge_case_corpus()
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), width, threshold, block_sets
    )
    assert sorted(rows_of(clusters_df)) == brute_force_jaccard(texts, width, threshold)


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(join, "link_tile", None)
    texts = [f"{prose('original', 200)} variant{i}" for i in range(3_000)]
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), width=3, threshold=0.9
    )
    assert set(rows_of(clusters_df, "component_id", "n_links")) == {(0, 2_999)}


def test_drop_near_duplicates_matches_brute_force(spark):
    texts = generate_edge_case_corpus()
    expected_ids = {
        component for _, _, component, _ in brute_force_jaccard(texts, 5, 0.8)
    }
    assert sorted(
        row.doc_id for row in drop_near_duplicates(documents(spark, texts)).collect()
    ) == sorted(expected_ids)


def test_drops_variants_of_one_document_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(join, "link_tile", None)
    original = prose("original", 200)
    texts = [original, original]
    for seed in range(1_000):
        replacements = {pos: f"new{seed}" for pos in Random(seed).sample(range(200), 4)}
        texts.append(
            " ".join(
                replacements.get(pos, word) for pos, word in enumerate(original.split())
            )
        )
    assert rows_of(drop_near_duplicates(documents(spark, texts)), "doc_id") == [(0,)]


def test_clusters_match_sql_reference_on_sample(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(jobs_sql.NEAR_DUPLICATE_CLUSTERS).fetchall()
    assert_same_rows(rows_of(jobs.near_duplicate_clusters(spark, sample_dir)), expected)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = prose(1, 200)
    expected = [
        (1, text, "a", "b"),
        (3, None, "c", None),
        (4, None, "d", "e"),
        (5, "z", "f", "g"),
        (None, text, "h", "i"),
    ]
    duplicates = [
        expected[0],
        (2, apply_random_edits(text, 1, 1), "j", "k"),
        (5, "y", "l", "m"),
    ]
    docs_df = table(
        spark,
        expected + duplicates,
        "doc_id bigint, text string, row string, component_id string",
    )
    assert_same_rows(rows_of(drop_near_duplicates(docs_df)), expected)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def make_shingle_set(shingles, n_unshared=0):
    return ShingleSet(np.array(shingles), np.array([0]), np.array([True]), n_unshared)


def test_skip_index_applies_position_and_length_filters():
    sets = [
        make_shingle_set(range(size), n_unshared)
        for size, n_unshared in [(100, 5), (100, 6), (89, 0), (90, 0), (112, 0)]
    ]
    assert SkipIndex(sets, Fraction(9, 10)).candidates(
        make_shingle_set(range(100))
    ).tolist() == [0, 3]


def test_overlap_counter_recounts_only_changed_shingles(monkeypatch):
    counter = OverlapCounter(
        [make_shingle_set(range(100)), make_shingle_set(range(2, 101))]
    )
    call_sizes = []
    original_count = counter.count
    monkeypatch.setattr(
        counter,
        "count",
        lambda shingles: call_sizes.append(len(shingles)) or original_count(shingles),
    )
    assert counter.of(np.arange(100)).tolist() == [100, 98]
    assert counter.of(np.arange(1, 101)).tolist() == [99, 99]
    assert call_sizes == [100, 1, 1]


def test_connected_components_on_path_and_star_graphs(spark):
    path = Random(3).sample(range(100), 100)
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(200, 300)),
        (500, 500),
        (None, 1),
        (200, 999),
    ]
    expected = {node: 0 for node in range(1, 100)} | {
        node: 200 for node in (*range(201, 300), 999)
    }
    assert sorted(
        rows_of(connected_components(table(spark, edges, "a int, b int")))
    ) == sorted(expected.items())
