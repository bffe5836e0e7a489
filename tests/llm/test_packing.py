from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gaugeline.llm.packing import optimal_bucket_lengths, pack_sequences
from tests.llm.support import table
from tests.support import rows_of

LENGTHS_SCHEMA = "doc_id bigint, n_tokens bigint, bucket string, token_start string"


def total_padding(histogram, bucket_lengths):
    return sum(
        count * (min(size for size in bucket_lengths if size >= length) - length)
        for length, count in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_bucket_lengths_minimize_padding(histogram, max_buckets):
    candidates = [
        (*subset, max(histogram))
        for count in range(max_buckets)
        for subset in combinations(histogram, count)
    ]
    lengths = optimal_bucket_lengths(histogram, max_buckets)
    assert len(lengths) <= max_buckets and lengths == sorted(set(lengths))
    assert total_padding(histogram, lengths) == min(
        total_padding(histogram, candidate) for candidate in candidates
    )


def test_packs_each_token_once_and_fills_batches(spark):
    rng = Random(1)
    lengths = [
        (doc_id, rng.choice([7, 7, rng.randint(1, 90)])) for doc_id in range(600)
    ]
    lengths += [(None, 5), (600, None), (601, 0), (602, 5_000), (603, 64), (603, 64)]
    docs_df = table(spark, [(*row, "old", "old") for row in lengths], LENGTHS_SCHEMA)
    packed = pack_sequences(
        docs_df, max_length=32, buckets=4, token_budget=100
    ).collect()

    chunks = [
        (doc_id, start, min(32, total - start))
        for doc_id, total in lengths
        for start in range(0, total or 0, 32)
    ]
    assert Counter(row[:3] for row in packed) == Counter(chunks)
    bucket_lengths = optimal_bucket_lengths(Counter(chunk[2] for chunk in chunks), 4)

    batches = defaultdict(list)
    for row in packed:
        assert (
            row.padded_length
            == bucket_lengths[row.bucket]
            == min(size for size in bucket_lengths if size >= row.n_tokens)
        )
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, rows in batches.items():
        (length,) = {row.padded_length for row in rows}
        assert (
            sorted(row.slot for row in rows) == list(range(len(rows)))
            and len(rows) * length <= 100
        )
        last_batch_in_bucket = max(
            row.batch_id for row in packed if row.padded_length == length
        )
        assert len(rows) == 100 // length or batch_id == last_batch_in_bucket


def test_batches_are_independent_of_input_partitioning(spark):
    docs_df = table(
        spark,
        [(doc_id, 1 + doc_id % 3, "", "") for doc_id in range(50)],
        LENGTHS_SCHEMA,
    )
    assert sorted(rows_of(pack_sequences(docs_df, 4, 2, 8))) == sorted(
        rows_of(pack_sequences(docs_df.coalesce(1), 4, 2, 8))
    )


def test_empty_input_returns_no_batches(spark):
    assert pack_sequences(table(spark, [], LENGTHS_SCHEMA)).collect() == []


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(ValueError, match="budget"):
        pack_sequences(table(spark, [], LENGTHS_SCHEMA), max_length=9, token_budget=8)
