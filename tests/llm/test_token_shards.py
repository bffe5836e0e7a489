import os
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaugeline.llm import jobs
from gaugeline.llm.token_shards import TokenShards
from gaugeline.llm.tokens import Vocabulary, with_token_counts
from gaugeline.llm.wavelet import WaveletMatrix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_to_texts,
    documents,
    generate_random_texts,
    prose,
    read_document_texts,
    table,
)
from tests.support import rows_of

EDGE_CASE_FRAGMENTS = [
    "a",
    "H",
    "\u0331",
    "'s",
    " ",
    "\n",
    "\u00a0",
    "Σ",
    "1",
    "?!",
    "<|endoftext|>",
    "日本",
    "\x01",
]


def encoder(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary.path)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]


@settings(deadline=None)
@given(
    st.sampled_from([0, 1, 63, 64, 511, 512, 513, 1500]),
    st.sampled_from([1, 2, 5, 256, 70_000]),
    st.integers(0, 9),
)
def test_wavelet_matrix_queries_match_numpy(length, upper_bound, seed):
    values = np.random.default_rng(seed).integers(0, upper_bound, length)
    matrix = WaveletMatrix.of(values)
    queries = np.array([0, 1, upper_bound, 2**20, *values[:3]])
    assert (
        matrix.values().tolist()
        == matrix.access(np.arange(length)).tolist()
        == values.tolist()
    )
    start, end = length // 3, length - length // 4
    assert matrix.count(queries, start, end).tolist() == [
        (values[start:end] == value).sum() for value in queries
    ]
    assert all(
        matrix.locate(value).tolist() == np.flatnonzero(values == value).tolist()
        for value in queries.tolist()
    )


def test_shards_round_trip_documents_and_support_token_queries(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(EDGE_CASE_FRAGMENTS, 200, 12),
        *map(prose, range(30)),
        prose(99, 50_000),
    ]
    rows = [
        (None, "no id"),
        *enumerate(texts),
        (900, "same"),
        (900, "same"),
        (900, "tied"),
    ]
    shards = TokenShards(spark, str(tmp_path / "shards"))
    encode = encoder(Vocabulary.word_bpe())
    docs_df = table(
        spark,
        [(*row, "old") for row in rows],
        "doc_id bigint, text string, part string",
    )
    shards.write(docs_df, Vocabulary.word_bpe(), shard_tokens=700)

    tokens = [
        (doc_id, *token) for doc_id, text in rows for token in enumerate(encode(text))
    ]
    actual_rows = sorted(shards.documents().collect(), key=lambda row: row.start)
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual_rows
    ] == [(i, encode(t)) for i, t in rows]
    assert [row.start for row in actual_rows] == [
        pos for pos, token in enumerate(tokens) if token[1] == 0
    ]
    assert (
        len(list(tmp_path.glob("shards/*.zstd.parquet")))
        == spark.read.parquet(shards.path).count()
        > 8
    )

    assert sorted(rows_of(shards.tokens_between(650, 2500))) == [
        (pos, *tokens[pos]) for pos in range(650, 2500)
    ]
    counts = Counter(token[2] for token in tokens)
    query_tokens = [1, counts.most_common(1)[0][0], 49_406, 10**6]
    assert dict(rows_of(shards.counts(query_tokens))) == {
        token: counts[token] for token in query_tokens
    }
    end_tokens = [
        (pos, *token[:2]) for pos, token in enumerate(tokens) if token[2] == 1
    ]
    assert sorted(rows_of(shards.occurrences(1))) == end_tokens


def test_empty_input_writes_no_shards(spark, tmp_path):
    shards = TokenShards(spark, str(tmp_path / "shards"))
    shards.write(documents(spark, []), Vocabulary.word_bpe())
    assert shards.documents().collect() == []


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_counts_match_reference_tokenizer(spark, name, by_word):
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name), 1, by_word)
    texts = [*EDGE_CASE_TEXTS, prose(1)]
    encode = encoder(vocabulary)
    counts = apply_to_texts(
        lambda df: with_token_counts(df, vocabulary), spark, texts, "n_tokens"
    )
    assert counts == [len(encode(text)) for text in texts]


def test_shard_checksums_match_reference_on_sample(spark, sample_dir):
    expected = []
    start = 0
    encode = encoder(Vocabulary.word_bpe())
    for doc_id, text in sorted(read_document_texts(sample_dir).items()):
        ids = np.array(encode(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(rows_of(jobs.token_shard_checksums(spark, sample_dir))) == expected
