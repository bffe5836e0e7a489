import string

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gaugeline.llm import word_encoding
from gaugeline.llm.tokens import Vocabulary
from gaugeline.llm.word_encoding import LETTERS, UncasedWordEncoder, WordEncoder
from tests.llm.support import EDGE_CASE_TEXTS, generate_random_texts, prose

TEXT_FRAGMENTS = [
    "Word",
    "word",
    "É",
    "H",
    "\u0331",
    "\u0338",
    "'s",
    "'",
    "Σ",
    "İ",
    "ª",
    "×",
    "1",
    "</w>",
    "<|endoftext|>",
]
BATCHES = [
    [],
    [""],
    ["Only", "letters"],
    ["?!", "12"],
    [text or "" for text in EDGE_CASE_TEXTS],
    [
        f"{letter} a{letter} {letter}{letter}b{mark}"
        for letter in LETTERS
        for mark in string.punctuation
    ],
    generate_random_texts(
        [*TEXT_FRAGMENTS, *string.punctuation, *" " * 12, "\n", "\u00a0"], 4_000, 12
    ),
    generate_random_texts([*TEXT_FRAGMENTS, " ", " ", "\x01"], 500, 12),
    [prose(1, 5_000), "a" * 20_000 + "!"],
]


@pytest.mark.parametrize("text_type", [pa.string(), pa.large_string()])
@pytest.mark.parametrize("cache_bytes", [2_000, word_encoding.CACHE_BYTES])
@pytest.mark.parametrize("kind", [WordEncoder, UncasedWordEncoder])
def test_token_ids_match_full_text_encoding_with_cold_and_warm_cache(
    kind, cache_bytes, text_type, monkeypatch
):
    monkeypatch.setattr(word_encoding, "CACHE_BYTES", cache_bytes)
    tokenizer = Tokenizer.from_file(Vocabulary.word_bpe().path)
    encoder = kind(tokenizer)
    for texts in BATCHES * 2:
        ids, offsets = encoder.encode(pa.array(texts, text_type))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets)[1:-1]
        ] == expected
    assert 0 < sum(batch.nbytes for batch in encoder.cache) <= cache_bytes
