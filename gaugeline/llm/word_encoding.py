"""Word-level caching to avoid repeated tokenization. An encoder lasts for the lifetime of its Python worker."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from gaugeline.llm.batches import TokenizedTexts, as_list, lengths_to_offsets

TOKEN_ID = np.dtype("<u4")
CACHE_BYTES = 32 * 2**20
WORDS_PER_CALL = 96
MARKER = " \x01 "
# Latin-1 letters. They are unchanged by Unicode composition, and their lower-case forms are context-independent.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)


class WordEncoder:
    """A caching encoder for tokenizers that split on whitespace and discard it.

    The first ``CACHE_BYTES`` of words and their token ids are cached in Arrow arrays, which use a fifth of the
    memory of a dict. Once the cache is full, uncached words are encoded once per call.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.marker = _encode_ids(tokenizer, MARKER)
        self.cache: list[pa.RecordBatch] = []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        words = TokenizedTexts.of(texts)
        _, byte_offsets, content = (
            self.ids_of(words.vocabulary).take(words.codes).buffers()
        )
        offsets = (
            np.frombuffer(byte_offsets, np.int64)[words.offsets] // TOKEN_ID.itemsize
        )
        return np.frombuffer(content, TOKEN_ID, count=offsets[-1]), offsets

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. ``words`` must be distinct."""
        cached = pa.Table.from_batches(
            self.cache, pa.schema({"word": words.type, "ids": pa.large_binary()})
        )
        indices = pc.index_in(cached["word"], words)
        hits = indices.drop_null().to_numpy()
        is_new = np.ones(len(words), bool)
        is_new[hits] = False

        new_words = words.filter(is_new)
        new_ids = self.ids_of_new(new_words)
        if (
            len(new_words)
            and cached.nbytes + new_words.nbytes + new_ids.nbytes <= CACHE_BYTES
        ):
            self.cache.append(pa.record_batch([new_words, new_ids], cached.schema))
        return _scatter(
            [*cached["ids"].filter(indices.is_valid()).chunks, new_ids],
            [hits, np.flatnonzero(is_new)],
        )

    def ids_of_new(self, words: pa.Array) -> pa.Array:
        """Encode uncached words in marker-delimited batches, which is much faster than encoding them individually."""
        parts = [pa.array([], pa.large_binary())]
        for batch in _batch_words(words):
            ids = _encode_ids(self.tokenizer, MARKER.join([*batch, ""]))
            ends = (
                np.flatnonzero(ids == self.marker[0]) if len(self.marker) == 1 else []
            )
            if len(ends) == len(batch):
                parts.append(
                    _split_ids(np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)
                )
            else:
                parts.append(
                    pa.array(
                        [_encode_ids(self.tokenizer, word).tobytes() for word in batch],
                        pa.large_binary(),
                    )
                )
        return pa.concat_arrays(parts)


class UncasedWordEncoder(WordEncoder):
    """An encoder for byte-level BPE that lower-cases, splits letters from punctuation, and uses an end-of-word suffix.

    "Word", "word," and "word." share the ids of "word". That form is already normalised and split, so it is passed
    directly to the model. Words with anything but ``LETTERS`` and trailing punctuation fall back to the full tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        self.bare = Tokenizer(tokenizer.model)
        self.bare.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        vocab = self.bare.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self.ends_word[
            [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
        ] = True

    def ids_of(self, words: pa.Array) -> pa.Array:
        stripped = pc.ascii_rtrim(words, string.punctuation)
        is_alpha = _is_alphabetic(stripped)
        base_words = pc.if_else(is_alpha, pc.utf8_lower(stripped), words)
        suffixes = pc.if_else(is_alpha, pc.utf8_ltrim(words, LETTERS), "")
        parts = pa.concat_arrays([base_words, suffixes]).dictionary_encode()
        ids = super().ids_of(parts.dictionary).take(parts.indices)
        return pc.binary_join_element_wise(
            ids[: len(words)], ids[len(words) :], pa.scalar(b"", ids.type)
        )

    def ids_of_new(self, words: pa.Array) -> pa.Array:
        is_alpha = _is_alphabetic(words).to_numpy(zero_copy_only=False)
        encoded = (
            _encode_ids(self.bare, " ".join(batch))
            for batch in _batch_words(words.filter(is_alpha))
        )
        ids = np.concatenate([np.empty(0, TOKEN_ID), *encoded])
        alpha_ids = _split_ids(
            ids, np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)
        )
        fallback_ids = super().ids_of_new(words.filter(~is_alpha))
        return _scatter(
            [alpha_ids, fallback_ids],
            [np.flatnonzero(is_alpha), np.flatnonzero(~is_alpha)],
        )


def _is_alphabetic(words: pa.Array) -> pa.Array:
    return pc.match_substring_regex(words, f"^[{LETTERS}]+$")


def _batch_words(words: pa.Array) -> Iterator[list[str]]:
    word_list = as_list(words)
    return (
        word_list[start : start + WORDS_PER_CALL]
        for start in range(0, len(word_list), WORDS_PER_CALL)
    )


def _encode_ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    """Encode one text using the batch API, the only one that can skip computing token offsets."""
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, TOKEN_ID
    )


def _split_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * TOKEN_ID.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def _scatter(values: list[pa.Array], indices: list[np.ndarray]) -> pa.Array:
    """Return one array with each value at its target index. Together, ``indices`` must be a permutation of 0..n-1."""
    target_indices = np.concatenate(indices)
    source_indices = np.empty(len(target_indices), np.int32)
    source_indices[target_indices] = np.arange(len(target_indices))
    return pa.concat_arrays(values).take(source_indices)
