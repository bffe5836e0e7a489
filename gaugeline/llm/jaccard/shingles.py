"""Convert texts to sets of word shingles, each represented by a 64-bit hash."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from gaugeline.llm.batches import (
    TokenizedTexts,
    as_list,
    group_values_by_row,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)

# Fibonacci hashing constant: the odd integer nearest to 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: Column | str, width: int, fraction: float = 1.0) -> Column:
    """Return the text's sorted, distinct shingle hashes that fall in the lowest ``fraction`` of the hash range."""
    max_hash = min(2**63 - 1, int(fraction * 2**64) - 2**63)
    return map_texts(
        lambda texts: _build_shingle_sets(texts, width, max_hash), text, "array<bigint>"
    )


def set_summary(text: Column | str, width: int) -> Column:
    """Return the ``size`` of the text's shingle set and a 128-bit ``digest`` that is identical for equal sets."""

    def summarize(texts: pa.Array) -> pa.Array:
        sets = _build_shingle_sets(texts, width, 2**63 - 1)
        hashes = sets.values.to_numpy()
        offsets = sets.offsets.to_numpy()
        digests = pa.array(
            [
                xxhash.xxh3_128_digest(hashes[start:end])
                for start, end in pairwise(offsets)
            ],
            pa.binary(),
        )
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(offsets), pa.int64()), digests], ["size", "digest"]
        )

    return map_texts(summarize, text, "struct<size: bigint, digest: binary>")


def _build_shingle_sets(texts: pa.Array, width: int, max_hash: int) -> pa.Array:
    hashes, counts = _hash_shingles(TokenizedTexts.of(pc.ascii_lower(texts)), width)
    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        hashes[start:end].sort()
    row_indices = np.repeat(np.arange(len(texts)), counts)
    keep_mask = hashes <= max_hash
    keep_mask[1:] &= (hashes[1:] != hashes[:-1]) | (row_indices[1:] != row_indices[:-1])
    return group_values_by_row(
        row_indices.compress(keep_mask), hashes.compress(keep_mask), len(texts)
    )


def _hash_shingles(tokens: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in text order and the shingle count per text. Short texts are padded to one shingle."""
    vocabulary = as_list(tokens.vocabulary.cast(pa.large_binary()))
    token_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    offsets = lengths_to_offsets(np.maximum(tokens.counts, width))
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], tokens.counts)] = token_hashes[tokens.codes]

    hashes = np.zeros(offsets[-1], np.uint64)
    for step in range(width):
        hashes += padded[step : step + len(hashes)]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    counts = np.minimum(tokens.counts, np.maximum(tokens.counts - width + 1, 1))
    return hashes[concat_ranges(offsets[:-1], counts)].view(np.int64), counts
