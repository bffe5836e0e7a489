"""Per-task similarity join: compare a bounded block of sets with itself or with one other block."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from gaugeline.llm.batches import concat_ranges

LINKS_SCHEMA = "set_id bigint, root bigint, links bigint"
HALF_WORD_BITS = 32


@dataclass(frozen=True)
class ShingleSet:
    """A shingle set with its prefix filter metadata.

    ``prefix`` holds the set's rarest shared shingles in global order; ``private`` counts the unshared shingles that
    precede them. ``owned`` flags the prefix shingles whose posting list belongs to this tile's cell.
    """

    shingles: np.ndarray
    prefix: np.ndarray
    owned: np.ndarray
    private: int

    @property
    def positions(self) -> np.ndarray:
        return self.private + np.arange(len(self.prefix))


class SkipIndex:
    """Inverted index over prefixes. Each posting list has one block per set size, sorted by shingle position.

    All sets in a block require the same overlap with a probe. Once a posting's position is too high to reach that
    overlap, the rest of the block is skipped.
    """

    def __init__(self, sets: list[ShingleSet], threshold: Fraction) -> None:
        self.threshold = threshold
        self.set_count = len(sets)
        set_indices = np.repeat(np.arange(len(sets)), [len(s.prefix) for s in sets])
        sizes = np.array([len(s.shingles) for s in sets])[set_indices]
        self.shingles, list_ids = np.unique(
            np.concatenate([s.prefix for s in sets]), return_inverse=True
        )
        self.blocks, block_ids = np.unique(
            (list_ids << HALF_WORD_BITS) + sizes, return_inverse=True
        )
        postings = (block_ids << HALF_WORD_BITS) + np.concatenate(
            [s.positions for s in sets]
        )
        order = np.argsort(postings)
        self.entries = postings[order]
        self.owners = set_indices[order]

    def candidates(self, probe: ShingleSet) -> np.ndarray:
        """Return the indices of candidate matches for ``probe`` whose first common shingle is owned by this cell.

        A pair can occur in several cells. The ownership rule ensures that exactly one of them processes it.
        """
        size, (numer, denom) = len(probe.shingles), self.threshold.as_integer_ratio()
        list_ids = self.shingles.searchsorted(probe.prefix)
        in_index = self.shingles.take(list_ids, mode="clip") == probe.prefix
        min_size = -(-size * numer // denom)
        max_sizes = (size - probe.positions) * (numer + denom) // numer - size
        first_blocks = self.blocks.searchsorted((list_ids << HALF_WORD_BITS) + min_size)
        block_counts = (
            np.maximum(
                self.blocks.searchsorted(
                    (list_ids << HALF_WORD_BITS) + max_sizes, "right"
                )
                - first_blocks,
                0,
            )
            * in_index
        )

        block_ids = concat_ranges(first_blocks, block_counts)
        sizes = self.blocks[block_ids] % 2**HALF_WORD_BITS
        max_positions = sizes + (size + sizes) * -numer // (numer + denom)
        starts = self.entries.searchsorted(block_ids << HALF_WORD_BITS)
        lengths = np.maximum(
            self.entries.searchsorted(
                (block_ids << HALF_WORD_BITS) + max_positions, "right"
            )
            - starts,
            0,
        )

        first_match = np.full(self.set_count, len(probe.prefix))
        prefix_indices = (
            np.arange(len(probe.prefix)).repeat(block_counts).repeat(lengths)
        )
        np.minimum.at(
            first_match, self.owners[concat_ranges(starts, lengths)], prefix_indices
        )
        return np.flatnonzero(np.append(probe.owned, False)[first_match])


class OverlapCounter:
    """Compute exact overlaps between successive probes and the indexed sets.

    If a probe is similar to the previous one, the overlaps are updated incrementally from the shingles that differ.
    """

    def __init__(self, sets: list[ShingleSet]) -> None:
        shingles = np.concatenate([s.shingles for s in sets])
        order = np.argsort(shingles)
        self.shingles = shingles[order]
        self.owners = np.repeat(np.arange(len(sets)), [len(s.shingles) for s in sets])[
            order
        ]
        self.last_shingles = np.empty(0, np.int64)
        self.last_answers = np.zeros(len(sets), np.int64)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        added = np.setdiff1d(shingles, self.last_shingles, assume_unique=True)
        removed = np.setdiff1d(self.last_shingles, shingles, assume_unique=True)
        if len(added) + len(removed) < len(shingles):
            overlaps = self.last_answers + self.count(added) - self.count(removed)
        else:
            overlaps = self.count(shingles)
        self.last_shingles, self.last_answers = shingles, overlaps
        return overlaps

    def count(self, shingles: np.ndarray) -> np.ndarray:
        """Count how many of ``shingles`` each indexed set contains."""
        starts = self.shingles.searchsorted(shingles)
        posting_indices = concat_ranges(
            starts, self.shingles.searchsorted(shingles, "right") - starts
        )
        return np.bincount(
            self.owners[posting_indices], minlength=len(self.last_answers)
        )


def link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the component root (smallest set ID) and matching document count for each set with matches in this tile.

    The output size is linear in the number of sets, regardless of how many pairs are similar. Links within
    a clique are excluded because they are already known.
    """
    tile = tile.sort_by(
        [("block", "ascending"), ("set_id", "ascending")]
    ).combine_chunks()
    ids, sizes, copies = (
        tile[name].to_numpy() for name in ("set_id", "size", "copies")
    )
    sets = _to_shingle_sets(tile)
    cliques = (
        tile["clique"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    num_indexed = int((tile["block"].to_numpy() == low_block).sum())
    roots = ids.copy()
    link_counts = np.zeros(len(ids), np.int64)

    if num_indexed:
        numer, denom = threshold.as_integer_ratio()
        index = SkipIndex(sets[:num_indexed], threshold)
        overlap_counter = OverlapCounter(sets[:num_indexed])
        for probe in range(1 if low_block == high_block else num_indexed, len(sets)):
            candidates = index.candidates(sets[probe])
            candidates = candidates[
                (candidates < probe)
                & ((cliques[candidates] != cliques[probe]) | (cliques[probe] < 0))
            ]
            if len(candidates):
                overlaps = overlap_counter.of(sets[probe].shingles)[candidates]
                matches = candidates[
                    overlaps * denom
                    >= (sizes[probe] + sizes[candidates] - overlaps) * numer
                ]
                link_counts[matches] += copies[probe]
                link_counts[probe] += copies[matches].sum()
                roots_to_merge = np.unique(roots[np.append(matches, probe)])
                roots[np.isin(roots, roots_to_merge, kind="sort")] = roots_to_merge[0]
    return pa.table({"set_id": ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _to_shingle_sets(tile: pa.Table) -> list[ShingleSet]:
    columns = [
        [values.values.to_numpy(zero_copy_only=False) for values in tile[name]]
        for name in ("shingles", "prefix", "owned")
    ]
    return [
        ShingleSet(*fields) for fields in zip(*columns, tile["private"].to_pylist())
    ]
