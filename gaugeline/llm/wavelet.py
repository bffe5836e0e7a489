"""The wavelet matrix of Claude, Navarro and Ordóñez (2015): an integer sequence stored as bit planes.

Each plane holds one bit of every value, most significant first. Between planes the values are stably partitioned
by that bit, so a top-down traversal with rank reads a value, and a bottom-up traversal with select locates it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WORD_BITS = 64
BLOCK_WORDS = 8
BLOCK_BITS = WORD_BITS * BLOCK_WORDS


@dataclass(frozen=True)
class BitPlane:
    """A bit vector in 512-bit blocks, with the cumulative popcount before each block. All operations are vectorised."""

    blocks: np.ndarray
    ones_before: np.ndarray
    length: int

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        packed = np.packbits(bits, bitorder="little")
        padding = (len(bits) // BLOCK_BITS + 1) * BLOCK_BITS // 8 - len(packed)
        blocks = np.pad(packed, (0, padding)).view("<u8").reshape(-1, BLOCK_WORDS)
        ones = np.cumsum(np.bitwise_count(blocks).sum(axis=1))
        return cls(blocks, np.insert(ones, 0, 0).astype("<u4"), len(bits))

    @classmethod
    def from_bytes(cls, bits: bytes, ranks: bytes, length: int) -> BitPlane:
        return cls(
            np.frombuffer(bits, "<u8").reshape(-1, BLOCK_WORDS),
            np.frombuffer(ranks, "<u4"),
            length,
        )

    @property
    def zeros(self) -> int:
        return self.length - int(self.ones_before[-1])

    def unpacked(self) -> np.ndarray:
        return np.unpackbits(
            self.blocks.view(np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self.blocks.view(np.uint8).ravel()[positions // 8] >> positions % 8 & 1

    def rank(self, bits: np.ndarray | int, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of the bit before each end position."""
        block = ends // BLOCK_BITS
        widths = np.clip(
            (ends % BLOCK_BITS)[:, None] - WORD_BITS * np.arange(BLOCK_WORDS),
            0,
            WORD_BITS,
        )
        masks = np.array([2**width - 1 for width in range(WORD_BITS + 1)], np.uint64)[
            widths
        ]
        ones = self.ones_before[block] + np.bitwise_count(
            self.blocks[block] & masks
        ).sum(axis=1, dtype=np.int64)
        return np.where(bits, ones, ends - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the nth occurrence of ``bit`` for each zero-based n in ``ranks``."""
        ones = self.ones_before[:-1].astype(np.int64)
        block_ranks = ones if bit else BLOCK_BITS * np.arange(len(ones)) - ones
        block = np.searchsorted(block_ranks, ranks, side="right") - 1
        unique_blocks, inverse = np.unique(block, return_inverse=True)
        matches = np.flatnonzero(
            np.unpackbits(self.blocks[unique_blocks].view(np.uint8), bitorder="little")
            == bit
        )
        offsets = matches[
            np.searchsorted(matches, inverse * BLOCK_BITS) + ranks - block_ranks[block]
        ]
        return block * BLOCK_BITS + offsets % BLOCK_BITS

    def descend(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map the positions of values with the given bits to their positions in the next plane."""
        return self.rank(bits, positions) + bits * self.zeros


@dataclass(frozen=True)
class WaveletMatrix:
    planes: list[BitPlane]

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        """Build a matrix with one plane per bit of the maximum value."""
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        planes = []
        for shift in reversed(range(max_value.bit_length())):
            bits = values & 1 << shift != 0
            planes.append(BitPlane.of(bits))
            values = np.concatenate([values.compress(~bits), values.compress(bits)])
        return cls(planes)

    def __len__(self) -> int:
        return self.planes[0].length

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting the partitions from the last plane to the first."""
        values = np.zeros(len(self), np.min_scalar_type(2 ** len(self.planes) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.unpacked()
            restored = np.empty_like(values)
            restored[np.flatnonzero(~bits)] = values[: plane.zeros]
            restored[np.flatnonzero(bits)] = values[plane.zeros :] | 1 << shift
            values = restored
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            values = 2 * values + bits
            positions = plane.descend(bits, positions)
        return values

    def count(
        self, values: np.ndarray, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Count the occurrences of each value in the range ``[start, end)``."""
        starts, ends = self._runs(values, start, len(self) if end is None else end)
        return ends - starts

    def locate(self, value: int) -> np.ndarray:
        """Return the positions of ``value`` in ascending order."""
        (start,), (end,) = self._runs(np.array([value]), 0, len(self))
        positions = np.arange(start, end)
        for shift, plane in enumerate(reversed(self.planes)):
            bit = value >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _runs(
        self, values: np.ndarray, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds of each value's run after the final partition, where equal values are contiguous."""
        starts = np.full(len(values), start)
        ends = np.where(values >> len(self.planes) == 0, end, start)
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bits = values >> shift & 1
            starts = plane.descend(bits, starts)
            ends = plane.descend(bits, ends)
        return starts, ends
