"""Compile multiple regular expressions into a single minimal DFA over bytes.

The DFA is built for the reversed patterns and scans the text backwards. Its state at each byte
then identifies the patterns with a match that *starts* there, as required for leftmost matching.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from re import _parser as syntax
from typing import NamedTuple

import numpy as np

SEPARATOR = 0xFF  # Never occurs in UTF-8 and matches no pattern, so it can safely delimit texts.
ALL_BYTES = frozenset(range(SEPARATOR))
MAX_STATES = 50_000
LANE_BYTES = 256


@dataclass(frozen=True)
class Automaton:
    """A DFA: ``transitions[state, byte_classes[byte]]`` is the next state; ``accepts[state]`` flags matched patterns."""

    byte_classes: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray
    initial: int

    @classmethod
    def compile(cls, patterns: Sequence[bytes]) -> Automaton:
        """Compile ``patterns`` into a minimal DFA.

        Supports literals, character sets, ranges, groups, alternation, quantifiers and ``(?i:...)``. Anchors and
        lookarounds are treated as always matching, so patterns that use them yield a superset of the match starts.
        """
        nfa = _GlushkovAutomaton()
        fragments = [
            nfa.sequence(tree, bool(tree.state.flags & re.I))
            for tree in map(syntax.parse, patterns)
        ]
        if any(frag.optional for frag in fragments):
            raise ValueError("a pattern matches the empty text")
        byte_masks = [
            sum(1 << pos for pos, byte_set in enumerate(nfa.bytes) if byte in byte_set)
            for byte in range(256)
        ]
        class_masks = sorted(set(byte_masks))
        subsets, transitions = _determinize(
            nfa.before, reduce(or_, (frag.last for frag in fragments), 0), class_masks
        )
        accepts = np.array(
            [[bool(subset & frag.first) for frag in fragments] for subset in subsets]
        )

        groups = _find_equivalent_states(transitions, accepts)
        canonical = np.unique(groups, return_index=True)[1]
        byte_classes = np.array(
            [class_masks.index(mask) for mask in byte_masks], np.uint8
        )
        return cls(
            byte_classes,
            groups[transitions[canonical]].astype(np.int32),
            accepts[canonical],
            int(groups[0]),
        )

    def match_starts(self, content: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the match start offsets in ascending order and the pattern index of each match."""
        states = self._run(np.frombuffer(content, np.uint8)[::-1])[::-1]
        offsets = np.flatnonzero(self.accepts.any(axis=1).take(states))
        offset_indices, pattern_indices = np.nonzero(self.accepts[states[offsets]])
        return offsets[offset_indices], pattern_indices

    def _run(self, content: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that are scanned in lockstep, each from the initial state. If the previous
        lane ends in a different state, the lane's leading states are recomputed until the two runs converge.
        """
        padded = np.pad(
            content,
            (0, LANE_BYTES - len(content) % LANE_BYTES),
            constant_values=SEPARATOR,
        )
        classes = self.byte_classes.take(padded)
        steps = np.ascontiguousarray(classes.reshape(-1, LANE_BYTES).T)
        lanes = np.empty(steps.shape, np.int32)
        current = np.full(steps.shape[1], self.initial, np.int32)
        for step, column in enumerate(steps):
            current = lanes[step] = self.transitions.take(
                current * self.transitions.shape[1] + column
            )
        states = lanes.T.ravel()

        corrected_end = 0
        for pos in (
            (np.flatnonzero(current[:-1] != self.initial) + 1) * LANE_BYTES
        ).tolist():
            pos = max(pos, corrected_end)
            while (
                pos < len(states)
                and (state := self.transitions[states[pos - 1], classes[pos]])
                != states[pos]
            ):
                states[pos] = state
                corrected_end = pos = pos + 1
        return states[: len(content)]


class _Fragment(NamedTuple):
    """A subexpression's first and last positions, as bitsets, and whether it matches the empty string."""

    first: int = 0
    last: int = 0
    optional: bool = True


class _GlushkovAutomaton:
    """Glushkov NFA with one state per byte-consuming position in a pattern."""

    def __init__(self) -> None:
        self.bytes: list[frozenset[int]] = []
        self.before: list[int] = []

    def sequence(self, items, ignore_case: bool) -> _Fragment:
        return reduce(
            self._then,
            (self._item(str(opcode), value, ignore_case) for opcode, value in items),
            _Fragment(),
        )

    def _item(self, opcode: str, value, ignore_case: bool) -> _Fragment:
        if opcode in ("AT", "ASSERT", "ASSERT_NOT"):
            return _Fragment()
        if opcode == "SUBPATTERN":
            _, flags_on, flags_off, items = value
            return self.sequence(
                items, bool(ignore_case or flags_on & re.I) and not flags_off & re.I
            )
        if opcode == "BRANCH":
            firsts, lasts, optionals = zip(
                *(self.sequence(items, ignore_case) for items in value[1])
            )
            return _Fragment(reduce(or_, firsts), reduce(or_, lasts), any(optionals))
        if opcode in ("MAX_REPEAT", "MIN_REPEAT"):
            return self._repeat(*value, ignore_case)
        self.bytes.append(_byte_set(opcode, value, ignore_case))
        self.before.append(0)
        position_mask = 1 << len(self.bytes) - 1
        return _Fragment(position_mask, position_mask, False)

    def _repeat(
        self, min_count: int, max_count: int, items, ignore_case: bool
    ) -> _Fragment:
        unbounded = max_count == syntax.MAXREPEAT
        copies = [
            self.sequence(items, ignore_case)
            for _ in range(max(min_count, 1) if unbounded else max_count)
        ]
        if unbounded:
            self._then(copies[-1], copies[-1])
        copies[min_count:] = [
            copy._replace(optional=True) for copy in copies[min_count:]
        ]
        return reduce(self._then, copies, _Fragment())

    def _then(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for position in _iter_set_bits(right.first):
            self.before[position] |= left.last
        return _Fragment(
            left.first | (right.first if left.optional else 0),
            right.last | (left.last if right.optional else 0),
            left.optional and right.optional,
        )


def _byte_set(opcode: str, value, ignore_case: bool) -> frozenset[int]:
    if opcode == "IN":
        parts = [
            _byte_set(str(op), arg, ignore_case)
            for op, arg in value
            if str(op) != "NEGATE"
        ]
        return (
            ALL_BYTES.difference(*parts)
            if len(parts) < len(value)
            else frozenset().union(*parts)
        )
    if opcode == "NOT_LITERAL":
        return ALL_BYTES - _byte_set("LITERAL", value, ignore_case)
    if opcode not in ("LITERAL", "RANGE"):
        raise ValueError(
            f"the automaton does not support {opcode}; write out the bytes that are meant"
        )
    matched_bytes = bytes(
        [value] if opcode == "LITERAL" else range(value[0], value[1] + 1)
    )
    return ALL_BYTES.intersection(
        matched_bytes + matched_bytes.swapcase() if ignore_case else matched_bytes
    )


def _iter_set_bits(bit_set: int) -> Iterator[int]:
    while bit_set:
        yield (bit_set & -bit_set).bit_length() - 1
        bit_set &= bit_set - 1


def _determinize(
    successors: list[int], start_mask: int, class_masks: list[int]
) -> tuple[list[int], np.ndarray]:
    """Run the subset construction. ``start_mask`` is reachable from every state because matching is unanchored."""
    subsets, state_ids, transitions = [0], {0: 0}, []
    for subset in subsets:
        reachable = reduce(
            or_,
            (successors[position] for position in _iter_set_bits(subset)),
            start_mask,
        )
        for mask in class_masks:
            if state_ids.setdefault(reachable & mask, len(subsets)) == len(subsets):
                subsets.append(reachable & mask)
        transitions.append([state_ids[reachable & mask] for mask in class_masks])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                "the patterns need too many states; replace counted repeats by a least length"
            )
    return subsets, np.array(transitions)


def _find_equivalent_states(transitions: np.ndarray, accepts: np.ndarray) -> np.ndarray:
    """Return the equivalence class ID of each state, using Moore's partition refinement."""
    groups = np.unique(accepts, axis=0, return_inverse=True)[1]
    while True:
        refined_groups = np.unique(
            np.column_stack([groups, groups[transitions]]), axis=0, return_inverse=True
        )[1]
        if refined_groups.max() == groups.max():
            return groups
        groups = refined_groups
