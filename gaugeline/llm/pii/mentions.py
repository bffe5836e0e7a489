"""Build the graph that the conditional random field (CRF) labels from a batch of texts.

Only words with an initial capital, a digit or an at sign become nodes; all others are treated as non-entities.
*Chain* edges link adjacent nodes. *Skip* edges link each node to its first match in the document: the same word
ignoring case and possessives, or a number with the same last four digits. The edge count is linear in text length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugeline.llm.batches import TokenizedTexts, lengths_to_offsets, concat_ranges
from gaugeline.llm.pii.crf import Graph
from gaugeline.llm.pii.patterns import BASE_KINDS
from gaugeline.llm.spans import Span

LABELS = ("other", *BASE_KINDS, "name")
OPENERS = "\"'([{<“‘«¿¡"
CLOSERS = "\"')]}>”’».,;:!?"

# Word shape regex -> allowed entity kinds. Each word is assigned the first shape it matches.
SHAPES = {
    r"^\p{Lu}$": ("name",),
    r"^\p{Lu}[\p{Lu}'’-]+$": ("name",),
    r"^\p{Lu}[\pL\pM'’-]+$": ("name",),
    r"^[^@]+@[^@]+$": ("email",),
    r"^[0-9a-fA-F]{1,4}(:[0-9a-fA-F]{0,4}){3,7}$": ("ip",),
    r"^\+?\d{1,2}$": ("phone",),
    r"^\d{3,4}$": ("phone", "card"),
    r"^\+?\d{5,12}$": ("phone", "card"),
    r"^\d{13,19}$": ("phone", "card"),
    r"^\+?\d[\d()./-]{4,20}\d$": ("phone", "card", "ip"),
    r"[\d@]": BASE_KINDS,
}
RULED_OUT_SCORE = -200

# Cue words that precede PII. The first two rows may be abbreviations, whose trailing period does not end a sentence.
CUES = (
    "mr mrs ms miss dr prof herr frau monsieur madame mme señor señora sr sra",
    "phone telephone tel mobile fax call dial telefon téléphone teléfono",
    "name named author signed patient heiße m'appelle llamo",
    "dear hello hi regards sincerely thanks hallo bonjour cordialement hola estimado estimada",
    "card visa mastercard amex kreditkarte tarjeta",
    "ip ipv6",
    "email e-mail mail",
)
ABBREVIATED_CUES = 2

# Filler words allowed between a cue and its entity, and commonly capitalized words that are not names.
FILLERS = (
    "is was at on in by me us him her no number address ending ends with ist est es"
)
COMMON_WORDS = (
    "a all an and but customer everyone friends he i it madam my our please reader she sir team that the there they "
    "this we world you your monday tuesday wednesday thursday friday saturday sunday der die das le la les el los"
)
MAX_FILLERS = 3
FILLER, COMMON = len(CUES) + 1, len(CUES) + 2

# Feature index layout: no feature; prior per (shape, repeated, chained); word list hit; pattern kind; (cue, shape).
PRIOR_OFFSET = 1
WORD_LIST_OFFSET = PRIOR_OFFSET + 4 * len(SHAPES)
PATTERN_OFFSET = WORD_LIST_OFFSET + 1
CUE_OFFSET = PATTERN_OFFSET + len(BASE_KINDS)
FEATURE_COUNT = CUE_OFFSET + len(CUES) * len(SHAPES)


def weight_bounds() -> tuple[np.ndarray, np.ndarray]:
    """Return the lower and upper bounds of each unary weight. Only pattern and cue weights can be positive."""
    lower, upper = np.zeros((2, len(LABELS), FEATURE_COUNT))
    lower[1:, PRIOR_OFFSET:], upper[1:, PATTERN_OFFSET:] = -30, 30
    for shape, kinds in enumerate(SHAPES.values()):
        excluded = [LABELS.index(kind) for kind in LABELS[1:] if kind not in kinds]
        offset = PRIOR_OFFSET + 4 * shape
        lower[excluded, offset : offset + 4] = upper[excluded, offset : offset + 4] = (
            RULED_OUT_SCORE
        )
    return lower, upper


@dataclass(frozen=True)
class Mentions:
    """The graph nodes for a batch of texts. ``starts`` and ``ends`` are code point offsets into the whole batch."""

    graph: Graph
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, base: list[list[Span]]) -> Mentions:
        words = TokenizedTexts.of(texts)
        lexicon = _Lexicon(words.vocabulary)
        word_starts, line_starts, text_starts = _locate_words(texts, words)
        nodes = np.flatnonzero((lexicon.shapes >= 0)[words.codes])
        codes = words.codes[nodes]
        rows = words.rows[nodes]
        starts = word_starts[nodes] + lexicon.core_starts[codes]
        ends = word_starts[nodes] + lexicon.core_ends[codes]

        chained = (
            (np.diff(nodes, prepend=-2) == 1)
            & ~line_starts[nodes]
            & ~lexicon.pauses[words.codes[nodes - 1]]
        )
        keys = rows * len(words.vocabulary) + lexicon.keys[codes]
        _, first_nodes, groups = np.unique(keys, return_index=True, return_inverse=True)
        repeated = (first_nodes[groups] < np.arange(len(nodes))) & lexicon.distinctive[
            codes
        ]
        chain_targets = np.flatnonzero(chained)
        skip_targets = np.flatnonzero(repeated)

        shapes = lexicon.shapes[codes]
        cues = _find_preceding_cues(nodes, words.offsets[rows], words.codes, lexicon)
        pattern_labels = _spans_to_labels(starts, ends, text_starts, base)
        features = [
            PRIOR_OFFSET + 4 * shapes + 2 * repeated + chained,
            WORD_LIST_OFFSET * (lexicon.classes[codes] > 0),
            (PATTERN_OFFSET + pattern_labels - 1) * (pattern_labels > 0),
            (CUE_OFFSET + (cues - 1) * len(SHAPES) + shapes) * (cues > 0),
        ]
        edges = np.stack([chain_targets - 1, chain_targets]), np.stack(
            [first_nodes[groups[skip_targets]], skip_targets]
        )
        return cls(Graph(np.stack(features), edges), rows, starts, ends, text_starts)

    def labels_of(self, spans: list[list[Span]]) -> np.ndarray:
        """Return the label of an overlapping span for each node, or 0 if there is none."""
        return _spans_to_labels(self.starts, self.ends, self.text_starts, spans)

    def spans_of(self, labels: np.ndarray) -> list[list[Span]]:
        """Merge each run of chained nodes with the same entity label into one span."""
        sources, targets = self.graph.edges[0]
        continues = np.zeros(len(labels) + 1, bool)
        continues[targets] = labels[sources] == labels[targets]
        spans: list[list[Span]] = [[] for _ in self.text_starts[1:]]
        for first, last in zip(
            *(
                np.flatnonzero((labels > 0) & ~mask)
                for mask in (continues[:-1], continues[1:])
            )
        ):
            row = self.rows[first]
            start, end = (
                int(offset - self.text_starts[row])
                for offset in (self.starts[first], self.ends[last])
            )
            spans[row].append(Span(LABELS[labels[first]], start, end, False))
        return spans


class _Lexicon:
    """Precomputed features per distinct word. A word's *core* excludes surrounding punctuation and any possessive."""

    def __init__(self, words: pa.Array) -> None:
        left_trimmed = pc.utf8_ltrim(words, OPENERS)
        cores = pc.utf8_rtrim(left_trimmed, CLOSERS)
        is_possessive = pc.or_(pc.ends_with(cores, "'s"), pc.ends_with(cores, "’s"))
        cores = pc.if_else(is_possessive, pc.utf8_slice_codeunits(cores, 0, -2), cores)
        lower = pc.utf8_lower(cores)
        self.core_starts = pc.subtract(
            pc.utf8_length(words), pc.utf8_length(left_trimmed)
        ).to_numpy()
        self.core_ends = self.core_starts + pc.utf8_length(cores).to_numpy()

        self.shapes = np.full(len(words), -1)
        unassigned = np.flatnonzero(_matches_pattern(cores, r"^\p{Lu}|[\d@]"))
        for shape, pattern in enumerate(SHAPES):
            is_match = _matches_pattern(cores.take(unassigned), pattern)
            self.shapes[unassigned[is_match]], unassigned = shape, unassigned[~is_match]

        class_by_word = {
            word: i
            for i, row in enumerate((*CUES, FILLERS, COMMON_WORDS), 1)
            for word in row.split()
        }
        indices = (
            pc.index_in(lower, pa.array(list(class_by_word), lower.type))
            .fill_null(-1)
            .to_numpy()
        )
        self.classes = np.array([*class_by_word.values(), 0])[indices]

        is_abbreviation = (self.shapes == 0) | (self.classes > 0) & (
            self.classes <= ABBREVIATED_CUES
        )
        self.stops = (
            _ends_with_any(words, "!?") | _ends_with_any(words, ".") & ~is_abbreviation
        )
        self.pauses = self.stops | _ends_with_any(words, ",;:")

        is_number = pc.ascii_is_decimal(suffixes := pc.utf8_slice_codeunits(lower, -4))
        self.keys = (
            pc.if_else(is_number, suffixes, lower)
            .dictionary_encode()
            .indices.to_numpy()
        )
        min_lengths = np.where(is_number.to_numpy(zero_copy_only=False), 4, 2)
        self.distinctive = (self.core_ends - self.core_starts >= min_lengths) & (
            self.classes == 0
        )


def _matches_pattern(words: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)


def _ends_with_any(words: pa.Array, chars: str) -> np.ndarray:
    return (
        pc.binary_length(pc.ascii_rtrim(words, chars)).to_numpy()
        < pc.binary_length(words).to_numpy()
    )


def _locate_words(
    texts: pa.Array, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word start offsets, a mask of the words that start a line, and text start offsets."""
    content = np.frombuffer(
        b"\n".join([b"", *texts.cast(pa.large_binary()).to_pylist()]), np.uint8
    )
    is_whitespace = (content == ord(" ")) | (content >= ord("\t")) & (
        content <= ord("\r")
    )
    starts = np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:])
    line_starts = np.zeros(len(starts) + 1, bool)
    line_starts[np.searchsorted(starts, np.flatnonzero(content == ord("\n")))] = True
    extra_bytes = pc.subtract(
        pc.binary_length(words.vocabulary), pc.utf8_length(words.vocabulary)
    ).to_numpy()
    text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    return (
        starts - lengths_to_offsets(extra_bytes[words.codes])[:-1],
        line_starts,
        text_starts,
    )


def _find_preceding_cues(
    nodes: np.ndarray, first_words: np.ndarray, codes: np.ndarray, lexicon: _Lexicon
) -> np.ndarray:
    """Return the class of the cue preceding each node in its sentence, skipping up to ``MAX_FILLERS`` filler words."""
    cues = np.zeros(len(nodes), np.int64)
    pending = np.arange(len(nodes))
    for distance in range(1, MAX_FILLERS + 2):
        pending = pending[nodes[pending] - distance >= first_words[pending]]
        preceding_codes = codes[nodes[pending] - distance]
        classes = lexicon.classes[preceding_codes] * ~lexicon.stops[preceding_codes]
        cues[pending] = classes * (classes < FILLER)
        pending = pending[classes == FILLER]
    return cues


def _spans_to_labels(
    starts: np.ndarray,
    ends: np.ndarray,
    text_starts: np.ndarray,
    spans: list[list[Span]],
) -> np.ndarray:
    flat = [
        (row, span.start, span.end, LABELS.index(span.kind))
        for row, row_spans in enumerate(spans)
        for span in row_spans
    ]
    rows, span_starts, span_ends, kinds = np.array(flat, np.int64).reshape(-1, 4).T
    first_nodes = np.searchsorted(ends, text_starts[rows] + span_starts, side="right")
    counts = np.maximum(
        np.searchsorted(starts, text_starts[rows] + span_ends) - first_nodes, 0
    )
    labels = np.zeros(len(starts), np.int64)
    labels[concat_ranges(first_nodes, counts)] = np.repeat(kinds, counts)
    return labels
