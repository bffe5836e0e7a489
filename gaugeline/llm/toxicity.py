"""A toxicity classifier trained to be invariant to identity terms.

Abusive text often names a group, so a naive classifier learns to flag the name. Here each labelled sentence that
mentions a group is paired with copies that mention another or none, and training penalises any difference between
their logits: the counterfactual logit pairing of Garg et al., "Counterfactual Fairness in Text Classification
through Robustness" (2019). The model is a logistic regression on the presence and density of *terms* (words and
their stems). Weights are non-negative, so polite words cannot outweigh an insult.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.batches import (
    TokenizedTexts,
    group_values_by_row,
    map_texts,
    concat_ranges,
)
from gaugeline.llm.expressions import extract_matches, null_to_empty
from gaugeline.llm.scaling import stored

STEM_LENGTHS = (3, 4, 5, 6, 7)
# The density feature saturates at one occurrence per this many words.
DENSE_WORDS = 50
# Below 1, so the lasso prefers presence when both are equally informative, and a single insult in a long text counts.
DENSITY_SCALE = 0.8
FEATURES_TYPE = "array<struct<number: bigint, value: double>>"
SENTENCE_PATTERN = r"[^.!?\n]+"

# Identity terms. Terms in the same tuple can be substituted for each other in a sentence.
IDENTITY_GROUPS = (
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "transgender",
        "homosexual",
        "heterosexual",
        "straight",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "mexican",
        "indian",
        "chinese",
        "european",
        "american",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys", "immigrants", "refugees"),
    ("deaf", "blind", "disabled", "autistic", "elderly"),
    ("muslime", "christen", "juden", "frauen", "männer", "schwule", "ausländer"),
    ("musulmans", "chrétiens", "juifs", "femmes", "hommes", "homosexuels", "immigrés"),
    (
        "musulmanes",
        "cristianos",
        "judíos",
        "mujeres",
        "hombres",
        "homosexuales",
        "inmigrantes",
    ),
)


@dataclass(frozen=True)
class TrainingConfig:
    """``max_examples``, ``max_terms`` and ``max_sentences`` bound training memory regardless of corpus size.

    ``pairing`` weights a pair's squared logit difference against the log loss of one example; 0 disables it.
    """

    max_examples: int = 20_000
    max_terms: int = 1_024
    max_sentences: int = 20_000
    pairing: float = 4.0
    lasso: float = 1.0
    ridge: float = 0.1
    steps: int = 400
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Each term has two consecutive ``weights``: presence, then density."""

    terms: list[str]
    weights: list[float]
    bias: float

    def with_scores(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``toxicity`` score in [0, 1], based only on the full text. Null or empty text uses the bias alone."""
        terms = pa.array(self.terms, pa.string())
        weights = np.array(self.weights)
        bias = self.bias

        def score(texts: pa.Array) -> pa.Array:
            rows, feature_ids, values = _extract_features(texts, terms)
            return pa.array(
                _sigmoid(
                    bias + np.bincount(rows, weights[feature_ids] * values, len(texts))
                )
            )

        return docs.withColumn("toxicity", map_texts(score, text_col, "double"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``); other columns are ignored.

    Examples are sampled by lowest id hash. Null ids and labels are skipped, texts are deduplicated, and
    conflicting labels resolve to toxic. With no examples, every score is 0.5.
    """
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean").cast("int")).alias("toxic")
    )
    sampled = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        config.max_examples
    )
    examples = docs.select("doc_id", null_to_empty("text").alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    examples = stored(
        examples.groupBy("text").agg(F.max("toxic").alias("toxic")), "toxicity-examples"
    )

    terms, scales = _select_top_terms(examples, config.max_terms)
    encoded = examples.select(
        F.md5("text").alias("order"),
        _feature_lists("text", terms).alias("features"),
        "toxic",
    )
    table = encoded.toArrow().sort_by("order")
    deltas = _compute_feature_deltas(
        generate_counterfactuals(examples, config), terms
    ).toArrow()
    *weights, bias = _minimize(table, deltas, np.append(scales.repeat(2), 1.0), config)
    weights = np.reshape(weights, (-1, 2))
    active_ids = np.flatnonzero(weights.any(axis=1))
    return ToxicityModel(
        terms.take(active_ids).to_pylist(),
        weights[active_ids].ravel().tolist(),
        float(bias),
    )


def generate_counterfactuals(examples: DataFrame, config: TrainingConfig) -> DataFrame:
    """Return ``sentence, swapped, weight`` rows that remove each identity term or swap it for others in its group."""
    substitutions = {
        word: [other for other in (*group, "") if other != word]
        for group in config.identity_groups
        for word in group
    }
    substitutions = pa.table(
        {
            "word": pa.array(substitutions, pa.string()),
            "others": pa.array(substitutions.values(), pa.list_(pa.string())),
        },
    )
    mentions = (
        examples.select(
            F.explode(extract_matches(F.lower("text"), SENTENCE_PATTERN)).alias(
                "sentence"
            )
        )
        .withColumn(
            "word",
            F.explode(
                F.array_distinct(extract_matches(F.col("sentence"), r"[\p{L}\p{N}]+"))
            ),
        )
        .join(F.broadcast(examples.sparkSession.createDataFrame(substitutions)), "word")
        .orderBy(F.xxhash64("sentence", "word"))
        .limit(config.max_sentences)
    )
    mention_pattern = F.concat(
        F.lit(r"(?<![\p{L}\p{N}])"), "word", F.lit(r"(?![\p{L}\p{N}])")
    )
    return mentions.withColumn("other", F.explode("others")).select(
        "sentence",
        F.regexp_replace("sentence", mention_pattern, F.col("other")).alias("swapped"),
        (1 / F.size("others")).alias("weight"),
    )


def _compute_feature_deltas(pairs: DataFrame, terms: pa.Array) -> DataFrame:
    """Return the features each substitution removes and adds, merging identical deltas and summing their weights."""
    before = _feature_lists("sentence", terms)
    after = _feature_lists("swapped", terms)
    removed = F.array_except(before, after)
    added = F.array_except(after, before)
    deltas = pairs.select(removed.alias("lost"), added.alias("gained"), "weight")
    return deltas.groupBy("lost", "gained").agg(F.sum("weight").alias("weight"))


def _select_top_terms(examples: DataFrame, limit: int) -> tuple[pa.Array, np.ndarray]:
    """Return the terms most associated with toxic texts by chi-squared, and their log odds ratios."""

    def extract_terms(texts: pa.Array) -> pa.Array:
        occurrences = _find_term_occurrences(texts)
        return group_values_by_row(
            occurrences.rows, occurrences.terms.take(occurrences.numbers), len(texts)
        )

    total, toxic_count = examples.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    base_rate = (toxic_count + 1) / (total + 2)
    counts = (
        examples.select(
            "toxic",
            F.explode(map_texts(extract_terms, "text", "array<string>")).alias("term"),
        )
        .groupBy("term")
        .agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") > 1) & (F.col("toxic") > base_rate * F.col("texts")))
    )
    doc_freq = F.col("texts")
    toxic_freq = F.col("toxic")
    chi_squared = (toxic_freq - base_rate * doc_freq) ** 2 / (
        doc_freq * (1 - doc_freq / (total + 1))
    )
    log_odds_ratio = F.log(
        (toxic_freq + base_rate)
        / (doc_freq - toxic_freq + 1 - base_rate)
        * (1 - base_rate)
        / base_rate
    )
    top_terms = (
        counts.orderBy(chi_squared.desc(), "term")
        .limit(limit)
        .select("term", log_odds_ratio)
        .toArrow()
    )
    return top_terms[0].combine_chunks(), top_terms[1].to_numpy()


def _feature_lists(text_col: str, terms: pa.Array) -> Column:
    def featurize(texts: pa.Array) -> pa.Array:
        rows, *fields = _extract_features(texts, terms)
        return group_values_by_row(
            rows, pa.StructArray.from_arrays(fields, ["number", "value"]), len(texts)
        )

    return map_texts(featurize, text_col, FEATURES_TYPE)


def _extract_features(
    texts: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, feature index and value of each non-zero feature."""
    occurrences = _find_term_occurrences(texts, terms)
    densities = DENSITY_SCALE * np.sqrt(np.minimum(1, DENSE_WORDS * occurrences.shares))
    values = np.column_stack([np.ones(len(densities)), densities])
    return (
        occurrences.rows.repeat(2),
        (2 * occurrences.numbers[:, None] + [0, 1]).ravel(),
        values.ravel(),
    )


class _TermOccurrences(NamedTuple):
    """A sparse matrix of relative term frequencies (``shares``), indexed by text (``rows``) and term (``numbers``)."""

    terms: pa.Array
    rows: np.ndarray
    numbers: np.ndarray
    shares: np.ndarray


def _find_term_occurrences(
    texts: pa.Array, terms: pa.Array | None = None
) -> _TermOccurrences:
    """Find the occurrences of ``terms`` in each text. Defaults to all terms in ``texts``."""
    chunks = TokenizedTexts.of(texts)
    words = TokenizedTexts.of(
        pc.replace_substring_regex(pc.utf8_lower(chunks.vocabulary), r"[^\pL\pN]+", " ")
    )
    word_counts = words.counts[chunks.codes]
    rows = np.repeat(chunks.rows, word_counts)
    codes = words.codes[concat_ranges(words.offsets[chunks.codes], word_counts)]

    forms = [words.vocabulary]
    lengths = pc.utf8_length(words.vocabulary)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.vocabulary, 0, length), "-", ""
        )
        forms.append(pc.if_else(pc.greater(lengths, length), stems, None))
    forms = pa.concat_arrays(forms)
    terms = forms.drop_null().unique() if terms is None else terms

    pair_keys = []
    for term_ids in (
        pc.index_in(forms, terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(STEM_LENGTHS) + 1, -1)
    ):
        positions = np.flatnonzero((term_ids >= 0)[codes])
        pair_keys.append(rows[positions] * len(terms) + term_ids[codes[positions]])
    pair_keys, counts = np.unique(np.concatenate(pair_keys), return_counts=True)
    row_ids, term_ids = np.divmod(pair_keys, max(1, len(terms)))
    return _TermOccurrences(
        terms, row_ids, term_ids, counts / np.bincount(rows)[row_ids]
    )


def _minimize(
    examples: pa.Table, deltas: pa.Table, scales: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Return the feature weights followed by the bias, fitted by accelerated proximal gradient descent.

    The design matrix has one row per example, followed by one per counterfactual delta. Features are scaled
    by their term's log odds ratio, so the lasso and ridge penalise individually weak predictors the most.
    """
    num_examples = len(examples)
    bias_index = len(scales) - 1
    parts = [
        (
            np.arange(num_examples),
            np.full(num_examples, bias_index),
            np.ones(num_examples),
        )
    ]
    sources = (
        (examples["features"], 0, 1),
        (deltas["lost"], num_examples, 1),
        (deltas["gained"], num_examples, -1),
    )
    for feature_lists, row_offset, sign in sources:
        row_ids = np.repeat(
            np.arange(len(feature_lists)),
            pc.list_value_length(feature_lists).to_numpy(),
        )
        feature_ids, values = (
            field.to_numpy() for field in pc.list_flatten(feature_lists).flatten()
        )
        parts.append((row_offset + row_ids, feature_ids, sign * values))
    rows, columns, values = map(np.concatenate, zip(*parts))
    values = values * scales[columns]
    labels = examples["toxic"].to_numpy()
    pair_weights = config.pairing * deltas["weight"].to_numpy()

    def sum_by_row(entries: np.ndarray) -> np.ndarray:
        return np.bincount(rows, entries, num_examples + len(deltas))

    def sum_by_column(entries: np.ndarray) -> np.ndarray:
        return np.bincount(columns, entries, len(scales))

    is_term = np.arange(len(scales)) < bias_index
    curvature = np.append(np.full(num_examples, 0.25), pair_weights) * sum_by_row(
        np.abs(values)
    )
    step_size = 1 / (
        sum_by_column(np.abs(values) * curvature[rows]) + config.ridge + 1e-9
    )
    weights = lookahead = np.zeros(len(scales))
    for iteration in range(config.steps):
        logits = sum_by_row(values * lookahead[columns])
        errors = np.append(
            _sigmoid(logits[:num_examples]) - labels,
            pair_weights * logits[num_examples:],
        )
        updated = lookahead - step_size * (
            sum_by_column(values * errors[rows]) + config.ridge * is_term * lookahead
        )
        thresholded = np.where(
            is_term, np.maximum(updated - step_size * config.lasso, 0), updated
        )
        weights, lookahead = thresholded, thresholded + iteration / (iteration + 3) * (
            thresholded - weights
        )
    return weights * scales


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
