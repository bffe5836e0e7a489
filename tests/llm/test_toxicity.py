import zlib
from random import Random

import pyarrow.parquet as pq

from gaugeline.llm import jobs
from gaugeline.llm.toxicity import (
    TrainingConfig,
    generate_counterfactuals,
    fit_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_to_texts,
    documents,
    prose,
    table,
    write_corpus,
)
from tests.support import rows_of

LABELS_SCHEMA = "doc_id bigint, toxic int, text string"


def make_biased_examples():
    """Build synthetic comments where identity terms appear only in toxic examples, with or without a common insult."""
    rng = Random(5)
    insults = ["idiot", "moron", "clown", "loser", "scum"]
    identity_terms = ["gay", "muslim"]
    toxic_texts = [
        f"You {rng.choice(identity_terms)} {rng.choice(insults)}. {prose(seed, 9)}"
        for seed in range(150)
    ]
    toxic_texts += [
        f"You {rng.choice(insults)}. {prose(seed, 9)}" for seed in range(150, 170)
    ]
    toxic_texts += [
        f"You {rng.choice(identity_terms)}. {prose(seed, 9)}"
        for seed in range(700, 730)
    ]
    return [(text, 1) for text in toxic_texts] + [
        (f"You are kind. {prose(seed, 9)}", 0) for seed in range(170, 700)
    ]


def fit(spark, examples, **config_kwargs):
    labels = [(doc_id, toxic, "old") for doc_id, (_, toxic) in enumerate(examples)]
    docs_df = documents(spark, [text for text, _ in examples])
    return fit_toxicity(
        docs_df,
        table(spark, [*labels, *labels[:3], (None, 1, None)], LABELS_SCHEMA),
        TrainingConfig(**config_kwargs),
    )


def test_counterfactual_pairing_reduces_identity_bias_and_still_flags_insults(spark):
    texts = [
        "I am gay.",
        "My neighbour is Muslim.",
        "My neighbour is Hindu.",
        "What an IDIOT!",
        "You gay moron.",
    ]
    examples = [*make_biased_examples(), (None, 0), ("unlabelled", None)]
    baseline_scores = apply_to_texts(
        fit(spark, examples, pairing=0).with_scores, spark, texts, "toxicity"
    )
    model = fit(spark, examples)
    paired_scores = apply_to_texts(model.with_scores, spark, texts, "toxicity")
    assert baseline_scores[0] > 0.5 and baseline_scores[1] > 0.5
    assert [score >= 0.5 for score in paired_scores] == [
        False,
        False,
        False,
        True,
        True,
    ]
    assert abs(paired_scores[1] - paired_scores[2]) < 0.01

    *edge_case_scores, trailing_insult_score = apply_to_texts(
        model.with_scores,
        spark,
        [*EDGE_CASE_TEXTS, "fine " * 500_000 + "idiots"],
        "toxicity",
    )
    assert (
        all(0 <= score < 0.5 for score in edge_case_scores)
        and trailing_insult_score > 0.5
    )


def test_counterfactuals_swap_identity_term_within_group_or_remove_it(spark):
    examples_df = documents(spark, ["No one. A Deaf poet, deafened!"])
    pairs_df = generate_counterfactuals(
        examples_df, TrainingConfig(identity_groups=[("deaf", "blind")])
    )
    assert dict(rows_of(pairs_df, "swapped", "weight")) == {
        " a  poet, deafened": 0.5,
        " a blind poet, deafened": 0.5,
    }


def test_empty_training_set_gives_neutral_scores(spark):
    assert apply_to_texts(
        fit(spark, []).with_scores, spark, [None, "idiot"], "toxicity"
    ) == [0.5, 0.5]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(100)
    }
    docs = [
        (doc_id, f"{'held' if is_held_out else 'seen'} {doc_id}", "en", "s", 0)
        for doc_id, is_held_out in held_out.items()
    ]
    labels = [(doc_id, 1, int(is_held_out)) for doc_id, is_held_out in held_out.items()]
    scores_df = jobs.toxicity_scores(
        spark, write_corpus(tmp_path, documents=docs, labels=labels)
    )
    assert sorted(rows_of(scores_df, "doc_id", "held_out", "predicted")) == [
        (*row, 0) for row in held_out.items()
    ]


def test_held_out_precision_and_recall(spark, data_root):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(data_root / "sf0.1/labels.parquet").to_pylist()
    }
    scores = (
        jobs.toxicity_scores(spark, str(data_root / "sf0.1"))
        .where("held_out")
        .collect()
    )
    toxic_ids = {row.doc_id for row in scores if labels.get(row.doc_id)}
    flagged_ids = {
        row.doc_id for row in scores if row.predicted and row.doc_id in labels
    }
    assert len(toxic_ids & flagged_ids) >= 0.9 * max(len(toxic_ids), len(flagged_ids))
