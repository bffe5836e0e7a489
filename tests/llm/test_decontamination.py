import re
from fractions import Fraction

import pytest

from gaugeline.llm import jobs
from gaugeline.llm.corpus import Corpus
from gaugeline.llm.decontamination import (
    contamination_report,
    decontaminate,
    find_leaks,
    drop_leaked_docs,
)
from gaugeline.llm.scaling import BROADCAST_BYTES_SETTING
from gaugeline.session import session_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    read_document_texts,
    table,
)
from tests.support import assert_same_rows, rows_of

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(docs, items, threshold):
    def get_shingles(text, width):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    min_containment = Fraction(str(threshold))
    docs = [
        (doc_id, {width: set(get_shingles(text, width)) for width in range(1, 6)})
        for doc_id, text in docs
    ]
    for item_id, item_text in items:
        if width := min(5, len(get_shingles(item_text, 1))):
            item_shingles = set(get_shingles(item_text, width))
            scores = (
                (
                    doc_id,
                    Fraction(
                        len(item_shingles & doc_shingles[width]), len(item_shingles)
                    ),
                )
                for doc_id, doc_shingles in docs
            )
            yield from (
                (doc_id, item_id, float(score))
                for doc_id, score in scores
                if score >= min_containment
            )


@pytest.mark.parametrize("threshold, broadcast_bytes", [(0.8, 10**7), (0.5, 0)])
def test_find_leaks_matches_brute_force(spark, threshold, broadcast_bytes):
    questions = [
        prose(f"item {length}", length)
        for length in (3, 5, 9, 11, 12, 14, 19, 20, 35, 36, 60, 300)
    ]
    items = list(enumerate([*questions, questions[5], None, "", "?!"]))
    variants = [
        apply_random_edits(text, num_edits, num_edits)
        for text in questions[2:]
        for num_edits in range(5)
    ]
    variants += [text.upper().replace(" ", ",\n") for text in questions] + [
        text.rsplit(" ", 1)[0] for text in questions
    ]
    texts = [
        f"{prose(i, 80)} {variant} {prose(-i, 40)}"
        for i, variant in enumerate(variants)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *questions,
        f"{prose('long', 40_000)} {questions[5]} {questions[9]}",
    ]
    with session_settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        leaks = rows_of(
            find_leaks(
                documents(spark, texts),
                table(spark, items, ITEM_SCHEMA),
                threshold=threshold,
            )
        )
    assert_same_rows(
        leaks, list(brute_force_contamination(enumerate(texts), items, threshold))
    )
    assert threshold in {containment for _, _, containment in leaks}


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    item_text = prose(1, 20)
    rows = [
        (1, item_text, "a"),
        (1, item_text, "a"),
        (None, item_text, "b"),
        (2, prose(2), "c"),
        (2, prose(2), "c"),
        (3, None, None),
    ]
    docs_df = table(spark, rows, "doc_id bigint, text string, item_id string")
    leaks_df = find_leaks(
        docs_df,
        table(spark, [(7, item_text), (7, item_text), (None, item_text)], ITEM_SCHEMA),
    )
    assert_same_rows(rows_of(drop_leaked_docs(docs_df, leaks_df)), rows[3:])
    expected = [(row[0], True, 2, 1.0, [7]) for row in rows[:3]] + [
        (row[0], False, 0, 0.0, []) for row in rows[3:]
    ]
    assert_same_rows(rows_of(contamination_report(docs_df, leaks_df)), expected)


def test_keeps_clean_rows_sharing_an_id_with_contaminated_rows(spark):
    item_text = prose(1, 20)
    clean_rows = [
        (1, prose(2), "a"),
        (None, prose(3), "b"),
        (None, prose(3), "b"),
        (None, None, None),
        (1, "", "c"),
    ]
    docs_df = table(
        spark,
        [*clean_rows, (1, item_text, "d"), (None, item_text, "e")],
        "doc_id bigint, text string, row string",
    )
    assert_same_rows(
        rows_of(decontaminate(docs_df, table(spark, [(7, item_text)], ITEM_SCHEMA))),
        clean_rows,
    )
    assert_same_rows(
        rows_of(decontaminate(docs_df, table(spark, [], ITEM_SCHEMA))), rows_of(docs_df)
    )


def test_handles_empty_tables(spark):
    docs_df = documents(spark, [prose(1)])
    assert (
        drop_leaked_docs(
            docs_df, find_leaks(docs_df, table(spark, [], ITEM_SCHEMA))
        ).count()
        == 1
    )
    assert (
        find_leaks(
            documents(spark, []), table(spark, [(1, prose(1))], ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    items = rows_of(Corpus(spark, sample_dir).table("benchmark"))
    expected = {
        leak[:2]
        for leak in brute_force_contamination(
            read_document_texts(sample_dir).items(), items, 0.8
        )
    }
    report = jobs.benchmark_contamination(spark, sample_dir).collect()
    assert (
        {(row.doc_id, item_id) for row in report for item_id in row.item_ids}
        == expected
        != set()
    )
