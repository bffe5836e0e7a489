import re

import pytest

import corpus_pipeline
from gaugeline.llm import jobs
from gaugeline.llm.corpus import Corpus
from gaugeline.llm.scaling import stored
from tests.llm.support import EDGE_CASE_TEXTS, apply_random_edits, prose, write_corpus
from tests.support import rows_of


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    benchmark_text = prose("item", 20)
    original = prose("original", 200)
    texts = [
        original,
        f"Home | News | Sport\n{original}",
        apply_random_edits(original, 2, 1),
        f"{prose(3)} {benchmark_text}",
        f"{prose(4)} password=madeup1 is a made-up credential.",
        prose(5, 20_000),
        "WIN!! " * 5 + prose(6, 10).replace(" ", "### "),
        *EDGE_CASE_TEXTS,
    ]
    rows = [(doc_id, text, None, "web", None) for doc_id, text in enumerate(texts)]
    rows += [rows[0], (None, prose(7), "en", None, 1)]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_text)])
    docs_df, ids_by_stage = (
        Corpus(spark, data_dir)
        .documents()
        .selectExpr("*", "'mine' AS quality", "'too' AS n_tokens"),
        [],
    )
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        result_df = stored(stage(spark, docs_df, data_dir), name)
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        ids_by_stage.append([row.doc_id for row in docs_df.orderBy("doc_id").collect()])
    assert ids_by_stage == [
        [None, 0, 0, 1, 2, 3, 4, 5],
        [None, 0, 3, 4, 5],
        [None, 0, 4, 5],
        [None, 0, 4, 5],
    ]

    redacted = texts[4].replace("password=madeup1", "[REDACTED]")
    expected = {
        (text, len(text), "mine") for text in (prose(7), original, redacted, texts[5])
    }
    assert set(rows_of(docs_df, "text", "n_chars", "quality")) == expected
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_batches(spark, docs_df, data_dir).collect()
    } == {None, 0, 4, 5}


def test_empty_corpus_returns_no_batches(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "job", [jobs.quality_report, jobs.license_report, jobs.benchmark_contamination]
)
def test_native_jobs_avoid_python_udfs_and_cross_joins(spark, sample_dir, job, capsys):
    job(spark, sample_dir).explain()
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
