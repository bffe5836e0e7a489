from collections import Counter

import pyarrow.parquet as pq

from gaugeline.llm import jobs
from gaugeline.llm.quality import (
    QualityRules,
    clean_documents,
    line_drop_reason,
    with_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_to_texts,
    generate_random_texts,
    prose,
    read_document_texts,
    table,
    split_words,
)
from tests.support import rows_of


def base_facts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_quality_metrics_match_python_reference(spark):
    boundary_text = f"a b c d e {prose(1, 40)} a b c d e"
    long_texts = [prose(2, 100_000), "one line again.\n" * 30_000, "x" * 500_000]
    texts = [
        boundary_text,
        *EDGE_CASE_TEXTS,
        *long_texts,
        *generate_random_texts(["a ", "b ", "a\n", "é😀#\t", " \n", "\r"], 400, 60),
    ]
    reports = apply_to_texts(with_quality, spark, texts, "quality")
    assert [report[:6] for report in reports] == list(map(base_facts, texts))
    assert reports[0].kept and not any(
        report.kept for report in reports if report.base_failed
    )


def test_line_drop_reason_classifies_each_line_type(spark):
    cases = {
        "A plain sentence.": None,
        "He said: “Stop!” and a cut-off wor": None,
        "これは文です。": None,
        " ": None,
        f"{prose(1)} A long paragraph may well discuss a privacy policy.": None,
        "Home | News | Sport | Contact us.": "navigation",
        "» Back to top": "navigation",
        "This site uses cookies.": "boilerplate",
        "Buy buy buy buy buy now now now now now.": "boilerplate",
        "cheap flights hotels best deals": "punctuation",
        "WIN!! BIG!! NOW!!": "punctuation",
    }
    rules = QualityRules()
    drop_reasons = apply_to_texts(
        lambda df: df.withColumn("fault", line_drop_reason(df.text, rules)),
        spark,
        cases,
        "fault",
    )
    assert drop_reasons == list(cases.values())


def test_drops_document_when_cleaning_removes_more_than_half(spark):
    clean_text = prose(1, 20)
    texts = [
        clean_text,
        f"Menu\n{clean_text}\n\nWe use cookies.",
        f"{clean_text}\n{'x' * len(clean_text)}",
        f"{clean_text}\n{'x' * (len(clean_text) + 1)}",
    ]
    rows = [(doc_id, text, "mine", "too") for doc_id, text in enumerate([*texts, None])]
    cleaned_df = clean_documents(
        table(spark, rows, "doc_id bigint, text string, quality string, row string")
    )
    assert sorted(rows_of(cleaned_df)) == [
        (*row, "mine", "too")
        for row in enumerate([clean_text, f"{clean_text}\n", clean_text])
    ]


def test_quality_report_agrees_with_sample_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    report = {
        row.doc_id: row for row in jobs.quality_report(spark, str(data_dir)).collect()
    }
    assert all(
        report[doc_id][1:7] == base_facts(text)
        for doc_id, text in read_document_texts(data_dir).items()
    )
    labels = pq.read_table(data_dir / "labels.parquet").to_pylist()
    labels = [row for row in labels if not report[row["doc_id"]].base_failed]
    assert sum(
        report[row["doc_id"]].kept == row["quality"] for row in labels
    ) >= 0.98 * len(labels)
