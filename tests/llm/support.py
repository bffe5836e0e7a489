"""Test helpers for generating synthetic text and small document tables."""

import re
import string
from random import Random

import pyarrow.parquet as pq

from gaugeline.llm.corpus import TABLE_SCHEMAS
from tests.support import make_arrow_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\n\na\n",
    "Ünï 😀\u00a0cödé İ \u212a ΑΣ e\u0301\u2028z\x85y\x00w\x1cv",
]


def table(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema)).repartition(3)


def documents(spark, texts):
    return table(spark, list(enumerate(texts)), "doc_id bigint, text string")


def apply_to_texts(operator, spark, texts, column):
    """Return the operator's ``column`` for each text, on input with duplicates, null IDs and that column already set."""
    rows = [(None, i, text, "old") for i, text in enumerate(texts)]
    docs_df = table(
        spark,
        rows + rows[:1],
        f"doc_id bigint, place int, text string, {column} string",
    )
    result_df = operator(docs_df)
    assert result_df.columns == docs_df.columns
    assert operator(docs_df.limit(0)).collect() == []
    duplicate_value, *values = (
        row[1]
        for row in sorted(
            result_df.select("place", column).collect(), key=lambda row: row.place
        )
    )
    assert duplicate_value == values[0]
    return values


def prose(seed, words=60):
    rng = Random(seed)
    random_words = [
        "".join(rng.choices("bdgklmnprstvz", k=2)) + rng.choice("aeiou") * 2
        for _ in range(words)
    ]
    return " ".join(word + "." * (i % 10 == 9) for i, word in enumerate(random_words))


def apply_random_edits(text, num_edits, seed):
    rng, words = Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], ["new"], [words[index], f"new{seed}"]]
        )
    return " ".join(words)


def generate_random_texts(fragments, count, max_fragments, seed=0):
    rng = Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(max_fragments)))
        for _ in range(count)
    ]


def ascii_lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_document_texts(data_dir):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


def write_corpus(folder, **rows_by_table):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)
