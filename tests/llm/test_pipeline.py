"""Test the corpus pipeline end to end on the sample tables, and each stage on synthetic cases."""

import pyarrow as pa
import pytest

import corpus_pipeline
from tallystick.llm import queries
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, edited, generate_text, table
from tests.support import read_input_rows

STAGES = dict(corpus_pipeline.STAGES)


def documents(spark, docs):
    doc_columns = [
        "doc_id",
        "text",
        "string(NULL) AS lang",
        "string(NULL) AS source",
        "bigint(length(text)) AS n_chars",
    ]
    return table(spark, docs).selectExpr(*doc_columns, *CONFLICTING_COLUMN_NAMES)


def get_retained_ids(spark, sample_dir, stage: str, docs) -> list[int]:
    input_df = documents(spark, docs)
    retained_df = STAGES[stage](spark, input_df, sample_dir)
    rows = retained_df.collect()
    assert retained_df.dtypes == input_df.dtypes
    assert all(
        row.n_chars == (row.text and len(row.text)) for row in rows if row.text != ""
    )
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return sorted(row.doc_id for row in rows)


def test_sample_documents(spark, sample_dir, sample_docs):
    result_df = corpus_pipeline.run(spark, sample_dir)
    input_columns = queries.read_corpus_table(spark, sample_dir, "documents").columns
    assert result_df.columns == [
        *input_columns,
        "token_ids",
        "n_tokens",
        "decoded_text",
    ]
    rows = pa.table(result_df.toArrow()).to_pylist()
    assert 0.8 * len(sample_docs) < len(rows) < 0.95 * len(sample_docs)
    lines = [line for row in rows for line in row["text"].split("\n") if line.strip()]
    assert len(lines) == len(set(lines))
    benchmark_texts = [
        item["text"] for item in read_input_rows(sample_dir, "benchmark")
    ]
    assert not any(item in row["text"] for row in rows for item in benchmark_texts)
    assert all(row["n_tokens"] == len(row["token_ids"]) > 0 for row in rows)


def test_drops_documents_with_unidentified_language(spark, sample_dir, sample_docs):
    known_text = max((text or "" for _, text in sample_docs), key=len)
    docs = [
        (1, known_text),
        (1, known_text),
        (2, None),
        (3, ""),
        (4, "совсем другой язык"),
        (None, known_text),
    ]
    assert get_retained_ids(spark, sample_dir, "language_id", docs) == [1, 1]


def test_drops_documents_emptied_by_line_dedup(spark, sample_dir):
    docs = [
        (1, "a b c"),
        (2, "new\na b c"),
        (2, "new\na b c"),
        (3, "c b a\n\n"),
        (4, None),
        (5, ""),
    ]
    assert get_retained_ids(spark, sample_dir, "line_dedup", docs) == [1, 2, 2, 4, 5]


def test_keeps_one_document_per_near_duplicate_group(spark, sample_dir):
    text = generate_text("text", 5000)
    docs = [
        (2, text),
        (1, edited(text, [9])),
        (3, generate_text(3, 50)),
        (3, generate_text(3, 50)),
        (4, None),
        (5, ""),
    ]
    assert get_retained_ids(spark, sample_dir, "simhash_near_dedup", docs) == [1, 3, 4]


def test_drops_contaminated_documents(spark, sample_dir):
    benchmark_text = read_input_rows(sample_dir, "benchmark")[0]["text"]
    docs = [
        (1, f"{generate_text(1, 50)} {edited(benchmark_text, [6])}"),
        (2, generate_text(2, 50)),
        (2, generate_text(2, 50)),
        (3, None),
        (4, ""),
    ]
    assert get_retained_ids(spark, sample_dir, "benchmark_decontamination", docs) == [
        2,
        2,
        3,
        4,
    ]


@pytest.mark.parametrize("stage", STAGES)
def test_empty_table(spark, sample_dir, stage):
    assert STAGES[stage](spark, documents(spark, []), sample_dir).isEmpty()
