"""Test quality counts against reference SQL, and the label model against held-out labels."""

from collections import Counter

import numpy as np
import pytest

from tallystick.llm import quality, queries, queries_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    count_rows,
    count_sql_rows,
    capture_plans,
    generate_text,
    uses_python_execution,
    table,
)
from tests.support import read_input_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_sample_counts_and_verdicts(spark, sample_dir):
    scored_df = queries.quality_verdicts(spark, sample_dir)
    docs_df = queries.read_corpus_table(spark, sample_dir, "documents")
    assert count_rows(scored_df, *BASE_COLUMNS) == count_sql_rows(
        queries_sql.QUALITY_BASE_COUNTS, documents=docs_df
    )

    labels = {
        row["doc_id"]: row["quality"] for row in read_input_rows(sample_dir, "labels")
    }
    rows = scored_df.collect()
    assert not any(row.kept for row in rows if row.base_failed)
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert confusion_matrix[1, True] >= 0.98 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert (
        confusion_matrix[0, False]
        >= 0.9 * (confusion_matrix[0, True] + confusion_matrix[0, False])
        > 0
    )
    assert any(
        row.kept and row.faulted_by for row in rows
    ), "one rule alone need not reject a document"


def test_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c x a b c",
        "a b\n \na b\n \na b\r",
        "# * $ % & | < > @",
        "ha " * 200_000,
    ]
    texts += [
        generate_text("long", 300_000),
        "x" * 500_000,
        *(generate_text(n, 45 + n, vocabulary=2 + n % 6) for n in range(30)),
    ]
    docs_df = table(spark, enumerate(texts))
    scored_df = quality.score_quality(docs_df.union(docs_df))
    expected = count_sql_rows(
        queries_sql.QUALITY_BASE_COUNTS, documents=docs_df.select("doc_id", "text")
    )
    assert count_rows(scored_df, *BASE_COLUMNS) == expected + expected
    assert scored_df.filter("kept IS NULL OR isnan(quality_probability)").isEmpty()


@pytest.mark.parametrize("docs", [[], [(None, None)]])
def test_tables_without_text(spark, docs):
    assert count_rows(
        quality.score_quality(table(spark, docs)), "doc_id", "kept"
    ) == Counter((None, False) for _ in docs)


def test_label_model_recovers_accuracies_from_unlabeled_votes():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.6, 0.97])
    accuracy_on_bad = np.array([0.5, 0.8, 0.9, 0.45, 0.7])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, quality.GOOD, quality.BAD) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = quality.fit_label_model(Counter(map(tuple, votes.tolist())), 5)
    assert np.hstack(model) == pytest.approx(
        [0.7, *accuracy_on_good, *accuracy_on_bad], abs=0.02
    )


def test_uses_no_python_udfs(spark):
    assert not uses_python_execution(
        capture_plans(
            spark, lambda: quality.score_quality(table(spark, [(1, "a b")])).collect()
        )
    )
