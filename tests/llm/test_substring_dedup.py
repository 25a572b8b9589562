"""Test substring deduplication against reference SQL and a brute-force index of all word windows."""

import random
from collections import Counter

import pytest

from tallystick.llm import queries, queries_sql, substring_dedup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    Docs,
    count_rows,
    count_sql_rows,
    generate_text,
    table,
    split_words,
)


def expected_words(docs: Docs, length: int) -> Counter:
    first_doc_ids, result = {}, Counter()
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0)):
        words, removed = split_words(text), set()
        for start in range(len(words) - length + 1):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + length]), doc_id)
                != doc_id
            ):
                removed.update(range(start, start + length))
        result[
            doc_id,
            len(words),
            len(removed),
            " ".join(w for n, w in enumerate(words) if n not in removed),
        ] += 1
    return result


def run_substring_dedup(spark, docs: Docs, length: int = 13) -> Counter:
    rows = substring_dedup.drop_repeated_passages(table(spark, docs), length).collect()
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in rows
    )


def test_sample_documents(spark, sample_dir):
    docs_df = queries.read_corpus_table(spark, sample_dir, "documents")
    expected = count_sql_rows(queries_sql.DEDUPLICATED_PASSAGES, documents=docs_df)
    assert count_rows(queries.deduplicated_passages(spark, sample_dir)) == expected


def test_level_lengths_double_up_to_window_length():
    assert [substring_dedup.get_level_lengths(n) for n in (1, 8, 13, 50)] == [
        [1],
        [4, 8],
        [4, 8, 13],
        [4, 8, 16, 32, 50],
    ]


@pytest.mark.parametrize(
    ("length", "vocabulary"), [(1, 3000), (5, 6), (13, 2), (16, 2)]
)
def test_random_repeats_in_small_vocabulary_texts(crowded, length, vocabulary):
    docs = [
        (
            n * 37 % 101 - 50,
            generate_text(n, random.Random(n).randint(0, 70), vocabulary),
        )
        for n in range(101)
    ]
    assert run_substring_dedup(crowded, docs, length) == expected_words(docs, length)


def test_edge_case_rows(spark):
    passage = generate_text("passage", 60)
    short_text = generate_text("own", 20)
    long_text = generate_text("long", 200_000)
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{short_text} {short_text}"),
        (20, f"{short_text} {short_text}"),
        (None, short_text),
        (None, generate_text("x", 20)),
    ]
    docs += [
        (21, long_text),
        (22, long_text[1000:]),
        (23, "ha " * 5000),
        (24, "ha " * 13),
        (25, "ha " * 12),
    ]
    docs += [
        (100 + n, f"{generate_text(n, n % 5)}\n{passage}\t{generate_text(-n, n % 3)}")
        for n in range(300)
    ]
    assert run_substring_dedup(spark, docs) == expected_words(docs, 13)


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = table(
        spark, [(1, " a b c d\n"), (2, "First\nline.\n\na b\nc d e\tf a b c")]
    )
    rows = sorted(
        substring_dedup.drop_repeated_passages(docs_df, 3)
        .select("doc_id", "text", "removed_spans")
        .collect()
    )
    assert [tuple(row) for row in rows] == [
        (1, " a b c d\n", []),
        (2, "First\nline.\n\ne\tf", [(2, 6), (8, 11)]),
    ]


@pytest.mark.parametrize(
    "docs", [[], [(1, None)], [(1, generate_text(1, 50)), (2, generate_text(2, 50))]]
)
def test_doubling_stops_when_no_candidates_remain(spark, monkeypatch, docs):
    level_lengths = []
    original_count_level = substring_dedup._count_level

    def count_level_spy(chunks, level, halves):
        level_lengths.append(level.length)
        return original_count_level(chunks, level, halves)

    monkeypatch.setattr(substring_dedup, "_count_level", count_level_spy)
    assert run_substring_dedup(spark, docs) == expected_words(
        docs, 13
    ) and level_lengths == [4]
