"""Test line deduplication against the exact Jaccard similarity of every pair of lines that share a word."""

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallystick.llm import line_dedup, queries
from tallystick.runtime import run_concurrently
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    Docs,
    count_rows,
    edited,
    capture_plans,
    generate_text,
    uses_python_execution,
    table,
)


def expected_texts(docs: Docs, threshold: Fraction = Fraction(4, 5)) -> Counter:
    inverted_index = defaultdict(list)
    sizes = []
    texts = Counter()
    for doc_id, text in sorted(docs):
        retained_lines = []
        for line in (text or "").split("\n"):
            words = set(re.findall(r"[^ \t\r]+", line))
            intersection = np.bincount(
                [n for word in words for n in inverted_index[word]],
                minlength=len(sizes),
            ).astype(int)
            union = np.array(sizes, int) + len(words) - intersection
            if (
                not words
                or not (
                    intersection * threshold.denominator >= union * threshold.numerator
                ).any()
            ):
                retained_lines.append(line)
            for word in words:
                inverted_index[word].append(len(sizes))
            sizes.append(len(words))
        texts[doc_id, text and "\n".join(retained_lines)] += 1
    return texts


def run_line_dedup(spark, docs: Docs, threshold: float = 0.8) -> Counter:
    """Return the deduplicated texts, asserting that the SQL and Python implementations agree."""

    def deduplicate(in_python: bool) -> Counter:
        return count_rows(
            line_dedup.drop_repeated_lines(table(spark, docs), threshold, in_python),
            "row.doc_id",
            "text",
        )

    sql_result, python_result = run_concurrently(
        spark, lambda: deduplicate(False), lambda: deduplicate(True)
    )
    assert sql_result == python_result
    return sql_result


def test_sample_documents(spark, sample_dir, sample_docs):
    assert count_rows(
        queries.deduplicated_lines(spark, sample_dir), "doc_id", "text"
    ) == expected_texts(sample_docs)


@pytest.mark.parametrize(
    ("session", "threshold"),
    [("spark", "4/5"), ("crowded", "4/5"), ("spark", "1/2"), ("spark", "1")],
)
def test_lines_near_similarity_threshold(request, session, threshold):
    rng = random.Random(5)
    lines = [generate_text(n, 3 + 4 * n, vocabulary=150).split() for n in range(15)]
    for _ in range(900):
        source = rng.choice(lines)
        added = generate_text(
            rng.random(), rng.randint(0, 1 + len(source) // 6), vocabulary=150
        ).split()
        lines.append(
            rng.sample(source, len(source) - rng.randint(0, len(source) // 5)) + added
        )
    rng.shuffle(lines)
    docs = [(n - 50, "\n".join(map(" ".join, lines[n::200]))) for n in range(200)]
    threshold = Fraction(threshold)
    assert run_line_dedup(
        request.getfixturevalue(session), docs, float(threshold)
    ) == expected_texts(docs, threshold)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    line = generate_text("line", 300)
    candidate_counts = []
    original_verify = line_dedup._verified

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    docs = [(n, edited(line, [n % 300, n * 7 % 300], f"x{n}-")) for n in range(600)]
    assert run_line_dedup(spark, docs) == Counter(
        [docs[0], *((n, "") for n in range(1, 600))]
    )
    assert len(candidate_counts) == 4 and max(candidate_counts) < 5 * len(docs)


@pytest.mark.parametrize("in_python", [False, True])
def test_prefixes_exclude_common_tokens(spark, in_python):
    common_text = generate_text("common", 30)
    docs_df = table(
        spark,
        [
            (n, f"{common_text} {generate_text(n, 10, vocabulary=10**9)}")
            for n in range(200)
        ],
    )
    prefixes = [
        row.prefix
        for row in line_dedup._get_distinct_lines(
            docs_df, Fraction(4, 5), in_python
        ).collect()
    ]
    assert len({token for prefix in prefixes for token in prefix}) == 200 * 9


def test_token_frequencies_are_not_inlined_in_plans_or_copied_to_rows(spark):
    docs_df = table(spark, [(n, generate_text(n, 50)) for n in range(200)])
    plans = capture_plans(
        spark,
        lambda: line_dedup._get_distinct_lines(
            docs_df, Fraction(4, 5), in_python=False
        ),
    )
    assert len(plans) < 100_000
    assert re.search(r"lambdafunction\(.*Subquery", plans)


def test_counts_tokens_per_bucket_with_eight_buckets_per_row(spark):
    counts = {bucket: 1 + bucket % 5 for bucket in range(-400, 400)}
    lines_df = spark.createDataFrame(
        [([bucket << 46] * count,) for bucket, count in counts.items()],
        "tokens array<bigint>",
    )
    blocks = line_dedup._count_token_buckets(lines_df).collect()
    assert len(blocks) == 100
    actual = {
        8 * block + offset: count
        for block, block_counts in blocks
        for offset, count in enumerate(block_counts)
    }
    assert actual == {bucket % 2**18: count for bucket, count in counts.items()}


def test_frequency_masks_preserve_levels_of_sparse_buckets(spark):
    counts = {-(2**17): 3, -1: 5, 3: 1, 4: 100, 23: 7, 2**17 - 1: 20}
    rows = [([bucket << 46],) for bucket, count in counts.items() for _ in range(count)]
    lines_df = spark.createDataFrame(rows, "tokens array<bigint>")
    masks = (
        spark.range(1).select(line_dedup._build_frequency_masks(lines_df)).first()[0]
    )
    levels = {bucket: masks[bucket % 2**18] ^ bucket >> 10 for bucket in counts}
    assert levels == {
        bucket: int(3 * math.log2(count)) for bucket, count in counts.items()
    }


def test_hash_columns_are_not_dictionary_encoded(spark):
    docs_df = table(
        spark, [(n, generate_text(n, 20, vocabulary=50)) for n in range(500)]
    )
    files = line_dedup._get_distinct_lines(
        docs_df, Fraction(4, 5), in_python=False
    ).inputFiles()
    row_groups = [
        group
        for path in files
        for group in pq.read_metadata(path).to_dict()["row_groups"]
    ]
    dict_columns = {
        chunk["path_in_schema"]
        for group in row_groups
        for chunk in group["columns"]
        if chunk["has_dictionary_page"]
    }
    assert "size" in dict_columns and not dict_columns & {
        "bits",
        "half_bits",
        "prefix.list.element",
    }


def test_removes_duplicate_lines_regardless_of_first_character(spark):
    text = "\n".join(
        ["!", " a", "\tb", "\rc", "\x00", "\x0b", "é", "🙂", "", " ", "\t\r "]
    )
    assert run_line_dedup(spark, [(1, text), (2, text)]) == Counter(
        [(1, text), (2, "\n \n\t\r ")]
    )


def test_edge_case_rows(spark):
    long_line = generate_text("long", 100_000)
    many_lines = "\n".join(f"line {n % 1500}" for n in range(3000))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c d\n\nd c b a a\n \na b c d e\na b c\nA B C D",
        many_lines,
    ]
    docs = [*enumerate([*texts, long_line, edited(long_line, [5])])]
    duplicate_docs = [docs[3], docs[11]]
    null_id_docs = [(None, "one"), (None, None)]
    expected = expected_texts(docs) + Counter([(3, "one"), (11, ""), *null_id_docs])
    assert run_line_dedup(spark, docs + duplicate_docs + null_id_docs) == expected


def test_empty_table(spark):
    assert not run_line_dedup(spark, [])


def test_uses_no_python_udfs_by_default(spark):
    docs_df = table(spark, [(1, "a b c d e"), (2, "a b c d")])
    plans = capture_plans(
        spark, lambda: line_dedup.drop_repeated_lines(docs_df).collect()
    )
    assert "array_intersect" in plans and not uses_python_execution(plans)
    assert "Cartesian" not in plans and "NestedLoop" not in plans


def test_full_table_query_uses_no_python_udfs(spark, tmp_path):
    table(spark, [(1, "a b c d e"), (2, "a b c d\nf")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = []
    plans = capture_plans(
        spark,
        lambda: rows.extend(queries.deduplicated_lines(spark, str(tmp_path)).collect()),
    )
    assert sorted(map(tuple, rows)) == [(1, "a b c d e", 0, []), (2, "f", 1, [0])]
    assert "array_intersect" in plans and not uses_python_execution(plans)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 5)])
def test_line_matches_smallest_similar_subset_at_every_size(spark, threshold):
    texts = []
    for size in range(1, 90):
        for n_missing in (0, 1):
            words = [f"{size}-{n_missing}-{n}" for n in range(size)]
            pair = [
                " ".join(words),
                " ".join(words[: math.ceil(threshold * size) - n_missing]),
            ]
            texts += pair if size % 2 else pair[::-1]
    docs = list(enumerate(texts))
    assert run_line_dedup(spark, docs, float(threshold)) == expected_texts(
        docs, threshold
    )
