"""Test benchmark overlap detection against a brute-force comparison of every alignment."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tallystick.llm import decontamination, queries
from tallystick.llm.decontamination import OverlapRule, tokenize_normalized
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    Docs,
    count_rows,
    edited,
    generate_text,
    table,
)
from tests.support import read_input_rows


def expected_overlap_pairs(docs: Docs, items: Docs) -> set[tuple[int, int]]:
    """Return (doc_id, item_id) pairs that match on 11 of 13 aligned words, or on a whole item of 8 or more words."""
    inverted_index = defaultdict(list)
    min_matches = {}
    for item_id, text in items:
        if len(words := tokenize_normalized(text or "")) >= 8:
            min_matches[item_id] = min(11, len(words))
            for position, word in enumerate(words):
                inverted_index[word].append((item_id, position))
    pairs = set()
    for doc_id, text in docs:
        matches_by_alignment = defaultdict(list)
        for position, word in enumerate(tokenize_normalized(text or "")):
            for item_id, item_position in inverted_index.get(word, ()):
                matches_by_alignment[item_id, position - item_position].append(position)
        for (item_id, _), matches in matches_by_alignment.items():
            if len(matches) >= 8 and any(
                last - first < 13
                for first, last in zip(matches, matches[min_matches[item_id] - 1 :])
            ):
                pairs.add((doc_id, item_id))
    return pairs


def run_overlap_detection(spark, docs: Docs, items: Docs) -> set[tuple[int, int]]:
    overlaps_df = decontamination.find_benchmark_overlaps(
        table(spark, docs), table(spark, items, key="item_id")
    )
    return set(count_rows(overlaps_df, "doc_id", "item_id"))


def test_flags_contaminated_sample_documents(spark, sample_dir, sample_docs):
    items = [
        (row["item_id"], row["text"])
        for row in read_input_rows(sample_dir, "benchmark")
    ]
    contaminated_ids = {
        doc_id for doc_id, _ in expected_overlap_pairs(sample_docs, items)
    }
    actual = count_rows(
        queries.benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
    )
    assert contaminated_ids and actual == Counter(
        (doc_id, doc_id in contaminated_ids) for doc_id, _ in sample_docs
    )


def test_tolerates_two_substitutions_but_not_three(spark):
    item = generate_text("item", 13)
    patterns = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs = [
        (
            n,
            f"{generate_text(n, n % 3)} {edited(item, positions)} {generate_text(-n, n % 4)}",
        )
        for n, positions in enumerate(patterns)
    ]
    assert run_overlap_detection(spark, docs, [(7, item)]) == {
        (n, 7) for n, positions in enumerate(patterns) if len(positions) == 2
    }


def test_finds_random_overlaps_with_small_vocabulary(each_session):
    rng = random.Random(3)
    docs = [(n, generate_text(n, rng.randint(0, 40), vocabulary=3)) for n in range(600)]
    items = [(n, generate_text(-n, 5 + n, vocabulary=3)) for n in range(1, 20)]
    expected = expected_overlap_pairs(docs, items)
    assert (
        len(expected) > 20
        and run_overlap_detection(each_session, docs, items) == expected
    )


def test_locates_overlap_ignoring_case_and_punctuation(spark):
    item = generate_text("item", 30)
    excerpt = ",\n".join(item.split()[5:25]).upper()
    docs_df = table(spark, [(1, f"{generate_text(1, 150_000)} «{excerpt}» end")])
    overlaps_df = decontamination.find_benchmark_overlaps(
        docs_df, table(spark, [(9, item), (4, item), (4, item)], key="item_id")
    )
    assert count_rows(overlaps_df) == Counter([(1, 4, 150_000, 150_020, 5)])


def test_handles_edge_case_rows(spark):
    item = generate_text("item", 20)
    other_item = generate_text("other", 20)
    fragments = [(30, " ".join(item.split()[:7])), (31, " ".join(item.split()[7:14]))]
    docs_df = table(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            *fragments,
            (40, item),
            (40, item),
            (41, other_item),
            (None, "x"),
        ],
    )
    benchmark_df = table(
        spark,
        [(1, item), (None, other_item), (2, None), (3, ""), (4, "one")],
        key="item_id",
    )
    flagged_df = decontamination.flag_contamination(docs_df, benchmark_df)
    assert flagged_df.count() == docs_df.count()
    assert count_rows(
        flagged_df.filter("contaminated"), "doc_id", "n_items"
    ) == Counter([(40, 1), (40, 1), (41, 1)])
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert count_rows(clean_df) == count_rows(
        docs_df.filter("doc_id IS NULL OR doc_id < 40")
    )


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, generate_text(1, 20))]), ([(1, generate_text(1, 20))], [])],
)
def test_empty_input_has_no_overlaps(spark, docs, items):
    assert not run_overlap_detection(spark, docs, items)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("1111111",))
    assert (
        OverlapRule(substitutions=3, masks=("110111", "111011", "1100001011")).lead == 7
    )
