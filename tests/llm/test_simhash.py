"""Test SimHash fingerprints, the trie join and near-duplicate grouping against brute-force implementations."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tallystick.llm import hamming_join, queries, simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    Docs,
    count_rows,
    edited,
    generate_text,
    table,
    split_words,
)


def fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int(((hashes >> bit) & 1).sum()) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(docs: Docs) -> Counter:
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in docs]
    fingerprints = {value for _, value in doc_fingerprints}
    groups = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    return Counter(
        (
            doc_id,
            value,
            min(
                (
                    n
                    for n, other in doc_fingerprints
                    if other in groups[value] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in doc_fingerprints
    )


def generate_clustered_fingerprints(rng: random.Random, size: int) -> set[int]:
    """Generate fingerprints by repeatedly flipping a few bits of an earlier one."""
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    for _ in range(size):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return set(fingerprints)


@given(st.integers(), st.integers(0, 7))
@settings(max_examples=40, deadline=None)
def test_trie_finds_each_close_pair_once(seed, max_distance):
    tries = [
        sorted(generate_clustered_fingerprints(random.Random(seed + n), 60))
        for n in range(3)
    ] + [[7]]
    fingerprints = np.array([value for trie in tries for value in trie], np.uint64)
    batches = hamming_join.find_close_pairs(
        fingerprints, np.cumsum([0, *map(len, tries)]), max_distance
    )
    actual = [
        pair
        for left, right in batches
        for pair in zip(fingerprints[left].tolist(), fingerprints[right].tolist())
    ]
    assert Counter(actual) == Counter(
        pair for trie in tries for pair in find_near_duplicate_pairs(trie, max_distance)
    )


@pytest.mark.parametrize("count", [0, 10**5, 10**8, 10**11])
def test_close_fingerprints_share_a_trie_root_at_every_size(count):
    masks = hamming_join.build_root_masks(count, 4)
    rng = random.Random(count)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_edges_connect_dense_clusters_without_enumerating_all_pairs(each_session):
    dense_cluster = {1 << a | 1 << b for a in range(30) for b in range(30)}
    fingerprints = [
        value - 2**63
        for value in generate_clustered_fingerprints(random.Random(1), 300)
        | dense_cluster
    ]
    df = table(
        each_session, [(value, None) for value in fingerprints], key="fingerprint"
    ).select("fingerprint")
    edges = hamming_join.build_hamming_edges(df, 4).distinct().collect()
    pairs = find_near_duplicate_pairs(fingerprints, 4)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs
    )
    assert len(edges) < len(pairs) / 5


def test_sample_documents(spark, sample_dir, sample_docs):
    expected = Counter(
        (n, f"{value:016x}", group)
        for n, value, group in expected_groups(sample_docs).elements()
    )
    assert count_rows(queries.simhash_groups(spark, sample_dir)) == expected


def test_edge_case_rows(each_session):
    long_text = generate_text("long", 3000)
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "TWO words"),
        (20, "TWO words"),
        (None, "one"),
        (None, "alone"),
        (-5, long_text),
    ]
    docs += [(30 + n, edited(long_text, [7 * n, 11 * n])) for n in range(40)] + [
        (99, generate_text("longest", 200_000))
    ]
    actual = simhash.find_near_duplicate_groups(table(each_session, docs)).collect()
    assert Counter(
        (n, value % 2**64, group) for n, value, group in actual
    ) == expected_groups(docs)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = table(
        spark,
        [
            (3, "a b c"),
            (1, "A B C"),
            (1, "A B C"),
            (4, None),
            (2, ""),
            (5, generate_text(5, 30)),
            (None, "x"),
        ],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert count_rows(deduplicated_df, "doc_id", "stays") == Counter(
        (n, "stays") for n in (1, 2, 5, None)
    )


def test_empty_table(spark):
    assert simhash.drop_near_duplicates(table(spark, [])).isEmpty()
