"""Find all 64-bit fingerprints within a given Hamming distance using a binary trie self-join.

The trie is traversed in node pairs, and a pair is pruned once its paths differ in more than
``max_distance`` bits. Spark handles the top levels. The bits are split into blocks, and two close
fingerprints can differ in at most ``max_distance`` of them, so each choice of matching blocks defines a trie
whose top levels must match exactly and serve as a grouping key. Tasks traverse the subtries under those keys.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, pmod, xxhash64

from tallystick.llm.frames import get_shuffle_partitions, materialize_to_storage
from tallystick.operators.keyed import aggregate, adaptive_join
from tallystick.settings import Setting

FINGERPRINT_BITS = 64

# Subtries with more fingerprints than this are split into shards. Each pair of shards is compared in one tile.
FINGERPRINTS_PER_SHARD = Setting("spark.tallystick.shardFingerprints", 2_048)

_TARGET_SUBTRIE_SIZE = 64
_ROWS_PER_CALL = 32_768
_NODE_PAIRS_PER_STEP = 65_536


def find_close_pairs(
    fingerprints: np.ndarray, bounds: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all fingerprint pairs in the same trie that differ in at most ``max_distance`` bits.

    Trie ``i`` is the sorted, distinct slice ``fingerprints[bounds[i]:bounds[i + 1]]``, so each node is an index
    range that its children split in two. The traversal is depth-first over batches of node pairs to bound
    memory usage.
    """
    bit_prefix_sums = np.zeros((FINGERPRINT_BITS, len(fingerprints) + 1), np.int32)
    for bit in range(FINGERPRINT_BITS):
        np.cumsum(
            (fingerprints >> bit) & 1, dtype=np.int32, out=bit_prefix_sums[bit, 1:]
        )

    def get_children(
        start: np.ndarray, end: np.ndarray, bit: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        split = end - (bit_prefix_sums[bit][end] - bit_prefix_sums[bit][start])
        return [(start, split), (split, end)]

    starts, ends = bounds[:-1], bounds[1:]
    stack = [
        (
            FINGERPRINT_BITS - 1,
            np.array([starts, ends, starts, ends, np.zeros_like(starts)], np.int32),
        )
    ]
    while stack:
        bit, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left_idx = pairs[0][is_leaf_pair]
        right_idx = pairs[2][is_leaf_pair]
        is_close = (left_idx != right_idx) & (
            np.bitwise_count(fingerprints[left_idx] ^ fingerprints[right_idx])
            <= max_distance
        )
        yield left_idx[is_close], right_idx[is_close]

        left_start, left_end, right_start, right_end, distance = pairs.compress(
            ~is_leaf_pair, axis=1
        )
        right_children = get_children(right_start, right_end, bit)
        child_pairs = []
        for left_bit, left in enumerate(get_children(left_start, left_end, bit)):
            for right_bit, right in enumerate(right_children):
                child_distance = distance + (left_bit != right_bit)
                keep = (
                    (child_distance <= max_distance)
                    & (left[0] < left[1])
                    & (right[0] < right[1])
                    & (left[0] <= right[0])
                )
                child_pairs.append(
                    np.array([*left, *right, child_distance]).compress(keep, axis=1)
                )
        pairs = np.concatenate(child_pairs, axis=1)
        offsets = range(0, pairs.shape[1], _NODE_PAIRS_PER_STEP)
        stack += [
            (bit - 1, pairs[:, offset : offset + _NODE_PAIRS_PER_STEP])
            for offset in offsets
        ]


def _union_components(parents: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Update the union-find array ``parents`` in place until each ``src`` has the same root as its ``dst``."""
    while (unmerged := parents[src] != parents[dst]).any():
        src = parents[src[unmerged]]
        dst = parents[dst[unmerged]]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents[:] = grandparents


def _build_spanning_edges(table: pa.Table, max_distance: int) -> pa.Table:
    """Return a spanning forest of the close pairs in each tile, with at most one edge per fingerprint."""
    columns = [
        table[name].to_numpy().view(np.uint64) for name in ("tile", "fingerprint")
    ]
    tiles, fingerprints = np.unique(np.column_stack(columns), axis=0).T.copy()
    bounds = np.append(np.unique(tiles, return_index=True)[1], len(tiles))
    vertices, vertex_ids = np.unique(fingerprints.view(np.int64), return_inverse=True)
    parents = np.arange(len(vertices))
    for left_idx, right_idx in find_close_pairs(fingerprints, bounds, max_distance):
        _union_components(parents, vertex_ids[left_idx], vertex_ids[right_idx])
    non_roots = np.flatnonzero(parents != np.arange(len(vertices)))
    return pa.table({"one": vertices[non_roots], "other": vertices[parents[non_roots]]})


def build_root_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    Larger inputs get more and wider masks to keep the subtries small.
    """
    target_bits = min(
        math.log2(max(num_fingerprints, 1) / _TARGET_SUBTRIE_SIZE), FINGERPRINT_BITS / 2
    )
    num_blocks = next(
        n
        for n in range(max_distance + 1, FINGERPRINT_BITS + 1)
        if FINGERPRINT_BITS * (n - max_distance) / n >= target_bits
    )
    block_masks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def build_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``(one, other)`` with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be materialized and have distinct values in its bigint column ``fingerprint``. A dense
    cluster yields a spanning tree instead of all its pairs, so an edge's endpoints may be only transitively close.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS // 2:
        raise ValueError(
            f"the distance must be from 0 to {FINGERPRINT_BITS // 2 - 1} bits, not {max_distance}"
        )
    spark = fingerprints.sparkSession
    num_fingerprints = fingerprints.count()
    masks = build_root_masks(num_fingerprints, max_distance)
    shard_size = FINGERPRINTS_PER_SHARD.value(spark)
    root_keys = array(
        *(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks)
    )
    keyed = fingerprints.select("fingerprint", explode(root_keys).alias("root"))
    shard_counts = aggregate(keyed, ["root"], shards=f"ceil(count(*) / {shard_size})")
    skewed_roots = materialize_to_storage(
        shard_counts.filter("shards > 2"), "crowded-subtries"
    )
    num_replicated_rows = skewed_roots.selectExpr(
        f"coalesce(sum(shards * (shards - 1) * {shard_size}), 0)"
    ).first()[0]
    num_groups = max(
        get_shuffle_partitions(spark),
        (num_fingerprints * len(masks) + num_replicated_rows) // _ROWS_PER_CALL,
    )

    # Non-skewed subtries default to two shards, which form a single tile.
    tiled = (
        adaptive_join(keyed, skewed_roots, ["root"], salt_by="fingerprint")
        .fillna({"shards": 2})
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), shards) AS own",
            "explode(sequence(0L, shards - 1)) AS partner",
        )
        .filter("own <> partner")
        .selectExpr(
            "fingerprint",
            "xxhash64(root, least(own, partner), greatest(own, partner)) AS tile",
        )
    )

    def build_edges(table: pa.Table) -> pa.Table:
        return _build_spanning_edges(table, max_distance)

    return tiled.groupBy(pmod("tile", lit(num_groups))).applyInArrow(
        build_edges, "one bigint, other bigint"
    )
