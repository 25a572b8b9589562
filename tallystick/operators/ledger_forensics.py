"""Forensics for a corrupted ledger: fork detection, intact segments, hash link traversal and Merkle roots."""

from pyspark.sql import DataFrame

from tallystick.functions.json_members import members, with_json_members
from tallystick.operators.chaining import longest_chain
from tallystick.operators.graphs import find_paths_to_roots
from tallystick.operators.keyed import aggregate, salted_join
from tallystick.operators.ledger_audit import (
    build_chain_ordering,
    with_hash_check,
    with_link_check,
)
from tallystick.operators.running import running_count, running_max, lag_value
from tallystick.runtime import checkpoint_dataframe
from tallystick.schemas import CHAIN_HEAD_SCHEMA

_LINK_COLUMNS = ("chain_id", "ledger_id", "previous_hash", "event_hash")
_TREE_LEVELS_PER_PASS = 10


def find_forks(ledger: DataFrame) -> DataFrame:
    """Return the ``previous_hash`` values, including null, that are shared by multiple rows of a chain."""
    hash_refs = ledger.selectExpr(
        "chain_id",
        "stack(2, previous_hash, ledger_id, NULL, event_hash, NULL, ledger_id) AS (hash, child, owner)",
    )
    branch_counts = aggregate(
        hash_refs,
        ["chain_id", "hash"],
        branches="count(child)",
        first_ledger_id="min(child)",
        last_ledger_id="max(child)",
        parent_ledger_id="min(owner)",
    )
    return branch_counts.filter("branches > 1").withColumnRenamed(
        "hash", "previous_hash"
    )


def find_intact_segments(ledger: DataFrame, canonical: bool = False) -> DataFrame:
    """Return the maximal segments of each chain in which all hashes and internal links are valid."""
    chain_window = build_chain_ordering(ledger)
    hash_checked = chain_window.stable(
        with_hash_check(ledger, canonical).selectExpr(*_LINK_COLUMNS, "hash_wrong")
    )
    # A row continues a segment only if it links to a predecessor whose own hash is valid.
    with_predecessor = chain_window.scan(
        hash_checked, sound_before=lag_value("if(hash_wrong, NULL, event_hash)")
    )
    is_segment_start = (
        "NOT hash_wrong AND NOT coalesce(previous_hash = sound_before, false)"
    )
    return aggregate(
        chain_window.scan(
            with_predecessor, segment_no=running_count(is_segment_start)
        ).filter("NOT hash_wrong"),
        ["chain_id", "segment_no"],
        first_ledger_id="min(ledger_id)",
        last_ledger_id="max(ledger_id)",
        row_count="count(*)",
    )


def compute_net_positions(ledger: DataFrame, canonical: bool = False) -> DataFrame:
    """Compute net ordered quantity per chain and asset, both overall and before the chain's first invalid row."""
    field_types = {"asset": "string", "side": "string", "quantity": "bigint"}
    chain_window = build_chain_ordering(ledger)
    orders = with_json_members(
        with_hash_check(ledger, canonical), "payload", field_types
    ).withColumns(members(field_types))
    # Use decimals so that sums of 64-bit quantities cannot overflow, regardless of summation order.
    signed_quantity = "CASE side WHEN 'BUY' THEN 1 WHEN 'SELL' THEN -1 END * cast(quantity AS decimal(19, 0))"
    changes = chain_window.stable(
        orders.selectExpr(
            *_LINK_COLUMNS, "hash_wrong", "asset", f"{signed_quantity} AS change"
        )
    )
    flagged = chain_window.scan(
        with_link_check(changes, chain_window),
        damaged=running_max("link_broken OR hash_wrong"),
    )
    return aggregate(
        flagged.filter("asset IS NOT NULL AND change IS NOT NULL"),
        ["chain_id", "asset"],
        entries="count(*)",
        net_quantity="try_cast(sum(change) AS bigint)",
        verified_entries="count_if(NOT damaged)",
        verified_net_quantity="try_cast(sum(if(damaged, 0, change)) AS bigint)",
    )


def _runs(ledger: DataFrame) -> DataFrame:
    """Return each row with its parent, the first row of its run, and its ``offset`` from that row.

    A run is a contiguous sequence of rows in which each row's parent is the preceding row by id.
    """
    parent_lookup = aggregate(
        ledger, ["chain_id", "event_hash"], parent_id="min(ledger_id)"
    )
    parent_lookup = parent_lookup.withColumnRenamed("event_hash", "previous_hash")
    with_parent = salted_join(
        ledger, parent_lookup, ["chain_id", "previous_hash"], salt_by="ledger_id"
    )
    chain_window = build_chain_ordering(ledger)
    links = with_parent.selectExpr(
        "chain_id", "ledger_id", "parent_id", "previous_hash IS NULL AS is_start"
    )
    numbered = chain_window.scan(
        chain_window.stable(links),
        place=running_count(),
        preceding_id=lag_value("ledger_id"),
    )
    run_start = running_max(
        "if(parent_id = preceding_id, NULL, struct(ledger_id, place))"
    )
    return chain_window.scan(numbered, leader=run_start).selectExpr(
        *links.columns,
        "leader.ledger_id AS leader_id",
        "place - leader.place AS offset",
    )


def traverse_hash_links(ledger: DataFrame) -> DataFrame:
    """Return each row's root and depth, based only on hash links.

    Most rows directly follow their parent, so each such run is contracted to its first row before the
    traversal. Ledger ids are only an optimization hint: out-of-order ids just produce shorter runs.
    """
    run_rows = checkpoint_dataframe(_runs(ledger))
    parent_lookup = run_rows.selectExpr(
        "chain_id", "ledger_id AS parent_id", "struct(leader_id, offset) AS above"
    )
    run_nodes = salted_join(
        run_rows.filter("offset = 0"),
        parent_lookup,
        ["chain_id", "parent_id"],
        salt_by="ledger_id",
    ).selectExpr(
        "struct(chain_id, leader_id) AS node",
        "struct(chain_id, above.leader_id) AS parent",
        "if(parent_id IS NULL, struct(ledger_id, is_start), NULL) AS root",
        "coalesce(above.offset + 1, 0) AS distance",
    )
    root_paths = find_paths_to_roots(run_nodes).selectExpr("node.*", "root", "distance")
    return salted_join(
        run_rows, root_paths, ["chain_id", "leader_id"], salt_by="ledger_id"
    ).selectExpr(
        "ledger_id",
        "chain_id",
        "root.ledger_id AS root_ledger_id",
        "distance + offset AS depth",
        "coalesce(root.is_start, false) AS from_start",
    )


def build_merkle_leaves(ledger: DataFrame) -> DataFrame:
    """Return each row's id and stored hash, with its 1-based position in the chain as ``place``."""
    hashes = ledger.select(*CHAIN_HEAD_SCHEMA)
    return (
        build_chain_ordering(hashes).scan(hashes, place=running_count()).drop("_slice")
    )


def compute_merkle_roots(
    ledger: DataFrame, levels_per_pass: int = _TREE_LEVELS_PER_PASS
) -> DataFrame:
    """Compute the root of a binary Merkle tree over each chain's stored hashes."""
    return reduce_leaves_to_roots(build_merkle_leaves(ledger), levels_per_pass)


def reduce_leaves_to_roots(
    leaves: DataFrame, levels_per_pass: int = _TREE_LEVELS_PER_PASS
) -> DataFrame:
    """Reduce ``build_merkle_leaves`` output to one root per chain. Unpaired nodes are promoted unchanged.

    An aligned block of ``2 ** levels_per_pass`` nodes is an independent subtree. Each pass collects these
    fixed-size blocks and reduces each one to a single node for the next pass.
    """
    hash_pairs_sql = """transform(sequence(0, size(nodes) - 1, 2),
        i -> coalesce(sha2(concat(nodes[i], get(nodes, i + 1)), 256), nodes[i]))"""
    block_hashes_sql = "sort_array(collect_list(struct(place, root_hash))).root_hash"
    nodes = leaves.selectExpr(
        "chain_id", "place - 1 AS place", "1L AS leaf_count", "event_hash AS root_hash"
    )
    for _ in range(0, max(longest_chain(leaves) - 1, 0).bit_length(), levels_per_pass):
        nodes = aggregate(
            nodes.selectExpr("*", f"shiftright(place, {levels_per_pass}) AS block_no"),
            ["chain_id", "block_no"],
            leaf_count="sum(leaf_count)",
            root_hash=f"aggregate(sequence(1, {levels_per_pass}), {block_hashes_sql}, (nodes, level) -> {hash_pairs_sql})[0]",
        ).withColumnRenamed("block_no", "place")
    return nodes.selectExpr(
        "chain_id",
        "leaf_count",
        "if(leaf_count = 1, 0, length(bin(leaf_count - 1))) AS levels",
        "root_hash",
    )
