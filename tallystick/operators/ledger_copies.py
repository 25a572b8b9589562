"""Compare a local ledger with a replica, and restore missing or corrupt rows from the replica."""

from pyspark.sql import DataFrame

from tallystick.operators.keyed import aggregate, bloom_prefilter, union_all
from tallystick.operators.ledger_audit import with_hash_check
from tallystick.operators.ledger_forensics import (
    build_merkle_leaves,
    reduce_leaves_to_roots,
)
from tallystick.runtime import checkpoint_dataframe
from tallystick.schemas import LEDGER_SCHEMA

_SIDES = ("own", "replica")


def compare_replicas(local_df: DataFrame, replica_df: DataFrame) -> DataFrame:
    """Return both Merkle roots and the first position where stored hashes differ, for each chain in either ledger.

    Each ledger's Merkle trees are built independently. Leaves are compared only for chains whose trees differ
    or that contain a malformed hash. Nodes concatenate their children without a delimiter, so leaves of the
    wrong length could differ and still produce the same root.
    """
    leaves_by_side = {
        side: checkpoint_dataframe(build_merkle_leaves(df))
        for side, df in zip(_SIDES, (local_df, replica_df))
    }
    local_roots_df, replica_roots_df = (
        reduce_leaves_to_roots(df).selectExpr(
            "chain_id", f"leaf_count AS {side}_rows", f"root_hash AS {side}_root"
        )
        for side, df in leaves_by_side.items()
    )
    roots_df = checkpoint_dataframe(
        local_roots_df.join(replica_roots_df, "chain_id", "full").fillna(
            0, ["own_rows", "replica_rows"]
        )
    )
    all_leaves_df = union_all(
        df.selectExpr("*", f"struct(ledger_id, event_hash) AS {side}")
        for side, df in leaves_by_side.items()
    )
    mismatched_chains_df = roots_df.filter(
        "own_rows <> replica_rows OR own_root <> replica_root"
    ).select("chain_id")
    candidate_chains_df = mismatched_chains_df.union(
        all_leaves_df.filter("octet_length(event_hash) <> 64").select("chain_id")
    ).distinct()
    leaf_pairs_df = aggregate(
        bloom_prefilter(all_leaves_df, candidate_chains_df),
        ["chain_id", "place"],
        own="max(own)",
        replica="max(replica)",
    )
    first_diffs_df = aggregate(
        leaf_pairs_df.filter("own.event_hash IS DISTINCT FROM replica.event_hash"),
        ["chain_id"],
        first="min(struct(place, own, replica))",
    )
    return roots_df.join(first_diffs_df, "chain_id", "left").selectExpr(
        "chain_id",
        """CASE WHEN first IS NULL THEN 'SAME'
                WHEN replica_rows = 0 THEN 'ONLY_OWN'
                WHEN own_rows = 0 THEN 'ONLY_REPLICA'
                WHEN first.replica IS NULL THEN 'REPLICA_BEHIND'
                WHEN first.own IS NULL THEN 'REPLICA_AHEAD'
                ELSE 'DIVERGED' END AS finding""",
        "own_rows",
        "replica_rows",
        "own_root",
        "replica_root",
        "first.place AS first_difference",
        "first.own.ledger_id AS own_ledger_id",
        "first.own.event_hash AS own_hash",
        "first.replica.ledger_id AS replica_ledger_id",
        "first.replica.event_hash AS replica_hash",
    )


def plan_restore(
    local_df: DataFrame, replica_df: DataFrame, ids_per_chain: bool = False
) -> DataFrame:
    """Return the ``own`` and ``replica`` rows as structs, and the ``action`` to take, for each id in either ledger.

    A row is valid if its stored hash matches its content. An id that exists only as an invalid replica row
    gets a null action. Set ``ids_per_chain`` if ledger ids are unique only within a chain, as in ledgers created
    by this library, to add ``chain_id`` to the join key.
    """
    join_keys = ["ledger_id", "chain_id"] if ids_per_chain else ["ledger_id"]
    local_df, replica_df = (
        with_hash_check(df).selectExpr(
            *join_keys,
            f"struct({', '.join(LEDGER_SCHEMA)}) AS {side}",
            f"NOT hash_wrong AS {side}_is_sound",
        )
        for side, df in zip(_SIDES, (local_df, replica_df))
    )
    action_expr = """CASE
        WHEN own IS NULL THEN if(replica_is_sound, 'RECOVERED', NULL)
        WHEN NOT own_is_sound THEN if(replica_is_sound, 'REPLACED', 'UNREPAIRED')
        WHEN replica_is_sound AND (own.chain_id <> replica.chain_id OR own.event_hash <> replica.event_hash)
            THEN 'CONFLICT'
        ELSE 'KEPT' END"""
    return local_df.join(replica_df, join_keys, "full").selectExpr(
        "own", "replica", "replica_is_sound", f"{action_expr} AS action"
    )


def get_restored_rows(plan_df: DataFrame) -> DataFrame:
    """Return the restored ledger for a ``plan_restore`` result, with each row unmodified and its ``action`` added."""
    entry_expr = "if(action IN ('RECOVERED', 'REPLACED'), replica, own) AS entry"
    return (
        plan_df.filter("action IS NOT NULL")
        .selectExpr(entry_expr, "action")
        .select("entry.*", "action")
    )


def get_discarded_rows(plan_df: DataFrame) -> DataFrame:
    """Return the rows that a ``plan_restore`` result discards, with the reason in ``problem``."""
    problem_expr = """CASE WHEN NOT replica_is_sound THEN 'UNSOUND_IN_REPLICA'
        WHEN action IN ('REPLACED', 'CONFLICT') THEN action END AS problem"""
    classified_df = plan_df.selectExpr(
        "if(action = 'REPLACED', own, replica) AS entry", problem_expr
    )
    return classified_df.filter("problem IS NOT NULL").select("entry.*", "problem")
