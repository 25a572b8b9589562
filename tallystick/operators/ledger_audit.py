"""Verify the integrity of a ledger's hash chains.

A row's link is checked against the *stored* hash of the preceding row, and its hash is recomputed from
its own *stored* previous hash. Validating a row therefore needs only that row and its predecessor, so
even a single chain can be audited in parallel, although it had to be written sequentially.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallystick.functions.canonical import entry_hash, with_canonical_json
from tallystick.functions.json_members import member, with_json_members
from tallystick.operators.keyed import (
    aggregate,
    last_per_key,
    salted_join,
    bloom_prefilter,
    union_all,
)
from tallystick.operators.ledger_entries import ENVELOPE_COLUMNS, assign_chain_id
from tallystick.operators.running import (
    SkewAwareWindow,
    running_count,
    running_last,
    lag_value,
    with_running_measures,
    partition_sum,
)
from tallystick.runtime import checkpoint_dataframe
from tallystick.schemas import CHAIN_HEAD_SCHEMA

FAULT_FIELDS = {
    "ledger_id": "bigint",
    "kind": "string",
    "event_id": "string",
    "expected_hash": "string",
    "actual_hash": "string",
}


def build_chain_ordering(ledger_df: DataFrame) -> SkewAwareWindow:
    """Build a window partitioned by chain and ordered by ledger id, with long chains split into slices."""
    return SkewAwareWindow(ledger_df, ["chain_id"], ["ledger_id"])


def with_hash_check(ledger_df: DataFrame, is_canonical: bool = False) -> DataFrame:
    """Add ``expected_hash`` (null if the payload is not valid JSON) and the ``hash_wrong`` flag.

    Set ``is_canonical`` if the payloads were stored in canonical form, as this library stores them. They
    are then hashed as is, and any change to their text is a fault.
    """
    hash_input_df = (
        ledger_df.withColumn("hashed", col("payload"))
        if is_canonical
        else with_canonical_json(ledger_df, "payload", "hashed")
    )
    return hash_input_df.withColumn(
        "expected_hash", entry_hash("previous_hash", "hashed")
    ).selectExpr(
        "* EXCEPT (hashed)", "expected_hash IS DISTINCT FROM event_hash AS hash_wrong"
    )


def with_link_check(
    df: DataFrame, window: SkewAwareWindow, start_hash: str = "NULL"
) -> DataFrame:
    """Add ``preceding_ledger_id``, ``expected_previous_hash`` and ``link_broken``.

    ``start_hash`` is a SQL expression for the expected ``previous_hash`` of a chain's first row.
    """
    lagged_df = window.scan(df, preceding=lag_value("struct(ledger_id, event_hash)"))
    expected_hash_expr = f"coalesce(preceding.event_hash, {start_hash})"
    return lagged_df.selectExpr(
        "* EXCEPT (preceding)",
        "preceding.ledger_id AS preceding_ledger_id",
        f"{expected_hash_expr} AS expected_previous_hash",
        f"previous_hash IS DISTINCT FROM {expected_hash_expr} AS link_broken",
    )


def with_fault(checked_df: DataFrame) -> DataFrame:
    """Add a ``fault`` struct from the hash and link check results, or null if the row is valid.

    A broken link takes precedence over a hash mismatch. The struct's first field is the ledger id, so
    ``min(fault)`` is a chain's first fault.
    """
    fault_expr = """CASE
        WHEN link_broken THEN struct(ledger_id, 'CHAIN_BROKEN' AS kind, event_id,
                                     expected_previous_hash AS expected_hash, previous_hash AS actual_hash)
        WHEN hash_wrong THEN struct(ledger_id, 'HASH_MISMATCH' AS kind, event_id,
                                    expected_hash, event_hash AS actual_hash) END"""
    return checked_df.selectExpr("*", f"{fault_expr} AS fault")


def verify_chains(ledger_df: DataFrame, is_canonical: bool = False) -> DataFrame:
    """Return each chain's ``verdict`` and first fault. An empty ledger yields one row with verdict EMPTY."""
    checked_df = with_fault(
        with_link_check(
            with_hash_check(ledger_df, is_canonical), build_chain_ordering(ledger_df)
        )
    )
    agg_exprs = {"row_count": "count(*)", "fault": "min(fault)"}
    if ledger_df.isEmpty():
        chains_df = aggregate(checked_df, [], chain_id="max(chain_id)", **agg_exprs)
    else:
        chains_df = aggregate(checked_df, ["chain_id"], **agg_exprs)
    return chains_df.selectExpr(
        "chain_id",
        "coalesce(fault.kind, if(row_count = 0, 'EMPTY', 'CHAIN_VALID')) AS verdict",
        "row_count",
        "fault.ledger_id AS fault_ledger_id",
        "fault.event_id AS fault_event_id",
        "fault.expected_hash",
        "fault.actual_hash",
    )


def broken_links(ledger_df: DataFrame) -> DataFrame:
    """Return rows whose ``previous_hash`` does not match the preceding row's hash. Payloads are not read."""
    return (
        with_link_check(ledger_df, build_chain_ordering(ledger_df))
        .filter("link_broken")
        .selectExpr(
            "ledger_id",
            "chain_id",
            "preceding_ledger_id",
            "expected_previous_hash",
            "previous_hash AS actual_previous_hash",
        )
    )


def wrong_hashes(ledger_df: DataFrame, is_canonical: bool = False) -> DataFrame:
    """Return rows whose stored hash does not match the recomputed hash. Requires no shuffle."""
    mismatched_df = with_hash_check(ledger_df, is_canonical).filter("hash_wrong")
    return mismatched_df.selectExpr(
        "ledger_id",
        "chain_id",
        "event_id",
        "expected_hash",
        "event_hash AS actual_hash",
    )


def canonicalize_payloads(ledger_df: DataFrame) -> DataFrame:
    """Return each payload in canonical form, with a flag for whether it differs from the stored text."""
    return with_canonical_json(ledger_df, "payload", "canonical_payload").selectExpr(
        "ledger_id", "canonical_payload", "canonical_payload <> payload AS changed"
    )


def find_envelope_mismatches(ledger_df: DataFrame, num_chains: int = 0) -> DataFrame:
    """Return one row for each unhashed column value that does not match the payload.

    By default the ledger has one chain per customer. If ``num_chains`` is set, rows are instead expected
    to be distributed over that many chains by event id.
    """
    column_to_field = {
        **{name: name for name in ENVELOPE_COLUMNS},
        "chain_id": "customer_id",
    }
    parsed_df = with_json_members(ledger_df, "payload", column_to_field.values())
    extracted_df = parsed_df.withColumns(
        {f"sent_{column}": member(field) for column, field in column_to_field.items()}
    )
    if num_chains:
        extracted_df = extracted_df.withColumn(
            "sent_chain_id", assign_chain_id(num_chains, "sent_event_id")
        )
    stack_args = ", ".join(
        f"'{column}', {column}, sent_{column}" for column in column_to_field
    )
    return (
        extracted_df.selectExpr(
            "ledger_id",
            "doc IS NULL AS unreadable",
            f"""stack({len(column_to_field) + 1}, {stack_args}, 'payload', NULL, NULL)
                AS (column_name, column_value, payload_value)""",
        )
        .filter(
            "if(unreadable, column_name = 'payload', column_value IS DISTINCT FROM payload_value)"
        )
        .drop("unreadable")
    )


def verify_anchors(ledger_df: DataFrame, anchors_df: DataFrame) -> DataFrame:
    """Check each anchor (saved chain head) against the ledger to detect changes the chain alone cannot reveal.

    Anchors are unioned and sorted with the rows of their chain, so the rows after each anchor can be
    counted with a running count instead of a range join.
    """
    distinct_anchors_df = aggregate(
        anchors_df, list(CHAIN_HEAD_SCHEMA), first_saved_at="min(saved_at)"
    )
    distinct_anchors_df = distinct_anchors_df.selectExpr(
        "* EXCEPT (event_hash)", "event_hash AS anchor_hash", "true AS is_anchor"
    )
    combined_df = union_all(
        [
            ledger_df.selectExpr(*CHAIN_HEAD_SCHEMA, "false AS is_anchor"),
            distinct_anchors_df,
        ]
    )
    windowed_df = with_running_measures(
        combined_df,
        ["chain_id"],
        ["ledger_id", "is_anchor"],
        nearest=running_last("if(is_anchor, NULL, struct(ledger_id, event_hash))"),
        rows_so_far=running_count("NOT is_anchor"),
        chain_rows=partition_sum("if(is_anchor, 0L, 1L)"),
    )
    comparison_df = windowed_df.filter("is_anchor").selectExpr(
        "*",
        "if(nearest.ledger_id = ledger_id, nearest.event_hash, NULL) AS stored_hash",
        "chain_rows - rows_so_far AS rows_after",
    )
    return comparison_df.selectExpr(
        "chain_id",
        "ledger_id",
        "anchor_hash",
        "first_saved_at",
        "stored_hash",
        """CASE WHEN chain_rows = 0 THEN 'CHAIN_MISSING'
                WHEN stored_hash IS NULL AND rows_after = 0 THEN 'TRUNCATED'
                WHEN stored_hash IS NULL THEN 'ROW_MISSING'
                WHEN stored_hash <> anchor_hash THEN 'REWRITTEN'
                ELSE 'MATCH' END AS finding""",
        "rows_after",
    )


def verify_since_anchors(
    ledger_df: DataFrame, anchors_df: DataFrame, is_canonical: bool = False
) -> DataFrame:
    """Incrementally verify the rows after each chain's latest anchor. ``head`` is the last row checked.

    Those rows are identified from the id columns alone. Payloads are then read from the lowest such id
    onwards, Bloom-filtered and hashed before the join, so they are never shuffled.
    """
    latest_anchors_df = last_per_key(
        anchors_df, ["chain_id"], "struct(ledger_id, saved_at, event_hash)"
    ).selectExpr(
        "chain_id", "ledger_id AS anchor_ledger_id", "event_hash AS anchor_hash"
    )
    window = build_chain_ordering(ledger_df)
    id_cols = ["chain_id", "ledger_id"]
    anchored_df = salted_join(
        ledger_df.select(*id_cols),
        latest_anchors_df,
        ["chain_id"],
        salt_by="ledger_id",
        cuts=window.cuts,
    )
    pending_df = checkpoint_dataframe(
        anchored_df.filter("coalesce(ledger_id > anchor_ledger_id, true)").select(
            *id_cols, "anchor_hash"
        )
    )
    candidates_df = bloom_prefilter(
        ledger_df.filter(
            col("ledger_id") >= pending_df.agg(F.min("ledger_id")).first()[0]
        ),
        pending_df.select(*id_cols),
    )
    hashed_df = (
        with_hash_check(candidates_df, is_canonical)
        .drop("payload")
        .join(pending_df, id_cols)
    )
    checked_df = with_fault(
        with_link_check(window.stable(hashed_df), window, "anchor_hash")
    )
    chain_results_df = aggregate(
        checked_df,
        ["chain_id"],
        row_count="count(*)",
        fault="min(fault)",
        head="max(struct(ledger_id, event_hash))",
    )
    chains_df = (
        ledger_df.selectExpr("chain_id")
        .distinct()
        .join(latest_anchors_df, "chain_id", "left")
    )
    return chains_df.join(chain_results_df, "chain_id", "left").selectExpr(
        "chain_id",
        "anchor_ledger_id",
        "coalesce(row_count, 0) AS rows_checked",
        "coalesce(fault.kind, if(row_count IS NULL, 'NO_NEW_ROWS', 'CHAIN_VALID')) AS verdict",
        "fault.ledger_id AS fault_ledger_id",
        "head",
    )
