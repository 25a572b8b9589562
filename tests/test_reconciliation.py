"""Tests for reconciliation of handwritten event sequences and idempotency of the jobs that persist tables."""

from collections import Counter
from itertools import product

from tallystick.operators.reconciliation import (
    compute_running_results,
    trade_states,
    with_status,
)
from tallystick.plans import reconciliation, reconciliation_sql, reports
from tallystick.schemas import TRADE_STATE_SCHEMA
from tests.awkward_data import generate_edge_case_tables
from tests.brute_force import select_fields
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    query_duckdb,
    read_parquet_rows,
    write_tables,
)

PENDING = "PENDING"
CONSISTENT = "CONSISTENT"
FAILED = "SETTLEMENT_FAILED"
BLOCKED = "CUSTODY_BLOCKED"
STAGE_BY_STATUS = {
    "SETTLED": "settlement",
    "FAILED": "settlement",
    "DELIVERED": "custody",
    "BLOCKED": "custody",
}
SEQUENCES = {
    "order execution SETTLED DELIVERED": [PENDING] * 3 + [CONSISTENT],
    "DELIVERED SETTLED execution order": [PENDING] * 3 + [CONSISTENT],
    "order execution SETTLED BLOCKED": [PENDING] * 3 + [BLOCKED],
    "order execution FAILED SETTLED": [PENDING] * 2 + [FAILED, PENDING],
    "order execution SETTLED DELIVERED FAILED": [PENDING] * 3 + [CONSISTENT, FAILED],
    "BLOCKED FAILED": [BLOCKED, FAILED],
    "order order": [PENDING] * 2,
}


def test_status_counts_across_all_36_states(spark):
    schema = {
        "has_approved_order": "boolean",
        "has_execution": "boolean",
        "settlement_status": "string",
        "custody_status": "string",
    }
    states = product(
        [False, True],
        [False, True],
        [None, "SETTLED", "FAILED"],
        [None, "DELIVERED", "BLOCKED"],
    )
    results = collect_rows(
        with_status(
            create_df(spark, schema, (dict(zip(schema, state)) for state in states))
        )
    )
    status_counts = Counter(
        (row["reconciliation_status"], row["is_complete"]) for row in results
    )
    assert status_counts == {
        (CONSISTENT, True): 1,
        (FAILED, False): 12,
        (BLOCKED, False): 8,
        (PENDING, False): 15,
    }


def test_latest_event_determines_status_and_no_status_is_terminal(spark):
    string_columns = dict.fromkeys(
        ["trade_id", "stage", "stage_id", "status", "reason"], "string"
    )
    rows = (
        {
            "trade_id": sequence,
            "seq": seq,
            "stage": STAGE_BY_STATUS.get(step, step),
            "status": step if step in STAGE_BY_STATUS else None,
            "reason": "hold" if step == "FAILED" else None,
        }
        for sequence in SEQUENCES
        for seq, step in enumerate(sequence.split())
    )
    events_df = create_df(
        spark, {"seq": "bigint", "stage_no": "bigint", **string_columns}, rows
    )
    history = sorted(
        collect_rows(compute_running_results(events_df)), key=lambda row: row["seq"]
    )
    states = {row["trade_id"]: row for row in collect_rows(trade_states(events_df))}
    for sequence, statuses in SEQUENCES.items():
        assert [
            row["reconciliation_status"]
            for row in history
            if row["trade_id"] == sequence
        ] == statuses
        assert states[sequence]["reconciliation_status"] == statuses[-1]
    assert states["order execution FAILED SETTLED"]["settlement_reason"] is None
    assert states["BLOCKED FAILED"]["settlement_reason"] == "hold"


def test_incremental_merge_matches_full_merge_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    initial_tables = {
        table: [row for row in rows if row.get("seq", 0) < 400]
        for table, rows in generate_edge_case_tables().items()
    }
    _, merged_df, rerun_df = (
        reconciliation.trade_state_merge(spark, data_dir, str(tmp_path / "out"))
        for data_dir in (
            write_tables(tmp_path / "early", initial_tables),
            awkward_dir,
            awkward_dir,
        )
    )
    expected = [
        select_fields(row, *TRADE_STATE_SCHEMA)
        for row in query_duckdb(awkward_dir, reconciliation_sql.TRADE_STATE_MERGE)
    ]
    assert_same_rows(merged_df.select(*TRADE_STATE_SCHEMA), expected)
    assert_same_rows(rerun_df.select(*TRADE_STATE_SCHEMA), expected)
    assert {row["merge_action"] for row in collect_rows(rerun_df)} == {"UNCHANGED"}
    assert read_parquet_rows(tmp_path / "out/trade_states/changes/batch=3") == []


def test_reruns_do_not_duplicate_changelog_or_fact_rows(spark, awkward_dir, tmp_path):
    for job in (reconciliation.reconciliation_changelog, reports.approved_trade_facts):
        first_run_rows = collect_rows(job(spark, awkward_dir, str(tmp_path)))
        assert_same_rows(job(spark, awkward_dir, str(tmp_path)), first_run_rows)
