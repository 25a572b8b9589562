"""Streaming jobs produce the same result regardless of micro-batch boundaries, restarts and crashes."""

import json
import os
import threading
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallystick.files import Folder
from tallystick.plans import monitors, services
from tallystick.schemas import FEEDS, RESULT_SCHEMA, Feeds
from tallystick.settings import BROADCAST_BYTES
from tallystick.sources.inputs import stream_table
from tallystick.sources.message_log import FileLog
from tallystick.streaming.dedup import Deduplicator
from tallystick.streaming.lifecycle import TradeLifecycle
from tallystick.streaming.runner import Pace
from tests import brute_force
from tests.awkward_data import generate_edge_case_tables
from tests.expected import JOBS, assert_matches_reference
from tests.support import (
    assert_same_rows,
    at,
    read_input_rows,
    get_physical_plan,
    collect_rows,
    settings,
    read_parquet_rows,
    write_tables,
)

CONTINUOUS_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__ in (services.__name__, monitors.__name__)
]


def build_input_batches() -> list[dict[str, list[dict]]]:
    """Split the edge-case tables into three consecutive batches."""
    tables = generate_edge_case_tables(in_step=True)
    offset_columns = {
        "ledger_events": "ledger_id",
        "topic_messages": "seq",
        **{f.table: "seq" for f in FEEDS},
    }
    return [
        {
            name: [row for row in tables[name] if low <= row[column] < high]
            for name, column in offset_columns.items()
        }
        for low, high in ((-100, 151), (151, 333), (333, 2**62))
    ]


@pytest.fixture(scope="module")
def crashing():
    """Yield a dict of output directory to allowed table writes; these commit and then raise, later ones only raise."""
    remaining_writes = {}
    lock = threading.Lock()
    original_publish = Folder.publish

    def failing_publish(directory: Folder, *args) -> None:
        if "/_progress/" in directory.path or directory.path.endswith("/_announced"):
            return original_publish(directory, *args)
        with lock:
            output = next(
                (
                    path
                    for path in list(remaining_writes)
                    if directory.path.startswith(f"{path}/")
                ),
                None,
            )
            should_write = output is None or remaining_writes[output] > 0
            if output:
                remaining_writes[output] -= 1
        if should_write:
            original_publish(directory, *args)
        if output:
            raise OSError("simulated crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish", failing_publish)
        yield remaining_writes


def sorted_seqs(rows) -> list[int]:
    return sorted(row["seq"] for row in rows)


def find_invalid_seqs(
    data_dir: str, topics: tuple[str, ...], *required_fields: str
) -> list[int]:
    messages = brute_force.messages(data_dir, *topics)
    return sorted(
        set(sorted_seqs(messages))
        - set(
            sorted_seqs(brute_force.extract_string_fields(messages, *required_fields))
        )
    )


def check_ledger_writer(
    session, data_dir: str, output: Path, result: list[dict]
) -> None:
    initial_rows = read_input_rows(data_dir, "ledger_events")
    stored_rows = read_parquet_rows(output / "ledger_events")
    assert_same_rows(
        [
            brute_force.select_fields(row, *initial_rows[0])
            for row in stored_rows
            if row["seq"] is None
        ],
        initial_rows,
    )
    ledger_ids = [
        row["ledger_id"] for row in sorted(result, key=lambda row: row["seq"])
    ]
    assert (
        ledger_ids == sorted(set(ledger_ids))
        and ledger_ids[0] > initial_rows[-1]["ledger_id"]
    )
    non_null_columns = (
        "event_type",
        "source_network",
        "validation_status",
        "created_at",
    )
    assert all(
        row[name] is not None
        for row in stored_rows
        if row["seq"] is not None
        for name in non_null_columns
    )
    invalid_seqs = find_invalid_seqs(
        data_dir, (brute_force.APPROVED,), "event_id", "customer_id"
    )
    assert sorted_seqs(read_parquet_rows(output / "quarantine")) == invalid_seqs


def check_reconciler(session, data_dir: str, output: Path, result: list[dict]) -> None:
    published = {
        row["seq"]: (row["msg_key"], json.loads(row["msg_value"]))
        for row in read_parquet_rows(output / "reconciliation.results")
    }
    assert published == {
        row["seq"]: (row["trade_id"], brute_force.select_fields(row, *RESULT_SCHEMA))
        for row in result
    }
    topics = (
        brute_force.APPROVED,
        brute_force.EXECUTIONS,
        brute_force.SETTLEMENTS,
        brute_force.CUSTODY,
    )
    assert sorted_seqs(read_parquet_rows(output / "quarantine")) == find_invalid_seqs(
        data_dir, topics, "trade_id"
    )


def check_loader(session, data_dir: str, output: Path, result: list[dict]) -> None:
    invalid_seqs = find_invalid_seqs(
        data_dir, (brute_force.APPROVED, brute_force.RESULTS), "trade_id"
    )
    values_by_seq = {
        row["seq"]: row["msg_value"] for row in brute_force.messages(data_dir)
    }
    assert_same_rows(
        [
            brute_force.select_fields(row, "seq", "msg_value")
            for row in read_parquet_rows(output / "quarantine")
        ],
        [{"seq": seq, "msg_value": values_by_seq[seq]} for seq in invalid_seqs],
    )


def check_lifecycle(session, data_dir: str, output: Path, result: list[dict]) -> None:
    ledger = sorted(
        read_parquet_rows(output / "ledger_events"), key=lambda row: row["ledger_id"]
    )
    chains = brute_force.group_rows(ledger, lambda row: row["chain_id"])
    assert not any(
        brute_force.find_first_fault(brute_force.verify_chain_rows(chain))
        for chain in chains.values()
    )
    assert_same_rows(
        TradeLifecycle(session, str(output))
        .auditor.chains.read()
        .select("chain_id", "verdict", "row_count"),
        [
            {"chain_id": chain_id, "verdict": "CHAIN_VALID", "row_count": len(chain)}
            for chain_id, chain in chains.items()
        ],
    )


def check_deadlines(session, data_dir: str, output: Path, result: list[dict]) -> None:
    alerts = read_parquet_rows(output / "overdue_alerts/changes")
    assert sorted_seqs(alerts) == sorted_seqs(
        row for row in result if row["outcome"] == "OVERDUE"
    )
    assert {row["batch"] for row in alerts} == {0, 1, 2}
    assert min(
        row["arrived_at"]
        for row in read_parquet_rows(output / "recent_events/version=2")
    ) > at(days=5)


def check_auditor(session, data_dir: str, output: Path, result: list[dict]) -> None:
    rows = [
        row
        for chain in brute_force.chains(data_dir).values()
        for row in brute_force.verify_chain_rows(chain)
    ]
    assert_same_rows(
        [
            brute_force.select_fields(row, "ledger_id", "kind")
            for row in read_parquet_rows(output / "ledger_alerts")
        ],
        [
            {"ledger_id": row["ledger_id"], "kind": row["fault"]}
            for row in rows
            if row["fault"]
        ],
    )


def check_episodes(session, data_dir: str, output: Path, result: list[dict]) -> None:
    written = [
        (row["trade_id"], row["first_seq"])
        for row in read_parquet_rows(output / "expired_episodes")
    ]
    # An episode is not written until the slowest feed has passed its expiry time, even if faster feeds already have.
    pending = [
        row
        for row in read_parquet_rows(output / "episode_outlook/version=2")
        if row["expired"]
    ]
    expired = sorted(
        (row["trade_id"], row["first_seq"]) for row in result if row["expired"]
    )
    assert (
        sorted(written + [(row["trade_id"], row["first_seq"]) for row in pending])
        == expired
    )
    assert min(
        row["last_event_at"]
        for row in read_parquet_rows(output / "open_episodes/version=2")
    ) > at(days=5)


def check_deduplicator(
    session, data_dir: str, output: Path, result: list[dict]
) -> None:
    for feed in FEEDS:
        retained_seqs = sorted_seqs(row for row in result if row["stage"] == feed.stage)
        assert_same_rows(
            [
                brute_force.select_fields(row, *feed.columns)
                for row in read_parquet_rows(output / feed.table)
            ],
            [
                row
                for row in read_input_rows(data_dir, feed.table)
                if row["seq"] in retained_seqs
            ],
        )


OUTPUT_CHECKS = {
    "ledger_writer_job": check_ledger_writer,
    "reconciliation_job": check_reconciler,
    "analytics_loader_job": check_loader,
    "trade_lifecycle_job": check_lifecycle,
    "stream_settlement_deadlines": check_deadlines,
    "stream_ledger_audit": check_auditor,
    "stream_reconciliation_expiry": check_episodes,
    "stream_event_dedup": check_deduplicator,
}


@pytest.mark.parametrize("name", CONTINUOUS_JOBS)
def test_output_is_exactly_once_across_restarts_and_crash(
    overlapped, stressed, crashing, tmp_path, name
):
    def check(name):
        input_dir = tmp_path / name / "in"
        output = tmp_path / name / "out"
        first_batch, second_batch, third_batch = build_input_batches()
        if name == "ledger_writer_job":
            first_batch["ledger_events"] += second_batch.pop(
                "ledger_events"
            ) + third_batch.pop("ledger_events")

        JOBS[name](stressed, write_tables(input_dir, first_batch), str(output))
        crashing[str(output)] = 1
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            JOBS[name](stressed, write_tables(input_dir, second_batch), str(output))
        del crashing[str(output)]
        result = JOBS[name](stressed, write_tables(input_dir, third_batch), str(output))

        assert_matches_reference(name, result, str(input_dir))
        if name in OUTPUT_CHECKS:
            OUTPUT_CHECKS[name](stressed, str(input_dir), output, collect_rows(result))

    overlapped(check)


@pytest.mark.parametrize(
    "name",
    [
        "stream_trade_state",
        "stream_customer_sessions",
        "stream_outcome_windows",
        "stream_sliding_volume",
    ],
)
def test_order_independent_jobs_handle_batches_in_reverse_order(
    overlapped, spark, tmp_path, name
):
    for batch_index, batch in enumerate(build_input_batches()):
        existing_files = set(tmp_path.glob("*/*.parquet"))
        write_tables(tmp_path, batch)
        for path in set(tmp_path.glob("*/*.parquet")) - existing_files:
            os.utime(path, (at(days=-30 * batch_index).timestamp(),) * 2)

    def check(name):
        assert_matches_reference(
            name,
            JOBS[name](spark, str(tmp_path), pace=Pace(files_per_batch=1)),
            str(tmp_path),
        )

    overlapped(check)


def test_late_order_merges_two_sessions(spark, tmp_path):
    def process_orders(*minutes: int) -> list[tuple]:
        orders = [
            {
                "seq": n,
                "customer_id": "c",
                "event_timestamp": at(minutes=n).isoformat(),
                "arrived_at": at(),
            }
            for n in minutes
        ]
        data_dir = write_tables(tmp_path / "in", {"trade_orders": orders})
        sessions = collect_rows(
            monitors.stream_customer_sessions(spark, data_dir, str(tmp_path / "out"))
        )
        return sorted(
            (row["session_start"], row["session_end"], row["order_count"])
            for row in sessions
        )

    assert process_orders(10, 70) == [
        (at(minutes=10), at(minutes=10), 1),
        (at(minutes=70), at(minutes=70), 1),
    ]
    assert process_orders(0, 40) == [(at(), at(minutes=70), 4)]


def test_deduplication_when_duplicates_exceed_broadcast_limit(
    stressed, awkward_dir, tmp_path
):
    deduplicator = Deduplicator(stressed, str(tmp_path))
    with settings(stressed, {BROADCAST_BYTES.name: "1"}):
        deduplicator.run(
            Feeds(*(stream_table(stressed, awkward_dir, feed.table) for feed in FEEDS))
        )
    deduplicated_df = deduplicator.passed().select(
        "stage", "seq", "event_id", "trade_id", "arrived_at"
    )
    assert_matches_reference("stream_event_dedup", deduplicated_df, awkward_dir)


def test_separate_services_match_final_statuses_of_combined_job(
    spark, awkward_dir, tmp_path
):
    services.order_validator_job(spark, awkward_dir, str(tmp_path))
    log = FileLog(
        f"{tmp_path}/approved.trade_orders", f"{awkward_dir}/topic_messages.parquet"
    )
    results = sorted(
        collect_rows(services.reconciliation_job(spark, awkward_dir, log=log)),
        key=lambda row: row["seq"],
    )
    combined = [
        row
        for row in brute_force.trade_lifecycle_job(awkward_dir)
        if row["result_rows"]
    ]
    actual, expected = (
        {r["trade_id"]: r["reconciliation_status"] for r in rows}
        for rows in (results, combined)
    )
    assert actual == expected and len(results) == sum(
        row["result_rows"] for row in combined
    )


def test_archive_is_readable_as_input_with_topic_partition_pruning(
    spark, awkward_dir, tmp_path
):
    services.topic_fanout(spark, awkward_dir, str(tmp_path))
    assert_matches_reference(
        "order_validator_job",
        services.order_validator_job(spark, str(tmp_path)),
        awkward_dir,
    )
    violations_df = JOBS["schema_conformance"](spark, str(tmp_path))
    assert_matches_reference("schema_conformance", violations_df, awkward_dir)
    assert "PartitionFilters: [isnotnull(topic" in get_physical_plan(violations_df)


def test_job_rejects_output_dir_with_tables_but_no_checkpoint(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "quarantine").mkdir()
    with pytest.raises(FileExistsError, match="its own folder"):
        services.reconciliation_job(spark, awkward_dir, str(tmp_path))
