"""Tests that order-sensitive jobs receive rows in order regardless of batch size, file layout or feed lag."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from tallystick import runtime
from tallystick.plans import monitors, reports, services
from tallystick.schemas import FEEDS
from tallystick.sources.message_log import FileLog
from tallystick.streaming.deadlines import SettlementDeadlineMonitor
from tallystick.streaming.ordering import LateRowError, OrderingSpec, Sequencer
from tallystick.streaming.runner import Pace
from tests import brute_force
from tests.awkward_data import generate_edge_case_tables
from tests.expected import JOBS, REFERENCE_SQL, assert_matches_reference
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    read_input_rows,
    collect_rows,
    query_duckdb,
    read_parquet_rows,
    write_tables,
)

# Maps each job to an output table that gets one batch partition per input chunk.
ORDERED_JOBS = {
    "ledger_writer_job": "quarantine",
    "reconciliation_job": "quarantine",
    "trade_lifecycle_job": "quarantine",
    "stream_ledger_audit": "ledger_alerts",
    "stream_event_dedup": "trade_orders",
    "stream_settlement_deadlines": "closed_executions",
    "stream_reconciliation_expiry": "expired_episodes",
}


def split_in_half(
    rows: list[dict], sort_key: str = "seq"
) -> tuple[list[dict], list[dict]]:
    rows = sorted(rows, key=lambda row: row[sort_key])
    return rows[: len(rows) // 2], rows[len(rows) // 2 :]


class SequencerHarness:
    """Sends ``(lane, seq)`` rows to a sequencer that waits for two sources, and records the chunks it emits."""

    def __init__(
        self, spark, state_dir, portion_rows: int = 100, skip_late: bool = False
    ):
        spec = OrderingSpec(
            lane="lane",
            limit=lambda max_seqs: (
                min(max_seqs.values()) if len(max_seqs) == 2 else None
            ),
        )
        self.spark = spark
        self.sequencer = Sequencer(spark, str(state_dir), spec, portion_rows, skip_late)
        self.fail_at = None

    def __call__(self, batch: int, **seqs_by_source) -> dict[int, list[int]]:
        rows = [
            {"lane": source, "seq": seq}
            for source, seqs in seqs_by_source.items()
            for seq in seqs
        ]
        emitted = {}

        def record_chunk(chunk) -> None:
            if chunk.number == self.fail_at:
                raise OSError("simulated crash")
            emitted[chunk.number] = sorted(row.seq for row in chunk.rows.collect())

        self.sequencer.hand_out(
            create_df(self.spark, {"lane": "string", "seq": "bigint"}, rows),
            batch,
            record_chunk,
        )
        return emitted


def test_sequencer_waits_for_slowest_source_and_deduplicates(spark, tmp_path):
    harness = SequencerHarness(spark, tmp_path)
    assert harness(0, a=[1, 5, 9]) == {0: []}
    assert harness(1, b=[2, 6, 6]) == {1: [1, 2, 5, 6]}
    assert harness(2, a=[1, 9, 12], b=[2, 7, 20]) == {2: [7, 9, 12]}
    with pytest.raises(LateRowError, match="seq=8"):
        harness(3, a=[8, 30])
    assert SequencerHarness(spark, tmp_path, skip_late=True)(3, a=[8, 30]) == {3: [20]}
    assert [row["seq"] for row in read_parquet_rows(tmp_path / "late_rows")] == [8]


def test_backlog_resumes_from_failed_chunk(spark, tmp_path):
    harness = SequencerHarness(spark, tmp_path, portion_rows=10)
    backlog = {"a": range(40), "b": [2**62]}
    harness.fail_at = 2
    with pytest.raises(OSError):
        harness(0, **backlog)
    assert SequencerHarness(spark, tmp_path)(0, **backlog) == {
        2: list(range(20, 30)),
        3: list(range(30, 40)),
    }


def test_backlog_cleans_up_only_its_own_files_in_shared_dir(
    spark, awkward_dir, tmp_path, monkeypatch
):
    shared_dir = tmp_path / "shared"
    (shared_dir / "portions-of-another-job").mkdir(parents=True)
    monkeypatch.setattr(runtime, "shared_folder", lambda session: str(shared_dir))
    harness = SequencerHarness(spark, tmp_path / "failing", portion_rows=10)
    harness.fail_at = 1
    with pytest.raises(OSError):
        harness(0, a=range(40), b=[50])
    monitors.stream_event_dedup(
        spark, awkward_dir, str(tmp_path / "out"), Pace(rows_per_batch=300)
    )
    assert [path.name for path in shared_dir.iterdir()] == ["portions-of-another-job"]


@pytest.mark.parametrize("name", ORDERED_JOBS)
def test_small_batches_of_shuffled_files_match_single_batch(
    overlapped, spark, tmp_path, name
):
    tables = {
        table: random.Random(1).sample(rows, len(rows))
        for table, rows in generate_edge_case_tables(in_step=True).items()
    }
    for part in range(4):
        data_dir = write_tables(
            tmp_path / "in", {table: rows[part::4] for table, rows in tables.items()}
        )
    batch_sizes = {
        "ledger_writer_job": 12,
        "stream_ledger_audit": 16,
        "reconciliation_job": 150,
    }

    def check(name):
        trigger = Pace(files_per_batch=1, rows_per_batch=batch_sizes.get(name, 200))
        assert_matches_reference(
            name, JOBS[name](spark, data_dir, str(tmp_path / name), trigger), data_dir
        )
        assert len(list((tmp_path / name / ORDERED_JOBS[name]).glob("batch=*"))) >= 3

    overlapped(check)


def test_topic_partitioned_archive_is_read_in_seq_order(spark, awkward_dir, tmp_path):
    services.topic_fanout(spark, awkward_dir, str(tmp_path))
    result_df = services.reconciliation_job(
        spark, str(tmp_path), pace=Pace(files_per_batch=1, rows_per_batch=250)
    )
    assert_matches_reference("reconciliation_job", result_df, awkward_dir)


@pytest.mark.parametrize(
    "name", ["reconciliation_job", "stream_ledger_audit", "stream_event_dedup"]
)
def test_redelivery_is_idempotent_and_late_rows_raise(
    overlapped, spark, tmp_path, name
):
    sort_keys = {
        "ledger_events": "ledger_id",
        "topic_messages": "seq",
        **{feed.table: "seq" for feed in FEEDS},
    }
    splits = {
        table: split_in_half(generate_edge_case_tables()[table], sort_key)
        for table, sort_key in sort_keys.items()
    }
    first_half, second_half = (
        {table: halves[i] for table, halves in splits.items()} for i in (0, 1)
    )

    def check(name):
        def run_job(tables: dict, **trigger_options) -> list[dict]:
            data_dir = write_tables(tmp_path / name / "in", tables)
            return collect_rows(
                JOBS[name](
                    spark,
                    data_dir,
                    str(tmp_path / name / "out"),
                    Pace(**trigger_options),
                )
            )

        first_run = run_job(second_half)
        assert_same_rows(run_job(second_half), first_run)
        with pytest.raises(StreamingQueryException, match="LateRowError"):
            run_job(first_half)
        assert all(
            row in first_run
            for row in run_job({}, skip_late=True)
            if name != "stream_ledger_audit"
        )
        assert read_parquet_rows(tmp_path / name / "out/late_rows")

    overlapped(check)


def test_lagging_validator_does_not_change_results(spark, awkward_dir, tmp_path):
    def reconcile(
        data_dir: str, validated_dir: str, output_dir: str | None = None
    ) -> list[dict]:
        log = FileLog(
            f"{validated_dir}/approved.trade_orders",
            f"{data_dir}/topic_messages.parquet",
        )
        return collect_rows(
            services.reconciliation_job(spark, data_dir, output_dir, log=log)
        )

    first_half, second_half = split_in_half(
        read_input_rows(awkward_dir, "topic_messages")
    )
    data_dir = write_tables(tmp_path / "in", {"topic_messages": first_half})
    validated_dir = str(tmp_path / "validated")
    services.order_validator_job(spark, data_dir, validated_dir)
    write_tables(tmp_path / "in", {"topic_messages": second_half})
    assert (
        max(
            row["seq"]
            for row in reconcile(data_dir, validated_dir, str(tmp_path / "out"))
        )
        <= first_half[-1]["seq"]
    )
    services.order_validator_job(spark, data_dir, validated_dir)
    assert_same_rows(
        reconcile(data_dir, validated_dir, str(tmp_path / "out")),
        reconcile(data_dir, validated_dir),
    )


@pytest.mark.parametrize(
    "name", ["stream_settlement_deadlines", "stream_reconciliation_expiry"]
)
def test_feed_delayed_by_one_run_does_not_change_results(
    overlapped, spark, sample_dir, tmp_path, name
):
    tables = {feed.table: read_input_rows(sample_dir, feed.table) for feed in FEEDS}
    first_half, second_half = split_in_half(tables["settlement_events"])

    def check(name):
        for increment in (
            tables | {"settlement_events": first_half},
            {"settlement_events": second_half},
        ):
            result_df = JOBS[name](
                spark,
                write_tables(tmp_path / name / "in", increment),
                str(tmp_path / name / "out"),
            )
        assert_matches_reference(name, result_df, sample_dir)

    overlapped(check)


def test_alert_is_retracted_when_lagging_feed_delivers_settlement(spark, tmp_path):
    def build_event(seq: int, hours: int) -> dict:
        return {
            "seq": seq,
            "trade_id": "T",
            "execution_id": f"E{seq}",
            "arrived_at": at(hours=hours),
        }

    alerts_per_run = []
    for executions, settlements in (
        ([build_event(1, 0), build_event(2, 25)], []),
        ([build_event(3, 60)], [build_event(1, 24)]),
    ):
        data_dir = write_tables(
            tmp_path / "in",
            {"trade_executions": executions, "settlement_events": settlements},
        )
        result_df = monitors.stream_settlement_deadlines(
            spark, data_dir, str(tmp_path / "out")
        )
        alerts_per_run.append(
            [
                row["seq"]
                for row in collect_rows(
                    SettlementDeadlineMonitor(
                        spark, str(tmp_path / "out")
                    ).alerts.read()
                )
            ]
        )
    assert {row["seq"]: row["outcome"] for row in collect_rows(result_df)} == {
        1: "ANSWERED",
        2: "OVERDUE",
        3: "WAITING",
    }
    assert alerts_per_run == [[1], [2]]


def run_expiry_job(spark, base_dir, feeds, *events: tuple[int, str, int]) -> list[dict]:
    """Write ``(seq, trade_id, hours)`` events to each of the given feeds, then run the expiry job."""
    order = {
        "customer_id": "C",
        "asset": "BTC",
        "side": "BUY",
        "quantity": 1,
        "price": 1.0,
    }
    rows = [
        dict(order, seq=seq, trade_id=trade_id, arrived_at=at(hours=hours))
        for seq, trade_id, hours in events
    ]
    data_dir = write_tables(base_dir / "in", {feed.table: rows for feed in feeds})
    return collect_rows(
        monitors.stream_reconciliation_expiry(spark, data_dir, str(base_dir / "out"))
    )


def test_faster_feed_does_not_expire_episode_extended_by_slower_feed(spark, tmp_path):
    run_expiry_job(spark, tmp_path, FEEDS, (1, "A", 0))
    run_expiry_job(spark, tmp_path, FEEDS[:1], (3, "B", 49))
    episodes = run_expiry_job(spark, tmp_path, FEEDS[1:], (2, "A", 47))
    assert [
        (row["last_seq"], row["expired"]) for row in episodes if row["trade_id"] == "A"
    ] == [(2, False)]


def test_late_event_for_expired_episode_raises(spark, tmp_path):
    run_expiry_job(spark, tmp_path, FEEDS, (1, "A", 0), (2, "B", 49))
    with pytest.raises(StreamingQueryException, match="LateRowError"):
        run_expiry_job(spark, tmp_path, FEEDS, (3, "A", 47))


@pytest.mark.parametrize(
    "steps",
    [("load", "backfill", "load"), ("backfill", "load", "load", "backfill")],
    ids=str,
)
def test_loader_and_backfill_share_table_without_loss_or_duplicates(
    spark, awkward_dir, tmp_path, steps
):
    increments = list(split_in_half(read_input_rows(awkward_dir, "topic_messages")))
    output_dir = str(tmp_path / "out")
    for step in steps:
        if step == "load":
            services.analytics_loader_job(
                spark,
                write_tables(tmp_path, {"topic_messages": increments.pop(0)}),
                output_dir,
            )
        else:
            reports.approved_trade_facts(spark, awkward_dir, output_dir)
    loader_rows = brute_force.analytics_loader_job(awkward_dir)
    loader_seqs = {
        row["seq"] for row in loader_rows if row["target"] == "approved_trade_events"
    }
    backfill_seqs = {
        row["seq"]
        for row in query_duckdb(awkward_dir, REFERENCE_SQL["approved_trade_facts"])
    }
    actual = sorted(
        (row["source"], row["seq"])
        for row in read_parquet_rows(f"{output_dir}/approved_trade_events")
    )
    assert loader_seqs & backfill_seqs
    assert actual == sorted(
        [("topic_messages", seq) for seq in loader_seqs]
        + [("trade_orders", seq) for seq in backfill_seqs]
    )
