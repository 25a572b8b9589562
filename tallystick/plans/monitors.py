"""Streaming jobs over the typed feeds and the ledger. Each returns the final state of its output table."""

from pyspark.sql import DataFrame, SparkSession

from tallystick.operators.market_reports import sliding_volume
from tallystick.operators.process_reports import hourly_outcomes
from tallystick.operators.reconciliation import (
    build_lifecycle_events,
    compute_trade_results,
)
from tallystick.runtime import new_scratch_path
from tallystick.schemas import (
    CUSTODY_FEED,
    EXECUTION_FEED,
    FEEDS,
    ORDER,
    SETTLEMENT_FEED,
    Feed,
    Feeds,
)
from tallystick.sources.inputs import stream_table
from tallystick.streaming.auditor import LedgerAuditor
from tallystick.streaming.deadlines import SettlementDeadlineMonitor
from tallystick.streaming.dedup import Deduplicator
from tallystick.streaming.episodes import EpisodeTracker
from tallystick.streaming.live_table import LiveTable
from tallystick.streaming.runner import AVAILABLE_NOW, Pace
from tallystick.streaming.sessions import SessionTracker


def _read_feed_streams(
    spark: SparkSession, data_dir: str, pace: Pace, *feeds: Feed
) -> list[DataFrame]:
    return [
        stream_table(spark, data_dir, feed.table, pace.files_per_batch)
        for feed in feeds
    ]


def _read_single_batch_streams(
    spark: SparkSession, data_dir: str, *feeds: Feed
) -> list[DataFrame]:
    """Return streams that read all available files in one micro-batch, as jobs that sort their input require."""
    return _read_feed_streams(spark, data_dir, AVAILABLE_NOW, *feeds)


def _run_live_table(
    agg_df: DataFrame,
    key_cols: list[str],
    name: str,
    output_dir: str | None,
    pace: Pace,
) -> DataFrame:
    live_table = LiveTable(
        agg_df,
        key_cols,
        output_dir or new_scratch_path(agg_df.sparkSession, name),
        name,
    )
    live_table.run(pace)
    return live_table.table.read()


def stream_trade_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the current state of each trade, regardless of the lag between the four feeds."""
    events = build_lifecycle_events(
        Feeds(*_read_feed_streams(spark, data_dir, pace, *FEEDS))
    )
    return _run_live_table(
        compute_trade_results(events, event_count="count(*)"),
        ["trade_id"],
        "trade_states",
        output_dir,
        pace,
    )


def stream_outcome_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly settlement failure and custody block rates per source network."""
    hourly_df = hourly_outcomes(
        *_read_feed_streams(spark, data_dir, pace, SETTLEMENT_FEED, CUSTODY_FEED)
    )
    return _run_live_table(
        hourly_df,
        ["stage", "network", "window_start"],
        "hourly_outcomes",
        output_dir,
        pace,
    )


def stream_sliding_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain volume and VWAP per asset over one-hour windows that slide every 15 minutes."""
    windowed_df = sliding_volume(
        *_read_feed_streams(spark, data_dir, pace, EXECUTION_FEED)
    )
    return _run_live_table(
        windowed_df, ["asset", "window_start"], "sliding_volume", output_dir, pace
    )


def stream_event_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Write deduplicated copies of the four feeds, so that consumers see each event once."""
    deduplicator = Deduplicator(
        spark, output_dir or new_scratch_path(spark, "deduplicator")
    )
    deduplicator.run(Feeds(*_read_single_batch_streams(spark, data_dir, *FEEDS)), pace)
    return deduplicator.passed().selectExpr(
        "stage", "seq", "event_id", "trade_id", "arrived_at"
    )


def stream_settlement_deadlines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Match executions to settlement events, and alert on executions still unmatched after 24 hours."""
    monitor = SettlementDeadlineMonitor(
        spark, output_dir or new_scratch_path(spark, "deadline-watch")
    )
    monitor.run(
        *_read_single_batch_streams(spark, data_dir, EXECUTION_FEED, SETTLEMENT_FEED),
        pace
    )
    return monitor.outcomes()


def stream_customer_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each customer's orders to help detect abnormally high order volumes."""
    tracker = SessionTracker(
        spark, output_dir or new_scratch_path(spark, "session-tracker")
    )
    tracker.run(*_read_feed_streams(spark, data_dir, pace, ORDER), pace)
    return tracker.sessions.read()


def stream_ledger_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    canonical: bool = False,
) -> DataFrame:
    """Verify ledger rows as they are appended, alert on each invalid row, and maintain per-chain counts."""
    auditor = LedgerAuditor(
        spark, output_dir or new_scratch_path(spark, "auditor"), canonical
    )
    auditor.run(stream_table(spark, data_dir, "ledger_events"), pace)
    return auditor.chains.read().selectExpr(
        "chain_id",
        "row_count AS rows_checked",
        "broken_links",
        "wrong_hashes",
        "fault.ledger_id AS first_fault_ledger_id",
        "head_hash",
    )


def stream_reconciliation_expiry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Reconcile with bounded state: a trade expires after 48 idle hours, and later events start a new episode."""
    tracker = EpisodeTracker(
        spark, output_dir or new_scratch_path(spark, "episode-tracker")
    )
    events = build_lifecycle_events(
        Feeds(*_read_single_batch_streams(spark, data_dir, *FEEDS))
    )
    tracker.run(
        events.selectExpr(
            "trade_id", "stage", "stage_no", "seq", "arrived_at", "status"
        ),
        pace,
    )
    return tracker.episodes().selectExpr(
        "trade_id",
        "first_seq",
        "last_seq",
        "event_count",
        "reconciliation_status",
        "expired",
    )
