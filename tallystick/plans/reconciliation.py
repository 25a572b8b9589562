"""Batch jobs that reconcile the four feeds and build trade status history."""

from pyspark.sql import DataFrame, SparkSession

from tallystick.operators import reconciliation, status_history
from tallystick.operators.messages import decode, filter_valid_messages
from tallystick.runtime import new_scratch_path
from tallystick.schemas import RESULT_SCHEMA, RESULTS_TOPIC, TRADE_STATE_SCHEMA
from tallystick.sources.inputs import read_feeds, read_table
from tallystick.sources.message_log import read_topics
from tallystick.sources.tables import KeyedTable, save_version


def _read_lifecycle_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciliation.build_lifecycle_events(read_feeds(spark, data_dir))


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades by status: consistent, settlement failed, custody blocked or pending."""
    return reconciliation.summarize_statuses(_read_lifecycle_events(spark, data_dir))


def reconciliation_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade's current state and status across the four feeds."""
    return reconciliation.trade_states(_read_lifecycle_events(spark, data_dir))


def reconciliation_changelog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the result history from the feeds: each trade's result after each of its events."""
    output_path = output_dir or new_scratch_path(spark, "changelog")
    results = reconciliation.compute_running_results(
        _read_lifecycle_events(spark, data_dir)
    )
    return save_version(
        results.selectExpr("stage", "seq", *RESULT_SCHEMA),
        f"{output_path}/result_history",
    )


def lifecycle_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the four feeds into one numbered timeline per trade."""
    return reconciliation.build_timeline(_read_lifecycle_events(spark, data_dir))


def reconciliation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the reconciliation result from each stored trade state, without reading any events."""
    return reconciliation.with_status(
        read_table(spark, data_dir, "opening_states")
    ).selectExpr(*RESULT_SCHEMA)


def trade_state_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feeds into a trade state table initialized from ``opening_states``.

    Only changed trades are written. The result lists every trade with its merge action for this run.
    """
    output_path = output_dir or new_scratch_path(spark, "state-merge")
    schema = {**TRADE_STATE_SCHEMA, "merge_action": "string", "merge_no": "bigint"}
    state_table = KeyedTable(spark, f"{output_path}/trade_states", schema, ["trade_id"])
    if not state_table.batches():
        opening_df = read_table(spark, data_dir, "opening_states")
        state_table.upsert(
            opening_df.selectExpr("*", "'INSERTED' AS merge_action", "0L AS merge_no")
        )

    events = _read_lifecycle_events(spark, data_dir)
    merge_no = len(state_table.batches())
    merged_df = reconciliation.merge_states(
        state_table.read(matching=events.selectExpr("trade_id")), events
    )
    state_table.upsert(merged_df.selectExpr("*", f"{merge_no}L AS merge_no"))
    return reconciliation.with_status(state_table.read()).selectExpr(
        *TRADE_STATE_SCHEMA,
        "reconciliation_status",
        f"if(merge_no = {merge_no}, merge_action, 'UNCHANGED') AS merge_action",
    )


def latest_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the published results to the latest per trade, and flag trades whose history shows state loss."""
    output_path = output_dir or new_scratch_path(spark, "latest-results")
    history = filter_valid_messages(
        decode(read_topics(spark, data_dir, RESULTS_TOPIC), RESULT_SCHEMA, ["trade_id"])
    )
    return save_version(
        reconciliation.compact_results(history), f"{output_path}/latest_results"
    )


def daily_status_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trades in each status as of the end of each day."""
    return status_history.compute_daily_status_counts(
        _read_lifecycle_events(spark, data_dir)
    )


def status_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the validity interval of each trade status (SCD Type 2) for point-in-time lookups."""
    output_path = output_dir or new_scratch_path(spark, "status-periods")
    return save_version(
        status_history.build_status_periods(_read_lifecycle_events(spark, data_dir)),
        f"{output_path}/status_periods",
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions by the stage that triggered them."""
    return status_history.transitions(_read_lifecycle_events(spark, data_dir))


def event_time_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades whose status differs between arrival order and event-time order."""
    return reconciliation.find_restatements(_read_lifecycle_events(spark, data_dir))


def open_trade_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """List open trades with their pending stage and age."""
    return reconciliation.find_open_trades(_read_lifecycle_events(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Draw a deterministic, weighted sample of trades, stratified by status, for manual review."""
    return reconciliation.draw_stratified_sample(
        _read_lifecycle_events(spark, data_dir), size
    )
