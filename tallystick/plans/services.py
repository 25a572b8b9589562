"""Core streaming services that consume the message log."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from tallystick.runtime import new_scratch_path
from tallystick.schemas import RESULT_SCHEMA
from tallystick.sources.database import configured_database
from tallystick.sources.inputs import (
    read_table,
    resolve_table_path,
    restore_empty_topics,
)
from tallystick.sources.message_log import FileLog, MessageLog
from tallystick.streaming.ledger_writer import LedgerWriter
from tallystick.streaming.lifecycle import TradeLifecycle
from tallystick.streaming.loader import AnalyticsLoader, TopicArchiver
from tallystick.streaming.reconciler import Reconciler
from tallystick.streaming.runner import AVAILABLE_NOW, Pace
from tallystick.streaming.validator import OrderValidator


def _open_file_log(spark: SparkSession, data_dir: str) -> FileLog:
    return FileLog(resolve_table_path(spark, data_dir, "topic_messages"))


def order_validator_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    log: MessageLog | None = None,
) -> DataFrame:
    """Validate the stream of raw order messages and route each to the approved or rejected topic."""
    validator = OrderValidator(
        spark, output_dir or new_scratch_path(spark, "validator")
    )
    validator.run(log or _open_file_log(spark, data_dir), pace)
    routed = validator.approved.read().union(validator.rejected.read())
    return routed.selectExpr(
        "seq",
        "validation_status",
        "rejection_reason",
        "topic AS out_topic",
        "msg_key AS out_key",
        "msg_value AS out_value",
    )


def ledger_writer_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    log: MessageLog | None = None,
    start_empty: bool = False,
) -> DataFrame:
    """Stream approved orders into a copy of the stored ledger and return the appended entries."""
    initial_ledger = (
        None if start_empty else read_table(spark, data_dir, "ledger_events")
    )
    writer = LedgerWriter(
        spark, output_dir or new_scratch_path(spark, "ledger-writer"), initial_ledger
    )
    writer.run(log or _open_file_log(spark, data_dir), pace)
    appended = writer.ledger.read().filter("seq IS NOT NULL")
    return appended.selectExpr(
        "event_id",
        "seq",
        "chain_id",
        "ledger_id",
        "payload",
        "previous_hash",
        "event_hash",
    )


def reconciliation_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    log: MessageLog | None = None,
) -> DataFrame:
    """Maintain per-trade state from the four lifecycle topics and publish a result after every message."""
    reconciler = Reconciler(spark, output_dir or new_scratch_path(spark, "reconciler"))
    reconciler.run(log or _open_file_log(spark, data_dir), pace)
    return reconciler.results.read().selectExpr("seq", *RESULT_SCHEMA)


def analytics_loader_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    log: MessageLog | None = None,
    to_database: bool = False,
) -> DataFrame:
    """Stream approved orders and reconciliation results into their analytics tables."""
    with configured_database(spark) if to_database else nullcontext() as database:
        loader = AnalyticsLoader(
            spark, output_dir or new_scratch_path(spark, "analytics-loader"), database
        )
        loader.run(log or _open_file_log(spark, data_dir), pace)
    return loader.loaded()


def topic_fanout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    log: MessageLog | None = None,
) -> DataFrame:
    """Archive the message log, partitioned by topic. Other jobs can use the output directory as input."""
    archiver = TopicArchiver(
        spark, output_dir or new_scratch_path(spark, "topic-archiver")
    )
    archiver.run(log or _open_file_log(spark, data_dir), pace)
    return restore_empty_topics(archiver.archive.read())


def trade_lifecycle_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    log: MessageLog | None = None,
    chains: int = 64,
) -> DataFrame:
    """Run all services over the log as a single job and return per-trade row counts for each table."""
    lifecycle = TradeLifecycle(
        spark, output_dir or new_scratch_path(spark, "trade-lifecycle"), chains
    )
    lifecycle.run(log or _open_file_log(spark, data_dir), pace)
    return lifecycle.trade_accounts()
