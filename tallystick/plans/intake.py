"""Jobs for message ingestion, feed normalization, order validation and data quality checks."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallystick.operators import feed_quality, log_health, messages, validation
from tallystick.operators.keyed import union_all
from tallystick.runtime import cached, new_scratch_path, run_concurrently
from tallystick.schemas import (
    CUSTODY_FEED,
    EXECUTION_FEED,
    ORDER,
    SETTLEMENT_FEED,
    Feed,
)
from tallystick.sources.inputs import read_feeds, read_log, read_table
from tallystick.sources.message_log import KafkaLog, read_topics
from tallystick.sources.tables import save_version


def event_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load execution, settlement and custody messages into typed tables, and quarantine invalid ones."""
    output_path = output_dir or new_scratch_path(spark, "event-ingest")
    feeds = (EXECUTION_FEED, SETTLEMENT_FEED, CUSTODY_FEED)
    raw_messages = read_topics(spark, data_dir, *(feed.topic for feed in feeds))
    with cached(messages.decode_events(raw_messages, feeds)) as decoded_df:

        def write_feed(feed: Feed) -> DataFrame:
            saved_df = save_version(
                messages.select_feed_events(decoded_df, feed),
                f"{output_path}/{feed.table}",
            )
            return saved_df.selectExpr("*", f"'{feed.topic}' AS topic")

        write_quarantine = partial(
            save_version,
            messages.filter_quarantined_messages(decoded_df),
            f"{output_path}/quarantine",
        )
        written_df = union_all(
            run_concurrently(
                spark, write_quarantine, *(partial(write_feed, feed) for feed in feeds)
            )
        )
    id_cols = (
        "event_id",
        "trade_id",
        "execution_id",
        "settlement_id",
        "custody_event_id",
    )
    detail_cols = (
        "asset",
        "quantity",
        "execution_price",
        "status",
        "reason",
        "event_time",
    )
    return written_df.selectExpr(
        "seq", "topic", "coalesce(problem, 'LOADED') AS outcome", *id_cols, *detail_cols
    )


def schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List field-level schema violations in raw orders, so that producers can fix them."""
    return messages.find_schema_violations(
        read_topics(spark, data_dir, ORDER.topic), ORDER
    )


def event_normalize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each feed with missing envelope fields filled with deterministic defaults."""
    output_path = output_dir or new_scratch_path(spark, "event-normalize")

    def normalize_feed(feed: Feed, df: DataFrame) -> DataFrame:
        saved_df = save_version(
            feed_quality.fill_defaults(df, feed), f"{output_path}/{feed.table}"
        )
        return saved_df.selectExpr(
            "*", f"'{feed.stage}' AS stage", f"{feed.time_column} AS timestamp_text"
        )

    written_dfs = run_concurrently(
        spark,
        *(
            partial(normalize_feed, *pair)
            for pair in read_feeds(spark, data_dir).described()
        ),
    )
    envelope_cols = (
        "event_id",
        "id_generated",
        "event_type",
        "source_network",
        "currency",
        "timestamp_text",
    )
    return union_all(written_dfs).selectExpr("stage", "seq", "trade_id", *envelope_cols)


def keyed_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: KafkaLog | None = None,
) -> DataFrame:
    """Write the typed feeds as JSON messages keyed by trade id, partitioned by topic.

    Files are range-partitioned by ``seq``, which preserves per-key ordering without grouping by key. If a
    Kafka ``target`` is given, the written messages are also published to it.
    """
    output_path = output_dir or new_scratch_path(spark, "keyed-publish")
    feeds = read_feeds(spark, data_dir)
    encoded_dfs = (
        messages.encode_events(df.repartitionByRange("seq"), feed)
        for feed, df in feeds.described()
    )
    sorted_df = union_all(encoded_dfs).sortWithinPartitions("topic", "seq")
    saved_df = save_version(
        sorted_df, f"{output_path}/topic_messages", partition_by=["topic"]
    )
    if target:
        target.publish(saved_df)
    return saved_df.selectExpr("topic", "seq", "msg_key", "msg_value", "members")


def order_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate typed orders, and write approved and rejected orders to separate tables."""
    output_path = output_dir or new_scratch_path(spark, "order-validation")
    validated_df = validation.validate_orders(read_table(spark, data_dir, ORDER.table))
    approved_df = validated_df.filter("rejection_reason IS NULL").drop(
        "rejection_reason"
    )
    written_dfs = run_concurrently(
        spark,
        partial(save_version, approved_df, f"{output_path}/approved_orders"),
        partial(
            save_version,
            validated_df.filter("rejection_reason IS NOT NULL"),
            f"{output_path}/rejected_orders",
        ),
    )
    return union_all(written_dfs).selectExpr(
        "seq", "trade_id", "validation_status", "rejection_reason"
    )


def rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    assets: Sequence[str] = ("AAPL", "MSFT", "TSLA", "NVDA", "QVEX"),
    max_notional: float = 100_000.0,
    rules: Sequence[validation.ValidationRule] | None = None,
) -> DataFrame:
    """Report how validation outcomes would change under a proposed asset allow-list and notional limit.

    To evaluate a custom rule set instead, pass it as ``rules``, in evaluation order.
    """
    proposed_rules = (
        [
            *validation.build_standard_rules(assets),
            validation.build_notional_limit_rule(max_notional),
        ]
        if rules is None
        else rules
    )
    return validation.compare_rules(
        read_table(spark, data_dir, ORDER.table),
        validation.build_standard_rules(),
        proposed_rules,
    )


def customer_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's rejected orders: counts by reason, rejection rate and longest streak."""
    return validation.summarize_customer_rejections(
        read_table(spark, data_dir, ORDER.table)
    )


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and JSON types in each topic's messages to detect schema drift."""
    return log_health.profile_message_fields(read_topics(spark, data_dir))


def topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each topic's message count and its sequence and time ranges, showing what a full replay would cover."""
    return log_health.summarize_topics(read_log(spark, data_dir))


def topic_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's hourly volume, including counts of malformed and incorrectly keyed messages."""
    return log_health.summarize_hourly_traffic(read_topics(spark, data_dir))


def feed_silences(spark: SparkSession, data_dir: str, minutes: int = 30) -> DataFrame:
    """Detect outages: gaps longer than ``minutes`` in which a topic received no messages."""
    return log_health.find_topic_gaps(read_log(spark, data_dir), minutes * 60)


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate event ids and whether their payloads are identical or conflicting."""
    return feed_quality.find_duplicate_events(read_feeds(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List out-of-order events, which arrived after a newer event of the same trade, with their lag."""
    return feed_quality.find_out_of_order_events(read_feeds(spark, data_dir))
