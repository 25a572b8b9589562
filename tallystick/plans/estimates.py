"""Sketch-based approximations for metrics whose exact computation would shuffle every id."""

from pyspark.sql import DataFrame, SparkSession

from tallystick.operators import sketches
from tallystick.operators.keyed import aggregate
from tallystick.operators.messages import decode, filter_valid_messages
from tallystick.runtime import new_scratch_path
from tallystick.schemas import APPROVED_TOPIC, ORDER
from tallystick.sources.inputs import read_feeds, read_log, read_table
from tallystick.sources.message_log import read_topics
from tallystick.sources.tables import save_version


def approx_active_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save daily sketches and estimate distinct trade and customer counts per day and week."""
    output_path = output_dir or new_scratch_path(spark, "active-counts")
    daily_sketches = sketches.build_daily_activity_sketches(
        read_table(spark, data_dir, ORDER.table)
    )
    return sketches.estimate_weekly_activity(
        save_version(daily_sketches, f"{output_path}/daily_sketches")
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival lag quantiles per feed and day, for tuning alerts and wait times."""
    return sketches.estimate_lag_quantiles(read_feeds(spark, data_dir))


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.003
) -> DataFrame:
    """Find hot keys, which account for a disproportionate share of their topic's messages."""
    return sketches.find_hot_keys(read_log(spark, data_dir), min_share)


def approx_stage_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a sketch of each feed's trades, and estimate how many trades each pair of feeds shares."""
    output_path = output_dir or new_scratch_path(spark, "stage-overlap")
    feed_sketches = sketches.build_trade_sketches(read_feeds(spark, data_dir))
    return sketches.estimate_stage_overlaps(
        save_version(feed_sketches, f"{output_path}/feed_sketches")
    )


def ledger_membership_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a Bloom filter of the ledger's event ids and probe it for possible duplicates."""
    output_path = output_dir or new_scratch_path(spark, "membership-screen")
    bloom_filter = sketches.event_id_filter(
        read_table(spark, data_dir, "ledger_events")
    )
    candidates = filter_valid_messages(
        decode(
            read_topics(spark, data_dir, APPROVED_TOPIC),
            {"event_id": "string"},
            ["event_id"],
        )
    )
    event_ids = aggregate(candidates, ["event_id"], first_seq="min(seq)")
    return sketches.probe_bloom_filter(
        event_ids, save_version(bloom_filter, f"{output_path}/event_id_filter")
    )
