"""Health reports on the message log: traffic, schema drift and outages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tallystick.functions.json_members import normalize_json_values, with_member_types
from tallystick.functions.times import HOUR, MICROS_PER_SECOND, MINUTE, floor_timestamp
from tallystick.operators.keyed import aggregate, salted_join
from tallystick.operators.messages import decode
from tallystick.runtime import checkpoint_dataframe


def summarize_topics(messages: DataFrame) -> DataFrame:
    """Return the message count, seq range and arrival time range per topic, without reading payloads."""
    return aggregate(
        messages,
        ["topic"],
        messages="count(*)",
        first_seq="min(seq)",
        last_seq="max(seq)",
        first_arrived_at="min(arrived_at)",
        last_arrived_at="max(arrived_at)",
    )


def summarize_hourly_traffic(messages: DataFrame) -> DataFrame:
    """Return volume per topic and hour, with counts of malformed and incorrectly keyed messages."""
    return aggregate(
        decode(messages, {"trade_id": "string"}, keep_text=True),
        ["topic", floor_timestamp("arrived_at", HOUR).alias("hour_start")],
        messages="count(*)",
        value_bytes="coalesce(sum(octet_length(msg_value)), 0)",
        distinct_keys="count(DISTINCT msg_key)",
        null_keys="count_if(msg_key IS NULL)",
        malformed="count(problem)",
        wrong_keys="count_if(msg_key <> trade_id)",
    )


def profile_message_fields(messages: DataFrame) -> DataFrame:
    """Count how often each top-level field occurs with each JSON type, per topic."""
    shape_counts = aggregate(
        messages,
        ["topic", normalize_json_values("msg_value").alias("shape")],
        messages="count(*)",
        first_seq="min(seq)",
        last_seq="max(seq)",
    )
    json_objects = with_member_types(shape_counts, "shape").filter(
        "member_types IS NOT NULL"
    )
    # The outer explode keeps one row for an empty object, so that it counts towards its topic's total.
    exploded = json_objects.selectExpr(
        "*", "posexplode_outer(member_types) AS (place, found)"
    )
    profile = checkpoint_dataframe(
        aggregate(
            exploded,
            ["topic", "found.member", "found.json_type"],
            messages="sum(messages)",
            first_seq="min(first_seq)",
            last_seq="max(last_seq)",
            openers="sum(if(place > 0, 0, messages))",
        )
    )
    topic_totals = aggregate(profile, ["topic"], objects="sum(openers)")
    return salted_join(
        profile.filter("member IS NOT NULL"), topic_totals, ["topic"], salt_by="member"
    ).selectExpr(
        "topic",
        "member",
        "json_type",
        "messages",
        "messages / objects AS share",
        "first_seq",
        "last_seq",
    )


def find_topic_gaps(
    messages: DataFrame, threshold_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Return the gaps longer than ``threshold_seconds`` in which a topic received no messages.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last arrival
    matter. The window partition for a topic therefore scales with the time range, not with message volume.
    """
    buckets = aggregate(
        messages,
        ["topic", floor_timestamp("arrived_at", threshold_seconds)],
        first_at="min(arrived_at)",
        silent_from="max(arrived_at)",
    )
    log_end = messages.agg(F.max("arrived_at")).scalar()
    return (
        buckets.selectExpr(
            "*", "lead(first_at) OVER (PARTITION BY topic ORDER BY first_at) AS next_at"
        )
        .withColumn("silent_until", coalesce("next_at", log_end))
        .selectExpr(
            "topic",
            "silent_from",
            "silent_until",
            "unix_micros(silent_until) - unix_micros(silent_from) AS silence_micros",
            "next_at IS NULL AS ongoing",
        )
        .filter(f"silence_micros > {threshold_seconds * MICROS_PER_SECOND}")
    )
