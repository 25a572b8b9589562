"""Fill defaults in the typed feeds and detect duplicate and out-of-order events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, regexp_replace

from tallystick.functions.times import event_time, format_iso_timestamp
from tallystick.operators.keyed import aggregate, salted_join, union_all
from tallystick.operators.running import SkewAwareWindow, running_max
from tallystick.runtime import stage_to_parquet
from tallystick.schemas import Feed, Feeds


def arrivals(feeds: Feeds) -> DataFrame:
    """Union all feed rows, valid or not, keeping the stage and the columns common to all feeds."""
    combined_df = union_all(
        df.selectExpr(
            f"'{feed.stage}' AS stage",
            "seq",
            "trade_id",
            "arrived_at",
            f"{feed.time_column} AS event_time",
        )
        for feed, df in feeds.described()
    )
    return combined_df.withColumn("event_time", event_time("event_time"))


def fill_defaults(df: DataFrame, feed: Feed) -> DataFrame:
    """Fill a feed's null envelope fields, and flag generated event ids in ``id_generated``.

    Ids and timestamps are derived deterministically from the row's arrival metadata, so a replay produces
    the same events. Generated ids are version 8 UUIDs, so they cannot collide with a producer's random UUIDs.
    """
    digest_expr = (
        f"sha2(concat_ws(':', '{feed.stage}', seq, unix_micros(arrived_at)), 256)"
    )
    defaults = {name: lit(value) for name, value in feed.defaults.items()}
    defaults[feed.time_column] = format_iso_timestamp("arrived_at")
    defaults["event_id"] = regexp_replace(
        expr(digest_expr), "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )
    filled_columns = {
        name: coalesce(name, default) for name, default in defaults.items()
    }
    return df.withColumns({**filled_columns, "id_generated": expr("event_id IS NULL")})


def find_duplicate_events(feeds: Feeds) -> DataFrame:
    """Return event ids duplicated within a feed, marked RESENT if all copies match and CONFLICT otherwise."""
    combined_df = union_all(
        df.selectExpr("*", f"'{feed.stage}' AS stage") for feed, df in feeds.described()
    )
    events_df = combined_df.filter("event_id IS NOT NULL").selectExpr(
        "*", "xxhash64(stage, event_id) AS id_hash"
    )
    # Duplicates are rare. Counting id hashes finds every candidate, so only those rows are compared in full.
    candidates_df = stage_to_parquet(
        aggregate(events_df, ["id_hash"], copies="count(*)").filter("copies > 1"),
        "repeated-ids",
    )
    variants_df = aggregate(
        salted_join(events_df, candidates_df, ["id_hash"], "left_semi"),
        [name for name in combined_df.columns if name not in ("seq", "arrived_at")],
        copies="count(*)",
        first_seq="min(seq)",
        last_seq="max(seq)",
        earliest="min(unix_micros(arrived_at))",
        latest="max(unix_micros(arrived_at))",
    )
    return aggregate(
        variants_df,
        ["stage", "event_id"],
        copies="sum(copies)",
        variants="count(*)",
        kind="if(count(*) = 1, 'RESENT', 'CONFLICT')",
        first_seq="min(first_seq)",
        last_seq="max(last_seq)",
        span_micros="max(latest) - min(earliest)",
    ).filter("copies > 1")


def find_out_of_order_events(feeds: Feeds) -> DataFrame:
    """Return events that arrived after an event of the same trade with a later event time."""
    events_df = arrivals(feeds).filter("trade_id IS NOT NULL")
    # Break seq ties by event time, so rows with the same seq are never out of order relative to each other.
    window = SkewAwareWindow(events_df, ["trade_id"], ["seq", "event_time"])
    return (
        window.scan(events_df, newest_before=running_max("event_time"))
        .filter("event_time < newest_before")
        .selectExpr(
            "stage",
            "seq",
            "trade_id",
            "event_time",
            "newest_before",
            "unix_micros(newest_before) - unix_micros(event_time) AS behind_micros",
        )
    )
