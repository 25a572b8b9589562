"""Approximate aggregations using bounded-size sketches that can be persisted and merged.

Each input partition produces its own sketch. These are merged in two stages, first within a fixed number
of buckets, so that no single task has to merge sketches from a million partitions.
"""

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallystick.functions.times import to_utc_date
from tallystick.operators.feed_quality import arrivals
from tallystick.operators.keyed import aggregate
from tallystick.schemas import FEEDS, Feeds

# Sketch sizes. Standard errors are 0.8% (HyperLogLog) and 0.4% (theta). The maximum error is 0.05% of
# the stream length for the frequent-items sketch and 0.05% in rank for the quantile summary.
_HLL_LOG_SIZE = 14
_THETA_LOG_SIZE = 16
_MAX_TRACKED_KEYS = 6_000
_QUANTILE_ACCURACY = 2_000
_MERGE_BUCKETS = 256

# A Bloom filter block is eight 64-bit words for 32 ids: two bytes per id and about 0.1% false positives.
_BLOCK_WORDS = 8
_IDS_PER_BLOCK = 32
_BLOCKS_PER_FILE = 1_000_000


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"pmod(spark_partition_id(), {_MERGE_BUCKETS}) AS lane")


def _sketch_key_sql(id_col: str) -> str:
    """Return SQL that prefixes an id, because sketches ignore empty strings."""
    return f"concat('#', {id_col})"


def build_daily_activity_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and HyperLogLog sketches of trades and customers per UTC arrival date."""
    partial_sketches = aggregate(
        _with_merge_bucket(
            orders.select(
                to_utc_date("arrived_at").alias("day"), "trade_id", "customer_id"
            )
        ),
        ["day", "lane"],
        order_count="count(*)",
        trades=f"hll_sketch_agg({_sketch_key_sql('trade_id')}, {_HLL_LOG_SIZE})",
        customers=f"hll_sketch_agg({_sketch_key_sql('customer_id')}, {_HLL_LOG_SIZE})",
    )
    return aggregate(
        partial_sketches,
        ["day"],
        order_count="sum(order_count)",
        trades="hll_union_agg(trades)",
        customers="hll_union_agg(customers)",
    )


def estimate_activity_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct trades and customers over an inclusive date range from the daily sketches."""
    return aggregate(
        sketches.filter(col("day").between(start_date, end_date)),
        [],
        trades="hll_sketch_estimate(hll_union_agg(trades))",
        customers="hll_sketch_estimate(hll_union_agg(customers))",
    )


def estimate_weekly_activity(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trades and customers for each day with orders and for its trailing 7-day window."""
    weekly_activity = aggregate(
        sketches.selectExpr("*", "explode(sequence(0, 6)) AS age"),
        [expr("date_add(day, age) AS day")],
        order_count="max(if(age = 0, order_count, NULL))",
        day_trades="max(if(age = 0, hll_sketch_estimate(trades), NULL))",
        day_customers="max(if(age = 0, hll_sketch_estimate(customers), NULL))",
        week_trades="hll_sketch_estimate(hll_union_agg(trades))",
        week_customers="hll_sketch_estimate(hll_union_agg(customers))",
    )
    return weekly_activity.filter("order_count IS NOT NULL")


def estimate_lag_quantiles(feeds: Feeds) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of arrival lag per stage and UTC arrival date."""
    daily_lags = aggregate(
        arrivals(feeds).selectExpr(
            "*", "unix_micros(arrived_at) - unix_micros(event_time) AS lag_micros"
        ),
        ["stage", to_utc_date("arrived_at").alias("day")],
        event_count="count(lag_micros)",
        lags=f"percentile_approx(lag_micros, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
    )
    return daily_lags.filter("event_count > 0").selectExpr(
        "* EXCEPT (lags)",
        "lags[0] AS p50_micros",
        "lags[1] AS p90_micros",
        "lags[2] AS p99_micros",
    )


def find_hot_keys(messages: DataFrame, min_share: float = 0.003) -> DataFrame:
    """Return the message keys whose estimated share of their topic is at least ``min_share``."""
    if not 0.001 <= min_share <= 1:
        raise ValueError(
            "min_share must lie between 0.001, which the sketch can still resolve, and 1"
        )
    partial_sketches = aggregate(
        _with_merge_bucket(
            messages.filter("msg_key IS NOT NULL").selectExpr("topic", "msg_key")
        ),
        ["topic", "lane"],
        keyed="count(*)",
        sketch=f"approx_top_k_accumulate(msg_key, {_MAX_TRACKED_KEYS})",
    )
    topic_sketches = aggregate(
        partial_sketches,
        ["topic"],
        topic_total="sum(keyed)",
        sketch=f"approx_top_k_combine(sketch, {_MAX_TRACKED_KEYS})",
    )
    return topic_sketches.selectExpr(
        "topic",
        f"inline(approx_top_k_estimate(sketch, {_MAX_TRACKED_KEYS})) AS (msg_key, estimated_messages)",
        "topic_total",
    ).filter(f"estimated_messages >= {min_share} * topic_total")


def build_trade_sketches(feeds: Feeds) -> DataFrame:
    """Build one theta sketch of trade ids for each non-empty feed."""
    partial_sketches = aggregate(
        _with_merge_bucket(arrivals(feeds).selectExpr("stage", "trade_id")),
        ["stage", "lane"],
        trades=f"theta_sketch_agg({_sketch_key_sql('trade_id')}, {_THETA_LOG_SIZE})",
    )
    return aggregate(
        partial_sketches,
        ["stage"],
        trades=f"theta_union_agg(trades, {_THETA_LOG_SIZE})",
    )


def estimate_stage_overlaps(sketches: DataFrame) -> DataFrame:
    """Estimate the intersection and difference sizes of trade ids for each pair of feeds from theta sketches."""
    stages = [feed.stage for feed in FEEDS]
    pivoted_sketches = aggregate(
        sketches,
        [],
        **{
            f"in_{name}": f"theta_union_agg(if(stage = '{name}', trades, NULL), {_THETA_LOG_SIZE})"
            for name in stages
        },
    )
    pair_exprs = [
        f"""'{first}', '{second}', theta_sketch_estimate(theta_intersection(in_{first}, in_{second})),
            theta_sketch_estimate(theta_difference(in_{first}, in_{second})),
            theta_sketch_estimate(theta_difference(in_{second}, in_{first}))"""
        for first, second in combinations(stages, 2)
    ]
    return pivoted_sketches.selectExpr(
        f"stack({len(pair_exprs)}, {', '.join(pair_exprs)}) AS (first_stage, second_stage, in_both, only_first, only_second)"
    )


def _with_bloom_position(event_ids: DataFrame) -> DataFrame:
    """Add each event id's Bloom filter block index and the hash that selects its bits within that block."""
    return event_ids.selectExpr(
        "*",
        "pmod(xxhash64(event_id), blocks) AS block",
        "xxhash64(event_id, 'bits') AS bit_choice",
    )


def _bit_mask_sql(word_index: int) -> str:
    return f"shiftleft(1L, int(shiftright(bit_choice, {6 * word_index}) & 63))"


def event_id_filter(ledger: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the ledger's event ids, as a DataFrame with one row per block.

    All bits for an id fall in one block, so the filter is built with an aggregation and probed with a join.
    It stays distributed and can exceed the memory of any single node.
    """
    num_blocks = ledger.count() // _IDS_PER_BLOCK + 1
    hashed_ids = _with_bloom_position(
        ledger.selectExpr("event_id", f"{num_blocks}L AS blocks")
    )
    word_aggs = {
        f"word_{i}": f"bit_or({_bit_mask_sql(i)})" for i in range(_BLOCK_WORDS)
    }
    return aggregate(hashed_ids, ["blocks", "block"], **word_aggs).repartition(
        num_blocks // _BLOCKS_PER_FILE + 1, "block"
    )


def probe_bloom_filter(event_ids: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_recorded`` to a DataFrame with one row per ``event_id``.

    False means the id is definitely absent. True may be a false positive and requires an exact lookup.
    """
    hashed_ids = _with_bloom_position(
        event_ids.withColumn("blocks", bloom_filter.agg(F.max("blocks")).scalar())
    )
    all_bits_set = " AND ".join(
        f"word_{i} & {_bit_mask_sql(i)} <> 0" for i in range(_BLOCK_WORDS)
    )
    probed_ids = hashed_ids.join(bloom_filter.drop("blocks"), "block", "left")
    return probed_ids.selectExpr(
        *event_ids.columns, f"coalesce({all_bits_set}, false) AS maybe_recorded"
    )
