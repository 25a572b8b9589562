"""Analytics jobs for orders, prices and network performance."""

from pyspark.sql import DataFrame, SparkSession

from tallystick.operators import market_reports, order_reports, process_reports
from tallystick.runtime import new_scratch_path
from tallystick.schemas import CUSTODY_FEED, EXECUTION_FEED, ORDER, SETTLEMENT_FEED
from tallystick.sources.inputs import read_feeds, read_feed_tables, read_table
from tallystick.streaming.loader import open_order_fact_table


def approved_trade_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the approved-order fact table from historical orders, loading each ``seq`` only once."""
    table = open_order_fact_table(
        spark, output_dir or new_scratch_path(spark, "order-facts")
    )
    facts = order_reports.order_facts(read_table(spark, data_dir, ORDER.table))
    table.backfill(facts.selectExpr("*", f"'{ORDER.table}' AS source"), "seq")
    return table.read().drop("source")


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approved volume by day, asset and side, with subtotals and a grand total."""
    return order_reports.compute_volume_rollup(read_table(spark, data_dir, ORDER.table))


def customer_daily_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's daily running position per asset from approved orders."""
    return order_reports.compute_daily_positions(
        read_table(spark, data_dir, ORDER.table)
    )


def top_customers(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Rank the top customers by volume per day and asset, with their share of that volume."""
    return order_reports.rank_top_customers(
        read_table(spark, data_dir, ORDER.table), places
    )


def execution_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly OHLC bars per asset, with volume and volume-weighted average price (VWAP)."""
    return market_reports.compute_price_bars(
        read_table(spark, data_dir, EXECUTION_FEED.table)
    )


def slippage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize slippage and tolerance breaches by venue, asset and side."""
    return market_reports.summarize_slippage(
        *read_feed_tables(spark, data_dir, EXECUTION_FEED, ORDER)
    )


def off_market_orders(
    spark: SparkSession, data_dir: str, low: float = 0.9, high: float = 1.1
) -> DataFrame:
    """Find approved orders priced outside ``low`` to ``high`` times the daily market price, or at NaN or infinity."""
    return market_reports.find_off_market_orders(
        *read_feed_tables(spark, data_dir, ORDER, EXECUTION_FEED), low, high
    )


def outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each outcome and reason in validation, settlement and custody."""
    return process_reports.compute_outcome_rates(
        *read_feed_tables(spark, data_dir, ORDER, SETTLEMENT_FEED, CUSTODY_FEED)
    )


def lifecycle_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the submission-to-delivery funnel for each daily cohort of trades."""
    return process_reports.compute_funnel(read_feeds(spark, data_dir))


def stage_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily latency percentiles between trade lifecycle stages."""
    return process_reports.compute_stage_latencies(read_feeds(spark, data_dir))


def settlement_failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hourly spikes in settlement failures against a trailing 24-hour baseline, with the top failure reason."""
    return process_reports.detect_failure_spikes(
        read_table(spark, data_dir, SETTLEMENT_FEED.table)
    )
