"""Analytics on execution prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when, window

from tallystick.functions.prices import to_cents, is_finite, is_tradable
from tallystick.functions.times import HOUR, event_time, to_utc_date, floor_timestamp
from tallystick.operators.keyed import aggregate, adaptive_join, deduplicate_events
from tallystick.operators.matching import TOLERANCE_CENTS, with_matched_order
from tallystick.operators.quantiles import (
    compute_cumulative_distribution,
    percentile_sql,
)
from tallystick.operators.validation import ALLOWED_ASSETS, approved_orders
from tallystick.runtime import checkpoint_dataframe
from tallystick.schemas import EXECUTION_FEED

_VOLUME_MEASURES = {
    "executions": "count(*)",
    "volume": "try_sum(quantity)",
    "vwap": "sum(quantity * execution_price) / sum(double(quantity))",
}


def _filter_valid_executions(executions: DataFrame) -> DataFrame:
    """Keep executions with an asset, a positive quantity, a tradable price and a parseable timestamp."""
    return (
        executions.filter(
            expr("asset IS NOT NULL AND quantity > 0") & is_tradable("execution_price")
        )
        .withColumn("executed_at", event_time("execution_timestamp"))
        .selectExpr(
            "event_id", "seq", "asset", "quantity", "execution_price", "executed_at"
        )
        .filter("executed_at IS NOT NULL")
    )


def compute_price_bars(executions: DataFrame) -> DataFrame:
    """Compute hourly OHLCV bars per asset by event time, after deduplicating events."""
    return aggregate(
        deduplicate_events(_filter_valid_executions(executions)),
        ["asset", floor_timestamp("executed_at", HOUR).alias("hour_start")],
        open_price="min_by(execution_price, struct(executed_at, seq))",
        high_price="max(execution_price)",
        low_price="min(execution_price)",
        close_price="max_by(execution_price, struct(executed_at, seq))",
        **_VOLUME_MEASURES,
    )


def sliding_volume(
    executions: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Compute volume and VWAP per asset over sliding event-time windows. Supports streaming input."""
    windows = aggregate(
        _filter_valid_executions(executions),
        ["asset", window("executed_at", window_duration, slide_duration)],
        **_VOLUME_MEASURES,
    )
    return windows.selectExpr(
        "asset", "window.start AS window_start", *_VOLUME_MEASURES
    )


def summarize_slippage(
    executions: DataFrame, orders: DataFrame, tolerance_cents: int = TOLERANCE_CENTS
) -> DataFrame:
    """Summarize the slippage cost to customers, in cents per unit, by venue, asset and side."""
    costs = (
        with_matched_order(executions, orders, ["asset", "side", "price"])
        .filter("asset = filled.asset")
        .withColumn("slippage", to_cents("execution_price") - to_cents("filled.price"))
        .filter("slippage IS NOT NULL")
        .selectExpr(
            f"coalesce(source_network, '{EXECUTION_FEED.defaults['source_network']}') AS venue",
            "asset",
            "filled.side",
            "if(filled.side = 'SELL', -slippage, slippage) AS cost",
        )
    )
    group_keys = ["venue", "asset", "side"]
    return aggregate(
        compute_cumulative_distribution(costs, group_keys, "cost"),
        group_keys,
        executions="sum(occurrences)",
        breaches=f"sum(if(abs(cost) > {tolerance_cents}, occurrences, 0))",
        mean_cost_cents="double(sum(cast(cost AS decimal(18, 0)) * occurrences)) / sum(occurrences)",
        median_cost_cents=percentile_sql("cost", 50),
        p95_cost_cents=percentile_sql("cost", 95),
    )


def compute_daily_median_prices(executions: DataFrame) -> DataFrame:
    """Compute the exact median execution price per asset and UTC arrival date."""
    valid_executions = executions.filter(
        expr("asset IS NOT NULL") & is_tradable("execution_price")
    )
    distribution = compute_cumulative_distribution(
        valid_executions.withColumn("day", to_utc_date("arrived_at")),
        ["asset", "day"],
        "execution_price",
    )
    return aggregate(
        distribution,
        ["asset", "day"],
        market_price=percentile_sql("execution_price", 50),
    )


def find_off_market_orders(
    orders: DataFrame,
    executions: DataFrame,
    min_ratio: float = 0.9,
    max_ratio: float = 1.1,
) -> DataFrame:
    """Return approved orders whose price is not finite, or outside ``min_ratio`` to ``max_ratio`` times the daily median."""
    dated_orders = approved_orders(orders).withColumn("day", to_utc_date("arrived_at"))
    ratio = expr("price / market_price")
    finding = (
        when(~is_finite("price"), "NOT_FINITE")
        .when(ratio > max_ratio, "TOO_HIGH")
        .when(ratio < min_ratio, "TOO_LOW")
    )
    # Approved orders only reference allowed assets, so other executions can be filtered out up front.
    market_prices = checkpoint_dataframe(
        compute_daily_median_prices(
            executions.filter(col("asset").isin(*ALLOWED_ASSETS))
        )
    )
    return (
        adaptive_join(dated_orders, market_prices, ["asset", "day"], salt_by="seq")
        .selectExpr("seq", "trade_id", "customer_id", "asset", "price", "market_price")
        .withColumn("finding", finding)
        .filter("finding IS NOT NULL")
    )
