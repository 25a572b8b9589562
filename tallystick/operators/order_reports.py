"""Analytics on approved orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc, expr

from tallystick.functions.prices import is_finite
from tallystick.functions.times import event_time, to_utc_date
from tallystick.operators.keyed import aggregate, top_n_per_key, deduplicate_events
from tallystick.operators.validation import approved_orders
from tallystick.schemas import ORDER_FACT_SCHEMA


def order_facts(orders: DataFrame) -> DataFrame:
    """Return one fact row per approved order, including duplicates. Unparseable timestamps become null."""
    facts = approved_orders(orders).selectExpr("seq", *ORDER_FACT_SCHEMA)
    return facts.withColumn("event_timestamp", event_time("event_timestamp"))


def compute_volume_rollup(orders: DataFrame) -> DataFrame:
    """Roll up approved volume by day, asset and side, with subtotals and a grand total."""
    priced_orders = (
        order_facts(orders)
        .filter(is_finite("price"))
        .withColumn("day", to_utc_date("event_timestamp"))
    )
    # A rollup replicates its input once per level, so pre-aggregate the orders by customer first.
    customer_totals = aggregate(
        priced_orders,
        ["day", "asset", "side", "customer_id"],
        order_count="count(*)",
        quantity="sum(cast(quantity AS decimal(19, 0)))",
        notional="sum(quantity * price)",
    ).filter("day IS NOT NULL")
    rolled_up = customer_totals.rollup("day", "asset", "side").agg(
        expr(
            "elt(bit_count(grouping_id()) + 1, 'side', 'asset', 'day', 'total') AS level"
        ),
        expr("sum(order_count) AS order_count"),
        expr("count(DISTINCT customer_id) AS customers"),
        expr("try_cast(sum(quantity) AS bigint) AS quantity"),
        expr("sum(notional) AS notional"),
    )
    return rolled_up.filter("order_count > 0").selectExpr("level", "* EXCEPT (level)")


def compute_daily_positions(orders: DataFrame) -> DataFrame:
    """Compute the bought and sold quantity and the running net position per customer, asset and day.

    The window runs over daily totals, so its size scales with the number of days, not with order count.
    """
    dated_orders = (
        approved_orders(orders)
        .withColumn("placed_at", coalesce(event_time("event_timestamp"), "arrived_at"))
        .withColumn("day", to_utc_date("placed_at"))
        .selectExpr(
            "event_id", "seq", "customer_id", "asset", "day", "side", "quantity"
        )
    )
    daily_totals = aggregate(
        deduplicate_events(dated_orders),
        ["customer_id", "asset", "day"],
        bought="try_sum(if(side = 'BUY', quantity, 0))",
        sold="try_sum(if(side = 'SELL', quantity, 0))",
        change="sum(if(side = 'BUY', 1, -1) * cast(quantity AS decimal(19, 0)))",
    )
    position_sql = "sum(change) OVER (PARTITION BY customer_id, asset ORDER BY day)"
    return daily_totals.selectExpr(
        "* EXCEPT (change)", f"try_cast({position_sql} AS bigint) AS net_position"
    )


def rank_top_customers(orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` customers by approved quantity per day and asset, with their share of the total."""
    dated_orders = approved_orders(orders).withColumn("day", to_utc_date("arrived_at"))
    exact_sum = "sum(cast(quantity AS decimal(19, 0)))"
    customer_totals = aggregate(
        dated_orders,
        ["day", "asset", "customer_id"],
        order_count="count(*)",
        own=exact_sum,
    )
    top_customers = top_n_per_key(
        customer_totals, ["day", "asset"], [desc("own"), "customer_id"], top_n, "place"
    )
    return top_customers.join(
        aggregate(dated_orders, ["day", "asset"], overall=exact_sum), ["day", "asset"]
    ).selectExpr(
        "day",
        "asset",
        "place",
        "customer_id",
        "order_count",
        "try_cast(own AS bigint) AS quantity",
        "double(own) / double(overall) AS share",
    )
