"""Matching and reconciliation checks between consecutive stages of a trade."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallystick.functions.prices import to_cents, is_tradable
from tallystick.operators.graphs import connected_components
from tallystick.operators.keyed import (
    aggregate,
    last_per_key,
    salted_join,
    union_all,
    deduplicate_events,
)
from tallystick.operators.running import (
    SkewAwareWindow,
    running_count,
    running_last,
    with_running_measures,
)
from tallystick.operators.validation import approved_orders
from tallystick.runtime import checkpoint_dataframe
from tallystick.schemas import Feeds

# An execution price may differ from its order's price by up to 1.50.
TOLERANCE_CENTS = 150
EXECUTION_KEY = ("trade_id", "execution_id")
SETTLEMENT_KEY = ("trade_id", "settlement_id")


def with_matched_order(
    executions: DataFrame, orders: DataFrame, order_columns: Sequence[str]
) -> DataFrame:
    """Add a ``filled`` struct with the given columns of the trade's latest approved order before each execution.

    This as-of join unions both sides, orders them by seq and forward-fills the last order, so its cost
    stays linear no matter how often a trade id is reused.
    """
    order_rows = approved_orders(orders).selectExpr(
        "trade_id",
        "seq",
        "true AS is_order",
        f"struct({', '.join(order_columns)}) AS filled",
    )
    combined = union_all([executions.selectExpr("*", "false AS is_order"), order_rows])
    # On a seq tie the execution sorts first, so it matches only strictly earlier orders.
    forward_filled = with_running_measures(
        combined, ["trade_id"], ["seq", "is_order"], filled=running_last("filled")
    )
    return forward_filled.filter("NOT is_order").drop("is_order")


def match_executions(
    executions: DataFrame, orders: DataFrame, tolerance_cents: int = TOLERANCE_CENTS
) -> DataFrame:
    """Compare each execution's price, asset and quantity with those of the order it filled."""
    matched = with_matched_order(
        executions, orders, ["seq", "customer_id", "asset", "quantity", "price"]
    )
    return matched.withColumn(
        "slippage_cents", to_cents("execution_price") - to_cents("filled.price")
    ).selectExpr(
        "seq",
        "trade_id",
        "filled.seq AS order_seq",
        "filled.customer_id",
        "slippage_cents",
        f"abs(slippage_cents) <= {tolerance_cents} AS within_tolerance",
        "if(filled IS NULL, NULL, asset IS DISTINCT FROM filled.asset) AS asset_differs",
        "if(filled IS NULL, NULL, quantity IS DISTINCT FROM filled.quantity) AS quantity_differs",
    )


def find_lineage_breaks(feeds: Feeds) -> DataFrame:
    """Return the executions, settlements and custody events that lack their required upstream record."""

    def find_orphans(
        break_type: str,
        children: DataFrame,
        id_col: str,
        parents: DataFrame,
        join_keys: Sequence[str],
    ) -> DataFrame:
        unmatched = salted_join(
            children, parents.selectExpr(*join_keys).distinct(), join_keys, "left_anti"
        )
        return unmatched.selectExpr(
            f"'{break_type}' AS break_type", "seq", "trade_id", f"{id_col} AS stage_id"
        )

    orders, executions, settlements, custody = feeds
    settled = settlements.filter("status = 'SETTLED'")
    return union_all(
        [
            find_orphans(
                "EXECUTION_WITHOUT_ORDER",
                executions,
                "execution_id",
                approved_orders(orders),
                ["trade_id"],
            ),
            find_orphans(
                "SETTLEMENT_WITHOUT_EXECUTION",
                settlements,
                "settlement_id",
                executions,
                EXECUTION_KEY,
            ),
            find_orphans(
                "CUSTODY_WITHOUT_SETTLEMENT",
                custody,
                "custody_event_id",
                settled,
                SETTLEMENT_KEY,
            ),
        ]
    )


def build_custody_worklist(settlements: DataFrame, custody: DataFrame) -> DataFrame:
    """Return SETTLED settlements, which are the input to custody, and whether each has a custody event."""
    custody_keys = (
        custody.selectExpr(*SETTLEMENT_KEY)
        .distinct()
        .selectExpr("*", "true AS answered")
    )
    return salted_join(
        settlements.filter("status = 'SETTLED'"), custody_keys, SETTLEMENT_KEY
    ).selectExpr(
        "seq", *SETTLEMENT_KEY, "execution_id", "answered IS NOT NULL AS answered"
    )


def trace_custody(feeds: Feeds) -> DataFrame:
    """Enrich each custody event with its upstream settlement, execution, order and customer."""
    settlements = feeds.settlements.selectExpr(
        *SETTLEMENT_KEY,
        "execution_id",
        "seq AS settlement_seq",
        "status AS settlement_status",
    )
    executions = with_matched_order(
        feeds.executions, feeds.orders, ["seq", "customer_id"]
    ).selectExpr(*EXECUTION_KEY, "seq AS execution_seq", "asset", "quantity", "filled")
    enriched = salted_join(
        feeds.custody,
        last_per_key(settlements, SETTLEMENT_KEY, "settlement_seq"),
        SETTLEMENT_KEY,
    )
    # Hot execution keys are only known after the first join, so checkpoint it for the second join to sample.
    enriched = checkpoint_dataframe(
        enriched.selectExpr(
            "seq", *EXECUTION_KEY, "settlement_seq", "settlement_status"
        )
    )
    return salted_join(
        enriched,
        last_per_key(executions, EXECUTION_KEY, "execution_seq"),
        EXECUTION_KEY,
    ).selectExpr(
        "seq",
        "trade_id",
        "settlement_seq",
        "settlement_status",
        "execution_seq",
        "asset",
        "quantity",
        "filled.seq AS order_seq",
        "filled.customer_id",
    )


def reconcile_fills(orders: DataFrame, executions: DataFrame) -> DataFrame:
    """Compare ordered and executed quantity per trade and asset, after deduplicating events."""

    def select_quantities(df: DataFrame, alias: str) -> DataFrame:
        return deduplicate_events(
            df.selectExpr(
                "event_id", "seq", "trade_id", "asset", f"quantity AS {alias}"
            )
        )

    valid_executions = executions.filter(
        "trade_id IS NOT NULL AND asset IS NOT NULL AND quantity > 0"
    )
    totals = aggregate(
        union_all(
            [
                select_quantities(approved_orders(orders), "ordered"),
                select_quantities(valid_executions, "executed"),
            ]
        ),
        ["trade_id", "asset"],
        ordered="sum(cast(coalesce(ordered, 0) AS decimal(38, 0)))",
        executed="sum(cast(coalesce(executed, 0) AS decimal(38, 0)))",
    )
    return totals.selectExpr(
        "trade_id",
        "asset",
        "try_cast(ordered AS bigint) AS ordered_quantity",
        "try_cast(executed AS bigint) AS executed_quantity",
        """CASE WHEN ordered = 0 THEN 'UNORDERED'
                WHEN executed = 0 THEN 'UNFILLED'
                WHEN executed < ordered THEN 'PARTIAL'
                WHEN executed = ordered THEN 'FILLED'
                ELSE 'OVERFILLED' END AS fill_status""",
    )


def find_trade_id_collisions(orders: DataFrame) -> DataFrame:
    """Return the trade ids shared by multiple distinct approved orders."""
    return aggregate(
        approved_orders(orders).filter("event_id IS NOT NULL"),
        ["trade_id"],
        distinct_orders="count(DISTINCT event_id)",
        customers="count(DISTINCT customer_id)",
        assets="count(DISTINCT asset)",
        first_seq="min(seq)",
        last_seq="max(seq)",
    ).filter("distinct_orders > 1")


def summarize_settlement_retries(settlements: DataFrame) -> DataFrame:
    """For each execution with a failed settlement, return the failure count until it settled and the recovery time."""
    outcomes = settlements.filter(
        "trade_id IS NOT NULL AND execution_id IS NOT NULL AND status IN ('SETTLED', 'FAILED')"
    ).selectExpr(
        "event_id",
        "seq",
        *EXECUTION_KEY,
        "status",
        "reason",
        "unix_micros(arrived_at) AS micros",
    )
    attempts = SkewAwareWindow(outcomes, EXECUTION_KEY, ["seq"]).scan(
        deduplicate_events(outcomes), failures=running_count("status = 'FAILED'")
    )
    retry_stats = aggregate(
        attempts.filter("failures > 0"),
        EXECUTION_KEY,
        failure="min_by(struct(seq, reason, micros), seq)",
        recovery="min(if(status = 'SETTLED', struct(seq, failures, micros), NULL))",
        all_failures="max(failures)",
        final_status="max_by(status, seq)",
    )
    return retry_stats.selectExpr(
        *EXECUTION_KEY,
        "failure.seq AS first_failed_seq",
        "failure.reason AS first_reason",
        "coalesce(recovery.failures, all_failures) AS failures",
        "recovery.seq AS recovered_seq",
        "recovery.micros - failure.micros AS recovery_micros",
        "final_status",
    )


def compute_unsettled_exposure(
    orders: DataFrame, executions: DataFrame, settlements: DataFrame
) -> DataFrame:
    """Compute the executed but unsettled quantity and notional per customer and asset."""
    valid_executions = (
        executions.filter(
            "trade_id IS NOT NULL AND execution_id IS NOT NULL AND asset IS NOT NULL"
        )
        .filter(expr("quantity > 0") & is_tradable("execution_price"))
        .selectExpr(
            *EXECUTION_KEY,
            "seq",
            "struct(seq, asset, quantity, execution_price) AS execution",
        )
    )
    settlement_statuses = settlements.selectExpr(
        *EXECUTION_KEY, "seq AS answer_seq", "status"
    )
    # Aggregating the union finds the first execution and its latest settlement status in a single shuffle.
    unsettled = aggregate(
        union_all([valid_executions, settlement_statuses]),
        EXECUTION_KEY,
        execution="min_by(execution, seq)",
        status="max_by(status, answer_seq)",
    ).filter("execution IS NOT NULL AND status IS DISTINCT FROM 'SETTLED'")
    with_customer = with_matched_order(
        checkpoint_dataframe(unsettled.selectExpr("trade_id", "status", "execution.*")),
        orders,
        ["customer_id"],
    )
    return aggregate(
        with_customer,
        ["filled.customer_id", "asset"],
        open_executions="count(*)",
        open_quantity="try_sum(quantity)",
        open_notional="sum(quantity * execution_price)",
        failed_notional="sum(if(status = 'FAILED', quantity * execution_price, 0d))",
    )


def find_linked_trade_groups(
    executions: DataFrame, settlements: DataFrame, custody: DataFrame
) -> DataFrame:
    """Group trades that share execution, settlement or custody ids, directly or transitively."""

    def unpivot_ids(df: DataFrame, *id_columns: str) -> DataFrame:
        stack_args = ", ".join(f"'{name}', {name}" for name in id_columns)
        unpivoted = df.selectExpr(
            "seq", "trade_id", f"stack({len(id_columns)}, {stack_args}) AS (kind, id)"
        )
        return unpivoted.filter("trade_id <> '' AND id IS NOT NULL")

    id_refs = union_all(
        [
            unpivot_ids(executions, "execution_id"),
            unpivot_ids(settlements, "execution_id", "settlement_id"),
            unpivot_ids(custody, "settlement_id", "custody_event_id"),
        ]
    )
    # Linking each trade to the minimum trade id per shared id yields the same components as linking all pairs.
    trade_id_bounds = aggregate(
        id_refs, ["kind", "id"], smallest="min(trade_id)", largest="max(trade_id)"
    )
    edges = salted_join(
        id_refs, trade_id_bounds.filter("smallest <> largest"), ["kind", "id"], "inner"
    )
    components = connected_components(edges, "trade_id", "smallest")
    component_sizes = aggregate(components, ["component"], group_size="count(*)")
    return salted_join(
        components, component_sizes, ["component"], salt_by="node"
    ).selectExpr("node AS trade_id", "component AS group_id", "group_size")
