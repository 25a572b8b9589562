"""Reconciliation status history: transitions, validity periods and daily counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallystick.functions.times import to_utc_date
from tallystick.operators.keyed import aggregate
from tallystick.operators.reconciliation import (
    ARRIVAL_ORDER,
    STATUSES,
    compute_running_results,
    derive_status,
)
from tallystick.operators.running import (
    WindowMeasure,
    SkewAwareWindow,
    running_count,
    lead_value,
    lag_value,
    partition_sum,
)


def _find_status_changes(
    events: DataFrame, window: SkewAwareWindow, **measures: WindowMeasure
) -> DataFrame:
    """Return the events that change a trade's status, with the previous status in ``from_status``."""
    results = compute_running_results(events, ordering=window)
    required_cols = {
        "trade_id",
        *ARRIVAL_ORDER,
        "stage",
        "arrived_at",
        "reconciliation_status",
        "_slice",
    }
    projected_df = window.stable(
        results.selectExpr(*(name for name in results.columns if name in required_cols))
    )
    lagged_df = window.scan(
        projected_df, from_status=lag_value("reconciliation_status"), **measures
    )
    return lagged_df.filter("from_status IS DISTINCT FROM reconciliation_status")


def transitions(events: DataFrame) -> DataFrame:
    """Count status transitions and distinct trades by previous status, new status and triggering stage."""
    changes = _find_status_changes(
        events, SkewAwareWindow(events, ["trade_id"], ARRIVAL_ORDER)
    ).selectExpr(
        "coalesce(from_status, 'NONE') AS from_status",
        "reconciliation_status AS to_status",
        "stage",
        "trade_id",
    )
    return aggregate(
        changes,
        ["from_status", "to_status", "stage"],
        transitions="count(*)",
        trades="count(DISTINCT trade_id)",
    )


def build_status_periods(events: DataFrame) -> DataFrame:
    """Return one row per trade and status period (SCD Type 2). The current period has a null ``valid_to``."""
    window = SkewAwareWindow(events, ["trade_id"], ARRIVAL_ORDER)
    period_starts = _find_status_changes(
        events, window, step_no=running_count(), steps=partition_sum("1L")
    )
    periods = window.scan(
        window.stable(period_starts),
        period_no=running_count(),
        successor=lead_value("struct(step_no, arrived_at)"),
    )
    return periods.selectExpr(
        "trade_id",
        "period_no",
        "reconciliation_status",
        "coalesce(successor.step_no, steps + 1) - step_no AS event_count",
        "seq AS from_seq",
        "arrived_at AS valid_from",
        "successor.arrived_at AS valid_to",
    )


def compute_daily_status_counts(events: DataFrame) -> DataFrame:
    """Count the trades in each status at the end of every UTC day, including days with no events.

    To avoid exploding trades across all days, each day on which a trade has events contributes -1 to its
    previous status and +1 to its new one, and the count is the running sum of those deltas. Every window
    partition has at most one row per day, so hot trades do not cause skew.
    """
    trade_days = aggregate(
        events,
        ["trade_id", to_utc_date("arrived_at").alias("day")],
        ordered="bool_or(stage = 'order')",
        executed="bool_or(stage = 'execution')",
        settlement="max(if(stage = 'settlement', struct(seq, status), NULL))",
        custody="max(if(stage = 'custody', struct(seq, status), NULL))",
    )
    trade_window = "OVER (PARTITION BY trade_id ORDER BY day)"
    end_of_day_states = trade_days.selectExpr(
        "trade_id",
        "day",
        f"max(ordered) {trade_window} AS has_approved_order",
        f"max(executed) {trade_window} AS has_execution",
        f"max(settlement) {trade_window} AS settlement",
        f"max(custody) {trade_window} AS custody",
    ).withColumn("entered", derive_status("settlement.status", "custody.status"))
    daily_deltas = aggregate(
        end_of_day_states.withColumn("exited", expr(f"lag(entered) {trade_window}")),
        ["day"],
        **{
            status: f"count_if(entered = '{status}') - count_if(exited = '{status}')"
            for status in STATUSES
        },
    ).unpivot("day", list(STATUSES), "reconciliation_status", "change")
    status_window = "OVER (PARTITION BY reconciliation_status ORDER BY day)"
    return daily_deltas.selectExpr(
        "*",
        f"sum(change) {status_window} AS trades",
        f"coalesce(lead(day) {status_window} - 1, day) AS last_day",
    ).selectExpr(
        "explode(sequence(day, last_day)) AS day", "reconciliation_status", "trades"
    )
