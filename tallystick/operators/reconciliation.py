"""Reconcile each trade's order, execution, settlement and custody events into a single status.

The feeds are unioned and aggregated because trade ids are not unique, so a join would fan out.
The latest event to arrive for each stage takes precedence, so no status is terminal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, concat, expr, lit, sha2

from tallystick.functions.times import HOUR, MICROS_PER_SECOND, event_time
from tallystick.operators.keyed import aggregate, top_n_per_key, union_all
from tallystick.operators.running import (
    SkewAwareWindow,
    running_count,
    running_last,
    running_max,
    with_running_measures,
)
from tallystick.operators.validation import approved_orders
from tallystick.runtime import checkpoint_dataframe
from tallystick.schemas import CUSTODY_FEED, RESULT_SCHEMA, SETTLEMENT_FEED, Feed, Feeds

STATUSES = ("CONSISTENT", "SETTLEMENT_FAILED", "CUSTODY_BLOCKED", "PENDING")
ARRIVAL_ORDER = ("seq", "stage_no")
INITIAL_POSITION_EXPRS = (f"{-(2**63)}L AS seq", "-1 AS stage_no")

_STAGE_DETAIL_COLUMNS = {
    "order": ("asset", "quantity", "price"),
    "execution": (
        "execution_id AS stage_id",
        "asset",
        "quantity",
        "execution_price AS price",
    ),
    "settlement": ("settlement_id AS stage_id", "status", "reason"),
    "custody": ("custody_event_id AS stage_id", "status", "reason"),
}


def build_lifecycle_events(feeds: Feeds) -> DataFrame:
    """Union approved orders with all later-stage events that have a trade id.

    Supports batch and streaming input. Columns unused downstream are pruned from the scan.
    """

    def normalize_feed(stage_no: int, feed: Feed, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "trade_id",
            f"'{feed.stage}' AS stage",
            f"{stage_no} AS stage_no",
            "seq",
            "arrived_at",
            "event_id",
            f"{feed.time_column} AS time_text",
            *_STAGE_DETAIL_COLUMNS[feed.stage],
        )

    filtered_feeds = feeds._replace(orders=approved_orders(feeds.orders))
    events = union_all(
        normalize_feed(i, *feed_and_df)
        for i, feed_and_df in enumerate(filtered_feeds.described())
    )
    return events.filter("trade_id IS NOT NULL")


def derive_status(
    settlement_col: str = "settlement_status", custody_col: str = "custody_status"
) -> Column:
    """Derive the reconciliation status from the order and execution flags and latest settlement and custody status."""
    return expr(f"""CASE WHEN has_approved_order AND has_execution
                      AND {settlement_col} = 'SETTLED' AND {custody_col} = 'DELIVERED' THEN 'CONSISTENT'
                 WHEN {settlement_col} = 'FAILED' THEN 'SETTLEMENT_FAILED'
                 WHEN {custody_col} = 'BLOCKED' THEN 'CUSTODY_BLOCKED'
                 ELSE 'PENDING' END""")


def with_status(states: DataFrame) -> DataFrame:
    """Add ``is_complete`` and ``reconciliation_status`` to trade states."""
    status = derive_status()
    return states.withColumns(
        {"is_complete": status == "CONSISTENT", "reconciliation_status": status}
    )


def latest_value_sql(value: str, stage: str, by: str = "seq") -> str:
    """Return a SQL aggregate for ``value`` in the group's latest event of ``stage``, even if that value is null."""
    return f"max_by({value}, if(stage = '{stage}', {by}, NULL))"


STATE_AGGREGATES = {
    "has_approved_order": "bool_or(stage = 'order')",
    "has_execution": "bool_or(stage = 'execution')",
    "execution_id": latest_value_sql("stage_id", "execution"),
    "settlement_status": latest_value_sql("status", "settlement"),
    "settlement_reason": latest_value_sql("reason", "settlement"),
    "custody_status": latest_value_sql("status", "custody"),
    "custody_reason": latest_value_sql("reason", "custody"),
}


def trade_states(events: DataFrame) -> DataFrame:
    """Return each trade's latest state and status, using a single shuffle of partially aggregated rows."""
    return with_status(aggregate(events, ["trade_id"], **STATE_AGGREGATES))


def compute_trade_results(events: DataFrame, **measures: str) -> DataFrame:
    """Return each trade's latest result, plus the aggregates in ``measures``. Supports streaming input."""
    result_aggs = {
        name: sql for name, sql in STATE_AGGREGATES.items() if name in RESULT_SCHEMA
    }
    return with_status(aggregate(events, ["trade_id"], **measures, **result_aggs))


def compute_trade_statuses(events: DataFrame, **measures: str) -> DataFrame:
    """Like ``compute_trade_results``, but settlement and custody statuses outside the schema become null.

    This keeps the aggregation buffer fixed-width, so Spark uses hash aggregation instead of sort
    aggregation, at about half the cost.
    """

    def latest_valid_status_sql(feed: Feed) -> str:
        is_stage = f"stage = '{feed.stage}'"
        cases = (
            f"WHEN max(if({is_stage} AND status = '{s}', seq, NULL)) THEN '{s}'"
            for s in feed.choices["status"]
        )
        return f"CASE max(if({is_stage}, seq, NULL)) {' '.join(cases)} END"

    flag_aggs = {
        name: STATE_AGGREGATES[name] for name in ("has_approved_order", "has_execution")
    }
    status_aggs = {
        f"{feed.stage}_status": latest_valid_status_sql(feed)
        for feed in (SETTLEMENT_FEED, CUSTODY_FEED)
    }
    return with_status(
        aggregate(events, ["trade_id"], **measures, **flag_aggs, **status_aggs)
    )


def summarize_statuses(events: DataFrame) -> DataFrame:
    """Return the count and share of trades in each of the four statuses, including zero counts."""
    count_aggs = {
        status: f"count_if(reconciliation_status = '{status}')" for status in STATUSES
    }
    return (
        aggregate(
            compute_trade_statuses(events), [], all_trades="count(*)", **count_aggs
        )
        .unpivot("all_trades", list(STATUSES), "reconciliation_status", "trades")
        .selectExpr(
            "reconciliation_status", "trades", "try_divide(trades, all_trades) AS share"
        )
    )


def build_timeline(events: DataFrame) -> DataFrame:
    """Number the events of each trade in arrival order."""
    numbered_events = with_running_measures(
        events, ["trade_id"], ARRIVAL_ORDER, step_no=running_count()
    )
    detail_cols = (
        "event_id",
        "stage_id",
        "asset",
        "quantity",
        "price",
        "status",
        "reason",
        "event_time",
    )
    timestamped_events = numbered_events.withColumn(
        "event_time", event_time("time_text")
    )
    return timestamped_events.selectExpr(
        "trade_id", "step_no", "stage", "seq", *detail_cols
    )


def build_state_changes(
    events: DataFrame, initial_states: DataFrame | None = None
) -> DataFrame:
    """Convert events to partial state updates, ordered after any ``initial_states``, which set every field.

    ``settlement`` and ``custody`` are null where a row leaves the status unchanged, and otherwise hold
    the new ``status``, which may itself be null. Rows derived from ``initial_states`` have a null stage.
    """
    changes = events.selectExpr(
        "*",
        "stage = 'order' AS has_approved_order",
        "stage = 'execution' AS has_execution",
        "if(stage = 'settlement', struct(status), NULL) AS settlement",
        "if(stage = 'custody', struct(status), NULL) AS custody",
    )
    if initial_states is None:
        return changes
    initial_changes = initial_states.selectExpr(
        "* EXCEPT (settlement_status, custody_status)",
        *INITIAL_POSITION_EXPRS,
        "struct(settlement_status AS status) AS settlement",
        "struct(custody_status AS status) AS custody",
    )
    return union_all([changes, initial_changes])


def compute_running_results(
    events: DataFrame,
    initial_states: DataFrame | None = None,
    ordering: SkewAwareWindow | None = None,
) -> DataFrame:
    """Return each event with its trade's result after that event, resuming from ``initial_states`` if given."""
    ordering = ordering or SkewAwareWindow(events, ["trade_id"], ARRIVAL_ORDER)
    running_states = ordering.scan(
        build_state_changes(events, initial_states),
        has_approved_order=running_max("has_approved_order"),
        has_execution=running_max("has_execution"),
        settlement=running_last("settlement"),
        custody=running_last("custody"),
    )
    states = running_states.filter("stage IS NOT NULL").selectExpr(
        "* EXCEPT (settlement, custody)",
        "settlement.status AS settlement_status",
        "custody.status AS custody_status",
    )
    return with_status(states)


def merge_states(stored_states: DataFrame, events: DataFrame) -> DataFrame:
    """Return the state to upsert and its ``merge_action`` for each trade with events after its stored ``last_seq``.

    Only the latest event of each stage affects the state, so events are aggregated to one row per trade
    before the comparison with ``last_seq``. The join is then one-to-one and cannot be skewed.
    """
    stage_by_column = {
        "execution_id": "execution",
        "settlement_status": "settlement",
        "settlement_reason": "settlement",
        "custody_status": "custody",
        "custody_reason": "custody",
    }
    updates = aggregate(
        events,
        ["trade_id"],
        any_seq="max(seq)",
        **{
            f"{stage}_seq": f"max(if(stage = '{stage}', seq, NULL))"
            for stage in _STAGE_DETAIL_COLUMNS
        },
        **{f"new_{name}": STATE_AGGREGATES[name] for name in stage_by_column},
    )

    def is_newer_sql(stage: str) -> str:
        return f"({stage}_seq IS NOT NULL AND (last_seq IS NULL OR {stage}_seq > last_seq))"

    return (
        updates.join(stored_states, "trade_id", "left")
        .filter(is_newer_sql("any"))
        .selectExpr(
            "trade_id",
            f"coalesce(has_approved_order, false) OR {is_newer_sql('order')} AS has_approved_order",
            f"coalesce(has_execution, false) OR {is_newer_sql('execution')} AS has_execution",
            *(
                f"if({is_newer_sql(stage)}, new_{name}, {name}) AS {name}"
                for name, stage in stage_by_column.items()
            ),
            "any_seq AS last_seq",
            "if(last_seq IS NULL, 'INSERTED', 'UPDATED') AS merge_action",
        )
    )


def compact_results(history: DataFrame) -> DataFrame:
    """Return each trade's latest published result, and whether a flag ever reverted from true to false.

    Flags are monotonic while the producer retains its state, so a reverted flag indicates state loss.
    """
    result_cols = [name for name in RESULT_SCHEMA if name != "trade_id"]
    reverted_conditions = (
        f"min(if({flag}, seq, NULL)) < max(if(NOT {flag}, seq, NULL))"
        for flag in ("has_approved_order", "has_execution")
    )
    return aggregate(
        history,
        ["trade_id"],
        versions="count(*)",
        last_seq="max(seq)",
        newest=f"max_by(struct({', '.join(result_cols)}), seq)",
        state_lost=f"coalesce({' OR '.join(reverted_conditions)}, false)",
    ).selectExpr("trade_id", "versions", "last_seq", "newest.*", "state_lost")


def find_restatements(events: DataFrame) -> DataFrame:
    """Return trades whose status would differ if events were ordered by event time instead of arrival."""
    timestamped_events = events.withColumn(
        "happened_at", coalesce(event_time("time_text"), "arrived_at")
    )
    results = compute_trade_results(
        timestamped_events,
        restated_settlement=latest_value_sql(
            "status", "settlement", by="struct(happened_at, seq)"
        ),
        restated_custody=latest_value_sql(
            "status", "custody", by="struct(happened_at, seq)"
        ),
    )
    return (
        results.withColumn(
            "restated_status", derive_status("restated_settlement", "restated_custody")
        )
        .selectExpr(
            "trade_id", "reconciliation_status AS arrival_status", "restated_status"
        )
        .filter("arrival_status <> restated_status")
    )


def find_open_trades(events: DataFrame) -> DataFrame:
    """Return incomplete trades with their outstanding stage and their age as of the latest arrival overall."""
    trades = compute_trade_statuses(
        events, opened_at="min(arrived_at)", last_event_at="max(arrived_at)"
    )
    return (
        trades.filter("NOT is_complete")
        .withColumn("as_of", events.agg(F.max("arrived_at")).scalar())
        .selectExpr(
            "trade_id",
            "reconciliation_status",
            """CASE WHEN NOT has_approved_order THEN 'order'
                    WHEN NOT has_execution THEN 'execution'
                    WHEN settlement_status IS DISTINCT FROM 'SETTLED' THEN 'settlement'
                    ELSE 'custody' END AS waiting_for""",
            "opened_at",
            "last_event_at",
            f"(unix_micros(as_of) - unix_micros(opened_at)) DIV {HOUR * MICROS_PER_SECOND} AS age_hours",
        )
    )


def draw_stratified_sample(
    events: DataFrame, size: int = 100, salt: str = "audit:"
) -> DataFrame:
    """Sample up to ``size`` trades per status, ranked by a salted hash so that the sample is reproducible.

    ``weight`` is the number of trades that each sampled trade represents.
    """
    trades = checkpoint_dataframe(
        compute_trade_statuses(events).selectExpr("reconciliation_status", "trade_id")
    )
    hashed_trades = trades.withColumn(
        "ticket", sha2(concat(lit(salt), "trade_id"), 256)
    )
    sample = top_n_per_key(
        hashed_trades, ["reconciliation_status"], ["ticket"], size, "draw_no"
    )
    stratum_sizes = broadcast(
        aggregate(trades, ["reconciliation_status"], trades="count(*)")
    )
    return sample.join(stratum_sizes, "reconciliation_status").selectExpr(
        "reconciliation_status",
        "draw_no",
        "trade_id",
        f"trades / least(trades, {size}) AS weight",
    )
