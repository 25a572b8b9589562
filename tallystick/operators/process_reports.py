"""Operational metrics for the networks: outcome rates, funnel drop-off, latency and failure spikes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr

from tallystick.functions.times import HOUR, event_time, to_utc_date, floor_timestamp
from tallystick.operators.keyed import aggregate, union_all
from tallystick.operators.quantiles import (
    compute_cumulative_distribution,
    percentile_sql,
)
from tallystick.operators.validation import is_approved, validate_orders
from tallystick.schemas import CUSTODY_FEED, FEEDS, SETTLEMENT_FEED, Feeds

_STAGE_PAIRS = (
    ("order", "execution"),
    ("execution", "settlement"),
    ("settlement", "custody"),
    ("order", "custody"),
)


def _filter_successful_events(feeds: Feeds) -> Feeds:
    return feeds._replace(
        settlements=feeds.settlements.filter("status = 'SETTLED'"),
        custody=feeds.custody.filter("status = 'DELIVERED'"),
    )


def compute_outcome_rates(
    orders: DataFrame, settlements: DataFrame, custody: DataFrame
) -> DataFrame:
    """Compute the count and share of each status and reason in validation, settlement and custody."""
    outcomes = union_all(
        [
            validate_orders(orders).selectExpr(
                "'validation' AS stage",
                "validation_status AS status",
                "rejection_reason AS reason",
            ),
            settlements.selectExpr("'settlement' AS stage", "status", "reason"),
            custody.selectExpr("'custody' AS stage", "status", "reason"),
        ]
    )
    counts = aggregate(outcomes, ["stage", "status", "reason"], event_count="count(*)")
    stage_totals = broadcast(aggregate(outcomes, ["stage"], stage_rows="count(*)"))
    return counts.join(stage_totals, "stage").selectExpr(
        *counts.columns, "event_count / stage_rows AS share"
    )


def hourly_outcomes(settlements: DataFrame, custody: DataFrame) -> DataFrame:
    """Count failed settlements and blocked custody events per network and event-time hour. Supports streaming input."""
    outcomes = union_all(
        df.withColumn(
            "happened_at", coalesce(event_time(feed.time_column), "arrived_at")
        ).selectExpr(
            f"'{feed.stage}' AS stage",
            f"coalesce(source_network, '{feed.defaults['source_network']}') AS network",
            "happened_at",
            f"status = '{failure_status}' AS bad",
        )
        for feed, df, failure_status in (
            (SETTLEMENT_FEED, settlements, "FAILED"),
            (CUSTODY_FEED, custody, "BLOCKED"),
        )
    )
    hourly_counts = aggregate(
        outcomes,
        [
            "stage",
            "network",
            floor_timestamp("happened_at", HOUR).alias("window_start"),
        ],
        event_count="count(*)",
        bad_count="count_if(bad)",
    )
    return hourly_counts.selectExpr("*", "bad_count / event_count AS bad_share")


def compute_funnel(feeds: Feeds) -> DataFrame:
    """Count the trades in each daily cohort that were approved, then executed, then settled, then delivered."""
    orders, executions, settled, delivered = _filter_successful_events(feeds)
    steps = ("approved", "executed", "settled", "delivered")
    step_flags = [
        orders.select("trade_id", "arrived_at", is_approved().alias("approved"))
    ]
    step_flags += [
        df.selectExpr("trade_id", f"true AS {step}")
        for step, df in zip(steps[1:], (executions, settled, delivered))
    ]
    trades = aggregate(
        union_all(step_flags).filter("trade_id <> ''"),
        ["trade_id"],
        submitted_at="min(arrived_at)",
        **{step: f"bool_or({step})" for step in steps},
    )
    return aggregate(
        trades.filter("submitted_at IS NOT NULL"),
        [to_utc_date("submitted_at").alias("cohort_day")],
        submitted="count(*)",
        **{
            step: f"count_if({' AND '.join(steps[:step_number])})"
            for step_number, step in enumerate(steps, 1)
        },
    )


def compute_stage_latencies(feeds: Feeds) -> DataFrame:
    """Compute exact daily percentiles of the event-time latency between trade stages."""
    stage_times = union_all(
        df.select("trade_id", event_time(feed.time_column).alias(f"{feed.stage}_at"))
        for feed, df in _filter_successful_events(feeds).described()
    )
    trades = aggregate(
        stage_times.filter("trade_id <> ''"),
        ["trade_id"],
        **{f"{feed.stage}_at": f"min({feed.stage}_at)" for feed in FEEDS},
    )
    stack_args = ", ".join(
        f"'{start}_to_{end}', {start}_at, unix_micros({end}_at) - unix_micros({start}_at)"
        for start, end in _STAGE_PAIRS
    )
    durations = (
        trades.selectExpr(
            f"stack({len(_STAGE_PAIRS)}, {stack_args}) AS (leg, started_at, micros)"
        )
        .filter("micros IS NOT NULL")
        .withColumn("day", to_utc_date("started_at"))
    )
    return aggregate(
        compute_cumulative_distribution(durations, ["leg", "day"], "micros"),
        ["leg", "day"],
        trades="sum(occurrences)",
        negative_count="sum(if(micros < 0, occurrences, 0))",
        **{
            f"p{percentile}_micros": percentile_sql("micros", percentile)
            for percentile in (50, 95, 99)
        },
        max_micros="max(micros)",
    )


def detect_failure_spikes(
    settlements: DataFrame,
    baseline_hours: int = 24,
    spike_factor: int = 2,
    min_failures: int = 5,
) -> DataFrame:
    """Compare each hour's settlement failure rate with a trailing baseline, and report the top failure reason."""
    outcomes = settlements.filter("status IN ('SETTLED', 'FAILED')")
    reason_counts = aggregate(
        outcomes.selectExpr(
            "arrived_at", "status", "if(status = 'FAILED', reason, NULL) AS reason"
        ),
        [floor_timestamp("arrived_at", HOUR).alias("hour_start"), "reason"],
        settlements="count(*)",
        failures="count_if(status = 'FAILED')",
    )
    hourly_counts = aggregate(
        reason_counts,
        ["hour_start"],
        settlements="sum(settlements)",
        failures="sum(failures)",
        top_reason="min_by(reason, if(reason IS NULL, NULL, struct(-failures, reason)))",
    )
    # Each hour contributes to its own totals (distance 0) and to the baselines of the next ``baseline_hours`` hours.
    with_baseline = aggregate(
        hourly_counts.selectExpr(
            "*", f"explode(sequence(0, {baseline_hours})) AS distance"
        ),
        [
            expr(
                f"timestamp_seconds(unix_seconds(hour_start) + distance * {HOUR}) AS hour_start"
            )
        ],
        settlements="sum(if(distance = 0, settlements, 0))",
        failures="sum(if(distance = 0, failures, 0))",
        base_settlements="sum(if(distance > 0, settlements, 0))",
        base_failures="sum(if(distance > 0, failures, 0))",
        top_reason="max(if(distance = 0, top_reason, NULL))",
    )
    return with_baseline.filter("settlements > 0").selectExpr(
        "* EXCEPT (top_reason)",
        f"""failures >= {min_failures} AND cast(failures AS decimal(19, 0)) * base_settlements
            > cast({spike_factor} * base_failures AS decimal(19, 0)) * settlements AS is_spike""",
        "top_reason",
    )
