"""Pieces shared by the DuckDB queries that restate the jobs' results.

Those queries say what a job returns in the most direct way, with no regard for scale. They share no
code with the jobs, so that the tests can hold one against the other.
"""


def event_time(text: str) -> str:
    local = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return rf"""try_cast(CASE WHEN regexp_full_match({text}, '{local}(Z|[+-]\d\d:\d\d)') THEN {text}
        WHEN regexp_full_match({text}, '{local}') THEN {text} || 'Z' END AS TIMESTAMPTZ)"""


def utc_day(instant: str) -> str:
    return f"make_timestamp(epoch_us({instant}))::DATE"


def utc_floor(instant: str, seconds: int = 3600) -> str:
    return f"to_timestamp(floor(epoch_us({instant}) / {seconds}000000) * {seconds})"


def cents(price: str) -> str:
    return f"CASE WHEN abs({price}) < 1e15 THEN round({price} * 100)::BIGINT END"


def rejection_reason(assets: str = "'AAPL', 'MSFT', 'TSLA', 'NVDA', 'BTC'") -> str:
    return f"""CASE
        WHEN trade_id IS NULL OR customer_id IS NULL OR asset IS NULL OR quantity IS NULL OR price IS NULL
             OR side IS NULL OR side NOT IN ('BUY', 'SELL') THEN 'schema_validation_failed'
        WHEN trade_id = '' THEN 'missing_trade_id'
        WHEN quantity <= 0 THEN 'quantity_must_be_positive'
        WHEN price <= 0 THEN 'price_must_be_positive'
        WHEN asset NOT IN ({assets}) THEN 'asset_not_allowed' END"""


def status(
    settlement: str = "settlement_status", custody: str = "custody_status"
) -> str:
    return f"""CASE
        WHEN has_approved_order AND has_execution AND {settlement} = 'SETTLED' AND {custody} = 'DELIVERED'
            THEN 'CONSISTENT'
        WHEN {settlement} = 'FAILED' THEN 'SETTLEMENT_FAILED'
        WHEN {custody} = 'BLOCKED' THEN 'CUSTODY_BLOCKED'
        ELSE 'PENDING' END"""


def percentile_sql(value: str, percent: int) -> str:
    """An aggregate: the smallest value with at least ``percent`` of the values at or below it."""
    return f"list({value} ORDER BY {value})[(count(*) * {percent} + 99) // 100]"


DEDUP_CLAUSE = "QUALIFY event_id IS NULL OR seq = min(seq) OVER (PARTITION BY event_id)"
STATUSES = "unnest(['CONSISTENT', 'SETTLEMENT_FAILED', 'CUSTODY_BLOCKED', 'PENDING'])"

ORDERS_CTE = f"""
judged AS (SELECT *, {rejection_reason()} AS rejection_reason FROM trade_orders),
approved AS (SELECT * EXCLUDE (rejection_reason) FROM judged WHERE rejection_reason IS NULL)"""

FEED_ROWS_CTE = """
feed_rows AS (
    SELECT 'order' AS stage, 0 AS stage_no, event_timestamp AS time_text, * FROM trade_orders
    UNION ALL BY NAME
    SELECT 'execution' AS stage, 1 AS stage_no, execution_timestamp AS time_text, * FROM trade_executions
    UNION ALL BY NAME
    SELECT 'settlement' AS stage, 2 AS stage_no, settlement_timestamp AS time_text, * FROM settlement_events
    UNION ALL BY NAME
    SELECT 'custody' AS stage, 3 AS stage_no, custody_timestamp AS time_text, * FROM custody_events)"""

EVENTS_CTE = f"""{FEED_ROWS_CTE},
trade_events AS (
    SELECT * FROM feed_rows
    WHERE trade_id IS NOT NULL AND (stage <> 'order' OR {rejection_reason()} IS NULL))"""

STATE_AGGREGATES = """
    bool_or(stage = 'order') AS has_approved_order,
    bool_or(stage = 'execution') AS has_execution,
    last(status ORDER BY seq) FILTER (stage = 'settlement') AS settlement_status,
    last(status ORDER BY seq) FILTER (stage = 'custody') AS custody_status"""

TRADES_CTE = f"""{EVENTS_CTE},
folded AS (
    SELECT trade_id, {STATE_AGGREGATES},
           last(execution_id ORDER BY seq) FILTER (stage = 'execution') AS execution_id,
           last(reason ORDER BY seq) FILTER (stage = 'settlement') AS settlement_reason,
           last(reason ORDER BY seq) FILTER (stage = 'custody') AS custody_reason,
           count(*) AS event_count, min(arrived_at) AS opened_at, max(arrived_at) AS last_event_at
    FROM trade_events GROUP BY trade_id),
trades AS (
    SELECT *, {status()} AS reconciliation_status, reconciliation_status = 'CONSISTENT' AS is_complete
    FROM folded)"""

PRICED_EXECUTIONS_CTE = f"""
priced AS (
    SELECT *, {event_time("execution_timestamp")} AS executed_at FROM trade_executions
    WHERE asset IS NOT NULL AND quantity > 0 AND execution_price > 0 AND isfinite(execution_price))"""
