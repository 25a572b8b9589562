"""DuckDB reference queries for the output of the ``monitors`` jobs after all input is processed."""

from tallystick.plans.common_sql import (
    EVENTS_CTE,
    FEED_ROWS_CTE,
    PRICED_EXECUTIONS_CTE,
    STATE_AGGREGATES,
    TRADES_CTE,
    event_time,
    status,
    utc_floor,
)

STREAM_TRADE_STATE = f"""
WITH {TRADES_CTE}
SELECT trade_id, event_count, has_approved_order, has_execution, settlement_status, custody_status,
       is_complete, reconciliation_status
FROM trades"""

STREAM_OUTCOME_WINDOWS = f"""
WITH {FEED_ROWS_CTE},
timed AS (SELECT *, coalesce({event_time("time_text")}, arrived_at) AS happened_at FROM feed_rows)
SELECT stage, coalesce(source_network, stage || '_network') AS network,
       {utc_floor("happened_at")} AS window_start, count(*) AS event_count,
       count(*) FILTER (status = if(stage = 'settlement', 'FAILED', 'BLOCKED')) AS bad_count,
       bad_count / event_count AS bad_share
FROM timed WHERE stage IN ('settlement', 'custody') GROUP BY stage, network, window_start"""

STREAM_SLIDING_VOLUME = f"""
WITH {PRICED_EXECUTIONS_CTE},
windowed AS (
    SELECT *, {utc_floor("executed_at", 900)} - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM priced WHERE executed_at IS NOT NULL)
SELECT asset, window_start, count(*) AS executions, sum(quantity)::BIGINT AS volume,
       sum(quantity * execution_price) / sum(quantity) AS vwap
FROM windowed GROUP BY ALL"""

STREAM_EVENT_DEDUP = f"""
WITH {FEED_ROWS_CTE}
SELECT stage, seq, event_id, trade_id, arrived_at FROM feed_rows
QUALIFY event_id IS NULL OR seq = min(seq) OVER (PARTITION BY stage, event_id)"""

STREAM_SETTLEMENT_DEADLINES = """
WITH arrivals AS (SELECT arrived_at FROM trade_executions UNION ALL SELECT arrived_at FROM settlement_events)
SELECT e.seq, e.trade_id, e.execution_id, e.arrived_at + INTERVAL 24 HOUR AS deadline,
       CASE WHEN s.seq IS NOT NULL THEN 'ANSWERED'
            WHEN deadline < (SELECT max(arrived_at) FROM arrivals) THEN 'OVERDUE' ELSE 'WAITING' END AS outcome,
       s.seq AS settlement_seq, s.status AS settlement_status
FROM trade_executions e
LEFT JOIN settlement_events s ON s.trade_id = e.trade_id AND s.execution_id = e.execution_id
    AND abs(epoch_us(s.arrived_at) - epoch_us(e.arrived_at)) <= 86400000000
WHERE e.trade_id IS NOT NULL AND e.execution_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e.seq ORDER BY s.arrived_at, s.seq) = 1"""

STREAM_CUSTOMER_SESSIONS = f"""
WITH timed AS (SELECT seq, customer_id, side, {event_time("event_timestamp")} AS placed_at FROM trade_orders),
spaced AS (
    SELECT *, epoch_us(placed_at)
              - lag(epoch_us(placed_at)) OVER (PARTITION BY customer_id ORDER BY placed_at, seq) AS pause
    FROM timed WHERE customer_id IS NOT NULL AND placed_at IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY customer_id ORDER BY placed_at, seq)
                  AS session_no
    FROM spaced)
SELECT customer_id, min(placed_at) AS session_start, max(placed_at) AS session_end, count(*) AS order_count,
       count(*) FILTER (side = 'BUY') AS buy_count, count(*) FILTER (side = 'SELL') AS sell_count
FROM numbered GROUP BY customer_id, session_no"""

STREAM_RECONCILIATION_EXPIRY = f"""
WITH {EVENTS_CTE},
spaced AS (
    SELECT *, epoch_us(arrived_at)
              - lag(epoch_us(arrived_at)) OVER (PARTITION BY trade_id ORDER BY seq, stage_no) AS pause
    FROM trade_events),
numbered AS (
    SELECT *, count(*) FILTER (pause > 172800000000) OVER (PARTITION BY trade_id ORDER BY seq, stage_no)
                  AS episode_no
    FROM spaced),
episodes AS (
    SELECT trade_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS event_count, {STATE_AGGREGATES},
           last(arrived_at ORDER BY seq, stage_no) AS last_event_at
    FROM numbered GROUP BY trade_id, episode_no)
SELECT trade_id, first_seq, last_seq, event_count, {status()} AS reconciliation_status,
       last_event_at + INTERVAL 48 HOUR < (SELECT max(arrived_at) FROM trade_events) AS expired
FROM episodes"""
