"""DuckDB SQL equivalents of the jobs in ``reports``."""

from tallystick.plans.common_sql import (
    FEED_ROWS_CTE,
    DEDUP_CLAUSE,
    ORDERS_CTE,
    PRICED_EXECUTIONS_CTE,
    cents,
    event_time,
    percentile_sql,
    utc_day,
    utc_floor,
)

APPROVED_TRADE_FACTS = f"""
WITH {ORDERS_CTE}
SELECT seq, event_id, trade_id, customer_id, asset, side, quantity, price, source_network,
       {event_time("event_timestamp")} AS event_timestamp
FROM approved"""

VOLUME_ROLLUP = f"""
WITH {ORDERS_CTE},
dated AS (SELECT *, {utc_day(event_time("event_timestamp"))} AS day FROM approved WHERE isfinite(price))
SELECT CASE WHEN day IS NULL THEN 'total' WHEN asset IS NULL THEN 'day'
            WHEN side IS NULL THEN 'asset' ELSE 'side' END AS level,
       day, asset, side, count(*) AS order_count, count(DISTINCT customer_id) AS customers,
       sum(quantity)::BIGINT AS quantity, sum(quantity * price) AS notional
FROM dated WHERE day IS NOT NULL GROUP BY ROLLUP (day, asset, side) HAVING count(*) > 0"""

CUSTOMER_DAILY_POSITIONS = f"""
WITH {ORDERS_CTE},
placed AS (SELECT *, coalesce({event_time("event_timestamp")}, arrived_at) AS placed_at FROM approved {DEDUP_CLAUSE}),
days AS (
    SELECT customer_id, asset, {utc_day("placed_at")} AS day,
           coalesce(sum(quantity) FILTER (side = 'BUY'), 0)::BIGINT AS bought,
           coalesce(sum(quantity) FILTER (side = 'SELL'), 0)::BIGINT AS sold
    FROM placed GROUP BY ALL)
SELECT *, (sum(bought - sold) OVER (PARTITION BY customer_id, asset ORDER BY day))::BIGINT AS net_position
FROM days"""

TOP_CUSTOMERS = f"""
WITH {ORDERS_CTE},
customers AS (
    SELECT {utc_day("arrived_at")} AS day, asset, customer_id,
           count(*) AS order_count, sum(quantity)::BIGINT AS quantity
    FROM approved GROUP BY ALL)
SELECT day, asset, (row_number() OVER (market ORDER BY quantity DESC, customer_id))::INTEGER AS place,
       customer_id, order_count, quantity, quantity / sum(quantity) OVER market AS share
FROM customers WINDOW market AS (PARTITION BY day, asset) QUALIFY place <= 10"""

EXECUTION_PRICE_BARS = f"""
WITH {PRICED_EXECUTIONS_CTE}
SELECT asset, {utc_floor("executed_at")} AS hour_start,
       first(execution_price ORDER BY executed_at, seq) AS open_price,
       max(execution_price) AS high_price, min(execution_price) AS low_price,
       last(execution_price ORDER BY executed_at, seq) AS close_price,
       count(*) AS executions, sum(quantity)::BIGINT AS volume,
       sum(quantity * execution_price) / sum(quantity) AS vwap
FROM (SELECT * FROM priced WHERE executed_at IS NOT NULL {DEDUP_CLAUSE}) GROUP BY ALL"""

SLIPPAGE_SUMMARY = f"""
WITH {ORDERS_CTE},
costs AS (
    SELECT coalesce(e.source_network, 'exchange_network') AS venue, e.asset, o.side,
           CASE WHEN e.asset = o.asset
                THEN ({cents("e.execution_price")} - {cents("o.price")}) * if(o.side = 'SELL', -1, 1) END AS cost
    FROM trade_executions e ASOF JOIN approved o ON e.trade_id = o.trade_id AND e.seq > o.seq)
SELECT venue, asset, side, count(*) AS executions, count(*) FILTER (cost NOT BETWEEN -150 AND 150) AS breaches,
       avg(cost) AS mean_cost_cents, {percentile_sql("cost", 50)} AS median_cost_cents,
       {percentile_sql("cost", 95)} AS p95_cost_cents
FROM costs WHERE cost IS NOT NULL GROUP BY venue, asset, side"""

OFF_MARKET_ORDERS = f"""
WITH {ORDERS_CTE},
market AS (
    SELECT asset, {utc_day("arrived_at")} AS day, {percentile_sql("execution_price", 50)} AS market_price
    FROM trade_executions WHERE execution_price > 0 AND isfinite(execution_price) GROUP BY asset, day)
SELECT seq, trade_id, customer_id, o.asset, price, market_price,
       CASE WHEN NOT isfinite(price) THEN 'NOT_FINITE' WHEN price / market_price > 1.1 THEN 'TOO_HIGH'
            WHEN price / market_price < 0.9 THEN 'TOO_LOW' END AS finding
FROM approved o LEFT JOIN market m ON m.asset = o.asset AND m.day = {utc_day("o.arrived_at")}
WHERE finding IS NOT NULL"""

OUTCOME_RATES = f"""
WITH {ORDERS_CTE},
outcomes AS (
    SELECT 'validation' AS stage, if(rejection_reason IS NULL, 'APPROVED', 'REJECTED') AS status,
           rejection_reason AS reason FROM judged
    UNION ALL SELECT 'settlement', status, reason FROM settlement_events
    UNION ALL SELECT 'custody', status, reason FROM custody_events)
SELECT stage, status, reason, count(*) AS event_count, count(*) / sum(count(*)) OVER (PARTITION BY stage) AS share
FROM outcomes GROUP BY stage, status, reason"""

LIFECYCLE_FUNNEL = f"""
WITH {ORDERS_CTE},
trades AS (
    SELECT trade_id, {utc_day("min(arrived_at)")} AS cohort_day
    FROM trade_orders WHERE trade_id <> '' GROUP BY trade_id),
marked AS (
    SELECT cohort_day, trade_id IN (SELECT trade_id FROM approved) AS a,
           trade_id IN (SELECT trade_id FROM trade_executions) AS e,
           trade_id IN (SELECT trade_id FROM settlement_events WHERE status = 'SETTLED') AS s,
           trade_id IN (SELECT trade_id FROM custody_events WHERE status = 'DELIVERED') AS d
    FROM trades)
SELECT cohort_day, count(*) AS submitted, count(*) FILTER (a) AS approved, count(*) FILTER (a AND e) AS executed,
       count(*) FILTER (a AND e AND s) AS settled, count(*) FILTER (a AND e AND s AND d) AS delivered
FROM marked GROUP BY cohort_day"""

STAGE_LATENCY = f"""
WITH {FEED_ROWS_CTE},
milestones AS (
    SELECT trade_id, stage, min({event_time("time_text")}) AS reached_at FROM feed_rows
    WHERE trade_id <> '' AND CASE stage WHEN 'settlement' THEN status = 'SETTLED'
                                        WHEN 'custody' THEN status = 'DELIVERED' ELSE true END
    GROUP BY ALL),
legs AS (
    SELECT a.stage || '_to_' || b.stage AS leg, {utc_day("a.reached_at")} AS day,
           epoch_us(b.reached_at) - epoch_us(a.reached_at) AS micros
    FROM milestones a JOIN milestones b USING (trade_id))
SELECT leg, day, count(*) AS trades, count(*) FILTER (micros < 0) AS negative_count,
       {percentile_sql("micros", 50)} AS p50_micros, {percentile_sql("micros", 95)} AS p95_micros,
       {percentile_sql("micros", 99)} AS p99_micros, max(micros) AS max_micros
FROM legs
WHERE micros IS NOT NULL
  AND leg IN ('order_to_execution', 'execution_to_settlement', 'settlement_to_custody', 'order_to_custody')
GROUP BY leg, day"""

SETTLEMENT_FAILURE_SPIKES = f"""
WITH answers AS (
    SELECT {utc_floor("arrived_at")} AS hour_start, status, reason FROM settlement_events
    WHERE status IN ('SETTLED', 'FAILED')),
hours AS (
    SELECT hour_start, count(*) AS settlements, count(*) FILTER (status = 'FAILED') AS failures
    FROM answers GROUP BY ALL),
based AS (
    SELECT *, coalesce(sum(settlements) OVER day_before, 0)::BIGINT AS base_settlements,
           coalesce(sum(failures) OVER day_before, 0)::BIGINT AS base_failures
    FROM hours
    WINDOW day_before AS (ORDER BY epoch(hour_start) RANGE BETWEEN 86400 PRECEDING AND 3600 PRECEDING)),
reasons AS (
    SELECT hour_start, reason AS top_reason FROM answers WHERE status = 'FAILED' AND reason IS NOT NULL
    GROUP BY hour_start, reason
    QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, reason) = 1)
SELECT based.*, failures >= 5 AND failures * base_settlements > 2 * base_failures * settlements AS is_spike,
       top_reason
FROM based LEFT JOIN reasons USING (hour_start)"""
