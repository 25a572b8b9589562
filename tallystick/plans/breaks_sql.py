"""DuckDB reference queries for the ``breaks`` jobs."""

from tallystick.plans.common_sql import (
    DEDUP_CLAUSE,
    ORDERS_CTE,
    PRICED_EXECUTIONS_CTE,
    cents,
)

EXECUTION_MATCH = f"""
WITH {ORDERS_CTE}
SELECT e.seq, e.trade_id, o.seq AS order_seq, o.customer_id,
       {cents("e.execution_price")} - {cents("o.price")} AS slippage_cents,
       slippage_cents BETWEEN -150 AND 150 AS within_tolerance,
       CASE WHEN o.seq IS NOT NULL THEN e.asset IS DISTINCT FROM o.asset END AS asset_differs,
       CASE WHEN o.seq IS NOT NULL THEN e.quantity IS DISTINCT FROM o.quantity END AS quantity_differs
FROM trade_executions e ASOF LEFT JOIN approved o ON e.trade_id = o.trade_id AND e.seq > o.seq"""

LIFECYCLE_LINEAGE = f"""
WITH {ORDERS_CTE}
SELECT 'EXECUTION_WITHOUT_ORDER' AS break_type, seq, trade_id, execution_id AS stage_id
FROM trade_executions ANTI JOIN approved USING (trade_id)
UNION ALL
SELECT 'SETTLEMENT_WITHOUT_EXECUTION', seq, trade_id, settlement_id
FROM settlement_events ANTI JOIN trade_executions USING (trade_id, execution_id)
UNION ALL
SELECT 'CUSTODY_WITHOUT_SETTLEMENT', seq, trade_id, custody_event_id
FROM custody_events
ANTI JOIN (SELECT * FROM settlement_events WHERE status = 'SETTLED') USING (trade_id, settlement_id)"""

CUSTODY_ELIGIBLE = """
SELECT seq, trade_id, settlement_id, execution_id,
       EXISTS (SELECT 1 FROM custody_events c
               WHERE c.trade_id = s.trade_id AND c.settlement_id = s.settlement_id) AS answered
FROM settlement_events s WHERE status = 'SETTLED'"""

CUSTODY_TRACE = f"""
WITH {ORDERS_CTE},
settlements AS (
    SELECT * FROM settlement_events QUALIFY seq = max(seq) OVER (PARTITION BY trade_id, settlement_id)),
executions AS (
    SELECT * FROM trade_executions QUALIFY seq = max(seq) OVER (PARTITION BY trade_id, execution_id))
SELECT c.seq, c.trade_id, s.seq AS settlement_seq, s.status AS settlement_status,
       e.seq AS execution_seq, e.asset, e.quantity, o.seq AS order_seq, o.customer_id
FROM custody_events c
LEFT JOIN settlements s ON s.trade_id = c.trade_id AND s.settlement_id = c.settlement_id
LEFT JOIN executions e ON e.trade_id = c.trade_id AND e.execution_id = s.execution_id
ASOF LEFT JOIN approved o ON o.trade_id = e.trade_id AND e.seq > o.seq"""

FILL_RECONCILIATION = f"""
WITH {ORDERS_CTE},
ordered AS (
    SELECT trade_id, asset, sum(quantity) AS ordered FROM (SELECT * FROM approved {DEDUP_CLAUSE}) GROUP BY ALL),
executed AS (
    SELECT trade_id, asset, sum(quantity) AS executed
    FROM (SELECT * FROM trade_executions
          WHERE trade_id IS NOT NULL AND asset IS NOT NULL AND quantity > 0 {DEDUP_CLAUSE})
    GROUP BY ALL)
SELECT trade_id, asset, coalesce(ordered, 0)::BIGINT AS ordered_quantity,
       coalesce(executed, 0)::BIGINT AS executed_quantity,
       CASE WHEN ordered IS NULL THEN 'UNORDERED' WHEN executed IS NULL THEN 'UNFILLED'
            WHEN executed < ordered THEN 'PARTIAL' WHEN executed = ordered THEN 'FILLED'
            ELSE 'OVERFILLED' END AS fill_status
FROM ordered FULL JOIN executed USING (trade_id, asset)"""

TRADE_ID_COLLISIONS = f"""
WITH {ORDERS_CTE}
SELECT trade_id, count(DISTINCT event_id) AS distinct_orders, count(DISTINCT customer_id) AS customers,
       count(DISTINCT asset) AS assets, min(seq) AS first_seq, max(seq) AS last_seq
FROM approved WHERE event_id IS NOT NULL GROUP BY trade_id HAVING distinct_orders > 1"""

SETTLEMENT_RECOVERY = f"""
WITH answers AS (
    SELECT * FROM settlement_events
    WHERE trade_id IS NOT NULL AND execution_id IS NOT NULL AND status IN ('SETTLED', 'FAILED') {DEDUP_CLAUSE}),
failed AS (
    SELECT * FROM answers WHERE status = 'FAILED'
    QUALIFY seq = min(seq) OVER (PARTITION BY trade_id, execution_id))
SELECT f.trade_id, f.execution_id, f.seq AS first_failed_seq, f.reason AS first_reason,
       count(*) FILTER (a.status = 'FAILED' AND coalesce(a.seq < r.seq, true)) AS failures,
       r.seq AS recovered_seq, epoch_us(r.arrived_at) - epoch_us(f.arrived_at) AS recovery_micros,
       last(a.status ORDER BY a.seq) AS final_status
FROM failed f
ASOF LEFT JOIN (SELECT * FROM answers WHERE status = 'SETTLED') r
    ON r.trade_id = f.trade_id AND r.execution_id = f.execution_id AND f.seq < r.seq
JOIN answers a ON a.trade_id = f.trade_id AND a.execution_id = f.execution_id
GROUP BY ALL"""

UNSETTLED_EXPOSURE = f"""
WITH {ORDERS_CTE}, {PRICED_EXECUTIONS_CTE},
executions AS (
    SELECT * FROM priced WHERE trade_id IS NOT NULL AND execution_id IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY trade_id, execution_id)),
answers AS (SELECT trade_id, execution_id, last(status ORDER BY seq) AS status FROM settlement_events GROUP BY ALL)
SELECT o.customer_id, e.asset, count(*) AS open_executions, sum(e.quantity)::BIGINT AS open_quantity,
       sum(e.quantity * e.execution_price) AS open_notional,
       coalesce(sum(e.quantity * e.execution_price) FILTER (a.status = 'FAILED'), 0) AS failed_notional
FROM executions e
LEFT JOIN answers a ON a.trade_id = e.trade_id AND a.execution_id = e.execution_id
ASOF LEFT JOIN approved o ON o.trade_id = e.trade_id AND e.seq > o.seq
WHERE a.status IS DISTINCT FROM 'SETTLED' GROUP BY ALL"""

LINKED_TRADE_GROUPS = """
WITH RECURSIVE mentions AS (
    SELECT trade_id, 'execution' AS kind, execution_id AS id FROM trade_executions
    UNION SELECT trade_id, 'execution', execution_id FROM settlement_events
    UNION SELECT trade_id, 'settlement', settlement_id FROM settlement_events
    UNION SELECT trade_id, 'settlement', settlement_id FROM custody_events
    UNION SELECT trade_id, 'custody', custody_event_id FROM custody_events),
links AS MATERIALIZED (
    SELECT DISTINCT a.trade_id, b.trade_id AS other FROM mentions a JOIN mentions b USING (kind, id)
    WHERE a.trade_id <> b.trade_id AND a.trade_id <> '' AND b.trade_id <> ''),
reached AS (
    SELECT trade_id, trade_id AS origin FROM links
    UNION
    SELECT l.other, r.origin FROM reached r JOIN links l USING (trade_id) WHERE r.origin < l.other),
grouped AS (SELECT trade_id, min(origin) AS group_id FROM reached GROUP BY trade_id)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped"""
