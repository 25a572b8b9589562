"""DuckDB SQL equivalents of the jobs in ``reconciliation``."""

from tallystick.plans.common_sql import (
    EVENTS_CTE,
    STATE_AGGREGATES,
    STATUSES,
    TRADES_CTE,
    event_time,
    status,
    utc_day,
)

_HISTORY_CTE = f"""{EVENTS_CTE},
replayed AS (
    SELECT stage, stage_no, seq, trade_id, arrived_at,
           bool_or(stage = 'order') OVER so_far AS has_approved_order,
           bool_or(stage = 'execution') OVER so_far AS has_execution,
           (last_value(if(stage = 'settlement', [status], NULL) IGNORE NULLS) OVER so_far)[1]
               AS settlement_status,
           (last_value(if(stage = 'custody', [status], NULL) IGNORE NULLS) OVER so_far)[1] AS custody_status
    FROM trade_events WINDOW so_far AS (PARTITION BY trade_id ORDER BY seq, stage_no)),
history AS (
    SELECT *, {status()} AS reconciliation_status,
           lag({status()}, 1, 'NONE') OVER (PARTITION BY trade_id ORDER BY seq, stage_no) AS from_status
    FROM replayed)"""

RECONCILIATION_SUMMARY = f"""
WITH {TRADES_CTE}
SELECT reconciliation_status, count(trade_id) AS trades,
       count(trade_id) / nullif((SELECT count(*) FROM trades), 0) AS share
FROM (SELECT {STATUSES} AS reconciliation_status) LEFT JOIN trades USING (reconciliation_status)
GROUP BY reconciliation_status"""

RECONCILIATION_SNAPSHOT = f"""
WITH {TRADES_CTE}
SELECT trade_id, has_approved_order, has_execution, execution_id, settlement_status, settlement_reason,
       custody_status, custody_reason, is_complete, reconciliation_status
FROM trades"""

RECONCILIATION_CHANGELOG = f"""
WITH {_HISTORY_CTE}
SELECT stage, seq, trade_id, has_approved_order, has_execution, settlement_status, custody_status,
       reconciliation_status = 'CONSISTENT' AS is_complete, reconciliation_status
FROM history"""

LIFECYCLE_UNION = f"""
WITH {EVENTS_CTE}
SELECT trade_id, row_number() OVER (PARTITION BY trade_id ORDER BY seq, stage_no) AS step_no, stage, seq,
       event_id, [NULL, execution_id, settlement_id, custody_event_id][stage_no + 1] AS stage_id,
       asset, quantity, coalesce(price, execution_price) AS price, status, reason,
       {event_time("time_text")} AS event_time
FROM trade_events"""

RECONCILIATION_STATUS = f"""
SELECT trade_id, has_approved_order, has_execution, settlement_status, custody_status,
       {status()} = 'CONSISTENT' AS is_complete, {status()} AS reconciliation_status
FROM opening_states"""

TRADE_STATE_MERGE = f"""
WITH {EVENTS_CTE},
applied AS (
    SELECT e.* FROM trade_events e LEFT JOIN opening_states o USING (trade_id)
    WHERE o.last_seq IS NULL OR e.seq > o.last_seq),
steps AS (
    SELECT *, 'stored' AS stage, last_seq AS seq FROM opening_states
    UNION ALL BY NAME
    SELECT trade_id, stage, seq, stage = 'order' AS has_approved_order, stage = 'execution' AS has_execution,
           execution_id, status AS settlement_status, reason AS settlement_reason,
           status AS custody_status, reason AS custody_reason
    FROM applied),
merged AS (
    SELECT trade_id, bool_or(has_approved_order) AS has_approved_order,
        bool_or(has_execution) AS has_execution,
        last(execution_id ORDER BY seq) FILTER (stage IN ('stored', 'execution')) AS execution_id,
        last(settlement_status ORDER BY seq) FILTER (stage IN ('stored', 'settlement')) AS settlement_status,
        last(settlement_reason ORDER BY seq) FILTER (stage IN ('stored', 'settlement')) AS settlement_reason,
        last(custody_status ORDER BY seq) FILTER (stage IN ('stored', 'custody')) AS custody_status,
        last(custody_reason ORDER BY seq) FILTER (stage IN ('stored', 'custody')) AS custody_reason,
        max(seq) AS last_seq,
        CASE WHEN NOT bool_or(stage = 'stored') THEN 'INSERTED' WHEN count(*) > 1 THEN 'UPDATED'
             ELSE 'UNCHANGED' END AS merge_action
    FROM steps GROUP BY trade_id)
SELECT * EXCLUDE (merge_action), {status()} AS reconciliation_status, merge_action FROM merged"""

DAILY_STATUS_BALANCE = f"""
WITH {EVENTS_CTE},
dated AS (SELECT *, {utc_day("arrived_at")} AS arrival_day FROM trade_events),
days AS (
    SELECT unnest(generate_series(min(arrival_day), max(arrival_day), INTERVAL 1 DAY))::DATE AS day
    FROM dated),
closing AS (SELECT day, trade_id, {STATE_AGGREGATES} FROM days JOIN dated ON arrival_day <= day GROUP BY ALL)
SELECT day, reconciliation_status, count(trade_id) AS trades
FROM (SELECT day, {STATUSES} AS reconciliation_status FROM days)
LEFT JOIN (SELECT *, {status()} AS reconciliation_status FROM closing) USING (day, reconciliation_status)
GROUP BY ALL"""

STATUS_PERIODS = f"""
WITH {_HISTORY_CTE},
numbered AS (
    SELECT *, count(*) FILTER (from_status <> reconciliation_status)
                  OVER (PARTITION BY trade_id ORDER BY seq, stage_no) AS period_no
    FROM history),
periods AS (
    SELECT trade_id, period_no, reconciliation_status, count(*) AS event_count, min(seq) AS from_seq,
           first(arrived_at ORDER BY seq, stage_no) AS valid_from
    FROM numbered GROUP BY ALL)
SELECT *, lead(valid_from) OVER (PARTITION BY trade_id ORDER BY period_no) AS valid_to FROM periods"""

STATUS_TRANSITIONS = f"""
WITH {_HISTORY_CTE}
SELECT from_status, reconciliation_status AS to_status, stage,
       count(*) AS transitions, count(DISTINCT trade_id) AS trades
FROM history WHERE from_status <> reconciliation_status GROUP BY ALL"""

EVENT_TIME_RESTATEMENT = f"""
WITH {EVENTS_CTE},
timed AS (SELECT *, coalesce({event_time("time_text")}, arrived_at) AS happened_at FROM trade_events),
folded AS (
    SELECT trade_id, {STATE_AGGREGATES},
           last(status ORDER BY happened_at, seq) FILTER (stage = 'settlement') AS true_settlement,
           last(status ORDER BY happened_at, seq) FILTER (stage = 'custody') AS true_custody
    FROM timed GROUP BY trade_id)
SELECT trade_id, {status()} AS arrival_status, {status("true_settlement", "true_custody")} AS restated_status
FROM folded WHERE arrival_status <> restated_status"""

OPEN_TRADE_AGING = f"""
WITH {TRADES_CTE}
SELECT trade_id, reconciliation_status,
       CASE WHEN NOT has_approved_order THEN 'order' WHEN NOT has_execution THEN 'execution'
            WHEN settlement_status = 'SETTLED' THEN 'custody' ELSE 'settlement' END AS waiting_for,
       opened_at, last_event_at,
       ((SELECT epoch_us(max(last_event_at)) FROM trades) - epoch_us(opened_at)) // 3600000000 AS age_hours
FROM trades WHERE reconciliation_status <> 'CONSISTENT'"""

AUDIT_SAMPLE = f"""
WITH {TRADES_CTE}
SELECT reconciliation_status,
       (row_number() OVER (stratum ORDER BY sha256('audit:' || trade_id)))::INTEGER AS draw_no, trade_id,
       count(*) OVER stratum / least(count(*) OVER stratum, 100) AS weight
FROM trades WINDOW stratum AS (PARTITION BY reconciliation_status) QUALIFY draw_no <= 100"""
