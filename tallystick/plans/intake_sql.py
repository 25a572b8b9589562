"""DuckDB reference queries for the ``intake`` jobs."""

from tallystick.plans.common_sql import (
    FEED_ROWS_CTE,
    ORDERS_CTE,
    event_time,
    rejection_reason,
)

ORDER_VALIDATION = f"""
WITH {ORDERS_CTE}
SELECT seq, trade_id, if(rejection_reason IS NULL, 'APPROVED', 'REJECTED') AS validation_status,
       rejection_reason
FROM judged"""

RULE_CHANGE_IMPACT = f"""
SELECT coalesce({rejection_reason()}, 'APPROVED') AS current_outcome,
       coalesce({rejection_reason("'AAPL', 'MSFT', 'TSLA', 'NVDA', 'QVEX'")},
                if(quantity * price > 100000 AND NOT isnan(price), 'notional_limit_exceeded', 'APPROVED'))
           AS proposed_outcome,
       count(*) AS order_count, count(DISTINCT customer_id) AS customers
FROM trade_orders GROUP BY ALL"""

CUSTOMER_REJECTIONS = f"""
WITH {ORDERS_CTE},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq)
              - row_number() OVER (PARTITION BY customer_id, rejection_reason IS NULL ORDER BY seq) AS island
    FROM judged WHERE customer_id IS NOT NULL),
runs AS (SELECT *, count(rejection_reason) OVER (PARTITION BY customer_id, island) AS run FROM islands)
SELECT customer_id, count(*) AS order_count,
       count(*) FILTER (rejection_reason = 'schema_validation_failed') AS bad_schema,
       count(*) FILTER (rejection_reason = 'missing_trade_id') AS bad_trade_id,
       count(*) FILTER (rejection_reason = 'quantity_must_be_positive') AS bad_quantity,
       count(*) FILTER (rejection_reason = 'price_must_be_positive') AS bad_price,
       count(*) FILTER (rejection_reason = 'asset_not_allowed') AS bad_asset,
       count(rejection_reason) / count(*) AS rejection_rate, max(run) AS longest_rejected_run
FROM runs GROUP BY customer_id"""

FEED_SILENCES = """
WITH neighbours AS (
    SELECT topic, arrived_at, lead(arrived_at) OVER (PARTITION BY topic ORDER BY arrived_at) AS next_at,
           max(arrived_at) OVER () AS log_end
    FROM topic_messages)
SELECT topic, arrived_at AS silent_from, coalesce(next_at, log_end) AS silent_until,
       epoch_us(silent_until) - epoch_us(silent_from) AS silence_micros, next_at IS NULL AS ongoing
FROM neighbours WHERE silence_micros > 1800000000"""

DUPLICATE_EVENTS = f"""
WITH {FEED_ROWS_CTE},
contents AS (
    SELECT stage, event_id, count(*) AS variants
    FROM (SELECT DISTINCT * EXCLUDE (seq, arrived_at) FROM feed_rows) GROUP BY ALL)
SELECT stage, event_id, count(*) AS copies, variants, if(variants = 1, 'RESENT', 'CONFLICT') AS kind,
       min(seq) AS first_seq, max(seq) AS last_seq,
       epoch_us(max(arrived_at)) - epoch_us(min(arrived_at)) AS span_micros
FROM feed_rows JOIN contents USING (stage, event_id)
GROUP BY stage, event_id, variants HAVING count(*) > 1"""

LATE_ARRIVALS = f"""
WITH {FEED_ROWS_CTE},
timed AS (SELECT stage, seq, trade_id, {event_time("time_text")} AS event_time FROM feed_rows),
compared AS (
    SELECT *, max(event_time) OVER (
        PARTITION BY trade_id ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM timed WHERE trade_id IS NOT NULL)
SELECT *, epoch_us(newest_before) - epoch_us(event_time) AS behind_micros
FROM compared WHERE event_time < newest_before"""

TOPIC_SCAN = """
SELECT topic, count(*) AS messages, min(seq) AS first_seq, max(seq) AS last_seq,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM topic_messages GROUP BY topic"""
