"""DuckDB reference queries for the ``audit`` jobs. Canonical JSON cannot be expressed in SQL."""

LEDGER_LINK_CHECK = """
SELECT ledger_id, chain_id, lag(ledger_id) OVER along AS preceding_ledger_id,
       lag(event_hash) OVER along AS expected_previous_hash, previous_hash AS actual_previous_hash
FROM ledger_events WINDOW along AS (PARTITION BY chain_id ORDER BY ledger_id)
QUALIFY previous_hash IS DISTINCT FROM expected_previous_hash"""

LEDGER_ANCHOR_AUDIT = """
WITH anchors AS (
    SELECT chain_id, ledger_id, event_hash AS anchor_hash, min(saved_at) AS first_saved_at
    FROM ledger_anchors GROUP BY ALL),
compared AS (
    SELECT a.*, max(e.event_hash) FILTER (e.ledger_id = a.ledger_id) AS stored_hash,
           max(e.ledger_id) AS highest_id, count(*) FILTER (e.ledger_id > a.ledger_id) AS rows_after
    FROM anchors a LEFT JOIN ledger_events e ON a.chain_id = e.chain_id GROUP BY ALL)
SELECT chain_id, ledger_id, anchor_hash, first_saved_at, stored_hash,
       CASE WHEN highest_id IS NULL THEN 'CHAIN_MISSING' WHEN highest_id < ledger_id THEN 'TRUNCATED'
            WHEN stored_hash IS NULL THEN 'ROW_MISSING' WHEN stored_hash <> anchor_hash THEN 'REWRITTEN'
            ELSE 'MATCH' END AS finding,
       rows_after
FROM compared"""

LEDGER_FORKS = """
WITH forks AS (
    SELECT chain_id, previous_hash, count(*) AS branches,
           min(ledger_id) AS first_ledger_id, max(ledger_id) AS last_ledger_id
    FROM ledger_events GROUP BY ALL HAVING count(*) > 1)
SELECT f.*, (SELECT min(ledger_id) FROM ledger_events p
             WHERE p.chain_id = f.chain_id AND p.event_hash = f.previous_hash) AS parent_ledger_id
FROM forks f"""

LEDGER_LINK_WALK = """
WITH RECURSIVE links AS MATERIALIZED (
    SELECT c.ledger_id, c.chain_id, c.previous_hash IS NULL AS is_start, min(p.ledger_id) AS parent_id
    FROM ledger_events c
    LEFT JOIN ledger_events p ON p.chain_id = c.chain_id AND p.event_hash = c.previous_hash GROUP BY ALL),
walked AS (
    SELECT ledger_id, ledger_id AS root_ledger_id, 0::BIGINT AS depth, is_start AS from_start
    FROM links WHERE parent_id IS NULL
    UNION ALL
    SELECT l.ledger_id, w.root_ledger_id, w.depth + 1, w.from_start
    FROM links l JOIN walked w ON l.parent_id = w.ledger_id)
SELECT ledger_id, chain_id, root_ledger_id, depth, coalesce(from_start, false) AS from_start
FROM links LEFT JOIN walked USING (ledger_id)"""

LEDGER_MERKLE_ROOTS = """
WITH RECURSIVE tree AS (
    SELECT chain_id, count(*) AS leaf_count, 0 AS levels, list(event_hash ORDER BY ledger_id) AS nodes
    FROM ledger_events GROUP BY chain_id
    UNION ALL
    SELECT chain_id, leaf_count, levels + 1,
           [coalesce(sha256(nodes[i] || nodes[i + 1]), nodes[i]) FOR i IN range(1, len(nodes) + 1, 2)]
    FROM tree WHERE len(nodes) > 1)
SELECT chain_id, leaf_count, levels, nodes[1] AS root_hash FROM tree WHERE len(nodes) = 1"""
