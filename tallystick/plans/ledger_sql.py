"""DuckDB reference queries for the ``ledger`` jobs. Canonical JSON cannot be expressed in SQL."""

LEDGER_HEAD = """
SELECT chain_id, ledger_id AS head_ledger_id, event_id AS head_event_id, event_hash AS head_hash,
       count(*) OVER (PARTITION BY chain_id) AS row_count
FROM ledger_events QUALIFY ledger_id = max(ledger_id) OVER (PARTITION BY chain_id)"""

LEDGER_EXPORT = """
SELECT row_number() OVER (ORDER BY ledger_id) AS line_no,
       ledger_id, chain_id, event_id, payload, previous_hash, event_hash
FROM ledger_events"""

LEDGER_DATABASE_SYNC = """
SELECT * FROM ledger_events QUALIFY ledger_id = min(ledger_id) OVER (PARTITION BY event_id)"""
