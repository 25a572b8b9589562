"""Pure-Python reference implementations of the JSON and hashing jobs, which SQL cannot express.

Each function named after a job takes the input data directory and yields the expected rows.
"""

import hashlib
import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import zip_longest

from tests.support import read_input_rows

RAW = "raw.trade_orders"
APPROVED = "approved.trade_orders"
RESULTS = "reconciliation.results"
EXECUTIONS = "exchange.trade_executions"
SETTLEMENTS = "settlement.events"
CUSTODY = "custody.asset_movements"
ASSETS = ("AAPL", "MSFT", "TSLA", "NVDA", "BTC")
REQUIRED = ("trade_id", "customer_id", "asset", "side", "quantity", "price")
OPTIONAL = ("event_id", "event_type", "source_network", "currency", "event_timestamp")
FLAGS = ("has_approved_order", "has_execution")
RESULT = (
    *FLAGS,
    "settlement_status",
    "custody_status",
    "is_complete",
    "reconciliation_status",
)


def canonicalize_json(text: str | None) -> str | None:
    try:
        return json.dumps(json.loads(text), sort_keys=True, separators=(",", ":"))
    except (TypeError, ValueError):
        return None


def compute_link_hash(previous_hash: str | None, payload: str | None) -> str | None:
    return (
        payload
        and hashlib.sha256(((previous_hash or "") + payload).encode()).hexdigest()
    )


def json_object(text: str | None) -> dict | None:
    value = canonicalize_json(text) and json.loads(text)
    return value if isinstance(value, dict) else None


def coerce_integer(value: object) -> int | None:
    try:
        number = int(
            re.sub(r"(?<=\d)\.0+$", "", value.strip())
            if isinstance(value, str)
            else value
        )
    except (TypeError, ValueError, OverflowError):
        return None
    return (
        number
        if -(2**63) <= number < 2**63 and (isinstance(value, str) or number == value)
        else None
    )


def coerce_float(value: object) -> float | None:
    try:
        return float(value)
    except (TypeError, ValueError):
        return None


def instant(value: object) -> datetime | None:
    try:
        parsed = datetime.fromisoformat(value)
    except (TypeError, ValueError):
        return None
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def read(body: dict | None, name: str) -> object:
    """Return a JSON field as its expected type, or None if it is missing or invalid."""
    value = (body or {}).get(name)
    if name == "quantity":
        return coerce_integer(value)
    if name.endswith("price"):
        return coerce_float(value)
    return (
        value
        if isinstance(value, bool if name in (*FLAGS, "is_complete") else str)
        else None
    )


def select_fields(row: dict, *names: str) -> dict:
    return {name: row.get(name) for name in names}


def group_rows(
    rows: Iterable[dict], key: Callable[[dict], object]
) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def messages(data_dir: str, *topics: str) -> list[dict]:
    """Return the messages of the given topics (all by default) in seq order, each with its parsed ``body``."""
    rows = [
        row
        for row in read_input_rows(data_dir, "topic_messages")
        if not topics or row["topic"] in topics
    ]
    return [{**row, "body": json_object(row["msg_value"])} for row in rows]


def extract_string_fields(rows: Iterable[dict], *names: str) -> list[dict]:
    """Add the named JSON fields as columns, keeping only messages in which all of them are strings."""
    extracted = (
        {**row, **{name: read(row["body"], name) for name in names}} for row in rows
    )
    return [row for row in extracted if all(row[name] is not None for name in names)]


def first_by_event_id(rows: Iterable[dict]) -> dict[str, dict]:
    return {
        event_id: group[0]
        for event_id, group in group_rows(rows, lambda row: row["event_id"]).items()
    }


def find_order_violations(body: dict | None) -> Iterator[tuple[str, str]]:
    if body is None:
        yield "$", "MALFORMED"
        return
    yield from ((name, "MISSING") for name in REQUIRED if name not in body)
    for name in body.keys() & {*REQUIRED, *OPTIONAL}:
        if read(body, name) is None:
            yield name, "NULL_VALUE" if body[name] is None else "WRONG_TYPE"
        elif name == "side" and body[name] not in ("BUY", "SELL"):
            yield name, "BAD_VALUE"


def get_rejection_reason(body: dict | None) -> str | None:
    if any(find_order_violations(body)):
        return "schema_validation_failed"
    violations = {
        "missing_trade_id": body["trade_id"] == "",
        "quantity_must_be_positive": read(body, "quantity") <= 0,
        "price_must_be_positive": read(body, "price") <= 0,
        "asset_not_allowed": body["asset"] not in ASSETS,
    }
    return next(
        (reason for reason, is_violated in violations.items() if is_violated), None
    )


def results(rows: Iterable[dict]) -> Iterator[dict]:
    for trade_id, events in group_rows(
        extract_string_fields(rows, "trade_id"), lambda row: row["trade_id"]
    ).items():
        statuses = {}
        for row in events:
            statuses[row["topic"]] = read(row["body"], "status")
            state = (
                APPROVED in statuses,
                EXECUTIONS in statuses,
                statuses.get(SETTLEMENTS),
                statuses.get(CUSTODY),
            )
            conditions = {
                "CONSISTENT": state == (True, True, "SETTLED", "DELIVERED"),
                "SETTLEMENT_FAILED": state[2] == "FAILED",
                "CUSTODY_BLOCKED": state[3] == "BLOCKED",
                "PENDING": True,
            }
            result = (
                *state,
                conditions["CONSISTENT"],
                max(conditions, key=conditions.get),
            )
            yield {"seq": row["seq"], "trade_id": trade_id, **dict(zip(RESULT, result))}


def build_hash_chain(
    entries: Iterable[dict], existing_rows: Iterable[dict] = ()
) -> Iterator[dict]:
    heads = {row["chain_id"]: row["event_hash"] for row in existing_rows}
    lengths = Counter()
    for entry in entries:
        chain_id = entry["chain_id"]
        previous_hash, heads[chain_id] = heads.get(chain_id), compute_link_hash(
            heads.get(chain_id), entry["payload"]
        )
        lengths[chain_id] += 1
        yield {
            **entry,
            "entry_no": lengths[chain_id],
            "previous_hash": previous_hash,
            "event_hash": heads[chain_id],
        }


def chains(data_dir: str) -> dict[str, list[dict]]:
    return group_rows(
        read_input_rows(data_dir, "ledger_events"), lambda row: row["chain_id"]
    )


def verify_chain_rows(chain: list[dict], start: str | None = None) -> list[dict]:
    """Annotate each row of a chain with its expected previous hash, expected event hash and ``fault`` type."""
    rows = []
    for row, link in zip(chain, [start, *(row["event_hash"] for row in chain)]):
        expected_hash = compute_link_hash(
            row["previous_hash"], canonicalize_json(row["payload"])
        )
        link_broken = row["previous_hash"] != link
        hash_mismatch = row["event_hash"] != expected_hash
        fault = (
            "CHAIN_BROKEN"
            if link_broken
            else "HASH_MISMATCH" if hash_mismatch else None
        )
        rows.append(
            dict(
                row,
                link=link,
                expected_hash=expected_hash,
                broken=link_broken,
                wrong=hash_mismatch,
                fault=fault,
            )
        )
    return rows


def find_first_fault(rows: list[dict]) -> dict:
    return next((row for row in rows if row["fault"]), {})


def order_validator_job(data_dir: str) -> Iterator[dict]:
    """Yield the validation result of each order. ``out_value`` is canonicalized, as its formatting is unspecified."""
    for row in messages(data_dir, RAW):
        body = row["body"]
        reason = get_rejection_reason(row["body"])
        validation = {
            "validation_status": "REJECTED" if reason else "APPROVED",
            "rejection_reason": reason,
        }
        out_body = {
            **(body or {}),
            **{name: value for name, value in validation.items() if value},
        }
        yield {
            "seq": row["seq"],
            **validation,
            "out_topic": "rejected.trade_orders" if reason else APPROVED,
            "out_key": read(body, "trade_id") if "trade_id" in out_body else "unknown",
            "out_value": (
                row["msg_value"]
                if body is None
                else canonicalize_json(json.dumps(out_body))
            ),
        }


def ledger_writer_job(data_dir: str) -> Iterator[dict]:
    """Yield the new ledger entries. ``ledger_id`` is omitted, as its values are unspecified."""
    existing_rows = read_input_rows(data_dir, "ledger_events")
    recorded = first_by_event_id(existing_rows)
    incoming = first_by_event_id(
        extract_string_fields(messages(data_dir, APPROVED), "event_id", "customer_id")
    )
    entries = (
        {
            **row,
            "chain_id": row["customer_id"],
            "payload": canonicalize_json(row["msg_value"]),
        }
        for event_id, row in incoming.items()
        if event_id not in recorded
    )
    for entry in build_hash_chain(entries, existing_rows):
        yield select_fields(
            entry,
            "event_id",
            "seq",
            "chain_id",
            "payload",
            "previous_hash",
            "event_hash",
        )


def reconciliation_job(data_dir: str) -> Iterator[dict]:
    return results(messages(data_dir, APPROVED, EXECUTIONS, SETTLEMENTS, CUSTODY))


def analytics_loader_job(data_dir: str) -> Iterator[dict]:
    fact_columns = (
        "event_id",
        "customer_id",
        "asset",
        "side",
        "quantity",
        "price",
        "source_network",
    )
    for row in extract_string_fields(messages(data_dir, APPROVED, RESULTS), "trade_id"):
        order, result = (
            (row["body"], {}) if row["topic"] == APPROVED else ({}, row["body"])
        )
        yield {
            "seq": row["seq"],
            "target": "approved_trade_events" if order else "reconciliation_results",
            "trade_id": row["trade_id"],
            **{name: read(order, name) for name in fact_columns},
            "event_timestamp": instant(order.get("event_timestamp")),
            **{name: read(result, name) for name in RESULT},
        }


def trade_lifecycle_job(data_dir: str) -> Iterator[dict]:
    events = extract_string_fields(
        messages(data_dir, RAW, APPROVED, EXECUTIONS, SETTLEMENTS, CUSTODY), "trade_id"
    )
    events = [
        (
            {**row, "topic": APPROVED}
            if row["topic"] == RAW and not get_rejection_reason(row["body"])
            else row
        )
        for row in events
    ]
    approved = [row for row in events if row["topic"] == APPROVED]
    tables = {
        "rejected_orders": [row for row in events if row["topic"] == RAW],
        "fact_rows": approved,
        "ledger_entries": first_by_event_id(
            extract_string_fields(approved, "event_id")
        ).values(),
        "result_rows": list(results(row for row in events if row["topic"] != RAW)),
    }
    counts = {
        name: Counter(row["trade_id"] for row in rows) for name, rows in tables.items()
    }
    latest_status = {
        row["trade_id"]: row["reconciliation_status"] for row in tables["result_rows"]
    }
    for trade_id in {row["trade_id"] for row in events}:
        trade_counts = {name: count[trade_id] for name, count in counts.items()}
        yield {
            "trade_id": trade_id,
            **trade_counts,
            "reconciliation_status": latest_status.get(trade_id),
        }


def event_ingest(data_dir: str) -> Iterator[dict]:
    schemas = {
        EXECUTIONS: (
            "execution",
            ("execution_id", "asset", "quantity", "execution_price"),
            None,
        ),
        SETTLEMENTS: (
            "settlement",
            ("settlement_id", "execution_id", "status"),
            ("SETTLED", "FAILED"),
        ),
        CUSTODY: (
            "custody",
            ("custody_event_id", "settlement_id", "status"),
            ("DELIVERED", "BLOCKED"),
        ),
    }
    id_columns = (
        "event_id",
        "trade_id",
        "execution_id",
        "settlement_id",
        "custody_event_id",
    )
    for row in messages(data_dir, *schemas):
        body, (stage, required, statuses) = row["body"] or {}, schemas[row["topic"]]
        envelope = body.keys() & {
            "event_id",
            "event_type",
            "source_network",
            f"{stage}_timestamp",
        }
        reason = ["reason"] if statuses and body.get("reason") is not None else []
        values = {
            name: read(body, name)
            for name in ("trade_id", *required, *envelope, *reason)
        }
        is_valid = None not in values.values() and (
            not statuses or values["status"] in statuses
        )
        loaded = values if is_valid else {}
        yield {
            **select_fields(row, "seq", "topic"),
            "outcome": (
                "LOADED"
                if is_valid
                else "MALFORMED" if row["body"] is None else "INVALID"
            ),
            **select_fields(
                loaded,
                *id_columns,
                "asset",
                "quantity",
                "execution_price",
                "status",
                "reason",
            ),
            "event_time": instant(loaded.get(f"{stage}_timestamp")),
        }


def schema_conformance(data_dir: str) -> Iterator[dict]:
    for row in messages(data_dir, RAW):
        for field, problem in find_order_violations(row["body"]):
            yield {"seq": row["seq"], "field": field, "problem": problem}


def json_type(value: object) -> str:
    names = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    return names.get(type(value), "number")


def message_field_profile(data_dir: str) -> Iterator[dict]:
    parsed_rows = [row for row in messages(data_dir) if row["body"] is not None]
    totals = Counter(row["topic"] for row in parsed_rows)
    seqs_by_field = defaultdict(list)
    for row in parsed_rows:
        for name, value in row["body"].items():
            seqs_by_field[row["topic"], name, json_type(value)].append(row["seq"])
    for key, seqs in seqs_by_field.items():
        counts = {"messages": len(seqs), "share": len(seqs) / totals[key[0]]}
        yield dict(
            zip(("topic", "member", "json_type"), key),
            **counts,
            first_seq=seqs[0],
            last_seq=seqs[-1],
        )


def topic_traffic(data_dir: str) -> Iterator[dict]:
    def get_topic_hour(row: dict) -> tuple:
        return row["topic"], row["arrived_at"].replace(
            minute=0, second=0, microsecond=0
        )

    for (topic, hour), rows in group_rows(messages(data_dir), get_topic_hour).items():
        yield {
            "topic": topic,
            "hour_start": hour,
            "messages": len(rows),
            "value_bytes": sum(len((row["msg_value"] or "").encode()) for row in rows),
            "distinct_keys": len({row["msg_key"] for row in rows} - {None}),
            "null_keys": sum(row["msg_key"] is None for row in rows),
            "malformed": sum(row["body"] is None for row in rows),
            "wrong_keys": sum(
                row["msg_key"] not in (None, row["trade_id"])
                for row in extract_string_fields(rows, "trade_id")
            ),
        }


def latest_results(data_dir: str) -> Iterator[dict]:
    history = extract_string_fields(messages(data_dir, RESULTS), "trade_id")
    for trade_id, rows in group_rows(history, lambda row: row["trade_id"]).items():
        flag_histories = [[read(row["body"], flag) for row in rows] for flag in FLAGS]
        yield {
            "trade_id": trade_id,
            "versions": len(rows),
            "last_seq": rows[-1]["seq"],
            **{name: read(rows[-1]["body"], name) for name in RESULT},
            "state_lost": any(
                True in flags and False in flags[flags.index(True) :]
                for flags in flag_histories
            ),
        }


def ledger_single_chain_job(data_dir: str) -> Iterator[dict]:
    incoming = first_by_event_id(
        extract_string_fields(messages(data_dir, APPROVED), "event_id")
    ).values()
    for entry in build_hash_chain(
        {**row, "chain_id": "", "payload": canonicalize_json(row["msg_value"])}
        for row in incoming
    ):
        yield select_fields(
            entry,
            "entry_no",
            "seq",
            "event_id",
            "payload",
            "previous_hash",
            "event_hash",
        )


def ledger_backfill(data_dir: str) -> Iterator[dict]:
    orders = (
        {
            name: value
            for name, value in select_fields(row, *REQUIRED, *OPTIONAL).items()
            if value is not None
        }
        for row in read_input_rows(data_dir, "trade_orders")
    )
    entries = (
        {
            "chain_id": int(hashlib.sha256(event_id.encode()).hexdigest()[:8], 16) % 64,
            "event_id": event_id,
            "payload": canonicalize_json(
                json.dumps({**order, "validation_status": "APPROVED"})
            ),
        }
        for event_id, order in first_by_event_id(
            o for o in orders if "event_id" in o and not get_rejection_reason(o)
        ).items()
    )
    for entry in build_hash_chain(entries):
        ledger_row = {**entry, "ledger_id": entry["entry_no"]}
        yield select_fields(
            ledger_row,
            "chain_id",
            "ledger_id",
            "event_id",
            "payload",
            "previous_hash",
            "event_hash",
        )


def ledger_dedup(data_dir: str) -> Iterator[dict]:
    recorded = first_by_event_id(read_input_rows(data_dir, "ledger_events"))
    rows = messages(data_dir, APPROVED)
    earliest = first_by_event_id(extract_string_fields(rows, "event_id"))
    for row in rows:
        event_id = read(row["body"], "event_id")
        if event_id is None:
            outcome = {"decision": "UNUSABLE"}
        elif event_id in recorded:
            outcome = {
                "decision": "RECORDED",
                "recorded_ledger_id": recorded[event_id]["ledger_id"],
            }
        elif earliest[event_id]["seq"] < row["seq"]:
            outcome = {"decision": "REPEAT", "first_seq": earliest[event_id]["seq"]}
        else:
            outcome = {"decision": "NEW"}
        yield {
            "seq": row["seq"],
            "event_id": event_id,
            **select_fields(outcome, "decision", "recorded_ledger_id", "first_seq"),
        }


def canonical_payloads(data_dir: str) -> Iterator[dict]:
    for row in read_input_rows(data_dir, "ledger_events"):
        text = canonicalize_json(row["payload"])
        yield {
            "ledger_id": row["ledger_id"],
            "canonical_payload": text,
            "changed": text and text != row["payload"],
        }


def ledger_rechain(data_dir: str) -> Iterator[dict]:
    valid_rows = [
        row
        for row in read_input_rows(data_dir, "ledger_events")
        if canonicalize_json(row["payload"])
    ]
    for old, new in zip(
        valid_rows,
        build_hash_chain(
            {**row, "payload": canonicalize_json(row["payload"])} for row in valid_rows
        ),
    ):
        yield {
            **select_fields(old, "ledger_id", "chain_id"),
            "old_event_hash": old["event_hash"],
            "new_previous_hash": new["previous_hash"],
            "new_event_hash": new["event_hash"],
            "changed": select_fields(old, "previous_hash", "event_hash")
            != select_fields(new, "previous_hash", "event_hash"),
        }


def has_valid_hash(row: dict) -> bool:
    return row["event_hash"] == compute_link_hash(
        row["previous_hash"], canonicalize_json(row["payload"])
    )


def ledger_restore_job(data_dir: str) -> Iterator[dict]:
    primary = {
        row["ledger_id"]: row for row in read_input_rows(data_dir, "ledger_events")
    }
    replica = {
        row["ledger_id"]: row
        for row in read_input_rows(data_dir, "ledger_replica")
        if has_valid_hash(row)
    }
    heads = {}
    for ledger_id in sorted(primary.keys() | replica.keys()):
        row, replica_row = primary.get(ledger_id), replica.get(ledger_id)
        if row is None:
            action, row = "RECOVERED", replica_row
        elif not has_valid_hash(row):
            action, row = (
                ("REPLACED", replica_row) if replica_row else ("UNREPAIRED", row)
            )
        else:
            is_consistent = not replica_row or select_fields(
                replica_row, "chain_id", "event_hash"
            ) == select_fields(row, "chain_id", "event_hash")
            action = "KEPT" if is_consistent else "CONFLICT"
        content = select_fields(
            row, "chain_id", "event_id", "payload", "previous_hash", "event_hash"
        )
        link_ok = row["previous_hash"] == heads.get(row["chain_id"])
        heads[row["chain_id"]] = row["event_hash"]
        yield {"ledger_id": ledger_id, "action": action, **content, "link_ok": link_ok}


def compute_merkle_root(chain: list[dict]) -> str | None:
    nodes = [row["event_hash"] for row in chain]
    while len(nodes) > 1:
        pairs = (nodes[i : i + 2] for i in range(0, len(nodes), 2))
        nodes = [
            hashlib.sha256("".join(pair).encode()).hexdigest() if pair[1:] else pair[0]
            for pair in pairs
        ]
    return nodes[0] if nodes else None


def ledger_copy_diff(data_dir: str) -> Iterator[dict]:
    primary = chains(data_dir)
    replica = group_rows(
        read_input_rows(data_dir, "ledger_replica"), lambda row: row["chain_id"]
    )
    for chain_id in primary.keys() | replica.keys():
        primary_chain = primary[chain_id]
        replica_chain = replica[chain_id]
        pairs = enumerate(zip_longest(primary_chain, replica_chain, fillvalue={}), 1)
        mismatches = (
            (n, a, b)
            for n, (a, b) in pairs
            if a.get("event_hash") != b.get("event_hash")
        )
        position, primary_row, replica_row = next(mismatches, (None, {}, {}))
        findings = {
            "SAME": not position,
            "ONLY_OWN": not replica_chain,
            "ONLY_REPLICA": not primary_chain,
        }
        findings |= {
            "REPLICA_BEHIND": not replica_row,
            "REPLICA_AHEAD": not primary_row,
            "DIVERGED": True,
        }
        yield {
            "chain_id": chain_id,
            "finding": next(
                finding for finding, applies in findings.items() if applies
            ),
            "own_rows": len(primary_chain),
            "replica_rows": len(replica_chain),
            "own_root": compute_merkle_root(primary_chain),
            "replica_root": compute_merkle_root(replica_chain),
            "first_difference": position,
            "own_ledger_id": primary_row.get("ledger_id"),
            "own_hash": primary_row.get("event_hash"),
            "replica_ledger_id": replica_row.get("ledger_id"),
            "replica_hash": replica_row.get("event_hash"),
        }


def ledger_verifier_job(data_dir: str) -> Iterator[dict]:
    for chain_id, chain in chains(data_dir).items():
        row = find_first_fault(verify_chain_rows(chain))
        yield {
            "chain_id": chain_id,
            "verdict": row.get("fault", "CHAIN_VALID"),
            "row_count": len(chain),
            "fault_ledger_id": row.get("ledger_id"),
            "fault_event_id": row.get("event_id"),
            "expected_hash": row.get("link" if row.get("broken") else "expected_hash"),
            "actual_hash": row.get(
                "previous_hash" if row.get("broken") else "event_hash"
            ),
        }


def ledger_hash_check(data_dir: str) -> Iterator[dict]:
    for row in verify_chain_rows(read_input_rows(data_dir, "ledger_events")):
        if row["wrong"]:
            yield select_fields(
                row, "ledger_id", "chain_id", "event_id", "expected_hash"
            ) | {"actual_hash": row["event_hash"]}


def ledger_envelope_check(data_dir: str) -> Iterator[dict]:
    columns = (
        "event_id",
        "event_type",
        "source_network",
        "validation_status",
        "rejection_reason",
        "chain_id",
    )
    for row in read_input_rows(data_dir, "ledger_events"):
        body = json_object(row["payload"])
        comparisons = [
            (name, row[name], read(body, name.replace("chain", "customer")))
            for name in columns
        ]
        mismatches = (
            [("payload", None, None)]
            if body is None
            else [c for c in comparisons if c[1] != c[2]]
        )
        for name, column_value, payload_value in mismatches:
            yield {
                "ledger_id": row["ledger_id"],
                "column_name": name,
                "column_value": column_value,
                "payload_value": payload_value,
            }


def ledger_incremental_audit(data_dir: str) -> Iterator[dict]:
    anchors = group_rows(
        read_input_rows(data_dir, "ledger_anchors"), lambda row: row["chain_id"]
    )
    for chain_id, chain in chains(data_dir).items():
        anchor = max(
            anchors[chain_id],
            key=lambda a: (a["ledger_id"], a["saved_at"], a["event_hash"]),
            default={},
        )
        new_rows = [
            row for row in chain if not anchor or row["ledger_id"] > anchor["ledger_id"]
        ]
        row = find_first_fault(verify_chain_rows(new_rows, anchor.get("event_hash")))
        yield {
            "chain_id": chain_id,
            "anchor_ledger_id": anchor.get("ledger_id"),
            "rows_checked": len(new_rows),
            "verdict": row.get("fault", "CHAIN_VALID" if new_rows else "NO_NEW_ROWS"),
            "fault_ledger_id": row.get("ledger_id"),
        }


def ledger_completeness(data_dir: str) -> Iterator[dict]:
    approved = messages(data_dir, APPROVED)
    ledger = read_input_rows(data_dir, "ledger_events")
    published = first_by_event_id(extract_string_fields(approved, "event_id"))
    recorded = first_by_event_id(ledger)
    ledger_end = max(row["created_at"] for row in ledger if row["created_at"]).replace(
        tzinfo=UTC
    )
    topic_start = min(row["arrived_at"] for row in approved).replace(tzinfo=None)
    for event_id in published.keys() | recorded.keys():
        message, row = published.get(event_id, {}), recorded.get(event_id, {})
        if not row:
            finding = message["arrived_at"] <= ledger_end and "MISSING"
        elif not message:
            finding = (
                row["created_at"] and row["created_at"] >= topic_start and "UNEXPECTED"
            )
        else:
            finding = (
                canonicalize_json(message["msg_value"])
                != canonicalize_json(row["payload"])
                and "DIFFERENT"
            )
        if finding:
            source_ids = select_fields(message, "seq") | select_fields(
                row, "ledger_id", "chain_id"
            )
            yield {"event_id": event_id, "finding": finding, **source_ids}


def ledger_positions(data_dir: str) -> Iterator[dict]:
    columns = ("entries", "net_quantity", "verified_entries", "verified_net_quantity")
    for chain_id, chain in chains(data_dir).items():
        totals, verified = defaultdict(Counter), True
        for row in verify_chain_rows(chain):
            verified = verified and not row["fault"]
            asset, side, quantity = (
                read(json_object(row["payload"]), n)
                for n in ("asset", "side", "quantity")
            )
            if asset is not None and side in ("BUY", "SELL") and quantity is not None:
                delta = quantity if side == "BUY" else -quantity
                totals[asset].update(
                    dict(zip(columns, (1, delta, int(verified), delta * verified)))
                )
        yield from (
            {"chain_id": chain_id, "asset": asset, **total}
            for asset, total in totals.items()
        )


def ledger_intact_segments(data_dir: str) -> Iterator[dict]:
    for chain_id, chain in chains(data_dir).items():
        segments = [[]]
        for row in verify_chain_rows(chain):
            if row["fault"]:
                segments.append([])
            if not row["wrong"]:
                segments[-1].append(row["ledger_id"])
        for segment_no, ids in enumerate(filter(None, segments), 1):
            stats = {
                "first_ledger_id": ids[0],
                "last_ledger_id": ids[-1],
                "row_count": len(ids),
            }
            yield {"chain_id": chain_id, "segment_no": segment_no, **stats}


def stream_ledger_audit(data_dir: str) -> Iterator[dict]:
    for chain_id, chain in chains(data_dir).items():
        rows = verify_chain_rows(chain)
        yield {
            "chain_id": chain_id,
            "rows_checked": len(rows),
            "broken_links": sum(row["broken"] for row in rows),
            "wrong_hashes": sum(row["wrong"] for row in rows),
            "first_fault_ledger_id": find_first_fault(rows).get("ledger_id"),
            "head_hash": rows[-1]["event_hash"],
        }
