"""Build ledger entries from messages or typed orders, deduplicated by event id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sha2, unhex, when

from tallystick.functions.canonical import canonical_record, with_canonical_json
from tallystick.functions.times import from_utc_ntz
from tallystick.operators.keyed import aggregate, first_per_key, salted_join, union_all
from tallystick.operators.messages import decode, filter_valid_messages
from tallystick.runtime import checkpoint_dataframe
from tallystick.schemas import ORDER

# Payload fields that are denormalized into ledger columns. These columns are not covered by any hash.
ENVELOPE_COLUMNS = (
    "event_id",
    "event_type",
    "source_network",
    "validation_status",
    "rejection_reason",
)
ENTRY_FIELDS = dict.fromkeys((*ENVELOPE_COLUMNS, "customer_id", "trade_id"), "string")


def assign_chain_id(num_chains: int, event_id_col: str = "event_id") -> Column:
    """Hash-partition entries evenly across chains. Keep ``num_chains`` fixed for the life of a ledger."""
    if num_chains < 1:
        raise ValueError(f"a ledger needs at least one chain, not {num_chains}")
    return expr(
        f"string(pmod(bigint(conv(left(sha2({event_id_col}, 256), 8), 16, 10)), {num_chains}))"
    )


def decode_entries(
    messages: DataFrame, required: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Decode the fields that the ledger needs from approved messages."""
    return decode(messages, ENTRY_FIELDS, required, keep_text=True)


def _build_entries(df: DataFrame, chain_id: Column, payload: Column) -> DataFrame:
    """Build entries ready for chaining. Defaults apply to non-nullable columns, never to the payload."""
    defaults = {**ORDER.defaults, "validation_status": "APPROVED"}
    envelope_exprs = (
        f"coalesce({name}, '{defaults[name]}') AS {name}" if name in defaults else name
        for name in ENVELOPE_COLUMNS
    )
    entries = df.withColumns({"chain_id": chain_id, "payload": payload})
    return entries.selectExpr("seq", "trade_id", "chain_id", *envelope_exprs, "payload")


def entries_from_messages(decoded: DataFrame, chain_id: Column) -> DataFrame:
    """Build an entry from the first valid message per event id, using the whole message as the payload."""
    deduplicated = first_per_key(
        filter_valid_messages(decoded).selectExpr("seq", *ENTRY_FIELDS, "msg_value"),
        ["event_id"],
    )
    return _build_entries(
        with_canonical_json(deduplicated, "msg_value", "payload"),
        chain_id,
        col("payload"),
    )


def entries_from_orders(approved_orders: DataFrame, chain_id: Column) -> DataFrame:
    """Build an entry from the first approved typed order per event id."""
    deduplicated = first_per_key(
        approved_orders.filter("event_id IS NOT NULL").drop("arrived_at"), ["event_id"]
    )
    with_status = deduplicated.selectExpr(
        "*", "'APPROVED' AS validation_status", "string(NULL) AS rejection_reason"
    )
    return _build_entries(
        with_status,
        chain_id,
        canonical_record({**ORDER.members, "validation_status": "string"}),
    )


def get_append_decisions(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return whether each approved message would be appended, or which earlier record it duplicates."""
    candidates = checkpoint_dataframe(
        decode(messages, {"event_id": "string"}).selectExpr("seq", "event_id")
    )
    first_occurrences = aggregate(
        union_all([candidates, ledger.selectExpr("event_id", "ledger_id")]),
        ["event_id"],
        recorded_ledger_id="min(ledger_id)",
        first_seq="min(seq)",
    ).filter("first_seq IS NOT NULL")
    return salted_join(candidates, first_occurrences, ["event_id"]).selectExpr(
        "seq",
        "event_id",
        """CASE WHEN event_id IS NULL THEN 'UNUSABLE'
                WHEN recorded_ledger_id IS NOT NULL THEN 'RECORDED'
                WHEN first_seq < seq THEN 'REPEAT'
                ELSE 'NEW' END AS decision""",
        "recorded_ledger_id",
        "if(recorded_ledger_id IS NULL AND first_seq < seq, first_seq, NULL) AS first_seq",
    )


def _with_content_digest(df: DataFrame, json_col: str, digest_col: str) -> DataFrame:
    """Replace a JSON column with the SHA-256 of its canonical form, which is sufficient for equality checks."""
    return (
        with_canonical_json(df, json_col, digest_col)
        .withColumn(digest_col, unhex(sha2(digest_col, 256)))
        .drop(json_col)
    )


def check_completeness(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reconcile the approved topic with the ledger over the period both cover, without shuffling payloads."""
    topic_events = filter_valid_messages(
        decode(messages, {"event_id": "string"}, ["event_id"], keep_text=True)
    )
    topic_events = _with_content_digest(
        topic_events.select("event_id", "seq", "arrived_at", "msg_value"),
        "msg_value",
        "sent",
    )
    timestamped_ledger = ledger.withColumn("written_at", from_utc_ntz("created_at"))
    ledger_events = timestamped_ledger.select(
        "event_id", "ledger_id", "chain_id", "written_at", "payload"
    )
    ledger_events = first_per_key(
        _with_content_digest(ledger_events, "payload", "recorded"),
        ["event_id"],
        "ledger_id",
    )
    joined = first_per_key(topic_events, ["event_id"]).join(
        ledger_events, "event_id", "full"
    )
    ledger_end = timestamped_ledger.agg(F.max("written_at")).scalar()
    topic_start = messages.agg(F.min("arrived_at")).scalar()
    finding = (
        when(expr("ledger_id IS NULL") & (col("arrived_at") <= ledger_end), "MISSING")
        .when(expr("seq IS NULL") & (col("written_at") >= topic_start), "UNEXPECTED")
        .when(
            expr(
                "seq IS NOT NULL AND ledger_id IS NOT NULL AND sent IS DISTINCT FROM recorded"
            ),
            "DIFFERENT",
        )
    )
    findings = joined.select(
        "event_id", finding.alias("finding"), "seq", "ledger_id", "chain_id"
    )
    return findings.filter("finding IS NOT NULL")
