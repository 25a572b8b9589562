"""Trade lifecycle schemas: the four event feeds, the message log, the ledger and results."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame

# Topic names, as published by the networks.
RAW_ORDERS_TOPIC = "raw.trade_orders"
APPROVED_TOPIC = "approved.trade_orders"
REJECTED_TOPIC = "rejected.trade_orders"
EXECUTIONS_TOPIC = "exchange.trade_executions"
SETTLEMENTS_TOPIC = "settlement.events"
CUSTODY_TOPIC = "custody.asset_movements"
RESULTS_TOPIC = "reconciliation.results"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class Feed:
    """A trade lifecycle stage and its event schema.

    ``members`` maps message fields to their Spark types. ``choices`` lists the allowed
    values of enum fields, and ``nullable`` lists the fields that may be missing or null.
    """

    stage: str
    table: str
    topic: str
    members: Mapping[str, str]
    time_column: str
    defaults: Mapping[str, str]
    id_column: str | None = None
    choices: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    nullable: tuple[str, ...] = ()

    @property
    def envelope(self) -> tuple[str, ...]:
        """The fields that a producer may omit because the consumer can populate them."""
        return ("event_id", *self.defaults, self.time_column)

    @property
    def columns(self) -> dict[str, str]:
        """The feed's table schema: the arrival sequence number, the message fields and the arrival timestamp."""
        return {"seq": "bigint", **self.members, "arrived_at": "timestamp"}


# The four event schemas, with default values for their envelope fields.
ORDER = Feed(
    stage="order",
    table="trade_orders",
    topic=RAW_ORDERS_TOPIC,
    members={
        "event_id": "string",
        "event_type": "string",
        "trade_id": "string",
        "source_network": "string",
        "customer_id": "string",
        "asset": "string",
        "side": "string",
        "quantity": "bigint",
        "price": "double",
        "currency": "string",
        "event_timestamp": "string",
    },
    time_column="event_timestamp",
    defaults={
        "event_type": "trade_order_created",
        "source_network": "bank_network",
        "currency": "USD",
    },
    choices={"side": ("BUY", "SELL")},
)
EXECUTION_FEED = Feed(
    stage="execution",
    table="trade_executions",
    topic=EXECUTIONS_TOPIC,
    members={
        "event_id": "string",
        "event_type": "string",
        "execution_id": "string",
        "trade_id": "string",
        "source_network": "string",
        "asset": "string",
        "quantity": "bigint",
        "execution_price": "double",
        "execution_timestamp": "string",
    },
    time_column="execution_timestamp",
    defaults={
        "event_type": "trade_execution_created",
        "source_network": "exchange_network",
    },
    id_column="execution_id",
)
SETTLEMENT_FEED = Feed(
    stage="settlement",
    table="settlement_events",
    topic=SETTLEMENTS_TOPIC,
    members={
        "event_id": "string",
        "event_type": "string",
        "settlement_id": "string",
        "execution_id": "string",
        "trade_id": "string",
        "source_network": "string",
        "status": "string",
        "reason": "string",
        "settlement_timestamp": "string",
    },
    time_column="settlement_timestamp",
    defaults={
        "event_type": "settlement_event_created",
        "source_network": "settlement_network",
    },
    id_column="settlement_id",
    choices={"status": ("SETTLED", "FAILED")},
    nullable=("reason",),
)
CUSTODY_FEED = Feed(
    stage="custody",
    table="custody_events",
    topic=CUSTODY_TOPIC,
    members={
        "event_id": "string",
        "event_type": "string",
        "custody_event_id": "string",
        "settlement_id": "string",
        "trade_id": "string",
        "source_network": "string",
        "status": "string",
        "reason": "string",
        "custody_timestamp": "string",
    },
    time_column="custody_timestamp",
    defaults={
        "event_type": "custody_event_created",
        "source_network": "custody_network",
    },
    id_column="custody_event_id",
    choices={"status": ("DELIVERED", "BLOCKED")},
    nullable=("reason",),
)
FEEDS = (ORDER, EXECUTION_FEED, SETTLEMENT_FEED, CUSTODY_FEED)


class Feeds(NamedTuple):
    """DataFrames for the four feeds, in trade lifecycle order."""

    orders: DataFrame
    executions: DataFrame
    settlements: DataFrame
    custody: DataFrame

    def described(self) -> Iterator[tuple[Feed, DataFrame]]:
        """Pair each feed definition with its DataFrame."""
        return zip(FEEDS, self)


MESSAGE_SCHEMA = {
    "seq": "bigint",
    "topic": "string",
    "msg_key": "string",
    "msg_value": "string",
    "arrived_at": "timestamp",
}
RESULT_SCHEMA = {
    "trade_id": "string",
    "has_approved_order": "boolean",
    "has_execution": "boolean",
    "settlement_status": "string",
    "custody_status": "string",
    "is_complete": "boolean",
    "reconciliation_status": "string",
}
TRADE_STATE_SCHEMA = {
    "trade_id": "string",
    "has_approved_order": "boolean",
    "has_execution": "boolean",
    "execution_id": "string",
    "settlement_status": "string",
    "settlement_reason": "string",
    "custody_status": "string",
    "custody_reason": "string",
    "last_seq": "bigint",
}
ORDER_FACT_SCHEMA = {
    "event_id": "string",
    "trade_id": "string",
    "customer_id": "string",
    "asset": "string",
    "side": "string",
    "quantity": "bigint",
    "price": "double",
    "source_network": "string",
    "event_timestamp": "timestamp",
}
LEDGER_SCHEMA = {
    "ledger_id": "bigint",
    "chain_id": "string",
    "event_id": "string",
    "event_type": "string",
    "source_network": "string",
    "payload": "string",
    "previous_hash": "string",
    "event_hash": "string",
    "validation_status": "string",
    "rejection_reason": "string",
    "created_at": "timestamp_ntz",
}
GLOBAL_CHAIN_ID = "global"
CHAIN_HEAD_SCHEMA = {
    "chain_id": "string",
    "ledger_id": "bigint",
    "event_hash": "string",
}
ANCHOR_SCHEMA = {**CHAIN_HEAD_SCHEMA, "saved_at": "timestamp"}

INPUT_TABLE_SCHEMAS = {
    "topic_messages": MESSAGE_SCHEMA,
    **{feed.table: feed.columns for feed in FEEDS},
    "opening_states": TRADE_STATE_SCHEMA,
    "ledger_events": LEDGER_SCHEMA,
    "ledger_anchors": ANCHOR_SCHEMA,
    "ledger_replica": LEDGER_SCHEMA,
}
