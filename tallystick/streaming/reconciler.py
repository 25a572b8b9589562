"""Streaming job that consumes the four lifecycle topics and emits one reconciliation result per message.

Trade state is stored in a table rather than in a stateful Python function. A stateful function would process
all messages for a hot trade in one task, whereas each batch here is a regular Spark job that splits hot keys.
"""

from pyspark.sql import DataFrame, SparkSession

from tallystick.operators.keyed import last_per_key
from tallystick.operators.messages import (
    QUARANTINE_SCHEMA,
    decode,
    encode_results,
    filter_quarantined_messages,
    filter_valid_messages,
)
from tallystick.operators.reconciliation import compute_running_results
from tallystick.runtime import cached, run_concurrently
from tallystick.schemas import (
    APPROVED_TOPIC,
    CUSTODY_FEED,
    EXECUTION_FEED,
    MESSAGE_SCHEMA,
    ORDER,
    RESULT_SCHEMA,
    RESULTS_TOPIC,
    SETTLEMENT_FEED,
)
from tallystick.sources.tables import AppendTable, KeyedTable
from tallystick.streaming.runner import MessageLogJob

STAGE_BY_TOPIC = {
    APPROVED_TOPIC: ORDER.stage,
    **{
        feed.topic: feed.stage
        for feed in (EXECUTION_FEED, SETTLEMENT_FEED, CUSTODY_FEED)
    },
}
RECONCILED_FIELDS = {"trade_id": "string", "status": "string"}
_STATE_SCHEMA = {
    name: dtype
    for name, dtype in RESULT_SCHEMA.items()
    if name not in ("is_complete", "reconciliation_status")
}


class Reconciler(MessageLogJob):
    """Publishes a trade's reconciliation result after each of its messages. Trade state never expires."""

    name = "reconciler"
    topics = tuple(STAGE_BY_TOPIC)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.results = AppendTable(
            spark, f"{folder}/{RESULTS_TOPIC}", {**MESSAGE_SCHEMA, **RESULT_SCHEMA}
        )
        self.states = KeyedTable(
            spark, f"{folder}/trade_states", _STATE_SCHEMA, ["trade_id"]
        )
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    def step(
        self, messages_df: DataFrame, batch_id: int, through_seq: int | None = None
    ) -> DataFrame:
        with cached(decode(messages_df, RECONCILED_FIELDS, ["trade_id"])) as decoded_df:
            results_df, _ = run_concurrently(
                self.spark,
                lambda: self.reconcile(filter_valid_messages(decoded_df), batch_id),
                lambda: self.quarantine.append(
                    filter_quarantined_messages(decoded_df), batch_id
                ),
            )
        return results_df

    def reconcile(self, decoded_df: DataFrame, batch_id: int) -> DataFrame:
        """Append the results for the decoded messages, upsert each trade's latest state, and return the results."""
        when_clauses = " ".join(
            f"WHEN '{topic}' THEN '{stage}'" for topic, stage in STAGE_BY_TOPIC.items()
        )
        events_df = decoded_df.selectExpr(
            "seq",
            "arrived_at",
            *RECONCILED_FIELDS,
            f"CASE topic {when_clauses} END AS stage",
            "0 AS stage_no",
        )
        initial_states_df = self.states.read(
            before=batch_id, matching=events_df.selectExpr("trade_id")
        )
        results_df = self.results.append(
            encode_results(compute_running_results(events_df, initial_states_df)),
            batch_id,
        )
        self.states.upsert(
            last_per_key(results_df.selectExpr("seq", *_STATE_SCHEMA), ["trade_id"]),
            batch_id,
        )
        return results_df
