"""Streaming job that validates raw order messages and emits approved and rejected messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallystick.operators.validation import ValidationRule, route_order_messages
from tallystick.runtime import cached, run_concurrently
from tallystick.schemas import (
    APPROVED_TOPIC,
    MESSAGE_SCHEMA,
    RAW_ORDERS_TOPIC,
    REJECTED_TOPIC,
)
from tallystick.sources.message_log import publish_watermark
from tallystick.sources.tables import AppendTable
from tallystick.streaming.runner import MessageLogJob

ROUTED_MESSAGE_SCHEMA = {
    **MESSAGE_SCHEMA,
    "validation_status": "string",
    "rejection_reason": "string",
    "faulty_field": "string",
}


class OrderValidator(MessageLogJob):
    """Stateless job that routes each raw order to the approved or rejected topic's table."""

    name = "validator"
    topics = (RAW_ORDERS_TOPIC,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Sequence[ValidationRule] | None = None,
    ):
        super().__init__(spark, folder)
        self.approved = AppendTable(
            spark, f"{folder}/{APPROVED_TOPIC}", ROUTED_MESSAGE_SCHEMA
        )
        self.rejected = AppendTable(
            spark, f"{folder}/{REJECTED_TOPIC}", ROUTED_MESSAGE_SCHEMA
        )
        self._rules = rules

    def step(
        self, messages_df: DataFrame, batch_id: int, through_seq: int | None = None
    ) -> DataFrame:
        with cached(route_order_messages(messages_df, self._rules)) as routed_df:
            valid_df = routed_df.filter("rejection_reason IS NULL")
            last_seq = (
                None
                if through_seq is None
                else valid_df.selectExpr("max(seq)").first()[0]
            )
            publish_watermark(
                self.spark, self.approved.folder.path, batch_id, through_seq, last_seq
            )
            approved_df, rejected_df = run_concurrently(
                self.spark,
                lambda: self.approved.append(valid_df, batch_id),
                lambda: self.rejected.append(
                    routed_df.filter("rejection_reason IS NOT NULL"), batch_id
                ),
            )
        return approved_df.union(rejected_df)
