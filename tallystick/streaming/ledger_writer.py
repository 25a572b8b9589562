"""Streaming job that writes approved order messages to the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallystick.operators.ledger_entries import decode_entries, entries_from_messages
from tallystick.operators.messages import QUARANTINE_SCHEMA, filter_quarantined_messages
from tallystick.runtime import cached, run_concurrently
from tallystick.schemas import APPROVED_TOPIC
from tallystick.sources.ledger import Ledger
from tallystick.sources.tables import AppendTable
from tallystick.streaming.runner import MessageLogJob


class LedgerWriter(MessageLogJob):
    """Appends entries to one hash chain per customer. A new ledger is seeded from ``initial_ledger``, if given."""

    name = "ledger-writer"
    topics = (APPROVED_TOPIC,)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        initial_ledger: DataFrame | None = None,
    ):
        super().__init__(spark, output_dir)
        self.ledger = Ledger(spark, output_dir)
        self.quarantine = AppendTable(
            spark, f"{output_dir}/quarantine", QUARANTINE_SCHEMA
        )
        self._opening = initial_ledger

    def step(
        self, messages: DataFrame, batch_id: int, watermark: int | None = None
    ) -> None:
        with cached(
            decode_entries(messages, required=("event_id", "customer_id"))
        ) as decoded_df:
            run_concurrently(
                self.spark,
                self._open,
                lambda: self.quarantine.append(
                    filter_quarantined_messages(decoded_df), batch_id
                ),
            )
            self.ledger.record(
                entries_from_messages(decoded_df, col("customer_id")), serial_ids=True
            )

    def _open(self) -> None:
        if self._opening is not None and not self.ledger.table.numbers():
            self.ledger.adopt(self._opening)
