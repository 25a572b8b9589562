"""The end-to-end pipeline as a single job: validation, ledger, audit, reconciliation and analytics tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallystick.operators.keyed import aggregate, union_all
from tallystick.operators.ledger_entries import (
    ENTRY_FIELDS,
    assign_chain_id,
    entries_from_messages,
)
from tallystick.operators.messages import (
    QUARANTINE_SCHEMA,
    decode,
    filter_quarantined_messages,
    filter_valid_messages,
)
from tallystick.runtime import cached, run_concurrently
from tallystick.schemas import (
    APPROVED_TOPIC,
    MESSAGE_SCHEMA,
    ORDER_FACT_SCHEMA,
    RAW_ORDERS_TOPIC,
)
from tallystick.sources.ledger import Ledger
from tallystick.sources.tables import AppendTable
from tallystick.streaming.auditor import LedgerAuditor
from tallystick.streaming.loader import (
    select_valid_log_records,
    open_order_fact_table,
    open_result_history_table,
)
from tallystick.streaming.reconciler import RECONCILED_FIELDS, Reconciler
from tallystick.streaming.runner import MessageLogJob
from tallystick.streaming.validator import OrderValidator


class TradeLifecycle(MessageLogJob):
    """Runs each micro-batch through all stages under a single checkpoint, so that no stage lags behind another.

    Orders approved by this job keep their ``seq`` and are unioned with those that arrive already approved.
    Nothing is published back to the message log, because the job would then reprocess its own approvals.
    """

    name = "trade-lifecycle"
    topics = OrderValidator.topics + Reconciler.topics

    def __init__(self, spark: SparkSession, output_dir: str, num_chains: int = 64):
        super().__init__(spark, output_dir)
        self.validator = OrderValidator(spark, output_dir)
        self.ledger = Ledger(spark, output_dir)
        self.auditor = LedgerAuditor(spark, output_dir, canonical=True)
        self.reconciler = Reconciler(spark, output_dir)
        self.facts = open_order_fact_table(spark, output_dir)
        self.history = open_result_history_table(spark, output_dir)
        self.quarantine = AppendTable(
            spark, f"{output_dir}/quarantine", QUARANTINE_SCHEMA
        )
        self._chains = num_chains

    def step(
        self, messages: DataFrame, batch_id: int, watermark: int | None = None
    ) -> None:
        is_raw = col("topic") == RAW_ORDERS_TOPIC
        is_approved = col("topic") == APPROVED_TOPIC
        approved_df = (
            self.validator.step(messages.filter(is_raw), batch_id)
            .filter(is_approved)
            .selectExpr(*MESSAGE_SCHEMA)
        )
        approved_df = approved_df.union(messages.filter(is_approved))
        with (
            cached(
                decode(
                    approved_df,
                    {**ENTRY_FIELDS, **ORDER_FACT_SCHEMA},
                    ["trade_id"],
                    keep_text=True,
                )
            ) as orders_df,
            cached(
                decode(
                    messages.filter(~is_raw & ~is_approved),
                    RECONCILED_FIELDS,
                    ["trade_id"],
                )
            ) as downstream_df,
        ):
            events_df = union_all([orders_df, downstream_df])
            # An order without an event id is still loaded and reconciled, but cannot be written to the ledger.
            problem_expr = (
                "coalesce(problem, if(event_id IS NULL, 'NO_EVENT_ID', NULL))"
            )
            ledger_orders_df = orders_df.withColumn("problem", expr(problem_expr))
            run_concurrently(
                self.spark,
                lambda: self._record(ledger_orders_df),
                lambda: self.history.append(
                    self.reconciler.reconcile(
                        filter_valid_messages(events_df), batch_id
                    ),
                    batch_id,
                ),
                lambda: self.facts.append(
                    select_valid_log_records(orders_df), batch_id
                ),
                lambda: self.quarantine.append(
                    filter_quarantined_messages(ledger_orders_df).union(
                        filter_quarantined_messages(downstream_df)
                    ),
                    batch_id,
                ),
            )

    def _record(self, orders_df: DataFrame) -> None:
        """Append orders to the ledger, then audit all unaudited batches, including any left by a failed run."""
        self.ledger.record(
            entries_from_messages(orders_df, assign_chain_id(self._chains))
        )
        audited_batch_ids = set(self.auditor.chains.batches())
        for batch_id in self.ledger.table.numbers():
            if batch_id not in audited_batch_ids:
                self.auditor.step(self.ledger.table.read_numbers([batch_id]), batch_id)

    def trade_accounts(self) -> DataFrame:
        """Return each trade's row count in each output table and its current reconciliation status."""
        rejected_df = self.validator.rejected.read().select("msg_value")
        output_dfs = {
            "rejected_orders": filter_valid_messages(
                decode(rejected_df, {"trade_id": "string"}, ["trade_id"])
            ),
            "fact_rows": self.facts.read().selectExpr("trade_id"),
            "ledger_entries": self.ledger.read().selectExpr("trade_id"),
            "result_rows": self.history.read(),
        }
        return aggregate(
            union_all(
                df.selectExpr("*", f"'{name}' AS origin")
                for name, df in output_dfs.items()
            ),
            ["trade_id"],
            **{name: f"count_if(origin = '{name}')" for name in output_dfs},
            reconciliation_status="max_by(reconciliation_status, seq)",
        )
