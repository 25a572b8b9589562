"""Streaming jobs that load a multi-topic message log into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallystick.operators.keyed import union_all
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
    RESULT_SCHEMA,
    RESULTS_TOPIC,
)
from tallystick.sources.database import Database
from tallystick.sources.tables import AppendTable
from tallystick.streaming.runner import MessageLogJob

ORDERS_TABLE = "approved_trade_events"
RESULTS_TABLE = "reconciliation_results"


def open_order_fact_table(spark: SparkSession, folder: str) -> AppendTable:
    """Open the analytics table of approved orders. ``seq`` is unique per ``source`` (message log or feed)."""
    return AppendTable(
        spark,
        f"{folder}/{ORDERS_TABLE}",
        {"seq": "bigint", **ORDER_FACT_SCHEMA, "source": "string"},
    )


def select_valid_log_records(decoded_df: DataFrame) -> DataFrame:
    """Return the valid decoded messages, with ``source`` set to the message log."""
    return filter_valid_messages(decoded_df).withColumn("source", lit("topic_messages"))


def open_result_history_table(spark: SparkSession, folder: str) -> AppendTable:
    """Open the reconciliation history table. A trade's current result is its row with the highest ``seq``."""
    return AppendTable(
        spark, f"{folder}/{RESULTS_TABLE}", {"seq": "bigint", **RESULT_SCHEMA}
    )


class AnalyticsLoader(MessageLogJob):
    """Appends approved orders and reconciliation results to their tables as received, without deduplication.

    If ``database`` is given, the rows are also inserted into the database tables of the same names.
    """

    name = "analytics-loader"
    topics = (APPROVED_TOPIC, RESULTS_TOPIC)
    needs_order = False

    def __init__(
        self, spark: SparkSession, folder: str, database: Database | None = None
    ):
        super().__init__(spark, folder)
        self.orders = open_order_fact_table(spark, folder)
        self.results = open_result_history_table(spark, folder)
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        self._database = database

    def claimed_names(self) -> list[str]:
        """Exclude the orders table until this job writes to it, since a backfill may have created it first."""
        return [
            name
            for name in super().claimed_names()
            if name != ORDERS_TABLE or self.orders.next_number()
        ]

    def step(
        self, messages_df: DataFrame, batch_id: int, through_seq: int | None = None
    ) -> None:
        with cached(
            decode(messages_df, {**ORDER_FACT_SCHEMA, **RESULT_SCHEMA}, ["trade_id"])
        ) as decoded_df:
            valid_df = select_valid_log_records(decoded_df)
            run_concurrently(
                self.spark,
                lambda: self._load(
                    valid_df.filter(col("topic") == APPROVED_TOPIC),
                    self.orders,
                    ORDERS_TABLE,
                    batch_id,
                ),
                lambda: self._load(
                    valid_df.filter(col("topic") == RESULTS_TOPIC),
                    self.results,
                    RESULTS_TABLE,
                    batch_id,
                ),
                lambda: self.quarantine.append(
                    filter_quarantined_messages(decoded_df), batch_id
                ),
            )

    def _load(
        self, df: DataFrame, table: AppendTable, table_name: str, batch_id: int
    ) -> None:
        written_df = table.append(df, batch_id)
        if self._database:
            self._database.append_missing(written_df, table_name, "seq")

    def loaded(self) -> DataFrame:
        """Return the union of both tables, with each row's table name in ``target``."""
        return union_all(
            table.read().selectExpr(
                "seq",
                f"'{table_name}' AS target",
                "trade_id",
                "* EXCEPT (seq, trade_id)",
            )
            for table_name, table in (
                (ORDERS_TABLE, self.orders),
                (RESULTS_TABLE, self.results),
            )
        ).drop("source")


class TopicArchiver(MessageLogJob):
    """Archives all messages unchanged, partitioned by topic so that readers can prune other topics."""

    name = "topic-archiver"
    topics = ()
    needs_order = False

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.archive = AppendTable(
            spark, f"{folder}/topic_messages", MESSAGE_SCHEMA, partition_by=["topic"]
        )

    def step(
        self, messages_df: DataFrame, batch_id: int, through_seq: int | None = None
    ) -> None:
        self.archive.append(messages_df, batch_id)
