"""Streaming sessionization of each customer's orders."""

from pyspark.sql import DataFrame, SparkSession

from tallystick.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    event_time,
    floor_timestamp,
)
from tallystick.operators.keyed import aggregate
from tallystick.runtime import cached
from tallystick.sources.tables import KeyedTable
from tallystick.streaming.runner import AVAILABLE_NOW, StreamingJob, Pace

_COUNT_COLUMNS = ("order_count", "buy_count", "sell_count")
_SESSION_SCHEMA = {
    "customer_id": "string",
    "session_start": "timestamp",
    "session_end": "timestamp",
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
}


class SessionTracker(StreamingJob):
    """Maintains a table of customer sessions, in which consecutive orders are at most ``gap_seconds`` apart.

    Spark's ``session_window`` must either drop late rows or rewrite all sessions after every batch.
    This job merges each batch into its customers' stored sessions, so a late order can still extend a
    session or merge two. Orders are pre-aggregated into tumbling windows of ``gap_seconds``, which cannot
    contain a session break, so the work per customer scales with the time span rather than the order count.
    """

    name = "session-tracker"

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = 30 * MINUTE
    ):
        super().__init__(spark, folder)
        self.sessions = KeyedTable(
            spark,
            f"{folder}/sessions",
            _SESSION_SCHEMA,
            ["customer_id", "session_start"],
        )
        self._gap = gap_seconds

    def run(self, orders_df: DataFrame, trigger_config: Pace = AVAILABLE_NOW) -> None:
        self.consume(orders_df, self.step, trigger_config)

    def step(self, orders_df: DataFrame, batch_id: int) -> None:
        timestamped_df = orders_df.filter("customer_id IS NOT NULL").withColumn(
            "placed_at", event_time("event_timestamp")
        )
        windowed_df = aggregate(
            timestamped_df,
            ["customer_id", floor_timestamp("placed_at", self._gap)],
            session_start="min(placed_at)",
            session_end="max(placed_at)",
            order_count="count(*)",
            buy_count="count_if(side = 'BUY')",
            sell_count="count_if(side = 'SELL')",
        ).filter("session_start IS NOT NULL")
        existing_df = self.sessions.read(
            before=batch_id, matching=orders_df.selectExpr("customer_id")
        )
        intervals_df = windowed_df.selectExpr(*_SESSION_SCHEMA, "true AS is_new").union(
            existing_df.selectExpr("*", "false")
        )
        with cached(self._numbered(intervals_df)) as sessionized_df:
            merged_df = aggregate(
                sessionized_df,
                ["customer_id", "merged_start"],
                session_start="min(session_start)",
                session_end="max(session_end)",
                changed="bool_or(is_new)",
                **{name: f"sum({name})" for name in _COUNT_COLUMNS},
            )
            superseded_df = sessionized_df.filter(
                "NOT is_new AND session_start <> merged_start"
            )
            self.sessions.upsert(
                merged_df.filter("changed"), batch_id, removed=superseded_df
            )

    def _numbered(self, intervals_df: DataFrame) -> DataFrame:
        """Add ``merged_start``, the start of the session that each interval belongs to."""
        window_spec = "PARTITION BY customer_id ORDER BY session_start, is_new"
        prev_max_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        is_within_gap = f"unix_micros(session_start) - unix_micros({prev_max_end}) <= {self._gap * MICROS_PER_SECOND}"
        return intervals_df.selectExpr(
            "*", f"if({is_within_gap}, NULL, session_start) AS opens_at"
        ).selectExpr(
            "* EXCEPT (opens_at)", f"max(opens_at) OVER ({window_spec}) AS merged_start"
        )
