"""Streaming deduplication of feed events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallystick.operators.keyed import aggregate, adaptive_join, union_all
from tallystick.runtime import spooled, run_concurrently
from tallystick.schemas import FEEDS, Feeds
from tallystick.sources.tables import AppendTable
from tallystick.streaming.ordering import OrderingSpec, OrderedChunk, Sequencer
from tallystick.streaming.runner import AVAILABLE_NOW, StreamingJob, Pace

_EVENT_KEY = ["stage", "event_id"]
_ROW_BYTES_SQL = "64 + octet_length(event_id)"


class Deduplicator(StreamingJob):
    """Keeps the first row for each event id in each feed, no matter how late its duplicates arrive.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch and shuffle all duplicates to one task.
    Instead, a stateful aggregation tracks each id's first ``seq``. Each micro-batch contains the new rows
    together with the state of the duplicated ids, and for those ids only the row with the recorded
    ``seq`` is kept. The cost of a batch does not depend on how many ids have been seen.
    """

    name = "deduplicator"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.outputs = {
            feed.stage: AppendTable(spark, f"{output_dir}/{feed.table}", feed.columns)
            for feed in FEEDS
        }

    def run(self, feeds: Feeds, trigger: Pace = AVAILABLE_NOW) -> None:
        events_df = union_all(
            df.selectExpr("*", f"'{feed.stage}' AS stage")
            for feed, df in feeds.described()
        )
        # Order by batch time first, so that a late duplicate with a lower seq is not emitted as a second copy.
        timestamped_df = events_df.filter("event_id IS NOT NULL").selectExpr(
            "*", "current_timestamp() AS batch_time"
        )
        state_df = aggregate(
            timestamped_df,
            _EVENT_KEY,
            copies="count(*)",
            first_seq="min(struct(batch_time, seq)).seq",
        )
        process_batch = partial(
            self.step,
            self.sequencer(OrderingSpec(lane="stage", wanted="passes"), trigger),
        )
        self.consume(
            union_all([events_df, state_df.filter("copies > 1").drop("copies")]),
            process_batch,
            trigger,
        )

    def step(self, sequencer: Sequencer, batch_df: DataFrame, batch_id: int) -> None:
        # Spool rather than cache: a backlog may not fit, and a lost cache block would rerun the state update.
        # Writing also consumes a replayed batch, without which Spark would not commit the state.
        with spooled(batch_df, "arrivals") as spooled_df:
            events_df = spooled_df.filter("first_seq IS NULL").drop("first_seq")
            duplicate_keys_df = spooled_df.filter("first_seq IS NOT NULL").selectExpr(
                *_EVENT_KEY, "first_seq"
            )
            joined_df = adaptive_join(
                events_df,
                duplicate_keys_df,
                _EVENT_KEY,
                row_bytes=_ROW_BYTES_SQL,
                salt_by="seq",
            )
            # A late row with a seq below first_seq is flagged as passing, so that the sequencer detects it as late.
            flagged_df = joined_df.selectExpr(
                "* EXCEPT (first_seq)",
                "first_seq IS NULL OR seq <= first_seq AS passes",
            )
            sequencer.hand_out(flagged_df, batch_id, self._append)

    def _append(self, chunk: OrderedChunk) -> None:
        append_tasks = (
            partial(table.append, chunk.rows.filter(f"stage = '{stage}'"), chunk.number)
            for stage, table in self.outputs.items()
        )
        run_concurrently(self.spark, *append_tasks)

    def passed(self) -> DataFrame:
        """Return the deduplicated rows of all four output tables, tagged with their ``stage``."""
        return union_all(
            table.read().selectExpr(f"'{stage}' AS stage", "*")
            for stage, table in self.outputs.items()
        )
