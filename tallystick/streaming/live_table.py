"""Materialize a streaming aggregation as a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallystick.sources.tables import KeyedTable
from tallystick.streaming.runner import AVAILABLE_NOW, StreamingJob, Pace


class LiveTable(StreamingJob):
    """Upserts the updated rows of ``aggregated_df`` into table ``name`` after each micro-batch.

    There is no watermark, so late data always updates its group. Spark partially aggregates each
    input partition first, so a hot key sends only a few rows to the state store.
    """

    def __init__(
        self, aggregated_df: DataFrame, keys: Sequence[str], output_dir: str, name: str
    ):
        super().__init__(aggregated_df.sparkSession, output_dir)
        self.name = name
        self.table = KeyedTable(
            self.spark, f"{output_dir}/{name}", dict(aggregated_df.dtypes), keys
        )
        self._aggregates = aggregated_df

    def run(self, trigger: Pace = AVAILABLE_NOW) -> None:
        self.consume(self._aggregates, self.step, trigger)

    def step(self, updates_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.table.batches():
            # Spark commits the aggregation state only when a batch is consumed, so consume replayed batches too.
            updates_df.write.format("noop").mode("append").save()
        self.table.upsert(updates_df, batch_id)
