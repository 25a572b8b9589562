"""Base classes for starting streaming jobs and resuming them from checkpoints."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallystick.files import Folder, JsonMetadataLog
from tallystick.runtime import default_settings, ensure_parallelism
from tallystick.schemas import MESSAGE_SCHEMA
from tallystick.sources.message_log import MessageLog
from tallystick.streaming.ordering import OrderingSpec, OrderedChunk, Sequencer

# State never expires in these jobs, so use RocksDB to keep it on disk rather than on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings. By default a job processes all available input and then stops.

    With an ``interval`` such as ``"10 seconds"`` it keeps running. An order-sensitive job processes about
    ``rows_per_batch`` rows at a time and fails on late rows, unless ``skip_late`` is set to quarantine
    them. Other jobs read ``files_per_batch`` files from each input per micro-batch. Neither batch size
    affects the results.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    rows_per_batch: int = 20_000_000
    skip_late: bool = False

    def __post_init__(self) -> None:
        if self.rows_per_batch < 1:
            raise ValueError(
                f"rows_per_batch must be positive, not {self.rows_per_batch}"
            )


AVAILABLE_NOW = Pace()


class StreamingJob:
    """A streaming job whose tables and checkpoint are stored in ``folder``.

    The last micro-batch is replayed after a failure, so writes are keyed by batch ID to stay idempotent.
    Batch IDs are only meaningful with their checkpoint, so it is stored alongside the tables.
    """

    name: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def claimed_names(self) -> list[str]:
        """List the entries in the job folder that only a streaming job could have written."""
        return Folder(self.spark, self.folder).names()

    def sequencer(self, order: OrderingSpec, trigger_config: Pace) -> Sequencer:
        return Sequencer(
            self.spark,
            self.folder,
            order,
            trigger_config.rows_per_batch,
            trigger_config.skip_late,
        )

    def consume_in_order(
        self,
        stream_df: DataFrame,
        order: OrderingSpec,
        process_chunk: Callable[[OrderedChunk], object],
        trigger_config: Pace,
    ) -> None:
        """Call ``process_chunk`` on consecutive chunks of the stream, resuming from the checkpoint."""
        sequencer = self.sequencer(order, trigger_config)
        self.consume(
            stream_df,
            lambda batch_df, batch_id: sequencer.hand_out(
                batch_df, batch_id, process_chunk
            ),
            trigger_config,
        )

    def consume(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        trigger_config: Pace,
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID, resuming from the checkpoint."""
        checkpoint_name = f"_checkpoint-{self.name}"
        existing_names = self.claimed_names()
        if existing_names and checkpoint_name not in existing_names:
            raise FileExistsError(
                f"{self.folder} is in use but has no {checkpoint_name}; give each job its own folder"
            )
        trigger_options = (
            {"processingTime": trigger_config.interval}
            if trigger_config.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger_options)
        )
        with default_settings(self.spark, _STATE_STORE_SETTINGS):
            query = writer.start(checkpointLocation=f"{self.folder}/{checkpoint_name}")
        try:
            query.awaitTermination()
        finally:
            query.stop()


class MessageLogJob(StreamingJob, ABC):
    """A job that consumes ``topics`` from a message log, starting at the earliest offset.

    If ``needs_order`` is false, messages are processed in file arrival order.
    """

    topics: tuple[str, ...]
    needs_order = True

    @abstractmethod
    def step(
        self, messages_df: DataFrame, batch_id: int, through_seq: int | None = None
    ) -> DataFrame | None:
        """Process a batch of messages and return the output messages to publish, if any.

        With this batch, an order-sensitive job has received all of its messages up to and including ``through_seq``.
        """

    def run(self, log: MessageLog, trigger_config: Pace = AVAILABLE_NOW) -> None:
        order = OrderingSpec(
            lane="source",
            wanted="is_wanted",
            limit=partial(log.complete_through, self.spark),
        )
        sequencer = self.sequencer(order, trigger_config)
        numbering_log = JsonMetadataLog(
            self.spark, f"{self.folder}/_progress/numbering"
        )

        def process_messages(
            messages_df: DataFrame, batch_id: int, through_seq: int | None = None
        ) -> None:
            output_df = self.step(
                ensure_parallelism(messages_df.select(*MESSAGE_SCHEMA)),
                batch_id,
                through_seq,
            )
            if output_df is not None:
                log.publish(output_df)

        def process_chunk(chunk: OrderedChunk) -> None:
            process_messages(
                chunk.rows, chunk.number, max(chunk.reached.values(), default=None)
            )

        def process_batch(records_df: DataFrame, batch_id: int) -> None:
            with log.as_messages(records_df, batch_id, numbering_log) as messages_df:
                if self.needs_order:
                    sequencer.hand_out(messages_df, batch_id, process_chunk)
                else:
                    process_messages(messages_df.filter("is_wanted"), batch_id)

        files_per_batch = None if self.needs_order else trigger_config.files_per_batch
        self.consume(
            log.stream(self.spark, self.topics, files_per_batch),
            process_batch,
            trigger_config,
        )
