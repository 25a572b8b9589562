"""Message log sources for the streaming jobs, backed by Parquet files or Kafka topics."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tallystick.files import Folder, JsonMetadataLog
from tallystick.operators.keyed import union_all
from tallystick.operators.running import running_count, with_running_measures
from tallystick.runtime import cached, ensure_parallelism
from tallystick.schemas import MESSAGE_SCHEMA
from tallystick.sources.inputs import read_table, stream_files, restore_empty_topics


def read_topics(spark: SparkSession, input_dir: str, *topics: str) -> DataFrame:
    """Read the stored messages of the given topics (all by default), partitioned for parallel parsing."""
    messages = read_table(spark, input_dir, "topic_messages")
    return ensure_parallelism(
        messages.filter(col("topic").isin(*topics))
        if topics
        else restore_empty_topics(messages)
    )


def _open_watermark_store(spark: SparkSession, path: str) -> JsonMetadataLog:
    return JsonMetadataLog(spark, f"{path}/_announced")


def publish_watermark(
    spark: SparkSession,
    path: str,
    batch_id: int,
    watermark: int | None,
    last_seq: int | None,
) -> None:
    """Record that the upcoming batch completes a message directory up to the seq ``watermark``.

    ``last_seq`` is the batch's highest seq, or None if it is empty. Readers use it to detect when they
    have consumed the whole batch.
    """
    watermark_store = _open_watermark_store(spark, path)
    if last_seq is None:
        last_seq = (watermark_store.get(batch_id - 1) or {}).get("last_seq")
    watermark_store.put(batch_id, {"through": watermark, "last_seq": last_seq})


class FileLog:
    """A message log backed by Parquet files in one or more directories.

    Rows within a file may be in any order, but newly delivered files must not contain a lower ``seq`` than earlier
    ones. A directory may lag behind the others if its writer calls ``publish_watermark``, as the validator does.
    """

    def __init__(self, *paths: str):
        self.paths = paths

    def stream(
        self,
        spark: SparkSession,
        topics: Sequence[str],
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream all messages from the beginning, with the index of their directory as ``source``.

        ``is_wanted`` flags messages in the given topics, or all messages if no topics are given.
        For other messages, only ``seq`` is read.
        """
        messages = union_all(
            stream_files(spark, path, MESSAGE_SCHEMA, files_per_batch).withColumn(
                "source", lit(source_id)
            )
            for source_id, path in enumerate(self.paths)
        ).withColumn("is_wanted", col("topic").isin(*topics) if topics else lit(True))
        unsubscribed_df = messages.filter("NOT is_wanted").select(
            "seq", "source", "is_wanted"
        )
        return (
            union_all([messages.filter("is_wanted"), unsubscribed_df])
            if topics
            else messages
        )

    def complete_through(
        self, spark: SparkSession, max_seq_by_source: Mapping[str, int]
    ) -> int | None:
        """Return the watermark: the seq up to which no more messages will arrive."""
        unwatermarked_seqs, watermarks = [], []
        for source_id, path in enumerate(self.paths):
            max_seq = max_seq_by_source.get(str(source_id))
            metadata = (
                None
                if Folder(spark, path).is_file()
                else _open_watermark_store(spark, path).newest()
            )
            if metadata is None:
                unwatermarked_seqs.append(max_seq)
            elif metadata["last_seq"] is None or (
                max_seq is not None and max_seq >= metadata["last_seq"]
            ):
                watermarks.append(metadata["through"])
            else:
                watermarks.append(max_seq)
        if unwatermarked_seqs:
            watermarks.append(
                max(
                    (seq for seq in unwatermarked_seqs if seq is not None), default=None
                )
            )
        return None if None in watermarks else min(watermarks)

    @contextmanager
    def as_messages(
        self, batch_df: DataFrame, batch_id: int, seq_log: JsonMetadataLog
    ) -> Iterator[DataFrame]:
        """Yield a micro-batch of ``stream`` unchanged, since it already has the message columns."""
        yield batch_df

    def publish(self, messages: DataFrame) -> None:
        """Do nothing: the table that a job writes its messages to can itself be read as a ``FileLog``."""


@dataclass(frozen=True)
class KafkaLog:
    """A message log backed by Kafka topics. Requires Spark's Kafka connector on the classpath.

    ``options``, such as ``maxOffsetsPerTrigger``, are passed through to the connector. Topics should
    use log-append time, since messages are ordered across partitions by broker timestamp.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def connector_options(self, topics: Sequence[str] | None = None) -> dict[str, str]:
        """Return the writer options, or the reader options if ``topics`` is given (empty means all topics)."""
        options = {"kafka.bootstrap.servers": self.servers}
        if topics is not None:
            options["startingOffsets"] = "earliest"
            options |= (
                {"subscribe": ",".join(topics)}
                if topics
                else {"subscribePattern": "[^_].*"}
            )
        return options | dict(self.options)

    def stream(
        self,
        spark: SparkSession,
        topics: Sequence[str],
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream the records of the given topics (all if empty), starting from the earliest offsets."""
        return (
            spark.readStream.format("kafka")
            .options(**self.connector_options(topics))
            .load()
        )

    def complete_through(
        self, spark: SparkSession, max_seq_by_source: Mapping[str, int]
    ) -> int | None:
        """Return the highest seq seen. Seqs are assigned on fetch, so a lower one cannot arrive later."""
        return max(max_seq_by_source.values(), default=None)

    @contextmanager
    def as_messages(
        self, batch_df: DataFrame, batch_id: int, seq_log: JsonMetadataLog
    ) -> Iterator[DataFrame]:
        """Yield Kafka records as messages, with ``seq`` continuing from the previous batch's entry in ``seq_log``.

        This also holds on replay. Assigning seqs takes several passes, so the batch is cached to fetch it
        from the broker only once.
        """
        with cached(batch_df):
            last_seq = seq_log.get(batch_id - 1)["last_seq"] if batch_id else 0
            seq_log.put(batch_id, {"last_seq": last_seq + batch_df.count()})
            numbered_df = with_running_measures(
                batch_df,
                [],
                ["timestamp", "topic", "partition", "offset"],
                place=running_count(),
            )
            yield numbered_df.selectExpr(
                f"{last_seq}L + place AS seq",
                "topic",
                "string(key) AS msg_key",
                "string(value) AS msg_value",
                "timestamp AS arrived_at",
                "0 AS source",
                "true AS is_wanted",
            )

    def publish(self, messages: DataFrame) -> None:
        """Write messages to their topics with at-least-once delivery: a replayed batch is sent again."""
        to_kafka_records(messages).write.format("kafka").options(
            **self.connector_options()
        ).save()


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, partitioned by key and sorted by ``seq``.

    Kafka preserves per-key ordering only if a single producer sends that key's records in order.
    """
    sorted_df = messages.repartition(
        expr("coalesce(msg_key, string(seq))")
    ).sortWithinPartitions("seq")
    return sorted_df.selectExpr("topic", "msg_key AS key", "msg_value AS value")


MessageLog = FileLog | KafkaLog
