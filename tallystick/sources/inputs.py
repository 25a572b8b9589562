"""Path resolution and batch and streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallystick.files import Folder
from tallystick.schemas import FEEDS, INPUT_TABLE_SCHEMAS, Feed, Feeds, to_ddl

LOCATION_SETTING = "spark.tallystick.table.{table}"


def resolve_table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return the path of an input table's Parquet file or directory.

    Uses ``spark.tallystick.table.<table>`` if set, otherwise ``<table>`` or ``<table>.parquet`` in
    ``data_dir``. A versioned table resolves to its latest version, so one job's output directory
    can be the next job's input.
    """
    path = spark.conf.get(LOCATION_SETTING.format(table=table), None)
    if path is None:
        if not Folder(spark, data_dir).contains(table):
            return f"{data_dir}/{table}.parquet"
        path = f"{data_dir}/{table}"
    versions = Folder(spark, path).numbers("version")
    return f"{path}/version={versions[-1]}" if versions else path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    columns = INPUT_TABLE_SCHEMAS[table]
    df = spark.read.schema(to_ddl(columns)).parquet(
        resolve_table_path(spark, data_dir, table)
    )
    # For a partitioned table, Spark puts the partition columns last and adds any that are not in the schema.
    return df if df.columns == list(columns) else df.selectExpr(*columns)


def restore_empty_topics(messages: DataFrame) -> DataFrame:
    """Restore empty topic names, which Spark reads back as null from a table partitioned by topic."""
    return messages.fillna({"topic": ""})


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored messages for all topics."""
    return restore_empty_topics(read_table(spark, data_dir, "topic_messages"))


def read_feed_tables(
    spark: SparkSession, data_dir: str, *feeds: Feed
) -> list[DataFrame]:
    """Read the tables of the given feeds, in order. Other feed tables do not need to exist."""
    return [read_table(spark, data_dir, feed.table) for feed in feeds]


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Read all four feed tables."""
    return Feeds(*read_feed_tables(spark, data_dir, *FEEDS))


def stream_files(
    spark: SparkSession, path: str, columns: dict[str, str], files_per_batch: int | None
) -> DataFrame:
    """Read Parquet files as a stream, oldest file first. ``path`` may be another job's ``AppendTable``."""
    if Folder(spark, path).is_file():
        # The file source requires a directory or a glob, so express a single file as a glob pattern.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    reader = spark.readStream.schema(to_ddl({**columns, "batch": "bigint"}))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path).selectExpr(*columns)


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream, starting from the beginning."""
    return stream_files(
        spark,
        resolve_table_path(spark, data_dir, table),
        INPUT_TABLE_SCHEMAS[table],
        files_per_batch,
    )
