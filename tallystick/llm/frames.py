"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Callable, Mapping
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit, shiftrightunsigned, xxhash64

from tallystick.operators.keyed import adaptive_join
from tallystick.runtime import default_settings, stage_to_parquet

T = TypeVar("T")

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_RELEASE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text`` as a string, replacing null text with an empty string."""
    return docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "coalesce(CAST(text AS string), '') AS text"
    )


def materialize_to_storage(
    df: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to shared storage and read it back, letting Spark clean up the upstream shuffle files."""
    with default_settings(df.sparkSession, {_RELEASE_SHUFFLE_FILES: "true"}):
        return stage_to_parquet(df, label, options)


def wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``row`` struct that nests all input columns to avoid name collisions."""
    return docs.selectExpr("struct(*) AS row", "CAST(doc_id AS bigint) AS doc_id")


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Apply ``wrap_in_struct`` to the documents and left join the materialized ``results`` on ``doc_id``."""
    return adaptive_join(wrap_in_struct(docs), results, ["doc_id"], salt_by="row.text")


def exclude_docs(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` appears in ``excluded``, preserving all columns."""
    excluded_ids = materialize_to_storage(
        excluded.selectExpr("doc_id", "true AS unwanted").distinct(), "unwanted"
    )
    return (
        join_doc_results(docs, excluded_ids).filter("unwanted IS NULL").select("row.*")
    )


def draw(column: Column | str) -> Column:
    """Hash ``column`` to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit("draw"), column), 11) / float(1 << 53)


def map_lookup(key: Column, mapping: Mapping[str, object], value_type: str) -> Column:
    """Look up ``key`` in a small mapping with values of SQL type ``value_type``. Missing keys return null."""
    map_col = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return map_col.cast(f"map<string, {value_type}>")[key]


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about 2 MB, unless the session already configures a size.

    Tokenized text uses about 20x the memory of the raw text, and Spark's default batch size is 64 MB.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "2m")


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Broadcast the plain-data ``args`` and return a getter that tasks call to obtain ``factory(*args)``.

    The object is built lazily, once per Python worker, and reused by that worker's later tasks.
    """
    broadcast_state = spark.sparkContext.broadcast({"ingredients": args})

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["ingredients"])
        return state["built"]

    return get_or_create
