"""JDBC access to the ledger and analytics tables in a relational database."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager, nullcontext, suppress
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallystick.operators.keyed import first_per_key
from tallystick.runtime import cached, checkpoint_dataframe, is_local_mode
from tallystick.schemas import LEDGER_SCHEMA, GLOBAL_CHAIN_ID
from tallystick.sources.ledger import Ledger

SETTINGS_PREFIX = "spark.tallystick.jdbc."

# Store the payload as text: a JSON column type may reformat numbers, which would invalidate the hash.
_CREATE_TABLE_SQL = """
CREATE TABLE {table} (
    "ledger_id" BIGINT NOT NULL,
    "chain_id" {key_text} NOT NULL,
    "event_id" {key_text} NOT NULL,
    "event_type" {long_text} NOT NULL,
    "source_network" {long_text} NOT NULL,
    "payload" {long_text} NOT NULL,
    "previous_hash" {long_text},
    "event_hash" {long_text} NOT NULL,
    "validation_status" {long_text} NOT NULL,
    "rejection_reason" {long_text},
    "created_at" TIMESTAMP,
    PRIMARY KEY ("ledger_id", "chain_id"),
    UNIQUE ("event_id")
)"""
_TEXT_TYPES = {
    "postgresql": {"key_text": "TEXT", "long_text": "TEXT"},
    "derby": {"key_text": "VARCHAR(8000)", "long_text": "CLOB"},
}
_MAX_INSERT_ATTEMPTS = 3


class Database:
    """A JDBC database that is read and written using at most ``max_connections`` concurrent connections.

    ``table`` is the name of the ledger table. ``properties`` are JDBC connection properties, such as ``user``
    and ``password``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str = "ledger_events",
        properties: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ):
        self._spark = spark
        self._url = url
        self._table = table
        self._connections = max_connections
        self._properties = dict(properties or {})

    def create_if_missing(self) -> None:
        """Create the ledger table with key constraints, which Spark cannot declare. Supports PostgreSQL and Derby."""
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            with closing(connection.createStatement()) as statement:
                try:
                    statement.execute(f"SELECT 1 FROM {self._table} WHERE 1 = 0")
                except Py4JJavaError:
                    text_types = _TEXT_TYPES.get(self._url.split(":")[1])
                    if text_types is None:
                        raise
                    statement.execute(
                        _CREATE_TABLE_SQL.format(table=self._table, **text_types)
                    )

    def _query(self, source: str, predicates: list[str] | None = None) -> DataFrame:
        options = {
            **self._properties,
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
        }
        return self._spark.read.jdbc(
            self._url, source, predicates=predicates, properties=options
        )

    def _read_between(self, split_points: list[int]) -> DataFrame:
        bounds = sorted({-(2**63), *split_points, 2**63})
        predicates = [
            f'"ledger_id" BETWEEN {lower} AND {upper - 1}'
            for lower, upper in pairwise(bounds)
        ]
        df = self._query(self._table, predicates)
        if "chain_id" not in df.columns:
            df = df.withColumn("chain_id", lit(GLOBAL_CHAIN_ID))
        return df.select(
            *(col(name).cast(data_type) for name, data_type in LEDGER_SCHEMA.items())
        )

    def read(self) -> DataFrame:
        """Read the full ledger in balanced ID-range partitions. A table without ``chain_id`` is a single chain.

        IDs have large gaps, so equal-width ranges would be skewed. They are used only to scan the IDs,
        whose approximate quantiles then give the partition bounds for the full read.
        """
        min_id, max_id = self._query(
            f'(SELECT MIN("ledger_id") a, MAX("ledger_id") b FROM {self._table}) ids'
        ).first()
        if min_id is None:
            return self._read_between([])
        fractions = [i / self._connections for i in range(1, self._connections)]
        equal_width_df = self._read_between(
            [min_id + int((max_id - min_id) * fraction) for fraction in fractions]
        )
        return self._read_between(
            [
                int(bound)
                for bound in equal_width_df.approxQuantile("ledger_id", fractions, 0.01)
            ]
        )

    def _insert(self, get_missing_rows: Callable[[], DataFrame], table: str) -> None:
        """Insert the rows returned by ``get_missing_rows`` into ``table``, retrying on failure.

        Each task commits independently. If an executor is lost just after committing, the retried task
        violates the table's unique constraint, so every attempt recomputes the missing rows.
        """
        options = {
            **self._properties,
            "batchsize": "10000",
            "numPartitions": str(self._connections),
        }
        for attempt in range(1, _MAX_INSERT_ATTEMPTS + 1):
            # Materialize the missing rows first, because they are computed from the table being written to.
            missing_df = checkpoint_dataframe(get_missing_rows())
            try:
                missing_df.write.jdbc(
                    self._url, table, mode="append", properties=options
                )
                return
            except Py4JJavaError:
                if attempt == _MAX_INSERT_ATTEMPTS:
                    raise

    def insert_missing(self, df: DataFrame) -> None:
        """Insert ledger rows whose event ID is not yet stored, keeping the first of any duplicates."""
        deduped_df = first_per_key(
            df.selectExpr(*LEDGER_SCHEMA), ["event_id"], "ledger_id"
        )
        self._insert(
            lambda: deduped_df.join(
                self.read().select("event_id"), "event_id", "left_anti"
            ),
            self._table,
        )

    def append_missing(self, df: DataFrame, table: str, key: str) -> None:
        """Insert rows whose unique numeric ``key`` is not yet in ``table``. Only the key range of ``df`` is read.

        A missing table is created without constraints. Declare ``key`` unique to stop a task from committing twice.
        """
        df.limit(0).write.jdbc(
            self._url, table, mode="ignore", properties=self._properties
        )
        min_key, max_key = df.agg(F.min(key), F.max(key)).first()
        if min_key is not None:
            existing_keys = (
                self._query(table)
                .filter(col(key).between(min_key, max_key))
                .select(key)
            )
            self._insert(lambda: df.join(existing_keys, key, "left_anti"), table)

    def copy_missing_to(self, ledger: Ledger) -> DataFrame:
        """Copy rows whose event ID is not yet in ``ledger`` to it unchanged, and return them."""
        with cached(self.read()) as source_df:
            return ledger.adopt(ledger.unrecorded(source_df))


@contextmanager
def _embedded_derby_url(spark: SparkSession) -> Iterator[str]:
    """Yield the URL of a new in-memory Derby database, and drop the database on exit."""
    java = spark._jvm.java
    url = f"jdbc:derby:memory:ledger-{uuid.uuid4().hex}"
    # Derby would otherwise leave a log file in the working directory.
    java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield url
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")


@contextmanager
def configured_database(
    spark: SparkSession, may_embed: bool = False
) -> Iterator[Database]:
    """Yield the database configured by ``spark.tallystick.jdbc.url``.

    The ``.table``, ``.user`` and ``.password`` settings under the same prefix are optional. With ``may_embed``,
    a local-mode session without a URL falls back to a temporary embedded database private to this process.
    """
    config = {
        name: spark.conf.get(SETTINGS_PREFIX + name, None)
        for name in ("url", "table", "user", "password")
    }
    if not config["url"] and not (may_embed and is_local_mode(spark)):
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}url to a database that every executor can reach"
        )
    credentials = {name: config[name] for name in ("user", "password") if config[name]}
    with (
        nullcontext(config["url"]) if config["url"] else _embedded_derby_url(spark)
    ) as url:
        yield Database(spark, url, config["table"] or "ledger_events", credentials)
