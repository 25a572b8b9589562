"""Test helpers for writing input tables, comparing results and inspecting query plans."""

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallystick.schemas import INPUT_TABLE_SCHEMAS

START = datetime(2025, 3, 5, tzinfo=UTC)
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from the start of the test data."""
    return START + timedelta(**offset)


def create_arrow_table(schema: Mapping[str, str], rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def create_df(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from the given rows, filling missing columns with null."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Append one Parquet file to each of the named input tables in ``data_dir``."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(INPUT_TABLE_SCHEMAS[name], rows),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)


def read_parquet_rows(path: Path | str) -> list[dict]:
    """Read the rows of a Parquet file or directory without Spark."""
    return pq.read_table(path).to_pylist()


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read the rows of an input table, sorted by its first column."""
    return sorted(
        read_parquet_rows(f"{data_dir}/{table_name}.parquet"),
        key=lambda row: next(iter(row.values())),
    )


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the input tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in INPUT_TABLE_SCHEMAS:
            if Path(data_dir, f"{table_name}.parquet").exists():
                connection.from_arrow(
                    pq.read_table(f"{data_dir}/{table_name}.parquet")
                ).create(table_name)
        return pa.table(connection.sql(sql)).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _sort_key(row: dict) -> tuple:
    non_float_values = [
        str(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value:.6e}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected and isinstance(actual, bool) == isinstance(expected, bool)


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: Iterable[dict]
) -> None:
    """Assert that both inputs have the same columns in the same order, and the same rows in any order."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After an action on ``df``, this is the final adaptive (AQE) plan."""
    # ``explain`` only prints, and stdout cannot be captured safely while test cases run in threads.
    return df._jdf.queryExecution().executedPlan().toString()


def iter_plan_nodes(df: DataFrame) -> Iterator:
    """Yield the nodes of the physical plan, including those inside adaptive query stages."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [
                node.children().apply(index) for index in range(node.children().size())
            ]


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows read from Parquet files by a previous action on ``df``."""
    scans = (
        node
        for node in iter_plan_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def get_shuffle_schemas(df: DataFrame) -> str:
    """Return the schemas of all shuffle exchanges in the plan as one string."""
    return " ".join(
        node.schema().catalogString()
        for node in iter_plan_nodes(df)
        if node.nodeName() == "Exchange"
    )


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config for the duration of a ``with`` block."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
