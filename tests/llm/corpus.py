"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Docs = list[tuple[int | None, str | None]]

# Names that the operators use for their own intermediate and result columns.
CONFLICTING_COLUMN_NAMES = (
    "row words lines line word size host path rule verdict fingerprint component_id chunk bucket key id seed "
    "n_words n_tokens n_bytes token_ids decoded_text removed_lines originals unwanted stays language kept"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "no\u00a0break\u2003space \x1c\x85 and\x00null",
    "ÉCOLE École İstanbul ΟΔΟΣ straße 日本語のテキスト 🙂🙂",
    "tabs\tand\x0bother\x0cspace\r\nin\n\n\nlines\n",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, length: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def edited(text: str, positions: Iterable[int], prefix: str = "x") -> str:
    """Return ``text`` with the word at each of the given positions replaced."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Create a multi-partition DataFrame of IDs and texts, with an extra column for each conflicting name."""
    rows = list(rows)
    columns = {
        key: pa.array([n for n, _ in rows], pa.int64()),
        text: pa.array([t for _, t in rows], pa.string()),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
        if name != key
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def count_sql_rows(sql: str, **tables: DataFrame) -> Counter:
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return Counter(connection.sql(sql).fetchall())


def capture_plans(spark: SparkSession, action) -> str:
    """Run ``action`` and return the physical plans of all queries it executes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    spark.range(1).collect()
    listener_bus.waitUntilEmpty()
    baseline_id = status_store.executionsList().last().executionId()
    action()
    listener_bus.waitUntilEmpty()
    execution_ids = range(
        baseline_id + 1, status_store.executionsList().last().executionId() + 1
    )
    return "\n".join(
        run.get().physicalPlanDescription()
        for run in map(status_store.execution, execution_ids)
        if run.isDefined()
    )


def uses_python_execution(plans: str) -> bool:
    return bool(re.search("EvalPython|InArrow|InPandas|ExistingRDD", plans))
