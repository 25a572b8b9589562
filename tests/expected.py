"""Compare job results with their reference implementations, written in SQL or brute-force Python."""

from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame

from tallystick.cli import jobs
from tests import brute_force
from tests.support import assert_same_rows, collect_rows, query_duckdb

JOBS = jobs()
REFERENCE_SQL = {
    name: sql
    for name, job in JOBS.items()
    if find_spec(beside := f"{job.__module__}_sql")
    and (sql := getattr(import_module(beside), name.upper(), None))
}
EXACT_JOBS = [
    name for name in JOBS if name in REFERENCE_SQL or hasattr(brute_force, name)
]


def _normalize_result(job_name: str, result_df: DataFrame) -> list[dict]:
    """Collect a job's rows, removing unspecified details: generated ledger IDs and JSON formatting."""
    rows = collect_rows(
        result_df.drop("ledger_id") if job_name == "ledger_writer_job" else result_df
    )
    for row in rows:
        if brute_force.json_object(row.get("out_value")) is not None:
            row["out_value"] = brute_force.canonicalize_json(row["out_value"])
    return rows


def assert_matches_reference(
    job_name: str, result_df: DataFrame, data_dir: str
) -> None:
    """Assert that a job's result matches the reference result for ``data_dir`` and is not empty."""
    expected = (
        query_duckdb(data_dir, REFERENCE_SQL[job_name])
        if job_name in REFERENCE_SQL
        else list(getattr(brute_force, job_name)(data_dir))
    )
    assert_same_rows(_normalize_result(job_name, result_df), expected)
    assert expected
