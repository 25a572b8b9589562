"""Compare every job that has an exact result with an independent reference implementation on both datasets."""

import pytest

from tallystick.schemas import INPUT_TABLE_SCHEMAS
from tests.expected import EXACT_JOBS, JOBS, assert_matches_reference
from tests.support import get_physical_plan, collect_rows, write_tables


@pytest.mark.parametrize("name", EXACT_JOBS)
@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_job_returns_expected_rows(overlapped, setups, data, name):
    def check(data, name):
        session, data_dir = setups[data]
        result_df = JOBS[name](session, data_dir)
        assert_matches_reference(name, result_df, data_dir)
        assert not any(
            join in get_physical_plan(result_df)
            for join in ("CartesianProduct", "NestedLoopJoin")
        )

    overlapped(check)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(overlapped, spark, tmp_path, name):
    data_dir = write_tables(tmp_path, dict.fromkeys(INPUT_TABLE_SCHEMAS, []))
    expected_row_counts = {
        "reconciliation_summary": 4,
        "ledger_verifier_job": 1,
        "approx_stage_overlap": 6,
    }

    def check(name):
        assert len(
            collect_rows(JOBS[name](spark, data_dir))
        ) == expected_row_counts.get(name, 0)

    overlapped(check)
