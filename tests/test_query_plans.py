"""Physical plan checks: the core jobs avoid unnecessary scans, shuffles and Python UDF evaluation."""

import re

import pytest

from tallystick.operators.ledger_audit import verify_since_anchors
from tallystick.operators.running import SkewAwareWindow
from tallystick.plans import audit, intake, reconciliation
from tallystick.schemas import FEEDS
from tallystick.sources.inputs import read_table
from tests.support import get_physical_plan, settings, get_shuffle_schemas

NO_AUTO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "5000",
}


def get_job_plan(job, spark, data_dir: str, **options) -> str:
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        return get_physical_plan(job(spark, data_dir, **options))


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_snapshot_prunes_and_pre_aggregates_before_single_shuffle(spark, sample_dir):
    plan = get_job_plan(reconciliation.reconciliation_snapshot, spark, sample_dir)
    assert plan.count("Exchange") == 1 and "partial_max" in plan
    assert "Join" not in plan and "Python" not in plan
    assert "In(asset" in plan and "GreaterThan(quantity,0)" in plan
    assert not get_scanned_columns(plan) & {
        "event_id",
        "arrived_at",
        "event_timestamp",
        "source_network",
    }


def test_summary_has_no_sort(spark, sample_dir):
    assert "Sort" not in get_job_plan(
        reconciliation.reconciliation_summary, spark, sample_dir
    )


def test_link_check_prunes_payload_column(stressed, sample_dir):
    plan = get_job_plan(audit.ledger_link_check, stressed, sample_dir)
    assert get_scanned_columns(plan) == {
        "chain_id",
        "ledger_id",
        "previous_hash",
        "event_hash",
    }
    assert (
        re.search(r"hashpartitioning\(chain_id#\d+, _slice", plan)
        and "SinglePartition" not in plan
    )


def test_audit_canonicalizes_each_payload_at_most_once(stressed, sample_dir):
    assert (
        get_job_plan(audit.ledger_verifier_job, stressed, sample_dir).count(
            "EvalPython"
        )
        == 1
    )
    assert "Python" not in get_job_plan(
        audit.ledger_verifier_job, stressed, sample_dir, canonical=True
    )


def test_hash_check_has_no_shuffle(spark, sample_dir):
    assert "Exchange" not in get_job_plan(audit.ledger_hash_check, spark, sample_dir)


def test_schema_conformance_parses_once_and_pushes_down_topic_filter(spark, sample_dir):
    plan = get_job_plan(intake.schema_conformance, spark, sample_dir)
    assert plan.count("from_json") == 1 and "Python" not in plan
    assert "EqualTo(topic,raw.trade_orders)" in plan


def test_incremental_audit_pushes_down_id_filter_and_does_not_shuffle_payload(
    stressed, sample_dir, monkeypatch
):
    monkeypatch.setattr(SkewAwareWindow, "stable", lambda self, df: df)
    ledger_df, anchors_df = (
        read_table(stressed, sample_dir, table)
        for table in ("ledger_events", "ledger_anchors")
    )
    with settings(stressed, NO_AUTO_BROADCAST_CONF):
        audit_df = verify_since_anchors(ledger_df, anchors_df)
        payload_scans = [
            line
            for line in get_physical_plan(audit_df).splitlines()
            if re.search("ReadSchema.*payload", line)
        ]
        assert "payload" not in get_shuffle_schemas(audit_df)
    assert payload_scans and all(
        "GreaterThanOrEqual(ledger_id" in scan for scan in payload_scans
    )


def test_completeness_check_does_not_shuffle_payload(stressed, sample_dir):
    with settings(stressed, NO_AUTO_BROADCAST_CONF):
        shuffle_schemas = get_shuffle_schemas(
            audit.ledger_completeness(stressed, sample_dir)
        )
    assert "sent:binary" in shuffle_schemas and "payload" not in shuffle_schemas
    # A log with too few files is repartitioned across the cores before parsing, and is not shuffled again.
    assert shuffle_schemas.count("msg_value") <= 1


@pytest.mark.parametrize(
    "job", [reconciliation.status_transitions, intake.duplicate_events]
)
def test_hot_key_plans_scan_each_feed_at_most_twice(stressed, sample_dir, job):
    with settings(stressed, NO_AUTO_BROADCAST_CONF):
        plan = get_physical_plan(job(stressed, sample_dir))
    assert all(plan.count(f"{feed.table}.parquet") <= 2 for feed in FEEDS)
