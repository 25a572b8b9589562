"""Incremental ledger audit: verifies rows as they are appended, without rereading earlier rows."""

from pyspark.sql import DataFrame, SparkSession

from tallystick.operators.keyed import aggregate, salted_join
from tallystick.operators.ledger_audit import (
    FAULT_FIELDS,
    build_chain_ordering,
    with_fault,
    with_hash_check,
    with_link_check,
)
from tallystick.runtime import cached, run_concurrently
from tallystick.schemas import to_ddl
from tallystick.sources.tables import AppendTable, KeyedTable
from tallystick.streaming.ordering import OrderingSpec, handle_late_rows
from tallystick.streaming.runner import AVAILABLE_NOW, StreamingJob, Pace

_ALERT_SCHEMA = {
    "chain_id": "string",
    **FAULT_FIELDS,
    "link_broken": "boolean",
    "hash_wrong": "boolean",
}
_PROGRESS_SCHEMA = {
    "chain_id": "string",
    "verdict": "string",
    "row_count": "bigint",
    "broken_links": "bigint",
    "wrong_hashes": "bigint",
    "fault": f"struct<{to_ddl(FAULT_FIELDS)}>",
    "head_hash": "string",
    "head_ledger_id": "bigint",
}

# Ledger ids may be assigned per chain, so a row can only be identified as late against its own chain's head.
_ID_ORDER = OrderingSpec("ledger_id", ("chain_id", "ledger_id"), is_strict=False)
_IS_LATE = "coalesce(ledger_id <= head_ledger_id, false)"


class LedgerAuditor(StreamingJob):
    """Verifies ledger rows in id order, writes an alert for each invalid row and maintains each chain's verdict."""

    name = "auditor"

    def __init__(self, spark: SparkSession, output_dir: str, canonical: bool = False):
        super().__init__(spark, output_dir)
        self.alerts = AppendTable(spark, f"{output_dir}/ledger_alerts", _ALERT_SCHEMA)
        self.chains = KeyedTable(
            spark, f"{output_dir}/audited_chains", _PROGRESS_SCHEMA, ["chain_id"]
        )
        self._canonical = canonical

    def run(self, ledger_df: DataFrame, trigger: Pace = AVAILABLE_NOW) -> None:
        self.consume_in_order(
            ledger_df,
            _ID_ORDER,
            lambda chunk: self.step(chunk.rows, chunk.number, trigger.skip_late),
            trigger,
        )

    def step(self, batch_df: DataFrame, batch_id: int, skip_late: bool = False) -> None:
        state_df = self.chains.read(
            before=batch_id, matching=batch_df.selectExpr("chain_id")
        )
        hash_checked_df = with_hash_check(batch_df, self._canonical)
        heads_df = state_df.selectExpr("chain_id", "head_hash", "head_ledger_id")
        ordering = build_chain_ordering(batch_df)
        joined_df = salted_join(
            hash_checked_df,
            heads_df,
            ["chain_id"],
            salt_by="ledger_id",
            cuts=ordering.cuts,
        )
        if batch_id:
            ids_df = batch_df.select("chain_id", "ledger_id", "event_id")
            late_df = salted_join(
                ids_df, heads_df, ["chain_id"], salt_by="ledger_id", cuts=ordering.cuts
            ).filter(_IS_LATE)
            handle_late_rows(
                late_df,
                _ID_ORDER.identity,
                self.folder if skip_late else None,
                batch_id,
            )
        audited_df = with_fault(
            with_link_check(joined_df.filter(f"NOT {_IS_LATE}"), ordering, "head_hash")
        ).selectExpr(
            "chain_id", "ledger_id", "event_hash", "link_broken", "hash_wrong", "fault"
        )
        with cached(audited_df):
            alerts_df = audited_df.filter("fault IS NOT NULL").selectExpr(
                "chain_id", "fault.*", "link_broken", "hash_wrong"
            )
            run_concurrently(
                self.spark,
                lambda: self.alerts.append(alerts_df, batch_id),
                lambda: self.chains.upsert(
                    _update_chain_progress(audited_df, state_df), batch_id
                ),
            )


def _update_chain_progress(audited_df: DataFrame, state_df: DataFrame) -> DataFrame:
    increments_df = audited_df.selectExpr(
        "chain_id",
        "1L AS row_count",
        "bigint(link_broken) AS broken_links",
        "bigint(hash_wrong) AS wrong_hashes",
        "fault",
        "event_hash AS head_hash",
        "ledger_id AS head_ledger_id",
    )
    return aggregate(
        increments_df.unionByName(state_df, allowMissingColumns=True),
        ["chain_id"],
        verdict="coalesce(min(fault).kind, 'CHAIN_VALID')",
        row_count="sum(row_count)",
        broken_links="sum(broken_links)",
        wrong_hashes="sum(wrong_hashes)",
        fault="min(fault)",
        head_hash="max_by(head_hash, head_ledger_id)",
        head_ledger_id="max(head_ledger_id)",
    )
