"""Jobs that audit a stored ledger and investigate corruption. None of them modifies the ledger."""

from pyspark.sql import DataFrame, SparkSession

from tallystick.operators import (
    ledger_audit,
    ledger_copies,
    ledger_entries,
    ledger_forensics,
)
from tallystick.runtime import new_scratch_path
from tallystick.schemas import ANCHOR_SCHEMA, APPROVED_TOPIC
from tallystick.sources.database import configured_database
from tallystick.sources.inputs import read_table
from tallystick.sources.message_log import read_topics
from tallystick.sources.tables import AppendTable, save_version


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_events")


def ledger_verifier_job(
    spark: SparkSession,
    data_dir: str,
    canonical: bool = False,
    in_database: bool = False,
) -> DataFrame:
    """Verify the full ledger, reporting each chain as valid or identifying its first error.

    If ``in_database`` is set, read the ledger directly from the configured database.
    """
    if not in_database:
        return ledger_audit.verify_chains(_read_ledger(spark, data_dir), canonical)
    with configured_database(spark) as database:
        return ledger_audit.verify_chains(database.read(), canonical)


def ledger_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all rows whose previous hash does not match the hash of the preceding row."""
    return ledger_audit.broken_links(_read_ledger(spark, data_dir))


def ledger_hash_check(
    spark: SparkSession, data_dir: str, canonical: bool = False
) -> DataFrame:
    """List all rows whose stored hash does not match their content."""
    return ledger_audit.wrong_hashes(_read_ledger(spark, data_dir), canonical)


def ledger_envelope_check(
    spark: SparkSession, data_dir: str, chains: int = 0
) -> DataFrame:
    """Detect changes to columns not covered by a hash by comparing them with the payload.

    Set ``chains`` to the chain count if entries are distributed evenly across chains instead of one chain per customer.
    """
    return ledger_audit.find_envelope_mismatches(_read_ledger(spark, data_dir), chains)


def ledger_anchor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare saved chain heads with the ledger to detect truncated chains, missing chains and rewritten history."""
    return ledger_audit.verify_anchors(
        _read_ledger(spark, data_dir), read_table(spark, data_dir, "ledger_anchors")
    )


def ledger_incremental_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    canonical: bool = False,
) -> DataFrame:
    """Verify only the rows appended since each chain's latest anchor, and save new anchors for valid chains."""
    audit_dir = output_dir or new_scratch_path(spark, "incremental-audit")
    anchor_table = AppendTable(spark, f"{audit_dir}/ledger_anchors", ANCHOR_SCHEMA)
    anchors = read_table(spark, data_dir, "ledger_anchors").union(anchor_table.read())
    results = ledger_audit.verify_since_anchors(
        _read_ledger(spark, data_dir), anchors, canonical
    )
    saved_results = save_version(results, f"{audit_dir}/verdicts")
    valid_chains = saved_results.filter("verdict = 'CHAIN_VALID'")
    anchor_table.append(
        valid_chains.selectExpr("chain_id", "head.*", "current_timestamp() AS saved_at")
    )
    return saved_results.drop("head")


def ledger_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ledger with the approved topic to find missing, unexpected and altered entries."""
    approved_messages = read_topics(spark, data_dir, APPROVED_TOPIC)
    return ledger_entries.check_completeness(
        approved_messages, _read_ledger(spark, data_dir)
    )


def ledger_positions(
    spark: SparkSession, data_dir: str, canonical: bool = False
) -> DataFrame:
    """Rebuild each customer's net position per asset from the ledger, along with its verified portion."""
    return ledger_forensics.compute_net_positions(
        _read_ledger(spark, data_dir), canonical
    )


def ledger_forks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forks where multiple rows share a previous hash, for example after a race between two writers."""
    return ledger_forensics.find_forks(_read_ledger(spark, data_dir))


def ledger_intact_segments(
    spark: SparkSession, data_dir: str, canonical: bool = False
) -> DataFrame:
    """Split each chain into maximal valid segments to show the extent of corruption."""
    return ledger_forensics.find_intact_segments(
        _read_ledger(spark, data_dir), canonical
    )


def ledger_link_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each row's position from the hash links alone, and whether it links back to the start of its chain."""
    return ledger_forensics.traverse_hash_links(_read_ledger(spark, data_dir))


def ledger_merkle_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chain's Merkle root so that replicas can be compared."""
    return ledger_forensics.compute_merkle_roots(_read_ledger(spark, data_dir))


def ledger_copy_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ledger with a replica using Merkle trees, and report each chain's first difference."""
    return ledger_copies.compare_replicas(
        _read_ledger(spark, data_dir), read_table(spark, data_dir, "ledger_replica")
    )
