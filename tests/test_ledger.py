"""Tests for ledger auditing and tamper detection. The tampered rows are synthetic test data."""

import json
import random

import pytest

from tallystick.operators import ledger_audit, ledger_forensics
from tallystick.plans import audit, audit_sql
from tallystick.schemas import CHAIN_HEAD_SCHEMA, LEDGER_SCHEMA
from tallystick.sources.inputs import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    collect_rows,
    query_duckdb,
    read_parquet_rows,
    write_tables,
)


def build_valid_chain(chain_id: str, length: int = 5) -> list[dict]:
    entries = (
        {"chain_id": chain_id, "event_id": f"{chain_id}{n}", "payload": f'{{"n":{n}}}'}
        for n in range(length)
    )
    return [
        {**row, "ledger_id": row["entry_no"]}
        for row in brute_force.build_hash_chain(entries)
    ]


def build_tampered_chain(chain_id: str, edits: dict[int, dict | None]) -> list[dict]:
    """Build a five-row chain and apply ``edits``, keyed by ledger ID. An edit of None deletes the row."""
    return [
        row | edit
        for row in build_valid_chain(chain_id)
        if (edit := edits.get(row["ledger_id"], {})) is not None
    ]


TAMPERING_CASES = {
    "untouched": ({}, "CHAIN_VALID", None),
    "gaps in the ids": (
        {3: {"ledger_id": 7}, 4: {"ledger_id": 8}, 5: {"ledger_id": 900}},
        "CHAIN_VALID",
        None,
    ),
    "payload laid out anew": (
        {3: {"payload": '{ "\\u006e": 2 }'}},
        "CHAIN_VALID",
        None,
    ),
    "payload edited": ({3: {"payload": '{"n":2.0}'}}, "HASH_MISMATCH", 3),
    "payload cut off": ({3: {"payload": '{"n":'}}, "HASH_MISMATCH", 3),
    "hash edited": ({3: {"event_hash": "0" * 64}}, "HASH_MISMATCH", 3),
    "link edited": ({3: {"previous_hash": "0" * 64}}, "CHAIN_BROKEN", 3),
    "last link edited": ({5: {"previous_hash": None}}, "CHAIN_BROKEN", 5),
    "row removed": ({3: None}, "CHAIN_BROKEN", 4),
    "first row removed": ({1: None}, "CHAIN_BROKEN", 2),
    "rows swapped": ({2: {"ledger_id": 3}, 3: {"ledger_id": 2}}, "CHAIN_BROKEN", 2),
    "empty first link": ({1: {"previous_hash": ""}}, "CHAIN_BROKEN", 1),
    "tail lost": ({5: None}, "CHAIN_VALID", None),
    "unhashed column edited": ({3: {"event_id": "other"}}, "CHAIN_VALID", None),
}


def test_verify_chains_returns_expected_verdict_per_tampering_case(each_setup):
    session, _ = each_setup
    rows = [
        row
        for name, (edits, _, _) in TAMPERING_CASES.items()
        for row in build_tampered_chain(name, edits)
    ]
    verdicts = collect_rows(
        ledger_audit.verify_chains(create_df(session, LEDGER_SCHEMA, rows))
    )
    actual = {
        row["chain_id"]: (row["verdict"], row["fault_ledger_id"]) for row in verdicts
    }
    assert actual == {name: case[1:] for name, case in TAMPERING_CASES.items()}


def test_empty_ledger_returns_empty_verdict(spark):
    verdicts = ledger_audit.verify_chains(create_df(spark, LEDGER_SCHEMA, [])).collect()
    assert verdicts == [(None, "EMPTY", 0, None, None, None, None)]


def test_incremental_audit_anchors_only_valid_chains(spark, sample_dir, tmp_path):
    first_run = collect_rows(
        audit.ledger_incremental_audit(spark, sample_dir, str(tmp_path))
    )
    valid_chain_ids = {
        row["chain_id"] for row in first_run if row["verdict"] == "CHAIN_VALID"
    }
    chains = brute_force.chains(sample_dir)
    assert_same_rows(
        [
            brute_force.select_fields(row, *CHAIN_HEAD_SCHEMA)
            for row in read_parquet_rows(tmp_path / "ledger_anchors")
        ],
        [
            brute_force.select_fields(chains[chain_id][-1], *CHAIN_HEAD_SCHEMA)
            for chain_id in valid_chain_ids
        ],
    )
    second_run = collect_rows(
        audit.ledger_incremental_audit(spark, sample_dir, str(tmp_path))
    )
    expected = {row["chain_id"]: row["verdict"] for row in first_run} | dict.fromkeys(
        valid_chain_ids, "NO_NEW_ROWS"
    )
    assert {row["chain_id"]: row["verdict"] for row in second_run} == expected


def test_hash_link_traversal_recovers_order_of_shuffled_ids(spark):
    ids = random.Random(5).sample(range(1000), 40)
    rows = [
        {**row, "ledger_id": ledger_id}
        for row, ledger_id in zip(build_valid_chain("c", len(ids)), ids)
    ]
    traversed = collect_rows(
        ledger_forensics.traverse_hash_links(create_df(spark, LEDGER_SCHEMA, rows))
    )
    assert {row["ledger_id"]: row["depth"] for row in traversed} == {
        n: depth for depth, n in enumerate(ids)
    }
    assert {(row["root_ledger_id"], row["from_start"]) for row in traversed} == {
        (ids[0], True)
    }


def test_merkle_roots_are_independent_of_block_size(spark, awkward_dir):
    roots_df = ledger_forensics.compute_merkle_roots(
        read_table(spark, awkward_dir, "ledger_events"), levels_per_pass=2
    )
    assert_same_rows(roots_df, query_duckdb(awkward_dir, audit_sql.LEDGER_MERKLE_ROOTS))


def test_replica_diff_detects_divergence_when_concatenated_leaves_match(
    spark, tmp_path
):
    def build_chain(*hashes: str) -> list[dict]:
        return [
            {"ledger_id": i, "chain_id": "c", "event_hash": event_hash}
            for i, event_hash in enumerate(hashes)
        ]

    data_dir = write_tables(
        tmp_path,
        {
            "ledger_events": build_chain("ab", "c"),
            "ledger_replica": build_chain("a", "bc"),
        },
    )
    [row] = collect_rows(audit.ledger_copy_diff(spark, data_dir))
    assert row["own_root"] == row["replica_root"] and (
        row["finding"],
        row["first_difference"],
    ) == ("DIVERGED", 1)
