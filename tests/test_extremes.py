"""Test that individual malformed or extreme rows do not fail a job. All rows here are synthetic."""

import json

import pytest

from tallystick.functions.canonical import with_canonical_json
from tallystick.operators import log_health, messages
from tallystick.plans import breaks, reports
from tallystick.schemas import FEEDS, MESSAGE_SCHEMA
from tallystick.streaming.ledger_writer import LedgerWriter
from tests.awkward_data import generate_edge_case_tables
from tests.expected import JOBS, assert_matches_reference
from tests.support import at, create_df, collect_rows, write_tables

MAX_BIGINT = 2**63 - 1


def test_invalid_utf8_marks_message_as_malformed(spark, tmp_path):
    valid_payload = b'{"event_id": "e", "customer_id": "c", "note": "\xc3\xa9"}'
    payloads = [valid_payload.replace(b"\xa9", b""), valid_payload]
    log_df = spark.createDataFrame(
        list(enumerate(payloads)), "seq bigint, raw binary"
    ).selectExpr(
        "seq",
        "'t' AS topic",
        "'k' AS msg_key",
        "string(raw) AS msg_value",
        "timestamp_seconds(0) AS arrived_at",
    )
    writer = LedgerWriter(spark, str(tmp_path))
    writer.step(log_df, 0)
    assert writer.quarantine.read().select("seq", "problem").collect() == [
        (0, "MALFORMED")
    ]
    assert writer.ledger.read().select("seq").collect() == [(1,)]
    assert with_canonical_json(log_df, "msg_value", "form").filter(
        "form IS NULL"
    ).select("seq").collect() == [(0,)]
    assert {
        row["messages"]
        for row in collect_rows(log_health.profile_message_fields(log_df))
    } == {1}


def test_decodes_very_wide_and_deeply_nested_messages(spark):
    wide_json = json.dumps({f"m{n}": n for n in range(100_000)} | {"trade_id": "last"})
    payloads = [
        wide_json,
        wide_json[:-1],
        wide_json.replace("m7", "é"),
        '{"trade_id": "deep", "a": ' + "[" * 5000 + "]" * 5000 + "}",
    ]
    long_key_json = json.dumps({"n" * 60_000: [1], "trade_id": "lé\n"})
    nested_json = '{"a":' * 20_000 + "1" + "}" * 20_000
    payloads += [
        long_key_json,
        long_key_json[:-1],
        payloads[3].replace("[]", "[}"),
        f'{{"trade_id": {nested_json}, "trade_id": ""}}',
    ]
    log_df = create_df(
        spark,
        MESSAGE_SCHEMA,
        ({"seq": seq, "msg_value": payload} for seq, payload in enumerate(payloads)),
    )
    decoded_df = messages.decode(log_df, {"trade_id": "string"}).select(
        "seq", "trade_id"
    )
    assert dict(decoded_df.collect()) == {
        0: "last",
        1: None,
        2: "last",
        3: "deep",
        4: "lé\n",
        5: None,
        6: None,
        7: "",
    }


def test_bigint_overflow_nulls_only_the_affected_sum(spark, tmp_path):
    common_fields = {
        "trade_id": "T",
        "customer_id": "C",
        "price": 1.0,
        "arrived_at": at(),
    }
    order_specs = [
        ("BTC", "BUY", MAX_BIGINT),
        ("BTC", "BUY", MAX_BIGINT),
        ("BTC", "SELL", MAX_BIGINT),
        ("AAPL", "BUY", 1),
    ]
    orders = [
        dict(
            common_fields,
            seq=seq,
            asset=asset,
            side=side,
            quantity=quantity,
            event_timestamp=at().isoformat(),
        )
        for seq, (asset, side, quantity) in enumerate(order_specs)
    ]
    data_dir = write_tables(tmp_path, {"trade_orders": orders, "trade_executions": []})
    for result_df, column in (
        (reports.top_customers(spark, data_dir), "quantity"),
        (reports.volume_rollup(spark, data_dir).filter("level = 'asset'"), "quantity"),
        (breaks.fill_reconciliation(spark, data_dir), "ordered_quantity"),
    ):
        assert dict(result_df.select("asset", column).collect()) == {
            "BTC": None,
            "AAPL": 1,
        }
    assert {
        row["fill_status"]
        for row in collect_rows(breaks.fill_reconciliation(spark, data_dir))
    } == {"UNFILLED"}
    positions_df = reports.customer_daily_positions(spark, data_dir).filter(
        "asset = 'BTC'"
    )
    assert positions_df.select("bought", "sold", "net_position").collect() == [
        (None, MAX_BIGINT, MAX_BIGINT)
    ]


@pytest.fixture(scope="module")
def far_apart_dir(tmp_path_factory) -> str:
    """Write the edge-case feeds with ``seq`` spanning the full bigint range and event times in the far past and future."""
    tables = generate_edge_case_tables()
    timestamps = [
        "0001-01-02T00:00:00Z",
        "1582-10-10T12:00:00",
        "1969-12-31T23:59:59.999999Z",
        "9999-12-30T00:00:00Z",
    ]
    for feed in FEEDS:
        rows = tables[feed.table]
        for index, row in enumerate(rows):
            row["seq"] *= MAX_BIGINT // 1000
            if index % 7 == 0:
                row[feed.time_column] = timestamps[index % len(timestamps)]
        rows[0]["seq"], rows[1]["seq"] = -MAX_BIGINT - 1, MAX_BIGINT
    return write_tables(tmp_path_factory.mktemp("far-apart"), tables)


@pytest.mark.parametrize(
    "name",
    [
        "approved_trade_facts",
        "customer_daily_positions",
        "execution_match",
        "execution_price_bars",
        "reconciliation_changelog",
        "stage_latency",
        "stream_customer_sessions",
        "stream_reconciliation_expiry",
        "stream_settlement_deadlines",
        "stream_sliding_volume",
    ],
)
def test_extreme_sequence_numbers_and_timestamps(
    overlapped, stressed, far_apart_dir, name
):
    overlapped(
        lambda name: assert_matches_reference(
            name, JOBS[name](stressed, far_apart_dir), far_apart_dir
        )
    )
