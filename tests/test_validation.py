"""Tests for order validation. Each case overrides fields of a single valid order."""

import json

from pyspark.sql.functions import col

from tallystick.operators.validation import (
    ValidationRule,
    approved_orders,
    route_order_messages,
    build_standard_rules,
)
from tallystick.plans import intake
from tallystick.schemas import MESSAGE_SCHEMA, ORDER
from tallystick.sources.inputs import read_table
from tests.support import (
    at,
    create_df,
    read_input_rows,
    collect_rows,
    read_parquet_rows,
    write_tables,
)

VALID_ORDER = {
    "trade_id": "T",
    "customer_id": "C",
    "asset": "BTC",
    "side": "BUY",
    "quantity": 1,
    "price": 2.5,
}
MISSING = object()
SCHEMA_FAILURE_REASON = "schema_validation_failed"


def route_modified_orders(spark, overrides: list[dict], rules=None) -> list[dict]:
    orders = (
        {
            name: value
            for name, value in (VALID_ORDER | override).items()
            if value is not MISSING
        }
        for override in overrides
    )
    messages_df = create_df(
        spark,
        MESSAGE_SCHEMA,
        ({"seq": n, "msg_value": json.dumps(order)} for n, order in enumerate(orders)),
    )
    return sorted(
        collect_rows(route_order_messages(messages_df, rules)),
        key=lambda row: row["seq"],
    )


def test_rejection_reason_is_first_failed_rule(spark):
    cases = [
        ({}, None, "T"),
        ({"trade_id": MISSING}, SCHEMA_FAILURE_REASON, "unknown"),
        ({"trade_id": None}, SCHEMA_FAILURE_REASON, None),
        ({"trade_id": 5}, SCHEMA_FAILURE_REASON, None),
        ({"trade_id": "", "quantity": 0}, "missing_trade_id", ""),
        ({"trade_id": " "}, None, " "),
        ({"side": "buy"}, SCHEMA_FAILURE_REASON, "T"),
        ({"customer_id": 5}, SCHEMA_FAILURE_REASON, "T"),
        ({"quantity": 10.5}, SCHEMA_FAILURE_REASON, "T"),
        ({"currency": None}, SCHEMA_FAILURE_REASON, "T"),
        ({"quantity": True, "event_timestamp": "soon"}, None, "T"),
        (
            {"quantity": -5, "price": 0, "asset": "UNKNOWN"},
            "quantity_must_be_positive",
            "T",
        ),
        ({"price": -0.0, "asset": "UNKNOWN"}, "price_must_be_positive", "T"),
        ({"price": float("nan")}, None, "T"),
        ({"asset": "aapl"}, "asset_not_allowed", "T"),
    ]
    results = route_modified_orders(spark, [override for override, _, _ in cases])
    assert [(row["rejection_reason"], row["msg_key"]) for row in results] == [
        case[1:] for case in cases
    ]


def test_routing_preserves_payload_and_sets_only_validation_fields(spark):
    loosely_typed = {"quantity": "10", "routing": {"legs": [1.0, None]}}
    spoofed_approval = {"asset": "X", "validation_status": "APPROVED"}
    rejected = {"validation_status": "REJECTED"}
    assert [
        json.loads(row["msg_value"])
        for row in route_modified_orders(
            spark,
            [loosely_typed, spoofed_approval, dict.fromkeys(VALID_ORDER, MISSING)],
        )
    ] == [
        VALID_ORDER | loosely_typed | {"validation_status": "APPROVED"},
        VALID_ORDER
        | spoofed_approval
        | rejected
        | {"rejection_reason": "asset_not_allowed"},
        rejected | {"rejection_reason": SCHEMA_FAILURE_REASON},
    ]


def test_rules_and_asset_allowlist_are_configurable(spark):
    rules = [
        ValidationRule("no_selling", col("side") == "SELL"),
        *build_standard_rules(assets=["GOLD"]),
    ]
    results = route_modified_orders(
        spark, [{"asset": "GOLD"}, {"side": "SELL", "quantity": 0}, {}], rules
    )
    assert [row["rejection_reason"] for row in results] == [
        None,
        "no_selling",
        "asset_not_allowed",
    ]


def test_parquet_statistics_pruning_does_not_drop_nan_price(spark, tmp_path):
    orders = [
        VALID_ORDER | {"seq": n, "price": price, "arrived_at": at()}
        for n, price in enumerate([-1.0, float("nan")])
    ]
    orders_df = read_table(
        spark, write_tables(tmp_path, {ORDER.table: orders}), ORDER.table
    )
    assert [row["seq"] for row in collect_rows(approved_orders(orders_df))] == [1]


def test_each_typed_order_is_written_to_exactly_one_table(spark, awkward_dir, tmp_path):
    intake.order_validation(spark, awkward_dir, str(tmp_path))
    approved, rejected = (
        read_parquet_rows(tmp_path / f"{status}_orders/version=0")
        for status in ("approved", "rejected")
    )
    assert list(approved[0]) == [*ORDER.columns, "validation_status"]
    assert all(
        row["validation_status"] == "REJECTED" and row["rejection_reason"]
        for row in rejected
    )
    all_orders = read_input_rows(awkward_dir, ORDER.table)
    assert sorted(row["seq"] for row in approved + rejected) == [
        row["seq"] for row in all_orders
    ]
