"""Order validation: a schema check, then business rules in order. The first failure sets the rejection reason."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnan, lit, when

from tallystick.functions.json_members import is_absent, merge_json_objects
from tallystick.operators.keyed import aggregate
from tallystick.operators.messages import first_invalid_field, with_typed_fields
from tallystick.operators.running import running_count, with_running_measures
from tallystick.schemas import APPROVED_TOPIC, ORDER, REJECTED_TOPIC

# Tradable assets and rejection reason codes.
ALLOWED_ASSETS = ("AAPL", "MSFT", "TSLA", "NVDA", "BTC")
REASON_INVALID_SCHEMA = "schema_validation_failed"
REASON_MISSING_TRADE_ID = "missing_trade_id"
REASON_INVALID_QUANTITY = "quantity_must_be_positive"
REASON_INVALID_PRICE = "price_must_be_positive"
REASON_ASSET_NOT_ALLOWED = "asset_not_allowed"


class ValidationRule(NamedTuple):
    """A rejection reason and the predicate that is true for orders violating the rule."""

    reason: str
    broken: Column


def build_standard_rules(
    assets: Sequence[str] = ALLOWED_ASSETS,
) -> list[ValidationRule]:
    """Return the default business rules. A NaN price passes because it is not ``<= 0``."""
    return [
        ValidationRule(REASON_MISSING_TRADE_ID, expr("trade_id = ''")),
        ValidationRule(REASON_INVALID_QUANTITY, expr("quantity <= 0")),
        # The explicit NaN check prevents predicate pushdown to Parquet, whose statistics ignore NaN.
        ValidationRule(REASON_INVALID_PRICE, expr("price <= 0 AND NOT isnan(price)")),
        ValidationRule(REASON_ASSET_NOT_ALLOWED, ~col("asset").isin(*assets)),
    ]


def build_notional_limit_rule(limit: float) -> ValidationRule:
    """Return a rule that rejects orders whose notional value exceeds ``limit``, regardless of currency."""
    notional = expr("quantity * price")
    return ValidationRule(
        "notional_limit_exceeded", (notional > limit) & ~isnan(notional)
    )


def _matches_schema() -> Column:
    """Return a non-null predicate checking that a typed order has all required fields and valid enum values."""
    conditions = [
        f"{name} IS NOT NULL" for name in ORDER.members if name not in ORDER.envelope
    ]
    conditions += [
        f"{name} IN ({', '.join(map(repr, values))})"
        for name, values in ORDER.choices.items()
    ]
    return expr(" AND ".join(conditions))


def rejection_reason(
    rules: Sequence[ValidationRule] | None = None, violates_schema: Column | None = None
) -> Column:
    """Return the reason code of the first check that an order fails, or null if it is approved."""
    reason = when(
        ~_matches_schema() if violates_schema is None else violates_schema,
        REASON_INVALID_SCHEMA,
    )
    for rule in build_standard_rules() if rules is None else rules:
        reason = reason.when(rule.broken, rule.reason)
    return reason


def is_approved() -> Column:
    """Return a non-null predicate for passing the standard rules, built as a conjunction to allow pushdown."""
    predicate = _matches_schema()
    for rule in build_standard_rules():
        predicate &= ~rule.broken
    return predicate


def approved_orders(orders: DataFrame) -> DataFrame:
    """Return the typed orders that pass the standard rules."""
    return orders.filter(is_approved())


def _with_validation_status(orders: DataFrame, reason: Column) -> DataFrame:
    return orders.withColumn("rejection_reason", reason).selectExpr(
        "* EXCEPT (rejection_reason)",
        "if(rejection_reason IS NULL, 'APPROVED', 'REJECTED') AS validation_status",
        "rejection_reason",
    )


def validate_orders(
    orders: DataFrame, rules: Sequence[ValidationRule] | None = None
) -> DataFrame:
    """Add ``validation_status`` and ``rejection_reason`` to typed orders."""
    return _with_validation_status(orders, rejection_reason(rules))


def route_order_messages(
    messages: DataFrame, rules: Sequence[ValidationRule] | None = None
) -> DataFrame:
    """Validate raw order messages and route each to the approved or rejected topic.

    The payload is forwarded as received, with the validation result added. Loosely typed numbers are coerced
    only for validation, because the ledger must hash the producer's original values. ``faulty_field`` names
    the field that failed schema validation, if any; it is not part of the payload.
    """
    orders = with_typed_fields(messages, ORDER.members).withColumn(
        "faulty_field", first_invalid_field(ORDER)
    )
    result_json = "to_json(struct(validation_status, rejection_reason), map('ignoreNullFields', 'true'))"
    enriched_payload = when(
        expr("doc IS NOT NULL"), merge_json_objects("msg_value", "verdict")
    )
    validated_orders = _with_validation_status(
        orders, rejection_reason(rules, col("faulty_field").isNotNull())
    )
    return validated_orders.selectExpr("*", f"{result_json} AS verdict").select(
        "seq",
        expr(
            f"if(rejection_reason IS NULL, '{APPROVED_TOPIC}', '{REJECTED_TOPIC}') AS topic"
        ),
        expr(f"if({is_absent('trade_id')}, 'unknown', trade_id) AS msg_key"),
        coalesce(enriched_payload, "msg_value").alias("msg_value"),
        "arrived_at",
        "validation_status",
        "rejection_reason",
        "faulty_field",
    )


def compare_rules(
    orders: DataFrame,
    current: Sequence[ValidationRule],
    proposed: Sequence[ValidationRule],
) -> DataFrame:
    """Count orders and customers for each pair of outcomes under the current and proposed rules."""
    outcome_cols = [
        coalesce(rejection_reason(rules), lit("APPROVED")).alias(name)
        for name, rules in (
            ("current_outcome", current),
            ("proposed_outcome", proposed),
        )
    ]
    return aggregate(
        orders,
        outcome_cols,
        order_count="count(*)",
        customers="count(DISTINCT customer_id)",
    )


def summarize_customer_rejections(orders: DataFrame) -> DataFrame:
    """Return each customer's rejection counts by reason, rejection rate and longest run of consecutive rejections."""
    reason_by_column = {
        "bad_schema": REASON_INVALID_SCHEMA,
        "bad_trade_id": REASON_MISSING_TRADE_ID,
        "bad_quantity": REASON_INVALID_QUANTITY,
        "bad_price": REASON_INVALID_PRICE,
        "bad_asset": REASON_ASSET_NOT_ALLOWED,
    }
    validated_orders = orders.filter("customer_id IS NOT NULL").withColumn(
        "reason", rejection_reason()
    )
    # Gaps and islands: rejections are in the same run if and only if they have the same number of prior approvals.
    orders_with_run = with_running_measures(
        validated_orders,
        ["customer_id"],
        ["seq"],
        run_no=running_count("reason IS NULL"),
    )
    runs = aggregate(
        orders_with_run,
        ["customer_id", "run_no"],
        orders="count(*)",
        rejected="count(reason)",
        **{
            name: f"count_if(reason = '{code}')"
            for name, code in reason_by_column.items()
        },
    )
    return aggregate(
        runs,
        ["customer_id"],
        order_count="sum(orders)",
        **{name: f"sum({name})" for name in reason_by_column},
        rejection_rate="sum(rejected) / sum(orders)",
        longest_rejected_run="max(rejected)",
    )
