"""Conversion between JSON messages and typed rows: schema validation, decoding and encoding."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from tallystick.functions.json_members import (
    is_absent,
    is_null,
    merge_json_objects,
    members,
    with_json_members,
)
from tallystick.functions.times import event_time
from tallystick.schemas import MESSAGE_SCHEMA, RESULT_SCHEMA, RESULTS_TOPIC, Feed

QUARANTINE_SCHEMA = {**MESSAGE_SCHEMA, "problem": "string"}


def with_typed_fields(messages: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    """Add the parsed message as ``doc``, and a typed column for each field in ``field_types``."""
    return with_json_members(messages, "msg_value", field_types).withColumns(
        members(field_types)
    )


def _is_sound(feed: Feed, field: str) -> str:
    """Return a SQL predicate over ``with_typed_fields`` output: whether a field matches the feed's schema. Never null."""
    if field in feed.choices:
        return f"({field} IN {feed.choices[field]}) IS TRUE"
    if field in feed.nullable:
        return f"({field} IS NOT NULL OR {is_absent(field)} OR {is_null(field)})"
    if field in feed.envelope:
        return f"({field} IS NOT NULL OR {is_absent(field)})"
    return f"{field} IS NOT NULL"


def violates_schema(feed: Feed) -> Column:
    """Return whether a message from ``with_typed_fields`` is not a JSON object or has an invalid field."""
    return ~expr(" AND ".join(_is_sound(feed, name) for name in feed.members))


def first_invalid_field(feed: Feed) -> Column:
    """Return the first invalid field of a ``with_typed_fields`` message: ``$`` for a non-object, null if valid."""
    when_clauses = " ".join(
        f"WHEN NOT ({_is_sound(feed, name)}) THEN '{name}'" for name in feed.members
    )
    return expr(f"CASE WHEN doc IS NULL THEN '$' {when_clauses} END")


def find_schema_violations(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per message and field that violates the feed's schema. The field is ``$`` for a non-object."""
    error_exprs = {
        name: f"""CASE WHEN doc IS NULL OR {_is_sound(feed, name)} THEN NULL
            WHEN {is_absent(name)} THEN 'MISSING' WHEN {is_null(name)} THEN 'NULL_VALUE'
            WHEN {name} IS NULL THEN 'WRONG_TYPE' ELSE 'BAD_VALUE' END"""
        for name in feed.members
    }
    error_exprs["$"] = "if(doc IS NULL, 'MALFORMED', NULL)"
    error_structs = ", ".join(
        f"struct('{name}' AS field, {sql} AS problem)"
        for name, sql in error_exprs.items()
    )
    invalid_messages = with_typed_fields(messages, feed.members).filter(
        violates_schema(feed)
    )
    return invalid_messages.selectExpr(
        "seq",
        f"inline(filter(array({error_structs}), found -> found.problem IS NOT NULL))",
    )


def _with_error_code(
    parsed: DataFrame, error_code: Column, keep_text: bool
) -> DataFrame:
    flagged = parsed.withColumn("problem", error_code).drop("doc")
    return (
        flagged
        if keep_text
        else flagged.withColumn("msg_value", expr("nvl2(problem, msg_value, NULL)"))
    )


def decode(
    messages: DataFrame,
    field_types: Mapping[str, str],
    required: Sequence[str] = (),
    keep_text: bool = False,
) -> DataFrame:
    """Add the given fields as typed columns, and an error code in ``problem`` for invalid messages.

    A message is invalid if it is not a JSON object or any ``required`` field decodes to null. Unless
    ``keep_text`` is set, only invalid messages keep their ``msg_value``, which makes the result cheap to cache.
    """
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN 'NO_{name.upper()}'" for name in required
    )
    error_code = expr(f"CASE WHEN doc IS NULL THEN 'MALFORMED' {null_checks} END")
    return _with_error_code(
        with_typed_fields(messages, field_types), error_code, keep_text
    )


def decode_events(messages: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Decode the feeds' fields like ``decode``, validating each message against the schema of its topic.

    ``problem`` is MALFORMED for a non-object, INVALID for a schema violation, and otherwise null.
    """
    field_types = {
        name: data_type for feed in feeds for name, data_type in feed.members.items()
    }
    error_code = when(expr("doc IS NULL"), "MALFORMED")
    for feed in feeds:
        error_code = error_code.when(
            (col("topic") == feed.topic) & violates_schema(feed), "INVALID"
        )
    return _with_error_code(
        with_typed_fields(messages, field_types), error_code, keep_text=False
    )


def filter_valid_messages(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that have no error code."""
    return decoded.filter("problem IS NULL")


def filter_quarantined_messages(decoded: DataFrame) -> DataFrame:
    """Return the invalid messages in their raw form, with their error code."""
    return decoded.filter("problem IS NOT NULL").selectExpr(*QUARANTINE_SCHEMA)


def select_feed_events(decoded: DataFrame, feed: Feed) -> DataFrame:
    """Select one feed's valid messages from ``decode_events`` output, with its columns and ``event_time``."""
    feed_messages = filter_valid_messages(decoded).filter(col("topic") == feed.topic)
    return feed_messages.selectExpr(*feed.columns).withColumn(
        "event_time", event_time(feed.time_column)
    )


def encode_events(events: DataFrame, feed: Feed) -> DataFrame:
    """Encode a feed's events as messages keyed by trade id, with each message's field count in ``members``.

    Null envelope fields are omitted so that the consumer's defaults apply; other nulls are written explicitly.
    """
    body_fields = [name for name in feed.members if name not in feed.envelope]
    envelope_sql = ", ".join(feed.envelope)
    serialized = events.selectExpr(
        "seq",
        f"'{feed.topic}' AS topic",
        "trade_id AS msg_key",
        "arrived_at",
        f"to_json(struct({', '.join(body_fields)}), map('ignoreNullFields', 'false')) AS body",
        f"to_json(struct({envelope_sql}), map('ignoreNullFields', 'true')) AS envelope",
        f"{len(body_fields)} + {' + '.join(f'int({name} IS NOT NULL)' for name in feed.envelope)} AS members",
    )
    return serialized.withColumn(
        "msg_value", merge_json_objects("body", "envelope")
    ).selectExpr(*MESSAGE_SCHEMA, "members")


def encode_results(results: DataFrame) -> DataFrame:
    """Add message columns to reconciliation results, keyed by trade id and with nulls written explicitly."""
    return results.selectExpr(
        "*",
        f"'{RESULTS_TOPIC}' AS topic",
        "trade_id AS msg_key",
        f"to_json(struct({', '.join(RESULT_SCHEMA)}), map('ignoreNullFields', 'false')) AS msg_value",
    )
