"""Tests for message normalization, publishing and sequence number assignment."""

import json
from collections import Counter
from operator import itemgetter

from tallystick.files import JsonMetadataLog
from tallystick.plans import intake, services
from tallystick.schemas import FEEDS, MESSAGE_SCHEMA, RESULT_SCHEMA
from tallystick.sources.message_log import FileLog, KafkaLog, to_kafka_records
from tests.brute_force import (
    group_rows,
    select_fields,
    reconciliation_job,
    schema_conformance,
)
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    read_input_rows,
    collect_rows,
    read_parquet_rows,
    write_tables,
)


def test_published_messages_round_trip_to_source_rows(each_setup, tmp_path):
    session, data_dir = each_setup
    published = {
        (r["topic"], r["seq"]): r
        for r in collect_rows(intake.keyed_publish(session, data_dir, str(tmp_path)))
    }
    optional_fields = {
        "event_id",
        "event_type",
        "source_network",
        "currency",
        *(feed.time_column for feed in FEEDS),
    }
    for feed in FEEDS:
        rows = read_input_rows(data_dir, feed.table)
        for row in rows:
            message = published.pop((feed.topic, row["seq"]))
            body = json.loads(message["msg_value"])
            body |= {
                name: float(body[name])
                for name in body
                if "price" in name and body[name] is not None
            }
            expected = {
                name: row[name]
                for name in feed.members
                if row[name] is not None or name not in optional_fields
            }
            assert json.dumps(body, sort_keys=True) == json.dumps(
                expected, sort_keys=True
            )
            assert (message["msg_key"], message["members"]) == (
                row["trade_id"],
                len(expected),
            )
            assert "\n" not in message["msg_value"]
        files = sorted(
            tmp_path.glob(f"topic_messages/version=0/topic={feed.topic}/part-*")
        )
        assert [row["seq"] for path in files for row in read_parquet_rows(path)] == [
            row["seq"] for row in rows
        ]
    assert not published


def test_published_orders_validate_the_same_as_typed_rows(spark, awkward_dir, tmp_path):
    intake.keyed_publish(spark, awkward_dir, str(tmp_path))
    validation_columns = ("seq", "validation_status", "rejection_reason")
    expected = collect_rows(
        intake.order_validation(spark, awkward_dir).select(*validation_columns)
    )
    assert_same_rows(
        services.order_validator_job(spark, str(tmp_path)).select(*validation_columns),
        expected,
    )


def test_normalization_fills_only_nulls_and_is_deterministic(spark, each_setup):
    session, data_dir = each_setup
    events = collect_rows(intake.event_normalize(session, data_dir))
    assert_same_rows(intake.event_normalize(spark, data_dir), events)
    generated_ids = {
        (row["stage"], row["seq"]): row["event_id"]
        for row in events
        if row["id_generated"]
    }
    id_counts = Counter(row["event_id"] for row in events)
    assert generated_ids and all(
        event_id and id_counts[event_id] == 1 for event_id in generated_ids.values()
    )

    event_types = (
        "trade_order_created",
        "trade_execution_created",
        "settlement_event_created",
        "custody_event_created",
    )
    networks = (
        "bank_network",
        "exchange_network",
        "settlement_network",
        "custody_network",
    )
    expected = []
    for feed, event_type, network in zip(FEEDS, event_types, networks):
        for row in read_input_rows(data_dir, feed.table):
            defaults = {
                "stage": feed.stage,
                "event_id": generated_ids.get((feed.stage, row["seq"])),
                "id_generated": row["event_id"] is None,
                "event_type": event_type,
                "source_network": network,
                "currency": "USD" if feed.stage == "order" else None,
                feed.time_column: row["arrived_at"].isoformat(timespec="microseconds"),
            }
            filled = defaults | {
                name: value for name, value in row.items() if value is not None
            }
            expected.append(
                select_fields(
                    filled | {"timestamp_text": filled[feed.time_column]}, *events[0]
                )
            )
    assert_same_rows(events, expected)


def test_kafka_records_are_assigned_seq_in_broker_order(stressed, tmp_path):
    schema = {
        "timestamp": "timestamp",
        "topic": "string",
        "partition": "bigint",
        "offset": "bigint",
        "text": "string",
    }
    positions = [(at(seconds=n // 9), "ab"[n % 2], n % 3, n) for n in range(60)]
    records_df = create_df(
        stressed, schema, (dict(zip(schema, (*pos, f"é{pos[3]}"))) for pos in positions)
    )
    records_df = records_df.selectExpr(
        "*", "binary(NULL) AS key", "binary(text) AS value"
    )
    log = KafkaLog("broker.invalid:9092")
    seq_log = JsonMetadataLog(stressed, str(tmp_path))
    with log.as_messages(records_df, 0, seq_log) as first_df, log.as_messages(
        records_df, 1, seq_log
    ) as second_df:
        first_rows, second_rows = (
            sorted(collect_rows(df), key=lambda row: row["seq"])
            for df in (first_df, second_df)
        )
    assert list(first_rows[0]) == [*MESSAGE_SCHEMA, "source", "is_wanted"]
    assert [row["msg_value"] for row in first_rows] == [
        f"é{pos[3]}" for pos in sorted(positions)
    ]
    assert [row["seq"] for row in first_rows + second_rows] == list(
        range(1, 2 * len(positions) + 1)
    )


def test_kafka_reads_from_earliest_offset_and_writes_in_seq_order_per_key(spark):
    log = KafkaLog("broker.invalid:9092", {"maxOffsetsPerTrigger": "1000"})
    assert log.connector_options(["a", "b"]) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "startingOffsets": "earliest",
        "subscribe": "a,b",
        "maxOffsetsPerTrigger": "1000",
    }
    messages = (
        {"seq": -n, "topic": "a", "msg_key": "xy"[n % 2], "msg_value": str(n)}
        for n in range(20)
    )
    records = collect_rows(to_kafka_records(create_df(spark, MESSAGE_SCHEMA, messages)))
    assert [int(row["value"]) for row in records if row["key"] == "x"] == list(
        range(18, -1, -2)
    )


def test_reconciliation_job_consumes_kafka_records_and_publishes_results(
    spark, sample_dir
):
    published = []

    class FakeKafkaLog(KafkaLog):
        """Fake Kafka connector that streams from files and publishes to a list."""

        def stream(self, spark, topics, files_per_batch=None):
            stream_df = FileLog(f"{sample_dir}/topic_messages.parquet").stream(
                spark, topics
            )
            metadata_exprs = (
                "topic",
                "0 AS partition",
                "seq AS offset",
                "timestamp_micros(seq) AS timestamp",
            )
            return stream_df.selectExpr(
                "binary(msg_key) AS key", "binary(msg_value) AS value", *metadata_exprs
            )

        def publish(self, messages):
            published.extend(collect_rows(to_kafka_records(messages)))

    services.reconciliation_job(
        spark, sample_dir, log=FakeKafkaLog("broker.invalid:9092")
    )
    expected = (
        select_fields(row, *RESULT_SCHEMA) for row in reconciliation_job(sample_dir)
    )
    by_trade = itemgetter("trade_id")
    assert group_rows(
        (json.loads(record["value"]) for record in published), by_trade
    ) == group_rows(expected, by_trade)


def test_feeds_can_be_published_to_kafka(spark, awkward_dir):
    published = []

    class FakeKafkaLog(KafkaLog):
        """Fake Kafka connector that publishes to a list."""

        def publish(self, messages):
            published.extend(collect_rows(to_kafka_records(messages)))

    messages_df = intake.keyed_publish(
        spark, awkward_dir, target=FakeKafkaLog("broker.invalid:9092")
    )
    assert_same_rows(
        messages_df.selectExpr("topic", "msg_key AS key", "msg_value AS value"),
        published,
    )


def test_rejected_orders_record_a_field_that_violates_the_schema(
    spark, awkward_dir, tmp_path
):
    services.order_validator_job(spark, awkward_dir, str(tmp_path))
    rejected = read_parquet_rows(tmp_path / "rejected.trade_orders")
    reported_fields = {
        row["seq"]: row["faulty_field"] for row in rejected if row["faulty_field"]
    }
    violations = {(row["seq"], row["field"]) for row in schema_conformance(awkward_dir)}
    assert reported_fields.items() <= violations and reported_fields.keys() == {
        seq for seq, _ in violations
    }


def test_archive_preserves_empty_topic_name(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        {"topic_messages": [{"seq": 1, "topic": "", "arrived_at": at()}]},
    )
    archive_dir = f"{tmp_path}/out"
    for result_df in (
        services.topic_fanout(spark, data_dir, archive_dir),
        intake.topic_scan(spark, archive_dir),
    ):
        assert [row["topic"] for row in collect_rows(result_df)] == [""]
