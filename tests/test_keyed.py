"""Tests for the keyed operators, including their skew handling and physical plans."""

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tallystick.operators.keyed import (
    aggregate,
    adaptive_join,
    salted_join,
    bloom_prefilter,
    top_n_per_key,
    deduplicate_events,
)
from tallystick.settings import BROADCAST_BYTES
from tests.support import get_physical_plan, collect_rows, settings


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_join_spreads_hot_key_without_aqe_or_broadcast(spark, hot_key):
    base_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    skewed_df = spark.range(900_000).selectExpr(
        "id AS seq", f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    with settings(spark, base_conf | {"spark.sql.shuffle.partitions": "32"}):
        joined_df = salted_join(
            skewed_df, aggregate(skewed_df, ["key"], copies="count(*)"), ["key"]
        )
        partitions = collect_rows(
            aggregate(
                joined_df,
                [spark_partition_id()],
                rows="count(*)",
                matched="count(copies)",
            )
        )
    assert sum(partition["rows"] for partition in partitions) == 900_000
    assert sum(partition["matched"] for partition in partitions) == (
        600_000 if hot_key == "NULL" else 900_000
    )
    assert (
        len(partitions) == 32
        and max(partition["rows"] for partition in partitions) < 900_000 / 8
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(640, True), (639, False)])
def test_adaptive_join_broadcasts_only_within_size_limit(spark, limit, is_broadcast):
    df = spark.range(100).selectExpr("id AS seq", "id % 20 AS id")
    lookup_df = spark.range(10)
    with settings(
        spark,
        {
            BROADCAST_BYTES.name: str(limit),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = adaptive_join(df, lookup_df, ["id"], "inner", salt_by="seq")
        assert ("Broadcast" in get_physical_plan(joined_df), joined_df.count()) == (
            is_broadcast,
            50,
        )


def test_salted_join_does_not_match_null_keys(spark):
    df = spark.sql("VALUES (1, NULL), (2, 'a') AS rows (id, key)")
    lookup_df = spark.sql("VALUES (NULL, 'x'), ('a', 'y') AS known (key, found)")
    assert {
        row["id"]: row["found"]
        for row in collect_rows(salted_join(df, lookup_df, ["key"]))
    } == {1: None, 2: "y"}


def test_bloom_prefilter_uses_broadcast_and_bounds_false_positives(spark):
    history_df = spark.range(1000)
    keys_df = spark.range(995, 1005)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for cell_bits, max_false_positives in ((21, 0), (1, 50)):
            filtered_df = bloom_prefilter(history_df, keys_df, cell_bits)
            ids = sorted(row["id"] for row in collect_rows(filtered_df))
            assert (
                ids[-5:] == list(range(995, 1000))
                and len(ids) - 5 <= max_false_positives
            )
            assert "BroadcastHashJoin" in get_physical_plan(
                filtered_df
            ) and "SortMergeJoin" not in get_physical_plan(filtered_df)


def test_top_n_per_key_applies_limit_before_shuffle(spark):
    df = spark.range(30_000).selectExpr("id", "id % 2 AS key")
    top_2_df = top_n_per_key(df, ["key"], [desc("id")], 2, "place")
    assert "row_number(), 2, Partial" in get_physical_plan(top_2_df)
    assert sorted(row["id"] for row in collect_rows(top_2_df)) == list(
        range(29_996, 30_000)
    )
    top_1200_rows = collect_rows(top_n_per_key(df, ["key"], ["id"], 1200, "place"))
    assert sorted((row["id"], row["place"]) for row in top_1200_rows) == [
        (n, n // 2 + 1) for n in range(2400)
    ]


def test_deduplicate_events_removes_duplicates_and_keeps_null_ids(spark):
    events_df = spark.sql(
        "VALUES (3, 'a'), (1, 'a'), (2, NULL), (4, NULL), (5, ''), (6, '') AS events (seq, event_id)"
    )
    assert sorted(
        row["seq"] for row in collect_rows(deduplicate_events(events_df))
    ) == [1, 2, 4, 5]
