"""Estimates stay within their documented error bounds, including when the input exceeds sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from tallystick.operators import sketches
from tallystick.plans import estimates
from tallystick.schemas import FEEDS, Feeds
from tallystick.sources.tables import save_version
from tests import brute_force
from tests.support import at, read_input_rows, collect_rows


def test_active_counts(each_setup, tmp_path):
    session, data_dir = each_setup
    orders_by_day = brute_force.group_rows(
        read_input_rows(data_dir, "trade_orders"), lambda row: row["arrived_at"].date()
    )

    def expected_distinct_count(column: str, end_date, days: int):
        rows = [
            row
            for day, rows in orders_by_day.items()
            if 0 <= (end_date - day).days < days
            for row in rows
        ]
        return pytest.approx(
            len({row[column] for row in rows} - {None}), rel=0.05, abs=2
        )

    result = collect_rows(
        estimates.approx_active_counts(session, data_dir, str(tmp_path))
    )
    assert {row["day"]: row["order_count"] for row in result} == {
        day: len(rows) for day, rows in orders_by_day.items()
    }
    for row in result:
        for period, days in (("day", 1), ("week", 7)):
            assert row[f"{period}_trades"] == expected_distinct_count(
                "trade_id", row["day"], days
            )
            assert row[f"{period}_customers"] == expected_distinct_count(
                "customer_id", row["day"], days
            )
    sketches_df = session.read.parquet(str(tmp_path / "daily_sketches"))
    end_date = at(days=3).date()
    assert sketches.estimate_activity_between(
        sketches_df, at(days=1).date(), end_date
    ).first().trades == expected_distinct_count("trade_id", end_date, 3)


def test_lag_quantiles(each_setup):
    session, data_dir = each_setup
    lags_by_stage_and_day = defaultdict(list)
    for feed in FEEDS:
        for row in read_input_rows(data_dir, feed.table):
            if event_time := brute_force.instant(row[feed.time_column]):
                lag = (row["arrived_at"] - event_time) // timedelta(microseconds=1)
                lags_by_stage_and_day[feed.stage, row["arrived_at"].date()].append(lag)
    for row in collect_rows(estimates.approx_lag_quantiles(session, data_dir)):
        lags = sorted(lags_by_stage_and_day.pop((row["stage"], row["day"])))
        assert row["event_count"] == len(lags)
        for percent in (50, 90, 99):
            value = row[f"p{percent}_micros"]
            ranks = range(bisect_left(lags, value) + 1, bisect_right(lags, value) + 1)
            assert (
                min(abs(rank - percent / 100 * len(lags)) for rank in ranks)
                <= 0.002 * len(lags) + 1
            )
    assert not lags_by_stage_and_day


def assert_hot_keys(result: list[dict], exact_counts: Counter) -> None:
    topic_totals = Counter()
    for (topic, _), count in exact_counts.items():
        topic_totals[topic] += count
    reported = {(row["topic"], row["msg_key"]): row for row in result}
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.004 * topic_totals[key[0]]
    } <= reported.keys()
    for key, row in reported.items():
        assert row["topic_total"] == topic_totals[key[0]]
        assert (
            abs(row["estimated_messages"] - exact_counts[key])
            <= 0.002 * row["topic_total"]
            <= exact_counts[key]
        )


def test_hot_keys(each_setup):
    session, data_dir = each_setup
    messages = [
        row
        for row in read_input_rows(data_dir, "topic_messages")
        if row["msg_key"] is not None
    ]
    exact_counts = Counter((row["topic"], row["msg_key"]) for row in messages)
    assert_hot_keys(
        collect_rows(estimates.approx_hot_keys(session, data_dir)), exact_counts
    )


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 250 = 1 THEN '' WHEN id % 3 = 0 THEN 'hot' WHEN id % 501 = 2 THEN 'mild' ELSE string(id) END"
    messages_df = spark.range(300_000).selectExpr(
        "'t' AS topic", f"{key_expr} AS msg_key"
    )
    exact_counts = Counter(
        ("t", key) for key in messages_df.toArrow()["msg_key"].to_pylist()
    )
    assert_hot_keys(collect_rows(sketches.find_hot_keys(messages_df)), exact_counts)


def assert_overlaps(result: list[dict], trades_by_stage: dict[str, set]) -> None:
    assert sorted(
        (row["first_stage"], row["second_stage"]) for row in result
    ) == sorted(combinations(trades_by_stage, 2))
    for row in result:
        first = trades_by_stage[row["first_stage"]]
        second = trades_by_stage[row["second_stage"]]
        exact = [len(first & second), len(first - second), len(second - first)]
        estimated = [row["in_both"], row["only_first"], row["only_second"]]
        assert min(estimated) >= 0 and estimated == pytest.approx(
            exact, abs=0.02 * len(first | second) + 2
        )


def test_stage_overlap(each_setup):
    session, data_dir = each_setup
    trades_by_stage = {
        f.stage: {row["trade_id"] for row in read_input_rows(data_dir, f.table)}
        - {None}
        for f in FEEDS
    }
    assert_overlaps(
        collect_rows(estimates.approx_stage_overlap(session, data_dir)), trades_by_stage
    )


def test_stage_overlap_with_large_and_empty_feeds(spark):
    id_ranges = [(0, 400_000), (100_000, 450_000), (399_000, 401_000), (0, 0)]
    common_exprs = (
        "id AS seq",
        "string(id) AS trade_id",
        "timestamp_seconds(0) AS arrived_at",
    )
    feeds = Feeds(
        *(
            spark.range(*bounds).selectExpr(*common_exprs, f"'' AS {f.time_column}")
            for f, bounds in zip(FEEDS, id_ranges)
        )
    )
    result = collect_rows(
        sketches.estimate_stage_overlaps(sketches.build_trade_sketches(feeds))
    )
    assert_overlaps(
        result,
        {feed.stage: set(range(*bounds)) for feed, bounds in zip(FEEDS, id_ranges)},
    )


def test_membership_screen(each_setup):
    session, data_dir = each_setup
    recorded_ids = {
        row["event_id"] for row in read_input_rows(data_dir, "ledger_events")
    }
    candidates = brute_force.first_by_event_id(
        brute_force.extract_string_fields(
            brute_force.messages(data_dir, brute_force.APPROVED), "event_id"
        )
    )
    result = collect_rows(estimates.ledger_membership_screen(session, data_dir))
    assert sorted((r["event_id"], r["first_seq"]) for r in result) == sorted(
        (k, r["seq"]) for k, r in candidates.items()
    )
    flagged_ids = {row["event_id"] for row in result if row["maybe_recorded"]}
    assert recorded_ids & candidates.keys() <= flagged_ids
    assert (
        len(flagged_ids - recorded_ids)
        <= 0.02 * len(candidates.keys() - recorded_ids) + 3
    )


def test_bloom_filter_over_many_ids_is_compact_and_has_no_false_negatives(
    spark, tmp_path
):
    num_recorded = 200_000
    ids_df = spark.range(2 * num_recorded).selectExpr(
        "string(id) AS event_id", f"id < {num_recorded} AS recorded"
    )
    bloom_filter = save_version(
        sketches.event_id_filter(ids_df.filter("recorded")), str(tmp_path)
    )
    flagged_df = sketches.probe_bloom_filter(ids_df, bloom_filter).filter(
        "maybe_recorded"
    )
    counts = dict(flagged_df.groupBy("recorded").count().collect())
    assert counts[True] == num_recorded and counts[False] < 0.005 * num_recorded
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*") if path.is_file())
        < 3 * num_recorded
    )
