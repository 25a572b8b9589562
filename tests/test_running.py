"""Skew-aware windows match standard window functions and split hot keys into evenly sized slices."""

import pytest

from tallystick.operators.hot_keys import MAX_SPLIT_POINTS
from tallystick.operators.keyed import aggregate
from tallystick.operators.quantiles import (
    compute_cumulative_distribution,
    percentile_sql,
)
from tallystick.operators.running import (
    SkewAwareWindow,
    running_count,
    lead_value,
    running_last,
    running_max,
    lag_value,
    with_running_measures,
    running_sum,
    partition_sum,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows, settings


@pytest.mark.parametrize("keys", [["name"], ["name", "parity"], []])
def test_skew_aware_measures_match_standard_windows(stressed, keys):
    df = stressed.range(600).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 3 = 1 THEN string(id % 50) END AS name",
        "id % 2 AS parity",
        "(id DIV 7 - 40) * 100000000000000001L AS place",
        "if(id % 97 < 3, id, NULL) AS rare",
    )
    window = SkewAwareWindow(df, keys, ["place", "id"])
    result_df = window.scan(
        df,
        a=running_sum("id"),
        b=running_count("rare > 100"),
        c=running_max("-rare"),
        d=running_last("rare"),
        e=lag_value("rare"),
        f=lead_value("rare"),
        g=partition_sum("id"),
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    sql_functions = [
        "sum(id)",
        "count_if(rare > 100)",
        "max(-rare)",
        "last(rare, true)",
        "lag(rare)",
        "lead(rare)",
    ]
    window_exprs = [
        f"{sql} OVER ({partition_clause} ORDER BY place, id) AS {name}"
        for name, sql in zip("abcdef", sql_functions)
    ]
    assert len(window.cuts) > 10
    assert_same_rows(
        result_df.drop("_slice"),
        collect_rows(
            df.selectExpr("*", *window_exprs, f"sum(id) OVER ({partition_clause}) AS g")
        ),
    )


def test_hot_key_is_split_with_default_settings(spark):
    num_rows = 1_500_000
    df = spark.range(num_rows).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id * id AS place"
    )
    hot_key_df = (
        SkewAwareWindow(df, ["key"], ["place"])
        .scan(df, step=running_count())
        .filter("key = -1")
    )
    slice_stats = collect_rows(
        aggregate(hot_key_df, ["_slice"], rows="count(*)", last_step="max(step)")
    )
    assert max(row["rows"] for row in slice_stats) < num_rows / 16
    assert max(row["last_step"] for row in slice_stats) == num_rows // 3


@pytest.mark.parametrize(
    "place",
    ["timestamp_micros(7)", f"{2**62}L + id % 2"],
    ids=["equal", "equal_as_doubles"],
)
def test_ties_in_first_sort_column_are_split_by_remaining_columns(stressed, place):
    df = stressed.range(900).selectExpr(
        "id",
        "if(id % 3 = 0, id, -1) AS key",
        f"{place} AS place",
        "if(id % 5 = 0, NULL, id % 7 < 3) AS flag",
        "get(array('', 'a', 'a\\'b', 'B', '\uffee', '\U0001f600'), int(id % 7)) AS label",
    )
    order_by = ["place", "flag", "label", "id"]
    result_df = SkewAwareWindow(df, ["key"], order_by).scan(
        df, step=running_count(), before=lag_value("id")
    )
    over_clause = f"OVER (PARTITION BY key ORDER BY {', '.join(order_by)})"
    expected_df = df.selectExpr(
        "*", f"row_number() {over_clause} AS step", f"lag(id) {over_clause} AS before"
    )
    assert_same_rows(result_df.drop("_slice"), collect_rows(expected_df))
    assert (
        max(
            row["rows"]
            for row in collect_rows(
                aggregate(result_df, ["key", "_slice"], rows="count(*)")
            )
        )
        < 900 / 8
    )


def test_running_count_is_correct_at_max_split_points(stressed):
    df = stressed.range(80_000).selectExpr("id % 3 AS key", "id")
    with settings(stressed, {"spark.sql.shuffle.partitions": "100000"}):
        window = SkewAwareWindow(df, ["key"], ["id"])
    assert MAX_SPLIT_POINTS - 3 <= len(window.cuts) <= MAX_SPLIT_POINTS
    numbered_df = window.scan(df, step=running_count())
    mismatch_count, slice_count = numbered_df.selectExpr(
        "count_if(step <> id DIV 3 + 1)", "count(DISTINCT key, _slice)"
    ).first()
    assert (mismatch_count, slice_count) == (0, len(window.cuts) + 3)


def test_unskewed_keys_use_one_shuffle_and_no_join(spark):
    df = spark.range(200_000).selectExpr("id % 5000 AS key", "id")
    plan = get_physical_plan(
        with_running_measures(df, ["key"], ["id"], step=running_count())
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_split_points_from_unrelated_data_do_not_affect_results(stressed):
    window = SkewAwareWindow(
        stressed.range(40, 500).selectExpr("1 AS key", "id"), ["key"], ["id"]
    )
    numbered_df = window.scan(
        stressed.range(1, 100).selectExpr("1 AS key", "id"), step=running_count()
    )
    assert all(row["step"] == row["id"] for row in collect_rows(numbered_df))


def test_percentiles_use_nearest_rank(stressed):
    values_df = stressed.range(1, 201).selectExpr("greatest(id, 60) - 100 AS value")
    percentile_exprs = {
        f"p{percent}": percentile_sql("value", percent)
        for percent in (1, 30, 31, 50, 95, 100)
    }
    assert list(
        aggregate(
            compute_cumulative_distribution(values_df, [], "value"),
            [],
            **percentile_exprs,
        ).first()
    ) == [-40, -40, -38, 0, 90, 100]
