"""Tests for model accuracy on holdout data, absence of data leakage, and model persistence."""

import json
import math
import random
from datetime import timedelta

import numpy as np
import pytest

from tallystick.models import anomalies, segments, settlement
from tallystick.models.store import load_model
from tallystick.operators.reconciliation import build_lifecycle_events
from tallystick.plans import predictions
from tallystick.plans.common_sql import ORDERS_CTE, TRADES_CTE
from tallystick.sources.inputs import read_feeds, read_table
from tests.brute_force import select_fields
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    read_input_rows,
    collect_rows,
    query_duckdb,
    write_tables,
)

HOLDOUT_EXAMPLES_SQL = """
WITH examples AS (
    SELECT * FROM trade_executions WHERE trade_id IS NOT NULL AND execution_id IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY trade_id, execution_id)),
answers AS (
    SELECT * FROM settlement_events WHERE status IN ('SETTLED', 'FAILED')
    QUALIFY seq = min(seq) OVER (PARTITION BY trade_id, execution_id))
SELECT e.seq, trade_id, execution_id, a.status = 'FAILED' AS failed,
       nullif(greatest((epoch_us(a.arrived_at) - epoch_us(e.arrived_at)) // 1000000, 0), 0) AS actual_seconds
FROM examples e LEFT JOIN answers a USING (trade_id, execution_id)
WHERE e.arrived_at >= (SELECT max(arrived_at) - INTERVAL 120 HOUR FROM trade_executions)"""

CUSTOMER_PROFILES_SQL = f"""
WITH {ORDERS_CTE}
SELECT customer_id, avg(ln(quantity)) AS mean_log_quantity, avg((side = 'BUY')::INT) AS buy_share,
       avg((asset = 'BTC')::INT) AS btc_share,
       (SELECT count(rejection_reason) / count(*) FROM judged j WHERE j.customer_id = a.customer_id)
           AS rejection_rate
FROM approved a GROUP BY customer_id HAVING count(*) >= 5"""


def assert_covers_holdout(rows: list[dict], data_dir: str, label_column: str) -> None:
    columns = ("seq", "trade_id", "execution_id", label_column)
    expected = query_duckdb(data_dir, HOLDOUT_EXAMPLES_SQL)
    assert_same_rows(
        [select_fields(row, *columns) for row in rows],
        [select_fields(row, *columns) for row in expected],
    )


def read_quality_report(output_dir) -> dict:
    return json.loads(
        "".join(
            path.read_text() for path in output_dir.glob("quality/version=0/part-*")
        )
    )


def index_by_seq(rows: list[dict], column: str) -> dict:
    return {row["seq"]: row[column] for row in rows}


def test_failure_model(spark, sample_dir, tmp_path):
    rows = collect_rows(
        predictions.settlement_failure_model(spark, sample_dir, str(tmp_path))
    )
    assert_covers_holdout(rows, sample_dir, "failed")
    failed, settled = (
        np.array([r["failure_probability"] for r in rows if r["failed"] is f])
        for f in (True, False)
    )
    roc_auc = (np.sign(failed[:, None] - settled).mean() + 1) / 2
    assert roc_auc >= 0.62
    assert read_quality_report(tmp_path)["roc_area"] == pytest.approx(roc_auc)

    loaded_model = load_model(spark, f"{tmp_path}/model")
    rescored = collect_rows(
        settlement.predict_failures(
            loaded_model, read_table(spark, sample_dir, "trade_executions")
        )
    )
    assert (
        index_by_seq(rows, "failure_probability").items()
        <= index_by_seq(rescored, "failure_probability").items()
    )


def test_delay_model(spark, sample_dir, tmp_path):
    rows = collect_rows(
        predictions.settlement_delay_model(spark, sample_dir, str(tmp_path))
    )
    assert_covers_holdout(rows, sample_dir, "actual_seconds")
    predicted, actual = np.log(
        [
            (r["predicted_seconds"], r["actual_seconds"])
            for r in rows
            if r["actual_seconds"]
        ]
    ).T
    log_mae = np.abs(predicted - actual).mean()
    assert log_mae <= 0.85 * np.abs(np.median(actual) - actual).mean()
    assert read_quality_report(tmp_path)["mean_log_error"] == pytest.approx(log_mae)


@pytest.mark.parametrize(
    "job, column, highest",
    [
        (predictions.settlement_failure_model, "failure_probability", 1),
        (predictions.settlement_delay_model, "predicted_seconds", math.inf),
    ],
)
def test_holdout_settlements_do_not_leak_into_predictions(
    overlapped, spark, awkward_dir, tmp_path, job, column, highest
):
    executions, settlements = (
        read_input_rows(awkward_dir, table)
        for table in ("trade_executions", "settlement_events")
    )
    cutoff = max(row["arrived_at"] for row in executions) - timedelta(hours=120)
    train_settlements = [row for row in settlements if row["arrived_at"] < cutoff]
    truncated_dir = write_tables(
        tmp_path,
        {"trade_executions": executions, "settlement_events": train_settlements},
    )

    def check(job, column, highest):
        full, truncated = (
            index_by_seq(collect_rows(job(spark, path)), column)
            for path in (awkward_dir, truncated_dir)
        )
        assert full == truncated != {}
        assert all(0 < value < highest for value in full.values())

    overlapped(check)


def test_customer_segments(spark, sample_dir, tmp_path):
    result_df = predictions.customer_segments(spark, sample_dir, str(tmp_path))
    assert_same_rows(
        result_df.drop("segment"), query_duckdb(sample_dir, CUSTOMER_PROFILES_SQL)
    )
    rows = collect_rows(result_df)
    points = np.array([[row[name] for name in segments.FEATURES] for row in rows])
    points, labels = (points - points.mean(0)) / points.std(0), np.array(
        [row["segment"] for row in rows]
    )
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(0) for label in range(4)])
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (points**2).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(2).argmin(1) == labels
    ).mean() >= 0.95

    loaded_model = segments.SegmentModel.from_frame(
        spark.read.parquet(str(tmp_path / "segment_model/version=0"))
    )
    assert_same_rows(
        segments.assign_segments(result_df.drop("segment"), loaded_model), rows
    )


def test_segmentation_handles_constant_features_and_too_few_customers(spark):
    rows = [
        dict.fromkeys(segments.FEATURES, 0.1) | {"buy_share": share}
        for share in (0.0, 0.0, 1.0)
    ]
    profiles_df = create_df(spark, dict.fromkeys(segments.FEATURES, "double"), rows)
    assigned = collect_rows(
        segments.assign_segments(profiles_df, segments.fit_segments(profiles_df))
    )
    assert sorted((row["buy_share"], row["segment"]) for row in assigned) == [
        (0.0, 0),
        (0.0, 0),
        (1.0, 1),
    ]


def test_injected_anomalies_rank_highest_with_correct_top_feature(spark):
    rng = random.Random(7)

    def build_trade(
        trade_id: str, quantity=100, slippage=0.1, settled_after=3000, failures=0
    ) -> list[dict]:
        steps = [
            ("order", 0, 50.0),
            ("execution", 3, 50.0 + slippage),
            ("settlement", settled_after, None),
        ]
        steps += [
            ("custody", settled_after + 500, None),
            *[("settlement", 9000, None)] * failures,
        ]
        return [
            {
                "trade_id": trade_id,
                "seq": seq,
                "stage": stage,
                "arrived_at": at(seconds=offset),
                "price": price,
            }
            | {
                "asset": "AAPL",
                "quantity": quantity,
                "status": "FAILED" if seq > 3 else None,
            }
            for seq, (stage, offset, price) in enumerate(steps)
        ]

    injected = {
        "order_size": {"quantity": 10**9},
        "slippage": {"slippage": float("nan")},
        "time_to_settlement": {"settled_after": -600},
        "setbacks": {"failures": 1},
    }
    rows = [
        row
        for n in range(300)
        for row in build_trade(
            str(n), rng.randint(50, 150), 0.1, rng.randint(2000, 4000)
        )
    ]
    rows += [
        row
        for name, overrides in injected.items()
        for row in build_trade(name, **overrides)
    ]
    schema = {
        "seq": "bigint",
        "arrived_at": "timestamp",
        "price": "double",
        "quantity": "bigint",
    }
    events_df = create_df(
        spark,
        schema | dict.fromkeys(["trade_id", "stage", "asset", "status"], "string"),
        rows,
    )
    features_df = anomalies.extract_trade_features(events_df)
    for train_df in (features_df, features_df.filter("trade_id RLIKE '^[0-9]'")):
        top = collect_rows(
            anomalies.rank_trades(
                features_df, anomalies.fit_histograms(train_df)
            ).filter("anomaly_rank <= 4")
        )
        assert {row["trade_id"]: row["leading_trait"] for row in top} == {
            name: name for name in injected
        }


def test_detects_moderate_anomalies_in_sample_trades(spark, sample_dir):
    # Each synthetic anomaly is injected into 1% of trades. The model is fit on all trades, including the anomalies.
    injections = {
        "quantity": "try_multiply(quantity, 50)",
        "price": "if(stage = 'execution', 1.2 * price, price)",
        "arrived_at": "if(stage = 'order', arrived_at - INTERVAL 2 DAYS, arrived_at)",
    }
    bucket_expr = "pmod(hash(trade_id), 100)"
    exprs = [
        f"if({bucket_expr} = {i}, {sql}, {name}) AS {name}"
        for i, (name, sql) in enumerate(injections.items())
    ]
    events_df = build_lifecycle_events(read_feeds(spark, sample_dir)).selectExpr(
        f"* EXCEPT ({', '.join(injections)})", *exprs
    )
    features_df = anomalies.extract_trade_features(events_df)
    ranked_df = anomalies.rank_trades(
        features_df, anomalies.fit_histograms(features_df)
    )
    buckets, scores = np.array(
        ranked_df.selectExpr(bucket_expr, "anomaly_score").collect()
    ).T
    baseline_scores = scores[buckets >= len(injections)]
    roc_aucs = {
        name: (scores[buckets == i, None] > baseline_scores).mean()
        for i, name in enumerate(injections)
    }
    assert min(roc_aucs.values()) > 0.7, roc_aucs


def test_all_trades_are_ranked_by_anomaly_score(each_setup):
    session, data_dir = each_setup
    ranked_df = predictions.trade_anomaly_ranking(session, data_dir)
    trades = query_duckdb(
        data_dir, f"WITH {TRADES_CTE} SELECT trade_id, event_count FROM trades"
    )
    rows = collect_rows(ranked_df)
    assert_same_rows(
        [select_fields(row, "trade_id", "event_count") for row in rows], trades
    )
    scores = np.array([row["anomaly_score"] for row in rows])
    assert np.isfinite(scores).all()
    assert all(
        row["anomaly_rank"] == 1 + (scores > row["anomaly_score"]).sum() for row in rows
    )
