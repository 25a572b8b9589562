"""Jobs that train, save and apply models."""

from collections.abc import Callable
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallystick.models import anomalies, segments, settlement
from tallystick.models.store import save_model
from tallystick.operators.reconciliation import build_lifecycle_events
from tallystick.runtime import checkpoint_dataframe, new_scratch_path, run_concurrently
from tallystick.schemas import EXECUTION_FEED, ORDER, SETTLEMENT_FEED
from tallystick.sources.inputs import read_feeds, read_feed_tables, read_table
from tallystick.sources.tables import save_version

_EXAMPLE = ("seq", "trade_id", "execution_id")


def _save_model_run(
    model: PipelineModel, predictions: DataFrame, evaluate: Callable, output_path: str
) -> DataFrame:
    """Save a model, its holdout predictions and their evaluation metrics, and return the saved predictions."""

    def save_predictions() -> DataFrame:
        saved_df = save_version(predictions, f"{output_path}/predictions")
        save_version(evaluate(saved_df), f"{output_path}/quality", file_format="json")
        return saved_df

    spark = predictions.sparkSession
    return run_concurrently(
        spark,
        save_predictions,
        partial(save_model, spark, model, f"{output_path}/model"),
    )[0]


def settlement_failure_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier for first-attempt settlement failures, and score the last five days of executions."""
    split = settlement.split_by_time(
        *read_feed_tables(spark, data_dir, EXECUTION_FEED, SETTLEMENT_FEED)
    )
    model = settlement.fit_failure_model(split.training)
    predictions = settlement.predict_failures(model, split.held_out)
    predictions = predictions.selectExpr(*_EXAMPLE, "failure_probability", "failed")
    return _save_model_run(
        model,
        predictions,
        settlement.failure_quality,
        output_dir or new_scratch_path(spark, "failure-model"),
    )


def settlement_delay_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a regressor for time to first settlement response, and score the last five days of executions."""
    split = settlement.split_by_time(
        *read_feed_tables(spark, data_dir, EXECUTION_FEED, SETTLEMENT_FEED)
    )
    model = settlement.fit_delay_model(split.training)
    predictions = settlement.predict_delays(model, split.held_out)
    predictions = predictions.selectExpr(
        *_EXAMPLE, "predicted_seconds", "actual_seconds"
    )
    return _save_model_run(
        model,
        predictions,
        settlement.delay_quality,
        output_dir or new_scratch_path(spark, "delay-model"),
    )


def customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster customers into four segments by ordering behaviour, and save the centroids."""
    output_path = output_dir or new_scratch_path(spark, "segments")
    features = checkpoint_dataframe(
        segments.build_customer_features(read_table(spark, data_dir, ORDER.table))
    )
    model = segments.fit_segments(features)
    save_version(model.to_frame(spark), f"{output_path}/segment_model")
    return segments.assign_segments(features, model)


def trade_anomaly_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save trade feature histograms, and rank all trades by anomaly score."""
    output_path = output_dir or new_scratch_path(spark, "anomalies")
    features = checkpoint_dataframe(
        anomalies.extract_trade_features(
            build_lifecycle_events(read_feeds(spark, data_dir))
        )
    )
    histograms = save_version(
        anomalies.fit_histograms(features), f"{output_path}/trait_histograms"
    )
    return anomalies.rank_trades(features, histograms)
