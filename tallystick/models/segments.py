"""Customer segmentation using k-means clustering on order behaviour."""

import json
from functools import partial
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, from_json, inline, lit

from tallystick.operators.keyed import aggregate
from tallystick.operators.validation import is_approved
from tallystick.runtime import cached, run_concurrently

FEATURES = ("mean_log_quantity", "buy_share", "btc_share", "rejection_rate")
_MODEL_SCHEMA = (
    "means array<double>, scales array<double>, centres array<array<double>>"
)


class SegmentModel(NamedTuple):
    """Standardisation parameters for ``FEATURES``, and the cluster centres in standardised feature space."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a single-row DataFrame for saving."""
        return spark.range(1, numPartitions=1).select(
            inline(array(from_json(lit(json.dumps(self._asdict())), _MODEL_SCHEMA)))
        )

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> "SegmentModel":
        return cls(**model_df.first().asDict())


def build_customer_features(
    orders_df: DataFrame, min_approved_orders: int = 5
) -> DataFrame:
    """Compute ``FEATURES`` for each customer with at least ``min_approved_orders`` approved orders."""
    features_df = aggregate(
        orders_df.withColumn("approved", is_approved()),
        ["customer_id"],
        approved_orders="count_if(approved)",
        mean_log_quantity="avg(ln(quantity)) FILTER (WHERE approved)",
        buy_share="avg(int(side = 'BUY')) FILTER (WHERE approved)",
        btc_share="avg(int(asset = 'BTC')) FILTER (WHERE approved)",
        rejection_rate="avg(int(NOT approved))",
    )
    return features_df.filter(f"approved_orders >= {min_approved_orders}").drop(
        "approved_orders"
    )


def _standardise_features(means: list[float], scales: list[float]) -> list[str]:
    return [
        f"({name} - ({mean!r}d)) * {scale!r}d"
        for name, mean, scale in zip(FEATURES, means, scales)
    ]


def fit_segments(
    features_df: DataFrame, num_segments: int = 4, num_restarts: int = 4
) -> SegmentModel:
    """Standardise the features and return the lowest-cost model from several seeded k-means runs."""

    def aggregate_features(agg_func: str) -> str:
        return (
            "array("
            + ", ".join(f"coalesce({agg_func}({name}), 0)" for name in FEATURES)
            + ")"
        )

    distinct_count_expr = f"approx_count_distinct(struct({', '.join(FEATURES)}))"
    means, stddevs, distinct_count = features_df.selectExpr(
        aggregate_features("avg"), aggregate_features("stddev_pop"), distinct_count_expr
    ).first()
    scales = [1 / stddev if stddev > 1e-12 else 0.0 for stddev in stddevs]
    if distinct_count < 2 or not any(scales):
        return SegmentModel(means, scales, [[0.0] * len(FEATURES)])

    feature_vector = array_to_vector(
        expr(f"array({', '.join(_standardise_features(means, scales))})")
    )
    # Spark's k-means fails if k exceeds the number of distinct points.
    estimators = [
        KMeans(k=min(num_segments, distinct_count), seed=seed, maxIter=50, tol=1e-3)
        for seed in range(num_restarts)
    ]
    with cached(features_df.select(feature_vector.alias("features"))) as vectors_df:
        models = run_concurrently(
            features_df.sparkSession,
            *(partial(estimator.fit, vectors_df) for estimator in estimators),
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return SegmentModel(
        means, scales, sorted(centre.tolist() for centre in best_model.clusterCenters())
    )


def assign_segments(features_df: DataFrame, model: SegmentModel) -> DataFrame:
    """Add ``segment``, the index of the nearest cluster centre. Segments are numbered by ascending order size."""
    feature_exprs = _standardise_features(model.means, model.scales)
    distance_exprs = (
        " + ".join(
            f"pow({feature_expr} - ({centre_value!r}d), 2)"
            for feature_expr, centre_value in zip(feature_exprs, centre)
        )
        for centre in model.centres
    )
    distance_structs = ", ".join(
        f"struct({distance} AS distance, {i} AS segment)"
        for i, distance in enumerate(distance_exprs)
    )
    return features_df.selectExpr(
        "*", f"array_min(array({distance_structs})).segment AS segment"
    )
