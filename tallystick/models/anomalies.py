"""Rank trades by the anomaly score of their lifecycle.

The model is one histogram per feature and asset class, following Goldstein and Dengel, "Histogram-based
Outlier Score" (2012). A trade's score for a feature is the log ratio of the most common bin's count to the
count of its own bin. Histograms are fitted in one pass, need no labels, are robust to extreme values, and
allow every score to be attributed to its top contributing feature.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tallystick.functions.times import MICROS_PER_SECOND
from tallystick.operators.keyed import aggregate, salted_join
from tallystick.operators.quantiles import compute_cumulative_distribution
from tallystick.operators.validation import ALLOWED_ASSETS
from tallystick.runtime import checkpoint_dataframe
from tallystick.schemas import FEEDS

_MAX_BIN = 40

# Order of the p-norm that combines feature scores. In a plain sum, normal variation would mask one rare feature.
_NORM_ORDER = 4


def _log_bin(value_expr: str, per_doubling: int = 1) -> str:
    """Return SQL for a signed log-scale bin. NaN and infinities map to the outermost bins; null stays null."""
    magnitude = (
        f"least(rint({per_doubling} * log2(1 + abs(double({value_expr})))), {_MAX_BIN})"
    )
    return f"CASE WHEN ({value_expr}) < 0 THEN -int({magnitude}) WHEN ({value_expr}) >= 0 THEN int({magnitude}) END"


def _latency_bin(start_stage: str, end_stage: str) -> str:
    return _log_bin(
        f"({end_stage}_micros - {start_stage}_micros) / {MICROS_PER_SECOND}"
    )


_FEATURE_BINS = {
    "order_size": _log_bin("placed.quantity"),
    "order_price": _log_bin("placed.price", per_doubling=2),
    "fill_difference": _log_bin("10 * (filled.quantity / placed.quantity - 1)"),
    "slippage": _log_bin("filled.price - placed.price"),
    "time_to_execution": _latency_bin("order", "execution"),
    "time_to_settlement": _latency_bin("execution", "settlement"),
    "time_to_custody": _latency_bin("settlement", "custody"),
    "event_count": _log_bin("event_count", per_doubling=2),
    "setbacks": _log_bin("setbacks"),
    "stages_seen": " + ".join(
        f"if({feed.stage}_micros IS NULL, 0, {1 << i})" for i, feed in enumerate(FEEDS)
    ),
}


def extract_trade_features(events_df: DataFrame) -> DataFrame:
    """Return one row per trade with its asset class and a ``bins`` array holding one bin per feature.

    Latencies are signed, so stages that arrive out of order fall into separate bins.
    """
    trades_df = aggregate(
        events_df,
        ["trade_id"],
        event_count="count(*)",
        setbacks="count_if(status IN ('FAILED', 'BLOCKED'))",
        asset="min_by(asset, if(asset IS NULL, NULL, seq))",
        placed="min_by(struct(quantity, price), if(stage = 'order', seq, NULL))",
        filled="min_by(struct(quantity, price), if(stage = 'execution', seq, NULL))",
        **{
            f"{feed.stage}_micros": f"min(if(stage = '{feed.stage}', unix_micros(arrived_at), NULL))"
            for feed in FEEDS
        },
    )
    bin_structs = ", ".join(
        f"struct('{feature}' AS trait, {sql} AS bin)"
        for feature, sql in _FEATURE_BINS.items()
    )
    return trades_df.selectExpr(
        "trade_id",
        "event_count",
        f"if(asset IN {ALLOWED_ASSETS}, asset, 'other') AS asset_class",
        f"array({bin_structs}) AS bins",
    )


def fit_histograms(features_df: DataFrame) -> DataFrame:
    """Count trades per asset class, feature and bin, and compute each bin's ``surprise`` score.

    All three grouping columns have bounded cardinality, so the model has at most a few thousand rows.
    """
    exploded_df = features_df.selectExpr("asset_class", "inline(bins)").filter(
        "bin IS NOT NULL"
    )
    return aggregate(
        exploded_df, ["asset_class", "trait", "bin"], trades="count(*)"
    ).selectExpr(
        "*",
        "ln(max(trades) OVER (PARTITION BY asset_class, trait) / trades) AS surprise",
    )


def rank_trades(features_df: DataFrame, histograms_df: DataFrame) -> DataFrame:
    """Return each trade's ``anomaly_score``, 1-based ``anomaly_rank`` (shared on ties) and top feature."""
    exploded_df = features_df.selectExpr(
        "trade_id", "event_count", "asset_class", "inline(bins)"
    ).filter("bin IS NOT NULL")
    # Bins not seen during fitting get a pseudocount of 0.5.
    unseen_scores_df = aggregate(
        histograms_df, ["asset_class", "trait"], if_unseen="ln(2 * max(trades))"
    )
    feature_scores_df = (
        exploded_df.join(
            broadcast(histograms_df), ["asset_class", "trait", "bin"], "left"
        )
        .join(broadcast(unseen_scores_df), ["asset_class", "trait"], "left")
        .withColumn(
            "surprise", expr("cast(coalesce(surprise, if_unseen, 0) AS decimal(6, 3))")
        )
    )
    trade_scores_df = checkpoint_dataframe(
        aggregate(
            feature_scores_df,
            ["trade_id", "event_count"],
            anomaly_score=f"round(pow(sum(cast(pow(surprise, {_NORM_ORDER}) AS decimal(16, 6))), 1 / {_NORM_ORDER}), 3)",
            leading_trait="max(if(surprise > 0, struct(surprise, trait), NULL)).trait",
        )
    )
    ranks_df = compute_cumulative_distribution(
        trade_scores_df, [], "anomaly_score"
    ).selectExpr("anomaly_score", "population - at_or_below + 1 AS anomaly_rank")
    return salted_join(
        trade_scores_df, ranks_df, ["anomaly_score"], salt_by="trade_id"
    ).selectExpr(
        "trade_id", "anomaly_rank", "anomaly_score", "leading_trait", "event_count"
    )
