"""Predict the outcome and delay of the first settlement attempt at execution time.

Both models use only the execution's asset, size and arrival hour, so later events cannot leak into a
prediction. These features have low cardinality, so the examples are pre-aggregated into weighted rows
in one pass, and the solver iterates over those rows instead of the individual examples.
"""

import math
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from tallystick.functions.times import DAY, HOUR, MICROS_PER_SECOND
from tallystick.operators.keyed import aggregate, union_all
from tallystick.operators.matching import EXECUTION_KEY
from tallystick.operators.running import with_running_measures, running_sum
from tallystick.operators.validation import ALLOWED_ASSETS
from tallystick.runtime import checkpoint_dataframe

HOLDOUT_SECONDS = 120 * HOUR

# Size is the natural logarithm of the quantity rounded to the nearest 0.25, capped so that
# outliers do not dominate the fit.
_MAX_SIZE = 10
_GROUPING_COLUMNS = {
    "asset_class": f"if(asset IN {ALLOWED_ASSETS}, asset, 'other')",
    "arrival_hour": f"pmod(unix_seconds(arrived_at), {DAY}) DIV {HOUR}",
    "size": f"least(rint(4 * ln(greatest(quantity, 1))) / 4, {_MAX_SIZE})",
}
_FEATURES = {
    "linear_size": "size",
    "large_size": "greatest(size - 3, 0)",
    **{f"is_{asset}": f"double(asset_class = '{asset}')" for asset in ALLOWED_ASSETS},
    **{
        f"from_{hour}h": f"double(arrival_hour IN ({hour}, {hour + 1}))"
        for hour in range(2, 24, 2)
    },
}
_REG_PARAM = 0.001


class Split(NamedTuple):
    """Training examples as of a cutoff time, and holdout examples that arrived at or after the cutoff."""

    training: DataFrame
    held_out: DataFrame


def build_labelled_examples(
    executions_df: DataFrame, settlements_df: DataFrame
) -> DataFrame:
    """Deduplicate executions, keeping the first arrival, and label each with its first settlement outcome.

    The labels ``failed`` and ``actual_seconds`` are null if there is no outcome yet.
    """
    execution_structs_df = executions_df.selectExpr(
        *EXECUTION_KEY, "struct(seq, asset, quantity, arrived_at) AS execution"
    )
    outcomes_df = settlements_df.filter("status IN ('SETTLED', 'FAILED')").selectExpr(
        *EXECUTION_KEY, "struct(seq, status, arrived_at) AS answer"
    )
    combined_df = union_all([execution_structs_df, outcomes_df]).filter(
        "trade_id IS NOT NULL AND execution_id IS NOT NULL"
    )
    pairs_df = aggregate(
        combined_df, EXECUTION_KEY, execution="min(execution)", answer="min(answer)"
    )
    delay_expr = f"(unix_micros(answer.arrived_at) - unix_micros(execution.arrived_at)) DIV {MICROS_PER_SECOND}"
    return pairs_df.filter("execution IS NOT NULL").selectExpr(
        *EXECUTION_KEY,
        "execution.*",
        "answer.status = 'FAILED' AS failed",
        f"if({delay_expr} >= 1, {delay_expr}, NULL) AS actual_seconds",
    )


def split_by_time(
    executions_df: DataFrame,
    settlements_df: DataFrame,
    holdout_seconds: int = HOLDOUT_SECONDS,
) -> Split:
    """Hold out the last ``holdout_seconds`` of executions. No row from that period is used for training."""
    max_arrival_micros = executions_df.selectExpr(
        "coalesce(unix_micros(max(arrived_at)), 0)"
    ).first()[0]
    is_before_cutoff = f"arrived_at < timestamp_micros({max_arrival_micros - holdout_seconds * MICROS_PER_SECOND}L)"
    return Split(
        training=build_labelled_examples(
            executions_df.filter(is_before_cutoff),
            settlements_df.filter(is_before_cutoff),
        ),
        held_out=build_labelled_examples(executions_df, settlements_df).filter(
            f"NOT ({is_before_cutoff})"
        ),
    )


def _with_grouping_columns(executions_df: DataFrame) -> DataFrame:
    return executions_df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in _GROUPING_COLUMNS.items())
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"{sql} AS {name}" for name, sql in _FEATURES.items()))


def _fit(
    estimator, training_df: DataFrame, label_expr: str, prior: tuple[float, float]
) -> PipelineModel:
    """Fit on pre-aggregated weighted rows. Two low-weight ``prior`` labels keep the fit defined on empty input."""
    labelled_df = (
        _with_grouping_columns(training_df)
        .selectExpr(*_GROUPING_COLUMNS, f"{label_expr} AS label")
        .filter("label IS NOT NULL")
    )
    prior_rows_sql = ", ".join(f"('other', 0L, 0d, {value}d, 1e-3d)" for value in prior)
    weighted_df = aggregate(
        labelled_df, [*_GROUPING_COLUMNS, "label"], weight="double(count(*))"
    ).union(training_df.sparkSession.sql(f"VALUES {prior_rows_sql}"))
    # The aggregated row count is bounded. A single sorted partition makes the solver's sums deterministic.
    weighted_df = checkpoint_dataframe(
        weighted_df.repartition(1).sortWithinPartitions(*weighted_df.columns)
    )
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    return Pipeline(stages=[assembler, estimator]).fit(_with_features(weighted_df))


def fit_failure_model(training_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts whether the first settlement attempt fails."""
    estimator = LogisticRegression(
        weightCol="weight", regParam=_REG_PARAM, tol=1e-4, family="binomial"
    )
    return _fit(estimator, training_df, "double(failed)", prior=(0, 1))


def fit_delay_model(training_df: DataFrame) -> PipelineModel:
    """Fit a linear regression on the log seconds until the first settlement outcome, rounded to 0.1."""
    estimator = LinearRegression(
        weightCol="weight", regParam=_REG_PARAM, solver="normal"
    )
    return _fit(
        estimator,
        training_df,
        "rint(10 * ln(actual_seconds)) / 10",
        prior=(math.log(HOUR), math.log(DAY)),
    )


def predict_failures(model: PipelineModel, executions_df: DataFrame) -> DataFrame:
    """Add ``failure_probability``. The input needs ``asset``, ``quantity`` and ``arrived_at`` columns."""
    scored_df = model.transform(_with_features(_with_grouping_columns(executions_df)))
    return scored_df.select(
        *executions_df.columns,
        vector_to_array("probability")[1].alias("failure_probability"),
    )


def predict_delays(model: PipelineModel, executions_df: DataFrame) -> DataFrame:
    """Add ``predicted_seconds``, clamped between a second and a year. Takes the same input as ``predict_failures``."""
    scored_df = model.transform(_with_features(_with_grouping_columns(executions_df)))
    return scored_df.selectExpr(
        *executions_df.columns,
        f"least(greatest(exp(prediction), 1d), {365 * DAY}d) AS predicted_seconds",
    )


def failure_quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and Brier score of the predictions that have a known outcome."""
    outcome_counts_df = aggregate(
        predictions.filter("failed IS NOT NULL"),
        ["failure_probability"],
        failures="count_if(failed)",
        successes="count_if(NOT failed)",
    )
    # AUC is the probability that a failure scores higher than a success, with ties counting as half.
    return aggregate(
        with_running_measures(
            outcome_counts_df,
            [],
            ["failure_probability"],
            outscored=running_sum("successes"),
        ),
        [],
        outcomes="coalesce(sum(failures + successes), 0)",
        roc_area="try_divide(sum(failures * (outscored - successes / 2)), double(sum(failures)) * sum(successes))",
        brier_score="""sum(failures * pow(1 - failure_probability, 2) + successes * pow(failure_probability, 2))
            / sum(failures + successes)""",
    )


def delay_quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error in log seconds for the model and for a median baseline."""
    labelled_df = predictions.filter("actual_seconds IS NOT NULL")
    median = labelled_df.selectExpr("percentile_approx(actual_seconds, 0.5)").scalar()
    return aggregate(
        labelled_df.withColumn("median_seconds", median),
        [],
        outcomes="count(*)",
        mean_log_error="avg(abs(ln(predicted_seconds / actual_seconds)))",
        constant_mean_log_error="avg(abs(ln(median_seconds / actual_seconds)))",
    )
