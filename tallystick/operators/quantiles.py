"""Exact percentiles for arbitrarily large groups.

Spark's exact ``percentile`` holds all of a group's values in one task's memory. This module counts each
distinct value first, then uses a skew-aware cumulative count to find the value at the requested rank.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallystick.operators.keyed import aggregate
from tallystick.operators.running import (
    with_running_measures,
    running_sum,
    partition_sum,
)
from tallystick.runtime import checkpoint_dataframe


def compute_cumulative_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per key and distinct value of ``value_col``, which must hold finite numbers.

    ``occurrences`` is the value's frequency, ``at_or_below`` its cumulative frequency within the key,
    and ``population`` the key's total count.
    """
    value_counts = checkpoint_dataframe(
        aggregate(df, [*keys, value_col], occurrences="count(*)")
    )
    return with_running_measures(
        value_counts,
        keys,
        [value_col],
        at_or_below=running_sum("occurrences"),
        population=partition_sum("occurrences"),
    )


def percentile_sql(value_col: str, percent: int) -> str:
    """Return a SQL aggregate for the smallest value with at least ``percent`` percent of values at or below it.

    Apply it to the output of ``compute_cumulative_distribution``.
    """
    return (
        f"min({value_col}) FILTER (WHERE at_or_below * 100 >= population * {percent})"
    )
