"""Detect hot keys, which have too many rows for a single task.

Detection uses a sample, as in Spark's own range partitioning. The sample only affects load balancing:
all rows are processed regardless of its contents, and results never depend on it.
"""

import random
from collections.abc import Iterable, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from tallystick.settings import MIN_SLICE_ROWS

MAX_SPLIT_POINTS = 16_384
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32


class SplitPoint(NamedTuple):
    """A key hash and the sort position within that key's rows at which a new slice should start."""

    key: int
    place: float | Row


def key_hash(keys: Sequence[str]) -> str:
    """Return a SQL expression for the 64-bit hash of the key columns."""
    return f"xxhash64({', '.join(keys)})" if keys else "0L"


def is_hot_key(hash_expr: str, split_points: Iterable[SplitPoint]) -> str:
    """Return a SQL predicate that checks whether a key hash appears in ``split_points``."""
    return f"{hash_expr} IN ({', '.join(f'{key}L' for key in sorted({point.key for point in split_points}))})"


def sample_split_points(
    df: DataFrame, keys: Sequence[str], sort_expr: str = "0d"
) -> list[SplitPoint]:
    """Return up to ``MAX_SPLIT_POINTS`` sorted points that split hot keys into quarter-partition slices.

    ``sort_expr`` is a SQL expression for a double or struct that orders a key's rows and contains no nulls.
    Only it and the key columns are read. A sort value that fills several slices is returned once per slice.
    """
    spark = df.sparkSession
    num_slices = min(
        MAX_SPLIT_POINTS,
        _SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    min_rows = MIN_SLICE_ROWS.value(spark)
    stride = min(_SAMPLES_PER_SLICE, min_rows)
    sort_keys_df = df.selectExpr(key_hash(keys), sort_expr)
    sample_size = num_slices * stride
    fraction = stride / min_rows
    sample = sort_keys_df.sample(fraction, seed=1).take(2 * sample_size)
    # On a large input take() stops early, so count the rows and resample with a fraction scaled to that count.
    if len(sample) == 2 * sample_size:
        sample = sort_keys_df.sample(
            min(fraction, sample_size / sort_keys_df.count()), seed=1
        ).take(2 * sample_size)
    points = sorted(
        SplitPoint(*row)
        for row in random.Random(2).sample(sample, min(sample_size, len(sample)))
    )
    points_by_key = (
        list(group) for _, group in groupby(points, key=lambda point: point.key)
    )
    return [point for group in points_by_key for point in group[stride::stride]]
