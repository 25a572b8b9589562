"""Skew-aware window functions that distribute a hot key's rows across multiple tasks.

``Window.partitionBy(key)`` puts all of a key's rows in one task, and one trade id or one chain can
account for a third of a table. ``SkewAwareWindow`` splits such keys into contiguous slices of about
one task's size and computes each value in three steps:

1. Evaluate a window within each slice.
2. For hot keys only, aggregate each slice to one summary row and evaluate a window over the summaries.
3. Merge the two, which gives exactly the same result as the unsplit window.

Other keys are not split and require a single shuffle.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr

from tallystick.operators.hot_keys import (
    SplitPoint,
    is_hot_key,
    key_hash,
    sample_split_points,
)
from tallystick.operators.keyed import aggregate
from tallystick.runtime import checkpoint_dataframe, shared_folder

_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# Order-preserving SQL encodings by data type. The encoded values sort identically in Python and Spark.
_SORT_KEY_TEMPLATES = {
    **dict.fromkeys(
        ("boolean", "tinyint", "smallint", "int", "bigint"), "coalesce(bigint({}), 0L)"
    ),
    "timestamp": "coalesce(unix_micros({}), 0L)",
    "string": "coalesce(hex({}), '')",
}


@dataclass(frozen=True)
class WindowMeasure:
    """A window function, defined by four SQL expression builders that compute it slice by slice.

    ``within(window)`` computes the value within a slice, and ``summary(position)`` aggregates a whole
    slice. ``across(summary, window)`` computes the carry from the key's other slices, and
    ``merge(local, carry)`` combines the two. ``carry`` is null if no other slice contributes.
    """

    within: Callable[[str], str]
    summary: Callable[[str], str]
    across: Callable[[str, str], str]
    merge: Callable[[str, str], str]


def running_sum(value: str) -> WindowMeasure:
    """Return a measure for the sum of a non-null ``value`` up to and including the current row."""
    return WindowMeasure(
        within=lambda window: f"sum({value}) OVER ({window} {_RUNNING_FRAME})",
        summary=lambda position: f"sum({value})",
        across=lambda summary, window: f"sum({summary}) OVER ({window} {_PRECEDING_FRAME})",
        merge=lambda local, carry: f"{local} + coalesce({carry}, 0)",
    )


def running_count(condition: str = "true") -> WindowMeasure:
    """Return a measure that counts rows matching ``condition`` up to and including the current row."""
    return running_sum(f"if({condition}, 1L, 0L)")


def running_max(value: str) -> WindowMeasure:
    """Return a measure for the maximum ``value`` up to and including the current row."""
    return WindowMeasure(
        within=lambda window: f"max({value}) OVER ({window} {_RUNNING_FRAME})",
        summary=lambda position: f"max({value})",
        across=lambda summary, window: f"max({summary}) OVER ({window} {_PRECEDING_FRAME})",
        merge=lambda local, carry: f"greatest({local}, {carry})",
    )


def running_last(value: str) -> WindowMeasure:
    """Return a measure that forward-fills the last non-null ``value``. Wrap it in a struct to preserve nulls."""
    return WindowMeasure(
        within=lambda window: f"last({value}, true) OVER ({window} {_RUNNING_FRAME})",
        summary=lambda position: f"max_by({value}, if(({value}) IS NULL, NULL, {position}))",
        across=lambda summary, window: f"last({summary}, true) OVER ({window} {_PRECEDING_FRAME})",
        merge=lambda local, carry: f"coalesce({local}, {carry})",
    )


def _offset_measure(value: str, offset_func: str, boundary_agg: str) -> WindowMeasure:
    value_struct = f"named_struct('value', {value})"
    return WindowMeasure(
        within=lambda window: f"{offset_func}({value_struct}) OVER ({window})",
        summary=lambda position: f"{boundary_agg}({value_struct}, {position})",
        across=lambda summary, window: f"{offset_func}({summary}) OVER ({window})",
        merge=lambda local, carry: f"coalesce({local}, {carry}).value",
    )


def lag_value(value: str) -> WindowMeasure:
    """Return a measure for ``value`` in the previous row, or null in the key's first row."""
    return _offset_measure(value, "lag", "max_by")


def lead_value(value: str) -> WindowMeasure:
    """Return a measure for ``value`` in the next row, or null in the key's last row."""
    return _offset_measure(value, "lead", "min_by")


def partition_sum(value: str) -> WindowMeasure:
    """Return a measure for the sum of a non-null ``value`` over all rows of the key."""
    return WindowMeasure(
        within=lambda window: f"sum({value}) OVER ({window} {_UNBOUNDED_FRAME})",
        summary=lambda position: f"sum({value})",
        across=lambda summary, window: f"sum({summary}) OVER ({window} {_UNBOUNDED_FRAME})",
        merge=lambda local, carry: f"coalesce({carry}, {local})",
    )


def _window_spec_sql(partition_cols: Sequence[str], order: Sequence[str]) -> str:
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)} " if partition_cols else ""
    )
    return f"{partition_clause}ORDER BY {', '.join(order)}"


def _sort_key_sql(rows: DataFrame, order: Sequence[str]) -> str | None:
    """Return SQL for a null-free struct that sorts like the leading ``order`` columns of supported types, if any."""
    dtypes = dict(rows.dtypes)
    sortable_cols = takewhile(
        lambda name: dtypes.get(name) in _SORT_KEY_TEMPLATES, order
    )
    fields = [
        f"{name} IS NOT NULL, {_SORT_KEY_TEMPLATES[dtypes[name]].format(name)}"
        for name in sortable_cols
    ]
    return f"struct({', '.join(fields)})" if fields else None


def _serialize_boundaries(split_points: Sequence[SplitPoint]) -> str:
    return json.dumps(
        [
            {"key": key, "place": pos.asDict() if isinstance(pos, Row) else pos}
            for key, pos in split_points
        ]
    )


class SkewAwareWindow:
    """A window partitioned by ``keys`` and sorted by ``order``, with hot keys split into slices.

    The constructor runs a Spark job that samples the key and order columns of ``reference_df``. Pass either
    the DataFrame to be scanned or a cheaper one with the same hot keys, such as its source table.
    The first ``order`` column must be a non-null number or timestamp. Null is treated as a regular key.
    If ties in that column would span several slices, the other order columns are sampled to break them.
    """

    def __init__(
        self, reference_df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ):
        self._keys, self._order = list(keys), list(order)
        self._place = f"cast({order[0]} AS double)"
        split_points = sample_split_points(reference_df, keys, self._place)
        if len(set(split_points)) < len(split_points) and (
            sort_key := _sort_key_sql(reference_df, order)
        ):
            self._place = sort_key
            split_points = sample_split_points(reference_df, keys, sort_key)
        self.cuts = sorted(set(split_points))

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``: the number of split points at or before the row, or null if its key is not split.

        Uses an unrolled binary search with one projection per bit, each comparing against the pivots at
        that depth. Unlike a loop in a higher-order function, this stays within whole-stage codegen.
        """
        rows = rows.selectExpr(
            "*",
            f"struct({key_hash(self._keys)} AS key, {self._place} AS place) AS _point",
            f"if({self._is_cut()}, 0, NULL) AS _slice",
        )
        point_type = dict(rows.dtypes)["_point"]
        for bit in reversed(range(len(self.cuts).bit_length())):
            pivots = f"from_json('{_serialize_boundaries(self.cuts[(1 << bit) - 1 :: 2 << bit])}', 'array<{point_type}>')"
            rows = rows.withColumn(
                "_slice",
                expr(f"2 * _slice + if(get({pivots}, _slice) <= _point, 1, 0)"),
            )
        return rows.drop("_point")

    def _is_cut(self) -> str:
        return is_hot_key(key_hash(self._keys), self.cuts)

    def in_ranges(self, rows: DataFrame) -> DataFrame:
        """Range-partition by slice so that, for a window with no keys, ``scan`` returns globally sorted rows."""
        return (
            self._with_slice(rows).repartitionByRange("_slice") if self.cuts else rows
        )

    def stable(self, rows: DataFrame) -> DataFrame:
        """Checkpoint an expensive DataFrame if ``scan`` will read it twice."""
        # Fail fast on a missing shared directory, even in small runs that need no checkpoint.
        shared_folder(rows.sparkSession)
        return checkpoint_dataframe(rows) if self.cuts else rows

    def scan(self, rows: DataFrame, /, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure.

        The result may retain a ``_slice`` column so that a subsequent scan avoids another shuffle.
        """
        if not self.cuts:
            window = _window_spec_sql(self._keys, self._order)
            measure_cols = {
                name: expr(m.merge(m.within(window), "NULL"))
                for name, m in measures.items()
            }
            return rows.withColumns(measure_cols)

        if "_slice" not in rows.columns:
            rows = self._with_slice(rows)
        slice_keys = [*self._keys, "_slice"]
        window = _window_spec_sql(slice_keys, self._order)
        local_df = rows.withColumns(
            {name: expr(m.within(window)) for name, m in measures.items()}
        )
        join_condition = " AND ".join(
            f"{name} <=> _carried.{name}" for name in slice_keys
        )
        merged_cols = {
            name: expr(m.merge(name, f"_carried.{name}"))
            for name, m in measures.items()
        }
        # Safe to broadcast: one row per hot-key slice is at most 2 * MAX_SPLIT_POINTS rows for any input.
        carry_df = broadcast(self._carried(rows, measures))
        return (
            local_df.join(carry_df, expr(join_condition), "left")
            .withColumns(merged_cols)
            .drop("_carried")
        )

    def _carried(
        self, rows: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        slice_keys = [*self._keys, "_slice"]
        position = f"struct({', '.join(self._order)})"
        summary_aggs = {
            f"_of_{name}": m.summary(position) for name, m in measures.items()
        }
        window = _window_spec_sql(self._keys, ["_slice"])
        carry_exprs = [
            f"{m.across(f'_of_{name}', window)} AS {name}"
            for name, m in measures.items()
        ]
        slice_summaries = aggregate(
            rows.filter(self._is_cut()), slice_keys, **summary_aggs
        )
        return slice_summaries.selectExpr(
            f"struct({', '.join(slice_keys + carry_exprs)}) AS _carried"
        )


def with_running_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    /,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add window measures per key. Use ``SkewAwareWindow`` directly for expensive inputs or repeated scans."""
    return SkewAwareWindow(rows, keys, order).scan(rows, **measures).drop("_slice")
