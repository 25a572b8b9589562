"""Per-key aggregation, deduplication and join helpers that tolerate data skew."""

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, expr, lit, pmod, row_number, xxhash64

from tallystick.operators.hot_keys import (
    SplitPoint,
    is_hot_key,
    key_hash,
    sample_split_points,
)
from tallystick.settings import BROADCAST_BYTES

_BLOOM_BLOCK_BITS = 21


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate(
    rows: DataFrame, keys: Sequence[Column | str], /, **agg_exprs: str
) -> DataFrame:
    """Group by ``keys`` and compute one column for each named SQL aggregate."""
    return rows.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], agg_func: str, order_by: str
) -> DataFrame:
    value_columns = ", ".join(f"`{name}`" for name in rows.columns if name not in keys)
    return aggregate(
        rows, keys, _row=f"{agg_func}(struct({value_columns}), {order_by})"
    ).selectExpr(*keys, "_row.*")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: str = "seq"
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key. Duplicates are combined before the shuffle."""
    return _deduplicate_by_key(rows, keys, "min_by", order_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: str = "seq"
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key. Duplicates are combined before the shuffle."""
    return _deduplicate_by_key(rows, keys, "max_by", order_by)


def deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Keep the first arrival of each event id. Events with a null id cannot be compared, so all are kept."""
    keyed_df = events_df.selectExpr("*", "if(event_id IS NULL, seq, NULL) AS _apart")
    return first_per_key(keyed_df, ["event_id", "_apart"]).drop("_apart")


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    salt_by: str = "seq",
    cuts: Sequence[SplitPoint] | None = None,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to ``lookup_df``, which has one row per key.

    A hot key's rows are distributed over one salt per slice by hashing the ``salt_by`` column, and its lookup
    row is replicated for each salt. Other keys are not salted. Salts are deterministic, so task retries are
    safe. Pass precomputed split points as ``cuts`` to skip sampling ``rows``. Null keys never match.
    """
    cuts = sample_split_points(rows, keys) if cuts is None else cuts
    if not cuts:
        return rows.join(lookup_df, list(keys), how)
    hash_expr = key_hash(keys)
    slice_counts_sql = ", ".join(
        f"{key}L, {count + 1}L"
        for key, count in Counter(point.key for point in cuts).items()
    )
    num_salts_expr = (
        f"if({is_hot_key(hash_expr, cuts)}, map({slice_counts_sql})[{hash_expr}], 1L)"
    )
    salted_df = rows.selectExpr(
        "*", f"pmod(xxhash64({salt_by}), {num_salts_expr}) AS _salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0L, {num_salts_expr} - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def adaptive_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    row_bytes: str = "64",
    salt_by: str,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to the materialised lookup table ``lookup_df``.

    The table's size is first estimated by summing the SQL expression ``row_bytes``. A small table is broadcast.
    Otherwise both sides are shuffled, and hot keys are salted by ``salt_by``.
    """
    estimated_bytes = lookup_df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
    if estimated_bytes <= BROADCAST_BYTES.value(rows.sparkSession):
        return rows.join(broadcast(lookup_df), list(keys), how)
    return salted_join(rows, lookup_df, keys, how, salt_by=salt_by)


def bloom_prefilter(
    rows: DataFrame, keys_df: DataFrame, block_index_bits: int = _BLOOM_BLOCK_BITS
) -> DataFrame:
    """Filter ``rows`` to those whose key may be in ``keys_df``, whose columns define the key.

    The keys are broadcast as a blocked Bloom filter of at most ``2 ** block_index_bits`` 64-bit blocks, so
    ``rows`` is never shuffled. There are no false negatives. The false positive rate is about 1 in 10,000
    for one million keys, and 1 in 15 for twenty million.
    """
    hash_expr = key_hash(keys_df.columns)
    block_expr = f"shiftrightunsigned({hash_expr}, {64 - block_index_bits}) AS _cell"
    mask_expr = " | ".join(
        f"shiftleft(1L, shiftright({hash_expr}, {shift}) & 63)" for shift in (0, 6, 12)
    )
    bloom_filter_df = aggregate(
        keys_df, [expr(block_expr)], _bits=f"bit_or({mask_expr})"
    )
    joined_df = rows.selectExpr("*", block_expr).join(
        broadcast(bloom_filter_df), "_cell"
    )
    return joined_df.filter(f"(({mask_expr}) & ~_bits) = 0").drop("_cell", "_bits")


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based row number in ``rank_col``.

    Spark applies the limit within each input partition before the shuffle, but only up to
    ``windowGroupLimitThreshold``. For larger limits, a first pass over salted keys prunes the rows instead.
    """

    def limit_per_group(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        ranked_df = df.withColumn(
            rank_col,
            row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return ranked_df.filter(f"{rank_col} <= {n}")

    conf = rows.sparkSession.conf
    if n >= int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_salts = int(conf.get("spark.sql.shuffle.partitions"))
        rows = limit_per_group(
            rows, *keys, pmod(xxhash64(*rows.columns), lit(num_salts))
        )
    return limit_per_group(rows, *keys)
