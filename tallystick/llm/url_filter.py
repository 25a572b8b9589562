"""Allow or block pages by host and path, using a sort-merge range join built only from DataFrame functions.

A canonical key is a reversed host followed by a path, such as ``com.example?/en/``. A URL has one key for
its own host and one for each parent domain. A rule covers the interval of all keys prefixed by its own key,
so any two intervals are either nested or disjoint. Rules and URLs are sorted together and matched in a single
sweep-line pass. Neither side is broadcast, so the rule list can be as large as the crawl.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    inline,
    last,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
    when,
)

from tallystick.llm.frames import materialize_to_storage
from tallystick.llm.text import ascii_lower, url_host, url_path
from tallystick.operators.keyed import aggregate, salted_join, union_all

ALLOW, BLOCK = "allow", "block"

# Operations on the stack of active rules. Events with the same key are ordered push, lookup, pop.
_PUSH, _LOOK, _POP = 1, 0, -1

# Both delimiters are safe: hosts never contain a question mark, and UTF-8 never contains the byte 0xFF.
_KEY = "CAST(concat(array_join({labels}, '.'), '?', path) AS binary)"
_END_OF_INTERVAL = "concat(key, X'FF')"
_REVERSED_LABELS = "reverse(split(host, '[.]'))"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of ``(verdict, host, path)`` tuples."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1).select(
        inline(
            rules_array.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            )
        )
    )


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return each distinct rule's ``key``, host ``depth`` and a ``rule`` struct that sorts by precedence."""
    validated_verdict = f"if(verdict IN ('{ALLOW}', '{BLOCK}'), verdict, raise_error('a verdict is {ALLOW} or {BLOCK}'))"
    normalized_df = rules.select(
        ascii_lower("host").alias("host"),
        expr("make_valid_utf8(coalesce(path, '')) AS path"),
        expr(f"{validated_verdict} = '{BLOCK}' AS blocks"),
    )
    return aggregate(
        normalized_df.filter("host <> ''"), ["host", "path"], blocks="bool_or(blocks)"
    ).selectExpr(
        f"{_KEY.format(labels=_REVERSED_LABELS)} AS key",
        f"size({_REVERSED_LABELS}) AS depth",
        "struct(length(host || path) AS length, length(host) AS host_length, host || path AS name, blocks) AS rule",
    )


def _range_partition_events(urls_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """Build the sweep events and range-partition them into balanced slices that can be swept independently."""
    max_depth = intervals_df.selectExpr("coalesce(max(depth), 1)").first()[0]
    lookups_df = (
        urls_df.selectExpr("*", f"{_REVERSED_LABELS} AS labels")
        .selectExpr(
            "*", f"explode(sequence(1, least(size(labels), {max_depth}))) AS depth"
        )
        .selectExpr(
            f"{_KEY.format(labels='slice(labels, 1, depth)')} AS key",
            f"{_LOOK} AS step",
            "host",
            "path",
        )
    )
    bounds_df = intervals_df.selectExpr(
        f"stack(2, key, {_PUSH}, {_END_OF_INTERVAL}, {_POP}) AS (key, step)", "rule"
    )
    # Use the host as a tiebreaker to avoid skew: URLs that share a key can then span many partitions.
    partitioned_df = union_all([lookups_df, bounds_df]).repartitionByRange(
        "key", desc("step"), "host"
    )
    events_df = materialize_to_storage(
        partitioned_df.withColumn("slice", spark_partition_id()), "url-events"
    )

    # Push a rule again in each partition that starts while it is active; its key sorts before that partition.
    spans_df = aggregate(
        events_df.filter(f"step <> {_LOOK}"),
        ["rule"],
        key="min(key)",
        opened="min(slice)",
        closed="max(slice)",
    )
    carryover_df = spans_df.filter("opened < closed").selectExpr(
        "key",
        f"{_PUSH} AS step",
        "rule",
        "explode(sequence(opened + 1, closed)) AS slice",
    )
    return union_all([events_df, carryover_df])


def _sweep_intervals(events_df: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` for each ``host`` and ``path`` that matches any rule.

    Two window functions track the stack of active rules. The stack height is the running sum of pushes and
    pops, and the top of the stack (the innermost rule) is the last rule pushed at that height.
    """

    def running_window(*partition_columns: str) -> Window:
        return (
            Window.partitionBy(*partition_columns)
            .orderBy("key", desc("step"))
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    with_height_df = events_df.withColumn(
        "height", F.sum("step").over(running_window("slice"))
    )
    pushed_rule = when(col("step") == _PUSH, col("rule"))
    with_top_df = with_height_df.withColumn(
        "top",
        last(pushed_rule, ignorenulls=True).over(running_window("slice", "height")),
    )
    return aggregate(
        with_top_df.filter(f"step = {_LOOK} AND height > 0"),
        ["host", "path"],
        rule="max(top)",
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, matching ``rule`` and ``verdict`` to ``pages``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest rule wins, with ties broken by the longer host, and a
    rule listed with both verdicts blocks. If no rule matches, ``rule`` is null and the verdict is ``default``.
    The same applies to a null URL or one without ``://``, whose host and path are empty. A rule with no host
    matches nothing, and a rule with no path matches every path. Duplicate rows each produce an output row,
    and existing columns with any of the four output names are overwritten.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict is {ALLOW} or {BLOCK}, not {default!r}")
    url = make_valid_utf8(col("url").cast("string"))
    parsed_df = pages.select(
        struct("*").alias("row"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    events_df = _range_partition_events(
        parsed_df.select("host", "path").distinct(),
        materialize_to_storage(_build_rule_intervals(rules), "url-rules"),
    )
    # Force a sort-merge join: verdicts compress so well that Spark would broadcast even a large table of them.
    verdicts_df = materialize_to_storage(
        _sweep_intervals(events_df), "url-verdicts"
    ).hint("merge")
    joined_df = salted_join(
        parsed_df, verdicts_df, ["host", "path"], salt_by="CAST(row AS string)"
    )
    added_columns = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("rule.name"),
        "verdict": when(col("rule").isNull(), default)
        .when(col("rule.blocks"), BLOCK)
        .otherwise(ALLOW),
    }
    passthrough_columns = {
        name: col("row")[name]
        for name in pages.columns
        if name.lower() not in added_columns
    }
    return joined_df.select(
        *(
            column.alias(name)
            for name, column in (passthrough_columns | added_columns).items()
        )
    )
