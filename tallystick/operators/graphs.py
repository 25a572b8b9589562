"""Graph algorithms whose iteration count is logarithmic in the length of the longest path."""

from pyspark.sql import DataFrame

from tallystick.operators.hot_keys import SplitPoint, sample_split_points
from tallystick.operators.keyed import aggregate, salted_join, union_all
from tallystick.runtime import stage_to_parquet
from tallystick.settings import MIN_SLICE_ROWS


def _get_split_points(df: DataFrame, join_key: str, row_count: int) -> list[SplitPoint]:
    """Return split points for a salted join. Most iterations have a ``row_count`` small enough to skip sampling."""
    return (
        sample_split_points(df, [join_key])
        if row_count > MIN_SLICE_ROWS.value(df.sparkSession)
        else []
    )


def _large_star(edges_df: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    min_neighbours_df = aggregate(
        edges_df, ["high"], target="min(low)"
    ).withColumnRenamed("high", "low")
    joined_df = salted_join(
        edges_df,
        min_neighbours_df,
        ["low"],
        salt_by="high",
        cuts=_get_split_points(edges_df, "low", edge_count),
    )
    return joined_df.selectExpr("high", "coalesce(target, low) AS low", "low AS former")


def _run_star_round(edges_df: DataFrame, edge_count: int) -> DataFrame:
    """Run large-star, then small-star, which connects each node and its smaller neighbours to their minimum."""
    large_star_df = _large_star(edges_df, edge_count)
    min_neighbours_df = aggregate(large_star_df, ["high"], target="min(low)")
    joined_df = salted_join(
        large_star_df,
        min_neighbours_df,
        ["high"],
        salt_by="former",
        cuts=_get_split_points(edges_df, "high", edge_count),
    )
    return joined_df.selectExpr(
        "if(low = target, high, low) AS high", "target AS low"
    ).distinct()


def _measure_convergence(edges_df: DataFrame) -> tuple[int, int]:
    """Return the edge count and the number of nodes that are neither a star centre nor a leaf."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    degrees_df = aggregate(
        endpoints_df, ["node"], degree="count(*)", smaller="count_if(is_high)"
    )
    return tuple(
        degrees_df.selectExpr(
            "sum(smaller)", "count_if(smaller > 0 AND degree > 1)"
        ).first()
    )


def connected_components(links_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each linked ``node`` with its ``component``, identified by the component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and no adjacency list is collected.
    """
    oriented_df = links_df.selectExpr(
        f"greatest({src_col}, {dst_col}) AS high", f"least({src_col}, {dst_col}) AS low"
    )
    edges_df = stage_to_parquet(oriented_df.filter("high <> low").distinct(), "edges")
    edge_count, unconverged_count = _measure_convergence(edges_df)
    while unconverged_count:
        edges_df = stage_to_parquet(_run_star_round(edges_df, edge_count), "edges")
        edge_count, unconverged_count = _measure_convergence(edges_df)
    leaves_df = edges_df.selectExpr("high AS node", "low AS component")
    return leaves_df.union(
        edges_df.selectExpr("low AS node", "low AS component").distinct()
    )


def find_paths_to_roots(nodes_df: DataFrame) -> DataFrame:
    """Follow parent pointers, and return ``node``, ``root`` and ``distance`` for nodes that reach a root.

    ``nodes_df`` has one row per ``node``. A root has distance 0 and a non-null ``root``, which may be any
    value describing it. Every other node has a ``parent`` among the nodes and its ``distance`` to that parent.

    Uses pointer jumping: each iteration replaces a node's pointer with its parent's, doubling the hops covered.
    If an iteration resolves no nodes, the remaining ones are in or lead to cycles and are dropped.
    """
    resolved_dfs = []
    nodes_df = stage_to_parquet(nodes_df, "paths")
    while True:
        resolved_dfs.append(nodes_df.filter("root IS NOT NULL"))
        resolved_count, unresolved_count = nodes_df.selectExpr(
            "count(root)", "count_if(root IS NULL)"
        ).first()
        if not resolved_count or not unresolved_count:
            return union_all(resolved_dfs).selectExpr("node", "root", "distance")
        unresolved_df = nodes_df.filter("root IS NULL")
        parents_df = union_all([unresolved_df, *resolved_dfs]).selectExpr(
            "node AS parent", "struct(parent, root, distance) AS ahead"
        )
        split_points = _get_split_points(unresolved_df, "parent", unresolved_count)
        next_nodes_df = salted_join(
            unresolved_df,
            parents_df,
            ["parent"],
            "inner",
            salt_by="node",
            cuts=split_points,
        ).selectExpr(
            "node",
            "ahead.parent",
            "ahead.root",
            "try_add(distance, ahead.distance) AS distance",
        )
        nodes_df = stage_to_parquet(next_nodes_df, "paths")
