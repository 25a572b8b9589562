"""Test graph algorithms on long paths, star graphs and cycles."""

import random

from tallystick.operators.graphs import connected_components, find_paths_to_roots
from tests.support import create_df, collect_rows


def test_connected_components_of_long_path_star_and_cycle(stressed):
    node_ids = random.Random(3).sample(range(1000), 300)
    path = node_ids[:150]
    star = node_ids[150:280]
    cycle = node_ids[280:]
    edges = [
        *zip(path, path[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (5000, 5000),
    ]
    edges_df = create_df(
        stressed,
        {"a": "bigint", "b": "bigint"},
        ({"a": a, "b": b} for a, b in edges * 2),
    )
    actual = sorted(
        (row["node"], row["component"])
        for row in collect_rows(connected_components(edges_df, "a", "b"))
    )
    assert actual == sorted(
        (node, min(component))
        for component in (path, star, cycle)
        for node in component
    )


def test_finds_paths_to_roots_and_excludes_cycles(stressed):
    path_nodes = [{"node": 0, "root": "start", "distance": 0}]
    path_nodes += [{"node": n, "parent": n - 1, "distance": 2} for n in range(1, 40)]
    rootless_nodes = [
        {"node": n, "parent": p, "distance": 1}
        for n, p in {50: 50, 60: 61, 61: 62, 62: 60, 63: 62}.items()
    ]
    schema = {
        "node": "bigint",
        "parent": "bigint",
        "root": "string",
        "distance": "bigint",
    }
    nodes_df = create_df(stressed, schema, path_nodes + rootless_nodes)
    assert sorted(map(tuple, find_paths_to_roots(nodes_df).collect())) == [
        (n, "start", 2 * n) for n in range(40)
    ]
