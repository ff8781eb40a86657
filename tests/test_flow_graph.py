"""Flow weights against power iteration over a matrix."""

from __future__ import annotations

import random

import numpy as np

from quarry.operators import flow_graph


def _weights(nodes: list[str], edges: set[tuple[str, str]]) -> dict[str, float]:
    at = {n: i for i, n in enumerate(nodes)}
    moves = np.zeros((len(nodes), len(nodes)))
    for a, b in edges:
        moves[at[b], at[a]] = 1
    out = moves.sum(axis=0)
    moves = np.where(out > 0, moves / np.where(out > 0, out, 1), 1 / len(nodes))
    w = np.full(len(nodes), 1 / len(nodes))
    for _ in range(500):
        w = 0.15 / len(nodes) + 0.85 * moves @ w
    return dict(zip(nodes, w))


def test_weights_equal_power_iteration(spark):
    rng = random.Random(9)
    nodes = [f"T{i}" for i in range(40)]
    edges = {(a, b) for a, b in ((rng.choice(nodes[:25]), rng.choice(nodes[:35])) for _ in range(80)) if a != b} | {("T1", "T2"), ("T2", "T1")}
    table = spark.createDataFrame([(*e, s) for e in sorted(edges) for s in ("s1", "s2")], "source_technology_id string, target_technology_id string, source_id string")
    got = flow_graph.flow_rank(spark.createDataFrame([(n,) for n in nodes], "technology_id string"), table).collect()
    want = _weights(nodes, edges)
    assert {r.technology_id for r in got} == set(nodes) and abs(sum(r.weight for r in got) - 1) < 1e-9
    assert all(abs(r.weight / want[r.technology_id] - 1) < 1e-3 for r in got)
    assert all(r.incoming_edges == sum(b == r.technology_id for _, b in edges) for r in got)


def test_graph_without_edges_or_nodes(spark):
    nodes = spark.createDataFrame([("T1",), ("T2",)], "technology_id string")
    edges = spark.createDataFrame([], "source_technology_id string, target_technology_id string")
    assert sorted(map(tuple, flow_graph.flow_rank(nodes, edges).collect())) == [("T1", 0.5, 0), ("T2", 0.5, 0)]
    assert flow_graph.flow_rank(nodes.limit(0), edges).collect() == []


def test_shortest_paths_equal_a_plain_search(spark):
    rng = random.Random(3)
    edges = {(f"T{rng.randrange(40)}", f"T{rng.randrange(40)}") for _ in range(70)} | {("T1", "T1")}
    pairs = {(f"T{rng.randrange(45)}", f"T{rng.randrange(45)}") for _ in range(60)} | {("T1", "T1")}
    columns = "source_technology_id string, target_technology_id string"
    found = flow_graph.shortest_paths(spark.createDataFrame(sorted(pairs) * 2, columns), spark.createDataFrame(sorted(edges) * 2, columns)).collect()

    def hops(start, goal):
        seen, front, n = {start}, {start}, 0
        while goal not in seen:
            front, n = {b for a, b in edges if a in front} - seen, n + 1
            if not front:
                return None
            seen |= front
        return n

    assert {(r[0], r[1]): r.hops for r in found} == {p: hops(*p) for p in pairs} and len(found) == len(pairs)
    for r in found:
        assert r.path == [] if r.hops is None else (r.path[0], r.path[-1], len(r.path)) == (r[0], r[1], r.hops + 1)
        assert set(zip(r.path, r.path[1:])) <= edges
    assert any(r.hops and r.hops > 2 for r in found) and any(r.hops is None for r in found)


def test_many_sources_take_few_rows_through_a_dense_graph(spark, monkeypatch):
    n, frozen = 150, []
    nodes = [f"T{i:03d}" for i in range(n)]
    edges = {(nodes[i], nodes[(i + d) % n]) for i in range(n) for d in range(1, 31)}
    pairs = [(a, nodes[(i + d) % n]) for i, a in enumerate(nodes) for d in (0, 30, 31, 149)]
    freeze = flow_graph.freeze

    def counted(df):
        frozen.append(freeze(df))
        return frozen[-1]

    monkeypatch.setattr(flow_graph, "freeze", counted)
    columns = "source_technology_id string, target_technology_id string"
    found = {(r[0], r[1]): r for r in flow_graph.shortest_paths(spark.createDataFrame(pairs, columns), spark.createDataFrame(sorted(edges), columns)).collect()}
    assert [found[p].hops for p in pairs] == [0, 1, 2, 5] * n
    assert all(len(r.path) == r.hops + 1 and set(zip(r.path, r.path[1:])) <= edges for r in found.values())
    # Every source reaches every node, which would be n * n rows.
    assert sum(df.count() for df in frozen) < n * n
