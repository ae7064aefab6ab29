"""Zone-flow ranking and clusters against brute-force computations in numpy and Python."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from refinery.operators import zone_graph as zg
from tests.compare import assert_matches_sql


def _pagerank(pairs: list[tuple[int, int]], d: float = 0.85) -> dict[int, float]:
    nodes = sorted({u for u, _ in pairs} | {v for _, v in pairs})
    idx = {z: i for i, z in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (u, v), c in Counter(p for p in pairs if p[0] != p[1]).items():
        w[idx[u], idx[v]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        has = out > 0
        flow += (r[has, None] * w[has] / out[has, None]).sum(axis=0)
        nxt = (1 - d) / n + d * (flow + r[~has].sum() / n)
        if np.abs(nxt - r).sum() < 1e-15:
            r = nxt
            break
        r = nxt
    return {z: r[i] for z, i in idx.items()}


def _components(pairs: list[tuple[int, int]], min_trips: int) -> dict[int, tuple[int, int]]:
    nodes = {u for u, _ in pairs} | {v for _, v in pairs}
    parent = {z: z for z in nodes}

    def find(z):
        while parent[z] != z:
            parent[z] = parent[parent[z]]
            z = parent[z]
        return z

    for (a, b), c in Counter((min(u, v), max(u, v)) for u, v in pairs if u != v).items():
        if c >= min_trips:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups: dict[int, list[int]] = {}
    for z in nodes:
        groups.setdefault(find(z), []).append(z)
    return {z: (min(g), len(g)) for g in groups.values() for z in g}


def _trips(spark, pairs):
    return spark.createDataFrame(pairs, "pu_location_id int, do_location_id int")


# A hand-made flow graph: a cycle, a dangling sink (4), a self-loop and an isolated zone (9).
TOY = [(1, 2), (2, 3), (3, 1), (1, 3), (3, 4), (3, 4), (9, 9), (5, 1)]


def test_rank_toy_graph(spark):
    got = {r.location_id: r.rank for r in zg.zone_flow_rank(_trips(spark, TOY)).collect()}
    want = _pagerank(TOY)
    assert got.keys() == want.keys()
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for z in want:
        assert got[z] == pytest.approx(want[z], rel=1e-8)


def test_rank_matches_power_iteration(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/trip_records_raw.parquet")
    pairs = [(r.pu_location_id, r.do_location_id) for r in raw.select("pu_location_id", "do_location_id").collect()]
    got = {r.location_id: r.rank for r in zg.zone_flow_rank(raw).collect()}
    want = _pagerank(pairs)
    assert got.keys() == want.keys()
    for z in want:
        assert got[z] == pytest.approx(want[z], rel=1e-7)


def test_components_toy_graph(spark):
    pairs = TOY * 20
    got = {r.location_id: (r.component, r.size) for r in zg.zone_flow_components(_trips(spark, pairs)).collect()}
    assert got == _components(pairs, 20)
    assert got[9] == (9, 1)


def test_components_match_union_find(spark, mid_dir):
    raw = spark.read.parquet(f"{mid_dir}/trip_records_raw.parquet")
    pairs = [(r.pu_location_id, r.do_location_id) for r in raw.select("pu_location_id", "do_location_id").collect()]
    got = {r.location_id: (r.component, r.size) for r in zg.zone_flow_components(raw).collect()}
    assert got == _components(pairs, 20)


def test_empty_trips_give_empty_graph_results(spark):
    empty = _trips(spark, [])
    assert zg.zone_flow_rank(empty).count() == 0
    assert zg.zone_flow_components(empty).count() == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_components_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_matches_sql(zg.zone_flow_components_query(spark, d), d, zg.ZONE_FLOW_COMPONENTS_SQL)


def test_missing_zone_ids_are_not_nodes(spark):
    pairs = TOY + [(None, 1), (2, None), (None, None)]
    got = {r.location_id: r.rank for r in zg.zone_flow_rank(_trips(spark, pairs)).collect()}
    assert None not in got and sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    assert got == pytest.approx(_pagerank(TOY), rel=1e-8)
    comps = {r.location_id for r in zg.zone_flow_components(_trips(spark, pairs * 20)).collect()}
    assert None not in comps
