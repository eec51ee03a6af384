"""Connected components against union-find, on made-up graphs and on the feeds."""

from __future__ import annotations

import random

from frostline.operators.components import connected_components
from frostline.plans import reports


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_components_of_random_graphs(spark):
    rng = random.Random(3)
    for trial in range(3):
        # Made-up graphs for the test: a long chain, a hub and scattered random edges.
        edges = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(0, 60)]
        edges += [("hub", f"h{i:03d}") for i in range(50)]
        edges += [(f"r{rng.randrange(80)}", f"r{rng.randrange(80)}") for _ in range(60)]
        df = spark.createDataFrame(edges, "u string, v string")
        got = dict(connected_components(df, hot_rows=5).collect())
        assert got == union_find(edges)


def test_installer_rater_components(spark, odd):
    got = reports.installer_rater_components(spark, odd).toPandas()
    current = reports._current_both(spark, odd).where("installer is not null and rater is not null") \
        .select("installer", "rater").distinct().collect()
    edges = [(f"installer:{i}", f"rater:{r}") for i, r in current]
    expected = union_find(edges)
    sizes = {}
    for comp in expected.values():
        sizes[comp] = sizes.get(comp, 0) + 1
    assert len(got) == len(expected)
    for role, name, comp, size in got.itertuples(index=False, name=None):
        node = f"{role}:{name}"
        assert expected[node] == comp and sizes[comp] == size
