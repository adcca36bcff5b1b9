"""Graph jobs checked against brute force on the collected memberships."""

import random
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from clicklake.operators.components import smallest_reachable
from clicklake.plans import graphs
from clicklake.sources.tables import table_path
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.fixture(scope="module")
def memberships(small_root):
    rows = duckdb.sql(
        f"SELECT DISTINCT user_session, product_id FROM read_parquet('{table_path(small_root, 'shop_events')}') "
        "WHERE event_type = 'view' AND user_session IS NOT NULL AND product_id IS NOT NULL"
    ).fetchall()
    by_session = defaultdict(set)
    for s, p in rows:
        by_session[s].add(p)
    return by_session


def test_components_match_union_find(spark, small_root, memberships):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for products in memberships.values():
        for p in products:
            parent.setdefault(p, p)
        first = min(products)
        for p in products:
            ra, rb = find(first), find(p)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for p in parent:
        groups[find(p)].append(p)
    want = {p: (min(g), len(g)) for g in groups.values() for p in g}
    got = {r["product_id"]: (r["component_id"], r["component_size"]) for r in graphs.coview_product_components(spark, small_root).collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    """A shuffled chain of 800 nodes, a star and a self-link."""
    names = [f"{i:04d}" for i in range(800)]
    random.Random(3).shuffle(names)
    pairs = [*zip(names, names[1:]), *[("x5", f"x{i}") for i in range(1, 9)], ("y", "y")]
    roots = smallest_reachable(spark.createDataFrame(pairs, "a string, b string"))
    want = {n: "0000" for n in names if n != "0000"} | {f"x{i}": "x1" for i in range(2, 9)}
    assert {r["node"]: r["root"] for r in roots.collect()} == want


def test_rank_solves_the_linear_system(spark, small_root, memberships):
    w = defaultdict(float)
    for products in memberships.values():
        ps = sorted(products)
        for i, a in enumerate(ps):
            for b in ps[i + 1:]:
                w[(a, b)] += 1
                w[(b, a)] += 1
    nodes = sorted({a for a, _ in w})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), v in w.items():
        m[idx[a], idx[b]] = v
    col = m.sum(axis=0)
    exact = np.linalg.solve(np.eye(n) - 0.85 * m / col, np.full(n, 0.15 / n))
    got = {r["product_id"]: r["rank"] for r in graphs.coview_product_rank(spark, small_root).collect()}
    assert set(got) == set(nodes)
    for p, i in idx.items():
        assert abs(got[p] - exact[i]) <= 1e-4 * exact[i]
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_co_purchase_pairs(spark, mid_root):
    assert_same_rows(rows_of_spark(graphs.co_purchase_pairs(spark, mid_root)), rows_of_duck(duck(mid_root), graphs.CO_PURCHASE_PAIRS_SQL))
