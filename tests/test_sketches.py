"""Approximate jobs checked against exact answers within their stated error."""

import math

import pytest

from clicklake.plans import sketches
from clicklake.plans.lake_sql import EVENT_DATE_SQL, PRICE_DECIMAL_SQL
from clicklake.sources.tables import RAW_COLUMNS
from tests.oracle import duck


def test_distinct_users_within_error(spark, mid_root):
    from clicklake.operators import sketches as ops
    from clicklake.sources.tables import raw_events

    con = duck(mid_root)
    exact = {
        (d, b): n
        for d, b, n in con.execute(
            f"SELECT {EVENT_DATE_SQL.format(col='event_time')} AS d, brand, count(DISTINCT user_id) FROM shop_events GROUP BY ALL"
        ).fetchall()
    }
    got = {(r[0], r[1]): r[2] for r in ops.distinct_users_by_brand_day(raw_events(spark, mid_root)).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / v for k, v in exact.items() if v]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_price_quantiles_are_ranked_prices(spark, mid_root):
    con = duck(mid_root)
    rows = con.execute(
        f"SELECT category_code, CAST({PRICE_DECIMAL_SQL.format(col='price')} AS DOUBLE) AS p FROM "
        f"(SELECT DISTINCT {', '.join(RAW_COLUMNS)} FROM shop_events) d WHERE p IS NOT NULL"
    ).fetchall()
    groups = {}
    for c, p in rows:
        groups.setdefault(c, []).append(p)
    got = {r[0]: r[1:] for r in sketches.approx_price_quantiles_by_category(spark, mid_root).collect()}
    assert set(got) == set(groups)
    for c, prices in groups.items():
        prices.sort()
        n = len(prices)
        p50, p90, p99 = got[c]
        assert p50 <= p90 <= p99
        for q, v in zip((0.5, 0.9, 0.99), got[c]):
            lo = prices.index(v) + 1
            hi = n - prices[::-1].index(v)
            # Ranks are whole numbers, so a rank within one of q * n is the closest a value can be.
            tol = max(0.01 * n, 1.0)
            assert lo - tol <= q * n <= hi + tol, (c, q, v)


def test_heavy_hitters(spark, mid_root):
    con = duck(mid_root)
    counts = dict(con.execute("SELECT product_id, count(*) FROM shop_events WHERE event_type='view' AND product_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r[0]: r[1] for r in sketches.heavy_hitter_products(spark, mid_root).collect()}
    assert all(p in got for p, c in counts.items() if c >= 0.001 * n)
    assert all(counts[p] >= 0.0005 * n and abs(v - counts[p]) <= 0.0001 * n for p, v in got.items())


def test_approx_column_profile(spark, mid_root):
    from clicklake.operators import quality as ops
    from clicklake.sources.tables import raw_events

    con = duck(mid_root)
    got = {r["column_name"]: r for r in ops.approx_column_profile(raw_events(spark, mid_root)).collect()}
    for c in RAW_COLUMNS:
        nulls, distinct = con.execute(f"SELECT count(*) FILTER (WHERE {c} IS NULL), count(DISTINCT {c}) FROM shop_events").fetchall()[0]
        assert got[c]["null_count"] == nulls
        assert math.isclose(got[c]["distinct_estimate"], distinct, rel_tol=0.05)
