"""Price changes, cohorts, carts, dashboard, star schema, masked log and drop audit against reference SQL and plain counts."""

import pytest
from pyspark.sql import functions as F

from clicklake.operators import price_changes, star
from clicklake.operators.lake import EVENT_COLUMNS, event_table, merged_events
from clicklake.plans import  drops, shop
from clicklake.sources.tables import RAW_COLUMNS, raw_events
from tests.oracle import assert_same_rows, rows_of_duck, rows_of_spark
from tests.test_drops import _duck_with_drops, _expected
SCHEMA = ", ".join(f"{c} string" for c in RAW_COLUMNS)


@pytest.mark.parametrize("job,sql", [(shop.open_cart_items, shop.OPEN_CART_ITEMS_SQL), (shop.daily_sales_dashboard, shop.DAILY_SALES_DASHBOARD_SQL)])
def test_jobs_with_drops_match_reference_sql(spark, mid_root, job, sql):
    con, _ = _duck_with_drops(mid_root, _expected(mid_root)[0])
    con.execute("SET TimeZone = 'UTC'")
    assert_same_rows(rows_of_spark(job(spark, mid_root)), rows_of_duck(con, sql))


def test_drop_audit_adds_up(spark, mid_root, tmp_path):
    good, bad = _expected(mid_root)
    raw = raw_events(spark, mid_root)
    known = {tuple(r) for r in event_table(raw).collect()}
    want = {}
    at = [2 + RAW_COLUMNS.index(c) for c in EVENT_COLUMNS]
    for row in sorted(good, key=lambda r: r[:2]):
        counts = want.setdefault(row[0], [0, 0, 0, 0])
        event = tuple(row[i] for i in at)
        counts[1 if event[2] is None else 2 if event in known else 3] += 1
        known |= set() if event[2] is None else {event}
    for row in bad:
        want.setdefault(row[0], [0, 0, 0, 0])[0] += 1
    got = {r["file_name"]: list(r)[1:] for r in drops.drop_load_audit(spark, mid_root).collect()}
    assert {f: c for f, c in got.items() if c[0]} == {f: [sum(c), *c] for f, c in want.items()}
    merged = drops.merge_drops_into_lake(spark, mid_root, str(tmp_path / "merge")).count()
    assert sum(c[4] for c in got.values()) == merged - event_table(raw).count()


def test_audit_of_a_file_with_only_a_header(spark):
    lines = spark.createDataFrame([("drops/2023-12-01/a.csv", 1, ",".join(RAW_COLUMNS))], "file_name string, line_no long, line string")
    assert [tuple(r) for r in drops.load_audit(spark.createDataFrame([], SCHEMA), lines).collect()] == [("drops/2023-12-01/a.csv", 0, 0, 0, 0, 0)]


def test_hot_product_is_counted_by_the_hour(spark):
    """A made-up product with all events: the counting windows split it by hour."""
    rows = [(f"2023-11-{d:02} {h:02}:{m:02}:00 UTC", "view", "1", None, None, None, str(d), "u", "s") for d in range(1, 21) for h in range(6) for m in range(0, 60, 5)]
    events = merged_events(spark.createDataFrame(rows, SCHEMA), labels=False)
    got = {r["changed_at"].day: r for r in price_changes.price_change_effect(events).collect()}
    assert len(got) == 19
    assert all(r["views_before"] == 72 * min(d - 1, 7) and r["views_after"] == 72 * min(21 - d, 7) for d, r in got.items())
    seconds = price_changes.product_seconds(events)
    plan = price_changes.counts_before(seconds, seconds.select("product_id", "t"))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(product_id" in plan and ", hour#" in plan


def test_broken_star_keys_are_reported(spark, mid_root):
    raw = raw_events(spark, mid_root)
    facts, products = star.fact_table(raw), star.product_dimension(raw)
    last = products.orderBy(F.desc("product_id")).limit(1)
    broken = products.join(products.orderBy("product_id").limit(3), "product_id", "left_anti").unionByName(last)
    good = {r["check_name"]: r["observed"] for r in star.star_checks(facts, {"product": (products, "product_id")}).collect()}
    bad = {r["check_name"]: r["observed"] for r in star.star_checks(facts, {"product": (broken, "product_id")}).collect()}
    assert good == {"unique_product_id": 0, "known_product_id": 0} and bad == {"unique_product_id": 1, "known_product_id": 3}
