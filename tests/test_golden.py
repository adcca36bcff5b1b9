"""A hand-written fourteen-row log with expected results worked out by hand.

The rows are made up for the test. They hold the cases the operators exist
for: an exact repeat, a price spelt two ways, a product with two prices, a
session with two users, events either side of midnight, a NULL session,
missing and one-level categories, a missing brand, an unreadable price, a
missing product id, a slashed date and a fourth event type.
"""

import pytest
from pyspark.sql import functions as F

from clicklake.operators import lake, quality, relational, summary
from clicklake.plans import tables as table_jobs
from clicklake.sources.files import scan_csv
from clicklake.sources.tables import RAW_COLUMNS

LOG = """event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session
2019-11-01 09:00:00 UTC,view,1,10,electronics.phone,acme,100.00,u1,s1
2019-11-01 09:00:00 UTC,view,1,10,electronics.phone,acme,100.00,u1,s1
2019-11-01 09:05:00 UTC,cart,1,10,electronics.phone,acme,100.0,u1,s1
2019-11-02 10:00:00 UTC,view,1,10,electronics.phone,acme,90.00,u2,s2
2019-11-02 10:01:00 UTC,view,1,10,electronics.phone,acme,90.00,u3,s2
2019-11-02 10:09:00 UTC,purchase,1,10,electronics.phone,acme,90.00,u2,s2
2019-11-01 23:59:59 UTC,view,2,20,electronics.video.tv,acme,1000.00,u1,s1
2019-11-02 00:00:00 UTC,view,3,30,home.kitchen.oven.steam,acme,99.00,u4,
2019-11-02 11:00:00 UTC,view,4,40,,acme,5.50,u4,s4
2019-11-02 11:01:00 UTC,view,5,50,toys,acme,20.00,u4,s4
2019-11-02 11:02:00 UTC,view,6,60,apparel.shoes,,30.00,u4,s4
2019-11-03 08:00:00 UTC,view,7,70,home.lamp,acme,n/a,u5,s5
2019-11-03 08:01:00 UTC,view,,70,home.lamp,acme,12.00,u5,s5
2019/11/03 08:02:00,remove_from_cart,8,10,electronics.phone,zenith,250.00,u5,s5
"""

SUMMARY = {
    (2019, 11, 1, "cart", "acme", "phone"): 190.0,
    (2019, 11, 1, "view", "acme", "phone"): 190.0,
    (2019, 11, 1, "view", "acme", "tv"): 1000.0,
    (2019, 11, 2, "purchase", "acme", "phone"): 190.0,
    (2019, 11, 2, "view", "acme", "category3"): 5.5,
    (2019, 11, 2, "view", "acme", "oven"): 99.0,
    (2019, 11, 2, "view", "acme", "phone"): 380.0,
    (2019, 11, 2, "view", "acme", None): 20.0,
    (2019, 11, 3, "view", "acme", "lamp"): None,
    (2019, 11, 2, "view", "none", "shoes"): 30.0,
    (None, None, None, "remove_from_cart", "zenith", "phone"): 250.0,
}


def _csv(tmp_path, text, name="log.csv"):
    path = tmp_path / name
    path.write_text(text)
    return str(path)


@pytest.fixture()
def raw(spark, tmp_path):
    return scan_csv(spark, _csv(tmp_path, LOG), RAW_COLUMNS)


def _summary_rows(df):
    return {tuple(r[:6]): r[6] for r in df.collect()}


def test_row_counts(raw):
    products, events = lake.product_table(raw), lake.event_table(raw)
    assert raw.count() == 14
    assert relational.dedup_rows(raw).count() == 13
    assert products.count() == 9
    assert events.count() == 12
    assert lake.user_session_table(raw).count() == 5
    assert relational.distinct_keys(events.where("user_session IS NOT NULL"), *lake.EVENT_COLUMNS).count() == 11


def test_all_brands_summary(raw):
    got = _summary_rows(summary.daily_summary(lake.product_table(raw), lake.event_table(raw)))
    assert got == SUMMARY


def test_brand_summary_is_its_slice(raw):
    got = _summary_rows(summary.daily_summary(lake.product_table(raw), lake.event_table(raw), "acme"))
    assert got == {k: v for k, v in SUMMARY.items() if k[4] == "acme"}
    assert sum(v for v in got.values() if v is not None) == pytest.approx(2074.5)


def test_view_reports(raw):
    s = summary.daily_summary(lake.product_table(raw), lake.event_table(raw), "acme")
    totals = [(r[0], r[1]) for r in summary.category_totals(s).collect()]
    assert totals == [("tv", 1000.0), ("phone", 570.0), ("oven", 99.0), (None, 20.0), ("category3", 5.5), ("lamp", None)]
    avg = dict(summary.category_daily_average(s).collect())
    assert avg["phone"] == 285.0 and avg["lamp"] is None
    share = dict(summary.category_share(s).collect())
    assert share["tv"] == pytest.approx(0.590145, abs=1e-6)
    assert share["category3"] == pytest.approx(0.003246, abs=1e-6)
    assert share["lamp"] is None
    std = dict(summary.category_daily_stddev(s).collect())
    assert std["phone"] == pytest.approx(134.3503, abs=1e-4)
    assert std["tv"] is None
    top = summary.top_summary_rows(s).collect()
    assert [r["position"] for r in top] == list(range(1, 8))
    assert top[0]["category_micro"] == "tv" and top[-1]["total_sum"] is None


def test_rankings_and_counts(raw):
    products = lake.product_table(raw)
    brands = relational.counts_by(relational.filter_not_equals(products, "brand", "none"), "brand")
    assert dict(brands.collect()) == {"acme": 7, "zenith": 1}
    codes = dict(relational.counts_by(products, "category_code").collect())
    assert codes["electronics.phone"] == 3
    cal = lake.event_calendar(lake.event_table(raw))
    per_day = {tuple(r[:3]): r[3] for r in relational.counts_by(cal, "year", "month", "day").collect()}
    assert per_day == {(2019, 11, 2): 7, (2019, 11, 1): 3, (2019, 11, 3): 1, (None, None, None): 1}
    types = relational.counts_by(lake.event_table(raw), "event_type").orderBy(F.desc("event_type")).collect()
    assert [(r[0], r[1]) for r in types] == [("view", 9), ("remove_from_cart", 1), ("purchase", 1), ("cart", 1)]


def test_raw_profile(raw):
    got = {r["column_name"]: (r["null_count"], r["distinct_count"]) for r in quality.column_profile(raw).collect()}
    assert got == {
        "event_time": (0, 13), "event_type": (0, 4), "product_id": (1, 9), "category_id": (0, 7),
        "category_code": (1, 7), "brand": (1, 3), "price": (0, 11), "user_id": (0, 5), "user_session": (1, 5),
    }


def test_repeated_keys(raw):
    products, events, users = lake.product_table(raw), lake.event_table(raw), lake.user_session_table(raw)
    assert quality.repeated_key_count(products, ["product_id"]).first()[0] == 1
    assert quality.repeated_key_count(events, ["product_id"]).first()[0] == 1
    assert quality.repeated_key_count(events, ["user_session"]).first()[0] == 4
    assert quality.repeated_key_count(users, ["user_session"]).first()[0] == 1


def test_left_joins_keep_unmatched_keys(raw):
    keys = relational.distinct_keys(raw, "product_id", "brand")
    joined = relational.key_lookup(keys, lake.product_versions(raw), ["product_id", "brand"], "left")
    assert joined.count() == 10
    sessions = relational.key_lookup(
        relational.distinct_keys(raw, "user_session"), relational.distinct_keys(raw, "user_session", "user_id"), ["user_session"], "left"
    )
    assert sessions.where("user_session IS NULL AND user_id IS NULL").count() == 1


def test_session_settings_do_not_change_results(spark, raw):
    products, events = lake.product_table(raw), lake.event_table(raw)
    before = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    try:
        for ansi in ("true", "false"):
            for zone in ("UTC", "Asia/Kolkata"):
                spark.conf.set("spark.sql.ansi.enabled", ansi)
                spark.conf.set("spark.sql.session.timeZone", zone)
                assert _summary_rows(summary.daily_summary(products, events)) == SUMMARY
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_header_only_log(spark, tmp_path):
    empty = scan_csv(spark, _csv(tmp_path, LOG.splitlines()[0] + "\n"), RAW_COLUMNS)
    tables = {"product": lake.product_table(empty), "event": lake.event_table(empty)}
    checks = quality.quality_report(tables, [("product_key", "product", ["product_id"])]).collect()
    verdicts = {(r["table_name"], r["check_name"]): r["passed"] for r in checks}
    assert verdicts == {("product", "not_empty"): False, ("product", "product_key"): True}


def test_edge_rows(spark, tmp_path):
    text = LOG.splitlines()[0] + "\n" + "\n".join(
        [
            "2019-11-05 10:00:00 UTC,view,9,90,a.b.,acme,0.00,u9,s9",
            "2019-12-05 10:00:00 UTC,view,9,90,a.b.,acme,0.00,u9,s9",
            "2019-11-05 10:00:00 UTC,view,10,91,x,,1.00,u9,s9",
            "2019-11-05 10:00:00 UTC,view,10,91,x,none,1.00,u9,s9",
        ]
    ) + "\n"
    raw = scan_csv(spark, _csv(tmp_path, text), RAW_COLUMNS)
    products = lake.product_table(raw)
    assert products.where("product_id = '10'").count() == 2
    micro = {r["category_micro"] for r in lake.product_categories(products).where("product_id = '9'").collect()}
    assert micro == {""}
    s = summary.daily_summary(products, lake.event_table(raw), "acme")
    assert summary.category_share(s).first()["share"] is None
    days = summary.day_category_totals(s).collect()
    assert [(r["day"], r["category_micro"], r["total"]) for r in days] == [(5, "", 0.0)]


def test_columns_bind_by_header_name(spark, tmp_path, raw):
    lines = LOG.splitlines()
    header = lines[0].split(",")
    order = list(reversed(range(len(header))))

    def reorder(line):
        parts = line.split(",")
        return ",".join(parts[i] for i in order)

    shuffled = scan_csv(spark, _csv(tmp_path, "\n".join(reorder(x) for x in lines) + "\n", "shuffled.csv"), RAW_COLUMNS)
    assert sorted(shuffled.collect()) == sorted(raw.collect())


def test_preview_is_repeatable(spark, small_root):
    first = table_jobs.preview_raw_rows(spark, small_root).collect()
    again = table_jobs.preview_raw_rows(spark, small_root).collect()
    assert first == again and len(first) == 100
