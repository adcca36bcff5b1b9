import pytest

from clicklake.plans import reports
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (reports.brand_daily_summary, reports.BRAND_DAILY_SUMMARY_SQL),
    (reports.all_brands_daily_summary, reports.ALL_BRANDS_DAILY_SUMMARY_SQL),
    (reports.category_totals, reports.CATEGORY_TOTALS_SQL),
    (reports.day_category_totals, reports.DAY_CATEGORY_TOTALS_SQL),
    (reports.category_daily_average, reports.CATEGORY_DAILY_AVERAGE_SQL),
    (reports.category_share, reports.CATEGORY_SHARE_SQL),
    (reports.category_daily_stddev, reports.CATEGORY_DAILY_STDDEV_SQL),
    (reports.top_view_summary_rows, reports.TOP_VIEW_SUMMARY_ROWS_SQL),
    (reports.brand_weekly_summary, reports.BRAND_WEEKLY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, mid_root, job, sql):
    assert_same_rows(rows_of_spark(job(spark, mid_root)), rows_of_duck(duck(mid_root), sql))


def test_summary_is_all_brands_filtered(spark, mid_root):
    one = reports.brand_daily_summary(spark, mid_root)
    every = reports.all_brands_daily_summary(spark, mid_root).where("brand = 'korvana'")
    assert one.exceptAll(every).count() == 0
    assert every.exceptAll(one).count() == 0


def test_report_orders(spark, mid_root):
    totals = [r["total"] for r in reports.category_totals(spark, mid_root).collect()]
    present = [t for t in totals if t is not None]
    assert present == sorted(present, reverse=True)
    assert totals[: len(present)] == present
    positions = [r["position"] for r in reports.top_view_summary_rows(spark, mid_root).collect()]
    assert positions == list(range(1, len(positions) + 1))


def test_shares_sum_to_one(spark, mid_root):
    shares = [r["share"] for r in reports.category_share(spark, mid_root).collect() if r["share"] is not None]
    assert abs(sum(shares) - 1.0) < 1e-9
