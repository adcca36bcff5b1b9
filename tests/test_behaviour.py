import pytest

from clicklake.plans import behaviour as bh
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

NAMES = [
    "brand_top_products_daily",
    "product_price_history",
    "true_brand_revenue_daily",
    "purchase_total_inflation",
    "conversion_funnel_by_brand",
    "session_summary",
    "cart_abandonment_daily",
    "daily_active_users",
    "hourly_traffic_profile",
    "brand_event_pivot",
    "category_rollup_totals",
    "repeat_buyers",
    "brand_rank_within_category",
    "shared_session_report",
    "brand_name_variants",
    "user_gap_sessions",
    "product_view_to_purchase_rate",
    "brand_view_share_daily",
    "product_price_versions",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, mid_root, name):
    job = getattr(bh, name)
    sql = getattr(bh, name.upper() + "_SQL")
    assert_same_rows(rows_of_spark(job(spark, mid_root)), rows_of_duck(duck(mid_root), sql))
