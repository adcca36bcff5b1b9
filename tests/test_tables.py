import pytest

from clicklake.plans import quality, tables
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (tables.product_table, tables.PRODUCT_TABLE_SQL),
    (tables.event_table, tables.EVENT_TABLE_SQL),
    (tables.user_session_table, tables.USER_SESSION_TABLE_SQL),
    (tables.product_categories, tables.PRODUCT_CATEGORIES_SQL),
    (tables.event_calendar, tables.EVENT_CALENDAR_SQL),
    (tables.dedup_raw_log, tables.DEDUP_RAW_LOG_SQL),
    (tables.typed_raw_events, tables.TYPED_RAW_EVENTS_SQL),
    (tables.target_brand_products, tables.TARGET_BRAND_PRODUCTS_SQL),
    (tables.product_event_pairs, tables.PRODUCT_EVENT_PAIRS_SQL),
    (tables.brand_star_join, tables.BRAND_STAR_JOIN_SQL),
    (tables.rows_missing_brand, tables.ROWS_MISSING_BRAND_SQL),
    (tables.events_with_session, tables.EVENTS_WITH_SESSION_SQL),
    (tables.session_users_left_join, tables.SESSION_USERS_LEFT_JOIN_SQL),
    (tables.product_keys_left_join, tables.PRODUCT_KEYS_LEFT_JOIN_SQL),
    (tables.distinct_product_brand_keys, tables.DISTINCT_PRODUCT_BRAND_KEYS_SQL),
    (tables.preview_raw_rows, tables.PREVIEW_RAW_ROWS_SQL),
    (tables.brand_ranking, tables.BRAND_RANKING_SQL),
    (tables.category_code_ranking, tables.CATEGORY_CODE_RANKING_SQL),
    (tables.top_category_codes, tables.TOP_CATEGORY_CODES_SQL),
    (tables.events_per_day, tables.EVENTS_PER_DAY_SQL),
    (tables.event_type_counts, tables.EVENT_TYPE_COUNTS_SQL),
    (quality.table_shape, quality.TABLE_SHAPE_SQL),
    (quality.column_profile, quality.COLUMN_PROFILE_SQL),
    (quality.raw_log_profile, quality.RAW_LOG_PROFILE_SQL),
    (quality.check_not_empty, quality.CHECK_NOT_EMPTY_SQL),
    (quality.check_unique_key, quality.CHECK_UNIQUE_KEY_SQL),
    (quality.quality_report, quality.QUALITY_REPORT_SQL),
    (quality.null_rate_by_day, quality.NULL_RATE_BY_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, mid_root, job, sql):
    assert_same_rows(rows_of_spark(job(spark, mid_root)), rows_of_duck(duck(mid_root), sql))


def test_stored_tables_replace_the_earlier_run_at_their_path(spark, small_root, tmp_path):
    for job in (tables.product_table, tables.event_table, tables.user_session_table):
        path = str(tmp_path / job.__name__)
        first = job(spark, small_root, path).count()
        assert job(spark, small_root, path).count() == first == spark.read.parquet(path).count() > 0
