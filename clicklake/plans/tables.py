"""Jobs that build, store and inspect the lake's tables and the raw log.

Jobs whose purpose is a stored table write it as Parquet (overwriting) under
a fresh folder of the session's shared work folder and return what they
read back, so the result is the table as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.functions import MISSING_BRAND, MISSING_CATEGORY
from clicklake.operators import lake
from clicklake.operators import relational as rel
from clicklake.plans.lake_sql import (
    CALENDAR_SQL,
    CATEGORISED_SQL,
    DEFAULT_BRAND_SQL,
    EVENT_DATE_SQL,
    EVENTS_SQL,
    PAIRS_SQL,
    PRICE_DECIMAL_SQL,
    PRODUCT_VERSIONS_SQL,
    PRODUCTS_SQL,
    USERS_SQL,
)
from clicklake.session import work_dir
from clicklake.sources.files import scan_parquet, sink_parquet
from clicklake.sources.tables import RAW_COLUMNS, default_brand, raw_events


def _stored(spark: SparkSession, df: DataFrame, table: str, path: str | None) -> DataFrame:
    path = path or work_dir(spark, table)
    sink_parquet(df, path)
    return scan_parquet(spark, path)


def product_table(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The product table, stored as Parquet and read back: at ``path``, replacing an earlier run's, or in a new work folder."""
    return _stored(spark, lake.product_table(raw_events(spark, root)), "product", path)


def event_table(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The event table, stored as Parquet and read back: at ``path``, replacing an earlier run's, or in a new work folder."""
    return _stored(spark, lake.event_table(raw_events(spark, root)), "event", path)


def user_session_table(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The user table, stored as Parquet and read back: at ``path``, replacing an earlier run's, or in a new work folder."""
    return _stored(spark, lake.user_session_table(raw_events(spark, root)), "user", path)


def product_categories(spark: SparkSession, root: str) -> DataFrame:
    """Product rows with their category path split into major, middle and micro levels."""
    return lake.product_categories(lake.product_table(raw_events(spark, root)))


def event_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Event-table rows with calendar year, month and day of their event date."""
    return lake.event_calendar(lake.event_table(raw_events(spark, root)))


def dedup_raw_log(spark: SparkSession, root: str) -> DataFrame:
    """The raw log without exact repeat rows."""
    return rel.dedup_rows(raw_events(spark, root))


def typed_raw_events(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row with typed price and calendar columns beside its text."""
    return lake.typed_raw_events(raw_events(spark, root))


def target_brand_products(spark: SparkSession, root: str, brand: str | None = None) -> DataFrame:
    """Product rows of one brand, matched exactly; the brand report's first filter."""
    brand = brand if brand is not None else default_brand(spark, root)
    return rel.filter_equals(lake.product_table(raw_events(spark, root)), "brand", brand)


def product_event_pairs(spark: SparkSession, root: str, brand: str | None = None) -> DataFrame:
    """Each categorised product row of one brand paired with each dated event of its product.

    This is the unaggregated input of the brand summary; it grows with
    events times product rows, which is why the summary pre-aggregates.
    """
    brand = brand if brand is not None else default_brand(spark, root)
    raw = raw_events(spark, root)
    products = rel.filter_equals(lake.product_categories(lake.product_table(raw)), "brand", brand)
    events = lake.event_calendar(lake.event_table(raw))
    return events.join(products, "product_id").select(
        "event_time", "year", "month", "day", "event_type", "user_session", "product_id",
        "brand", "category_major", "category_middle", "category_micro", "category_id", "price",
    )


def brand_star_join(spark: SparkSession, root: str, brand: str | None = None) -> DataFrame:
    """One brand's product rows joined to their events and the events' session users."""
    brand = brand if brand is not None else default_brand(spark, root)
    raw = raw_events(spark, root)
    products = rel.filter_equals(lake.product_table(raw), "brand", brand)
    joined = products.join(lake.event_table(raw), "product_id").join(lake.user_session_table(raw), "user_session")
    return joined.select(
        "product_id", "category_id", "brand", "price", "event_time", "event_type", "user_session", "user_id"
    )


def rows_missing_brand(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows without a brand, repeats kept, for data-quality follow-up."""
    return rel.filter_is_null(raw_events(spark, root), "brand")


def events_with_session(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events that carry both a product and a session."""
    raw = rel.filter_not_null(rel.filter_not_null(raw_events(spark, root), "product_id"), "user_session")
    return rel.distinct_keys(raw, *lake.EVENT_COLUMNS)


def session_users_left_join(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sessions left-joined to session/user pairs; NULL sessions collapse to one row."""
    raw = raw_events(spark, root)
    keys = rel.distinct_keys(raw, "user_session")
    pairs = rel.distinct_keys(raw, "user_session", "user_id")
    return rel.key_lookup(keys, pairs, ["user_session"], "left").select("user_session", "user_id")


def product_keys_left_join(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (product_id, brand) left-joined to unfilled product versions."""
    raw = raw_events(spark, root)
    keys = rel.distinct_keys(raw, "product_id", "brand")
    versions = lake.product_versions(raw)
    return rel.key_lookup(keys, versions, ["product_id", "brand"], "left").select(
        "product_id", "brand", "category_id", "category_code", "price"
    )


def distinct_product_brand_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (product_id, brand) pairs of the raw log, NULLs included."""
    return rel.distinct_keys(raw_events(spark, root), "product_id", "brand")


def preview_raw_rows(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """A repeatable preview: the first ``n`` raw rows by all columns, NULLs last."""
    order = [F.asc_nulls_last(c) for c in RAW_COLUMNS]
    return rel.top_k(raw_events(spark, root), order, n, "position")


def brand_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Product rows per brand, placeholder excluded, most first."""
    products = rel.filter_not_equals(lake.product_table(raw_events(spark, root)), "brand", MISSING_BRAND)
    return rel.counts_by(products, "brand").orderBy(F.desc("n"), F.asc("brand"))


def category_code_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Product rows per full category path, placeholder excluded, most first."""
    products = rel.filter_not_equals(lake.product_table(raw_events(spark, root)), "category_code", MISSING_CATEGORY)
    return rel.counts_by(products, "category_code").orderBy(F.desc("n"), F.asc("category_code"))


def top_category_codes(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` category paths carried by the most product rows."""
    products = rel.filter_not_equals(lake.product_table(raw_events(spark, root)), "category_code", MISSING_CATEGORY)
    counts = rel.counts_by(products, "category_code")
    return rel.top_k(counts, [F.desc("n"), F.asc("category_code")], k).select("rank", "category_code", "n")


def events_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Event-table rows per calendar day, busiest first."""
    cal = lake.event_calendar(lake.event_table(raw_events(spark, root)))
    return rel.counts_by(cal, "year", "month", "day").orderBy(
        F.desc("n"), F.asc_nulls_last("year"), F.asc_nulls_last("month"), F.asc_nulls_last("day")
    )


def event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Event-table rows per event type, by type name descending."""
    events = lake.event_table(raw_events(spark, root))
    return rel.counts_by(events, "event_type").orderBy(F.desc_nulls_last("event_type"))


_RAW = ", ".join(RAW_COLUMNS)

PRODUCT_TABLE_SQL = PRODUCTS_SQL
EVENT_TABLE_SQL = EVENTS_SQL
USER_SESSION_TABLE_SQL = USERS_SQL
PRODUCT_CATEGORIES_SQL = CATEGORISED_SQL
EVENT_CALENDAR_SQL = CALENDAR_SQL
DEDUP_RAW_LOG_SQL = f"SELECT DISTINCT {_RAW} FROM shop_events"

TYPED_RAW_EVENTS_SQL = f"""
SELECT {_RAW}, CAST({PRICE_DECIMAL_SQL.format(col='price')} AS DOUBLE) AS price_value, d AS event_date,
       CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, CAST(day(d) AS INT) AS day
FROM (SELECT *, {EVENT_DATE_SQL.format(col='event_time')} AS d FROM shop_events) x
"""

TARGET_BRAND_PRODUCTS_SQL = f"SELECT * FROM ({PRODUCTS_SQL}) p WHERE brand = {DEFAULT_BRAND_SQL}"

PRODUCT_EVENT_PAIRS_SQL = f"SELECT * FROM ({PAIRS_SQL}) x WHERE brand = {DEFAULT_BRAND_SQL}"

BRAND_STAR_JOIN_SQL = f"""
SELECT p.product_id, p.category_id, p.brand, p.price, e.event_time, e.event_type, e.user_session, u.user_id
FROM ({PRODUCTS_SQL}) p
JOIN ({EVENTS_SQL}) e ON p.product_id = e.product_id
JOIN ({USERS_SQL}) u ON e.user_session = u.user_session
WHERE p.brand = {DEFAULT_BRAND_SQL}
"""

ROWS_MISSING_BRAND_SQL = f"SELECT {_RAW} FROM shop_events WHERE brand IS NULL"

EVENTS_WITH_SESSION_SQL = """
SELECT DISTINCT event_time, event_type, product_id, user_session FROM shop_events
WHERE product_id IS NOT NULL AND user_session IS NOT NULL
"""

SESSION_USERS_LEFT_JOIN_SQL = """
SELECT k.user_session, p.user_id
FROM (SELECT DISTINCT user_session FROM shop_events) k
LEFT JOIN (SELECT DISTINCT user_session, user_id FROM shop_events) p ON k.user_session = p.user_session
"""

PRODUCT_KEYS_LEFT_JOIN_SQL = f"""
SELECT k.product_id, k.brand, v.category_id, v.category_code, v.price
FROM (SELECT DISTINCT product_id, brand FROM shop_events) k
LEFT JOIN ({PRODUCT_VERSIONS_SQL}) v ON k.product_id = v.product_id AND k.brand = v.brand
"""

DISTINCT_PRODUCT_BRAND_KEYS_SQL = "SELECT DISTINCT product_id, brand FROM shop_events"

_RAW_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in RAW_COLUMNS)
PREVIEW_RAW_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_RAW_ORDER}) AS INT) AS position, {_RAW}
FROM shop_events ORDER BY {_RAW_ORDER} LIMIT 100
"""

BRAND_RANKING_SQL = f"""
SELECT brand, count(*) AS n FROM ({PRODUCTS_SQL}) p WHERE brand <> 'none' GROUP BY brand
"""

CATEGORY_CODE_RANKING_SQL = f"""
SELECT category_code, count(*) AS n FROM ({PRODUCTS_SQL}) p
WHERE category_code <> 'category1.category2.category3' GROUP BY category_code
"""

TOP_CATEGORY_CODES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, category_code ASC) AS INT) AS rank, category_code, n
FROM ({CATEGORY_CODE_RANKING_SQL}) c ORDER BY n DESC, category_code ASC LIMIT 20
"""

EVENTS_PER_DAY_SQL = f"SELECT year, month, day, count(*) AS n FROM ({CALENDAR_SQL}) c GROUP BY year, month, day"

EVENT_TYPE_COUNTS_SQL = f"SELECT event_type, count(*) AS n FROM ({EVENTS_SQL}) e GROUP BY event_type"
