"""Daily brand summary jobs and the category reports built on them.

Each job takes a session and the data folder (``<root>/<table>.parquet``)
and returns a lazy DataFrame. The brand defaults to the one the flagship
report names in ``report_targets``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklake.operators import lake
from clicklake.operators import summary as ops
from clicklake.plans.lake_sql import DEFAULT_BRAND_SQL, summary_sql
from clicklake.sources.tables import default_brand, raw_events


def _brand(spark: SparkSession, root: str, brand: str | None) -> str:
    return brand if brand is not None else default_brand(spark, root)


def brand_daily_summary(spark: SparkSession, root: str, brand: str | None = None) -> DataFrame:
    """One brand's price totals per day, event type and micro category."""
    raw = raw_events(spark, root)
    return ops.daily_summary(lake.product_table(raw), lake.event_table(raw), _brand(spark, root, brand))


def all_brands_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Price totals per day, event type, brand and micro category for every brand."""
    raw = raw_events(spark, root)
    return ops.daily_summary(lake.product_table(raw), lake.event_table(raw))


def category_totals(spark: SparkSession, root: str, brand: str | None = None, event_type: str = "view") -> DataFrame:
    """Month total per micro category for one brand and event type, largest first."""
    return ops.category_totals(brand_daily_summary(spark, root, brand), event_type)


def day_category_totals(spark: SparkSession, root: str, brand: str | None = None, event_type: str = "view") -> DataFrame:
    """Total per day of month and micro category for one brand and event type, largest first."""
    return ops.day_category_totals(brand_daily_summary(spark, root, brand), event_type)


def category_daily_average(spark: SparkSession, root: str, brand: str | None = None, event_type: str = "view") -> DataFrame:
    """Mean daily total per micro category for one brand and event type."""
    return ops.category_daily_average(brand_daily_summary(spark, root, brand), event_type)


def category_share(spark: SparkSession, root: str, brand: str | None = None, event_type: str = "view") -> DataFrame:
    """Each micro category's share of one brand's total for an event type."""
    return ops.category_share(brand_daily_summary(spark, root, brand), event_type)


def category_daily_stddev(spark: SparkSession, root: str, brand: str | None = None, event_type: str = "view") -> DataFrame:
    """Sample standard deviation of daily totals per micro category."""
    return ops.category_daily_stddev(brand_daily_summary(spark, root, brand), event_type)


def top_view_summary_rows(spark: SparkSession, root: str, brand: str | None = None, event_type: str = "view") -> DataFrame:
    """One brand's summary rows of an event type with their place by total, highest first."""
    return ops.top_summary_rows(brand_daily_summary(spark, root, brand), event_type)


def brand_weekly_summary(spark: SparkSession, root: str, brand: str | None = None) -> DataFrame:
    """One brand's summary totals per ISO week, event type and micro category."""
    return ops.weekly_totals(brand_daily_summary(spark, root, brand))


BRAND_DAILY_SUMMARY_SQL = summary_sql(f"brand = {DEFAULT_BRAND_SQL}")

ALL_BRANDS_DAILY_SUMMARY_SQL = summary_sql()

_VIEW_ROWS = f"(SELECT * FROM ({BRAND_DAILY_SUMMARY_SQL}) s WHERE event_type = 'view')"

CATEGORY_TOTALS_SQL = f"""
SELECT category_micro, CAST(sum(CAST(total_sum AS DECIMAL(28,8))) AS DOUBLE) AS total
FROM {_VIEW_ROWS} v GROUP BY category_micro
"""

DAY_CATEGORY_TOTALS_SQL = f"""
SELECT day, category_micro, CAST(sum(CAST(total_sum AS DECIMAL(28,8))) AS DOUBLE) AS total
FROM {_VIEW_ROWS} v GROUP BY day, category_micro
"""

CATEGORY_DAILY_AVERAGE_SQL = f"""
SELECT category_micro, CAST(sum(CAST(total_sum AS DECIMAL(28,8))) AS DOUBLE) / count(total_sum) AS average
FROM {_VIEW_ROWS} v GROUP BY category_micro
"""

CATEGORY_SHARE_SQL = f"""
SELECT category_micro,
       CASE WHEN (SELECT sum(total_sum) FROM {_VIEW_ROWS} g) <> 0 THEN
         CAST(sum(CAST(total_sum AS DECIMAL(28,8))) AS DOUBLE)
         / CAST((SELECT sum(CAST(total_sum AS DECIMAL(28,8))) FROM {_VIEW_ROWS} g2) AS DOUBLE)
       END AS share
FROM {_VIEW_ROWS} v GROUP BY category_micro
"""

CATEGORY_DAILY_STDDEV_SQL = f"""
SELECT category_micro, stddev_samp(total_sum) AS stddev FROM {_VIEW_ROWS} v GROUP BY category_micro
"""

TOP_VIEW_SUMMARY_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_sum DESC NULLS LAST, year ASC NULLS LAST,
         month ASC NULLS LAST, day ASC NULLS LAST, category_micro ASC NULLS LAST) AS BIGINT) AS position,
       year, month, day, event_type, brand, category_micro, total_sum
FROM {_VIEW_ROWS} v
"""

BRAND_WEEKLY_SUMMARY_SQL = f"""
SELECT CAST(isoyear(d) AS INT) AS iso_year, CAST(week(d) AS INT) AS iso_week, event_type, brand, category_micro,
       count(DISTINCT d) AS days, CAST(sum(CAST(total_sum AS DECIMAL(28,8))) AS DOUBLE) AS total_sum
FROM (SELECT *, make_date(year, month, day) AS d FROM ({BRAND_DAILY_SUMMARY_SQL}) s) x
GROUP BY ALL
"""
