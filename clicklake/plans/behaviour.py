"""Shopper behaviour jobs: revenue, funnels, sessions, visits and brand standing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklake.operators import behaviour as b
from clicklake.operators import lake
from clicklake.operators.summary import daily_summary_exact
from clicklake.operators.visits import gap_visits
from clicklake.plans.lake_sql import (
    DEFAULT_BRAND_SQL,
    EVENT_DATE_SQL,
    EVENT_TIMESTAMP_SQL,
    MERGED_EVENTS_SQL,
    summary_sql,
)
from clicklake.sources.tables import default_brand, raw_events


def _merged(spark: SparkSession, root: str, price: bool = True, labels: bool = True) -> DataFrame:
    return lake.merged_events(raw_events(spark, root), price=price, labels=labels)


def brand_top_products_daily(spark: SparkSession, root: str, brand: str | None = None) -> DataFrame:
    """Per day, one brand's ten products with the highest purchase revenue at the price paid."""
    brand = brand if brand is not None else default_brand(spark, root)
    return b.top_products_daily(_merged(spark, root), brand)


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily price range per product and the change of its mean from its previous day with data."""
    return b.price_history(_merged(spark, root, labels=False))


def product_price_versions(spark: SparkSession, root: str) -> DataFrame:
    """Each product's distinct listed prices in the order they appeared."""
    return b.price_versions(_merged(spark, root, labels=False))


def true_brand_revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and revenue per day and brand, each purchase once at its own price."""
    return b.true_revenue_daily(_merged(spark, root))


def purchase_total_inflation(spark: SparkSession, root: str) -> DataFrame:
    """Summary purchase totals against true revenue per day and brand, and their ratio."""
    raw = raw_events(spark, root)
    summary = daily_summary_exact(lake.product_table(raw), lake.event_table(raw))
    return b.purchase_inflation(summary, lake.merged_events(raw))


def conversion_funnel_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Per brand, sessions that viewed, carted and bought its products, and the step rates."""
    return b.conversion_funnel(raw_events(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per site session: size, users, products, time span and purchase outcome."""
    return b.session_summary(_merged(spark, root, labels=False))


def cart_abandonment_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day, sessions that carted something and the share that never purchased."""
    return b.cart_abandonment(raw_events(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Per day, distinct active users and sessions and the number of events."""
    return b.daily_active_users(_merged(spark, root, price=False, labels=False))


def hourly_traffic_profile(spark: SparkSession, root: str) -> DataFrame:
    """Events, users and purchases per UTC weekday and hour."""
    return b.hourly_traffic(_merged(spark, root, price=False, labels=False))


def brand_event_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per brand with its view, cart, removal and purchase counts side by side."""
    return b.brand_event_pivot(_merged(spark, root, price=False))


def category_rollup_totals(spark: SparkSession, root: str) -> DataFrame:
    """Views and purchase revenue per micro, middle and major category and overall."""
    return b.category_rollup(_merged(spark, root))


def repeat_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Users who purchased on two or more days, with their purchase count and spend."""
    return b.repeat_buyers(_merged(spark, root, labels=False))


def brand_rank_within_category(spark: SparkSession, root: str) -> DataFrame:
    """The five most viewed brands of each category path, with their share of its views."""
    return b.brand_rank_within_category(_merged(spark, root, price=False))


def shared_session_report(spark: SparkSession, root: str) -> DataFrame:
    """Sessions used by more than one user, with their rows and users."""
    return b.shared_sessions(raw_events(spark, root))


def brand_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Brand texts that differ only in case or surrounding blanks."""
    return b.brand_name_variants(raw_events(spark, root))


def user_gap_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits rebuilt per user with a 30-minute silence rule."""
    return gap_visits(_merged(spark, root, price=False, labels=False))


def product_view_to_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per viewed product: views, purchases, distinct viewers and buyers, and their ratio."""
    return b.view_to_purchase_rate(_merged(spark, root, price=False, labels=False))


def brand_view_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each brand's share of a day's product views and its rank that day."""
    return b.brand_view_share_daily(_merged(spark, root, price=False))


_ED = EVENT_DATE_SQL.format(col="event_time")
_TS = EVENT_TIMESTAMP_SQL.format(col="event_time")
_M = f"(SELECT *, {_ED} AS event_date, {_TS} AS ts FROM ({MERGED_EVENTS_SQL}) m0)"

BRAND_TOP_PRODUCTS_DAILY_SQL = f"""
SELECT event_date, CAST(rank AS INT) AS rank, product_id, purchases, CAST(revenue AS DOUBLE) AS revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY event_date
           ORDER BY revenue DESC NULLS LAST, purchases DESC, product_id ASC) AS rank
  FROM (SELECT event_date, product_id, count(*) AS purchases, sum(price) AS revenue FROM {_M} m
        WHERE event_type = 'purchase' AND brand = {DEFAULT_BRAND_SQL}
          AND product_id IS NOT NULL AND event_date IS NOT NULL
        GROUP BY event_date, product_id) p
) r WHERE rank <= 10
"""

PRODUCT_PRICE_HISTORY_SQL = f"""
SELECT *, avg_price - prev_avg_price AS change FROM (
  SELECT *, lag(avg_price) OVER (PARTITION BY product_id ORDER BY event_date) AS prev_avg_price FROM (
    SELECT product_id, event_date, count(*) AS n_events, CAST(min(price) AS DOUBLE) AS min_price,
           CAST(max(price) AS DOUBLE) AS max_price, CAST(avg(price) AS DOUBLE) AS avg_price
    FROM {_M} m WHERE product_id IS NOT NULL AND event_date IS NOT NULL AND price IS NOT NULL
    GROUP BY product_id, event_date) d
) x
"""

PRODUCT_PRICE_VERSIONS_SQL = f"""
SELECT product_id,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY first_seen ASC NULLS LAST, price ASC) AS INT) AS version,
       CAST(price AS DOUBLE) AS price, first_seen, last_seen, events
FROM (SELECT product_id, price, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS events
      FROM {_M} m WHERE product_id IS NOT NULL AND price IS NOT NULL GROUP BY product_id, price) p
"""

TRUE_BRAND_REVENUE_DAILY_SQL = f"""
SELECT event_date, brand, count(*) AS purchases, CAST(sum(price) AS DOUBLE) AS revenue
FROM {_M} m WHERE event_type = 'purchase' AND event_date IS NOT NULL GROUP BY event_date, brand
"""

PURCHASE_TOTAL_INFLATION_SQL = f"""
WITH s AS (
  SELECT year, month, day, brand, sum(CAST(total_sum AS DECIMAL(28,8))) AS summary_total
  FROM ({summary_sql()}) x WHERE event_type = 'purchase' AND year IS NOT NULL GROUP BY year, month, day, brand
), t AS (
  SELECT CAST(year(event_date) AS INT) AS year, CAST(month(event_date) AS INT) AS month,
         CAST(day(event_date) AS INT) AS day, coalesce(brand, 'none') AS brand, sum(price) AS true_revenue
  FROM {_M} m WHERE event_type = 'purchase' AND event_date IS NOT NULL GROUP BY ALL
)
SELECT year, month, day, brand, CAST(summary_total AS DOUBLE) AS summary_total,
       CAST(true_revenue AS DOUBLE) AS true_revenue,
       CASE WHEN true_revenue <> 0 THEN CAST(summary_total AS DOUBLE) / CAST(true_revenue AS DOUBLE) END AS ratio
FROM s FULL OUTER JOIN t USING (year, month, day, brand)
"""

CONVERSION_FUNNEL_BY_BRAND_SQL = """
SELECT brand, v AS viewing_sessions, c AS carting_sessions, p AS purchasing_sessions,
       CASE WHEN v > 0 THEN c / v END AS view_to_cart, CASE WHEN c > 0 THEN p / c END AS cart_to_purchase
FROM (
  SELECT brand,
         count(DISTINCT user_session) FILTER (WHERE event_type = 'view') AS v,
         count(DISTINCT user_session) FILTER (WHERE event_type = 'cart') AS c,
         count(DISTINCT user_session) FILTER (WHERE event_type = 'purchase') AS p
  FROM shop_events WHERE user_session IS NOT NULL GROUP BY brand
) x
"""

SESSION_SUMMARY_SQL = f"""
SELECT user_session, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
       count(DISTINCT product_id) AS n_products, min(ts) AS first_time, max(ts) AS last_time,
       bool_or(event_type = 'purchase') AS has_purchase,
       CAST(sum(price) FILTER (WHERE event_type = 'purchase') AS DOUBLE) AS purchase_total
FROM {_M} m WHERE user_session IS NOT NULL GROUP BY user_session
"""

CART_ABANDONMENT_DAILY_SQL = f"""
WITH c AS (
  SELECT DISTINCT {_ED} AS event_date, user_session FROM shop_events
  WHERE user_session IS NOT NULL AND event_type = 'cart'
), p AS (
  SELECT DISTINCT user_session FROM shop_events WHERE user_session IS NOT NULL AND event_type = 'purchase'
)
SELECT event_date, count(*) AS carting_sessions, count(*) FILTER (WHERE p.user_session IS NULL) AS abandoned_sessions,
       count(*) FILTER (WHERE p.user_session IS NULL) / count(*) AS abandon_rate
FROM c LEFT JOIN p ON c.user_session = p.user_session
WHERE event_date IS NOT NULL GROUP BY event_date
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT event_date, count(DISTINCT user_id) AS users, count(DISTINCT user_session) AS sessions, count(*) AS events
FROM {_M} m GROUP BY event_date
"""

HOURLY_TRAFFIC_PROFILE_SQL = f"""
SELECT CAST(isodow(ts) AS INT) AS day_of_week, CAST(hour(ts) AS INT) AS hour, count(*) AS events,
       count(DISTINCT user_id) AS users, count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM {_M} m WHERE ts IS NOT NULL GROUP BY ALL
"""

BRAND_EVENT_PIVOT_SQL = f"""
SELECT brand, count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'remove_from_cart') AS removals,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM {_M} m WHERE event_type IN ('view', 'cart', 'remove_from_cart', 'purchase') GROUP BY brand
"""

CATEGORY_ROLLUP_TOTALS_SQL = f"""
SELECT CASE GROUPING(category_major, category_middle, category_micro)
         WHEN 0 THEN 'micro' WHEN 1 THEN 'middle' WHEN 3 THEN 'major' ELSE 'all' END AS grain,
       category_major, category_middle, category_micro,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       CAST(sum(price) FILTER (WHERE event_type = 'purchase') AS DOUBLE) AS revenue
FROM (
  SELECT str_split(category_code, '.')[1] AS category_major, str_split(category_code, '.')[2] AS category_middle,
         coalesce(str_split(category_code, '.')[3], str_split(category_code, '.')[2]) AS category_micro,
         event_type, price
  FROM {_M} m
) x GROUP BY ROLLUP (category_major, category_middle, category_micro)
"""

REPEAT_BUYERS_SQL = f"""
SELECT user_id, count(DISTINCT event_date) AS purchase_days, count(*) AS purchases,
       CAST(sum(price) AS DOUBLE) AS spend, min(event_date) AS first_purchase_date, max(event_date) AS last_purchase_date
FROM {_M} m WHERE event_type = 'purchase' AND event_date IS NOT NULL
GROUP BY user_id HAVING count(DISTINCT event_date) >= 2
"""

BRAND_RANK_WITHIN_CATEGORY_SQL = f"""
SELECT category_code, CAST(rank AS INT) AS rank, brand, views, share FROM (
  SELECT category_code, brand, views,
         row_number() OVER (PARTITION BY category_code ORDER BY views DESC, brand ASC) AS rank,
         views / sum(views) OVER (PARTITION BY category_code) AS share
  FROM (SELECT category_code, brand, count(*) AS views FROM {_M} m
        WHERE event_type = 'view' AND category_code IS NOT NULL AND brand IS NOT NULL
        GROUP BY category_code, brand) c
) r WHERE rank <= 5
"""

SHARED_SESSION_REPORT_SQL = """
SELECT user_session, count(DISTINCT user_id) AS n_users, count(*) AS n_rows,
       list_sort(list(DISTINCT user_id)) AS users
FROM shop_events WHERE user_session IS NOT NULL AND user_id IS NOT NULL
GROUP BY user_session HAVING count(DISTINCT user_id) >= 2
"""

BRAND_NAME_VARIANTS_SQL = """
SELECT normalized, variant, n_rows FROM (
  SELECT lower(trim(brand)) AS normalized, brand AS variant, count(*) AS n_rows,
         count(*) OVER (PARTITION BY lower(trim(brand))) AS variants
  FROM shop_events WHERE brand IS NOT NULL GROUP BY brand
) x WHERE variants > 1
"""

USER_GAP_SESSIONS_SQL = f"""
WITH e AS (SELECT user_id, user_session, ts FROM {_M} m WHERE ts IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS s
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)
),
v AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS vid FROM g)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS n_events,
       count(DISTINCT user_session) AS n_site_sessions
FROM v GROUP BY user_id, vid
"""

PRODUCT_VIEW_TO_PURCHASE_RATE_SQL = f"""
SELECT *, CASE WHEN viewers > 0 THEN buyers / viewers END AS purchase_rate FROM (
  SELECT product_id, count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         count(DISTINCT user_id) FILTER (WHERE event_type = 'view') AS viewers,
         count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers
  FROM {_M} m WHERE product_id IS NOT NULL GROUP BY product_id
) x WHERE views > 0
"""

BRAND_VIEW_SHARE_DAILY_SQL = f"""
SELECT event_date, brand, views, views / sum(views) OVER (PARTITION BY event_date) AS share,
       CAST(rank() OVER (PARTITION BY event_date ORDER BY views DESC) AS INT) AS rank
FROM (SELECT event_date, brand, count(*) AS views FROM {_M} m
      WHERE event_type = 'view' AND event_date IS NOT NULL GROUP BY event_date, brand) x
"""
