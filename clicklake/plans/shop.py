"""Jobs for the people who run the shop: price changes, returning users, open carts and the morning dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklake.operators import customers, lake
from clicklake.operators import price_changes as prices
from clicklake.plans.drops import refreshed_raw
from clicklake.plans.lake_sql import EVENT_DATE_SQL, EVENT_TIMESTAMP_SQL, MERGED_EVENTS_SQL, PRICE_DECIMAL_SQL
from clicklake.session import work_dir
from clicklake.sources.files import read_committed, sink_parquet
from clicklake.sources.tables import raw_events


def price_change_effect(spark: SparkSession, root: str) -> DataFrame:
    """For every price change of a product, its views and purchases in the week before and the week after."""
    return prices.price_change_effect(lake.merged_events(raw_events(spark, root), labels=False))


def user_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many users come back in the weeks after their first visit, per week of first visit."""
    return customers.cohort_retention(raw_events(spark, root))


def open_cart_items(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """What users left in their carts as of the newest drop files, with the price they saw."""
    return customers.open_carts(refreshed_raw(spark, root, out_root or work_dir(spark, "open-carts")))


def daily_sales_dashboard(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Traffic, sales, best seller and change on the week for every day, the newest drop files included.

    The dashboard is stored under ``out_root``, over the one before; good and
    bad drop lines are stored beside it.
    """
    out_root = out_root or work_dir(spark, "dashboard")
    events = lake.merged_events(refreshed_raw(spark, root, out_root), labels=False)
    sink_parquet(customers.daily_dashboard(events), f"{out_root}/dashboard")
    return read_committed(spark, f"{out_root}/dashboard")


_TS = EVENT_TIMESTAMP_SQL.format(col="event_time")

PRICE_CHANGE_EFFECT_SQL = f"""
WITH e AS (
  SELECT *, {_TS} AS ts FROM ({MERGED_EVENTS_SQL}) m WHERE product_id IS NOT NULL
), c AS (
  SELECT * FROM (
    SELECT product_id, ts, price, lag(price) OVER (PARTITION BY product_id ORDER BY ts) AS old
    FROM (SELECT product_id, ts, max(price) AS price FROM e WHERE ts IS NOT NULL AND price IS NOT NULL GROUP BY ALL) p
  ) x WHERE price <> old
)
SELECT c.product_id, c.ts AS changed_at, CAST(c.old AS DOUBLE) AS old_price, CAST(c.price AS DOUBLE) AS new_price,
       count(*) FILTER (WHERE e.event_type = 'view' AND e.ts < c.ts) AS views_before,
       count(*) FILTER (WHERE e.event_type = 'purchase' AND e.ts < c.ts) AS purchases_before,
       count(*) FILTER (WHERE e.event_type = 'view' AND e.ts >= c.ts) AS views_after,
       count(*) FILTER (WHERE e.event_type = 'purchase' AND e.ts >= c.ts) AS purchases_after
FROM c JOIN e ON e.product_id = c.product_id AND e.ts >= c.ts - INTERVAL 7 DAY AND e.ts < c.ts + INTERVAL 7 DAY
GROUP BY ALL
"""

USER_COHORT_RETENTION_SQL = f"""
WITH w AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', {_TS}) AS DATE) AS week FROM shop_events WHERE user_id IS NOT NULL AND {_TS} IS NOT NULL
), c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS weeks_since,
       (SELECT count(*) FROM c d WHERE d.cohort_week = c.cohort_week) AS cohort_users,
       count(*) AS active_users, count(*) / (SELECT count(*) FROM c d WHERE d.cohort_week = c.cohort_week) AS retention
FROM w JOIN c USING (user_id) GROUP BY cohort_week, week
"""

# The next two read shop_events with the drops' good rows appended.
OPEN_CART_ITEMS_SQL = f"""
WITH r AS (
  SELECT *, {_TS} AS ts, {PRICE_DECIMAL_SQL.format(col='price')} AS amount FROM shop_events
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND {_TS} IS NOT NULL
), i AS (
  SELECT user_id, product_id, max(ts) FILTER (WHERE event_type = 'cart') AS added_at,
         max(ts) FILTER (WHERE event_type IN ('remove_from_cart', 'purchase')) AS closed
  FROM r GROUP BY user_id, product_id
)
SELECT user_id, product_id, added_at, (
  SELECT CAST(max(amount) AS DOUBLE) FROM r
  WHERE r.user_id = i.user_id AND r.product_id = i.product_id AND r.ts = i.added_at AND r.event_type = 'cart') AS price
FROM i WHERE added_at IS NOT NULL AND (closed IS NULL OR added_at > closed)
"""

DAILY_SALES_DASHBOARD_SQL = f"""
WITH e AS (SELECT *, {EVENT_DATE_SQL.format(col='event_time')} AS event_date FROM ({MERGED_EVENTS_SQL}) m),
b AS (
  SELECT event_date, product_id, row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, product_id) AS place
  FROM e WHERE event_type = 'purchase' AND product_id IS NOT NULL GROUP BY event_date, product_id
), d AS (
  SELECT event_date, count(DISTINCT user_id) AS visitors, count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         CAST(coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0) AS DOUBLE) AS revenue
  FROM e GROUP BY event_date
)
SELECT d.event_date, d.visitors, d.views, d.purchases, d.revenue, b.product_id AS best_seller, w.revenue AS revenue_week_before,
       CASE WHEN w.revenue <> 0 THEN d.revenue / w.revenue END AS revenue_ratio
FROM d LEFT JOIN b ON b.place = 1 AND b.event_date IS NOT DISTINCT FROM d.event_date
LEFT JOIN d w ON w.event_date = d.event_date - 7
"""
