"""Product graph jobs: co-view clusters, co-view centrality and co-purchase pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.operators import graph
from clicklake.sources.tables import raw_events


def coview_product_components(spark: SparkSession, root: str) -> DataFrame:
    """Products grouped into clusters connected by sessions that viewed them together."""
    comps = graph.connected_components(graph.view_memberships(raw_events(spark, root)))
    return comps.select(F.col("product").alias("product_id"), "component_id", "component_size")


def coview_product_rank(spark: SparkSession, root: str) -> DataFrame:
    """Products ranked by a stationary random walk over the weighted co-view graph."""
    ranks = graph.coview_rank(graph.view_memberships(raw_events(spark, root)))
    return ranks.select(F.col("product").alias("product_id"), "rank")


def co_purchase_pairs(spark: SparkSession, root: str, min_sessions: int = 2) -> DataFrame:
    """Product pairs bought in the same sessions, with support and confidence both ways."""
    return graph.co_purchase_pairs(graph.purchase_baskets(raw_events(spark, root)), min_sessions)


CO_PURCHASE_PAIRS_SQL = """
WITH b AS (
  SELECT DISTINCT user_session AS s, product_id AS p FROM shop_events
  WHERE event_type = 'purchase' AND user_session IS NOT NULL AND product_id IS NOT NULL
), n AS (SELECT p, count(*) AS baskets FROM b GROUP BY p)
SELECT x.p AS product_a, y.p AS product_b, count(*) AS sessions,
       count(*) / max(na.baskets) AS confidence_a_to_b, count(*) / max(nb.baskets) AS confidence_b_to_a
FROM b x JOIN b y ON x.s = y.s AND x.p < y.p
JOIN n na ON na.p = x.p JOIN n nb ON nb.p = y.p
GROUP BY x.p, y.p HAVING count(*) >= 2
"""
