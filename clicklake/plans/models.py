"""Model jobs: purchase propensity, recommendations, price tiers, forecasts, segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.operators import lake, learning
from clicklake.sources.tables import raw_events


def _merged(spark: SparkSession, root: str, price: bool = True, labels: bool = True, by: str | None = None) -> DataFrame:
    """Merged events; with ``by`` those that have this id, dealt out by it once for all that is then worked out per id."""
    raw = raw_events(spark, root)
    if by:
        raw = raw.where(F.col(by).isNotNull()).repartition(by)
    return lake.merged_events(raw, price=price, labels=labels)


def session_purchase_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Open sessions scored with the probability that they end in a purchase."""
    return learning.purchase_propensity(_merged(spark, root, labels=False), log=raw_events(spark, root)).scores


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten unseen products per user from implicit-feedback factors."""
    return learning.recommend_products(_merged(spark, root, price=False, labels=False))


def product_price_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Products of each category path in up to three learned price tiers."""
    return learning.price_tiers(lake.product_versions(raw_events(spark, root)))


def daily_category_view_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next seven days of views per category path."""
    return learning.forecast_views(learning.daily_category_views(_merged(spark, root, price=False)))


def user_purchase_intent_segments(spark: SparkSession, root: str) -> DataFrame:
    """Users in five learned behaviour segments, with their features."""
    return learning.intent_segments(_merged(spark, root, labels=False, by="user_id"))
