"""Approximate profile jobs over the raw log, cheap enough for the full log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklake.operators import sketches
from clicklake.sources.tables import raw_events


def approx_distinct_users_by_brand_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per day and brand; small groups are counted exactly."""
    return sketches.distinct_users_by_brand_day(raw_events(spark, root))


def approx_price_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of listed prices per category path."""
    return sketches.price_quantiles_by_category(raw_events(spark, root))


def heavy_hitter_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with at least 0.1% of all view rows, with their view counts."""
    return sketches.heavy_hitters(raw_events(spark, root))
