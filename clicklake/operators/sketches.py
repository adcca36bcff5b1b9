"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

Each is a single aggregation whose partial state per group is a small sketch
(HyperLogLog++ registers, a quantile summary) merged across tasks, so the
cost per group does not grow with the group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.functions import event_date, price_decimal

# A distinct-count sketch has 2^14 buckets: exact for small sets, within about 1% for any.
SKETCH_BITS = 14
# Quantile summaries keep rank error below 1 / accuracy of the group's rows.
QUANTILE_ACCURACY = 1000


def distinct_users_by_brand_day(raw: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL users per (event_date, brand), NULLs forming groups, in one pass."""
    rows = raw.select(event_date("event_time").alias("event_date"), "brand", "user_id")
    sketch = F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS))
    users = F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")
    return rows.groupBy("event_date", "brand").agg(users.alias("users_estimate"))


def price_quantiles_by_category(raw: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median, 90th and 99th percentile of listed prices per category path.

    Input rows are the distinct raw rows whose price reads as a number; each
    estimate is one of the group's prices.
    """
    rows = raw.distinct().select("category_code", price_decimal("price").cast("double").alias("p")).where(
        F.col("p").isNotNull()
    )
    q = rows.groupBy("category_code").agg(
        F.percentile_approx("p", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select("category_code", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def heavy_hitters(raw: DataFrame, share: float = 0.001) -> DataFrame:
    """Products with at least ``share`` of all view rows, with their view counts.

    Counts are exact: per-product partial counts are combined map-side, and
    the total is summed from those counts (a scalar subquery over the same
    aggregation), so the raw views are read once.
    """
    views = raw.where((F.col("event_type") == "view") & F.col("product_id").isNotNull())
    counts = views.groupBy("product_id").agg(F.count(F.lit(1)).alias("views_estimate"))
    total = counts.select(F.sum("views_estimate")).scalar()
    return counts.where(F.col("views_estimate") >= F.lit(share) * total)
