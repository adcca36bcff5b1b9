"""What a price change does to a product's views and purchases.

Events within a week of a change are not joined to it. Running counts of a
product's events are looked up at three points in time instead: a week before
the change, at it, and a week after it; differences of these give both weeks.
Running counts are kept in two steps, over the hours of a product and over the
seconds of an hour, so a product with a tenth of all events is spread over as
many tasks as it has hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklake.operators.visits import event_seconds

WEEK_SECONDS = 7 * 24 * 60 * 60
COUNTED = {"view": "views", "purchase": "purchases"}


def product_seconds(events: DataFrame) -> DataFrame:
    """Views, purchases and the largest price per product and second (``t``, with its ``hour``) of merged events."""
    rows = events.where(F.col("product_id").isNotNull()).withColumn("t", event_seconds()).where(F.col("t").isNotNull())
    return rows.groupBy("product_id", F.floor(F.col("t") / 3600).alias("hour"), "t").agg(
        *[F.count_if(F.col("event_type") == kind).alias(name) for kind, name in COUNTED.items()], F.max("price").alias("price")
    )


def price_changes(seconds: DataFrame) -> DataFrame:
    """Points in time at which a product's price differs from its previous one: product_id, changed, old_price, new_price."""
    priced = seconds.where(F.col("price").isNotNull())
    hours = priced.groupBy("product_id", "hour").agg(F.max_by("price", "t").alias("last_price"))
    hours = hours.withColumn("carried", F.lag("last_price").over(Window.partitionBy("product_id").orderBy("hour")))
    inside = F.lag("price").over(Window.partitionBy("product_id", "hour").orderBy("t"))
    points = priced.withColumn("inside", inside).join(hours, ["product_id", "hour"])
    points = points.withColumn("old_price", F.coalesce("inside", "carried"))
    return points.where(F.col("price") != F.col("old_price")).select(
        "product_id", F.col("t").alias("changed"), "old_price", F.col("price").alias("new_price")
    )


def counts_before(seconds: DataFrame, points: DataFrame) -> DataFrame:
    """``points`` (product_id, t and more) with the product's views and purchases before each, exclusively."""
    names = list(COUNTED.values())
    more = [c for c in points.columns if c not in ("product_id", "t")]
    asked = points.withColumns({"hour": F.floor(F.col("t") / 3600), "asked": F.lit(True)})
    rows = seconds.select("product_id", "hour", "t", *names).unionByName(asked, allowMissingColumns=True)
    earlier_hours = Window.partitionBy("product_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier_seconds = Window.partitionBy("product_id", "hour").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("product_id", "hour").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])
    hours = hours.select("product_id", "hour", *[F.coalesce(F.sum(c).over(earlier_hours), F.lit(0)).alias(f"{c}_then") for c in names])
    inside = rows.withColumns({c: F.coalesce(F.sum(c).over(earlier_seconds), F.lit(0)) for c in names}).where("asked")
    found = inside.join(hours, ["product_id", "hour"])
    return found.select("product_id", "t", *more, *[(F.col(c) + F.col(f"{c}_then")).alias(c) for c in names])


def price_change_effect(events: DataFrame, span: int = WEEK_SECONDS) -> DataFrame:
    """One row per price change of a product, with its views and purchases in the ``span`` seconds before and after.

    ``events`` are merged over repeats, with exact prices. The second of the
    change counts as after it. Other changes nearby alter nothing.
    """
    seconds = product_seconds(events).checkpoint()
    shifts = F.array(F.lit(-span), F.lit(0), F.lit(span))
    points = price_changes(seconds).select("*", F.explode(shifts).alias("shift")).withColumn("t", F.col("changed") + F.col("shift"))
    counted = counts_before(seconds, points)
    at = lambda name, shift: F.max(F.when(F.col("shift") == shift, F.col(name)))
    return counted.groupBy("product_id", "changed", "old_price", "new_price").agg(
        *[(at(c, 0) - at(c, -span)).alias(f"{c}_before") for c in COUNTED.values()],
        *[(at(c, span) - at(c, 0)).alias(f"{c}_after") for c in COUNTED.values()],
    ).select(
        "product_id", F.timestamp_seconds("changed").alias("changed_at"),
        F.col("old_price").cast("double").alias("old_price"), F.col("new_price").cast("double").alias("new_price"),
        "views_before", "purchases_before", "views_after", "purchases_after",
    )
