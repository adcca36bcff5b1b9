"""Live link from each purchase to the buyer's last look at the product.

Views and purchases are stored as they arrive. A batch matches its purchases
with all views so far, and the purchases of earlier batches with its own views.
Each match is the latest view at or before the purchase among those compared,
so the latest of a purchase's matches is the answer, in whatever order rows come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from clicklake.operators.visits import event_seconds
from clicklake.streaming.jobs import earlier_batches, raw_event_stream, run_batches

PURCHASE_KEY = ["event_time", "product_id", "user_id", "user_session"]
PURCHASES = StructType([*[StructField(c, StringType()) for c in PURCHASE_KEY], StructField("t", LongType())])
VIEWS = StructType([StructField("user_id", StringType()), StructField("product_id", StringType()), StructField("t", LongType())])


def last_views(purchases: DataFrame, views: DataFrame) -> DataFrame:
    """``purchases`` with ``viewed``, the time of the same user's latest view of the product at or before each, else NULL."""
    rows = purchases.unionByName(views.withColumn("look", F.col("t")), allowMissingColumns=True)
    order = Window.partitionBy("user_id", "product_id").orderBy("t", F.col("look").isNull())  # a view of the same second counts
    seen = rows.withColumn("viewed", F.max("look").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return seen.where(F.col("look").isNull()).drop("look")


def purchase_attribution(spark: SparkSession, source: str, out_root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Every purchase with the time of the buyer's last view of the product, kept current as rows arrive.

    Repeated rows of a purchase count once. ``viewed_at`` and
    ``seconds_since_view`` are NULL while no view at or before the purchase
    has arrived, and for purchases without a user.
    """
    stored_views, stored_purchases = f"{out_root}/views", f"{out_root}/purchases"

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.where(F.col("product_id").isNotNull()).withColumn("t", event_seconds()).where(F.col("t").isNotNull())
        views = rows.where((F.col("event_type") == "view") & F.col("user_id").isNotNull()).select(*VIEWS.names).distinct()
        views.write.mode("overwrite").parquet(f"{stored_views}/batch_id={batch_id}")
        views = session.read.schema(VIEWS).parquet(f"{stored_views}/batch_id={batch_id}")
        purchases = rows.where(F.col("event_type") == "purchase").select(*PURCHASES.names).distinct()
        before = earlier_batches(session, stored_purchases, PURCHASES, batch_id).distinct()
        matched = last_views(purchases, views.unionByName(earlier_batches(session, stored_views, VIEWS, batch_id)))
        corrected = last_views(before, views).where(F.col("viewed").isNotNull())
        matched.unionByName(corrected).write.mode("overwrite").parquet(f"{stored_purchases}/batch_id={batch_id}")

    run_batches(raw_event_stream(spark, source, files_per_trigger), write, f"{out_root}/_checkpoints/purchases")
    current = spark.read.parquet(stored_purchases).groupBy(*PURCHASE_KEY, "t").agg(F.max("viewed").alias("viewed"))
    return current.select(
        *PURCHASE_KEY,
        F.timestamp_seconds("viewed").alias("viewed_at"),
        (F.col("t") - F.col("viewed")).alias("seconds_since_view"),
    )
