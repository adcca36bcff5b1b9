"""What customers come back for, leave in their carts and buy each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklake.functions import event_date, price_decimal
from clicklake.operators.behaviour import rate
from clicklake.operators.visits import event_seconds

DAY_SECONDS = 24 * 60 * 60


def cohort_retention(raw: DataFrame) -> DataFrame:
    """Per week of users' first event and weeks since: how many users there are and how many were active.

    Weeks start on Monday in UTC. One shuffle brings a user's distinct weeks
    together; all that follows works on one row per user and active week.
    Rows without a user or a readable time are left out.
    """
    week = F.floor((F.floor(event_seconds() / DAY_SECONDS) + 3) / 7)  # day 0 of the epoch was a Thursday
    rows = raw.select("user_id", week.alias("week")).where(F.col("user_id").isNotNull() & F.col("week").isNotNull())
    users = rows.groupBy("user_id").agg(F.collect_set("week").alias("weeks"))
    active = users.select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week"))
    counts = active.groupBy("cohort", (F.col("week") - F.col("cohort")).cast("int").alias("weeks_since")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    first = F.max(F.when(F.col("weeks_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_users", first).select(
        F.date_from_unix_date((F.col("cohort") * 7 - 3).cast("int")).alias("cohort_week"), "weeks_since", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


def open_carts(raw: DataFrame) -> DataFrame:
    """Products that users put into the cart and neither removed nor bought since, with the price they saw.

    One aggregation per user and product compares the latest times; nothing is
    put in order. At equal times an item isn't open.
    """
    rows = raw.select("user_id", "product_id", "event_type", event_seconds().alias("t"), price_decimal("price").alias("price"))
    rows = rows.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("t").isNotNull())
    carted = F.col("event_type") == "cart"
    items = rows.where(F.col("event_type").isin("cart", "remove_from_cart", "purchase")).groupBy("user_id", "product_id").agg(
        F.max(F.when(carted, F.struct("t", "price"))).alias("added"), F.max(F.when(~carted, F.col("t"))).alias("closed")
    )
    still = items.where(F.col("added").isNotNull() & (F.col("closed").isNull() | (F.col("added.t") > F.col("closed"))))
    return still.select(
        "user_id", "product_id", F.timestamp_seconds("added.t").alias("added_at"), F.col("added.price").cast("double").alias("price")
    )


def daily_dashboard(events: DataFrame) -> DataFrame:
    """Traffic, sales, best seller and change on the week before for each event date of merged events.

    Events are aggregated once, by date and product and by date and user.
    Revenue is compared with the date seven days before, not with the seventh
    row before. Events without a date form a row that is compared with nothing.
    """
    rows = events.select(event_date("event_time").alias("event_date"), "event_type", "product_id", "user_id", "price")
    bought = F.col("event_type") == "purchase"
    by_product, by_user = ["event_date", "product_id"], ["event_date", "user_id"]
    fine = rows.groupingSets([by_product, by_user], "event_date", "product_id", "user_id").agg(
        (F.grouping("user_id") == 1).alias("of_product"), F.count_if(F.col("event_type") == "view").alias("views"),
        F.count_if(bought).alias("purchases"), F.sum(F.when(bought, F.col("price"))).alias("revenue"),
    )
    of_product = lambda value: F.when(F.col("of_product"), value)
    sold = F.col("of_product") & F.col("product_id").isNotNull() & (F.col("purchases") > 0)
    days = fine.groupBy("event_date").agg(
        F.count_if(~F.col("of_product") & F.col("user_id").isNotNull()).alias("visitors"),
        F.sum(of_product(F.col("views"))).alias("views"), F.sum(of_product(F.col("purchases"))).alias("purchases"),
        F.coalesce(F.sum(of_product(F.col("revenue"))).cast("double"), F.lit(0.0)).alias("revenue"),
        F.min(F.when(sold, F.struct(-F.col("purchases"), F.col("product_id"))))["product_id"].alias("best_seller"),
    )
    week_before = Window.orderBy(F.unix_date("event_date")).rangeBetween(-7, -7)  # one row per date
    earlier = F.when(F.col("event_date").isNotNull(), F.max("revenue").over(week_before))
    return days.withColumn("revenue_week_before", earlier).withColumn("revenue_ratio", rate("revenue", "revenue_week_before"))
