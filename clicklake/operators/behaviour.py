"""Shopper behaviour analytics over the merged event log.

Most reports read *merged events* (:func:`clicklake.operators.lake.merged_events`):
one row per logged event with its exact price, so a purchase counts once at
the price actually paid, unlike the brand summary. Every report aggregates
to its output grain before any window or join, so per-group work is bounded
by the output's size, not by the activity of a hot product, brand or user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklake.functions import category_levels, event_date, event_timestamp, utc_hour, utc_weekday
from clicklake.operators.relational import top_k_per_group

FUNNEL_TYPES = ("view", "cart", "purchase")
PIVOT_TYPES = {"view": "views", "cart": "carts", "remove_from_cart": "removals", "purchase": "purchases"}


def _is(event_type: str) -> Column:
    return F.col("event_type") == F.lit(event_type)


def rate(numerator: str, denominator: str) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0."""
    return F.try_divide(F.col(numerator).cast("double"), F.nullif(F.col(denominator).cast("double"), F.lit(0.0)))


def _money(amount: Column) -> Column:
    """An exact decimal sum turned into a double (NULL stays NULL)."""
    return amount.cast("double")


def dated(events: DataFrame) -> DataFrame:
    """The rows with their event date (dashed date before the first space, else NULL)."""
    return events.withColumn("event_date", event_date("event_time"))


def purchases_by_day_product(events: DataFrame, brand: str) -> DataFrame:
    """Purchases and revenue per (event_date, product_id) of one brand's dated purchases."""
    rows = dated(events).where(
        _is("purchase")
        & (F.col("brand") == F.lit(brand))
        & F.col("product_id").isNotNull()
        & F.col("event_date").isNotNull()
    )
    return rows.groupBy("event_date", "product_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("revenue")
    )


def top_products_daily(events: DataFrame, brand: str, k: int = 10) -> DataFrame:
    """Per day, one brand's ``k`` products with the highest purchase revenue."""
    per_day = purchases_by_day_product(events, brand)
    order = [F.desc_nulls_last("revenue"), F.desc("purchases"), F.asc("product_id")]
    top = top_k_per_group(per_day, ["event_date"], order, k)
    return top.select("event_date", "rank", "product_id", "purchases", _money(F.col("revenue")).alias("revenue"))


def price_history(events: DataFrame) -> DataFrame:
    """Daily price range per product and the change of its mean from the previous day with data."""
    rows = dated(events).where(
        F.col("product_id").isNotNull() & F.col("event_date").isNotNull() & F.col("price").isNotNull()
    )
    daily = rows.groupBy("product_id", "event_date").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("price").cast("double").alias("min_price"),
        F.max("price").cast("double").alias("max_price"),
        F.avg("price").cast("double").alias("avg_price"),
    )
    prev = F.lag("avg_price").over(Window.partitionBy("product_id").orderBy("event_date"))
    return daily.withColumn("prev_avg_price", prev).withColumn("change", F.col("avg_price") - F.col("prev_avg_price"))


def price_versions(events: DataFrame) -> DataFrame:
    """Every distinct listed price of each product, when it was first and last seen, in order.

    A product's rows in the product table are its price versions; this
    dates them. Versions are numbered per product by first sighting (ties by
    price). The window per product spans only that product's distinct
    prices.
    """
    rows = events.where(F.col("product_id").isNotNull() & F.col("price").isNotNull()).withColumn(
        "ts", event_timestamp("event_time")
    )
    per_price = rows.groupBy("product_id", "price").agg(
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
    )
    order = Window.partitionBy("product_id").orderBy(F.asc_nulls_last("first_seen"), F.asc("price"))
    return per_price.select(
        "product_id",
        F.row_number().over(order).cast("int").alias("version"),
        F.col("price").cast("double").alias("price"),
        "first_seen",
        "last_seen",
        "events",
    )


def true_revenue_daily_exact(events: DataFrame) -> DataFrame:
    """Purchases and exact revenue per (event_date, brand) of dated purchases."""
    rows = dated(events).where(_is("purchase") & F.col("event_date").isNotNull())
    return rows.groupBy("event_date", "brand").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("revenue")
    )


def true_revenue_daily(events: DataFrame) -> DataFrame:
    """Purchases and revenue per (event_date, brand), each purchase once at its own price."""
    out = true_revenue_daily_exact(events)
    return out.select("event_date", "brand", "purchases", _money(F.col("revenue")).alias("revenue"))


def purchase_inflation(summary_exact: DataFrame, events: DataFrame) -> DataFrame:
    """Summary purchase totals against true revenue per (year, month, day, brand).

    ``summary_exact`` is the all-brand summary with exact decimal totals.
    Both sides are aggregated to the output grain, then full-outer joined.
    """
    keys = ["year", "month", "day", "brand"]
    claimed = (
        summary_exact.where(_is("purchase") & F.col("year").isNotNull())
        .groupBy(*keys)
        .agg(F.sum("total_sum").alias("summary_total"))
    )
    true = (
        true_revenue_daily_exact(events)
        .select(
            F.year("event_date").cast("int").alias("year"),
            F.month("event_date").cast("int").alias("month"),
            F.dayofmonth("event_date").cast("int").alias("day"),
            F.coalesce("brand", F.lit("none")).alias("brand"),
            "revenue",
        )
        .groupBy(*keys)
        .agg(F.sum("revenue").alias("true_revenue"))
    )
    joined = claimed.join(true, keys, "full_outer")
    ratio = F.try_divide(F.col("summary_total").cast("double"), F.nullif(F.col("true_revenue").cast("double"), F.lit(0.0)))
    return joined.select(
        *keys,
        _money(F.col("summary_total")).alias("summary_total"),
        _money(F.col("true_revenue")).alias("true_revenue"),
        ratio.alias("ratio"),
    )


def conversion_funnel(raw: DataFrame) -> DataFrame:
    """Per brand, sessions that viewed, carted and bought its products, and step rates.

    Sessions are first made distinct per (brand, event_type), so the brand
    level only counts rows; a hot brand is handled by partial aggregation.
    """
    steps = raw.where(F.col("user_session").isNotNull()).select("brand", "event_type", "user_session").distinct()
    counts = steps.groupBy("brand").agg(
        *[F.count_if(_is(t)).alias(f"{n}_sessions") for t, n in zip(FUNNEL_TYPES, ("viewing", "carting", "purchasing"))]
    )
    return counts.select(
        "brand",
        "viewing_sessions",
        "carting_sessions",
        "purchasing_sessions",
        rate("carting_sessions", "viewing_sessions").alias("view_to_cart"),
        rate("purchasing_sessions", "carting_sessions").alias("cart_to_purchase"),
    )


def session_summary(events: DataFrame) -> DataFrame:
    """One row per site session: size, users, products, time span, purchase outcome."""
    rows = events.where(F.col("user_session").isNotNull()).withColumn("ts", event_timestamp("event_time"))
    return rows.groupBy("user_session").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("product_id").alias("n_products"),
        F.min("ts").alias("first_time"),
        F.max("ts").alias("last_time"),
        F.bool_or(_is("purchase")).alias("has_purchase"),
        _money(F.sum(F.when(_is("purchase"), F.col("price")))).alias("purchase_total"),
    )


def cart_abandonment(raw: DataFrame) -> DataFrame:
    """Per day, sessions that carted and the share of them that never purchased."""
    rows = raw.where(F.col("user_session").isNotNull())
    carts = (
        rows.where(_is("cart"))
        .select(event_date("event_time").alias("event_date"), "user_session")
        .where(F.col("event_date").isNotNull())
        .distinct()
    )
    buyers = rows.where(_is("purchase")).select("user_session").distinct().withColumn("bought", F.lit(True))
    joined = carts.join(buyers, "user_session", "left")
    out = joined.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("carting_sessions"),
        F.count_if(F.col("bought").isNull()).alias("abandoned_sessions"),
    )
    return out.withColumn("abandon_rate", F.col("abandoned_sessions") / F.col("carting_sessions"))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per event date: distinct users, distinct sessions and events."""
    return dated(events).groupBy("event_date").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("user_session").alias("sessions"),
        F.count(F.lit(1)).alias("events"),
    )


def hourly_traffic(events: DataFrame) -> DataFrame:
    """Events, users and purchases per (UTC weekday, UTC hour)."""
    rows = events.where(event_timestamp("event_time").isNotNull()).select(
        utc_weekday("event_time").alias("day_of_week"),
        utc_hour("event_time").alias("hour"),
        "user_id",
        "event_type",
    )
    return rows.groupBy("day_of_week", "hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(_is("purchase")).alias("purchases"),
    )


def brand_event_pivot(events: DataFrame) -> DataFrame:
    """One row per brand with its counts of the four event types side by side."""
    rows = events.where(F.col("event_type").isin(*PIVOT_TYPES))
    wide = rows.groupBy("brand").pivot("event_type", list(PIVOT_TYPES)).agg(F.count(F.lit(1)))
    return wide.select(
        "brand", *[F.coalesce(F.col(t), F.lit(0)).cast("bigint").alias(n) for t, n in PIVOT_TYPES.items()]
    )


def category_rollup(events: DataFrame) -> DataFrame:
    """Views and purchase revenue per micro, middle and major category and overall.

    Events are aggregated to the finest grain first; the rollup then runs
    over one row per category path instead of one per event.
    """
    levels = events.select(*category_levels("category_code"), "event_type", "price")
    fine = levels.groupBy("category_major", "category_middle", "category_micro").agg(
        F.count_if(_is("view")).alias("views"),
        F.sum(F.when(_is("purchase"), F.col("price"))).alias("revenue"),
    )
    rolled = fine.rollup("category_major", "category_middle", "category_micro").agg(
        F.sum("views").alias("views"), F.sum("revenue").alias("revenue"), F.grouping_id().alias("gid")
    )
    grain = F.element_at(F.create_map(*[F.lit(x) for x in (0, "micro", 1, "middle", 3, "major", 7, "all")]), F.col("gid"))
    return rolled.select(
        grain.alias("grain"),
        "category_major",
        "category_middle",
        "category_micro",
        F.col("views").cast("bigint").alias("views"),
        _money(F.col("revenue")).alias("revenue"),
    )


def repeat_buyers(events: DataFrame) -> DataFrame:
    """Users with dated purchases on two or more days, with count and spend."""
    rows = dated(events).where(_is("purchase") & F.col("event_date").isNotNull())
    per_user = rows.groupBy("user_id").agg(
        F.count_distinct("event_date").alias("purchase_days"),
        F.count(F.lit(1)).alias("purchases"),
        _money(F.sum("price")).alias("spend"),
        F.min("event_date").alias("first_purchase_date"),
        F.max("event_date").alias("last_purchase_date"),
    )
    return per_user.where(F.col("purchase_days") >= 2)


def brand_rank_within_category(events: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most viewed brands per category path, with their share of its views."""
    views = events.where(_is("view") & F.col("category_code").isNotNull() & F.col("brand").isNotNull())
    per_brand = views.groupBy("category_code", "brand").agg(F.count(F.lit(1)).alias("views"))
    total = F.sum("views").over(Window.partitionBy("category_code"))
    shared = per_brand.withColumn("share", F.col("views") / total)
    top = top_k_per_group(shared, ["category_code"], [F.desc("views"), F.asc("brand")], k)
    return top.select("category_code", "rank", "brand", "views", "share")


def shared_sessions(raw: DataFrame) -> DataFrame:
    """Sessions used by two or more distinct users, with their rows and users."""
    pairs = (
        raw.where(F.col("user_session").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_session", "user_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    per_session = pairs.groupBy("user_session").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.sum("rows").alias("n_rows"),
        F.array_sort(F.collect_list("user_id")).alias("users"),
    )
    return per_session.where(F.col("n_users") >= 2)


def brand_name_variants(raw: DataFrame) -> DataFrame:
    """Stored brand texts that differ only in case or surrounding blanks."""
    per_text = (
        raw.where(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("normalized", F.lower(F.trim("brand")))
    )
    variants = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return (
        per_text.withColumn("variants", variants)
        .where(F.col("variants") > 1)
        .select("normalized", F.col("brand").alias("variant"), "n_rows")
    )


def view_to_purchase_rate(events: DataFrame) -> DataFrame:
    """Per viewed product: views, purchases, distinct viewers and buyers, and their ratio."""
    rows = events.where(F.col("product_id").isNotNull() & F.col("event_type").isin("view", "purchase"))
    per_user = rows.groupBy("product_id", "event_type", "user_id").agg(F.count(F.lit(1)).alias("n"))
    per_product = per_user.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(_is("view"), F.col("n"))), F.lit(0)).alias("views"),
        F.coalesce(F.sum(F.when(_is("purchase"), F.col("n"))), F.lit(0)).alias("purchases"),
        F.count_if(_is("view") & F.col("user_id").isNotNull()).alias("viewers"),
        F.count_if(_is("purchase") & F.col("user_id").isNotNull()).alias("buyers"),
    )
    return per_product.where(F.col("views") > 0).withColumn("purchase_rate", rate("buyers", "viewers"))


def brand_view_share_daily(events: DataFrame) -> DataFrame:
    """Each brand's share of a day's product views and its rank that day."""
    views = dated(events).where(_is("view") & F.col("event_date").isNotNull())
    per_brand = views.groupBy("event_date", "brand").agg(F.count(F.lit(1)).alias("views"))
    day = Window.partitionBy("event_date")
    return per_brand.select(
        "event_date",
        "brand",
        "views",
        (F.col("views") / F.sum("views").over(day)).alias("share"),
        F.rank().over(day.orderBy(F.desc("views"))).cast("int").alias("rank"),
    )
