"""The daily brand summary and the reports read from it.

The summary pairs every product row with every event of the same product
and sums the product rows' prices per (year, month, day, event_type, brand,
category_micro). A product that showed two prices therefore adds both for
each of its events; that is the summary's defined meaning, and
:mod:`clicklake.operators.behaviour` offers true revenue beside it.

Pairing rows directly multiplies events by product rows. Instead the job
pre-aggregates both sides to the join key first:

1. per (product_id, brand, category_micro): the exact sum of prices;
2. per (product_id, year, month, day, event_type): the number of events;
3. join on product_id and sum ``price_sum * events``.

Both sides shrink to at most a few rows per product and day before the join,
so a product holding a tenth of all events is no longer a skewed join key.
Sums are exact decimals and turn into doubles only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklake.functions import category_levels, exact
from clicklake.operators.lake import event_calendar
from clicklake.operators.relational import number_in_order

SUMMARY_KEYS = ["year", "month", "day", "event_type", "brand", "category_micro"]


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Events per (product_id, year, month, day, event_type) of the event table."""
    return (
        event_calendar(events)
        .groupBy("product_id", "year", "month", "day", "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
    )


# A brand's product ids are broadcast to the event scan only when a count
# shows there are at most this many; beyond it the events are joined by
# shuffle after aggregation, as for all brands.
BROADCAST_KEY_LIMIT = 1_000_000


def daily_summary_exact(
    products: DataFrame,
    events: DataFrame,
    where: Column | None = None,
    extra_keys: list[str] | None = None,
    key_limit: int = BROADCAST_KEY_LIMIT,
    selective: bool | None = None,
) -> DataFrame:
    """Summary with ``total_sum`` as an exact decimal; ``where`` filters product rows.

    ``extra_keys`` are product-side columns (already on ``products``) that
    join the grouping, such as a report name. ``selective`` says the product
    rows cover a small part of all products (by default: when ``where`` is
    given).

    For selective products, their price sums are stored once and
    their distinct product ids counted. When the ids are few enough they are
    broadcast and semi-joined to the events; Catalyst pushes that semi-join
    below the event deduplication, so only the selected products' events are
    shuffled. Otherwise every event is aggregated and joined by shuffle.
    """
    extra = list(extra_keys or [])
    cats = products.select(*extra, "brand", *category_levels("category_code"), "product_id", "price")
    if where is not None:
        cats = cats.where(where)
    prices = cats.groupBy(*extra, "product_id", "brand", "category_micro").agg(
        F.sum(exact("price")).alias("price_sum")
    )
    if selective is None:
        selective = where is not None
    if selective:
        prices = prices.checkpoint()
        events = events_of_few(events, prices.select("product_id").distinct(), key_limit)
    counts = daily_event_counts(events)
    return (
        prices.join(counts, "product_id")
        .groupBy(*extra, *SUMMARY_KEYS)
        .agg(F.sum(F.col("price_sum") * F.col("events")).alias("total_sum"))
    )


def events_of_few(events: DataFrame, ids: DataFrame, key_limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """Only the events of the distinct product ``ids`` if these are few enough to broadcast, else all events."""
    return events.join(F.broadcast(ids), "product_id", "left_semi") if ids.count() <= key_limit else events


def to_double(df: DataFrame, *amounts: str) -> DataFrame:
    """Turn exact decimal amounts into doubles, keeping column order."""
    return df.select(*[F.col(c).cast("double").alias(c) if c in amounts else F.col(c) for c in df.columns])


def daily_summary(products: DataFrame, events: DataFrame, brand: str | None = None) -> DataFrame:
    """Price totals per day, event type, brand and micro category.

    With ``brand`` only product rows whose brand equals it exactly count.
    NULL keys form their own groups; all-NULL prices give a NULL total.
    """
    where = None if brand is None else F.col("brand") == F.lit(brand)
    out = daily_summary_exact(products, events, where)
    return to_double(out.select(*SUMMARY_KEYS, "total_sum"), "total_sum")


def weekly_totals(summary: DataFrame) -> DataFrame:
    """Summary totals rolled up to ISO weeks per event type, brand and micro category.

    The ISO week-year is the year of the week's Thursday, so the first days
    of January can belong to the previous year's last week. Rows without a
    date form their own group. ``days`` counts the dates with rows.
    """
    d = F.make_date("year", "month", "day")
    thursday = F.date_add(d, F.lit(3) - F.weekday(d))
    dated = summary.select(
        F.year(thursday).cast("int").alias("iso_year"),
        F.weekofyear(d).cast("int").alias("iso_week"),
        d.alias("date"),
        "event_type",
        "brand",
        "category_micro",
        "total_sum",
    )
    return dated.groupBy("iso_year", "iso_week", "event_type", "brand", "category_micro").agg(
        F.count_distinct("date").alias("days"),
        F.sum(exact("total_sum")).cast("double").alias("total_sum"),
    )


def _of_type(summary: DataFrame, event_type: str) -> DataFrame:
    return summary.where(F.col("event_type") == F.lit(event_type))


def category_totals(summary: DataFrame, event_type: str = "view") -> DataFrame:
    """Month total per micro category, largest first, ties by category."""
    out = (
        _of_type(summary, event_type)
        .groupBy("category_micro")
        .agg(F.sum(exact("total_sum")).cast("double").alias("total"))
    )
    return out.orderBy(F.desc_nulls_last("total"), F.asc_nulls_last("category_micro"))


def day_category_totals(summary: DataFrame, event_type: str = "view") -> DataFrame:
    """Total per day of month and micro category; months are not told apart."""
    out = (
        _of_type(summary, event_type)
        .groupBy("day", "category_micro")
        .agg(F.sum(exact("total_sum")).cast("double").alias("total"))
    )
    return out.orderBy(F.desc_nulls_last("total"), F.asc_nulls_last("day"), F.asc_nulls_last("category_micro"))


def category_daily_average(summary: DataFrame, event_type: str = "view") -> DataFrame:
    """Mean of a category's daily totals; days without rows do not count."""
    total = F.sum(exact("total_sum"))
    out = (
        _of_type(summary, event_type)
        .groupBy("category_micro")
        .agg((total.cast("double") / F.count("total_sum")).alias("average"))
    )
    return out.orderBy(F.desc_nulls_last("average"), F.asc_nulls_last("category_micro"))


def category_share(summary: DataFrame, event_type: str = "view") -> DataFrame:
    """Each category's total over the grand total of all categories.

    The grand total is an uncorrelated scalar subquery, evaluated once.
    NULL when the category total is NULL or the grand total is 0 or NULL.
    """
    rows = _of_type(summary, event_type)
    grand = rows.select(F.sum(exact("total_sum")).cast("double")).scalar()
    out = rows.groupBy("category_micro").agg(
        F.try_divide(F.sum(exact("total_sum")).cast("double"), F.nullif(grand, F.lit(0.0))).alias("share")
    )
    return out.orderBy(F.desc_nulls_last("share"), F.asc_nulls_last("category_micro"))


def category_daily_stddev(summary: DataFrame, event_type: str = "view") -> DataFrame:
    """Sample standard deviation of a category's daily totals (NULL below two)."""
    out = (
        _of_type(summary, event_type)
        .groupBy("category_micro")
        .agg(F.stddev_samp("total_sum").alias("stddev"))
    )
    return out.orderBy(F.desc_nulls_last("stddev"), F.asc_nulls_last("category_micro"))


def summary_reports(summary: DataFrame, event_type: str = "view") -> DataFrame:
    """Total, daily average, share of the brand total and daily variability per category."""
    rows = _of_type(summary, event_type)
    grand = rows.select(F.sum(exact("total_sum")).cast("double")).scalar()
    total = F.sum(exact("total_sum")).cast("double")
    return rows.groupBy("category_micro").agg(
        total.alias("total"),
        (total / F.count("total_sum")).alias("average"),
        F.try_divide(total, F.nullif(grand, F.lit(0.0))).alias("share"),
        F.stddev_samp("total_sum").alias("stddev"),
    )


def top_summary_rows(summary: DataFrame, event_type: str = "view") -> DataFrame:
    """Summary rows of one event type with their 1-based place by total_sum.

    Ties are broken by year, month, day and micro category, NULLs last, so
    the places are a total order numbered 1 to n without gaps.
    """
    order = [
        F.desc_nulls_last("total_sum"),
        F.asc_nulls_last("year"),
        F.asc_nulls_last("month"),
        F.asc_nulls_last("day"),
        F.asc_nulls_last("category_micro"),
    ]
    rows = _of_type(summary, event_type).select(*SUMMARY_KEYS, "total_sum")
    return number_in_order(rows, order).orderBy("position")
