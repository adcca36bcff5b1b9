"""Builders of the lake's tables from the raw log.

The lake has three tables: ``product`` (one row per distinct product
version: price, brand and category text), ``event`` (distinct events that
name a product) and ``user`` (distinct session/user pairs). Each builder is a
filter, a projection and one distinct: one scan and one shuffle, with the
projection applied before the shuffle so only the needed columns move.

``product`` deliberately keeps a row for every price a product ever had;
reports that pair products with events therefore count such a product once
per price (see :mod:`clicklake.operators.summary`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.functions import (
    MISSING_BRAND,
    MISSING_CATEGORY,
    category_levels,
    date_parts,
    event_date,
    price_decimal,
    price_value,
)

PRODUCT_COLUMNS = ["product_id", "category_id", "category_code", "brand", "price"]
EVENT_COLUMNS = ["event_time", "event_type", "product_id", "user_session"]
USER_COLUMNS = ["user_session", "user_id"]
CALENDAR_COLUMNS = ["event_time", "year", "month", "day", "event_type", "product_id", "user_session"]
# Columns that identify one logged event; rows equal in them are repeats.
EVENT_IDENTITY = ["event_time", "event_type", "product_id", "user_id", "user_session"]


def product_versions(raw: DataFrame) -> DataFrame:
    """Distinct (product_id, category_id, category_code, brand, price), nothing filled."""
    return (
        raw.where(F.col("product_id").isNotNull())
        .select("product_id", "category_id", "category_code", "brand", price_value("price").alias("price"))
        .distinct()
    )


def fill_defaults(products: DataFrame) -> DataFrame:
    """NULL brand becomes 'none' and NULL category_code the placeholder path."""
    return products.na.fill({"brand": MISSING_BRAND, "category_code": MISSING_CATEGORY})


def product_table(raw: DataFrame) -> DataFrame:
    """The lake's product table: product versions, deduplicated, then filled.

    Filling happens after deduplication, so a NULL brand and a literal
    'none' leave two equal rows.
    """
    return fill_defaults(product_versions(raw)).select(*PRODUCT_COLUMNS)


def event_table(raw: DataFrame) -> DataFrame:
    """Distinct (event_time, event_type, product_id, user_session) with a product."""
    return raw.where(F.col("product_id").isNotNull()).select(*EVENT_COLUMNS).distinct()


def user_session_table(raw: DataFrame) -> DataFrame:
    """Distinct (user_session, user_id) pairs of rows with a session."""
    return raw.where(F.col("user_session").isNotNull()).select(*USER_COLUMNS).distinct()


def product_categories(products: DataFrame) -> DataFrame:
    """Replace category_code with its major, middle and micro levels."""
    return products.select(
        "brand",
        *category_levels("category_code"),
        "category_id",
        "product_id",
        "price",
    )


def event_calendar(events: DataFrame) -> DataFrame:
    """Add year, month and day of the event date; event_time stays text."""
    return events.select(
        "event_time",
        *date_parts(event_date("event_time")),
        "event_type",
        "product_id",
        "user_session",
    )


def typed_raw_events(raw: DataFrame) -> DataFrame:
    """Every raw row with typed price and calendar columns beside its text."""
    d = event_date("event_time")
    return raw.select(
        *raw.columns,
        price_value("price").alias("price_value"),
        d.alias("event_date"),
        *date_parts(d),
    )


def merged_events(raw: DataFrame, price: bool = True, labels: bool = True) -> DataFrame:
    """One row per logged event, exact and re-spelt repeats merged.

    Rows equal in event_time, event_type, product_id, user_id and
    user_session (NULLs equal) are one event. With ``price`` its price is the
    largest price of its rows (exact decimal, NULL if none is readable);
    with ``labels`` its brand and category_code come from its first row by
    brand, then category_code, ascending with NULLs last. Partial
    aggregation runs before the shuffle, and the grouping key includes the
    event time, so no key is hot. Jobs that need neither get a plain
    distinct, which aggregates by hash; text labels need a sort-based
    aggregation.
    """
    aggs = []
    if price:
        aggs.append(F.max(price_decimal("price")).alias("price"))
    if labels:
        first = F.min(
            F.struct(
                F.col("brand").isNull().alias("no_brand"),
                F.col("brand").alias("brand"),
                F.col("category_code").isNull().alias("no_code"),
                F.col("category_code").alias("category_code"),
            )
        )
        aggs.append(first.alias("first"))
    if not aggs:
        return raw.select(*EVENT_IDENTITY).distinct()
    out = [*EVENT_IDENTITY] + (["price"] if price else [])
    if labels:
        out += [F.col("first.brand").alias("brand"), F.col("first.category_code").alias("category_code")]
    return raw.groupBy(*EVENT_IDENTITY).agg(*aggs).select(*out)
