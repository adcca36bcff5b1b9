"""A star schema of the log: one fact row per event, and dimensions whose keys are unique.

The product table keeps a row for each price, brand or category text a product
ever showed. A column database needs one row per product, so its dimension
takes the text that most of the product's log rows carry.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.functions import MISSING_BRAND, MISSING_CATEGORY, category_levels, date_parts, event_date
from clicklake.operators.lake import EVENT_IDENTITY, merged_events
from clicklake.operators.quality import unique_key_check

FACT_COLUMNS = [*EVENT_IDENTITY, "event_date", "price"]


def fact_table(raw: DataFrame) -> DataFrame:
    """One row per logged event with its exact price as a double and the key of its date."""
    events = merged_events(raw, labels=False)
    return events.select(*EVENT_IDENTITY, event_date("event_time").alias("event_date"), F.col("price").cast("double").alias("price"))


def product_dimension(raw: DataFrame) -> DataFrame:
    """One row per product: its most frequent brand and the levels of its most frequent category.

    Repeated log rows count, ties go to the smallest text, and a product
    without any text gets the placeholder. Texts are counted per product before
    the best is chosen, so a hot product costs one row per text.
    """
    texts = raw.where(F.col("product_id").isNotNull()).groupBy("product_id", "brand", "category_code").agg(F.count(F.lit(1)).alias("n"))
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("text")) for c in ("brand", "category_code")])
    counts = texts.select("product_id", F.explode(fields).alias("v"), "n").groupBy("product_id", "v.field", "v.text").agg(F.sum("n").alias("n"))
    best = lambda c: F.min(F.when((F.col("field") == c) & F.col("text").isNotNull(), F.struct(-F.col("n"), F.col("text"))))["text"]
    chosen = counts.groupBy("product_id").agg(
        F.coalesce(best("brand"), F.lit(MISSING_BRAND)).alias("brand"),
        F.coalesce(best("category_code"), F.lit(MISSING_CATEGORY)).alias("category_code"),
    )
    return chosen.select("product_id", "brand", *category_levels("category_code"))


def date_dimension(facts: DataFrame) -> DataFrame:
    """One row per event date with its year, month and day."""
    dates = facts.select("event_date").where(F.col("event_date").isNotNull()).distinct()
    return dates.select("event_date", *date_parts("event_date"))


def missing_key_check(name: str, facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """One row: how many different non-NULL values of a fact key have no row in its dimension, and whether that is none."""
    missing = facts.select(key).where(F.col(key).isNotNull()).distinct().join(dimension, key, "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("observed")).select(
        F.lit(f"known_{key}").alias("check_name"), F.lit(name).alias("table_name"), F.array(F.lit(key)).alias("key_columns"),
        "observed", (F.col("observed") == 0).alias("passed"),
    )


def star_checks(facts: DataFrame, dimensions: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """For each named dimension and its key: are its keys unique, and does it have a row for every fact?"""
    checks = [unique_key_check(f"unique_{key}", name, df, [key]) for name, (df, key) in dimensions.items()]
    checks += [missing_key_check(name, facts, df, key) for name, (df, key) in dimensions.items()]
    return reduce(DataFrame.unionByName, checks)


def star_join(facts: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Every fact row with its dimension columns, NULL where the fact has no key."""
    return facts.join(products, "product_id", "left").join(dates, "event_date", "left")
