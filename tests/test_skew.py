"""A hot product with a third of all rows: the pre-aggregated summary equals the plain pair join."""

import random

from pyspark.sql import functions as F

from clicklake.functions import exact
from clicklake.operators import lake, summary
from clicklake.sources.tables import RAW_COLUMNS


def _rows(n=3000, seed=11):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        product = "1" if hot else str(rng.randint(2, 60))
        day = rng.randint(1, 5)
        # Made-up prices: the hot product is listed at three prices over the days.
        price = ["10.00", "9.5", "12"][day % 3] if hot else rng.choice(["5", "7.25", None, "n/a"])
        rows.append(
            (
                f"2023-11-0{day} {rng.randint(10, 23)}:{rng.randint(10, 59)}:{rng.randint(10, 59)} UTC",
                rng.choice(["view", "view", "cart", "purchase"]),
                product,
                "c",
                rng.choice(["a.b.c", "a.b", None]) if not hot else "a.b.hot",
                "hotbrand" if hot else rng.choice(["b1", "b2", None]),
                price,
                f"u{rng.randint(1, 40)}",
                f"s{rng.randint(1, 80)}",
            )
        )
    return rows


def test_hot_product_summary_equals_pair_join(spark):
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    raw = spark.createDataFrame(_rows(), schema).repartition(8)
    products, events = lake.product_table(raw), lake.event_table(raw)
    got = summary.daily_summary(products, events)
    pairs = lake.event_calendar(events).join(lake.product_categories(products), "product_id")
    want = pairs.groupBy(*summary.SUMMARY_KEYS).agg(F.sum(exact("price")).cast("double").alias("total_sum"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    hot = got.where("brand = 'hotbrand'")
    assert hot.count() > 0
    assert sorted(hot.collect()) == sorted(summary.daily_summary(products, events, "hotbrand").collect())
