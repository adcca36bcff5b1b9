"""Properties that hold for any log: checked on generated rows, odd values included."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clicklake.operators import lake, relational, summary
from clicklake.sources.tables import RAW_COLUMNS

# Made-up values for the test, mixing readable, re-spelt, unreadable and missing text.
TIMES = st.sampled_from(["2023-11-01 10:00:00 UTC", "2023-11-02 23:59:59 UTC", "2023/11/03 08:00:00", "junk", "2023-11-31 00:00:00 UTC"])
TYPES = st.sampled_from(["view", "cart", "purchase", "remove_from_cart", "View"])
PRODUCTS = st.sampled_from(["1", "2", "3", None])
CODES = st.sampled_from(["a.b.c", "a.b", "a", "a.b.", None, "x.y.z.w"])
BRANDS = st.sampled_from(["acme", "Acme", " acme", "none", None, "lumen, co"])
PRICES = st.sampled_from(["10", "10.00", "9.5", " 9.50 ", "n/a", None, "0.00"])
SESSIONS = st.sampled_from(["s1", "s2", None])
ROW = st.tuples(TIMES, TYPES, PRODUCTS, st.just("c1"), CODES, BRANDS, PRICES, st.sampled_from(["u1", "u2"]), SESSIONS)


def _frame(spark, rows, partitions=3):
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    return spark.createDataFrame(rows, schema).repartition(partitions)


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=30))
def test_dedup_is_idempotent_and_partitioning_changes_nothing(spark, rows):
    raw = _frame(spark, rows)
    once = relational.dedup_rows(raw)
    assert _bag(relational.dedup_rows(once)) == _bag(once)
    a = summary.daily_summary(lake.product_table(raw), lake.event_table(raw))
    other = _frame(spark, list(reversed(rows)), partitions=1)
    b = summary.daily_summary(lake.product_table(other), lake.event_table(other))
    assert _bag(a) == _bag(b)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=30))
def test_brand_summary_is_the_all_brand_summary_filtered(spark, rows):
    raw = _frame(spark, rows)
    products, events = lake.product_table(raw), lake.event_table(raw)
    every = summary.daily_summary(products, events)
    for brand in ("acme", "none", " acme"):
        one = summary.daily_summary(products, events, brand)
        assert _bag(one) == _bag(every.where(every.brand == brand))
