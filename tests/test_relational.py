"""Generic operators checked against plain Python on rows built here."""

import random

from pyspark.sql import functions as F

from clicklake.operators import relational


def test_number_in_order_matches_sorted_positions(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([None, 1.0, 2.5, 2.5, 7.0, -3.0]), rng.choice(["a", "b", None])) for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, value double, tag string").repartition(7)
    order = [F.desc_nulls_last("value"), F.asc_nulls_last("tag"), F.asc("id")]
    got = {r["id"]: r["position"] for r in relational.number_in_order(df, order).collect()}

    def key(r):
        i, v, t = r
        return (v is None, -(v or 0.0), t is None, t or "", i)

    want = {r[0]: n for n, r in enumerate(sorted(rows, key=key), start=1)}
    assert got == want


def test_top_k_and_per_group(spark):
    rows = [(g, v) for g in ("x", "y", "z") for v in range(10)] + [("x", 9)]
    df = spark.createDataFrame(rows, "g string, v int")
    top = relational.top_k(df, [F.desc("v"), F.asc("g")], 4).collect()
    assert [(r["rank"], r["g"], r["v"]) for r in top] == [(1, "x", 9), (2, "x", 9), (3, "y", 9), (4, "z", 9)]
    per = relational.top_k_per_group(df, ["g"], [F.desc("v")], 2).where("g = 'y'").orderBy("rank").collect()
    assert [(r["rank"], r["v"]) for r in per] == [(1, 9), (2, 8)]


def test_filters_treat_null_as_no_match(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",), ("A",)], "c string")
    assert [r.c for r in relational.filter_equals(df, "c", "a").collect()] == ["a"]
    assert sorted(r.c for r in relational.filter_not_equals(df, "c", "a").collect()) == ["A", "b"]
    assert relational.filter_is_null(df, "c").count() == 1
    assert relational.filter_not_null(df, "c").count() == 3


def test_key_lookup_inner_drops_null_keys(spark):
    keys = spark.createDataFrame([("1",), (None,)], "k string")
    rows = spark.createDataFrame([("1", "x"), (None, "y")], "k string, v string")
    assert [tuple(r) for r in relational.key_lookup(keys, rows, ["k"]).collect()] == [("1", "x")]
    left = relational.key_lookup(keys, rows, ["k"], "left").collect()
    assert sorted(left, key=str) == sorted([("1", "x"), (None, None)], key=str)


def test_project_columns_renames(spark):
    df = spark.createDataFrame([("1", "acme", "9.5")], "product_id string, brand string, price string")
    out = relational.project_columns(df, {"product_id": "product_id", "price": "price_text"})
    assert out.columns == ["product_id", "price_text"] and out.first()["price_text"] == "9.5"
