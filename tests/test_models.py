"""Model jobs checked on held-out data and against brute-force definitions."""

import numpy as np
from pyspark.sql import functions as F

from clicklake.operators import lake, learning
from clicklake.plans import models
from clicklake.sources.tables import raw_events


def test_propensity_beats_chance_on_held_out_sessions(spark, mid_root):
    result = learning.purchase_propensity(lake.merged_events(raw_events(spark, mid_root)))
    assert result.test_auc > 0.6
    scores = result.scores.collect()
    assert scores and all(0.0 <= r["purchase_probability"] <= 1.0 for r in scores)


def test_recommendations_are_unseen_and_ranked(spark, small_root):
    recs = models.product_recommendations(spark, small_root)
    raw = raw_events(spark, small_root)
    seen = raw.select("user_id", "product_id").distinct()
    assert recs.join(seen, ["user_id", "product_id"]).count() == 0
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("n"), F.collect_list("rank").alias("ranks")).collect()
    n_products = raw.where("product_id IS NOT NULL").select("product_id").distinct().count()
    seen_counts = dict(seen.where("product_id IS NOT NULL").groupBy("user_id").count().collect())
    for r in per_user:
        assert r["n"] == min(10, n_products - seen_counts[r["user_id"]])
        assert sorted(r["ranks"]) == list(range(1, r["n"] + 1))


def test_best_unseen_products_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(learning, "BLOCK_USERS", 16)
    monkeypatch.setattr(learning, "BLOCK_PRODUCTS", 32)
    rng = np.random.default_rng(5)
    users, products = rng.integers(0, 4, (70, 4)), rng.integers(0, 4, (300, 4)) * rng.integers(1, 9, (300, 1))  # many ties
    users[3] = 0
    seen = {(u, i) for u, i in rng.integers(0, (70, 300), (900, 2)).tolist()} | {(5, i) for i in range(295)}
    frame = lambda values: spark.createDataFrame([(n, v) for n, v in enumerate(values.astype(float).tolist())], "id int, features array<float>")
    scored = []
    search = learning._best_in_blocks
    monkeypatch.setattr(learning, "_best_in_blocks", lambda pairs, k: scored.append(pairs.count()) or search(pairs, k))
    found = learning.best_unseen(frame(users), frame(products), spark.createDataFrame(sorted(seen), "u int, i int"), 10)
    expected = set()
    for u, scores in enumerate((users @ products.T).tolist()):
        best = sorted((-s, i) for i, s in enumerate(scores) if (u, i) not in seen)[:10]
        expected |= {(u, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {(r["u"], r["rank"], r["i"], r["score"]) for r in found.collect()} == expected
    assert sum(scored) < 5 * 10  # pairs of blocks, of which a full search scores all


def test_kmeans_1d_separates_clear_groups():
    values = np.array([1.0, 1.1, 0.9, 10.0, 10.5, 100.0, 101.0, 99.0])
    labels, centers = learning.kmeans_1d(values, 3)
    assert list(labels) == [0, 0, 0, 1, 1, 2, 2, 2]
    assert np.all(np.diff(centers) > 0)


def test_price_tiers_cover_every_priced_product(spark, small_root):
    tiers = models.product_price_clusters(spark, small_root)
    versions = lake.product_versions(raw_events(spark, small_root)).where("price IS NOT NULL")
    assert tiers.count() == versions.select("category_code", "product_id").distinct().count()
    bad = tiers.groupBy("category_code", "tier").agg(F.min("price").alias("lo"), F.max("price").alias("hi"))
    rows = sorted(bad.collect(), key=lambda r: (str(r["category_code"]), r["tier"]))
    for a, b in zip(rows, rows[1:]):
        if a["category_code"] == b["category_code"]:
            assert a["hi"] <= b["lo"]


def test_forecast_beats_flat_mean_on_held_out_week(spark, mid_root):
    daily = learning.full_days(learning.daily_category_views(lake.merged_events(raw_events(spark, mid_root)))).checkpoint()
    last = daily.select(F.max("event_date")).first()[0]
    cut = F.date_sub(F.lit(last), 7)
    train = daily.where(F.col("event_date") <= cut)
    test = daily.where(F.col("event_date") > cut)
    fc = learning.forecast_views(train)
    joined = test.join(fc.withColumnRenamed("forecast_date", "event_date"), ["category_code", "event_date"])
    mean = train.groupBy("category_code").agg(F.avg("views").alias("flat"))
    err = joined.join(mean, "category_code").agg(
        F.avg(F.abs(F.col("views") - F.col("predicted_views"))).alias("model"),
        F.avg(F.abs(F.col("views") - F.col("flat"))).alias("flat"),
    ).first()
    assert err["model"] <= err["flat"]
    assert joined.count() == test.count()
    assert fc.where("predicted_views < 0").count() == 0


def test_forecast_ignores_partial_edge_days_and_follows_weekdays(spark):
    days = "explode(sequence(date'2023-11-01', date'2023-11-28')) AS event_date"
    full = spark.sql(f"SELECT 'a' AS category_code, {days}").selectExpr("*", "if(dayofweek(event_date) = 1, 20D, 10D) AS views")
    edge = spark.sql("SELECT 'a' AS category_code, explode(array(date'2023-10-31', date'2023-11-29')) AS event_date, 1D AS views")
    found = {str(r["forecast_date"]): r["predicted_views"] for r in learning.forecast_views(full.unionByName(edge)).collect()}
    assert sorted(found) == ["2023-11-29", "2023-11-30", *[f"2023-12-0{d}" for d in range(1, 6)]]
    assert all(abs(v - (20 if d == "2023-12-03" else 10)) < 1e-9 for d, v in found.items())
    assert learning.forecast_views(full.limit(0)).count() == 0


def test_segments_assign_every_user(spark, small_root):
    seg = models.user_purchase_intent_segments(spark, small_root)
    users = raw_events(spark, small_root).select("user_id").distinct().count()
    assert seg.count() == users
    assert seg.select("segment").distinct().count() == 5
