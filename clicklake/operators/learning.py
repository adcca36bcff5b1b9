"""Learned models over the event log: purchase propensity, recommendations,
price tiers, view forecasts and shopper segments.

Features are built with DataFrame aggregations and models are trained with
Spark ML, so both scale out with the data. Only the per-category price
tiers run Python code inside tasks: a one-dimensional k-means per category
over that category's product prices (``applyInPandas``), which Spark ML's
global k-means cannot express.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from clicklake.functions import event_date, event_timestamp, utc_hour, utc_weekday
from clicklake.operators.relational import number_in_order

SEED = 17


def _is(event_type: str):
    return F.col("event_type") == F.lit(event_type)


# ---------------------------------------------------------------- propensity

EARLY_SECONDS = 10 * 60
OPEN_SECONDS = 60 * 60
PROPENSITY_FEATURES = [
    "early_views",
    "early_carts",
    "early_removals",
    "early_products",
    "early_mean_price",
    "early_max_price",
    "early_span",
    "start_hour",
    "start_weekday",
]


def session_features(events: DataFrame, early_seconds: int = EARLY_SECONDS, log: DataFrame | None = None) -> DataFrame:
    """Per session: features of its first ``early_seconds`` (purchases excluded) and its outcome.

    Columns: user_session, session_start, session_end, purchased, the
    feature columns. Session bounds come from one aggregation and are joined
    back, so no session is ever sorted as a whole. Repeated rows change no
    bounds, so they come from ``log``, the rows that ``events`` were merged
    from, if it is given; that saves merging all events once more.
    """

    def timed(df: DataFrame) -> DataFrame:
        rows = df.where(F.col("user_session").isNotNull()).withColumn("ts", event_timestamp("event_time"))
        return rows.where(F.col("ts").isNotNull()).withColumn("t", F.unix_seconds("ts"))

    bounds = timed(events if log is None else log).groupBy("user_session").agg(
        F.min("t").alias("start_t"),
        F.max("t").alias("end_t"),
        F.bool_or(_is("purchase")).alias("purchased"),
        F.min_by("event_time", "t").alias("first_time"),
    )
    early = (
        timed(events).join(bounds.select("user_session", "start_t"), "user_session")
        .where((F.col("t") <= F.col("start_t") + early_seconds) & ~_is("purchase"))
        .groupBy("user_session")
        .agg(
            F.count_if(_is("view")).alias("early_views"),
            F.count_if(_is("cart")).alias("early_carts"),
            F.count_if(_is("remove_from_cart")).alias("early_removals"),
            F.count_distinct("product_id").alias("early_products"),
            F.coalesce(F.avg(F.col("price").cast("double")), F.lit(0.0)).alias("early_mean_price"),
            F.coalesce(F.max(F.col("price").cast("double")), F.lit(0.0)).alias("early_max_price"),
            (F.max("t") - F.min("t")).alias("early_span"),
        )
    )
    return bounds.join(early, "user_session", "left").select(
        "user_session",
        F.timestamp_seconds("start_t").alias("session_start"),
        F.timestamp_seconds("end_t").alias("session_end"),
        "end_t",
        F.col("purchased").cast("double").alias("label"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in PROPENSITY_FEATURES[:7]],
        utc_hour("first_time").cast("double").alias("start_hour"),
        utc_weekday("first_time").cast("double").alias("start_weekday"),
    )


@dataclass
class Propensity:
    model: PipelineModel
    test_auc: float
    scores: DataFrame


def purchase_propensity(events: DataFrame, open_seconds: int = OPEN_SECONDS, log: DataFrame | None = None) -> Propensity:
    """Train on closed sessions, report held-out AUC and score the open ones.

    A session is open when its last event lies within ``open_seconds`` of the
    log's latest event and it has not purchased yet. ``log`` are the rows that
    ``events`` were merged from, see :func:`session_features`.
    """
    feats = session_features(events, log=log).checkpoint()
    latest = feats.select(F.max("end_t")).scalar()
    is_open = (F.col("end_t") > latest - open_seconds) & (F.col("label") == 0.0)
    closed = feats.where(~is_open)
    train, test = closed.randomSplit([0.8, 0.2], seed=SEED)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=PROPENSITY_FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    scored = model.transform(feats.where(is_open)).select(
        "user_session",
        "session_start",
        (F.col("early_views") + F.col("early_carts") + F.col("early_removals")).cast("bigint").alias("early_events"),
        vector_to_array("probability")[1].alias("purchase_probability"),
    )
    return Propensity(model, auc, scored)


# ----------------------------------------------------------- recommendations

INTERACTION_WEIGHTS = {"view": 1.0, "cart": 3.0, "purchase": 5.0}
BLOCK_USERS, BLOCK_PRODUCTS = 1024, 4096  # whose scores are worked out together


def dense_ids(values: DataFrame, column: str, index: str) -> DataFrame:
    """A dense 0-based integer index for each distinct value of ``column``.

    Spark ML's factor models need integer ids. The distinct values are
    numbered in sorted order by partition offsets (no single task sees them
    all), and the numbering is checkpointed, so every later use reads the
    same ids.
    """
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    numbered = number_in_order(distinct, [F.asc(column)], "_position")
    return numbered.select(column, (F.col("_position") - 1).cast("int").alias(index)).checkpoint()


def _squares(features: str):
    return F.aggregate(F.col(features), F.lit(0.0), lambda total, x: total + x * x)


def _blocks(rows: DataFrame, order: list, size: int, name: str, bound) -> DataFrame:
    """``rows`` in lists of ``size`` that follow each other in ``order``, each with its ``bound``."""
    block = F.floor((F.col("_position") - 1) / size).alias("block")
    held = F.collect_list(F.struct(*rows.columns)).alias(name)
    parts = rows.sparkSession.sparkContext.defaultParallelism * 4
    return number_in_order(rows, order, "_position").groupBy(block).agg(held, bound).repartition(parts, "block").checkpoint()


def _best_in_blocks(pairs: DataFrame, k: int) -> DataFrame:
    """For each pair of a user block and a product block, each user's ``k`` best unseen products (u, i, score).

    Products below a user's ``floor`` are left out; of equal scores the smaller ``i`` comes first.
    """

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for users, products in zip(batch.column("users"), batch.column("products")):
                users, products = users.values, products.values
                ids = products.field("i").to_numpy()
                order = np.argsort(ids)
                ids = ids[order]
                factors = products.field("features").flatten().to_numpy().reshape(len(ids), -1)[order]
                scores = users.field("features").flatten().to_numpy().reshape(len(users), -1) @ factors.T
                seen = users.field("seen")
                who, what = np.repeat(np.arange(len(users)), seen.value_lengths().to_numpy()), seen.flatten().to_numpy()
                at = np.minimum(np.searchsorted(ids, what), len(ids) - 1)
                known = ids[at] == what
                scores[who[known], at[known]] = -np.inf
                floor = users.field("floor").to_numpy().copy()
                crowded = np.flatnonzero(np.count_nonzero(scores >= floor[:, None], axis=1) > k)
                if len(crowded):
                    floor[crowded] = np.partition(scores[crowded], -k, axis=1)[:, -k]
                row, column = np.nonzero((scores >= floor[:, None]) & (scores > -np.inf))
                score = scores[row, column]
                ranked = np.lexsort((column, -score, row))
                row, column, score = row[ranked], column[ranked], score[ranked]
                keep = np.arange(len(row)) - np.searchsorted(row, row) < k
                found = [users.field("u").to_numpy()[row[keep]], ids[column[keep]], score[keep]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["u", "i", "score"])

    return pairs.select("users", "products").mapInArrow(best, "u int, i int, score float")


def best_unseen(users: DataFrame, products: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """Each user's ``k`` products of largest factor product among those not in ``seen`` (u, i): u, i, score, rank.

    ``users`` and ``products`` are factors (id, features). A score is at most
    the product of both lengths. So the products with the longest factors are
    scored first, and the user's k-th best of them tells how long another
    product's factors must be to matter. Users are grouped by that length, and
    a group meets only the blocks of products that reach it.
    """
    length = F.sqrt(_squares("features"))
    listed = seen.groupBy("u").agg(F.collect_set("i").alias("seen"))
    users = users.select(F.col("id").alias("u"), "features").join(listed, "u", "left").select(
        "u", "features", F.coalesce("seen", F.array().cast("array<int>")).alias("seen")
    )
    products = products.select(F.col("id").alias("i"), "features", length.alias("length"))
    blocks = _blocks(products, [F.desc("length"), F.asc("i")], BLOCK_PRODUCTS, "products", F.max("length").alias("reach"))
    anyone = users.withColumn("floor", F.lit(float("-inf")).cast("float"))
    everyone = _blocks(anyone, [F.asc("u")], BLOCK_USERS, "users", F.lit(0.0).alias("need"))
    longest = blocks.where(F.col("block") == 0).select("products")
    first = _best_in_blocks(everyone.crossJoin(F.broadcast(longest)), k).checkpoint()
    floors = first.groupBy("u").agg(F.when(F.count("i") >= k, F.min("score")).alias("floor"))
    need = F.coalesce(F.try_divide(F.greatest("floor", F.lit(0.0)), length), F.lit(0.0))
    bounded = users.join(floors, "u", "left").select(
        "u", "features", "seen", F.coalesce("floor", F.lit(float("-inf"))).cast("float").alias("floor"), need.alias("need")
    )
    groups = _blocks(bounded, [F.desc("need"), F.asc("u")], BLOCK_USERS, "users", F.min("need").alias("need"))
    others = blocks.where(F.col("block") > 0).select("products", "reach")
    reached = F.col("reach") >= F.col("need") * (1 - 1e-5)  # scores are rounded
    found = first.unionByName(_best_in_blocks(groups.join(others, reached), k))
    order = Window.partitionBy("u").orderBy(F.desc("score"), F.asc("i"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def recommend_products(events: DataFrame, k: int = 10, rank: int = 16, iterations: int = 10) -> DataFrame:
    """Ten products per user that the user never interacted with, best first.

    Implicit-feedback ALS on weighted views, carts and purchases gives factors
    of users and products; every user gets exactly ``k`` unseen products when
    that many exist.
    """
    weight = F.create_map(*[x for t, w in INTERACTION_WEIGHTS.items() for x in (F.lit(t), F.lit(w))])
    rows = events.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()).withColumn(
        "w", F.coalesce(weight[F.col("event_type")], F.lit(0.0))
    )
    pairs = rows.groupBy("user_id", "product_id").agg(F.sum("w").alias("strength"))
    users = dense_ids(pairs, "user_id", "u")
    items = dense_ids(pairs, "product_id", "i")
    data = pairs.join(users, "user_id").join(items, "product_id").checkpoint()
    als = ALS(
        userCol="u", itemCol="i", ratingCol="strength", implicitPrefs=True, rank=rank, maxIter=iterations,
        regParam=0.05, alpha=2.0, seed=SEED, coldStartStrategy="drop", nonnegative=True,
    )
    model = als.fit(data.where(F.col("strength") > 0))
    top = best_unseen(model.userFactors, model.itemFactors, data.select("u", "i"), k)
    return top.join(users, "u").join(items, "i").select(
        "user_id", F.col("rank").cast("int").alias("rank"), "product_id", F.col("score").cast("double").alias("score")
    )


# ---------------------------------------------------------------- price tiers

PRICE_TIERS = 3
TIER_SCHEMA = StructType(
    [
        StructField("category_code", StringType()),
        StructField("product_id", StringType()),
        StructField("price", DoubleType()),
        StructField("tier", IntegerType()),
        StructField("tier_center", DoubleType()),
        StructField("tier_products", LongType()),
    ]
)


def kmeans_1d(values: np.ndarray, k: int, iterations: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Lloyd's k-means on one dimension, started at evenly spaced quantiles.

    Returns (labels ordered by center, centers ascending).
    """
    distinct = np.unique(values)
    k = max(1, min(k, len(distinct)))
    centers = np.quantile(distinct, (np.arange(k) + 0.5) / k)
    labels = np.zeros(len(values), dtype=int)
    for _ in range(iterations):
        labels = np.abs(values[:, None] - centers[None, :]).argmin(axis=1)
        moved = np.array([values[labels == j].mean() if np.any(labels == j) else centers[j] for j in range(k)])
        if np.allclose(moved, centers):
            break
        centers = moved
    order = np.argsort(centers)
    rank = np.empty(k, dtype=int)
    rank[order] = np.arange(k)
    return rank[labels], centers[order]


def _tiers_of_category(pdf: pd.DataFrame) -> pd.DataFrame:
    prices = pdf["price"].to_numpy(dtype=float)
    labels, centers = kmeans_1d(prices, PRICE_TIERS)
    counts = np.bincount(labels, minlength=len(centers))
    return pd.DataFrame(
        {
            "category_code": pdf["category_code"].to_numpy(),
            "product_id": pdf["product_id"].to_numpy(),
            "price": prices,
            "tier": labels + 1,
            "tier_center": centers[labels],
            "tier_products": counts[labels],
        }
    )


def price_tiers(product_versions: DataFrame) -> DataFrame:
    """Products of each category path clustered into up to three price tiers.

    A product's price is the mean of the distinct prices it was listed at.
    Tier 1 is the cheapest. Work per category is one row per product.
    """
    prices = (
        product_versions.where(F.col("price").isNotNull())
        .groupBy("category_code", "product_id")
        .agg(F.avg("price").alias("price"))
    )
    return prices.groupBy("category_code").applyInPandas(_tiers_of_category, TIER_SCHEMA)


# ----------------------------------------------------------------- forecasts

FORECAST_DAYS = 7


def daily_category_views(events: DataFrame) -> DataFrame:
    """Views per (category_code, event_date), with days without views as 0.

    Each category gets every date of the log's span, generated per category
    row with ``sequence``, so there is no join against a calendar.
    """
    views = events.where(_is("view") & F.col("category_code").isNotNull()).select(
        "category_code", event_date("event_time").alias("event_date")
    ).where(F.col("event_date").isNotNull())
    counts = views.groupBy("category_code", "event_date").agg(F.count(F.lit(1)).alias("views"))
    span = counts.select(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    first, last = span.select("first").scalar(), span.select("last").scalar()
    days = counts.select("category_code").distinct().select(
        "category_code", F.explode(F.sequence(first, last)).alias("event_date")
    )
    return days.join(counts, ["category_code", "event_date"], "left").select(
        "category_code", "event_date", F.coalesce("views", F.lit(0)).cast("double").alias("views")
    )


def full_days(daily: DataFrame) -> DataFrame:
    """``daily`` without the partial days at the edges of the log.

    Late rows and sessions that cross midnight leave a few events on the days
    around the logged period. The first and last day with at least half the
    views of a median day bound what is kept.
    """
    totals = daily.groupBy("event_date").agg(F.sum("views").alias("views"))
    full = totals.where(F.col("views") >= totals.select(F.median("views") / 2).scalar())
    first, last = full.select(F.min("event_date")).scalar(), full.select(F.max("event_date")).scalar()
    return daily.where(F.col("event_date").between(first, last))


def forecast_views(daily: DataFrame, horizon: int = FORECAST_DAYS) -> DataFrame:
    """Per category: its mean daily views times the weekday's factor, for the ``horizon`` days after the last full one.

    A category alone has too few days to tell a weekday's effect from chance,
    so all categories share the factors: a weekday's mean total over the mean
    total of all days, drawn towards 1 by the part of the differences between
    weekdays that chance explains. A month is too short to carry a trend forward.
    """
    series = full_days(daily)
    totals = series.groupBy("event_date").agg(F.sum("views").alias("total"))
    mean, last = totals.select(F.avg("total")).scalar(), totals.select(F.max("event_date")).scalar()
    weekdays = totals.groupBy(F.dayofweek("event_date").alias("dow")).agg(
        F.avg("total").alias("total"), F.var_samp("total").alias("variance"), F.count(F.lit(1)).alias("n")
    )
    chance = F.avg("variance") / F.avg("n")
    effect = F.greatest(F.var_samp("total") - chance, F.lit(0.0))
    trusted = F.coalesce(F.try_divide(effect, effect + chance), F.lit(0.0))
    share = weekdays.select(trusted).scalar()
    factors = weekdays.select(F.map_from_entries(F.collect_list(F.struct("dow", 1 + share * (F.col("total") / mean - 1))))).scalar()
    means = series.groupBy("category_code").agg(F.avg("views").alias("level"))
    future = means.select("category_code", "level", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon))).alias("forecast_date"))
    factor = F.coalesce(F.element_at(factors, F.dayofweek("forecast_date")), F.lit(1.0))
    return future.select("category_code", "forecast_date", (F.col("level") * factor).alias("predicted_views"))


# ------------------------------------------------------------------ segments

SEGMENT_FEATURES = [
    "events",
    "views",
    "carts",
    "purchases",
    "sessions",
    "products",
    "active_days",
    "mean_view_price",
    "spend",
]


def user_features(events: DataFrame) -> DataFrame:
    """Browsing and buying features per user.

    Distinct sessions, products and days are gathered in sets, which a user
    has few of; counting them as distinct values would copy every event thrice.
    """
    distinct = lambda c: F.size(F.collect_set(c)).cast("double")
    rows = events.where(F.col("user_id").isNotNull()).withColumn("event_date", event_date("event_time"))
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("double").alias("events"),
        F.count_if(_is("view")).cast("double").alias("views"),
        F.count_if(_is("cart")).cast("double").alias("carts"),
        F.count_if(_is("purchase")).cast("double").alias("purchases"),
        distinct("user_session").alias("sessions"),
        distinct("product_id").alias("products"),
        distinct("event_date").alias("active_days"),
        F.coalesce(F.avg(F.when(_is("view"), F.col("price").cast("double"))), F.lit(0.0)).alias("mean_view_price"),
        F.coalesce(F.sum(F.when(_is("purchase"), F.col("price"))).cast("double"), F.lit(0.0)).alias("spend"),
    )


def intent_segments(events: DataFrame, k: int = 5) -> DataFrame:
    """Users clustered into ``k`` segments by log-scaled, standardised behaviour features."""
    feats = user_features(events).checkpoint()  # every training round reads them
    logged = feats.select("user_id", *SEGMENT_FEATURES, *[F.log1p(c).alias(f"log_{c}") for c in SEGMENT_FEATURES])
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"log_{c}" for c in SEGMENT_FEATURES], outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=SEED, maxIter=50),
        ]
    )
    model = pipeline.fit(logged)
    return model.transform(logged).select("user_id", F.col("segment").cast("int").alias("segment"), *SEGMENT_FEATURES)
