"""Product graphs from shared sessions: co-view components, co-view rank, co-purchases.

Two products are linked when one session viewed both. A session that viewed
k products links all k of them, so the product-to-product graph of a busy
session has k*(k-1)/2 edges. The co-view jobs never build those edges: they
work on the bipartite graph of (session, product) memberships, whose size is
the number of distinct views, and pass values product -> session -> product.

* Components: each product is linked to the smallest product of each of its
  sessions, and the links are contracted to stars.
* Rank: the stationary walk ``rank(a) = (1-d)/N + d * sum_b rank(b) w(a,b)/W(b)``
  with ``w(a,b)`` the sessions shared by a and b. Summing per session first,
  ``sum_b rank(b) w(a,b)/W(b) = sum_{s ∋ a} (S_s - rank(a)/W(a))`` where
  ``S_s`` is the sum of ``rank(b)/W(b)`` over the session's products and
  ``W(b) = sum_{s ∋ b} (k_s - 1)``. Each iteration is two aggregations.

Every iteration's per-product values are checkpointed to the shared
checkpoint folder, so lineage stays short and a lost executor recomputes one
iteration, not all of them. The memberships themselves are kept partitioned
by session for the whole loop.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklake.operators.components import smallest_reachable

DAMPING = 0.85


def view_memberships(raw: DataFrame) -> DataFrame:
    """Distinct (user_session, product_id) of view rows with both set."""
    return (
        raw.where(
            (F.col("event_type") == "view") & F.col("product_id").isNotNull() & F.col("user_session").isNotNull()
        )
        .select(F.col("user_session").alias("session"), F.col("product_id").alias("product"))
        .distinct()
    )


# Per-product values (labels, ranks) are broadcast to the memberships only
# when the exact number of products shows they fit; beyond it they are
# joined by shuffle.
BROADCAST_PRODUCT_LIMIT = 2_000_000


def _by_session(edges: DataFrame) -> DataFrame:
    """Memberships hash-partitioned by session and kept, so per-session work needs no shuffle.

    The partition count is explicit so adaptive execution leaves the hash
    partitioning intact, and the persisted relation reports it to later
    plans; a lost block is recomputed from the memberships' lineage.
    """
    n = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = edges.repartition(n, "session").persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def _to_edges(values: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(values) if small else values


def connected_components(edges: DataFrame) -> DataFrame:
    """product, component_id (smallest product id reachable), component_size.

    ``edges`` are distinct (session, product) memberships. Linking each
    session's products to its smallest one connects the same products as all
    of the session's pairs would.
    """
    edges = edges.checkpoint()
    first = edges.groupBy("session").agg(F.min("product").alias("first"))
    roots = smallest_reachable(edges.join(first, "session").select(F.col("product").alias("a"), F.col("first").alias("b")))
    labels = edges.select("product").distinct().join(roots, F.col("product") == F.col("node"), "left")
    labels = labels.select("product", F.coalesce("root", "product").alias("component_id"))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("product", "component_id", "component_size")


def coview_rank(
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 5e-6,
    max_iterations: int = 300,
    product_limit: int = BROADCAST_PRODUCT_LIMIT,
) -> DataFrame:
    """product, rank: the stationary co-view walk score of every linked product.

    Iterates until no rank changes by more than ``tolerance`` relative to
    itself (the remaining error is a small multiple of that); ranks are
    positive and sum to 1. Each iteration sums per session with a window on
    the session-partitioned memberships and shuffles once, by product.
    """
    sizes = edges.groupBy("session").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= 2)
    linked = _by_session(edges.join(sizes, "session").select("session", "product", "k"))
    weights = linked.groupBy("product").agg(F.sum(F.col("k") - 1).alias("w")).checkpoint()
    n = weights.count()
    if n == 0:
        linked.unpersist()
        return weights.select("product", F.lit(0.0).alias("rank")).limit(0)
    small = n <= product_limit
    base = (1.0 - damping) / n
    ranks = weights.select("product", "w", F.lit(1.0 / n).alias("rank")).checkpoint()
    for _ in range(max_iterations):
        share = ranks.select("product", (F.col("rank") / F.col("w")).alias("x"))
        per_edge = linked.select("session", "product").join(_to_edges(share, small), "product")
        session_sum = F.sum("x").over(Window.partitionBy("session"))
        inflow = (
            per_edge.select("product", (session_sum - F.col("x")).alias("v"))
            .groupBy("product")
            .agg(F.sum("v").alias("inflow"))
        )
        new = (
            ranks.join(inflow, "product", "left")
            .select("product", "w", (F.lit(base) + damping * F.coalesce("inflow", F.lit(0.0))).alias("rank"), F.col("rank").alias("old"))
            .checkpoint()
        )
        worst = new.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("d")).first()["d"]
        ranks = new.select("product", "w", "rank")
        if worst is not None and worst < tolerance:
            break
    else:
        raise RuntimeError(f"rank did not converge in {max_iterations} iterations")
    linked.unpersist()
    return ranks.select("product", "rank")


def purchase_baskets(raw: DataFrame) -> DataFrame:
    """Distinct (session, product) of purchase rows with both set."""
    return (
        raw.where(
            (F.col("event_type") == "purchase") & F.col("product_id").isNotNull() & F.col("user_session").isNotNull()
        )
        .select(F.col("user_session").alias("session"), F.col("product_id").alias("product"))
        .distinct()
    )


def co_purchase_pairs(baskets: DataFrame, min_sessions: int = 2) -> DataFrame:
    """Product pairs bought together in at least ``min_sessions`` baskets, with confidences.

    A pair can be in no more baskets than either of its products, so only
    products bought in at least ``min_sessions`` baskets take part in the
    self-join on session; pairs are counted with partial aggregation.
    """
    support = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("baskets"))
    frequent = baskets.join(support.where(F.col("baskets") >= min_sessions), "product").select("session", "product")
    a = frequent.select("session", F.col("product").alias("product_a"))
    b = frequent.select("session", F.col("product").alias("product_b"))
    pairs = (
        a.join(b, "session")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("sessions"))
        .where(F.col("sessions") >= min_sessions)
    )
    sa = support.select(F.col("product").alias("product_a"), F.col("baskets").alias("baskets_a"))
    sb = support.select(F.col("product").alias("product_b"), F.col("baskets").alias("baskets_b"))
    return (
        pairs.join(sa, "product_a")
        .join(sb, "product_b")
        .select(
            "product_a",
            "product_b",
            "sessions",
            (F.col("sessions") / F.col("baskets_a")).alias("confidence_a_to_b"),
            (F.col("sessions") / F.col("baskets_b")).alias("confidence_b_to_a"),
        )
    )
