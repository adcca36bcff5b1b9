"""Near-copies among vectors, exactly, by a join of their subspaces.

Unit vectors with cosine c lie sqrt(2 - 2c) apart. Rotated at random and split
into blocks, the squared distance splits over the blocks, so at least one block
holds no more than its proportional share. Each block is joined by itself: its
first coordinate sorts vectors into strips as wide as the block's radius, and
only neighbouring strips can hold partners. What passes in any block is
verified on the whole vectors; a pair counts in the first block it passes in.

Links are counted where they are found and leave a task as one row per vector,
with a partner that keeps the component connected, never as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm.tables import read_table, stored, text_key
from clicklake.llm.vectors import matrix, usable, usual_length
from clicklake.operators.components import smallest_reachable

LEAST = 0.95  # cosine
BLOCKS = 4
CHUNK = 16_384  # vectors of a strip that one task compares with as many others
TILE = 1024  # vectors compared with as many at a time


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every run."""
    q, r = np.linalg.qr(np.random.default_rng(7).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def shares(size: int) -> list[np.ndarray]:
    """The coordinates of each block."""
    return np.array_split(np.arange(size), BLOCKS)


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the components of linked rows; ``root`` holds the smallest row that each one is known to reach."""
    while True:
        x, y = root[a], root[b]
        low, high = np.minimum(x, y), np.maximum(x, y)
        if (low == high).all():
            return
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root[:] = root[root]


def _count_links(table: pa.Table, size: int, least: float) -> pa.Table:
    """Links between a task's vectors, ``side`` 0 with each other and with ``side`` 1."""
    turn, parts = rotation(size), shares(size)
    budgets = np.array([len(p) for p in parts]) / size * (2 - 2 * least) + 1e-12
    block, inner = table.column("block")[0].as_py(), table.column("i")[0] == table.column("j")[0]
    unit = matrix(table.column("vector").combine_chunks(), size)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    turned = unit @ turn
    mine = turned[:, parts[block]].astype(np.float32)
    norms = (mine * mine).sum(1)
    copies, side = (table.column(c).to_numpy() for c in ("copies", "side"))
    left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    right = np.r_[left, right] if inner else right
    links, root = np.zeros(len(unit), np.int64), np.arange(len(unit))
    for a in range(0, len(left), TILE):
        i = left[a : a + TILE]
        for b in range(0, len(right), TILE):
            j = right[b : b + TILE]
            near = norms[i][:, None] + norms[j][None] - 2 * (mine[i] @ mine[j].T) <= budgets[block] + 1e-5
            x, y = np.nonzero(near)
            x, y = i[x], j[y]
            once = (side[y] == 1) | (x < y)
            x, y = x[once], y[once]
            for at in range(0, len(x), 50_000):
                p, q = x[at : at + 50_000], y[at : at + 50_000]
                good = np.einsum("ij,ij->i", unit[p], unit[q]) >= least
                p, q = p[good], q[good]
                passed = np.stack([((turned[p][:, c] - turned[q][:, c]) ** 2).sum(1) for c in parts], 1) <= budgets
                first = passed.argmax(1) == block
                p, q = p[first], q[first]
                np.add.at(links, p, copies[q])
                np.add.at(links, q, copies[p])
                _join_roots(root, p, q)
    linked = np.flatnonzero(links)
    keys = table.column("key").combine_chunks()
    return pa.table({"key": keys.take(linked), "links": links[linked], "partner": keys.take(root[linked])})


def linked_vectors(vectors: DataFrame, size: int, least: float = LEAST) -> DataFrame:
    """``key``, ``links`` and ``partner`` of the distinct ``vectors`` (key, vector, copies) at cosine ``least`` or more of others.

    ``links`` counts others with their copies. A key may come several times:
    its links add up, and its partners connect it to its component.
    """
    parts = shares(size)
    widths = np.array([np.sqrt(len(p) / size * (2 - 2 * least)) + 1e-6 for p in parts])

    def strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(size)[:, [p[0] for p in parts]]
        for batch in batches:
            unit = matrix(batch.column("vector"), size)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            found = np.floor(unit @ turn / widths).astype(np.int32)
            columns = [batch.column(c) for c in ("key", "vector", "copies")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(list(found), pa.list_(pa.int32()))], ["key", "vector", "copies", "strips"]
            )

    spread = stored(vectors.mapInArrow(strips, "key binary, vector array<double>, copies long, strips array<int>"), "strips")
    homes = spread.select("key", "vector", "copies", F.posexplode("strips").alias("block", "strip"))
    # A block has 2 / width strips at most, whatever the number of vectors, so their sizes fit everywhere.
    sizes = homes.groupBy("block", "strip").agg(F.ceil(F.count(F.lit(1)) / CHUNK).cast("int").alias("chunks"))
    sizes = {(r["block"], r["strip"]): r["chunks"] for r in sizes.collect()}
    plan = [(b, s, n, sizes.get((b, s - 1), 0), sizes.get((b, s + 1), 0)) for (b, s), n in sizes.items()]
    plan = vectors.sparkSession.createDataFrame(plan, "block int, strip int, chunks int, lower int, upper int")
    homes = homes.join(F.broadcast(plan), ["block", "strip"])
    homes = homes.withColumn("chunk", F.pmod(F.xxhash64("key"), F.col("chunks")).cast("int"))
    # Chunk i of a strip meets chunk j >= i of the same strip, and every chunk j of the next one.
    tasks = F.expr("""concat(
        transform(sequence(0, greatest(chunks, upper) - 1), j -> struct(strip AS strip, chunk AS i, j AS j, 0 AS side)),
        transform(filter(sequence(0, chunks - 1), i -> i < chunk), i -> struct(strip AS strip, i AS i, chunk AS j, 1 AS side)),
        transform(filter(sequence(0, lower), i -> i < lower), i -> struct(strip - 1 AS strip, i AS i, chunk AS j, 1 AS side)))""")
    dealt = homes.select("key", "vector", "copies", "block", F.explode(tasks).alias("task")).select("key", "vector", "copies", "block", "task.*")

    def compare(table: pa.Table) -> pa.Table:
        return _count_links(table, size, least)

    return dealt.groupBy("block", "strip", "i", "j").applyInArrow(compare, "key binary, links long, partner binary")


def vector_copies(vectors: DataFrame, least: float = LEAST) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding).

    Vectors are linked at cosine ``least`` or more; component_id is the
    smallest vec_id reachable, and that vector is kept. A vector that is null,
    zero, of another length than most, or holds null or non-finite components
    has no links. Equal vectors are compared once and count with their copies.
    """
    size = usual_length(vectors, "embedding")
    vector = F.col("embedding").cast("array<double>")
    taken = usable(vector) & (F.size(vector) == size)
    key = F.when(taken, text_key(vector.cast("string")))
    rows = stored(vectors.select(F.col("vec_id").cast("long"), key.alias("key"), F.when(taken, vector).alias("vector")), "vectors")
    distinct = rows.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("first"), F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies")
    )
    distinct = stored(distinct, "distinct-vectors")
    none = rows.where("key is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if size:
        found = stored(linked_vectors(distinct.select("key", "vector", "copies"), size, least), "vector-links")
        roots = smallest_reachable(found.select(F.col("key").alias("a"), F.col("partner").alias("b")))
        links = found.groupBy("key").agg(F.sum("links").alias("links"))
        each = distinct.select("key", "first", "copies").join(links, "key", "left").join(roots, F.col("key") == F.col("node"), "left")
        each = each.select("key", "first", F.coalesce("root", "key").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
        ids = each.groupBy("root").agg(F.min("first").alias("component_id"))
        each = each.join(ids, "root").select("key", "n_links", "component_id")
        none = none.unionByName(rows.join(each, "key").select("vec_id", "n_links", "component_id"))
    return none.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_copies(spark: SparkSession, data_root: str) -> DataFrame:
    """Links and components of all embeddings at cosine 0.95."""
    return vector_copies(read_table(spark, data_root, "embeddings"))
