"""Nearest neighbours by inner product through an inverted multi-index.

Both halves of the vectors have a codebook of their own; an entry's cell is its
pair of nearest centroids. A query's product with a cell is the sum of its
halves' products with the two centroids, so cells are visited from the best
pair of centroids down with a heap, until they hold enough entries. Entries
visited are ranked by their exact product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm.tables import read_table, stored
from clicklake.llm.vectors import matrix, usable, usual_length

CENTROIDS = 16  # in each half's codebook
FITTED = 20_000  # vectors that codebooks are fitted on, at most
VISITED = 0.7  # share of the entries in the cells that a query visits
NEAREST = 20
CHUNK = 50_000  # entries that one task ranks


def codebooks(vectors: DataFrame, size: int, centroids: int = CENTROIDS, fitted: int = FITTED) -> list[np.ndarray]:
    """Centroids of the vectors' first and second halves, fitted on ``fitted`` vectors in order of their ids' hashes.

    No more vectors than ``centroids`` are centroids themselves.
    """
    sample = stored(vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(fitted), "codebook-sample")
    few = sample.limit(centroids + 1).collect()
    if len(few) <= centroids:
        x = np.array([r["vector"] for r in few])
        return [x[:, : size // 2], x[:, size // 2 :]]
    books = []
    for start, length in ((0, size // 2), (size // 2, size - size // 2)):
        half = sample.select(array_to_vector(F.slice("vector", start + 1, length)).alias("features"))
        books.append(np.array(KMeans(k=centroids, seed=5, maxIter=10).fit(half).clusterCenters()))
    return books


def cells_to_visit(first: np.ndarray, second: np.ndarray, held: np.ndarray, wanted: float) -> list[tuple[int, int]]:
    """Cells by descending sum of a query's products ``first`` and ``second`` with the centroids, until they hold ``wanted``."""
    a, b = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    heap, cells, total = [(-(first[a[0]] + second[b[0]]), 0, 0)], [], 0
    while heap and total < wanted:
        _, i, j = heapq.heappop(heap)
        cells.append((int(a[i]), int(b[j])))
        total += held[cells[-1]]
        if j + 1 < len(b):
            heapq.heappush(heap, (-(first[a[i]] + second[b[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-(first[a[i + 1]] + second[b[0]]), i + 1, 0))
    return cells


def _best(ids: np.ndarray, entries: np.ndarray, own: int | None, query: np.ndarray, rough: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` entries of largest product, ties to smaller ids; ``rough`` are products to within rounding."""
    at = np.arange(len(ids)) if own is None else np.flatnonzero(ids != own)
    if len(at) > n:
        least = np.partition(rough[at], len(at) - n)[len(at) - n]
        at = at[rough[at] >= least - 1e-9 * max(1.0, abs(least))]
    exact = (entries[at] * query).sum(1)
    order = np.lexsort((ids[at], -exact))[:n]
    return ids[at][order], exact[order]


def nearest(entries: DataFrame, queries: DataFrame, n: int = NEAREST, visited: float = VISITED) -> DataFrame:
    """query_id, rank, vec_id and score of each query's ``n`` nearest ``entries`` found, by largest inner product.

    Both have vec_id and embedding; an entry with the query's own id is no
    candidate. Vectors that are null, zero, of another length than most, or
    hold null or non-finite components take no part. Rows that repeat an id
    are entries of their own; a query that repeats is searched once for its id.
    """
    size = usual_length(entries, "embedding")
    result = "query_id long, rank int, vec_id long, score double"
    if size < 2:
        return entries.sparkSession.createDataFrame([], result)
    vector = F.col("embedding").cast("array<double>")

    def clean(rows: DataFrame) -> DataFrame:
        return rows.where(usable(vector) & (F.size(vector) == size)).select(F.col("vec_id").cast("long"), vector.alias("vector"))

    books = codebooks(clean(entries), size)

    def products(x: np.ndarray) -> list[np.ndarray]:
        return [x[:, : size // 2] @ books[0].T, x[:, size // 2 :] @ books[1].T]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [(p - (book**2).sum(1) / 2).argmax(1) for p, book in zip(products(matrix(batch.column("vector"), size)), books)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), *[pa.array(x.astype(np.int32)) for x in near]], ["vec_id", "vector", "a", "b"]
            )

    index = stored(clean(entries).mapInArrow(place, "vec_id long, vector array<double>, a int, b int"), "multi-index")
    held = np.zeros((len(books[0]), len(books[1])), np.int64)
    for r in index.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).collect():  # a row per cell
        held[r["a"], r["b"]] = r["n"]
    chunks = [max(1, -(-int(x) // CHUNK)) for x in held.sum(1)]

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, shelves, lists = [], [], []
            for row, (x, y) in enumerate(zip(*products(matrix(batch.column("vector"), size)))):
                found: dict[int, list[int]] = {}
                for a, b in cells_to_visit(x, y, held, max(visited * held.sum(), n + 1)):  # the query may be one of them
                    found.setdefault(a, []).append(b)
                rows += [row] * len(found)
                shelves += found.keys()
                lists += found.values()
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [taken.column("vec_id"), taken.column("vector"), pa.array(shelves, pa.int32()), pa.array(lists, pa.list_(pa.int32()))],
                ["vec_id", "vector", "a", "cells"],
            )

    def rank(key: tuple, asked: pd.DataFrame, shelf: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(shelf):
            x, ids, cell = np.stack(shelf["vector"]), shelf["vec_id"].to_numpy(np.int64, na_value=-(2**63)), shelf["b"].to_numpy()
            for at in range(0, len(asked), 256):
                some = asked.iloc[at : at + 256]
                rough = np.stack(some["vector"]) @ x.T
                for q, v, cells, products_ in zip(some["vec_id"], some["vector"], some["cells"], rough):
                    seen = np.flatnonzero(np.isin(cell, cells))
                    found, scores = _best(ids[seen], x[seen], q, v, products_[seen], n)
                    out.append((q, [{"far": -s, "vec_id": i} for i, s in zip(found.tolist(), scores.tolist())]))
        return pd.DataFrame(out, columns=["query_id", "found"])

    # Shelves hold the cells of one first-half centroid, a large one in several chunks.
    count = F.element_at(F.lit(chunks), F.col("a") + 1)
    asked = clean(queries).where("vec_id is not null").dropDuplicates(["vec_id"])
    asked = asked.mapInArrow(visit, "vec_id long, vector array<double>, a int, cells array<int>")
    asked = asked.withColumn("chunk", F.explode(F.sequence(F.lit(0), count - 1)))
    shelves = index.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), count).cast("int"))
    found = asked.groupBy("a", "chunk").cogroup(shelves.groupBy("a", "chunk"))
    found = found.applyInPandas(rank, "query_id long, found array<struct<far: double, vec_id: long>>")
    merged = found.groupBy("query_id").agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, n).alias("found"))
    ranked = merged.select("query_id", F.posexplode("found").alias("place", "entry"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "entry.vec_id", (-F.col("entry.far")).alias("score"))


def nearest_embeddings(spark: SparkSession, data_root: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one, among all others."""
    vectors = read_table(spark, data_root, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
