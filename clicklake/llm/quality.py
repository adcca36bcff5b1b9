"""Document quality learned from preferences between pairs, after Bradley and Terry.

A document's worth is a weighted sum of its features, and the odds that it is
preferred to another grow with the difference of their worths. So weights are
fitted by logistic loss on the feature differences of pairs of which one
document was judged good and the other bad. The threshold is a quantile of
worth among judged documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm.tables import byte_slices, carries_columns, offsets_of, read_table, stored

JUDGED = 20_000  # documents that weights are fitted on, at most
RIVALS = 4  # good documents that each bad one is paired with
PREDICTED = 0.3  # least score of a document predicted to be good
SLICE_BYTES = 1_000_000
PART_BYTES = 1_000_000

# Kinds of bytes: lower case, upper case, digits, blanks, line ends, each of these marks, other marks, and non-ASCII.
MARKS = ".,!?'\"|-:;#*%$&/<>@()"
KINDS = 7 + len(MARKS)


def _kinds() -> np.ndarray:
    kind = np.full(256, 5, np.uint8)
    kind[ord("a") : ord("z") + 1], kind[ord("A") : ord("Z") + 1], kind[ord("0") : ord("9") + 1] = 0, 1, 2
    kind[[32, 9]], kind[[10, 13]], kind[128:] = 3, 4, 6
    kind[[ord(c) for c in MARKS]] = 7 + np.arange(len(MARKS))
    return kind


def _distinct(parts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """How many parts each text has, and how many different ones."""
    bounds = parts.offsets.to_numpy().astype(np.int64)
    counts = np.diff(bounds)
    coded = pc.dictionary_encode(parts.flatten()).indices.to_numpy().astype(np.int64)
    doc = np.repeat(np.arange(len(counts)), counts)
    both = np.unique(doc * (coded.max(initial=0) + 1) + coded)
    return counts, np.bincount(both // (coded.max(initial=0) + 1), minlength=len(counts))


def features(texts: pa.Array) -> np.ndarray:
    """A row of features for each text: how bytes follow each other by kind, length, and repeated words and lines.

    They say nothing about language or source. An empty text has zeros.
    """
    texts = pc.fill_null(texts, "")
    bounds = offsets_of(texts)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.empty(0, np.uint8)
    sizes = np.diff(bounds)
    ends, pairs = bounds[1:] - bounds[0], np.zeros(len(sizes) * KINDS * KINDS, np.int64)
    for start in range(0, len(data), PART_BYTES):  # a long text in parts, since each of its bytes takes many here
        kind = np.append(_kinds()[data[start : start + PART_BYTES + 1]].astype(np.int64), 4)[: PART_BYTES + 1]
        doc = np.searchsorted(ends, np.arange(start, start + len(kind) - 1), "right")
        np.add.at(pairs, (doc * KINDS + kind[:-1]) * KINDS + kind[1:], 1)
    pairs = np.sqrt(pairs.reshape(len(sizes), -1) / np.maximum(sizes, 1)[:, None])
    words, distinct_words = _distinct(pc.split_pattern(texts, " "))
    lines, distinct_lines = _distinct(pc.split_pattern(texts, "\n"))
    rest = [np.log1p(sizes), sizes / np.maximum(words, 1) / 10, distinct_words / np.maximum(words, 1), np.log1p(words - distinct_words)]
    rest += [distinct_lines / np.maximum(lines, 1), np.log1p(lines - distinct_lines), np.sqrt(lines / np.maximum(words, 1))]
    return np.where(sizes[:, None] > 0, np.column_stack([pairs, *rest]), 0).astype(np.float32)


def featured(docs: DataFrame) -> DataFrame:
    """doc_id, good and ``features`` of the whole text of each row of ``docs`` (doc_id, good, text)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text", SLICE_BYTES):
            found = features(batch.column("text"))
            values = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), found.shape[1]).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("good"), values], ["doc_id", "good", "features"])

    return docs.select("doc_id", "good", "text").mapInArrow(compute, "doc_id long, good int, features array<float>")


def preferences(judged: DataFrame, rivals: int = RIVALS) -> DataFrame:
    """``difference`` and ``label`` of pairs of a good and a bad document out of ``judged`` (doc_id, features, good).

    Both kinds are numbered in an order drawn from their ids, and every bad
    document meets ``rivals`` good ones, or all where there are fewer. Every
    second pair is turned round.
    """
    numbers = judged.select("doc_id", "good").orderBy(F.xxhash64("doc_id")).toPandas()  # a bounded sample's ids
    good, bad = (numbers.loc[numbers["good"] == x, "doc_id"].tolist() for x in (1, 0))
    rivals = min(rivals, len(good))
    pairs = [(good[(i * rivals + k) % len(good)], b, (i + k) % 2) for i, b in enumerate(bad) for k in range(rivals)]
    pairs = judged.sparkSession.createDataFrame(pairs, "good_id long, bad_id long, turned int")
    one = judged.select(F.col("doc_id").alias("good_id"), F.col("features").alias("x"))
    two = judged.select(F.col("doc_id").alias("bad_id"), F.col("features").alias("y"))
    sign = F.when(F.col("turned") == 1, -1.0).otherwise(1.0)
    difference = F.zip_with("x", "y", lambda x, y: sign * (x - y))
    return pairs.join(one, "good_id").join(two, "bad_id").select(
        array_to_vector(difference.cast("array<double>")).alias("features"), (1.0 - F.col("turned")).alias("label")
    )


def fit(docs: DataFrame, labels: DataFrame, most: int = JUDGED) -> tuple[np.ndarray, float]:
    """Weights of the features and the threshold of worth, from ``labels`` (doc_id, good: 1 or 0) of ``docs``.

    Of more than ``most`` labels, those whose ids have the smallest hashes are
    used, which bounds what is broadcast and fitted. The threshold is the
    quantile of worth that leaves out as large a share as was judged bad. With
    labels of one kind only, weights are 0 and all documents get that kind.
    """
    sample = stored(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most), "sampled-labels")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(sample), "doc_id")
    judged = stored(featured(texts).dropDuplicates(["doc_id"]), "judged")
    shares = judged.agg(F.avg(F.col("good")).alias("good")).first()["good"]
    if shares in (None, 0.0, 1.0):
        return np.zeros(features(pa.array([""])).shape[1]), 1.0 if shares == 0.0 else 0.0
    pairs = stored(preferences(judged), "preferences")
    weights = LogisticRegression(fitIntercept=False, regParam=1e-4, maxIter=60).fit(pairs).coefficients.toArray()
    worth = F.aggregate(F.zip_with("features", F.lit(weights.tolist()), lambda x, w: x * w), F.lit(0.0), lambda a, x: a + x)
    return weights, judged.select(worth.alias("worth")).approxQuantile("worth", [1 - shares], 0.0)[0]


def weighed(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with each text's ``_worth``."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text", SLICE_BYTES):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(features(batch.column("text")) @ weights)], [*batch.schema.names, "_worth"]
            )

    return docs.mapInArrow(weigh, f"{fields}, _worth double")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from learning."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``_score`` and ``_good``, learned from ``labels`` (doc_id, quality: 1 or 0) that aren't held out.

    The score runs from 0 to 1 and rises with worth; it is 0.3 at the
    threshold, and a document with at least that is predicted to be good. A
    null text counts as empty. Of several labels for one document the smallest
    counts, null ones never.
    """
    known = labels.where("quality is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
    weights, threshold = fit(docs, known.groupBy("doc_id").agg(F.min("quality").alias("good")))
    above = F.col("_worth") - threshold
    score = 1 / (1 + F.exp(-above) * ((1 - PREDICTED) / PREDICTED))
    return weighed(docs, weights).withColumn("_score", score).withColumn("_good", F.col("_score") >= PREDICTED).drop("_worth")


@carries_columns("doc_id", "text")
def drop_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those predicted to be bad."""
    return judged_documents(docs, labels).where("_good").select(*docs.columns)


def document_quality(spark: SparkSession, data_root: str) -> DataFrame:
    """A quality score of every document, with a mark on those whose labels were held out."""
    docs = read_table(spark, data_root, "documents").select("doc_id", "text")
    found = judged_documents(docs, read_table(spark, data_root, "labels"))
    good = F.col("_good").cast("int")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("_score").alias("score"), good.alias("predicted"))
