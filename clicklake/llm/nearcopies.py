"""Near-copies of documents by order MinHash, verified by banded alignment.

A document is the sequence of its five-word shingles, each labelled with how
often it occurred before, so that repeats count. A sketch takes the shingles
with the smallest hashes and keeps them in text order: two documents share it
when they hold the same shingles in the same order, which moved passages
don't. Documents that share one of several sketches are aligned.

Exact copies are one text from the start. In a group of texts with a common
sketch a few are hubs, and each text is aligned with the hub most like it; only
in groups that this leaves in parts do texts of different parts meet. A group of
any size that hangs together thus costs a pair for each member and loses no link.

Before that, outlines rule pairs out for certain: a text's outline has one bit
for each of 2048 buckets, set where an odd number of its shingles fall. Each
shingle that only one of two texts has changes one bit, so outlines can't differ
in more bits than the texts differ in shingles.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clicklake.llm.tables import byte_slices, carries_columns, read_table, stored, text_key
from clicklake.operators.components import smallest_reachable

WORDS = 5  # in a shingle
SIMILARITY = 0.8
SKETCHES = 16
TAKEN = 4  # shingles in a sketch; texts at the least similarity share one of 16 in 99.9% of cases
OUTLINE_BITS = 2048
HUBS = 8  # in a group of texts with a common sketch
SLICE_BYTES = 1_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def labelled_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's labelled shingles in text order, and the texts' ends among them.

    Words are what white space separates, in lower case. A text of fewer than
    five words is one shingle; one without words has none.
    """
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts.cast(pa.large_string()))))
    bounds = words.offsets.to_numpy().astype(np.int64)
    bounds = bounds - bounds[0]
    coded = pc.dictionary_encode(words.flatten())
    known = np.fromiter((xxh3_64_intdigest(w) if w else 0 for w in coded.dictionary.to_pylist()), np.uint64)
    hashes = known[coded.indices.to_numpy()] if len(known) else np.empty(0, np.uint64)
    counts = np.diff(bounds)
    empty = (counts == 1) & (hashes[np.minimum(bounds[:-1], max(len(hashes) - 1, 0))] == 0) if len(hashes) else counts == 0
    counts = np.where(empty, 0, counts)
    sizes = np.where(counts >= WORDS, counts - WORDS + 1, np.minimum(counts, 1))
    ends = np.r_[0, np.cumsum(sizes)]
    doc = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(ends[-1]) - ends[doc] + bounds[doc]
    value = np.zeros(len(at), np.uint64)
    for i in range(WORDS):
        inside = np.minimum(at + i, len(hashes) - 1)
        value = _mixed(value * MIX + np.where(i < counts[doc], hashes[inside], np.uint64(1)))
    order = np.lexsort((value, doc))
    same = np.r_[False, (value[order][1:] == value[order][:-1]) & (doc[order][1:] == doc[order][:-1])] if len(at) else np.empty(0, bool)
    if same.any():
        place = np.arange(len(at))
        nth = place - np.maximum.accumulate(np.where(same, 0, place))
        value[order] += nth.astype(np.uint64) * MIX
    return _mixed(value), ends


def sketches(shingles: np.ndarray, n: int = SKETCHES, taken: int = TAKEN) -> np.ndarray:
    """``n`` order MinHash sketches of one text's labelled shingles."""
    seeds = _mixed(np.arange(1, n + 1, dtype=np.uint64) * MIX)
    out = np.empty(n, np.uint64)
    step = max(1, 1_000_000 // len(shingles))
    for a in range(0, n, step):
        ranks = (shingles[None] ^ seeds[a : a + step, None]) * MIX
        ranks ^= ranks >> np.uint64(32)
        ranks *= MIX
        least = np.argpartition(ranks, taken - 1, axis=1)[:, :taken] if len(shingles) > taken else np.tile(np.arange(len(shingles)), (len(ranks), 1))
        least.sort(axis=1)
        value = seeds[a : a + step].copy()
        for column in shingles[least].T:
            value = _mixed(value * MIX + column)
        out[a : a + step] = value
    return out


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that two texts share in the same order, over all they have; 0 where it can't reach ``least``.

    Texts that similar hold their common shingles at nearly the same places,
    so only matches in a band around the diagonal are aligned.
    """
    if min(len(a), len(b)) < least * max(len(a), len(b)) or not len(a):
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = np.abs(i - j) <= (1 - least) * (len(a) + len(b))
    i, j = i[band], j[band]
    if len(i) < least * (len(a) + len(b) - len(i)):
        return 0.0
    ends: list[int] = []  # of the best alignments so far, by length
    path = j[np.argsort(i)]
    if (np.diff(path) > 0).all():
        common = len(path)
    else:
        for x in path.tolist():
            at = bisect_left(ends, x)
            ends[at : at + 1] = [x]
        common = len(ends)
    return common / (len(a) + len(b) - common)


def _sketched(texts: DataFrame) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text", SLICE_BYTES):
            shingles, ends = labelled_shingles(batch.column("text"))
            full = np.flatnonzero(np.diff(ends))
            found = [sketches(shingles[ends[i] : ends[i + 1]]) for i in full]
            rows = np.repeat(full, SKETCHES)
            values = np.concatenate(found).view(np.int64) if found else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(rows)), pa.array(values)], ["key", "sketch"])

    return texts.mapInArrow(sketch, "key binary, sketch long")


def _outlined(texts: DataFrame) -> DataFrame:
    """``key``, ``n`` (shingles) and ``outline`` of each text."""

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text", SLICE_BYTES):
            shingles, ends = labelled_shingles(batch.column("text"))
            sizes = np.diff(ends)
            bucket = np.repeat(np.arange(len(sizes)), sizes) * OUTLINE_BITS + (shingles % np.uint64(OUTLINE_BITS)).astype(np.int64)
            odd = np.bincount(bucket, minlength=len(sizes) * OUTLINE_BITS).astype(np.uint8) & 1
            bits = np.packbits(odd).view(np.int64)
            bits = pa.FixedSizeListArray.from_arrays(pa.array(bits), OUTLINE_BITS // 64).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(sizes), bits], ["key", "n", "outline"])

    return texts.mapInArrow(outline, "key binary, n long, outline array<long>")


def _changed() -> Column:
    """In how many bits the outlines in the struct columns ``one`` and ``two`` differ."""
    # A sum over plain fields becomes compiled code, which arrays and higher-order functions would not.
    return sum(F.bit_count(F.col(f"one.w{i}").bitwiseXOR(F.col(f"two.w{i}"))) for i in range(OUTLINE_BITS // 64))


def _may_be_similar(least: float) -> Column:
    """Whether texts with these outlines can reach ``least``."""
    return _changed() <= (F.col("one.n") + F.col("two.n")) * ((1 - least) / (1 + least)) + 1e-6


def _aligned(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) of text keys whose texts are similar."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text", SLICE_BYTES):
            one, two = (labelled_shingles(batch.column(c)) for c in ("text", "other"))
            near = [
                similarity(one[0][one[1][i] : one[1][i + 1]], two[0][two[1][i] : two[1][i + 1]], least) >= least
                for i in range(batch.num_rows)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    others = texts.select(F.col("key").alias("b"), F.col("text").alias("other"))
    both = pairs.join(texts.withColumnRenamed("key", "a"), "a").join(others, "b").select("a", "b", "text", "other")
    return both.mapInArrow(align, "a binary, b binary")


def similar_texts(texts: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``node`` and ``root``: each text (key, text) linked to one of smaller key, and the smallest it reaches.

    Rows with one key are one text.
    """
    members = _sketched(texts).distinct()
    groups = members.groupBy("sketch").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(members.join(groups.drop("n"), "sketch"), "sketches")
    compared = members.select("key").distinct()
    one_each = texts.groupBy("key").agg(F.first("text").alias("text"))
    texts = stored(one_each.join(compared, "key"), "compared-texts")
    words = [F.coalesce(F.col("outline")[i], F.lit(0)).alias(f"w{i}") for i in range(OUTLINE_BITS // 64)]
    outlines = stored(_outlined(texts).select("key", F.struct("n", *words).alias("of")), "outlines")

    members = stored(members.join(outlines, "key"), "outlined-sketches")

    hubs = members.groupBy("sketch", F.pmod(F.xxhash64("key"), F.lit(HUBS))).agg(F.min("key").alias("hub")).select("sketch", "hub")
    hubs = hubs.join(outlines.select(F.col("key").alias("hub"), F.col("of").alias("two")), "hub")
    met = members.withColumnRenamed("of", "one").alias("m").join(
        hubs.alias("h"), (F.col("m.sketch") == F.col("h.sketch")) & (F.col("key") != F.col("hub")) & _may_be_similar(least)
    )
    met = stored(met.select("key", "hub", _changed().alias("changed")).distinct(), "hubs-met")
    best = met.groupBy("key").agg(F.min_by("hub", F.struct("changed", "hub")).alias("hub"))
    between = met.join(hubs.select(F.col("hub").alias("key")).distinct(), "key", "left_semi").select("key", "hub")
    pairs = best.unionByName(between).select(F.least("key", "hub").alias("a"), F.greatest("key", "hub").alias("b")).distinct()
    links = stored(_aligned(pairs, texts, least), "links")
    roots = smallest_reachable(links)

    # Groups in parts: texts outside the part of the group's first meet those of all other parts.
    placed = members.join(roots, F.col("key") == F.col("node"), "left").withColumn("part", F.coalesce("root", "key"))
    firsts = placed.where("key = first").select("sketch", F.col("part").alias("main"))
    placed = placed.join(firsts, "sketch").select("sketch", "key", "of", "part", "main")
    split = placed.where("part != main").select("sketch").distinct()
    placed = stored(placed.join(split, "sketch"), "parts")
    strays = placed.where("part != main").select("sketch", F.col("key").alias("x"), F.col("part").alias("x_part"), F.col("of").alias("one"))
    once = (F.col("part") == F.col("main")) | (F.col("x") < F.col("key"))  # two strays would meet twice
    rest = strays.alias("s").join(
        placed.withColumnRenamed("of", "two").alias("p"),
        (F.col("s.sketch") == F.col("p.sketch")) & (F.col("x_part") != F.col("part")) & once & _may_be_similar(least),
    )
    rest = rest.select(F.least("x", "key").alias("a"), F.greatest("x", "key").alias("b")).distinct()
    return smallest_reachable(links.unionByName(_aligned(rest, texts, least)))


def near_copies(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """doc_id, ``key`` of its text and ``class_id``, the smallest doc_id among the texts it is linked to.

    One row per row of ``docs``. Equal texts are in one class, whatever their
    length; a null text counts as empty. A class whose ids are all null has none.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("key", text_key(F.col("text")))
    keys = stored(texts.select("doc_id", "key"), "text-keys")
    roots = similar_texts(texts.select("key", "text"), least)
    firsts = keys.groupBy("key").agg(F.min("doc_id").alias("first")).join(roots, F.col("key") == F.col("node"), "left")
    firsts = stored(firsts.select("key", "first", F.coalesce("root", "key").alias("root")), "texts")
    classes = firsts.groupBy("root").agg(F.min("first").alias("class_id"))
    return keys.join(firsts.join(classes, "root").select("key", "class_id"), "key").select("doc_id", "key", "class_id")


@carries_columns("doc_id", "text")
def drop_near_copies(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class of near-copies: that of smallest id, once if its row repeats."""
    found = near_copies(docs, least)
    no_id = F.lit(-(2**63))  # joins and deduplicates rows without id like others
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("class_id")))
    kept = kept.select(F.coalesce("doc_id", no_id).alias("_id"), F.col("key").alias("_kept")).distinct()
    keyed = docs.withColumns(
        {"_id": F.coalesce(F.col("doc_id").cast("long"), no_id), "_key": text_key(F.coalesce(F.col("text").cast("string"), F.lit("")))}
    )
    return keyed.join(kept, "_id").where("_key = _kept").dropDuplicates(["_id", "_key"]).select(*docs.columns)


def near_copy_classes(spark: SparkSession, data_root: str) -> DataFrame:
    """The class of near-copies that each document belongs to, and whether it is the one to keep."""
    found = near_copies(read_table(spark, data_root, "documents"))
    return found.select("doc_id", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))
