"""Word combinations that occur together more often than their parts suggest, mined after Toivonen.

A phrase can only be frequent if the shorter phrases in it are. A sample of
the documents proposes which phrases are, at a lowered threshold. One pass over
all documents then counts exactly every phrase whose parts were proposed: the
proposed ones and their negative border, the phrases just outside. Where a
border phrase turns out to be frequent the sample has failed, and further
passes count what may follow from it, until no new parts come up.

Tasks know the proposed phrases by a Bloom filter of bounded size. A phrase
that it takes for a proposed one by mistake is counted as exactly as the others
and costs time only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklake.llm.tables import read_table, stored
from clicklake.llm.words import SLICE_BYTES, phrase_hashes, word_hashes, word_runs

LONGEST = 3
SAMPLE_SHARE = 0.1
FILTER_BITS = (20, 28)  # powers of two: the least and the largest filter, 32 MB

# Lower case for A to Z, one mark for all that ends a piece of text, and one kind of blank.
ENDS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(bytes(range(65, 91)) + ENDS + b"\t", bytes(range(97, 123)) + b"\n" * len(ENDS) + b" ")
BREAK = b"."  # stands alone between pieces; no word holds it


def lang_seed(lang: str) -> int:
    """What sets the hashes of one language's words apart."""
    return xxhash.xxh32_intdigest(lang.encode())


def filter_places(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    """The two bits of a filter of ``2 ** bits`` that stand for each phrase."""
    return [(hashes >> np.uint64(64 - bits)).astype(np.int64), (hashes & np.uint64((1 << bits) - 1)).astype(np.int64)]


def in_filter(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = len(known).bit_length() + 2
    one, two = ((known[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool) for at in filter_places(hashes, bits))
    return one & two


def phrase_filter(phrases: DataFrame) -> np.ndarray:
    """A Bloom filter of ``phrases`` (lang, phrase), 16 bits for each up to the largest size."""
    bits = int(np.clip((16 * phrases.count()).bit_length(), *FILTER_BITS))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            for lang, texts in rows.groupby("lang")["phrase"]:
                seed = lang_seed(lang)
                hashes = np.empty(len(texts), np.uint64)
                parts = [x.split(" ") for x in texts]
                sizes = np.array([len(x) for x in parts])
                for size in np.unique(sizes):
                    columns = zip(*[x for x in parts if len(x) == size])
                    hashes[sizes == size] = phrase_hashes([word_hashes(pa.array(c), seed) for c in columns])
                at = np.concatenate(filter_places(hashes, bits))
                yield pa.RecordBatch.from_arrays([pa.array(at >> 3), pa.array(1 << (at & 7))], ["byte", "bit"])

    marked = phrases.select("lang", "phrase").mapInArrow(places, "byte long, bit long")
    marked = marked.groupBy("byte").agg(F.bit_or("bit").alias("bits")).toArrow()  # one row for each byte at most
    known = np.zeros(1 << (bits - 3), np.uint8)
    known[marked["byte"].to_numpy()] = marked["bits"].to_numpy()
    return known


def piece_runs(data: bytes) -> Iterator[tuple[pa.Array, np.ndarray, int]]:
    """:func:`word_runs` of a text in lower case; a break between its pieces has the number -1."""
    for words, at, overlap in word_runs(data.translate(PLAIN).replace(b"\n", b" %b " % BREAK), LONGEST - 1):
        gap = pc.index(words, BREAK).as_py()
        yield words, np.where(at == gap, -1, at), overlap


def part_counts(data: bytes, lang: str, known: np.ndarray | None, before: list[np.ndarray]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Phrases of a text with their numbers, those only whose parts are ``known`` and weren't all in a filter ``before``.

    The empty phrase stands for all words. Without ``known`` all phrases are
    counted; words are counted unless there were filters before.
    """
    for words, at, overlap in piece_runs(data):
        n = len(words)
        here = np.arange(len(at)) >= overlap
        if not before:
            counts = np.bincount(at[here & (at >= 0)], minlength=n)
            seen = np.flatnonzero(counts)
            yield pa.concat_arrays([words.take(pa.array(seen)), pa.array([b""], words.type)]), np.r_[counts[seen], counts.sum()]
        hashes = word_hashes(words, lang_seed(lang))
        filters = [known, *before]
        # By filter, whether the phrase of one word less that ends at each place is in it.
        inside = [(at >= 0) & (True if f is None else in_filter(f, phrase_hashes([hashes]))[at]) for f in filters]
        for size in range(2, LONGEST + 1):
            whole = [np.r_[False, x[:-1]] & x for x in inside]
            wanted = np.flatnonzero(here & whole[0] & ~reduce(np.logical_or, whole[1:], np.zeros(len(at), bool)))
            key = reduce(lambda a, k: a * n + at[wanted - k], range(size - 1, -1, -1), np.zeros(len(wanted), np.int64))
            key, counts = np.unique(key, return_counts=True)
            parts = [words.take(pa.array(key // n**k % n)) for k in range(size - 1, -1, -1)]
            yield pc.binary_join_element_wise(*parts, pa.scalar(b" ", words.type)), counts
            if size < LONGEST:
                ends = [np.flatnonzero(x) for x in whole]
                spelt = [phrase_hashes([hashes[at[e - k]] for k in range(size - 1, -1, -1)]) for e in ends]
                inside = [np.zeros(len(at), bool) for _ in filters]
                for x, f, e, h in zip(inside, filters, ends, spelt):
                    x[e] = True if f is None else in_filter(f, h)


def counted_phrases(texts: DataFrame, least: int, known: np.ndarray | None = None, before: tuple[np.ndarray, ...] = ()) -> DataFrame:
    """lang, phrase and its number ``n`` in ``texts`` (lang, text) if that is ``least`` or more; all words as the empty phrase."""
    shared = texts.sparkSession.sparkContext.broadcast((known, list(before)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = {}, 0
        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text")):
                data = text.as_buffer()
                waiting.setdefault(lang.as_py(), []).append(data)
                size += data.size
                if size > SLICE_BYTES:
                    yield from flush(waiting)
                    waiting, size = {}, 0
        yield from flush(waiting)

    def flush(waiting: dict[str, list]) -> Iterator[pa.RecordBatch]:
        for lang, data in waiting.items():
            for phrases, counts in part_counts(b"\n".join(data), lang, *shared.value):
                langs = pa.DictionaryArray.from_arrays(pa.array(np.zeros(len(counts), np.int32)), pa.array([lang])).cast(pa.string())
                yield pa.RecordBatch.from_arrays([langs, phrases.cast(pa.large_string()).cast(pa.string()), pa.array(counts)], ["lang", "phrase", "n"])

    counts = texts.select("lang", "text").mapInArrow(count, "lang string, phrase string, n long")
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))


def frequent_phrases(docs: DataFrame, least: int, share: float = SAMPLE_SHARE) -> DataFrame:
    """lang, phrase, n of all phrases of up to three words that occur ``least`` times or more in ``docs`` (lang, text).

    The empty phrase stands for all words of a language. The sample of about
    ``share`` of the documents sets how much later passes have to count, not
    what is found.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    texts = docs.select(lang, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    short = (F.col("phrase") != "") & (F.regexp_count("phrase", F.lit(" ")) < LONGEST - 1)
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(10_000)) < share * 10_000)
    proposed = stored(counted_phrases(sample, max(2, int(least * share / 2))).where(short), "proposed-phrases")
    filters = [phrase_filter(proposed)]
    found = stored(counted_phrases(texts, least, filters[0]), "phrases")
    new = found.where(short).join(proposed, ["lang", "phrase"], "left_anti")
    while not new.isEmpty():
        filters.append(phrase_filter(found.where(short)))
        more = stored(counted_phrases(texts, least, filters[-1], tuple(filters[:-1])), "phrases")
        found, new = found.unionByName(more), more.where(short)
    return found


def collocations(docs: DataFrame, least: int = 10, cover: int = 50, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of two or three words by how much they exceed what their parts suggest.

    ``docs`` has lang (null: ``und``) and text (null: empty). A phrase with
    ``a`` occurrences is cut into two parts with ``l`` and ``r``; its score is
    a * a / (l * r) in millionths at the cut where that is least, the first of
    equal ones. A phrase that lies in a longer one with at least ``cover``
    percent as many occurrences is left out. ``n`` counts the language's words.
    Ties in score go to the more frequent phrase, then by text. Without
    frequent phrases the result is empty.
    """
    found = stored(frequent_phrases(docs, least), "frequent-phrases")
    words = F.split("phrase", " ")
    phrases = found.where(F.col("phrase") != "").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    phrases = phrases.where(F.size("words") > 1)
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cut = lambda k: F.struct(F.lit(k).alias("k"), part(F.lit(1), F.lit(k)).alias("first"), part(F.lit(k + 1), F.size("words") - k).alias("rest"))
    cuts = F.explode(F.slice(F.array(*[cut(k) for k in range(1, LONGEST)]), F.lit(1), F.size("words") - 1))
    cuts = phrases.select("lang", "phrase", "a", cuts.alias("cut")).select("lang", "phrase", "a", "cut.*")
    left = found.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = found.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    score = F.expr("cast(1000000 as decimal(7,0)) * wa * wa div (wl * wr)")
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
    scored = scored.withColumns({f"w{c}": wide(c) for c in "alr"}).withColumn("score", score)
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("least"))

    inner = F.array(*[part(F.lit(k), F.size("words") - 1) for k in (1, 2)])
    longer = phrases.where(F.size("words") == LONGEST).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < cover * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("least.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = found.where(F.col("phrase") == "").select("lang", "n")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "least.l", "least.r", "n", F.col("least.score").cast("long").alias("score")
    )


def document_collocations(spark: SparkSession, data_root: str) -> DataFrame:
    """Each language's 2000 strongest collocations in the documents."""
    return collocations(read_table(spark, data_root, "documents"))
