"""A language model that scores texts: hashed maximum entropy with a class-factored softmax.

Words are leaves of a tree: a frequent word has a leaf to itself, other words
share one by their ending. The model goes down the tree, a softmax over a few
branches at a time, so the cost of a word doesn't depend on the vocabulary.
Branches are weighed by features of the words before: the last one, the one
before it, and both together, each hashed to a row of one table of weights.
Among the words of a shared leaf, and for words never seen, counts decide.

Training takes every document once, in a few rounds. In a round each task
updates its own copy of the weights over its share of the documents; copies are
averaged row by row, by how much each has learned about a row.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm.tables import byte_slices, offsets_of, read_table, stored
from clicklake.llm.words import SLICE_BYTES, phrase_hashes, word_hashes, word_runs

BRANCHES, LEVELS = 16, 3
LEAVES = BRANCHES**LEVELS
SHARED = 256  # leaves of words that have none to themselves
TABLE_WORDS = 1 << 17  # most frequent words, whose counts every task knows
ROW_BITS = 19  # rows of the table of weights: 32 MB
FEATURES = 3
STEP = 0.5
STRIDE = 2048  # words that are weighed at a time
ROUNDS = 2
TASK_BYTES = 16_000_000  # text that one task learns from in a round
BLOCKS = 64  # parts of the table that are averaged separately

PLAIN = bytes.maketrans(bytes(range(65, 91)) + b"\t\n\x0b\x0c\r", bytes(range(97, 123)) + b" " * 5)
END = b"\n"  # ends a text; no word holds it
ENDED = b" \n "


def endings(words: pa.Array) -> np.ndarray:
    """The shared leaf of each word, by its last two characters."""
    coded = pc.utf8_slice_codeunits(words.cast(pa.large_string()), -2, None).dictionary_encode()
    found = np.fromiter((zlib.crc32(x.encode()) % SHARED for x in coded.dictionary.to_pylist()), np.int64, len(coded.dictionary))
    return LEAVES - SHARED + found[coded.indices.to_numpy()]


@dataclass
class Vocabulary:
    """What every task knows of the training words; its size is bounded."""

    words: pa.Array  # the most frequent ones, in that order
    counts: np.ndarray
    shared: np.ndarray  # by shared leaf, the training words in it, each counted once more
    tokens: int
    distinct: int

    def leaves(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each word's leaf, and its place among the known words or -1."""
        place = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy().astype(np.int64)
        own = (place >= 0) & (place < LEAVES - SHARED)
        return np.where(own, place, endings(words)), place

    def tree(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Where each leaf hangs, and for each level the log frequencies of the branches at each node."""
        spread = np.random.default_rng(0).permutation(LEAVES)  # deals frequent words out over the branches
        counts = np.full(LEAVES, 0.5)
        own = self.counts[: LEAVES - SHARED]
        counts[spread[: len(own)]] += own
        counts[spread[LEAVES - SHARED :]] += self.shared
        sums = [counts.reshape(BRANCHES**level, -1).sum(1).reshape(-1, BRANCHES) for level in range(1, LEVELS + 1)]
        return spread, [np.log(x / x.sum(1, keepdims=True)).astype(np.float32) for x in sums]


@dataclass
class Weights:
    """The table of weights and how much was learned about each of its rows."""

    rows: np.ndarray
    learned: np.ndarray

    @staticmethod
    def new() -> Weights:
        return Weights(np.zeros((1 << ROW_BITS, BRANCHES), np.float32), np.ones(1 << ROW_BITS, np.float32))


def text_runs(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, int]]:
    """Runs of the words of ``texts`` in lower case, an end after each text, and two ends before the first."""
    bounds = offsets_of(texts)
    data = (texts.buffers()[2] or pa.py_buffer(b"")).slice(bounds[0], bounds[-1] - bounds[0]).to_pybytes().translate(PLAIN)
    bounds -= bounds[0]
    data = ENDED.join(data[a:b] for a, b in zip(bounds[:-1], bounds[1:])) + ENDED
    return word_runs(data, 2, b"\n \n ")


def branch_sums(
    hashes: np.ndarray, ends: np.ndarray, leaves: np.ndarray, tree: tuple[np.ndarray, list[np.ndarray]], weights: Weights, learn: bool
) -> np.ndarray:
    """Natural log probability of each word's leaf, from the third word on; with ``learn`` the weights follow.

    ``ends`` marks the ends of texts: no feature reaches over one.
    """
    spread, priors = tree
    one, two = hashes[1:-1], np.where(ends[1:-1], np.uint64(0), hashes[:-2])
    seen = [one, two + np.uint64(1), phrase_hashes([two, one])]
    leaves, total = spread[leaves[2:]], np.zeros(len(one))
    flat, branches, ones = weights.rows.reshape(-1), np.arange(BRANCHES), np.ones(BRANCHES, np.float32)
    steps = -(-len(one) // STRIDE)
    for first in range(steps):
        # Learning takes words from all over, so that one text doesn't rule a step.
        part = slice(first, None, steps) if learn else slice(first * STRIDE, (first + 1) * STRIDE)
        context, leaf = [x[part] for x in seen], leaves[part]
        for level, prior in enumerate(priors):
            node, branch = np.divmod(leaf // BRANCHES ** (LEVELS - 1 - level), BRANCHES)
            salt = (node + BRANCHES**level).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
            at = [((x ^ salt) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - ROW_BITS)).astype(np.int64) for x in context]
            worth = np.take(prior, node, 0)
            for rows in at:
                worth += np.take(weights.rows, rows, 0)
            np.clip(worth, -60, 60, out=worth)
            chosen = np.arange(len(leaf)) * BRANCHES + branch
            own = worth.reshape(-1)[chosen]
            np.exp(worth, out=worth)
            sums = worth @ ones
            total[part] += own - np.log(sums)
            if learn:
                worth /= sums[:, None]
                worth.reshape(-1)[chosen] -= 1
                size = np.square(worth) @ ones
                for rows in at:
                    np.add.at(weights.learned, rows, size)
                    change = worth * (STEP / np.sqrt(np.take(weights.learned, rows)))[:, None]
                    np.subtract.at(flat, ((rows * BRANCHES)[:, None] + branches).reshape(-1), change.reshape(-1))
    return total


def learned_words(texts: DataFrame) -> tuple[DataFrame, Vocabulary]:
    """Every word of ``texts`` (text) with its number ``n``, stored, and what tasks need to know of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, "text", SLICE_BYTES):
            for words, at, overlap in text_runs(part.column("text")):
                counts = np.bincount(at[overlap:], minlength=len(words))
                seen = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([words.take(pa.array(seen)).cast(pa.large_string()).cast(pa.string()), pa.array(counts[seen])], ["word", "n"])

    words = stored(texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    known = words.orderBy(F.desc("n"), "word").limit(TABLE_WORDS).toPandas()
    own = F.broadcast(words.sparkSession.createDataFrame(known[["word"]].head(LEAVES - SHARED), "word string"))
    rest = words.join(own, "word", "left_anti").groupBy((F.crc32(F.right("word", F.lit(2))) % SHARED).alias("leaf"))
    shared = np.zeros(SHARED)
    for leaf, n in rest.agg(F.sum(F.col("n") + 1)).collect():  # one row for each shared leaf at most
        shared[leaf] = n
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("word")).first()
    return words, Vocabulary(pa.array(known["word"], pa.string()).cast(pa.large_binary()), known["n"].to_numpy(np.float64), shared, tokens, distinct)


def trained(texts: DataFrame, vocabulary: Vocabulary, weights: Weights) -> Weights:
    """``weights`` after one round over ``texts`` (text)."""
    known = texts.sparkSession.sparkContext.broadcast((vocabulary, weights))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, start = known.value
        # Copies by type: numpy's fast scatter-add doesn't take arrays whose type came through a pickle.
        now, tree = Weights(start.rows.astype(np.float32), start.learned.astype(np.float32)), vocabulary.tree()
        for part in byte_slices(batches, "text", SLICE_BYTES):
            for words, at, _ in text_runs(part.column("text")):
                leaves, _ = vocabulary.leaves(words)
                ends = pc.equal(words, END).to_numpy(zero_copy_only=False)
                branch_sums(word_hashes(words)[at], ends[at], leaves[at], tree, now, learn=True)
        learned = now.learned - start.learned
        change = ((now.rows - start.rows) * np.sign(learned)[:, None]).astype(np.float16)
        for block, (a, b) in enumerate(zip(np.split(change, BLOCKS), np.split(learned, BLOCKS))):
            if b.any():
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([a.tobytes()]), pa.array([b.tobytes()])], ["block", "change", "learned"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for block, change, learned in zip(*[c.to_pylist() for c in batch.columns]):
                learned = np.frombuffer(learned, np.float32)
                change = np.frombuffer(change, np.float16).reshape(len(learned), -1) * learned[:, None]
                total = sums.setdefault(block, [np.zeros_like(change), np.zeros_like(learned)])
                total[0] += change
                total[1] += learned
        for block, (change, learned) in sums.items():
            change = change / np.maximum(learned, 1e-9)[:, None]
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([change.tobytes()]), pa.array([learned.tobytes()])], ["block", "change", "learned"])

    schema = "block long, change binary, learned binary"
    copies = texts.select("text").mapInArrow(learn, schema).repartition(BLOCKS // 4, "block")
    rows, learned = weights.rows.copy(), weights.learned.copy()
    for block, change, more in copies.mapInArrow(average, schema).collect():  # one row for each block
        np.split(rows, BLOCKS)[block] += np.frombuffer(change, np.float32).reshape(-1, BRANCHES)
        np.split(learned, BLOCKS)[block] += np.frombuffer(more, np.float32)
    known.destroy()
    return Weights(rows, learned)


def fit(texts: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, Vocabulary, Weights]:
    """All words of ``texts`` (text) with their numbers, and a model that has learned from each text once."""
    words, vocabulary = learned_words(texts)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    weights = Weights.new()
    for turn in range(rounds):
        share = texts.where(F.pmod(F.xxhash64("text", F.length("text")), F.lit(rounds)) == turn)
        weights = trained(share.coalesce(max(1, round(size / rounds / TASK_BYTES))), vocabulary, weights)
    return words, vocabulary, weights


def scored(docs: DataFrame, words: DataFrame, vocabulary: Vocabulary, weights: Weights) -> DataFrame:
    """``doc_id`` and the scores of each row of ``docs`` (doc_id, text), as :func:`score_texts` returns them."""
    known = docs.sparkSession.sparkContext.broadcast((vocabulary, weights))
    names = ["row", "doc_id", "word", "n", "known", "counts", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights = known.value
        tree = vocabulary.tree()
        logs = np.r_[np.log10(vocabulary.counts + 1), 0]
        inside = np.zeros(LEAVES)
        inside[LEAVES - SHARED :] = np.log10(vocabulary.shared + 1)
        for part in byte_slices(batches, "text", SLICE_BYTES):
            texts, done = part.num_rows, 0
            sums = np.zeros((4, texts))
            for distinct, at, overlap in text_runs(part.column("text")):
                leaves, place = vocabulary.leaves(distinct)
                ends = pc.equal(distinct, END).to_numpy(zero_copy_only=False)[at]
                found = branch_sums(word_hashes(distinct)[at], ends, leaves[at], tree, weights, learn=False)
                at, ends = at[overlap:], ends[overlap:]
                text = done + np.cumsum(ends) - ends
                done += int(ends.sum())
                own, leaf = logs[place][at], leaves[at]
                found = found / np.log(10) + np.where(leaf < LEAVES - SHARED, 0, own - inside[leaf])
                for total, values in zip(sums, [None, place[at] >= 0, own, found]):
                    total += np.bincount(text, values, texts)
                rare = np.flatnonzero(place[at] < 0)
                key, n = np.unique(text[rare] * len(distinct) + at[rare], return_counts=True)
                row, word = part.column("row").take(pa.array(key // len(distinct))), distinct.take(pa.array(key % len(distinct)))
                nothing = [pa.nulls(len(n), t) for t in (part.column("doc_id").type, pa.int64(), pa.float64(), pa.float64())]
                columns = [row, nothing[0], word.cast(pa.large_string()).cast(pa.string()), pa.array(n), *nothing[1:]]
                yield pa.RecordBatch.from_arrays(columns, names)
            whole = [pa.array(x.astype(np.int64)) for x in sums[:2]]
            columns = [part.column("row"), part.column("doc_id"), pa.nulls(texts, pa.string()), *whole, *map(pa.array, sums[2:])]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, word string, n long, known long, counts double, score double"
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    found = stored(rows.mapInArrow(score, schema), "scored-texts")
    rare = found.where(F.col("word").isNotNull()).select("row", "word", F.col("n").alias("times")).join(words, "word")
    rare = rare.groupBy("row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs"))
    found = found.where(F.col("word").isNull()).join(rare, "row", "left")
    logs = F.coalesce("logs", F.lit(0.0))
    base = F.col("counts") + logs - F.col("n") * float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    return found.select(
        "doc_id", F.col("n").alias("n_tokens"), (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (F.col("score") + logs).alias("score"),
    )


def score_texts(docs: DataFrame, held_out: Column, rounds: int = ROUNDS) -> DataFrame:
    """Log10 probabilities of every text of ``docs`` (doc_id, text), learned from those that aren't ``held_out``.

    Words are what stands between blanks, with A to Z in lower case, and each
    text has an end as its last word; a null text counts as empty. Returns
    doc_id, held_out, ``n_tokens``, ``n_known`` (words seen in training),
    ``train_tokens`` (all training words), ``base_score`` by smoothed word
    counts alone, and the model's ``score``. Rows that repeat an id are scored
    one by one. Weights differ slightly with the number of tasks. Without
    training texts all words are unknown.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), held_out.alias("held_out"))
    words, vocabulary, weights = fit(docs.where(~F.col("held_out")), rounds)
    marked = F.struct("doc_id", "held_out").alias("doc_id")
    found = scored(docs.select(marked, "text"), words, vocabulary, weights)
    return found.select("doc_id.doc_id", "doc_id.held_out", *found.columns[1:])


def document_scores(spark: SparkSession, data_root: str) -> DataFrame:
    """Language model scores of the documents, a seventh of which is held out from training."""
    docs = read_table(spark, data_root, "documents")
    return score_texts(docs, F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False)))
