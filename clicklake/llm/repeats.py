"""Removal of repeated passages, exact to the byte, by prefix-free parsing.

A byte is removed when a string of ``length`` bytes that covers it also starts
earlier in the corpus. Comparing the strings at all positions would sort a
multiple of the corpus, so the corpus is parsed first:

* Each string has a trigger, the place in it whose rolling hash is smallest.
  Neighbouring strings mostly share theirs; a *phrase* is what a run of strings
  with one trigger covers. Phrases depend on the text alone: a passage that
  occurs twice is parsed alike in both places, but for its ends.
* The parse, all phrases in corpus order, is sorted by trigger and phrase. A
  phrase seen before is a repeat as a whole. What remains of repetitive text is
  the dictionary, each phrase's first occurrence.
* Only dictionary phrases that share a trigger with a different one can hold an
  equal string. They are parsed once more, into shorter phrases whose trigger is
  all that their strings have in common.
* What is open then are the ends of repeated passages. The suffixes there, cut at
  ``length`` bytes, are sorted with equal ones in corpus order; all but the first
  are repeats.

Strings are compared by 128-bit rolling hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm.tables import byte_slices, carries_columns, offsets_of, read_table, stored, text_key
from clicklake.operators.relational import number_in_order

LENGTH = 100  # bytes
TRIGGER = 24  # bytes that a trigger's hash covers
STEP = 12  # strings in a phrase of the second parse
SLICE_BYTES = 1_000_000
PART_BYTES = 4_000_000  # of a longer text that are hashed at a time
ODD = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)  # bases of the two rolling hashes


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base^i and base^-i modulo 2^64 for i < n."""
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        steps = np.full(n, b, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Rolling hashes of any strings in ``data``."""

    def __init__(self, data: np.ndarray, base: int):
        n = 1 << max(int(len(data)).bit_length(), 16)
        values = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(base))
        self.power, self.inverse = _powers(base, n)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * self.power[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.inverse[: len(self.sums)][starts])


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    n, done = len(x) - width + 1, 1
    while done * 2 <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    return np.minimum(x[:n], x[width - done : width - done + n])


def phrases(data: np.ndarray, bounds: np.ndarray, length: int, trigger: int) -> tuple[np.ndarray, ...]:
    """(first string's start, trigger's distance, number of strings, trigger's hash, phrase's hash) of each phrase.

    ``bounds`` are the texts' ends in ``data``, from 0 on; no string crosses one.
    """
    if len(data) < length:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashes = Hashes(data, ODD[0])
    grams = hashes.of(slice(0, len(data) - trigger + 1), slice(trigger, len(data) + 1))
    width = length - trigger + 1
    # The low bits hold the place from the back, so that equal hashes yield the last of them.
    bits = np.uint64((1 << 32) - 1)
    keyed = (grams & ~bits) | (bits - np.arange(len(grams), dtype=np.uint64))
    at = (bits - (_least(keyed, width) & bits)).astype(np.int64)
    starts = np.arange(len(at))
    whole = np.zeros(len(at) + 1, bool)  # strings that lie inside one text
    sizes = np.diff(bounds)
    long = sizes >= length
    np.add.at(change := np.zeros(len(at) + 2, np.int32), bounds[:-1][long], 1)
    np.add.at(change, np.minimum(bounds[1:][long] - length + 1, len(at) + 1), -1)
    whole = np.cumsum(change)[: len(at)] > 0
    new = np.r_[True, at[1:] != at[:-1]] | np.r_[True, whole[1:] != whole[:-1]]
    new[bounds[:-1][long]] = True
    first = starts[new]
    count = np.diff(np.r_[first, len(at)])
    first, count = first[whole[first]], count[whole[first]]
    ends = first + count - 1 + length
    return first, at[first] - first, count, grams[at[first]], hashes.of(first, ends) + count.astype(np.uint64)


def packed(start: np.ndarray, ahead: np.ndarray | int, count: np.ndarray | int) -> np.ndarray:
    """One number for strings that follow each other: the first's start, how far ahead its trigger is, how many."""
    return start << 16 | ahead << 8 | count


def _rows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the batch's texts, and the texts' ends in them from 0 on."""
    column = batch.column("text")
    bounds = offsets_of(column)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.empty(0, np.uint8)
    return data, bounds - bounds[0]


def _parts(data: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``data`` in parts of bounded size, each with its offset and its texts' ends; a string starts in one part only."""
    for at in range(0, max(len(data), 1), PART_BYTES):
        part = data[at : at + PART_BYTES + length - 1]
        inner = np.unique(np.clip(bounds - at, 0, len(part)))
        yield at, part, inner if len(inner) > 1 else np.array([0, len(part)])


def _frame(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns.values()], list(columns))


def _parsed(texts: DataFrame, length: int, trigger: int) -> DataFrame:
    """The parse: a row for each phrase, with its place packed."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text", SLICE_BYTES):
            data, bounds = _rows(batch)
            for at, part, ends in _parts(data, bounds, length):
                first, ahead, count, gram, phrase = phrases(part, ends, length, trigger)
                doc = np.searchsorted(bounds, first + at, "right") - 1
                yield _frame(
                    trigger=gram.view(np.int64), phrase=phrase.view(np.int64), doc=batch.column("doc").take(pa.array(doc)),
                    place=packed(first + at - bounds[doc], ahead, count),
                )

    return texts.mapInArrow(parse, "trigger long, phrase long, doc long, place long")


def _distinct_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The four columns of sorted batches without repeated rows, which come from repeated rows of one document."""
    last = None
    for batch in batches:
        if batch.num_rows:
            rows = np.stack([batch.column(i).to_numpy() for i in range(4)])
            new = np.r_[last is None or (rows[:, 0] != last).any(), (rows[:, 1:] != rows[:, :-1]).any(0)]
            last = rows[:, -1]
            if new.any():
                yield list(rows[:, new])


def _neighbours(ordered: DataFrame) -> DataFrame:
    """Of phrases sorted by trigger, phrase and place: those seen before, and those whose trigger has other phrases.

    ``seen`` tells the two apart. Only a trigger's first row is carried from
    batch to batch, so a trigger of any size takes constant memory.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # trigger, phrase of the row before; doc and place of its trigger's first row, None once told
        for trigger, phrase, doc, place in _distinct_rows(batches):
            if last is None:
                last = (~trigger[0], 0, None, None)
            other = np.r_[trigger[0] != last[0], trigger[1:] != trigger[:-1]]
            fresh = other | np.r_[phrase[0] != last[1], phrase[1:] != phrase[:-1]]
            rivals = fresh & ~other
            group = np.cumsum(other)  # 0: the trigger of the batch before
            heads = np.r_[-1, np.flatnonzero(other)]
            told = np.unique(group[rivals])
            first = heads[told[told > 0]]
            rivals[first] = True
            out = rivals | ~fresh
            yield _frame(doc=doc[out], place=place[out], seen=~fresh[out])
            if len(told) and told[0] == 0 and last[2] is not None:
                yield _frame(doc=np.array([last[2]]), place=np.array([last[3]]), seen=np.array([False]))
            if group[-1]:
                head = heads[-1]
                waits = group[-1] not in told
                last = (trigger[-1], phrase[-1], doc[head] if waits else None, place[head] if waits else None)
            else:
                waits = not len(told)
                last = (trigger[-1], phrase[-1], last[2] if waits else None, last[3] if waits else None)

    return ordered.mapInArrow(compare, "doc long, place long, seen boolean")


def _later(ordered: DataFrame) -> DataFrame:
    """Of strings sorted by hash and corpus order, the places of all that have an equal one before them."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for a, b, doc, place in _distinct_rows(batches):
            same = np.r_[last == (a[0], b[0]), (a[1:] == a[:-1]) & (b[1:] == b[:-1])]
            last = (a[-1], b[-1])
            yield _frame(doc=doc[same], place=packed(place[same], 0, 1))

    return ordered.mapInArrow(compare, "doc long, place long")


def _strings(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The strings that ``places`` lists for each text: bytes, starts in them, places of the triggers, texts, starts there."""
    data, bounds = _rows(batch)
    places = batch.column("places")
    place = places.flatten().to_numpy()
    count = place & 255
    doc = np.repeat(np.repeat(np.arange(batch.num_rows), np.diff(places.offsets.to_numpy())), count)
    start = np.repeat(place >> 16, count)
    ahead = np.repeat(place >> 8 & 255, count)
    trigger = start + ahead + bounds[doc]
    start += np.arange(len(start)) - np.repeat(np.cumsum(count) - count, count)
    for at, part, _ in _parts(data, bounds, length):
        here = (start + bounds[doc] >= at) & (start + bounds[doc] < at + PART_BYTES)
        yield part, (start + bounds[doc])[here] - at, trigger[here] - at, doc[here], start[here]


def _reparsed(opened: DataFrame, length: int, trigger: int) -> DataFrame:
    """The second parse, of the phrases that ``places`` lists for each text."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text", SLICE_BYTES):
            for part, begin, at, doc, start in _strings(batch, length):
                step = (at - begin) // STEP
                new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (step[1:] != step[:-1])][: len(at)])
                count = np.diff(np.r_[new, len(at)])
                begin, at, step = begin[new], at[new], step[new]
                farthest = np.minimum((step + 1) * STEP - 1, length - trigger)
                common = Hashes(part, ODD[0]).of(at - step * STEP, at + length - farthest) + step.astype(np.uint64)
                phrase = Hashes(part, ODD[1]).of(begin, begin + count - 1 + length) + count.astype(np.uint64)
                yield _frame(
                    trigger=common.view(np.int64), phrase=phrase.view(np.int64), doc=batch.column("doc").take(pa.array(doc[new])),
                    place=packed(start[new], at - begin, count),
                )

    return opened.mapInArrow(parse, "trigger long, phrase long, doc long, place long")


def _suffixes(opened: DataFrame, length: int) -> DataFrame:
    """Hashes of the strings at the places that ``places`` lists for each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text", SLICE_BYTES):
            for part, begin, _, doc, start in _strings(batch, length):
                one, two = (Hashes(part, base).of(begin, begin + length).view(np.int64) for base in ODD)
                yield _frame(a=one, b=two, doc=batch.column("doc").take(pa.array(doc)), place=start)

    return opened.mapInArrow(cut, "a long, b long, doc long, place long")


def repeated_places(texts: DataFrame, length: int = LENGTH, trigger: int = TRIGGER) -> DataFrame:
    """``doc`` and ``places``: where each text has strings that also start earlier.

    ``texts`` has ``doc``, a number that orders the corpus, and ``text``; each
    place is a ``packed`` one.
    """

    def compared(parse: DataFrame) -> DataFrame:
        return _neighbours(parse.repartition("trigger").sortWithinPartitions("trigger", "phrase", "doc", "place"))

    def opened(found: DataFrame) -> DataFrame:
        places = found.where(~F.col("seen")).groupBy("doc").agg(F.collect_list("place").alias("places"))
        return texts.join(places, "doc")

    first = stored(compared(_parsed(texts, length, trigger)), "phrases")
    second = compared(_reparsed(opened(first), length, trigger))
    suffixes = _suffixes(opened(second), length).repartition("a").sortWithinPartitions("a", "b", "doc", "place")
    seen = first.where("seen").unionByName(second.where("seen")).drop("seen").unionByName(_later(suffixes))
    return seen.groupBy("doc").agg(F.collect_list("place").alias("places"))


def removed_spans(places: np.ndarray, length: int) -> np.ndarray:
    """Maximal (start, end) runs of bytes that the strings at ``places`` cover."""
    start, count = places >> 16, places & 255
    order = np.argsort(start)
    start, end = start[order], (start + count - 1 + length)[order]
    reach = np.maximum.accumulate(end)
    new = np.r_[True, start[1:] > reach[:-1]]
    return np.stack([start[new], reach[np.r_[np.flatnonzero(new)[1:] - 1, len(start) - 1]]], 1)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_doc``, a number that orders them by doc_id.

    Where ids are missing or repeat, documents are numbered by id (null first)
    and text, and rows that repeat both count as one document.
    """
    ids = docs.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("doc_id").alias("ids")).first()
    if ids["rows"] == ids["ids"]:
        return docs.withColumn("_doc", F.col("doc_id").cast("long"))
    key = text_key(F.coalesce(F.col("text"), F.lit("")))
    keys = docs.select(F.col("doc_id").alias("_own"), key.alias("_key")).distinct()
    keys = number_in_order(keys, [F.col("_own").asc_nulls_first(), F.col("_key")], "_doc")
    return docs.join(keys, F.col("doc_id").eqNullSafe(F.col("_own")) & (key == F.col("_key"))).drop("_own", "_key")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` without passages that occur earlier: ``row`` (a struct of the other columns), ``kept`` and ``spans``.

    A byte of ``text`` (UTF-8; null counts as empty) goes if a string of
    ``length`` bytes that covers it also starts earlier: in a document of
    smaller id, or before it in the same one. ``kept`` holds the bytes left,
    ``spans`` the start and end of each maximal run removed.
    """
    docs = numbered(docs)
    others = [F.col(c) for c in docs.columns if c not in ("text", "_doc")]
    texts = docs.select(
        F.col("_doc").alias("doc"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.struct(*others).alias("row")
    )
    row = texts.schema["row"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text", SLICE_BYTES):
            data, bounds = _rows(batch)
            raw, kept, spans = data.tobytes(), [], []
            for i, places in enumerate(batch.column("places")):
                a, b = int(bounds[i]), int(bounds[i + 1])
                runs = removed_spans(places.values.to_numpy(), length).tolist() if places.is_valid else []
                edges = [0, *[x for run in runs for x in run], b - a]
                kept.append(b"".join([raw[a + x : a + y] for x, y in zip(edges[::2], edges[1::2])]))
                spans.append(runs)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(kept, pa.binary()), pa.array(spans, pa.list_(pa.list_(pa.int64())))],
                ["row", "kept", "spans"],
            )

    # All joins read one exchange of the texts: they ask for the same columns by the same key.
    texts = texts.where(F.col("doc").isNotNull())
    joined = texts.join(repeated_places(texts, length), "doc", "left").select("row", "text", "places")
    return joined.mapInArrow(cut, f"row {row}, kept binary, spans array<array<bigint>>")


@carries_columns("doc_id", "text")
def drop_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; half characters left at a cut go too."""
    cleaned = remove_repeats(docs, length)
    text = F.col("kept").cast("string")
    text = F.when(F.size("spans") > 0, F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit(""))).otherwise(text)
    return cleaned.select("row.*", text.alias("text")).select(*docs.columns)


def repeated_passages(spark: SparkSession, data_root: str) -> DataFrame:
    """What removing repeated passages of 100 bytes takes from each document, and the checksum of what it leaves."""
    docs = read_table(spark, data_root, "documents").select("doc_id", "text")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, run: total + run[1] - run[0])
    return remove_repeats(docs).select(
        "row.doc_id",
        (F.length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
