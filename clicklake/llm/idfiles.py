"""Token-id files compressed by Re-Pair, with random access to every document.

A shard holds documents in ascending id order. In each block of a shard,
frequent pairs of neighbouring ids are replaced by new symbols again and again;
a rule says which pair a symbol stands for. No symbol reaches past a
document's end, and the symbols' expansion lengths tell where each document's
symbols start, so one document is decoded without the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklake.llm.tables import byte_slices, read_table
from clicklake.llm.tokens import crc32, tokenizer_path, with_end, word_encoder
from clicklake.session import work_dir

BLOCK = "shard int, block int, doc_ids array<long>, ends array<long>, first_symbol int, rules binary, symbols binary"
BLOCK_BYTES = 4_000_000  # of text in a block
ROUNDS = 6  # passes over a block; each replaces every pair that is frequent at that time
RAREST = 24  # occurrences below which a pair gets no symbol
BUCKETS = 20  # bits of the pair counters' index
KNOWN_WORDS = 700_000  # that a worker keeps the ids of, some 130 MB; blocks share more words than a smaller cache holds


def repair(ids: np.ndarray, ends: np.ndarray, rounds: int = ROUNDS, rarest: int = RAREST) -> tuple[int, np.ndarray, np.ndarray]:
    """(first new symbol, rules, symbols) of ``ids``; ``ends`` are the places after each document's last id.

    Pairs are counted in hashed buckets, each kept for the pair seen last in
    it, so counts of the pairs chosen are exact.
    """
    seq = ids.astype(np.int64)
    last = np.zeros(len(seq), bool)
    last[ends[ends > 0] - 1] = True
    first = int(seq.max(initial=0)) + 1
    room = max(0, (1 << 16) - first) or (1 << 16)
    rules: list[np.ndarray] = []
    made = 0
    for _ in range(rounds):
        key = seq[:-1] << 32
        key |= seq[1:]
        bucket = key.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        bucket >>= np.uint64(64 - BUCKETS)
        bucket = bucket.view(np.int64)
        pair = np.zeros(1 << BUCKETS, np.int64)
        pair[bucket] = key
        usable = pair[bucket] == key
        usable &= ~last[:-1]
        count = np.bincount(bucket[usable], minlength=1 << BUCKETS)
        chosen = np.flatnonzero(count >= rarest)
        if len(chosen) > room - made:
            chosen = chosen[np.argsort(-count[chosen], kind="stable")[: room - made]]
        if not len(chosen):
            break
        symbol = np.zeros(1 << BUCKETS, np.int64)
        symbol[chosen] = first + made + np.arange(len(chosen))
        frequent = symbol > 0
        usable &= frequent[bucket]
        at = np.flatnonzero(usable)
        run = np.r_[True, np.diff(at) != 1]
        start = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - start) % 2 == 0]  # of overlapping pairs every other one
        rules.append(pair[chosen])
        made += len(chosen)
        seq[at] = symbol[bucket[at]]
        last[at] = last[at + 1]
        keep = np.ones(len(seq), bool)
        keep[at + 1] = False
        seq, last = seq[keep], last[keep]
    pairs = np.concatenate(rules) if rules else np.empty(0, np.int64)
    return first, np.stack([pairs >> 32, pairs & 0xFFFFFFFF], 1).astype("<u4"), seq.astype("<u2" if first + made <= 1 << 16 else "<u4")


class Block:
    """Random access to the documents of one block."""

    def __init__(self, first_symbol: int, rules: bytes, symbols: bytes, ends: np.ndarray):
        pairs = np.frombuffer(rules, "<u4").reshape(-1, 2).astype(np.int64)
        self.first, self.ends = first_symbol, ends
        width = np.ones(first_symbol + len(pairs), np.int64)
        parts: list[np.ndarray] = []
        for i, (a, b) in enumerate(pairs.tolist()):
            both = [parts[x - first_symbol] if x >= first_symbol else np.array([x], "<u4") for x in (a, b)]
            parts.append(np.concatenate(both))
            width[first_symbol + i] = len(parts[i])
        self.flat = np.concatenate([np.arange(first_symbol, dtype="<u4"), *parts])
        self.width, self.start = width, np.cumsum(width) - width
        total = int(ends[-1]) if len(ends) else 0
        narrow = len(symbols) and first_symbol + len(pairs) <= 1 << 16
        self.symbols = np.frombuffer(symbols, "<u2" if narrow else "<u4").astype(np.int64)
        self.reach = np.cumsum(width[self.symbols])
        if len(self.reach) and self.reach[-1] != total:
            raise ValueError("a block's symbols do not expand to its documents")

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids of the documents from ``first`` to before ``last`` in the block."""
        a, b = (int(self.ends[i - 1]) if i else 0 for i in (first, last))
        s = self.symbols[np.searchsorted(self.reach, a, "right") : np.searchsorted(self.reach, b, "left") + 1] if b > a else self.symbols[:0]
        size = self.width[s]
        at = np.repeat(self.start[s] - (np.cumsum(size) - size), size)
        return self.flat[at + np.arange(len(at))]


def write_id_files(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Write ``docs``' ids, each followed by ``end_id``, as shards in ascending doc_id order (null first).

    A null text counts as empty. Shards are range partitions; their blocks are
    rows of Parquet files, which any store that Spark writes to can hold.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(byte_slices(batches, "text", BLOCK_BYTES, rows=10_000)):
            ids, bounds = with_end(*word_encoder(tokenizer, KNOWN_WORDS).encode(batch.column("text")), end_id)
            first, rules, symbols = repair(ids, bounds[1:])
            row = {
                "shard": batch.column("shard")[0].as_py(), "block": number, "doc_ids": batch.column("doc_id").to_pylist(),
                "ends": bounds[1:], "first_symbol": first, "rules": rules.tobytes(), "symbols": symbols.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row], schema=BLOCK_ARROW)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ordered = texts.repartitionByRange(F.col("doc_id")).sortWithinPartitions("doc_id", "text")
    ordered.withColumn("shard", F.spark_partition_id()).mapInArrow(blocks, BLOCK).write.parquet(path)


BLOCK_ARROW = pa.schema(
    [("shard", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64()))]
    + [("first_symbol", pa.int32()), ("rules", pa.binary()), ("symbols", pa.binary())]
)


def read_id_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32, decoded from the files at ``path``.

    ``with_ids`` adds ``ids``, the document's token ids with the end id, for training.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = {name: batch.column(name)[row] for name in batch.schema.names}
                ends = value["ends"].values.to_numpy()
                block = Block(*(value[c].as_py() for c in ("first_symbol", "rules", "symbols")), ends)
                starts = np.r_[0, ends[:-1]]
                ids = block.ids(0, len(ends))
                sums = [crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                found = {
                    "doc_id": value["doc_ids"].values, "start": pa.array(starts + value["before"].as_py()),
                    "n_tokens": pa.array(ends - starts), "ids_crc32": pa.array(sums, pa.int64()),
                }
                if with_ids:
                    found["ids"] = pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_pydict(found)

    files = spark.read.schema(BLOCK).parquet(path)
    sizes = files.select("shard", "block", F.element_at("ends", -1).alias("n"))
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    before = F.col("earlier") + F.coalesce(F.sum("n").over(inside), F.lit(0))
    starts = sizes.join(shards, "shard").select("shard", "block", before.alias("before"))
    blocks = files.join(starts, ["shard", "block"]).drop("shard", "block")
    columns = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return blocks.mapInArrow(documents, f"{columns}, ids array<int>" if with_ids else columns)


def token_id_files(spark: SparkSession, data_root: str) -> DataFrame:
    """All documents written to compressed id files and what reading them back gives."""
    path = work_dir(spark, "token-ids")
    write_id_files(read_table(spark, data_root, "documents"), tokenizer_path("byte_bpe_50k.json"), 0, path)
    return read_id_files(spark, path)
