"""Mixing sources to target sizes along a curriculum that changes over the training run.

Each source has a target, the words training takes from it, and a schedule,
the rate at which it takes them. The integral of the rate is the source's
cumulative demand. Lining a source's documents up and inverting the demand at
each document's place gives the moment of training at which it is due.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklake.llm.tables import carries_columns, offsets_of, ranged_totals, read_table, stored, text_key

WEIGHTS = (5, 2, 1)  # of the sources by name, repeating
TOTAL = 1.5  # words of the mix for each word of the documents
MOST = 2  # times that a document is taken at most
RAMP = 0.5  # rates change by so much of their mean: those of the heaviest sources fall, those of the lightest rise


def word_count(text: Column) -> Column:
    """Runs of characters other than blank, tab, line feed, vertical tab, form feed and carriage return; null has none."""

    @F.arrow_udf("long")
    def words(texts: pa.Array) -> pa.Array:
        ends = offsets_of(texts)
        held = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        blank = (held == 32) | ((held >= 9) & (held <= 13))
        opens = np.ones(len(held) + 1, bool)  # whether a word can start here: after a blank or at a text's start
        opens[1:] = blank
        opens[ends] = True
        return pa.array(np.diff(np.searchsorted(np.flatnonzero(opens[:-1] & ~blank), ends)))

    return words(F.coalesce(text, F.lit("")))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL, most: int = MOST) -> DataFrame:
    """source, source_size, target and ramp of each source in ``sizes`` (source, size).

    Sources share ``total`` times all words by weight. None gets more than
    ``most`` times what it has; what it can't use goes to the others by weight.
    With sources ordered by size per weight, those before some place are full
    and the rest share what remains: the level at the first that isn't full.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    span = max(max(weights) - min(weights), 1)
    ramps = [RAMP * (1 - 2 * (w - min(weights)) / span) for w in weights]
    chosen = [F.element_at(F.lit(values), (turn + 1).cast("int")) for values in (list(weights), ramps)]
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumns({"weight": chosen[0], "ramp": chosen[1]})
    fullest = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = fullest.rowsBetween(Window.unboundedPreceding, -1), fullest.rowsBetween(0, Window.unboundedFollowing)
    everything = fullest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * total - F.coalesce(F.sum("source_size").over(before), F.lit(0)) * most
    level = left / F.sum("weight").over(after)
    full = F.col("level") * F.col("weight") >= F.col("source_size") * most
    shared = F.first(F.when(~full, F.col("level")), ignorenulls=True).over(everything)
    return sources.withColumn("level", level).select(
        "source",
        "source_size",
        "ramp",
        F.least(
            (F.col("source_size") * most).cast("double"),
            F.coalesce(shared * F.col("weight"), (F.col("source_size") * most).cast("double")),
        ).alias("target"),
    )


def due(share: Column, ramp: Column) -> Column:
    """The moment from 0 to 1 at which a source has given ``share`` of its target.

    Its rate goes linearly from 1 - ramp to 1 + ramp, so its cumulative demand
    at t is (1 - ramp) t + ramp t^2, which this inverts.
    """
    straight = 1 - ramp
    return 2 * share / (straight + F.sqrt(straight * straight + 4 * ramp * share))


def curriculum(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """How many words the mix takes of each document, and when.

    ``sizes`` has doc_id, source, size and any further columns; ``targets`` a
    row per source. Documents of a source line up in an order drawn from their
    ids. All are taken as often as the target holds them all, and from the
    front of the line one more time while that brings the total nearer to the
    target. Adds source_size, target, taken and ``positions``, the moments at
    which the copies are due. Documents without words are taken once. Repeated
    rows are documents of their own.
    """
    order = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    lined = ranged_totals(sizes.withColumn("_order", order), ["source"], ["_order", "doc_id", "size"], "size", "lined-documents")
    mixed = lined.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    mixed = mixed.select("d.*", "t.source_size", "t.target", "t.ramp")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    middle = F.col("before") + F.col("size") / 2
    again = (F.col("size") > 0) & (middle <= F.col("target") - F.col("whole") * F.col("source_size"))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("whole") + again.cast("int")).cast("int")
    words = F.greatest(F.col("target"), F.lit(1.0))
    turns = F.when(F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)).otherwise(F.array().cast("array<int>"))
    positions = F.transform(
        turns, lambda k: due(F.least(F.lit(1.0), (middle + k * F.col("source_size")) / words), F.col("ramp"))
    )
    mixed = mixed.withColumn("whole", whole).withColumn("copies", copies)
    mixed = mixed.withColumns({"taken": (F.col("copies") * F.col("size")).cast("long"), "positions": positions})
    return mixed.select(*sizes.columns, "source_size", "target", "taken", "positions")


@carries_columns("doc_id", "text", "source")
def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as training reads them: each as often as the mix takes it, in order of position.

    Rows that repeat an id and a text are taken alike.
    """
    key = text_key(F.coalesce(F.col("text"), F.lit("")))
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key")), "document-sizes")
    places = curriculum(sizes, source_targets(sizes)).groupBy("doc_id", "key").agg(F.max("positions").alias("positions"))
    same = F.col("d.doc_id").eqNullSafe(F.col("p.doc_id")) & (F.col("d._key") == F.col("p.key"))
    mixed = docs.withColumn("_key", key).alias("d").join(places.alias("p"), same)
    mixed = mixed.select(*[F.col(f"d.{c}") for c in docs.columns], F.explode("p.positions").alias("_position"))
    return mixed.repartitionByRange("_position").sortWithinPartitions("_position", "doc_id").drop("_position")


def mixed_sources(spark: SparkSession, data_root: str) -> DataFrame:
    """How often and when the mix takes each document, with its source's size and target."""
    docs = read_table(spark, data_root, "documents")
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    return curriculum(sizes, source_targets(sizes))
