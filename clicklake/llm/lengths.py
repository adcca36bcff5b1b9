"""Exact token counts for every context limit, from one histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklake.llm.tables import byte_slices, read_table, stored
from clicklake.llm.tokens import SLICE_BYTES, tokenizer_path, word_encoder

STEP = 1024  # lengths whose suffix sums are taken in one group


def length_histogram(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``n_tokens`` and ``n_docs``: how many texts have each encoded length.

    A null or empty text has length 0. Every task sums its own texts first, so
    the shuffle carries a row per length and task, not one per document.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text", SLICE_BYTES):
            _, bounds = word_encoder(tokenizer).encode(batch.column("text"))
            sizes, docs = np.unique(np.diff(bounds), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(sizes), pa.array(docs)], ["n_tokens", "n_docs"])

    texts = docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    return (
        texts.mapInArrow(count, "n_tokens long, n_docs long")
        .groupBy("n_tokens")
        .agg(F.sum("n_docs").alias("n_docs"))
    )


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each context limit that a document just fills would hold.

    One row per ``context_limit`` (an encoded length that occurs), with

    * ``n_docs``: documents of exactly that length;
    * ``docs_within``, ``share_within``: documents that fit whole; the smallest
      limit whose share reaches q is the q-quantile of the lengths;
    * ``docs_cut``, ``tokens_cut``: documents that are longer, and what they lose;
    * ``tokens_kept``: tokens left when every document is cut at the limit;
    * ``total_tokens``: tokens of all documents.

    A limit between two rows keeps the lower row's ``tokens_kept`` plus its
    ``docs_cut`` for each further token. No documents give no rows. Suffix
    sums run in groups of lengths; only the groups' totals meet in one task.
    """
    tokens = F.col("n_tokens") * F.col("n_docs")
    grouped = histogram.withColumn("step", F.floor(F.col("n_tokens") / STEP))
    steps = grouped.groupBy("step").agg(F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens"))
    above = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    steps = steps.select(
        "step",
        F.coalesce(F.sum("docs").over(above), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("tokens").over(above), F.lit(0)).alias("tokens_above"),
        F.sum("docs").over(everything).alias("all_docs"),
        F.sum("tokens").over(everything).alias("total_tokens"),
    )
    longer = Window.partitionBy("step").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    docs_cut = F.col("docs_above") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0))
    tokens_longer = F.col("tokens_above") + F.coalesce(F.sum(tokens).over(longer), F.lit(0))
    return (
        grouped.join(steps, "step")
        .withColumns({"docs_cut": docs_cut, "tokens_longer": tokens_longer})
        .select(
            F.col("n_tokens").alias("context_limit"),
            "n_docs",
            (F.col("all_docs") - F.col("docs_cut")).alias("docs_within"),
            ((F.col("all_docs") - F.col("docs_cut")) / F.col("all_docs")).alias("share_within"),
            "docs_cut",
            (F.col("tokens_longer") - F.col("docs_cut") * F.col("n_tokens")).alias("tokens_cut"),
            (F.col("total_tokens") - F.col("tokens_longer") + F.col("docs_cut") * F.col("n_tokens")).alias("tokens_kept"),
            "total_tokens",
        )
    )


def document_token_limits(spark: SparkSession, data_root: str) -> DataFrame:
    """Token totals and cut-offs of all documents for every context limit."""
    counted = length_histogram(read_table(spark, data_root, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return context_limits(stored(counted, "document-lengths"))  # read twice, and costly to count
