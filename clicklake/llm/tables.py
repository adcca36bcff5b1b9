"""Tables that one step writes and later steps read, and running totals over them."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklake.session import work_dir


def read_table(spark: SparkSession, data_root: str, name: str) -> DataFrame:
    """One Parquet table of the data folder."""
    return spark.read.parquet(f"{data_root}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a table in the shared work folder and read back.

    This ends the lineage: a lost executor costs later steps a read of the
    table, not the work before it, and every later read sees the same rows.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def carries_columns(*used: str) -> Callable:
    """Marks a function of documents that gives documents back and works on the columns ``used`` only.

    It gets the caller's other columns as one, ``carried``, so that none of
    them can clash with a name it uses, and they come back as they were.
    """

    def mark(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(stage)
        def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
            others = [c for c in docs.columns if c not in used]
            if not others:
                return stage(docs, *args, **kwargs)
            carried = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)]).alias("carried")
            found = stage(docs.select(*[c for c in docs.columns if c in used], carried), *args, **kwargs)
            back = {c: F.col(f"carried.c{i}").alias(c) for i, c in enumerate(others)}
            return found.select(*[back.get(c, c) for c in docs.columns])

        return run

    return mark


def in_stored_order(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``df``, as read from Parquet files, with ``position``: its rows numbered by file name and place in the file.

    With ``columns`` only these are kept beside it.
    """
    columns = columns or df.columns
    rows = df.select(*columns, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    files = files.select("_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_first"))
    return rows.join(F.broadcast(files), "_file").select(*columns, (F.col("_first") + F.col("_at")).alias("position"))


def give_back_memory() -> None:
    """Return what this process has freed to the system.

    Spark keeps a worker for later tasks, and its allocators would keep about
    100 MB that a task's arrays took, beside the executor's own heap.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it, other C libraries don't
    if trim:
        trim(0)


def byte_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``rows`` whose ``column`` holds about ``limit`` bytes; a longer text is alone.

    After the last one, memory that the task has freed is given back.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.diff(offsets_of(batch.column(column)))
        block = np.cumsum(sizes) // limit
        starts = np.r_[0, np.flatnonzero(np.diff(block)) + 1, batch.num_rows]
        for a, b in zip(starts[:-1], starts[1:]):
            for first in range(a, b, rows):
                yield batch.slice(first, min(rows, b - first))
    give_back_memory()


def offsets_of(column: pa.Array) -> np.ndarray:
    """Byte offsets of a string or binary array's values, from its first value on."""
    width = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    return np.frombuffer(column.buffers()[1], width)[column.offset : column.offset + len(column) + 1].astype(np.int64)


def ranged_totals(df: DataFrame, by: list[str], order: list[str], value: str, label: str) -> DataFrame:
    """``df`` with ``before``: the sum of ``value`` over earlier rows of the same ``by`` group.

    Rows are range-partitioned by group and order, so a group of any size is
    spread over many tasks. Sums run inside each partition; what earlier
    partitions hold of a group is one row per partition and group. ``order``
    must tell the rows of a group apart for the result to repeat exactly.
    """
    ranged = df.repartitionByRange(*[F.col(c) for c in [*by, *order]]).withColumn("_part", F.spark_partition_id())
    ranged = stored(ranged, label)
    inside = Window.partitionBy("_part", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_part", *by).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", *by, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"))
    same = F.lit(True)
    for c in ["_part", *by]:
        same &= F.col(f"r.{c}").eqNullSafe(F.col(f"p.{c}"))
    summed = ranged.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return (
        summed.alias("r")
        .join(parts.alias("p"), same)
        .select(*[F.col(f"r.{c}") for c in df.columns], (F.col("_inside") + F.col("_earlier")).alias("before"))
    )


def text_key(text: Column) -> Column:
    """128 bits that stand for a text: equal texts share them, different ones do not for any corpus size."""
    return F.unhex(F.md5(F.encode(text, "UTF-8")))
