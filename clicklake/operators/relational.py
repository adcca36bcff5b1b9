"""Generic relational operators: filters, key lookups, ranking and top-k.

All are thin compositions of DataFrame calls; they exist so jobs read as the
steps they perform and so the semantics that matter (NULL handling, exact
text comparison, total orders for limits) are stated once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def project_columns(df: DataFrame, mapping: dict[str, str] | list[str]) -> DataFrame:
    """Pick, reorder and rename columns: ``{source: target}`` or a list of names."""
    if isinstance(mapping, dict):
        return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])
    return df.select(*mapping)


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is set."""
    return df.where(F.col(column).isNotNull())


def filter_is_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is missing."""
    return df.where(F.col(column).isNull())


def filter_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose column equals the value exactly (case-sensitive); NULL never matches."""
    return df.where(F.col(column) == F.lit(value))


def filter_not_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose column differs from the value; NULL rows are dropped too."""
    return df.where(F.col(column) != F.lit(value))


def dedup_rows(df: DataFrame) -> DataFrame:
    """Distinct rows over all columns, NULLs comparing equal."""
    return df.distinct()


def distinct_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Distinct combinations of the columns, NULL included as a value."""
    return df.select(*columns).distinct()


def key_lookup(keys: DataFrame, rows: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join distinct keys to rows on equal columns; NULL equals nothing.

    With ``how='left'`` a key without a match (or with a NULL part) survives
    once with NULL row columns.
    """
    return keys.join(rows, on=on, how=how)


def counts_by(df: DataFrame, *columns: str, name: str = "n") -> DataFrame:
    """Row count per group, NULLs forming groups."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of a total order, numbered 1 to k.

    ``orderBy().limit()`` plans as a top-k per partition followed by a merge
    of at most ``k`` rows per partition, so no task ever sees all rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_name), *df.columns)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1 to k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= k)


def number_in_order(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Every row with its 1-based place in a total order, numbered without one big task.

    The rows are range-partitioned and sorted by ``order`` and checkpointed,
    which fixes each partition's rows and their order. A row's place is the
    number of rows in earlier partitions plus its place inside its own
    partition; the per-partition counts are one row per partition, so only
    they meet in one place.
    """
    ordered = df.orderBy(*order).checkpoint()
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn("_id", F.monotonically_increasing_id())
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    inside = F.col("_id") - F.shiftleft(F.col("_part").cast("long"), 33)
    numbered = tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + inside + 1).alias(name), *df.columns
    )
    return numbered
