"""Profiling and data-quality checks that return their findings as DataFrames.

Checks never raise on a failed verdict: a failure is a row with
``passed = false``. Each check is one aggregation per table, so checking a
table costs one scan of it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.operators.sketches import SKETCH_BITS
from pyspark.sql.types import ArrayType, StringType


KEY_CHECKS = "check_name string, table_name string, key_columns array<string>, observed long, passed boolean"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns of each named table: table_name, row_count, column_count."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
            )
            for name, df in tables.items()
        ]
    )


def column_profile(df: DataFrame, with_row_count: bool = False) -> DataFrame:
    """Per column: data_type, null_count and distinct_count (NULL one value when present).

    Columns are unpivoted to (column_name, value) pairs and counted per
    distinct pair with map-side partial aggregation, then per column. This
    avoids the row expansion of many exact distinct counts in one aggregate.
    Values are compared as text; doubles turn into their shortest text, so
    equal doubles compare equal and different ones differ.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    pairs = as_text.unpivot([], df.columns, "column_name", "value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("rows").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("null_count"),
        F.count(F.lit(1)).alias("distinct_count"),
    )
    names = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(types[c]))])
    cols = [
        "column_name",
        names[F.col("column_name")].alias("data_type"),
        *(["row_count"] if with_row_count else []),
        F.col("null_count").cast("bigint").alias("null_count"),
        "distinct_count",
    ]
    return per_column.select(*cols)


def approx_column_profile(df: DataFrame) -> DataFrame:
    """Per column: row_count, exact null_count and an estimated distinct count, in one pass over the rows.

    Columns are unpivoted to (column_name, value) and each column keeps one
    sketch, combined map-side. NULLs are not values.
    """
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    pairs = as_text.unpivot([], df.columns, "column_name", "value")
    distinct = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("value", F.lit(SKETCH_BITS))), F.lit(0)).cast("double")
    return pairs.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("value").isNull()).alias("null_count"),
        distinct.alias("distinct_estimate"),
    )


def row_count_check(name: str, df: DataFrame) -> DataFrame:
    """One row: table_name, observed row count, passed when above 0."""
    return df.agg(F.count(F.lit(1)).alias("observed")).select(
        F.lit(name).alias("table_name"), "observed", (F.col("observed") > 0).alias("passed")
    )


def repeated_key_count(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row, ``observed``: key combinations (NULL a value) found in more than one row."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .agg(F.count_if(F.col("rows") > 1).alias("observed"))
    )


def unique_key_check(check_name: str, table_name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: check_name, table_name, key_columns, observed, passed when 0."""
    key_array = F.array(*[F.lit(k) for k in keys]).cast(ArrayType(StringType()))
    return repeated_key_count(df, keys).select(
        F.lit(check_name).alias("check_name"),
        F.lit(table_name).alias("table_name"),
        key_array.alias("key_columns"),
        "observed",
        (F.col("observed") == 0).alias("passed"),
    )


def quality_report(tables: dict[str, DataFrame], checks: list[tuple[str, str, list[str]]]) -> DataFrame:
    """A 'not_empty' row per checked table and a 'unique_key' row per configured check.

    ``checks`` are (check_name, table_name, key_columns); checks naming a
    table that is not given are skipped. Columns: table_name, check_name,
    key_columns, observed, passed.
    """
    cols = ["table_name", "check_name", "key_columns", "observed", "passed"]
    named = [t for t in dict.fromkeys(t for _, t, _ in checks) if t in tables]
    empty_keys = F.array().cast(ArrayType(StringType()))
    frames = [
        row_count_check(t, tables[t]).select(
            "table_name", F.lit("not_empty").alias("check_name"), empty_keys.alias("key_columns"), "observed", "passed"
        )
        for t in named
    ]
    frames += [
        unique_key_check(name, table, tables[table], keys).select(*cols)
        for name, table, keys in checks
        if table in tables
    ]
    if not frames:
        return next(iter(tables.values())).sparkSession.createDataFrame([], KEY_CHECKS).select(*cols)
    return _union(frames)
