"""Profiling and quality-check jobs over the raw log and the lake's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.functions import event_date, price_decimal
from clicklake.operators import lake
from clicklake.operators import quality as q
from clicklake.plans import batch
from clicklake.plans.lake_sql import (
    EVENT_DATE_SQL,
    EVENTS_SQL,
    PRICE_DECIMAL_SQL,
    PRODUCTS_SQL,
    USERS_SQL,
    DEFAULT_BRAND_SQL,
    summary_sql,
)
from clicklake.session import work_dir
from clicklake.sources.tables import RAW_COLUMNS, configured_checks, raw_events


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of the raw log and of the product and event tables."""
    raw = raw_events(spark, root)
    return q.table_shape({"raw": raw, "product": lake.product_table(raw), "event": lake.event_table(raw)})


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the product table's five columns."""
    return q.column_profile(lake.product_table(raw_events(spark, root)))


def raw_log_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the raw log: size, NULLs and distinct values per column."""
    return q.column_profile(raw_events(spark, root), with_row_count=True)


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Fast profile of the raw log's columns: exact NULL counts and estimated distinct counts."""
    return q.approx_column_profile(raw_events(spark, root))


def _stored_lake(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The lake tables written once to a fresh work folder and read back.

    A table checked on several keys is then deduplicated once, not once per
    check.
    """
    out_root = work_dir(spark, "checked-lake")
    batch.write_lake(raw_events(spark, root), out_root)
    return batch.stored_lake(spark, out_root)


def check_not_empty(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each stored lake table, passing when there is at least one."""
    tables = _stored_lake(spark, root)
    return q.table_shape(tables).select(
        "table_name", F.col("row_count").alias("observed"), (F.col("row_count") > 0).alias("passed")
    )


def check_unique_key(spark: SparkSession, root: str) -> DataFrame:
    """Repeated key values per configured check of the stored product, event and user tables; no rows without checks."""
    tables = _stored_lake(spark, root)
    out = spark.createDataFrame([], q.KEY_CHECKS)
    for name, table, keys in configured_checks(spark, root):
        if table in tables:
            out = out.unionByName(q.unique_key_check(name, table, tables[table], keys))
    return out


def quality_report(spark: SparkSession, root: str, brand: str | None = None) -> DataFrame:
    """All configured checks on the stored lake and the saved brand summary, as rows."""
    return batch.run_brand_report(spark, root, brand=brand).checks


def null_rate_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Rows per event date and how many lack brand, category, product, session or price.

    Rows are first counted per distinct row (all nine columns) and date, so
    repeats fall out of the same aggregation that counts everything else.
    """
    raw = raw_events(spark, root).withColumn("event_date", event_date("event_time"))
    per_row = raw.groupBy("event_date", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("c"))

    def nulls(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("c"))), F.lit(0)).cast("bigint")

    return per_row.groupBy("event_date").agg(
        F.sum("c").cast("bigint").alias("n_rows"),
        nulls(F.col("brand").isNull()).alias("null_brand"),
        nulls(F.col("category_code").isNull()).alias("null_category_code"),
        nulls(F.col("product_id").isNull()).alias("null_product_id"),
        nulls(F.col("user_session").isNull()).alias("null_session"),
        nulls(price_decimal("price").isNull()).alias("bad_price"),
        (F.sum("c") - F.count(F.lit(1))).cast("bigint").alias("repeat_rows"),
    )


TABLE_SHAPE_SQL = f"""
SELECT 'raw' AS table_name, count(*) AS row_count, 9 AS column_count FROM shop_events
UNION ALL SELECT 'product', count(*), 5 FROM ({PRODUCTS_SQL}) p
UNION ALL SELECT 'event', count(*), 4 FROM ({EVENTS_SQL}) e
"""


def _profile_sql(source: str, columns: list[tuple[str, str]], with_rows: bool) -> str:
    parts = []
    for c, t in columns:
        rows = "count(*) AS row_count, " if with_rows else ""
        parts.append(
            f"SELECT '{c}' AS column_name, '{t}' AS data_type, {rows}"
            f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
            f"count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS distinct_count "
            f"FROM ({source}) s"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _profile_sql(
    PRODUCTS_SQL,
    [("product_id", "string"), ("category_id", "string"), ("category_code", "string"), ("brand", "string"), ("price", "double")],
    False,
)

RAW_LOG_PROFILE_SQL = _profile_sql("SELECT * FROM shop_events", [(c, "string") for c in RAW_COLUMNS], True)

CHECK_NOT_EMPTY_SQL = f"""
SELECT 'product' AS table_name, count(*) AS observed, count(*) > 0 AS passed FROM ({PRODUCTS_SQL}) p
UNION ALL SELECT 'event', count(*), count(*) > 0 FROM ({EVENTS_SQL}) e
UNION ALL SELECT 'user', count(*), count(*) > 0 FROM ({USERS_SQL}) u
"""


def _repeats_sql(table: str, source: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    key_list = "[" + ", ".join(f"'{x}'" for x in keys) + "]"
    return (
        f"SELECT '{table}' AS t, {key_list} AS k, count(*) AS observed FROM "
        f"(SELECT {k} FROM ({source}) s GROUP BY {k} HAVING count(*) > 1) r"
    )


_SUMMARY_KEYS = ["year", "month", "day", "event_type", "brand", "category_micro"]
_OBSERVED_SQL = "\nUNION ALL\n".join(
    [
        _repeats_sql("product", PRODUCTS_SQL, ["product_id"]),
        _repeats_sql("event", EVENTS_SQL, ["product_id"]),
        _repeats_sql("event", EVENTS_SQL, ["user_session"]),
        _repeats_sql("user", USERS_SQL, ["user_session"]),
        _repeats_sql("summary", summary_sql(f"brand = {DEFAULT_BRAND_SQL}"), _SUMMARY_KEYS),
    ]
)

CHECK_UNIQUE_KEY_SQL = f"""
SELECT c.check_name, c.table_name, c.key_columns, o.observed, o.observed = 0 AS passed
FROM check_keys c JOIN ({_OBSERVED_SQL}) o ON c.table_name = o.t AND c.key_columns = o.k
WHERE c.table_name IN ('product', 'event', 'user')
"""

QUALITY_REPORT_SQL = f"""
SELECT c.table_name, c.check_name, c.key_columns, o.observed, o.observed = 0 AS passed
FROM check_keys c JOIN ({_OBSERVED_SQL}) o ON c.table_name = o.t AND c.key_columns = o.k
UNION ALL
SELECT t, 'not_empty', CAST([] AS VARCHAR[]), n, n > 0 FROM (
  SELECT 'product' AS t, count(*) AS n FROM ({PRODUCTS_SQL}) p
  UNION ALL SELECT 'event', count(*) FROM ({EVENTS_SQL}) e
  UNION ALL SELECT 'user', count(*) FROM ({USERS_SQL}) u
  UNION ALL SELECT 'summary', count(*) FROM ({summary_sql(f"brand = {DEFAULT_BRAND_SQL}")}) s
) n WHERE t IN (SELECT table_name FROM check_keys)
"""

_RAW = ", ".join(RAW_COLUMNS)
NULL_RATE_BY_DAY_SQL = f"""
SELECT event_date, sum(c) AS n_rows,
       coalesce(sum(c) FILTER (WHERE brand IS NULL), 0) AS null_brand,
       coalesce(sum(c) FILTER (WHERE category_code IS NULL), 0) AS null_category_code,
       coalesce(sum(c) FILTER (WHERE product_id IS NULL), 0) AS null_product_id,
       coalesce(sum(c) FILTER (WHERE user_session IS NULL), 0) AS null_session,
       coalesce(sum(c) FILTER (WHERE {PRICE_DECIMAL_SQL.format(col='price')} IS NULL), 0) AS bad_price,
       sum(c) - count(*) AS repeat_rows
FROM (
  SELECT {EVENT_DATE_SQL.format(col='event_time')} AS event_date, {_RAW}, count(*) AS c
  FROM shop_events GROUP BY ALL
) r GROUP BY event_date
"""
