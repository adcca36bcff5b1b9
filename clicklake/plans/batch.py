"""The batch jobs: build the lake, run the daily brand report, store partitioned tables.

Stored tables are written through Spark's commit protocol; a table counts as
stored only once its ``_SUCCESS`` marker exists. A rerun after a stop skips
the tables already committed and rewrites (overwriting) the ones that are
not, so a stopped run leaves nothing a reader would take for a table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from clicklake.operators import lake
from clicklake.operators import quality as q
from clicklake.operators.relational import project_columns
from clicklake.operators.summary import SUMMARY_KEYS, daily_summary_exact, to_double
from clicklake.plans.lake_sql import CALENDAR_SQL, DEFAULT_BRAND_SQL, EVENTS_SQL, PRODUCTS_SQL, USERS_SQL, summary_sql
from clicklake.session import work_dir
from clicklake.sources.files import (
    is_committed,
    read_committed,
    scan_csv,
    scan_parquet,
    scan_partitioned,
    sink_csv,
    sink_csv_single,
    sink_parquet,
    sink_parquet_partitioned,
)
from clicklake.sources.tables import RAW_COLUMNS, configured_checks, raw_events, report_target, report_targets

LAKE_TABLES = ("product", "event", "user")

SUMMARY_SCHEMA = StructType(
    [
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
        StructField("event_type", StringType()),
        StructField("brand", StringType()),
        StructField("category_micro", StringType()),
        StructField("total_sum", DoubleType()),
    ]
)


def lake_builders(raw: DataFrame) -> dict[str, DataFrame]:
    """The product, event and user tables built from the raw log, by name."""
    return {
        "product": lake.product_table(raw),
        "event": lake.event_table(raw),
        "user": lake.user_session_table(raw),
    }


def table_folder(out_root: str, table: str) -> str:
    """The folder of one stored table under an output root."""
    return f"{out_root.rstrip('/')}/{table}"


def write_lake(raw: DataFrame, out_root: str, resume: bool = False) -> list[str]:
    """Store the product, event and user tables under ``out_root``.

    Each table is one overwrite. The raw log is Parquet, so each build scans
    only the columns it needs instead of caching the whole log. With
    ``resume`` a table whose write already committed is skipped and one
    without a commit marker (a stopped write) is written again; returns the
    tables written in this run.
    """
    spark = raw.sparkSession
    written = []
    for name, df in lake_builders(raw).items():
        path = table_folder(out_root, name)
        if resume and is_committed(spark, path):
            continue
        sink_parquet(df, path)
        written.append(name)
    return written


def stored_lake(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    """The committed lake tables under ``out_root``."""
    return {name: read_committed(spark, table_folder(out_root, name)) for name in LAKE_TABLES}


def lake_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_count, column_count of each stored table."""
    return q.table_shape(tables)


def build_lake(spark: SparkSession, root: str, out_root: str | None = None, resume: bool = False) -> DataFrame:
    """Read the raw log, store the three lake tables and report their stored sizes."""
    out_root = out_root or work_dir(spark, "lake")
    write_lake(raw_events(spark, root), out_root, resume=resume)
    return lake_sizes(stored_lake(spark, out_root))


def resume_lake_build(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Finish a lake build that was stopped part way, writing only unfinished tables."""
    return build_lake(spark, root, out_root, resume=True)


@dataclass
class BrandReport:
    """Outcome of one daily brand report run."""

    summary: DataFrame
    checks: DataFrame
    output: str


def read_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    """A saved summary read back by header name with typed columns."""
    text = scan_csv(spark, path, [f.name for f in SUMMARY_SCHEMA.fields], empty_is_null=False, line_breaks=True)
    return text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in SUMMARY_SCHEMA.fields])


def run_brand_report(
    spark: SparkSession, root: str, out_root: str | None = None, brand: str | None = None
) -> BrandReport:
    """The daily job: raw log to lake, checks, one brand's summary saved as one CSV file.

    Quality checks run on the stored tables and on the summary; failed
    verdicts are stored beside the summary and never stop the job.
    """
    out_root = out_root or work_dir(spark, "brand-report")
    field, value = ("brand", brand) if brand is not None else report_target(spark, root)
    write_lake(raw_events(spark, root), out_root)
    tables = stored_lake(spark, out_root)
    summary = to_double(
        daily_summary_exact(tables["product"], tables["event"], F.col(field) == F.lit(value)).select(
            *SUMMARY_KEYS, "total_sum"
        ),
        "total_sum",
    )
    summary_path = table_folder(out_root, "summary")
    sink_csv_single(summary, summary_path)
    saved = read_summary_csv(spark, summary_path)
    checks = q.quality_report({**tables, "summary": saved}, configured_checks(spark, root))
    checks_path = table_folder(out_root, "checks")
    sink_parquet(checks, checks_path)
    return BrandReport(saved, scan_parquet(spark, checks_path), summary_path)


def brand_report_run(spark: SparkSession, root: str) -> DataFrame:
    """The flagship report's saved summary, as read back from its CSV file."""
    return run_brand_report(spark, root).summary


def multi_brand_summary(products: DataFrame, events: DataFrame, targets: DataFrame) -> DataFrame:
    """Daily summaries for every report target in one pass, tagged with report_name.

    The settings table is a handful of rows, so it is broadcast to the
    product rows; every report shares one event aggregation and one join.
    Without targets there are no rows.
    """
    fields = [r["target_field"] for r in targets.select("target_field").distinct().collect()]
    tagged = None if fields else products.where(F.lit(False)).withColumn("report_name", F.lit(None).cast("string"))
    for field in fields:
        t = F.broadcast(targets.where(F.col("target_field") == F.lit(field)))
        part = products.join(t, products[field] == t["target_value"]).select("report_name", *products.columns)
        tagged = part if tagged is None else tagged.unionByName(part)
    out = daily_summary_exact(tagged, events, extra_keys=["report_name"], selective=True)
    return to_double(out.select("report_name", *SUMMARY_KEYS, "total_sum"), "total_sum")


def multi_brand_report_run(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Every configured report's summary, stored as one folder per report_name."""
    out_root = out_root or work_dir(spark, "multi-brand")
    raw = raw_events(spark, root)
    summary = multi_brand_summary(lake.product_table(raw), lake.event_table(raw), report_targets(spark, root))
    path = table_folder(out_root, "summaries")
    sink_parquet_partitioned(summary, path, ["report_name"])
    schema = StructType([StructField("report_name", StringType()), *SUMMARY_SCHEMA.fields])
    return project_columns(scan_partitioned(spark, path, schema=schema), ["report_name", *SUMMARY_KEYS, "total_sum"])


def events_by_day_store(spark: SparkSession, root: str, date: str = "2023-11-15", out_root: str | None = None) -> DataFrame:
    """Store the dated event table partitioned by year, month, day; read one day back."""
    out_root = out_root or work_dir(spark, "events-by-day")
    cal = lake.event_calendar(lake.event_table(raw_events(spark, root)))
    path = table_folder(out_root, "event_calendar")
    sink_parquet_partitioned(cal, path, ["year", "month", "day"], spread_by=["event_time", "product_id"])
    y, m, d = (int(x) for x in date.split("-"))
    on_day = (F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d)
    return project_columns(scan_partitioned(spark, path, on_day, cal.schema), lake.CALENDAR_COLUMNS)


def brand_partitioned_products(spark: SparkSession, root: str, brand: str | None = None, out_root: str | None = None) -> DataFrame:
    """Store the product table partitioned by brand and read one brand's partition back."""
    out_root = out_root or work_dir(spark, "products-by-brand")
    if brand is None:
        _, brand = report_target(spark, root)
    products = lake.product_table(raw_events(spark, root))
    path = table_folder(out_root, "product")
    sink_parquet_partitioned(products, path, ["brand"], spread_by=["product_id"])
    of_brand = scan_partitioned(spark, path, F.col("brand") == F.lit(brand), products.schema)
    return project_columns(of_brand, lake.PRODUCT_COLUMNS)


def raw_log_csv_roundtrip(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Export the raw log as headed CSV and read it back by header name."""
    out_root = out_root or work_dir(spark, "raw-csv")
    path = table_folder(out_root, "raw")
    sink_csv(raw_events(spark, root), path)
    return scan_csv(spark, path, RAW_COLUMNS, line_breaks=True)


def summary_sql_reports(spark: SparkSession, root: str, event_type: str = "view") -> DataFrame:
    """Category reports in SQL over named tables: the lake and the saved summary.

    The lake tables and the typed read-back of the saved CSV summary are
    registered as temporary views, and the report is one SQL statement with
    the grand total as an uncorrelated scalar subquery.
    """
    report = run_brand_report(spark, root)
    out_root = report.output.rsplit("/", 1)[0]
    for name, df in stored_lake(spark, out_root).items():
        df.createOrReplaceTempView(name)
    report.summary.createOrReplaceTempView("summary")
    return spark.sql(SUMMARY_REPORT_STATEMENT, args={"event_type": event_type})


# The report as Spark SQL over the registered views; sums are exact decimals.
SUMMARY_REPORT_STATEMENT = """
SELECT category_micro,
       CAST(sum(CAST(total_sum AS DECIMAL(28,8))) AS DOUBLE) AS total,
       CAST(sum(CAST(total_sum AS DECIMAL(28,8))) AS DOUBLE) / count(total_sum) AS average,
       try_divide(CAST(sum(CAST(total_sum AS DECIMAL(28,8))) AS DOUBLE),
                  nullif((SELECT CAST(sum(CAST(total_sum AS DECIMAL(28,8))) AS DOUBLE)
                          FROM summary WHERE event_type = :event_type), 0.0)) AS share,
       stddev_samp(total_sum) AS stddev
FROM summary
WHERE event_type = :event_type
GROUP BY category_micro
"""

_BRAND_SUMMARY = summary_sql(f"brand = {DEFAULT_BRAND_SQL}")

BUILD_LAKE_SQL = f"""
SELECT 'product' AS table_name, count(*) AS row_count, 5 AS column_count FROM ({PRODUCTS_SQL}) p
UNION ALL SELECT 'event', count(*), 4 FROM ({EVENTS_SQL}) e
UNION ALL SELECT 'user', count(*), 2 FROM ({USERS_SQL}) u
"""

RESUME_AFTER_STOP_SQL = BUILD_LAKE_SQL

EVENTS_BY_DAY_STORE_SQL = f"SELECT * FROM ({CALENDAR_SQL}) c WHERE year = 2023 AND month = 11 AND day = 15"

BRAND_PARTITIONED_PRODUCTS_SQL = f"SELECT * FROM ({PRODUCTS_SQL}) p WHERE brand = {DEFAULT_BRAND_SQL}"

RAW_LOG_CSV_ROUNDTRIP_SQL = "SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in RAW_COLUMNS) + " FROM shop_events"

BRAND_REPORT_RUN_SQL = _BRAND_SUMMARY

MULTI_BRAND_REPORT_RUN_SQL = f"""
SELECT t.report_name, s.year, s.month, s.day, s.event_type, s.brand, s.category_micro, s.total_sum
FROM report_targets t JOIN ({summary_sql()}) s ON t.target_field = 'brand' AND s.brand = t.target_value
"""

SUMMARY_SQL_REPORTS_SQL = f"""
SELECT category_micro,
       CAST(sum(CAST(total_sum AS DECIMAL(28,8))) AS DOUBLE) AS total,
       CAST(sum(CAST(total_sum AS DECIMAL(28,8))) AS DOUBLE) / count(total_sum) AS average,
       CASE WHEN (SELECT sum(total_sum) FROM ({_BRAND_SUMMARY}) g WHERE event_type = 'view') <> 0 THEN
         CAST(sum(CAST(total_sum AS DECIMAL(28,8))) AS DOUBLE)
         / CAST((SELECT sum(CAST(total_sum AS DECIMAL(28,8))) FROM ({_BRAND_SUMMARY}) g2 WHERE event_type = 'view') AS DOUBLE)
       END AS share,
       stddev_samp(total_sum) AS stddev
FROM ({_BRAND_SUMMARY}) s WHERE event_type = 'view' GROUP BY category_micro
"""
