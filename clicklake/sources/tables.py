"""Named input tables of the shop's data folder.

A data folder holds one Parquet table per name (``<root>/<name>.parquet``):
the raw event log ``shop_events``, the CSV drop lines ``log_lines`` and two
small settings tables, ``report_targets`` and ``check_keys``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The raw log's nine text columns, in the file's order.
RAW_COLUMNS = [
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
]

# The flagship report: its settings row names the brand it covers.
DEFAULT_REPORT = "korvana_daily"


def table_path(root: str, name: str) -> str:
    """Where a named table lives under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A named Parquet table of a data folder."""
    return spark.read.parquet(table_path(root, name))


def raw_events(spark: SparkSession, root: str) -> DataFrame:
    """The raw log, its nine columns bound by name and kept as text."""
    df = read_table(spark, root, "shop_events")
    return df.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS])


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    """The CSV drop files as (file_name, line_no, line) rows."""
    return read_table(spark, root, "log_lines").select("file_name", "line_no", "line")


def report_targets(spark: SparkSession, root: str) -> DataFrame:
    """The reports to produce: name, product column and value to match."""
    return read_table(spark, root, "report_targets").select(
        "report_name", "target_field", "target_value"
    )


def check_keys(spark: SparkSession, root: str) -> DataFrame:
    """The quality checks to run: name, table, label and key columns."""
    return read_table(spark, root, "check_keys").select(
        "check_name", "table_name", "check_label", "key_columns"
    )


def report_target(spark: SparkSession, root: str, report_name: str = DEFAULT_REPORT) -> tuple[str, str]:
    """The (field, value) a configured report filters products on.

    Settings tables hold a handful of rows and do not grow, so reading one
    row to Spark's driver is a lookup, not data movement.
    """
    row = (
        report_targets(spark, root)
        .where(F.col("report_name") == F.lit(report_name))
        .select("target_field", "target_value")
        .first()
    )
    if row is None:
        raise ValueError(f"no report named {report_name!r} in report_targets")
    return row["target_field"], row["target_value"]


def default_brand(spark: SparkSession, root: str) -> str:
    """The brand the flagship report is configured for."""
    field, value = report_target(spark, root)
    if field != "brand":
        raise ValueError(f"the default report filters on {field!r}, not brand")
    return value


def configured_checks(spark: SparkSession, root: str) -> list[tuple[str, str, list[str]]]:
    """(check_name, table_name, key_columns) of the check_keys settings table.

    The settings table holds a handful of rows and does not grow; each check
    it names becomes one aggregation.
    """
    rows = check_keys(spark, root).orderBy("check_name").collect()
    return [(r["check_name"], r["table_name"], list(r["key_columns"])) for r in rows]
