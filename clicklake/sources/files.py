"""File sources and sinks: CSV and Parquet tables, partitioned or not.

Writers overwrite their target folder through Spark's commit protocol, which
publishes a ``_SUCCESS`` marker only when every task has committed. Readers
of stored tables can require that marker (:func:`is_committed`), so a write
that was stopped half way is never read as a table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_csv(
    spark: SparkSession, path: str, columns: list[str] | None = None, empty_is_null: bool = True, line_breaks: bool = False
) -> DataFrame:
    """A headed CSV file or folder, every column as text, bound by header name.

    Empty fields read as NULL, or as empty texts with ``empty_is_null`` off,
    which suits tables without NULLs. A declared schema would bind by position, so
    columns are picked by name after reading instead. With ``line_breaks`` a
    quoted text may hold line breaks, as this library's own exports do; such
    files are read whole, one by a task, so they should be many.
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", line_breaks)
        .option("escape", '"')
    )
    if not empty_is_null:
        reader = reader.option("nullValue", "\\N").option("emptyValue", "")
    df = reader.csv(path)
    if columns is None:
        return df
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in columns])


def scan_parquet(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A stored table in any file format Spark reads (Parquet by default)."""
    return spark.read.format(fmt).load(path)


def scan_partitioned(
    spark: SparkSession, root: str, where: Column | None = None, schema: StructType | None = None
) -> DataFrame:
    """A partitioned table read from its root, so partition columns are kept.

    A predicate on partition columns prunes folders at planning time. With
    ``schema`` partition columns keep their types, which folder names don't
    tell, and an empty table can be read.
    """
    df = (spark.read.schema(schema) if schema else spark.read).parquet(root)
    return df if where is None else df.where(where)


def sink_parquet(df: DataFrame, path: str) -> None:
    """Overwrite a Parquet table."""
    df.write.mode("overwrite").parquet(path)


def sink_parquet_partitioned(
    df: DataFrame, path: str, columns: list[str], spread_by: list[str] | None = None
) -> None:
    """Overwrite a Parquet table partitioned by ``columns``.

    With ``spread_by`` rows are first range-partitioned on the partition
    columns followed by those finer columns: each task then holds a few
    neighbouring partition values, so folders get few files, and a hot
    value (a brand with a seventh of all rows) is split over several tasks
    by the finer columns instead of landing in one.
    """
    if spread_by:
        df = df.repartitionByRange(*[F.col(c) for c in [*columns, *spread_by]])
    df.write.mode("overwrite").partitionBy(*columns).parquet(path)


def _csv_writer(df: DataFrame):
    # Text is written exactly: no trimming of blanks, quotes doubled inside
    # quoted fields, fields holding commas or quotes quoted.
    return (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def sink_csv_single(df: DataFrame, path: str) -> None:
    """Overwrite a folder with one headed CSV part file.

    Meant for small results such as one brand's summary: the rows move to a
    single task only after all upstream work ran in parallel.
    """
    _csv_writer(df.repartition(1)).csv(path)


def sink_csv(df: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Overwrite a folder with headed CSV files, at least one per partition.

    No file gets more than ``rows_per_file`` rows, since files whose texts may
    hold line breaks are read whole.
    """
    _csv_writer(df).option("maxRecordsPerFile", rows_per_file).csv(path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds a completed write (its ``_SUCCESS`` marker)."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS")
    except AnalysisException:
        return False
    return True


def read_committed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored table, refusing a folder whose write never completed."""
    if not is_committed(spark, path):
        raise FileNotFoundError(f"no completed table at {path}")
    return scan_parquet(spark, path, fmt)
