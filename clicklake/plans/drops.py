"""Jobs over the December CSV drops: ingest, quarantine, merge into the lake, refresh.

The drops are parsed once per run into one table partitioned by outcome
(``good`` rows and ``quarantine`` lines), so one pass both ingests and
quarantines. Merging into the lake's event table rewrites only the event
date partitions that gain rows, with dynamic partition overwrite; untouched
partitions keep their files, and a rerun with the same drops finds nothing
new and writes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from clicklake.functions import event_date
from clicklake.operators import lake
from clicklake.operators.summary import daily_summary
from clicklake.session import work_dir
from clicklake.sources import csv_drops
from clicklake.sources.files import scan_parquet, sink_parquet
from clicklake.sources.tables import RAW_COLUMNS, log_lines, raw_events

_DATE_PARTS = ["year", "month", "day"]
STORED_DROPS = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("reason", StringType()),
        *[StructField(c, StringType()) for c in RAW_COLUMNS],
        StructField("outcome", StringType()),
    ]
)


@dataclass
class IngestedDrops:
    """Where one ingest run stored the drops: good rows and quarantined lines."""

    root: str

    def _outcome(self, spark: SparkSession, outcome: str) -> DataFrame:
        stored = spark.read.schema(STORED_DROPS).parquet(self.root)
        return stored.where(F.col("outcome") == F.lit(outcome))

    def good(self, spark: SparkSession) -> DataFrame:
        return self._outcome(spark, "good").select(*csv_drops.GOOD_COLUMNS)

    def bad(self, spark: SparkSession) -> DataFrame:
        return self._outcome(spark, "quarantine").select(*csv_drops.BAD_COLUMNS)


def ingest_drops(lines: DataFrame, out_root: str) -> IngestedDrops:
    """Parse drop lines once; store good rows as a raw-log table and bad lines in quarantine.

    One write partitioned by outcome produces both tables: ``outcome=good``
    holds the parsed rows (the line text is dropped) and
    ``outcome=quarantine`` the untouched lines with their reason.
    """
    classified = csv_drops.classify_lines(lines)
    good = F.col("reason").isNull()
    stored = classified.select(
        "file_name",
        "line_no",
        F.when(~good, F.col("line")).alias("line"),
        "reason",
        *RAW_COLUMNS,
        F.when(good, F.lit("good")).otherwise(F.lit("quarantine")).alias("outcome"),
    )
    stored.write.mode("overwrite").partitionBy("outcome").parquet(out_root)
    return IngestedDrops(out_root)


def _ingested(spark: SparkSession, root: str) -> IngestedDrops:
    return ingest_drops(log_lines(spark, root), work_dir(spark, "drops"))


def ingest_csv_drops(spark: SparkSession, root: str) -> DataFrame:
    """The drops' good lines as raw log rows, with file_name and line_no."""
    return _ingested(spark, root).good(spark)


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every drop line that cannot become a raw log row, with the reason."""
    return _ingested(spark, root).bad(spark)


def late_drop_rows(spark: SparkSession, root: str) -> DataFrame:
    """Good drop rows whose event date is earlier than their file's date."""
    good = _ingested(spark, root).good(spark)
    rows = good.select(
        "file_name",
        "line_no",
        "event_time",
        event_date("event_time").alias("event_date"),
        csv_drops.file_date(F.col("file_name")).alias("file_date"),
    )
    return rows.where(F.col("event_date") < F.col("file_date")).withColumn(
        "days_late", F.datediff("file_date", "event_date").cast("int")
    )


def load_audit(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """What became of every line of each drop file that is loaded on top of the ``raw`` log.

    A file's ``data_lines`` are ``quarantined``, have ``no_product``, hold
    ``known_events`` that the log or an earlier good line (by file name, then
    line number) has already, or hold ``new_events``. One aggregation over the
    log and the drops finds where each event was seen first.
    """
    classified = csv_drops.classify_lines(lines).withColumn("good", F.col("reason").isNull())
    useful = classified.where(F.col("good") & F.col("product_id").isNotNull())
    place = F.struct("file_name", "line_no")
    seen = raw.where(F.col("product_id").isNotNull()).select(*lake.EVENT_COLUMNS, F.lit(0).alias("drop"), F.lit(None).cast("struct<file_name:string,line_no:bigint>").alias("place"))
    seen = seen.unionByName(useful.select(*lake.EVENT_COLUMNS, F.lit(1).alias("drop"), place.alias("place")))
    first = seen.groupBy(*lake.EVENT_COLUMNS).agg(F.min(F.struct("drop", "place")).alias("first")).where(F.col("first.drop") == 1)
    new = first.groupBy(F.col("first.place.file_name").alias("file_name")).agg(F.count(F.lit(1)).alias("new_events"))
    judged = classified.groupBy("file_name").agg(
        F.count_if(~F.col("good")).alias("quarantined"),
        F.count_if(F.col("good") & F.col("product_id").isNull()).alias("no_product"),
        F.count_if(F.col("good") & F.col("product_id").isNotNull()).alias("useful"),
    )
    files = lines.groupBy("file_name").agg(F.count_if(F.col("line_no") > 1).alias("data_lines"))
    counts = files.join(judged, "file_name", "left").join(new, "file_name", "left").na.fill(0)
    known = (F.col("useful") - F.col("new_events")).alias("known_events")
    return counts.select("file_name", "data_lines", "quarantined", "no_product", known, "new_events")


def drop_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Account for every line of the CSV drops, file by file, so that no event is lost or counted twice unnoticed."""
    return load_audit(raw_events(spark, root), log_lines(spark, root))


def store_dated_events(events: DataFrame, path: str) -> None:
    """Store an event table partitioned by its event date (year, month, day)."""
    cal = lake.event_calendar(events)
    cal.repartitionByRange(*_DATE_PARTS, "event_time").write.mode("overwrite").partitionBy(*_DATE_PARTS).parquet(path)


def read_dated_events(spark: SparkSession, path: str) -> DataFrame:
    """The event table's four columns from a date-partitioned store."""
    return scan_parquet(spark, path).select(*lake.EVENT_COLUMNS)


def _date_key() -> Column:
    """One text for the partition columns of a date; missing parts stay apart from others."""
    return F.concat_ws("-", *[F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in _DATE_PARTS])


def _dates_filter(dates: DataFrame) -> Column:
    """A partition filter matching exactly the given (year, month, day) rows, one for each date at most."""
    return _date_key().isin([r["key"] for r in dates.select(_date_key().alias("key")).distinct().collect()])


def merge_events(spark: SparkSession, table_path: str, incoming: DataFrame) -> int:
    """Upsert incoming raw rows into a date-partitioned event table.

    Only the partitions of the dates the incoming rows carry are read: the
    dates become a partition filter, so a daily merge scans a few days of the
    lake, not all of it. Event tuples not yet stored count as new; the date
    partitions that receive them are rebuilt as stored rows plus new rows and
    replaced with dynamic partition overwrite. Returns the number of new
    events; 0 means nothing was written.
    """
    fresh = lake.event_calendar(lake.event_table(incoming)).checkpoint()
    stored = scan_parquet(spark, table_path)
    stored = stored.where(_dates_filter(fresh.select(*_DATE_PARTS)))
    keys = lake.EVENT_COLUMNS
    null_safe = [stored[c].eqNullSafe(fresh[c]) for c in keys]
    cond = null_safe[0]
    for c in null_safe[1:]:
        cond = cond & c
    new = fresh.join(stored, cond, "left_anti").checkpoint()
    n_new = new.count()
    if n_new == 0:
        return 0
    touched = new.select(*_DATE_PARTS).distinct()
    date_match = [stored[c].eqNullSafe(touched[c]) for c in _DATE_PARTS]
    kept = stored.join(touched, date_match[0] & date_match[1] & date_match[2], "left_semi")
    rebuilt = kept.select(*lake.CALENDAR_COLUMNS).unionByName(new.select(*lake.CALENDAR_COLUMNS)).checkpoint()
    (
        rebuilt.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*_DATE_PARTS)
        .parquet(table_path)
    )
    return n_new


def drop_rows_as_raw(good: DataFrame) -> DataFrame:
    """Parsed drop rows as raw log rows (the nine text columns)."""
    return good.select(*RAW_COLUMNS)


def merge_drops_into_lake(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The lake's event table after the December drops were merged into it."""
    out_root = out_root or work_dir(spark, "merge")
    path = f"{out_root}/event"
    store_dated_events(lake.event_table(raw_events(spark, root)), path)
    drops = ingest_drops(log_lines(spark, root), f"{out_root}/drops")
    merge_events(spark, path, drop_rows_as_raw(drops.good(spark)))
    return read_dated_events(spark, path)


def refreshed_raw(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """The raw log followed by the drops' good rows, ingested under ``out_root``."""
    drops = ingest_drops(log_lines(spark, root), f"{out_root}/drops")
    return raw_events(spark, root).unionByName(drop_rows_as_raw(drops.good(spark)))


def refresh_product_table(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The product table rebuilt over the raw log and the drops, stored over the old one."""
    out_root = out_root or work_dir(spark, "refresh-product")
    path = f"{out_root}/product"
    sink_parquet(lake.product_table(refreshed_raw(spark, root, out_root)), path)
    return scan_parquet(spark, path)


def refresh_summary_after_merge(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The all-brand daily summary recomputed over the merged lake, stored over the old one.

    A new price of a product adds a product row, which changes that
    product's totals on every earlier day, so every day is recomputed.
    """
    out_root = out_root or work_dir(spark, "refresh-summary")
    raw = refreshed_raw(spark, root, out_root)
    product_path, event_path = f"{out_root}/product", f"{out_root}/event"
    sink_parquet(lake.product_table(raw), product_path)
    sink_parquet(lake.event_table(raw), event_path)
    summary = daily_summary(scan_parquet(spark, product_path), scan_parquet(spark, event_path))
    path = f"{out_root}/summary"
    sink_parquet(summary, path)
    return scan_parquet(spark, path)
