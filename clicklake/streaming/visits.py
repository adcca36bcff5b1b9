"""Live visits with a horizon: recent activity is held live, older activity is stored.

What a user did in one session and one half hour is a *part* of a visit. Parts
know the events they hold, so two versions of a part merge into one by union,
in any order and any number of times. That makes late rows simple: a row
inside the horizon joins its live part, an older one is stored as a part of its
own, and reading the visits merges what belongs together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.operators.visits import GAP_SECONDS, event_seconds, linked_visits
from clicklake.sources.files import is_committed
from clicklake.streaming.jobs import raw_event_stream, run_batches

HORIZON_SECONDS = 3 * 24 * 60 * 60
PART_KEY = ["user_id", "user_session", "bucket"]
PARTS = "user_id string, user_session string, bucket long, first_t long, last_t long, events array<long>"


def visit_parts(rows: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """The parts of visits that raw rows make up; repeated rows count once, rows without a time are left out."""
    text = lambda c: F.coalesce(c, F.lit("\0"))
    event = F.xxhash64("event_time", text(F.col("event_type")), text(F.col("product_id")))
    timed = rows.select("user_id", "user_session", event_seconds().alias("t"), event.alias("event")).where(F.col("t").isNotNull())
    return timed.groupBy("user_id", "user_session", F.floor(F.col("t") / gap).alias("bucket")).agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.collect_set("event").alias("events")
    )


def merged_parts(parts: DataFrame) -> DataFrame:
    """One row per part, whatever number of versions there is of it."""
    return parts.groupBy(*PART_KEY).agg(
        F.min("first_t").alias("first_t"),
        F.max("last_t").alias("last_t"),
        F.array_distinct(F.flatten(F.collect_list("events"))).alias("events"),
    )


def live_parts(spark: SparkSession, out_root: str) -> DataFrame:
    """The parts held live after the latest batch: those within the horizon of the latest time seen."""
    live = spark.read.schema(f"{PARTS}, batch_id long").parquet(f"{out_root}/live")
    latest = live.agg(F.max("batch_id")).first()[0]
    return live.where(F.col("batch_id") == latest).drop("batch_id")


def current_visits(spark: SparkSession, out_root: str) -> DataFrame:
    """All visits so far, from stored and live parts."""
    stored = spark.read.schema(PARTS).parquet(f"{out_root}/stored").drop("batch_id")
    parts = merged_parts(stored.unionByName(live_parts(spark, out_root)))
    buckets = parts.groupBy("user_id", "bucket").agg(
        F.min("first_t").alias("first_t"),
        F.max("last_t").alias("last_t"),
        F.sum(F.size("events")).alias("n_events"),
        F.collect_set("user_session").alias("sessions"),
    )
    return linked_visits(buckets)


def user_visits_bounded(
    spark: SparkSession, source: str, out_root: str, horizon: int = HORIZON_SECONDS, files_per_trigger: int | None = None
) -> DataFrame:
    """Visits per user kept current as rows arrive, with live state for the last ``horizon`` seconds only.

    Each batch merges its recent rows into the live parts, writes the new live
    parts to a folder of its own, and stores the parts that have left the
    horizon together with late rows. A row that comes after its visit was
    stored still opens, extends or joins visits, so the result doesn't depend
    on the horizon. A batch that is tried again replaces its own folders.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        parts = visit_parts(batch)
        before = f"{out_root}/live/batch_id={batch_id - 1}"
        if is_committed(session, before):
            parts = parts.unionByName(session.read.schema(PARTS).parquet(before))
        parts = merged_parts(parts).persist()
        latest = parts.agg(F.max("last_t")).first()[0]
        recent = F.col("last_t") >= F.lit((latest or 0) - horizon)
        parts.where(recent).write.mode("overwrite").parquet(f"{out_root}/live/batch_id={batch_id}")
        parts.where(~recent).write.mode("overwrite").parquet(f"{out_root}/stored/batch_id={batch_id}")
        parts.unpersist()

    run_batches(raw_event_stream(spark, source, files_per_trigger), write, f"{out_root}/_checkpoints/visits")
    return current_visits(spark, out_root)
