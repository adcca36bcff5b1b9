"""Visits rebuilt from each user's own activity: a new visit after a silent gap.

A visit starts at a user's first event and at every event more than ``gap``
seconds after the user's previous event; events with equal timestamps share
a visit. Events are first aggregated to time buckets as long as the gap: two
events of one bucket are always close enough to share a visit, so a bucket
needs no order inside. Only buckets are then put in order and linked, one row
per user and active half hour, however busy a user is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklake.functions import event_timestamp

GAP_SECONDS = 30 * 60


def event_seconds() -> Column:
    """Seconds since the epoch of ``event_time``, NULL where it can't be read."""
    return F.unix_seconds(event_timestamp("event_time"))


def visit_buckets(events: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """First and last time, number and sessions of each user's events per bucket of ``gap`` seconds.

    ``events`` needs user_id, user_session and event_time; those without a
    readable time are left out.
    """
    rows = events.select("user_id", "user_session", event_seconds().alias("t")).where(F.col("t").isNotNull())
    return rows.groupBy("user_id", F.floor(F.col("t") / gap).alias("bucket")).agg(
        F.min("t").alias("first_t"),
        F.max("t").alias("last_t"),
        F.count(F.lit(1)).alias("n_events"),
        F.collect_set("user_session").alias("sessions"),
    )


def linked_visits(buckets: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """One row per visit out of :func:`visit_buckets`: user_id, visit_start, visit_end, n_events, n_site_sessions."""
    order = Window.partitionBy("user_id").orderBy("bucket")
    silence = F.col("first_t") - F.lag("last_t").over(order)
    starts = buckets.withColumn("start", F.when(silence.isNull() | (silence > gap), F.col("first_t")))
    visits = starts.withColumn("start", F.max("start").over(order)).groupBy("user_id", "start")
    return visits.agg(
        F.timestamp_seconds(F.min("first_t")).alias("visit_start"),
        F.timestamp_seconds(F.max("last_t")).alias("visit_end"),
        F.sum("n_events").alias("n_events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("sessions")))).cast("long").alias("n_site_sessions"),
    ).drop("start")


def gap_visits(events: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """One row per visit of each user, from events that are merged over repeats."""
    return linked_visits(visit_buckets(events, gap), gap)
