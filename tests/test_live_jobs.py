"""Live visits and purchase attribution over files that land one by one; all rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clicklake.operators.lake import merged_events
from clicklake.operators.visits import gap_visits
from clicklake.sources.tables import RAW_COLUMNS
from clicklake.streaming import attribution, visits

SCHEMA = ", ".join(f"{c} string" for c in RAW_COLUMNS)


def row(day, clock, kind="view", product="p1", user="u1", session="s1", price="1.00"):
    return (f"2023-11-{day:02} {clock} UTC", kind, product, "c", None, None, price, user, session)


def land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def utc(day, clock):
    return int(dt.datetime.fromisoformat(f"2023-11-{day:02} {clock}+00:00").timestamp())


BATCHES = [
    [row(10, "10:00:00"), row(10, "10:40:00", "cart"), row(10, "10:00:00", price="1.0"), row(10, "23:50:00", user=None)],
    [row(14, "09:00:00"), row(14, "09:00:00", user="u2"), row(11, "00:10:00", user=None, session=None)],
    # Late rows: one bridges two stored visits, one repeats a stored event, one opens a visit long ago.
    [row(10, "10:20:00", session="s2"), row(10, "10:40:00", "cart"), row(2, "08:00:00"), row(14, "09:30:00", session=None)],
    [("nonsense", "view", "p1", None, None, None, None, "u1", "s1")],
]


@pytest.mark.parametrize("horizon", [3600, 3 * 86400, 10**9])
def test_visits_do_not_depend_on_the_horizon(spark, tmp_path, horizon):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for rows in BATCHES:  # the job stops after each landing and goes on from its checkpoint
        land(spark, source, rows)
        got = visits.user_visits_bounded(spark, source, out, horizon)
    want = gap_visits(merged_events(spark.createDataFrame(sum(BATCHES, []), SCHEMA), price=False, labels=False))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
    first = got.where((F.col("user_id") == "u1") & (F.to_date("visit_start") == "2023-11-10")).first()
    assert (first["n_events"], first["n_site_sessions"]) == (3, 2)
    live = visits.live_parts(spark, out)
    assert live.where(F.col("last_t") < utc(14, "09:30:00") - horizon).count() == 0 and live.count() > 0


def test_late_views_correct_stored_purchases(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    run = lambda: {
        (r["event_time"][8:16], r["user_id"], r["product_id"], r["user_session"]): r["seconds_since_view"]
        for r in attribution.purchase_attribution(spark, source, out).collect()
    }
    buys = [row(10, "12:00:00", "purchase"), row(10, "12:00:00", "purchase", price="1.0"), row(10, "12:00:00", "purchase", product="p2")]
    land(spark, source, [*buys, row(10, "12:00:01"), row(10, "09:00:00", "purchase", user=None), row(10, "08:00:00", user=None)])
    mine, other, unknown = (("10 12:00", "u1", p, "s1") for p in ("p1", "p2", "p3"))
    nobody = ("10 09:00", None, "p1", "s1")
    assert run() == {mine: None, other: None, nobody: None}
    land(spark, source, [row(9, "12:00:00", session="s9"), row(10, "11:00:00", user="u2")])
    assert run() == {mine: 86400, other: None, nobody: None}
    land(spark, source, [row(10, "12:00:00", session=None), row(1, "12:00:00", product="p2"), row(10, "12:00:00", "purchase")])
    assert run() == {mine: 0, other: 9 * 86400, nobody: None}
    assert run() == {mine: 0, other: 9 * 86400, nobody: None} and unknown not in run()
