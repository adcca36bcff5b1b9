"""The physical plans are the ones intended: pruned scans, pushed filters, no self-joins."""

import contextlib
import io

from clicklake.operators import lake
from clicklake.operators.summary import daily_summary
from clicklake.plans import batch
from clicklake.sources.tables import raw_events


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_lake_builders_scan_once_without_joins(spark, small_root):
    raw = raw_events(spark, small_root)
    for df, absent in (
        (lake.product_table(raw), ["event_time", "user_id", "user_session"]),
        (lake.event_table(raw), ["price", "brand", "user_id"]),
        (lake.user_session_table(raw), ["price", "product_id", "event_time"]),
    ):
        plan = plan_of(df)
        assert "Join" not in plan
        assert sum(line.startswith("(") and "Scan parquet" in line for line in plan.splitlines()) == 1
        schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
        assert not any(c in schema for c in absent), schema


def test_not_null_filters_reach_the_scan(spark, small_root):
    plan = plan_of(lake.event_table(raw_events(spark, small_root)))
    assert "PushedFilters: [IsNotNull(product_id)]" in plan


def test_brand_summary_prefilters_events_with_broadcast_ids(spark, small_root):
    raw = raw_events(spark, small_root)
    plan = plan_of(daily_summary(lake.product_table(raw), lake.event_table(raw), "korvana"))
    assert "LeftSemi" in plan and "BroadcastExchange" in plan
    semi = plan.index("BroadcastHashJoin LeftSemi")
    dedup = plan.index("HashAggregate", semi)
    assert semi < dedup


def test_partition_filters_prune_folders(spark, small_root):
    day = batch.events_by_day_store(spark, small_root)
    plan = plan_of(day)
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    brand = batch.brand_partitioned_products(spark, small_root)
    assert "PartitionFilters: [isnotnull(brand" in plan_of(brand)


def test_merge_reads_only_the_incoming_dates(spark, small_root, tmp_path):
    from clicklake.operators import lake
    from clicklake.plans import drops
    from clicklake.sources.tables import log_lines

    path = str(tmp_path / "event")
    drops.store_dated_events(lake.event_table(raw_events(spark, small_root)), path)
    ingested = drops.ingest_drops(log_lines(spark, small_root), str(tmp_path / "drops"))
    fresh = lake.event_calendar(lake.event_table(drops.drop_rows_as_raw(ingested.good(spark))))
    cond = drops._dates_filter(fresh.select("year", "month", "day").distinct())
    plan = plan_of(spark.read.parquet(path).where(cond))
    assert "PartitionFilters: [" in plan and "(month#" in plan
