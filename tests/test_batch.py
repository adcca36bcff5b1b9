import os

import pytest

from clicklake.plans import batch
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (batch.build_lake, batch.BUILD_LAKE_SQL),
    (batch.brand_report_run, batch.BRAND_REPORT_RUN_SQL),
    (batch.multi_brand_report_run, batch.MULTI_BRAND_REPORT_RUN_SQL),
    (batch.events_by_day_store, batch.EVENTS_BY_DAY_STORE_SQL),
    (batch.brand_partitioned_products, batch.BRAND_PARTITIONED_PRODUCTS_SQL),
    (batch.raw_log_csv_roundtrip, batch.RAW_LOG_CSV_ROUNDTRIP_SQL),
    (batch.summary_sql_reports, batch.SUMMARY_SQL_REPORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, mid_root, job, sql):
    assert_same_rows(rows_of_spark(job(spark, mid_root)), rows_of_duck(duck(mid_root), sql))


def test_brand_report_checks_are_reported_not_fatal(spark, small_root):
    report = batch.run_brand_report(spark, small_root)
    checks = {(r["table_name"], r["check_name"]): r for r in report.checks.collect()}
    assert checks[("summary", "summary_key")]["passed"] is True
    assert checks[("product", "product_key")]["passed"] is False
    assert all(checks[(t, "not_empty")]["passed"] for t in ("product", "event", "user", "summary"))
    files = [f for f in os.listdir(report.output.removeprefix("file:")) if f.startswith("part-")]
    assert len(files) == 1


def test_build_lake_twice_gives_same_tables(spark, small_root, tmp_path):
    out = str(tmp_path / "lake")
    first = sorted(batch.build_lake(spark, small_root, out).collect())
    again = sorted(batch.build_lake(spark, small_root, out).collect())
    assert first == again


def test_odd_brand_texts_round_trip_through_partitions(spark, tmp_path):
    from pyspark.sql import functions as F

    from clicklake.operators import lake
    from clicklake.sources.files import sink_parquet_partitioned
    from clicklake.sources.tables import raw_events

    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    products = lake.product_table(raw_events(spark, root))
    odd = [
        r["brand"]
        for r in products.select("brand").distinct().where(
            F.col("brand").contains(",") | (F.length("brand") > 60) | (F.col("brand") != F.trim("brand"))
            | F.col("brand").rlike("[^ -~]") | (F.col("brand") != F.lower("brand"))
        ).collect()
    ]
    assert odd
    path = str(tmp_path / "by_brand")
    sink_parquet_partitioned(products, path, ["brand"], spread_by=["product_id"])
    stored = spark.read.schema(products.schema).parquet(path)
    for brand in odd:
        got = sorted(stored.where(F.col("brand") == brand).select(*products.columns).collect(), key=str)
        want = sorted(products.where(F.col("brand") == brand).collect(), key=str)
        assert got == want, brand


def test_empty_settings_give_empty_reports(spark, small_root, tmp_path):
    from clicklake.plans import quality
    from clicklake.sources.tables import read_table

    for name in ("shop_events", "report_targets", "check_keys"):
        table = read_table(spark, small_root, name)
        (table if name == "shop_events" else table.limit(0)).write.parquet(str(tmp_path / f"{name}.parquet"))
    root = str(tmp_path)
    assert batch.multi_brand_report_run(spark, root).count() == 0
    assert quality.check_unique_key(spark, root).count() == 0
    assert batch.run_brand_report(spark, root, brand="korvana").checks.count() == 0
