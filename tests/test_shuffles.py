"""What jobs hold and move at once: plans are checked where rows of one key or one file would pile up in a task."""

from clicklake.operators import lake, learning
from clicklake.plans import models
from clicklake.sources.files import sink_csv
from clicklake.sources.tables import RAW_COLUMNS, raw_events


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_user_features_need_one_deal_of_the_log(spark, small_root):
    found = plan(learning.user_features(models._merged(spark, small_root, labels=False, by="user_id")))
    assert found.count("Exchange hashpartitioning") == found.count("REPARTITION_BY_COL") == 1


def test_session_bounds_need_no_merged_events(spark):
    kinds = ["view", "cart", "view", "purchase"]
    rows = [  # made up for the test; every row is there twice
        (f"2023-12-01 10:{i % 60:02}:00 UTC", kinds[i % 4], f"p{i % 7}", "1", None, "b", f"{i}.5", f"u{i % 9}", f"s{i % 9}" if i % 10 else None)
        for i in [*range(100), *range(100)]
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    merged = lake.merged_events(raw, labels=False)
    once, twice = learning.session_features(merged, log=raw), learning.session_features(merged)
    assert plan(once).count("Exchange hashpartitioning(event_time") == 1 < plan(twice).count("Exchange hashpartitioning(event_time")
    columns = [c for c in once.columns if c != "early_mean_price"]  # an average of doubles depends on their order
    assert sorted(once.select(*columns).collect()) == sorted(twice.select(*columns).collect())


def test_csv_files_stay_small(spark, tmp_path):
    rows = spark.range(25).selectExpr(*[f"string(id) AS {c}" for c in RAW_COLUMNS]).coalesce(1)
    sink_csv(rows, str(tmp_path / "out"), rows_per_file=10)
    assert len(list((tmp_path / "out").glob("*.csv"))) == 3
