"""Drop-file jobs checked against a brute-force parse with Python's csv module."""

import csv
import datetime as dt

import duckdb
import pytest

from clicklake.plans import drops
from clicklake.sources.tables import RAW_COLUMNS, table_path


def _expected(root):
    lines = duckdb.sql(
        f"SELECT file_name, line_no, line FROM read_parquet('{table_path(root, 'log_lines')}') ORDER BY 1, 2"
    ).fetchall()
    headers = {f: l for f, n, l in lines if n == 1}
    good, bad = [], []
    for f, n, line in lines:
        if n == 1:
            continue
        header = next(csv.reader([headers[f]]))
        fields = next(csv.reader([line]), [])
        if line == "":
            bad.append((f, n, line, "empty"))
        elif line == headers[f]:
            bad.append((f, n, line, "header"))
        elif len(fields) < len(header):
            bad.append((f, n, line, "too_few_fields"))
        elif len(fields) > len(header):
            bad.append((f, n, line, "too_many_fields"))
        else:
            row = dict(zip(header, fields))
            good.append((f, n, *[row[c] if row[c] != "" else None for c in RAW_COLUMNS]))
    return good, bad


@pytest.fixture(scope="module")
def expected(mid_root):
    return _expected(mid_root)


def test_ingest_matches_csv_module(spark, mid_root, expected):
    got = sorted(tuple(r) for r in drops.ingest_csv_drops(spark, mid_root).collect())
    assert got == sorted(expected[0])


def test_quarantine_matches_csv_module(spark, mid_root, expected):
    got = sorted(tuple(r) for r in drops.quarantine_bad_lines(spark, mid_root).collect())
    assert got == sorted(expected[1])


def test_every_line_is_good_or_bad_once(spark, mid_root, expected):
    n_lines = duckdb.sql(f"SELECT count(*) FROM read_parquet('{table_path(mid_root, 'log_lines')}') WHERE line_no > 1").fetchall()[0][0]
    assert len(expected[0]) + len(expected[1]) == n_lines


def test_late_rows(spark, mid_root, expected):
    late = {(r["file_name"], r["line_no"]): r for r in drops.late_drop_rows(spark, mid_root).collect()}
    want = {}
    for row in expected[0]:
        f, n, t = row[0], row[1], row[2]
        head = t.split(" ")[0]
        try:
            d = dt.date.fromisoformat(head) if len(head) == 10 and head[4] == "-" else None
        except ValueError:
            d = None
        fd = dt.date.fromisoformat(f.split("drops/")[1][:10])
        if d is not None and d < fd:
            want[(f, n)] = (fd - d).days
    assert {k: v["days_late"] for k, v in late.items()} == want
    assert want


def test_merge_is_distinct_union_and_idempotent(spark, mid_root, expected, tmp_path):
    out = str(tmp_path / "merge")
    merged = drops.merge_drops_into_lake(spark, mid_root, out)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW shop_events AS SELECT * FROM read_parquet('{table_path(mid_root, 'shop_events')}')")
    con.execute("CREATE TABLE drop_rows (" + ", ".join(f"{c} VARCHAR" for c in RAW_COLUMNS) + ")")
    con.executemany("INSERT INTO drop_rows VALUES (" + ",".join("?" * 9) + ")", [r[2:] for r in expected[0]])
    want = con.execute(
        "SELECT DISTINCT event_time, event_type, product_id, user_session FROM "
        "(SELECT * FROM shop_events UNION ALL SELECT * FROM drop_rows) WHERE product_id IS NOT NULL"
    ).fetchall()
    got = [tuple(r) for r in merged.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    path = f"{out}/event"
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "merge" / "event").rglob("*.parquet")}
    assert drops.merge_events(spark, path, drops.drop_rows_as_raw(drops.IngestedDrops(f"{out}/drops").good(spark))) == 0
    after = {p: p.stat().st_mtime_ns for p in (tmp_path / "merge" / "event").rglob("*.parquet")}
    assert before == after


def _duck_with_drops(root, good):
    from clicklake.plans.lake_sql import summary_sql

    con = duckdb.connect()
    con.execute(f"CREATE TABLE shop_events AS SELECT * FROM read_parquet('{table_path(root, 'shop_events')}')")
    con.executemany("INSERT INTO shop_events VALUES (" + ",".join("?" * 9) + ")", [r[2:] for r in good])
    return con, summary_sql


def test_refresh_product_table(spark, mid_root, expected):
    from clicklake.plans.lake_sql import PRODUCTS_SQL
    from tests.oracle import assert_same_rows, rows_of_duck, rows_of_spark

    con, _ = _duck_with_drops(mid_root, expected[0])
    assert_same_rows(rows_of_spark(drops.refresh_product_table(spark, mid_root)), rows_of_duck(con, PRODUCTS_SQL))


def test_refresh_summary_after_merge(spark, mid_root, expected):
    from tests.oracle import assert_same_rows, rows_of_duck, rows_of_spark

    con, summary_sql = _duck_with_drops(mid_root, expected[0])
    got = rows_of_spark(drops.refresh_summary_after_merge(spark, mid_root))
    assert_same_rows(got, rows_of_duck(con, summary_sql()))
    assert any(r[1] == 12 for r in got)


def test_merge_rewrites_only_touched_date_partitions(spark, mid_root, tmp_path):
    from clicklake.operators import lake
    from clicklake.sources.tables import log_lines, raw_events

    path = str(tmp_path / "event")
    drops.store_dated_events(lake.event_table(raw_events(spark, mid_root)), path)
    before = {p.relative_to(tmp_path): p.stat().st_mtime_ns for p in (tmp_path / "event").rglob("*.parquet")}
    ingested = drops.ingest_drops(log_lines(spark, mid_root), str(tmp_path / "drops"))
    assert drops.merge_events(spark, path, drops.drop_rows_as_raw(ingested.good(spark))) > 0
    after = {p.relative_to(tmp_path): p.stat().st_mtime_ns for p in (tmp_path / "event").rglob("*.parquet")}
    touched = {str(p.parent) for p in after if p not in before or after[p] != before[p]}
    untouched = [p for p in before if str(p.parent) not in touched]
    assert untouched and all(after.get(p) == before[p] for p in untouched)
