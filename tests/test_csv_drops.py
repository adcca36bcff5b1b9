"""The drop-line parser against Python's csv writer on generated fields."""

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clicklake.sources import csv_drops
from clicklake.sources.tables import RAW_COLUMNS

# Made-up field texts for the test, with commas, quotes and blanks.
FIELD = st.text(alphabet=st.sampled_from(list('ab ,"x9.-')), max_size=8)


def _line(values):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(values)
    return buf.getvalue()


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(FIELD, min_size=9, max_size=9), min_size=1, max_size=12), st.permutations(RAW_COLUMNS))
def test_written_rows_parse_back_by_header(spark, rows, header):
    lines = [("drops/2023-12-01/f.csv", 1, ",".join(header))]
    lines += [("drops/2023-12-01/f.csv", i + 2, _line(r)) for i, r in enumerate(rows)]
    lines.append(("drops/2023-12-01/f.csv", len(rows) + 2, _line(rows[0][:5])))
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    classified = csv_drops.classify_lines(df)
    good = {r["line_no"]: r for r in csv_drops.good_rows(classified).collect()}
    bad = {r["line_no"]: r["reason"] for r in csv_drops.bad_lines(classified).collect()}
    assert bad == {len(rows) + 2: "too_few_fields"}
    for i, values in enumerate(rows):
        got = good[i + 2]
        want = {h: (v if v != "" else None) for h, v in zip(header, values)}
        assert {c: got[c] for c in RAW_COLUMNS} == want


def test_stray_quotes_and_very_many_quotes(spark):
    """Made-up lines: an inch mark in a plain field, and a field of 50,000 doubled quotes."""
    row = ["2023-12-01 00:00:00 UTC", "view", "1", "2", 'rack 15" pro', "b", "1.00", "7", "s"]
    long = [*row[:4], '"' * 50_000, *row[5:]]
    lines = [(1, ",".join(RAW_COLUMNS)), (2, ",".join(row)), (3, _line(long)), (4, '"' * 50_001)]
    df = spark.createDataFrame([("f", *x) for x in lines], "file_name string, line_no long, line string")
    classified = csv_drops.classify_lines(df)
    good = {r["line_no"]: r["category_code"] for r in csv_drops.good_rows(classified).collect()}
    assert good == {2: row[4], 3: long[4]}
    assert [r["reason"] for r in csv_drops.bad_lines(classified).collect()] == ["too_few_fields"]
