"""Parsing of CSV drop files stored one text line per row.

A drop file arrives as rows ``(file_name, line_no, line)``. Line 1 of each
file is its header and names the raw log's columns in any order, so fields
are bound by header name. Fields are split on commas outside double quotes;
a quoted field may hold commas, with ``""`` for one quote. An empty field
is NULL; other text is kept exactly.

Every line after the header is classified once: a good line has exactly as
many fields as its file's header and is not a repeat of the header; others
get a reason (``empty``, ``header``, ``too_few_fields``, ``too_many_fields``).
Parsing is built-in string and array expressions, so it runs inside
whole-stage code generation on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklake.sources.tables import RAW_COLUMNS

# A field after its comma: quoted up to the next comma or the line's end, or
# else anything without a comma, stray quotes included. Nothing is tried twice.
_FIELD = r',("(?:[^"]|"")*+"(?=,|$)|[^,]*+)'
_QUOTED = r'^"(.*)"$'

GOOD_COLUMNS = ["file_name", "line_no", *RAW_COLUMNS]
BAD_COLUMNS = ["file_name", "line_no", "line", "reason"]


def split_fields(line: Column) -> Column:
    """The raw field texts of a CSV line, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))


def unquote(field: Column) -> Column:
    """A field's value: NULL when empty, quotes removed and ``""`` undoubled when quoted."""
    inner = F.regexp_replace(F.regexp_extract(field, _QUOTED, 1), '""', '"')
    return F.when(field == "", F.lit(None)).when(field.rlike(_QUOTED), inner).otherwise(field)


def file_date(file_name: Column) -> Column:
    """The ``YYYY-MM-DD`` after ``drops/`` in a drop file's path, as a date."""
    return F.regexp_extract(file_name, r"drops/([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast("date")


def classify_lines(lines: DataFrame, header_lines: DataFrame | None = None) -> DataFrame:
    """Every line after each file's header, bound to the header and classified.

    Headers are the first lines in ``header_lines``, by default those in ``lines``.
    Columns: file_name, line_no, line, reason (NULL for a good line) and the
    nine raw columns (NULL for a bad line). Headers are one row per file;
    the join to them is left to adaptive execution, which broadcasts them
    when small and splits a very large file's lines over several tasks.
    """
    headers = (lines if header_lines is None else header_lines).where(F.col("line_no") == 1).select(
        "file_name",
        F.col("line").alias("header_line"),
        F.transform(split_fields(F.col("line")), unquote).alias("header"),
    )
    body = lines.where(F.col("line_no") > 1).join(headers, "file_name")
    # Each step is its own projection, so the split and the unquoting run
    # once per line instead of once per output column.
    fields = body.withColumn("fields", split_fields(F.col("line")))
    n, expected = F.size("fields"), F.size("header")
    reason = (
        F.when(F.col("line") == "", F.lit("empty"))
        .when(F.col("line") == F.col("header_line"), F.lit("header"))
        .when(n < expected, F.lit("too_few_fields"))
        .when(n > expected, F.lit("too_many_fields"))
    )
    judged = fields.withColumn("reason", reason).withColumn(
        "values", F.when(F.col("reason").isNull(), F.transform("fields", unquote))
    )
    bound = [F.get("values", F.array_position("header", c).cast("int") - 1).alias(c) for c in RAW_COLUMNS]
    return judged.select("file_name", "line_no", "line", "reason", *bound)


def good_rows(classified: DataFrame) -> DataFrame:
    """Lines that became raw log rows: file_name, line_no and the nine raw columns."""
    return classified.where(F.col("reason").isNull()).select(*GOOD_COLUMNS)


def bad_lines(classified: DataFrame) -> DataFrame:
    """Lines set aside: file_name, line_no, the line unchanged and the reason."""
    return classified.where(F.col("reason").isNotNull()).select(*BAD_COLUMNS)
