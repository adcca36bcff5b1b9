"""Column expressions that give the raw log's text typed meaning.

Every raw column arrives as text. These helpers parse it with expressions
that never fail a job, whatever the session's ANSI setting: malformed text
becomes NULL instead of raising. All of them are built-in Spark expressions,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Prices are parsed into a decimal wide enough for any shop price and summed
# exactly; the sum type keeps cents exact for trillions of rows.
PRICE_DECIMAL = DecimalType(28, 8)

# Placeholders written into product rows whose brand or category is missing.
MISSING_BRAND = "none"
MISSING_CATEGORY = "category1.category2.category3"

_DASHED_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Date and time, dashed or slashed (the same separator twice), then the clock.
_DATE_TIME = r"^([0-9]{4})([-/])([0-9]{2})\2([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_decimal(price: str | Column = "price") -> Column:
    """Price text read as an exact decimal; blanks around it are allowed.

    Anything else (``n/a``, ``NaN``, garbage) gives NULL, so ``459.9`` and
    ``459.90`` are the same value.
    """
    return F.trim(_col(price)).try_cast(PRICE_DECIMAL)


def price_value(price: str | Column = "price") -> Column:
    """Price text read as a number and stored as double (NULL if unreadable)."""
    return price_decimal(price).cast("double")


def exact(amount: str | Column) -> Column:
    """A stored double amount back to the exact decimal used for sums."""
    return _col(amount).cast(PRICE_DECIMAL)


def event_date(event_time: str | Column = "event_time") -> Column:
    """The text before the first space, read as a dashed ``YYYY-MM-DD`` date.

    Slashed dates and impossible dates give NULL. No time zone is involved.
    """
    head = F.substring_index(_col(event_time), " ", 1)
    return F.when(head.rlike(_DASHED_DATE), head.try_cast("date"))


def date_parts(date: str | Column) -> list[Column]:
    """Year, month and day of month of a date, as integers (NULL with it)."""
    d = _col(date)
    return [
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
    ]


def event_timestamp(event_time: str | Column = "event_time") -> Column:
    """First 19 characters read as ``YYYY-MM-DD hh:mm:ss`` or the slashed form, in UTC.

    The text is checked against the pattern once, then parsed with an
    explicit UTC offset, so the instant does not depend on the session time
    zone. Anything else, including impossible dates and times, gives NULL.
    """
    head = F.substring(_col(event_time), 1, 19)
    utc = F.concat(F.translate(head, "/", "-"), F.lit("Z"))
    return F.when(head.rlike(_DATE_TIME), utc.try_cast("timestamp"))


def utc_hour(event_time: str | Column = "event_time") -> Column:
    """Hour of day in UTC, taken from the text (valid only where event_timestamp is)."""
    return F.substring(_col(event_time), 12, 2).try_cast("int")


def utc_weekday(event_time: str | Column = "event_time") -> Column:
    """Day of week in UTC, 1 = Monday to 7 = Sunday, taken from the text."""
    day = F.translate(F.substring(_col(event_time), 1, 10), "/", "-").try_cast("date")
    return (F.weekday(day) + 1).cast("int")


def category_levels(category_code: str | Column = "category_code") -> list[Column]:
    """Major, middle and micro levels of a dotted category path.

    The path is split on every literal dot. Major is level 1, middle level 2,
    micro level 3 or, when there is no level 3, level 2. Missing levels are
    NULL, an empty level stays '' and levels past 3 are ignored.
    """
    parts = F.split(_col(category_code), r"\.", -1)
    middle = F.get(parts, 1)
    return [
        F.get(parts, 0).alias("category_major"),
        middle.alias("category_middle"),
        F.coalesce(F.get(parts, 2), middle).alias("category_micro"),
    ]
