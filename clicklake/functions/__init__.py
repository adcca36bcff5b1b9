"""Scalar column functions: typed views of the raw text columns."""

from clicklake.functions.columns import (
    MISSING_BRAND,
    MISSING_CATEGORY,
    PRICE_DECIMAL,
    category_levels,
    date_parts,
    event_date,
    event_timestamp,
    exact,
    price_decimal,
    price_value,
    utc_hour,
    utc_weekday,
)

__all__ = [
    "MISSING_BRAND",
    "MISSING_CATEGORY",
    "PRICE_DECIMAL",
    "category_levels",
    "date_parts",
    "event_date",
    "event_timestamp",
    "exact",
    "price_decimal",
    "price_value",
    "utc_hour",
    "utc_weekday",
]
