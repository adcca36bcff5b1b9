"""Reference SQL (DuckDB dialect) for the lake's tables, used to test the jobs.

These texts state what a job returns in the most direct form: a plain join
where the job pre-aggregates, self-joins where the job filters. They run over
the input tables registered as views under their names (``shop_events``,
``log_lines``, ``report_targets``, ``check_keys``). Each job module builds its
own reference query from these pieces as a top-level constant.
"""

# The brand of the flagship report, read from the settings table.
DEFAULT_BRAND_SQL = "(SELECT target_value FROM report_targets WHERE report_name = 'korvana_daily')"

PRICE_DECIMAL_SQL = "TRY_CAST(trim({col}) AS DECIMAL(28,8))"

PRODUCT_VERSIONS_SQL = f"""
SELECT DISTINCT product_id, category_id, category_code, brand,
       CAST({PRICE_DECIMAL_SQL.format(col='price')} AS DOUBLE) AS price
FROM shop_events WHERE product_id IS NOT NULL
"""

PRODUCTS_SQL = f"""
SELECT product_id, category_id,
       coalesce(category_code, 'category1.category2.category3') AS category_code,
       coalesce(brand, 'none') AS brand, price
FROM ({PRODUCT_VERSIONS_SQL}) v
"""

EVENTS_SQL = """
SELECT DISTINCT event_time, event_type, product_id, user_session
FROM shop_events WHERE product_id IS NOT NULL
"""

USERS_SQL = """
SELECT DISTINCT user_session, user_id FROM shop_events WHERE user_session IS NOT NULL
"""

EVENT_DATE_SQL = (
    "CASE WHEN regexp_full_match(split_part({col}, ' ', 1), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN TRY_CAST(split_part({col}, ' ', 1) AS DATE) END"
)

EVENT_TIMESTAMP_SQL = (
    "CASE WHEN regexp_full_match(substr({col}, 1, 19), "
    "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}|"
    "[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN TRY_CAST(replace(substr({col}, 1, 19), '/', '-') AS TIMESTAMP) END"
)

CATEGORISED_SQL = f"""
SELECT brand,
       str_split(category_code, '.')[1] AS category_major,
       str_split(category_code, '.')[2] AS category_middle,
       coalesce(str_split(category_code, '.')[3], str_split(category_code, '.')[2]) AS category_micro,
       category_id, product_id, price
FROM ({PRODUCTS_SQL}) p
"""

CALENDAR_SQL = f"""
SELECT event_time, CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month,
       CAST(day(d) AS INT) AS day, event_type, product_id, user_session
FROM (SELECT *, {EVENT_DATE_SQL.format(col='event_time')} AS d FROM ({EVENTS_SQL}) e) x
"""

# Products paired with events, unaggregated: one row per (product row, event).
PAIRS_SQL = f"""
SELECT e.event_time, e.year, e.month, e.day, e.event_type, e.user_session, e.product_id,
       p.brand, p.category_major, p.category_middle, p.category_micro, p.category_id, p.price
FROM ({CATEGORISED_SQL}) p JOIN ({CALENDAR_SQL}) e ON p.product_id = e.product_id
"""


def summary_sql(brand_filter: str = "TRUE") -> str:
    """The daily summary over paired rows; ``brand_filter`` is a SQL predicate."""
    return f"""
SELECT year, month, day, event_type, brand, category_micro,
       CAST(sum(CAST(price AS DECIMAL(28,8))) AS DOUBLE) AS total_sum
FROM ({PAIRS_SQL}) pairs
WHERE {brand_filter}
GROUP BY year, month, day, event_type, brand, category_micro
"""


# Events merged over exact and re-spelt repeats, with the first row's brand and code.
MERGED_EVENTS_SQL = f"""
SELECT event_time, event_type, product_id, user_id, user_session,
       max({PRICE_DECIMAL_SQL.format(col='price')}) AS price,
       (list(struct_pack(b := brand, c := category_code)
             ORDER BY brand ASC NULLS LAST, category_code ASC NULLS LAST))[1].b AS brand,
       (list(struct_pack(b := brand, c := category_code)
             ORDER BY brand ASC NULLS LAST, category_code ASC NULLS LAST))[1].c AS category_code
FROM shop_events
GROUP BY event_time, event_type, product_id, user_id, user_session
"""
