"""Subqueries and expressions shared by the SQL query modules."""

from mashtun.fields import REQUIRED_FIELDS, SOURCE_FIELDS, SUMMARY_FIELDS

SOURCE_COLUMNS = ", ".join(SOURCE_FIELDS)
SUMMARY_COLUMNS = ", ".join(SUMMARY_FIELDS)
LOCATION_KEY_EXPR = "country || '_' || state"


def filled(column: str) -> str:
    """Build a SQL predicate that checks whether a column is non-null and non-empty after trimming spaces."""
    return f"coalesce(trim({column}, ' ') <> '', false)"


def normalize_text(column: str) -> str:
    """Build a SQL expression that trims spaces from a column, lowercases it and normalizes it to NFC."""
    return f"nfc_normalize(lower(trim({column}, ' ')))"


def utc_date(column: str) -> str:
    """Build a SQL expression for the UTC date of a timestamp."""
    return f"CAST(make_timestamp(epoch_us({column})) AS DATE)"


def retention_pct(silver_count: str, bronze_count: str) -> str:
    """Build a SQL expression for the retention percentage, rounded half-even to two decimal places."""
    return f"round_even(10000 * {silver_count} / nullif({bronze_count}, 0), 0) / 100"


def latest_valid_records(relation: str, order_by: str, per: str = "id") -> str:
    """Build a subquery that selects the latest valid record for each `per` key, ranked by `order_by` descending."""
    order_by_desc = ", ".join(f"{column} DESC" for column in order_by.split(", "))
    return f"""(
        SELECT * FROM {relation} WHERE {VALID_CONDITION}
        QUALIFY row_number() OVER (PARTITION BY {per} ORDER BY {order_by_desc}) = 1)"""


def gold(silver_relation: str) -> str:
    """Build a SQL query that counts breweries by type, state and country."""
    return f"SELECT brewery_type, state, country, count(*) AS count FROM {silver_relation} GROUP BY ALL"


def parse_object_array(json_expr: str) -> str:
    """Build a SQL expression that extracts the elements of a JSON array of objects, or null for any other input."""
    items_expr = f"json_extract({json_expr}, '$[*]')"
    return f"""CASE WHEN json_valid({json_expr}) THEN CASE WHEN json_type({json_expr}) = 'ARRAY'
        AND len(list_filter({items_expr}, lambda item: coalesce(json_type(item), 'NULL') <> 'OBJECT')) = 0
        THEN {items_expr} END END"""


VALID_CONDITION = " AND ".join(map(filled, REQUIRED_FIELDS))
_TEXT_FIELDS = ", ".join(f"record ->> '{name}' AS {name}" for name in SOURCE_FIELDS)

LATEST_RECORDS = latest_valid_records("bronze_records", "run_ts, seq")

PARSED_FILES = f"""(
    SELECT *, CASE WHEN regexp_full_match(content, '\\s*') THEN 'blank' WHEN items IS NULL THEN 'corrupt'
                   WHEN json_type(content) = 'OBJECT' THEN 'object' ELSE 'array' END AS kind,
           nullif(regexp_extract(path, '^(?:.*/)?ingested_at_(\\d{{8}})/', 1), '') AS folder_date
    FROM (SELECT *, CASE WHEN json_valid(content) THEN CASE WHEN json_type(content) = 'OBJECT'
                         THEN [CAST(content AS JSON)] ELSE {parse_object_array("content")} END END AS items
          FROM bronze_files))"""

FILE_RECORDS = f"""(
    SELECT *, {_TEXT_FIELDS}
    FROM (SELECT path, written_at, kind, folder_date, unnest(items) AS record,
                 CAST(generate_subscripts(items, 1) AS INT) AS position
          FROM (SELECT * REPLACE (CASE WHEN kind = 'corrupt' THEN [CAST(NULL AS JSON)] ELSE items END AS items)
                FROM {PARSED_FILES})))"""

LATEST_FILE_RECORDS = latest_valid_records(FILE_RECORDS, "written_at, path, position")

RUNS = """(
    SELECT *, CASE WHEN per_page > 0 THEN (total + per_page - 1) // per_page ELSE 0 END AS total_pages
    FROM (SELECT *, coalesce(try_cast(regexp_extract(
                 CASE WHEN json_valid(meta_body) THEN meta_body ->> '$.total' END,
                 '^[0-9]{1,18}$') AS BIGINT), 0) AS total
          FROM api_runs))"""

PARSED_RESPONSES = f"""(
    SELECT run_id, run_ts, page, attempt, http_status, total_pages,
           CASE WHEN http_status < 400 THEN {parse_object_array("body")} END AS items
    FROM api_responses JOIN {RUNS} USING (run_id)
    WHERE NOT timed_out AND attempt BETWEEN 1 AND 5 AND page BETWEEN 1 AND total_pages
    QUALIFY row_number() OVER (PARTITION BY run_id, page ORDER BY attempt) = 1)"""

DELIVERED_PAGES = f"""(
    SELECT * FROM {PARSED_RESPONSES} WHERE len(items) > 0
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY page) = page)"""

DELIVERED_RECORDS = f"""(
    SELECT *, {_TEXT_FIELDS}
    FROM (SELECT run_id, run_ts, page, unnest(items) AS record, CAST(generate_subscripts(items, 1) AS INT) AS position
          FROM {DELIVERED_PAGES}))"""
