"""DuckDB SQL that reproduces the final results of the queries in `streams`."""

from mashtun.queries.shared_sql import (
    PARSED_RESPONSES,
    DELIVERED_PAGES,
    LOCATION_KEY_EXPR,
    LATEST_FILE_RECORDS,
    LATEST_RECORDS,
    RUNS,
    SUMMARY_COLUMNS,
    VALID_CONDITION,
    gold,
    parse_object_array,
    utc_date,
)

LANDED_RESPONSES = f"""
SELECT DISTINCT run_id, page, attempt, strftime({utc_date("requested_at")}, '%Y%m%d') AS ingest_date,
       len({parse_object_array("body")}) AS records
FROM api_responses WHERE NOT timed_out AND http_status < 400 AND records > 0"""

RUN_PROGRESS = f"""
SELECT run_id, total_pages AS planned_pages, coalesce(good, 0) AS good_pages,
       CASE WHEN coalesce(delivered, 0) < total_pages THEN coalesce(delivered, 0) + 1 END AS first_gap,
       total_pages > 0 AND good_pages = total_pages AS complete
FROM {RUNS}
LEFT JOIN (SELECT run_id, count(*) AS good FROM {PARSED_RESPONSES} WHERE len(items) > 0 GROUP BY ALL) USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS delivered FROM {DELIVERED_PAGES} GROUP BY ALL) USING (run_id)"""

FINAL_SILVER = f"SELECT {SUMMARY_COLUMNS}, phone, website_url, {LOCATION_KEY_EXPR} AS location_partition FROM {LATEST_FILE_RECORDS}"

FINAL_GOLD = gold(LATEST_RECORDS)

QUALITY_WINDOWS = f"""
SELECT to_timestamp(floor(epoch_us(landed_at) / 900000000) * 900) AS window_start, count(*) AS deliveries,
       count(DISTINCT seq) AS records, count(DISTINCT seq) FILTER ({VALID_CONDITION}) AS valid_records,
       count(DISTINCT seq) FILTER (epoch_us(landed_at) - epoch_us(run_ts) > 3600000000) AS late_records,
       valid_records / records AS valid_share
FROM bronze_records GROUP BY 1"""
