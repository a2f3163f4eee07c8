"""DuckDB reference SQL for the queries in `ingestion`."""

from mashtun.queries.shared_sql import (
    PARSED_RESPONSES,
    DELIVERED_PAGES,
    DELIVERED_RECORDS,
    RUNS,
    SUMMARY_COLUMNS,
    filled,
    latest_valid_records,
    parse_object_array,
    retention_pct,
    utc_date,
)

DELIVERED_SUMMARIES = (
    f"SELECT run_id, page, position, {SUMMARY_COLUMNS} FROM {DELIVERED_RECORDS}"
)

FETCH_OUTCOMES = f"""
WITH asked AS (
    SELECT run_id, CAST(unnest(range(1, least(total_pages, count(page) + 1) + 1)) AS INT) AS page
    FROM {RUNS} LEFT JOIN (SELECT run_id, page FROM {DELIVERED_PAGES}) USING (run_id) GROUP BY run_id, total_pages)
SELECT run_id, page,
       CASE WHEN len(items) > 0 THEN 'ok' WHEN len(items) = 0 THEN 'empty' ELSE 'failed' END AS status,
       coalesce(attempt, 5) AS attempts, [0, 5, 15, 35, 75][coalesce(attempt, 5)] AS backoff_seconds,
       http_status, coalesce(len(items), 0) AS records
FROM asked LEFT JOIN {PARSED_RESPONSES} USING (run_id, page)"""

INGEST_REPORT = f"""
SELECT run_id, strftime({utc_date("run_ts")}, '%Y%m%d') AS ingest_date,
       CASE WHEN total_pages = 0 THEN 'failed' ELSE 'success' END AS status, total AS total_breweries, total_pages,
       coalesce(pages, 0) AS landed_pages, CAST(coalesce(records, 0) AS BIGINT) AS landed_records,
       total_pages > 0 AND coalesce(pages, 0) = total_pages AS complete
FROM {RUNS} LEFT JOIN (
    SELECT run_id, count(*) AS pages, sum(len(items)) AS records FROM {DELIVERED_PAGES} GROUP BY ALL) USING (run_id)"""

FEED_FRESHNESS = f"""
SELECT feed, count(*) AS runs, count(*) FILTER (complete) AS complete_runs, max(run_ts) AS last_run,
       max(good_ts) AS last_complete_run, count(*) FILTER (good_ts IS NULL OR run_ts > good_ts) AS short_runs_since
FROM (SELECT *, max(run_ts) FILTER (complete) OVER (PARTITION BY feed) AS good_ts
      FROM api_runs JOIN ({INGEST_REPORT}) USING (run_id))
GROUP BY feed"""

LANDED_PAGES = f"""
SELECT run_id, page, len(items) AS records, items[1] ->> 'id' AS first_id, items[-1] ->> 'id' AS last_id
FROM {DELIVERED_PAGES}"""

REFETCH_REPORT = f"""
WITH first_pass AS (SELECT run_id, page, len(items) AS records FROM {DELIVERED_PAGES}),
second_pass AS (
    SELECT run_id, page, arg_min(records, attempt) AS records
    FROM (SELECT *, len({parse_object_array("body")}) AS records FROM api_responses WHERE NOT timed_out AND http_status < 400)
    JOIN {RUNS} USING (run_id) ANTI JOIN first_pass USING (run_id, page)
    WHERE records > 0 AND page BETWEEN 1 AND total_pages GROUP BY ALL)
SELECT run_id, total_pages AS planned_pages, count(*) FILTER (pass = 1) AS first_pass_pages,
       count(*) FILTER (pass = 2) AS refetched_pages, total_pages - count(pass) AS missing_pages,
       CAST(coalesce(sum(records) FILTER (pass = 2), 0) AS BIGINT) AS refetched_records,
       CAST(coalesce(sum(records), 0) AS BIGINT) AS landed_records, total_pages > 0 AND missing_pages = 0 AS complete
FROM {RUNS} LEFT JOIN (SELECT *, 1 AS pass FROM first_pass UNION ALL SELECT *, 2 FROM second_pass) USING (run_id)
GROUP BY run_id, total_pages"""

RUN_RECONCILIATION = f"""
SELECT *, landed - without_id - distinct_ids AS repeats, expected - without_id - distinct_ids AS shortfall
FROM (SELECT run_id, total AS expected, count(page) AS landed,
             count(page) FILTER (NOT {filled("id")}) AS without_id,
             count(DISTINCT id) FILTER ({filled("id")}) AS distinct_ids
      FROM {RUNS} LEFT JOIN {DELIVERED_RECORDS} USING (run_id) GROUP BY ALL)"""

GATE_PER_RUN = f"""
SELECT *, {retention_pct("silver_records", "bronze_records")} AS retention_pct, gold_records > 0 AS validation_passed
FROM (SELECT run_id, coalesce(bronze, 0) AS bronze_records, coalesce(silver, 0) AS silver_records,
             coalesce(gold, 0) AS gold_records
      FROM api_runs
      LEFT JOIN (SELECT run_id, count(*) AS bronze FROM {DELIVERED_RECORDS} GROUP BY ALL) USING (run_id)
      LEFT JOIN (SELECT run_id, count(*) AS silver, count(DISTINCT (brewery_type, state, country)) AS gold
                 FROM {latest_valid_records(DELIVERED_RECORDS, "page, position", per="run_id, id")}
                 GROUP BY ALL) USING (run_id))"""

ERROR_RATES = """
SELECT *, (timeouts + dropped + throttled + http_errors) / nullif(requests, 0) AS error_rate
FROM (SELECT feed, count(DISTINCT run_id) AS runs, count(page) AS requests,
             count(*) FILTER (timed_out) AS timeouts,
             count(*) FILTER (NOT timed_out AND http_status IS NULL) AS dropped,
             count(*) FILTER (NOT timed_out AND http_status = 429) AS throttled,
             count(*) FILTER (NOT timed_out AND http_status >= 400 AND http_status <> 429) AS http_errors
      FROM api_runs LEFT JOIN (SELECT DISTINCT * FROM api_responses) USING (run_id) GROUP BY ALL)"""
