"""DuckDB reference SQL for the queries in `history`. Each day or run is recomputed from scratch."""

from mashtun.fields import SOURCE_FIELDS
from mashtun.queries.records_sql import FAILED_FIELDS
from mashtun.queries.shared_sql import (
    SOURCE_COLUMNS,
    LOCATION_KEY_EXPR,
    LATEST_RECORDS,
    VALID_CONDITION,
    latest_valid_records,
    retention_pct,
    utc_date,
)

_RECORDS_WITH_DATE = f"(SELECT *, {utc_date('run_ts')} AS run_date FROM bronze_records)"
_LATEST_PER_RUN = latest_valid_records("bronze_records", "seq", per="id, run_ts")
_RECORDS_AS_OF_DAY = f"""(
    SELECT * FROM (SELECT DISTINCT run_date AS as_of_date FROM {_RECORDS_WITH_DATE}) JOIN {_RECORDS_WITH_DATE} ON run_date <= as_of_date)"""
_RECORDS_AS_OF_RUN = """(
    SELECT * FROM (SELECT DISTINCT run_ts AS as_of FROM bronze_records) JOIN bronze_records ON run_ts <= as_of)"""

VERSION_HISTORY = f"""
SELECT {SOURCE_COLUMNS}, CAST(row_number() OVER by_run AS INT) AS version, run_ts AS valid_from,
       lead(run_ts) OVER by_run AS valid_to, valid_to IS NULL AS is_current
FROM (SELECT * FROM {_LATEST_PER_RUN}
      QUALIFY to_json([{SOURCE_COLUMNS}]) IS DISTINCT FROM lag(to_json([{SOURCE_COLUMNS}])) OVER (PARTITION BY id ORDER BY run_ts))
WINDOW by_run AS (PARTITION BY id ORDER BY run_ts)"""

DAILY_GOLD = f"""
SELECT as_of_date, brewery_type, state, country, count(*) AS count
FROM {latest_valid_records(_RECORDS_AS_OF_DAY, "run_ts, seq", per="as_of_date, id")} GROUP BY ALL"""

EXPIRY_REPORT = f"""
SELECT run_date, count(*) AS rows_before,
       CASE WHEN run_date >= max(run_date) OVER () - 2 THEN count(*)
            ELSE count(DISTINCT seq) FILTER (seq IN (SELECT seq FROM {LATEST_RECORDS})) END AS rows_kept,
       rows_before - rows_kept AS rows_expired
FROM {_RECORDS_WITH_DATE} GROUP BY run_date"""

_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN old.{field} IS DISTINCT FROM new.{field} THEN '{field}' END"
    for field in sorted(SOURCE_FIELDS)
)

SNAPSHOT_DIFF = f"""
WITH days AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_date
    FROM (SELECT DISTINCT run_date FROM {_RECORDS_WITH_DATE}) QUALIFY previous_date IS NOT NULL),
snapshots AS {latest_valid_records(_RECORDS_WITH_DATE, "run_ts, seq", per="id, run_date")},
new AS (SELECT * FROM days JOIN snapshots USING (run_date)),
old AS (SELECT days.*, {SOURCE_COLUMNS} FROM days JOIN snapshots ON snapshots.run_date = previous_date)
SELECT * FROM (
    SELECT coalesce(new.run_date, old.run_date) AS run_date, coalesce(new.id, old.id) AS id,
           coalesce(new.previous_date, old.previous_date) AS previous_date,
           CASE WHEN old.id IS NULL THEN 'added' WHEN new.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
           list_filter([{_CHANGED_FIELDS}], lambda field: field IS NOT NULL AND old.id = new.id) AS changed_fields
    FROM new FULL JOIN old ON new.id = old.id AND new.run_date = old.run_date)
WHERE change <> 'changed' OR len(changed_fields) > 0"""

VANISHED_BREWERIES = f"""
SELECT id, name, brewery_type, state, country, last_seen,
       (SELECT count(DISTINCT run_ts) FROM bronze_records WHERE run_ts > last_seen) AS runs_missed
FROM {LATEST_RECORDS} JOIN (SELECT id, max(run_ts) AS last_seen FROM bronze_records GROUP BY id) USING (id)
WHERE runs_missed > 0"""

STALE_SURVIVORS = f"""
SELECT id, kept.seq AS kept_seq, kept.run_ts AS kept_run_ts, max(later.run_ts) AS newest_run_ts,
       count(DISTINCT later.seq) AS newer_rejects,
       first(failed ORDER BY later.run_ts DESC, later.seq DESC) AS failed_fields
FROM {LATEST_RECORDS} AS kept JOIN (SELECT *, {FAILED_FIELDS} AS failed FROM bronze_records) AS later USING (id)
WHERE (later.run_ts, later.seq) > (kept.run_ts, kept.seq) GROUP BY ALL"""

TYPE_TRANSITIONS = f"""
SELECT country, from_type, brewery_type AS to_type, count(*) AS transitions, count(DISTINCT id) AS breweries
FROM (SELECT *, lag(brewery_type) OVER by_run AS from_type, row_number() OVER by_run AS place
      FROM {_LATEST_PER_RUN} WINDOW by_run AS (PARTITION BY id ORDER BY run_ts))
WHERE place > 1 AND from_type IS DISTINCT FROM brewery_type GROUP BY ALL"""

REPORT_HISTORY = f"""
SELECT *, {retention_pct("silver_records", "bronze_records")} AS retention_pct, silver_records > 0 AS validation_passed
FROM (SELECT as_of AS run_ts, bronze AS bronze_records, coalesce(silver, 0) AS silver_records,
             coalesce(partitions, 0) AS silver_partitions, coalesce(gold, 0) AS gold_records
      FROM (SELECT as_of, count(*) AS bronze FROM {_RECORDS_AS_OF_RUN} GROUP BY ALL)
      LEFT JOIN (SELECT as_of, count(*) AS silver, count(DISTINCT {LOCATION_KEY_EXPR}) AS partitions,
                        count(DISTINCT (brewery_type, state, country)) AS gold
                 FROM {latest_valid_records(_RECORDS_AS_OF_RUN, "run_ts, seq", per="as_of, id")} GROUP BY ALL) USING (as_of))"""

VOLUME_ALERTS = f"""
WITH days AS (
    SELECT CAST(unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS DATE) AS run_date
    FROM {_RECORDS_WITH_DATE})
SELECT *, max(valid_ids) OVER (ORDER BY run_date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS baseline,
       CASE WHEN runs = 0 THEN 'missing' WHEN 5 * valid_ids < 4 * baseline THEN 'low' ELSE 'ok' END AS status
FROM (SELECT run_date, count(DISTINCT run_ts) AS runs, count(seq) AS records,
             count(DISTINCT id) FILTER ({VALID_CONDITION}) AS valid_ids
      FROM days LEFT JOIN {_RECORDS_WITH_DATE} USING (run_date) GROUP BY ALL)"""
