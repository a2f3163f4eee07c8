"""DuckDB SQL equivalents of the queries in `records`."""

from mashtun.fields import REQUIRED_FIELDS, SOURCE_FIELDS
from mashtun.queries.shared_sql import (
    SOURCE_COLUMNS,
    LATEST_RECORDS,
    SUMMARY_COLUMNS,
    VALID_CONDITION,
    filled,
    gold,
    retention_pct,
    utc_date,
)

FAILED_FIELDS = "list_filter([{}], lambda failed: failed IS NOT NULL)".format(
    ", ".join(
        f"CASE WHEN NOT {filled(name)} THEN '{name}' END" for name in REQUIRED_FIELDS
    )
)

VALID_RECORDS = (
    f"SELECT seq, {SOURCE_COLUMNS} FROM bronze_records WHERE {VALID_CONDITION}"
)
LAST_VALID_RECORDS = f"{VALID_RECORDS} ORDER BY seq DESC LIMIT 5"
LATEST_VALID_RECORDS = f"SELECT {SOURCE_COLUMNS}, seq FROM {LATEST_RECORDS}"
BREWERY_COUNTS = gold(LATEST_RECORDS)
RECORD_COUNT = "SELECT count(*) AS records FROM bronze_records"

RETENTION = f"""
SELECT *, {retention_pct("silver_records", "bronze_records")} AS retention_pct
FROM (SELECT count(*) AS bronze_records, count(DISTINCT id) FILTER ({VALID_CONDITION}) AS silver_records FROM bronze_records)"""

FILTER_AUDIT = f"""
SELECT count(*) AS initial_count, count(*) FILTER ({VALID_CONDITION}) AS final_count, initial_count - final_count AS dropped,
       {", ".join(f"count(*) FILTER (NOT {filled(name)}) AS bad_{name}" for name in REQUIRED_FIELDS)}
FROM bronze_records"""

DEDUP_AUDIT = f"""
SELECT CAST(coalesce(sum(copies), 0) AS BIGINT) AS before_count, count(*) AS after_count,
       before_count - after_count AS duplicates_removed, count(*) FILTER (copies > 1) AS repeated_ids,
       count(*) FILTER (versions > 1) AS conflicting_ids, coalesce(max(copies), 0) AS max_copies
FROM (SELECT count(*) AS copies, count(DISTINCT ({SOURCE_COLUMNS})) AS versions
      FROM bronze_records WHERE {VALID_CONDITION} GROUP BY id)"""

QUARANTINE = f"SELECT seq, run_ts, {SUMMARY_COLUMNS}, {FAILED_FIELDS} AS failed_fields FROM bronze_records WHERE NOT ({VALID_CONDITION})"

COLUMN_PROFILE = f"""
SELECT run_date, field, count(*) AS records, count(*) FILTER (value IS NULL) AS nulls,
       count(*) FILTER (trim(value, ' ') = '') AS blanks,
       count(*) FILTER ({filled("value")} AND (value LIKE ' %' OR value LIKE '% ')) AS padded,
       count(DISTINCT value) AS distinct_values, CAST(max(length(value)) AS INT) AS max_length
FROM (SELECT {utc_date("run_ts")} AS run_date, unnest({list(SOURCE_FIELDS)}) AS field, unnest([{SOURCE_COLUMNS}]) AS value
      FROM bronze_records)
GROUP BY ALL"""

LAYER_RECONCILIATION = f"""
SELECT bronze.country, bronze.state, bronze_rows, valid_rows, CAST(coalesce(sum(count), 0) AS BIGINT) AS silver_rows,
       count(count) AS gold_rows, silver_rows AS gold_total
FROM (SELECT country, state, count(*) AS bronze_rows, count(*) FILTER ({VALID_CONDITION}) AS valid_rows
      FROM bronze_records GROUP BY ALL) AS bronze
LEFT JOIN ({BREWERY_COUNTS}) AS gold ON bronze.country = gold.country AND bronze.state = gold.state
GROUP BY 1, 2, 3, 4"""

COUNT_BOUNDS = f"""
SELECT brewery_type, state, country, count(DISTINCT id) FILTER (memberships = 1) AS min_count,
       count(DISTINCT id) FILTER (place = 1) AS newest_count, count(DISTINCT id) AS max_count
FROM (SELECT *, count(DISTINCT (brewery_type, state, country)) OVER (PARTITION BY id) AS memberships,
             row_number() OVER (PARTITION BY id ORDER BY run_ts DESC, seq DESC) AS place
      FROM bronze_records WHERE {VALID_CONDITION})
GROUP BY ALL"""
