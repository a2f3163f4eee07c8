"""DuckDB reference SQL for the queries in `layers`."""

from mashtun.fields import REQUIRED_FIELDS, SOURCE_FIELDS, SUMMARY_FIELDS
from mashtun.queries.layers import WATCHED_LOCATIONS
from mashtun.queries.shared_sql import (
    DELIVERED_RECORDS,
    SOURCE_COLUMNS,
    FILE_RECORDS,
    LOCATION_KEY_EXPR,
    LATEST_FILE_RECORDS,
    LATEST_RECORDS,
    SUMMARY_COLUMNS,
    VALID_CONDITION,
    filled,
    gold,
    latest_valid_records,
    retention_pct,
    utc_date,
)

_ROW_CHANGED = " OR ".join(
    f"old.{field} IS DISTINCT FROM new.{field}" for field in SOURCE_FIELDS
)


def _quality_report_sql(bronze_table: str, silver_table: str) -> str:
    return f"""
    SELECT *, bronze_records > 0 AND silver_records > 0 AS validation_passed
    FROM (SELECT (SELECT count(*) FROM {bronze_table}) AS bronze_records, count(*) AS silver_records,
                 count(DISTINCT {LOCATION_KEY_EXPR}) AS silver_partitions,
                 count(DISTINCT (brewery_type, state, country)) AS gold_records
          FROM {silver_table})"""


def _upsert_columns(fields: tuple[str, ...]) -> str:
    return ", ".join(
        f"CASE WHEN new.id IS NULL THEN old.{field} ELSE new.{field} END AS {field}"
        for field in fields
    )


def _cast_if_json_type(json_path: str, json_types: str, sql_type: str) -> str:
    return f"CASE WHEN json_type(record, '{json_path}') IN ({json_types}) THEN try_cast(record ->> '{json_path}' AS {sql_type}) END"


SILVER_FROM_FILES = f"SELECT {SOURCE_COLUMNS}, {LOCATION_KEY_EXPR} AS location_partition FROM {LATEST_FILE_RECORDS}"

ADDED_FIELDS_IN_SILVER = f"""
SELECT id, {_cast_if_json_type("$.has_taproom", "'BOOLEAN'", "BOOLEAN")} AS has_taproom,
       {_cast_if_json_type("$.founded", "'BIGINT', 'UBIGINT'", "BIGINT")} AS founded,
       {_cast_if_json_type("$.rating", "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")} AS rating,
       CASE WHEN json_type(record, '$.tags') = 'ARRAY'
                 AND list_has_all(['VARCHAR', 'NULL'], json_type(record, '$.tags[*]'))
            THEN record ->> '$.tags[*]' END AS tags,
       {_cast_if_json_type("$.hours.open", "'VARCHAR'", "VARCHAR")} AS hours_open,
       {_cast_if_json_type("$.hours.days", "'BIGINT', 'UBIGINT'", "BIGINT")} AS hours_days
FROM {LATEST_FILE_RECORDS}"""

UNDECLARED_FIELDS = f"""
SELECT field, CASE WHEN type IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'number'
                   WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS kind, count(*) AS records
FROM (SELECT key AS field, type FROM (SELECT record FROM {LATEST_FILE_RECORDS}), json_each(record))
WHERE field NOT IN {SOURCE_FIELDS} GROUP BY ALL"""

GOLD_FROM_STORED_SILVER = gold("silver_stored")
GOLD_FROM_FILES = gold(LATEST_FILE_RECORDS)
GOLD_FROM_RECORDS = gold(LATEST_RECORDS)

_FILES_AND_RUNS = f"""(
    SELECT {SUMMARY_COLUMNS}, 0 AS era, written_at AS moment, 0 AS run_id, path, 0 AS page, position FROM {FILE_RECORDS}
    UNION ALL
    SELECT {SUMMARY_COLUMNS}, 1, run_ts, run_id, '', page, position FROM {DELIVERED_RECORDS})"""

GOLD_FROM_FILES_AND_RUNS = gold(
    latest_valid_records(_FILES_AND_RUNS, "era, moment, run_id, path, page, position")
)

_RECORDS_BY_RUN = f"""(
    SELECT timezone('UTC', coalesce(try_strptime(folder_date, '%Y%m%d'), {utc_date("written_at")})) AS run_ts,
           record, {SOURCE_COLUMNS}
    FROM {FILE_RECORDS}
    UNION ALL SELECT run_ts, record, {SOURCE_COLUMNS} FROM {DELIVERED_RECORDS})"""

PARSED_BRONZE = f"SELECT run_ts, {SOURCE_COLUMNS} FROM {_RECORDS_BY_RUN}"

RUN_PROFILE = f"""
WITH raw AS (SELECT run_ts, record FROM {_RECORDS_BY_RUN}),
names AS (
    SELECT run_ts, run_ts = min(run_ts) OVER (PARTITION BY name) AS is_new
    FROM (SELECT DISTINCT run_ts, unnest(json_keys(record)) AS name FROM raw))
SELECT run_ts, records, corrupt_files, coalesce(seen, 0) AS fields, coalesce(first_seen, 0) AS new_fields
FROM (SELECT run_ts, count(*) AS records, count(*) - count(record) AS corrupt_files FROM raw GROUP BY ALL)
LEFT JOIN (SELECT run_ts, count(*) AS seen, count(*) FILTER (is_new) AS first_seen FROM names GROUP BY ALL)
USING (run_ts)"""

REPORT_ON_RUNS = _quality_report_sql(
    DELIVERED_RECORDS,
    latest_valid_records(DELIVERED_RECORDS, "run_ts, run_id, page, position"),
)
REPORT_ON_RECORDS = _quality_report_sql("bronze_records", LATEST_RECORDS)

REPORT_ON_STORED_LAYERS = f"""
SELECT bronze_records,
       (SELECT count(DISTINCT name) FROM (SELECT unnest(json_keys(record)) AS name FROM {FILE_RECORDS}))
           + (SELECT count(DISTINCT kind) FROM {FILE_RECORDS} WHERE kind = 'corrupt') AS bronze_columns,
       silver_records, silver_partitions, gold_records,
       {retention_pct("silver_records", "bronze_records")} AS retention_pct, validation_passed
FROM ({_quality_report_sql(FILE_RECORDS, "silver_stored")})"""

LAYER_PROFILE = f"""
SELECT *, records > 0 AS passed FROM (
    SELECT unnest(['bronze', 'silver', 'gold']) AS layer,
           unnest([bronze_records, silver_records, gold_records]) AS records,
           unnest([bronze_columns]) AS "columns", unnest([NULL, silver_partitions]) AS partitions
    FROM ({REPORT_ON_STORED_LAYERS}))"""

STORED_SILVER = f"SELECT {SOURCE_COLUMNS}, {LOCATION_KEY_EXPR} AS location_partition FROM silver_stored"
STORED_IDS = f"SELECT id, location_partition FROM ({STORED_SILVER})"
WATCHED_BREWERIES = (
    f"SELECT * FROM ({STORED_SILVER}) WHERE location_partition IN {WATCHED_LOCATIONS}"
)

PARTITION_SIZES = f"""
SELECT {LOCATION_KEY_EXPR} AS location_partition, count(*) AS records, count(*) / sum(count(*)) OVER () AS share,
       count(DISTINCT (country, state)) AS places, places > 1 AS collides
FROM silver_stored GROUP BY 1"""

OVERWRITE_OUTCOMES = f"""
SELECT location_partition, count(*) FILTER (was) AS rows_before, count(*) FILTER (NOT was) AS rows_after,
       CASE WHEN rows_before = 0 THEN 'created' WHEN rows_after = 0 THEN 'removed' ELSE 'replaced' END AS outcome
FROM (SELECT {LOCATION_KEY_EXPR} AS location_partition, true AS was FROM silver_stored
      UNION ALL SELECT {LOCATION_KEY_EXPR}, false FROM {LATEST_RECORDS})
GROUP BY 1"""

UPSERTED_SILVER = f"""
SELECT {SOURCE_COLUMNS}, {LOCATION_KEY_EXPR} AS location_partition, action FROM (
    SELECT {_upsert_columns(SOURCE_FIELDS)},
           CASE WHEN old.id IS NULL THEN 'inserted' WHEN new.id IS NULL THEN 'kept'
                WHEN {_ROW_CHANGED} THEN 'updated' ELSE 'unchanged' END AS action
    FROM silver_stored AS old FULL JOIN {LATEST_RECORDS} AS new ON old.id = new.id)"""

GOLD_AFTER_UPSERT = gold(f"({UPSERTED_SILVER})")

SYNC_ACTIONS = f"""
WITH listed AS (
    SELECT id FROM bronze_records WHERE run_ts = (SELECT max(run_ts) FROM bronze_records) AND id IS NOT NULL)
SELECT {_upsert_columns(SUMMARY_FIELDS)},
       CASE WHEN old.id IS NULL THEN 'inserted'
            WHEN old.id NOT IN (FROM listed) AND EXISTS (FROM bronze_records) THEN 'deleted'
            WHEN new.id IS NOT NULL AND ({_ROW_CHANGED}) THEN 'updated' ELSE 'unchanged' END AS action
FROM silver_stored AS old
FULL JOIN (SELECT * FROM {LATEST_RECORDS} WHERE id IN (FROM listed)) AS new ON old.id = new.id"""

ROWS_CHANGED_BY_SYNC = f"SELECT * FROM ({SYNC_ACTIONS}) WHERE action <> 'unchanged'"

GOLD_CHANGES = f"""
WITH before AS (SELECT id, brewery_type, state, country FROM silver_stored),
after AS (SELECT id, brewery_type, state, country FROM ({UPSERTED_SILVER}))
SELECT brewery_type, state, country, count(*) FILTER (side = 'before') AS count_before,
       count(*) FILTER (side = 'entered') AS entered, count(*) FILTER (side = 'departed') AS departed,
       count(*) FILTER (side = 'after') AS count
FROM (SELECT *, 'before' AS side FROM before
      UNION ALL SELECT *, 'after' FROM after
      UNION ALL SELECT *, 'entered' FROM (FROM after EXCEPT FROM before)
      UNION ALL SELECT *, 'departed' FROM (FROM before EXCEPT FROM after))
GROUP BY ALL"""

RELEASE_HISTORY = f"""
WITH RECURSIVE runs AS (
    SELECT *, row_number() OVER (ORDER BY run_ts) AS number
    FROM (SELECT run_ts, count(*) AS bronze_records FROM bronze_records GROUP BY ALL)
    LEFT JOIN (SELECT run_ts, count(*) AS ids, count(DISTINCT (brewery_type, state, country)) AS kinds
               FROM {latest_valid_records("bronze_records", "seq", per="run_ts, id")} GROUP BY ALL) USING (run_ts)),
live AS (
    SELECT 0::BIGINT AS number, 0::BIGINT AS live_number, count(*) AS live_ids,
           count(DISTINCT (brewery_type, state, country)) AS live_kinds
    FROM silver_stored
    UNION ALL
    SELECT next, if(passes, next, live_number), if(passes, ids, live_ids), if(passes, kinds, live_kinds)
    FROM (SELECT runs.number AS next, ids, kinds, live_number, live_ids, live_kinds,
                 coalesce(5 * ids >= 4 * live_ids, false) AS passes
          FROM live JOIN runs ON runs.number = live.number + 1))
SELECT runs.run_ts, runs.bronze_records, coalesce(runs.ids, 0) AS silver_records,
       coalesce(runs.kinds, 0) AS gold_records, live_number = runs.number AS published,
       shown.run_ts AS live_run_ts, live_ids AS live_silver_records,
       live_kinds AS live_gold_records
FROM runs JOIN live ON live.number = runs.number LEFT JOIN runs AS shown ON shown.number = live_number"""


def _merge_sql(source_table: str) -> str:
    latest_records = latest_valid_records(source_table, "run_ts, seq")
    return f"SELECT {SOURCE_COLUMNS} FROM {latest_records} UNION ALL SELECT {SOURCE_COLUMNS} FROM silver_stored ANTI JOIN {latest_records} USING (id)"


SILVER_WITHOUT_LATEST_RUN = f"""
WITH earlier AS (FROM bronze_records WHERE run_ts < (SELECT max(run_ts) FROM bronze_records)),
with_run AS ({_merge_sql("bronze_records")}),
without_run AS (SELECT *, count(*) OVER (PARTITION BY brewery_type, state, country) AS n FROM ({_merge_sql("earlier")}))
SELECT old.id, {", ".join(f"new.{field}" for field in SOURCE_FIELDS[1:])},
       CASE WHEN new.id IS NULL THEN 'removed' WHEN {_ROW_CHANGED} THEN 'reverted' ELSE 'unchanged' END AS action,
       n AS gold_count
FROM with_run AS old LEFT JOIN without_run AS new ON old.id = new.id"""

IDS_AFTER_ERASURE = f"""
WITH named AS (SELECT id FROM silver_stored WHERE brewery_type = 'closed'),
ids AS (SELECT id, id IN (FROM named) AS erased, count(*) AS n FROM {FILE_RECORDS} WHERE id IS NOT NULL GROUP BY id),
silver AS (
    SELECT id, count(*) OVER (PARTITION BY brewery_type, state, country) AS gold_count
    FROM {LATEST_FILE_RECORDS} ANTI JOIN named USING (id))
SELECT id, erased, n AS records_before, if(erased, 0, n) AS records_after, gold_count IS NOT NULL AS in_silver,
       gold_count
FROM ids LEFT JOIN silver USING (id)"""

_DONOR_MATCH_CONDITION = " AND ".join(
    f"(NOT {filled(f'bad.{field}')} OR bad.{field} = donor.{field})"
    for field in REQUIRED_FIELDS
)
_BACKFILLED_COLUMNS = ", ".join(
    (
        f"coalesce(donor.{field}, bad.{field}) AS {field}"
        if field in REQUIRED_FIELDS
        else f"bad.{field}"
    )
    for field in SOURCE_FIELDS
)

QUARANTINE_AFTER_READMISSION = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY run_ts, seq) AS place FROM (SELECT DISTINCT * FROM bronze_records)),
good AS (FROM numbered WHERE {VALID_CONDITION}),
bad AS (FROM numbered WHERE NOT ({VALID_CONDITION})),
matches AS (
    SELECT bad.seq, donor.seq AS donor_seq
    FROM bad ASOF JOIN good AS donor ON bad.id = donor.id AND bad.place > donor.place WHERE {_DONOR_MATCH_CONDITION}),
afterwards AS (
    SELECT bad.seq, bad.place, {_BACKFILLED_COLUMNS}, donor_seq
    FROM bad LEFT JOIN matches USING (seq) LEFT JOIN good AS donor ON donor.seq = donor_seq),
silver AS (
    SELECT seq, count(*) OVER (PARTITION BY brewery_type, state, country) AS gold_count
    FROM {latest_valid_records("(FROM good UNION ALL BY NAME FROM afterwards)", "place")})
SELECT seq, {SOURCE_COLUMNS}, donor_seq, gold_count FROM afterwards LEFT JOIN silver USING (seq)"""
