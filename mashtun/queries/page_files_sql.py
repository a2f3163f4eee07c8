"""DuckDB SQL equivalents of the queries in `page_files`."""

from mashtun.queries.shared_sql import FILE_RECORDS, PARSED_FILES, SUMMARY_COLUMNS

_FILE_NAME_PATTERN = r"ingested_at_(\d{8})/(\d{6})-(\d{1,9})\.json$"

_JSON_FIELDS = f"""(
    SELECT folder_date, field, type, CASE
        WHEN type IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'number' WHEN type = 'VARCHAR' THEN 'string'
        ELSE lower(type) END AS kind,
        type IN ('BIGINT', 'UBIGINT') AND try_cast(value AS BIGINT) IS NOT NULL AS is_integer
    FROM (SELECT folder_date, key AS field, type, CAST(value AS VARCHAR) AS value
          FROM (SELECT folder_date, record FROM {FILE_RECORDS}), json_each(record)))"""

FILE_SCAN = f"""
SELECT path, position, nullif(regexp_extract(path, '{_FILE_NAME_PATTERN}', 1), '') AS ingest_date,
       nullif(regexp_extract(path, '{_FILE_NAME_PATTERN}', 2), '') AS file_time,
       try_cast(regexp_extract(path, '{_FILE_NAME_PATTERN}', 3) AS INT) AS page, kind = 'corrupt' AS corrupt, {SUMMARY_COLUMNS}
FROM {FILE_RECORDS}"""

FIELD_TYPES = f"""
SELECT field,
       CASE WHEN count(DISTINCT kind) FILTER (kind <> 'null') <> 1 THEN 'string'
            WHEN bool_and(is_integer OR kind = 'null') THEN 'bigint'
            ELSE MAP {{'number': 'double', 'object': 'struct', 'array': 'array', 'boolean': 'boolean',
                      'string': 'string'}}[min(kind) FILTER (kind <> 'null')] END AS data_type,
       count(*) AS present, count(*) FILTER (kind <> 'null') AS non_null
FROM {_JSON_FIELDS} GROUP BY field"""

SCHEMA_DRIFT = f"""
SELECT *, ingest_date = first_date AND ingest_date > min(ingest_date) OVER () AS is_drift
FROM (SELECT folder_date AS ingest_date, field, kind, count(*) AS records,
             min(folder_date) OVER (PARTITION BY field, kind) AS first_date
      FROM {_JSON_FIELDS} WHERE folder_date IS NOT NULL GROUP BY folder_date, field, kind)"""

FILE_AUDIT = f"""
WITH named AS (
    SELECT regexp_extract(path, '^(.+)/{_FILE_NAME_PATTERN}', 1) AS feed, regexp_extract(path, '^(.+)/{_FILE_NAME_PATTERN}', 2) AS ingest_date,
           try_cast(regexp_extract(path, '^(.+)/{_FILE_NAME_PATTERN}', 4) AS INT) AS page, len(items) AS objects,
           CASE WHEN kind IN ('corrupt', 'object') THEN 'bad' WHEN len(items) > 0 THEN 'good' ELSE 'empty' END AS state
    FROM {PARSED_FILES}),
copies AS (
    SELECT *, count(*) FILTER (state = 'good') OVER (PARTITION BY feed, ingest_date, page) AS good_files
    FROM named WHERE page >= 1)
SELECT *, missing_pages = 0 AS sound FROM (
    SELECT feed, ingest_date, count(*) AS files, count(*) FILTER (state = 'empty') AS empty_files,
           count(*) FILTER (state = 'bad') AS bad_files,
           CAST(coalesce(sum(objects) FILTER (state = 'good'), 0) AS BIGINT) AS records, max(page) AS last_page,
           max(page) - count(DISTINCT page) FILTER (good_files > 0) AS missing_pages,
           count(DISTINCT page) FILTER (good_files > 1) AS repeated_pages
    FROM copies GROUP BY ALL)"""

# Omits `output_files`, which depends on how the data was partitioned across tasks.
COMPACTION_COUNTS = f"""
SELECT folder_date AS ingest_date, count(DISTINCT path) AS source_files,
       count(*) FILTER (kind = 'corrupt') AS corrupt_files, count(record) AS records,
       count(DISTINCT id) AS distinct_ids
FROM {PARSED_FILES} LEFT JOIN (SELECT path, record, id FROM {FILE_RECORDS}) USING (path) GROUP BY ALL"""
