"""DuckDB SQL equivalents of the queries in `reports`."""

from mashtun.queries.shared_sql import (
    LOCATION_KEY_EXPR,
    SUMMARY_COLUMNS,
    filled,
    normalize_text,
)

LOCATION_KEYS = f"SELECT id, country, state, {LOCATION_KEY_EXPR} AS location_partition FROM silver_stored"
GOLD_COLUMNS = "SELECT brewery_type, state, country FROM silver_stored"
PARTITION_COUNT = f"SELECT count(DISTINCT {LOCATION_KEY_EXPR}) AS silver_partitions FROM silver_stored"

NORMALIZED_COUNTS = f"""
SELECT kind AS brewery_type, area AS state, land AS country, count(*) AS count, count(DISTINCT exact) AS merged_groups
FROM (SELECT nullif({normalize_text("brewery_type")}, '') AS kind, {normalize_text("state")} AS area, {normalize_text("country")} AS land,
             (brewery_type, state, country) AS exact
      FROM silver_stored)
GROUP BY ALL"""

ROLLUP = """
SELECT CASE grouping(country, state, brewery_type)
           WHEN 0 THEN 'detail' WHEN 1 THEN 'state' WHEN 3 THEN 'country' WHEN 6 THEN 'type' ELSE 'total' END AS level,
       country, state, brewery_type, count(*) AS count
FROM silver_stored
GROUP BY GROUPING SETS ((country, state, brewery_type), (country, state), (country), (brewery_type), ())"""

TYPE_PIVOT = f"""
SELECT country, state, count(*) FILTER (brewery_type = 'micro') AS n_micro,
       count(*) FILTER (brewery_type = 'brewpub') AS n_brewpub,
       count(*) FILTER (brewery_type = 'planning') AS n_planning,
       count(*) FILTER (brewery_type = 'closed') AS n_closed, count(*) FILTER (brewery_type = 'regional') AS n_regional,
       count(*) FILTER (NOT {filled("brewery_type")}) AS n_untyped,
       count(*) - n_micro - n_brewpub - n_planning - n_closed - n_regional - n_untyped AS n_other, count(*) AS total
FROM silver_stored GROUP BY country, state"""

TYPE_SHARES = """
SELECT *, count / sum(count) OVER (PARTITION BY country, state) AS state_share,
       sum(count) OVER (PARTITION BY country, brewery_type) / sum(count) OVER (PARTITION BY country) AS country_share,
       state_share / country_share AS lift,
       CAST(rank() OVER (PARTITION BY country, state ORDER BY count DESC) AS INT) AS type_rank
FROM (SELECT brewery_type, state, country, count(*) AS count FROM silver_stored GROUP BY ALL)"""

TOP_CITIES = """
SELECT country, state,
       CAST(row_number() OVER (PARTITION BY country, state ORDER BY breweries DESC, city) AS INT) AS city_rank,
       city, breweries, CAST(sum(breweries) OVER (PARTITION BY country, state) AS BIGINT) AS state_breweries
FROM (SELECT country, state, city, count(*) AS breweries FROM silver_stored GROUP BY ALL) QUALIFY city_rank <= 3"""

_NUMBER_PATTERN = r"'^ *([+-]?[0-9]+(?:\.[0-9]+)?) *$'"

TYPED_COORDINATES = f"""
SELECT id, CASE WHEN NOT ({filled("longitude")} AND {filled("latitude")}) THEN 'missing'
                WHEN x IS NULL OR y IS NULL THEN 'malformed'
                WHEN x NOT BETWEEN -180 AND 180 OR y NOT BETWEEN -90 AND 90 THEN 'out_of_range'
                WHEN x = 0 AND y = 0 THEN 'zero' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN x END AS lon, CASE WHEN status = 'ok' THEN y END AS lat
FROM (SELECT *, try_cast(regexp_extract(longitude, {_NUMBER_PATTERN}, 1) AS DOUBLE) AS x,
             try_cast(regexp_extract(latitude, {_NUMBER_PATTERN}, 1) AS DOUBLE) AS y
      FROM silver_stored)"""

_VALID_COORDINATES = "abs({x}) <= 180 AND abs({y}) <= 90 AND ({x} <> 0 OR {y} <> 0)"
_NEAR_CENTER = (
    _VALID_COORDINATES + " AND abs({x} - heart_x) <= 15 AND abs({y} - heart_y) <= 15"
)

REPAIRED_COORDINATES = f"""
WITH points AS (
    SELECT id, ({normalize_text("country")}, {normalize_text("state")}) AS place,
           try_cast(regexp_extract(replace(longitude, ',', '.'), {_NUMBER_PATTERN}, 1) AS DOUBLE) AS x,
           try_cast(regexp_extract(replace(latitude, ',', '.'), {_NUMBER_PATTERN}, 1) AS DOUBLE) AS y
    FROM silver_stored),
hearts AS (
    SELECT place, floor(x) + 0.5 AS heart_x, floor(y) + 0.5 AS heart_y
    FROM points WHERE {_VALID_COORDINATES.format(x="x", y="y")} GROUP BY place, heart_x, heart_y
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY count(*) DESC, heart_x DESC, heart_y DESC) = 1)
SELECT id, CASE WHEN {_NEAR_CENTER.format(x="x", y="y")} THEN 'ok' WHEN {_NEAR_CENTER.format(x="y", y="x")} THEN 'swapped'
                WHEN {_VALID_COORDINATES.format(x="x", y="y")} THEN 'far' ELSE 'unusable' END AS status,
       CASE status WHEN 'unusable' THEN NULL WHEN 'swapped' THEN y ELSE x END AS lon,
       CASE status WHEN 'unusable' THEN NULL WHEN 'swapped' THEN x ELSE y END AS lat
FROM points LEFT JOIN hearts USING (place)"""

LOCATION_VARIANTS = f"""
SELECT country, state, records, CAST(sum(records) OVER place AS BIGINT) AS place_records,
       first(country) OVER (place ORDER BY records DESC, country, state) AS usual_country,
       first(state) OVER (place ORDER BY records DESC, country, state) AS usual_state
FROM (SELECT country, state, count(*) AS records FROM silver_stored GROUP BY ALL)
WINDOW place AS (PARTITION BY {normalize_text("country")}, {normalize_text("state")}) QUALIFY count(*) OVER place > 1"""

ID_COLLISIONS = f"""
SELECT id, name, {normalize_text("id")} AS folded_id, count(*) OVER alike AS spellings,
       count(DISTINCT {normalize_text("name")}) OVER alike = 1 AS same_name
FROM silver_stored WINDOW alike AS (PARTITION BY {normalize_text("id")}) QUALIFY spellings > 1"""

SAMPLE = f"""
SELECT {SUMMARY_COLUMNS}, count(*) OVER stratum AS stratum_rows, stratum_rows / least(stratum_rows, 5) AS weight
FROM silver_stored WINDOW stratum AS (PARTITION BY country, brewery_type)
QUALIFY row_number() OVER (stratum ORDER BY sha256(id)) <= 5"""

NEAREST_THREE = f"""
WITH points AS (SELECT id, radians(lon) AS lon, radians(lat) AS lat FROM ({TYPED_COORDINATES}) WHERE status = 'ok'),
pairs AS (
    SELECT one.id, other.id AS neighbour_id,
           CAST(round(2 * 6371000 * asin(sqrt(least(1, pow(sin((one.lat - other.lat) / 2), 2)
                + cos(one.lat) * cos(other.lat) * pow(sin((one.lon - other.lon) / 2), 2))))) AS BIGINT) AS distance_m
    FROM points AS one JOIN points AS other ON one.id <> other.id)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY distance_m, neighbour_id) AS INT) AS neighbour_rank,
       neighbour_id, distance_m
FROM pairs QUALIFY neighbour_rank <= 3"""
