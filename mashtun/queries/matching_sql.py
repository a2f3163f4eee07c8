"""DuckDB reference SQL for the venue queries in `matching`, using the transitive closure of linked listings."""

from mashtun.fields import SOURCE_FIELDS
from mashtun.queries.shared_sql import filled


def _first_non_blank(name: str) -> str:
    required_fields = (
        ("longitude", "latitude") if name in ("longitude", "latitude") else (name,)
    )
    return f"arg_min({name}, id) FILTER ({' AND '.join(map(filled, required_fields))}) AS {name}"


VENUES = """
WITH RECURSIVE contacts AS (
    SELECT * FROM (
        SELECT id, country, state, city, 'phone' AS kind, regexp_replace(phone, '[^0-9]', '', 'g') AS contact
        FROM silver_stored WHERE length(contact) >= 7
        UNION ALL
        SELECT id, country, state, city, 'site', lower(trim(website_url, ' ')) AS contact
        FROM silver_stored WHERE contact <> '')
    QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 10),
links AS (
    SELECT one.id, other.id AS neighbour
    FROM contacts AS one JOIN contacts AS other USING (kind, contact, country, state, city)),
reach AS (
    SELECT id, id AS reached FROM silver_stored
    UNION
    SELECT reach.id, neighbour FROM reach JOIN links ON links.id = reached)
SELECT id, min(reached) AS venue_id, count(*) AS venue_size FROM reach GROUP BY id"""

VENUE_COUNTS = f"""
SELECT brewery_type, state, country, count(*) AS venues, CAST(sum(venue_size) AS BIGINT) AS listings
FROM silver_stored JOIN ({VENUES}) USING (id) WHERE id = venue_id GROUP BY ALL"""

VENUE_MASTER_RECORDS = f"""
SELECT venue_id, {", ".join(map(_first_non_blank, SOURCE_FIELDS[1:]))}, count(*) AS listings
FROM silver_stored JOIN ({VENUES}) USING (id) GROUP BY venue_id"""
