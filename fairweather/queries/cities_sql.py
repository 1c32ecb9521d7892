"""DuckDB SQL reference implementations of the city queries."""

from fairweather.queries.common_sql import (
    BEST_PLACES_SQL,
    LOCATED_CITIES_SQL,
    TOP_CITIES_SQL,
    haversine_sql,
    slug_sql,
)

_CITY_VALUE_COLUMNS = "city, lat, lng, country, iso2, admin_name, population"

CATALOGUE_RECORDS_SQL = r"""
WITH tokens AS (
    SELECT object_key, landed_at, unnest(list) AS token, generate_subscripts(list, 1) - 1 AS number
    FROM (
        SELECT *, regexp_extract_all(rtrim(body, chr(13) || chr(10)) || ',',
            '("(?:[^"]|"")*"|[^,"\r\n]*)(?:,|\r?\n)', 1) AS list
        FROM catalogue_files
    )
),
records AS (
    SELECT object_key, landed_at, number // 8 AS record_number,
        list(nullif(if(token LIKE '"%', replace(token[2:-2], '""', '"'), token), '') ORDER BY number) AS fields
    FROM tokens WHERE number >= 8 GROUP BY ALL
)
SELECT object_key, landed_at, record_number,
    try_cast(regexp_extract(fields[1], '^[+-]?\d+$') AS BIGINT) AS city_id,
    fields[2] AS city,
    try_cast(regexp_extract(fields[3], '^[-+.\deE]+$') AS DOUBLE) AS lat,
    try_cast(regexp_extract(fields[4], '^[-+.\deE]+$') AS DOUBLE) AS lng,
    fields[5] AS country, fields[6] AS iso2, fields[7] AS admin_name,
    try_cast(regexp_extract(fields[8], '^([+-]?\d+)(\.0*)?$', 1) AS BIGINT) AS population
FROM records
"""

BRONZE_CITIES_SQL = (
    f"SELECT object_key, city_id, {_CITY_VALUE_COLUMNS} FROM ({CATALOGUE_RECORDS_SQL})"
)

SELECTED_CITIES_SQL = TOP_CITIES_SQL

CITY_DIMENSION_SQL = f"SELECT city, lat, lng AS lon, country, iso2 AS country_code, population FROM ({TOP_CITIES_SQL})"

CITIES_IN_COUNTRY_SQL = "SELECT * FROM city_catalogue WHERE country = 'Veldrunia'"

CITIES_PER_COUNTRY_SQL = """
SELECT country, count(*) AS row_count FROM city_catalogue WHERE country IS NOT NULL GROUP BY country
"""

WHOLE_CATALOGUE_SQL = "SELECT * FROM city_catalogue"

REVISED_CATALOGUE_SQL = f"""
WITH revisions AS (
    SELECT city_id, {_CITY_VALUE_COLUMNS} FROM ({CATALOGUE_RECORDS_SQL}) WHERE city_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY landed_at DESC, object_key DESC, record_number DESC) = 1
),
changed AS (SELECT * FROM revisions EXCEPT SELECT * FROM city_catalogue)
SELECT *, if(city_id IN (SELECT city_id FROM city_catalogue), 'updated', 'inserted') AS change FROM changed
UNION ALL
SELECT *, 'kept' FROM city_catalogue WHERE city_id NOT IN (SELECT city_id FROM changed)
"""

CITY_VERSIONS_SQL = f"""
WITH states AS (
    SELECT *, NULL::TIMESTAMP AS valid_from FROM city_catalogue
    UNION ALL
    SELECT city_id, {_CITY_VALUE_COLUMNS}, landed_at FROM ({CATALOGUE_RECORDS_SQL}) WHERE city_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city_id, landed_at ORDER BY object_key DESC, record_number DESC) = 1
),
openings AS (
    SELECT * FROM states
    QUALIFY ({_CITY_VALUE_COLUMNS}) IS DISTINCT FROM
        lag(({_CITY_VALUE_COLUMNS})) OVER (PARTITION BY city_id ORDER BY valid_from NULLS FIRST)
)
SELECT city_id, (row_number() OVER history)::INTEGER AS version, {_CITY_VALUE_COLUMNS}, valid_from,
    lead(valid_from) OVER history AS valid_to
FROM openings WINDOW history AS (PARTITION BY city_id ORDER BY valid_from NULLS FIRST)
"""

_POPULATION_RANK = (
    "(row_number() OVER (ORDER BY population DESC NULLS LAST, city_id))::INTEGER"
)

SELECTION_CHANGES_SQL = f"""
WITH earlier AS (
    SELECT city_id, city AS old_city, {_POPULATION_RANK} AS old_position FROM city_catalogue QUALIFY old_position <= 50
),
later AS (
    SELECT city_id, city AS new_city, {_POPULATION_RANK} AS new_position FROM ({REVISED_CATALOGUE_SQL})
    QUALIFY new_position <= 50
)
SELECT *,
    CASE WHEN old_position IS NULL THEN 'entered' WHEN new_position IS NULL THEN 'left'
        WHEN {slug_sql("old_city")} IS DISTINCT FROM {slug_sql("new_city")} THEN 'renamed' ELSE 'stayed' END AS status
FROM earlier FULL JOIN later USING (city_id)
"""

GEOCODED_CITIES_SQL = f"""
SELECT city_id, city, slug, place_id, name, latitude, longitude, p.country, country_code
FROM city_catalogue JOIN ({BEST_PLACES_SQL}) AS p ON slug = {slug_sql("city")}
"""

UNRESOLVED_NAMES_SQL = f"""
SELECT city, {slug_sql("city")} AS slug, count(*) AS catalogue_rows, max(population) AS max_population
FROM city_catalogue WHERE city IS NOT NULL AND slug NOT IN (SELECT {slug_sql("name")} FROM gazetteer) GROUP BY city
"""

FALLBACK_MATCHES_SQL = f"""
WITH unresolved AS MATERIALIZED (
    SELECT * FROM ({LOCATED_CITIES_SQL}) WHERE city IN (SELECT city FROM ({UNRESOLVED_NAMES_SQL}))
),
near AS MATERIALIZED (
    SELECT city_id, city, place_id, name, {haversine_sql("lat", "lng", "latitude", "longitude")} AS dist
    FROM unresolved JOIN gazetteer ON latitude BETWEEN lat - 0.1 AND lat + 0.1 WHERE dist <= 10000
),
-- levenshtein counts bytes, so each pair's letters are first mapped to one byte apiece.
lettered AS (
    SELECT *, array_to_string(list_distinct(string_split({slug_sql("city || name")}, '')), '') AS letters,
        array_to_string(list_transform(range(1, 128), lambda code: chr(code::INTEGER)), '') AS bytes
    FROM near
)
SELECT city_id, city, place_id, name,
    levenshtein(translate({slug_sql("city")}, letters, bytes), translate({slug_sql("name")}, letters, bytes))::INTEGER AS edits,
    dist
FROM lettered WHERE edits <= 3
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY edits, dist, place_id) = 1
"""

DISTANT_MATCHES_SQL = f"""
WITH namesakes AS (
    SELECT city_id, city, place_id, g.population, {haversine_sql("lat", "lng", "latitude", "longitude")} AS dist
    FROM ({LOCATED_CITIES_SQL}) JOIN gazetteer AS g ON {slug_sql("city")} = {slug_sql("name")}
)
SELECT city_id, city,
    first(place_id ORDER BY population DESC NULLS LAST, place_id) AS chosen_place_id,
    first(dist ORDER BY population DESC NULLS LAST, place_id) AS chosen_dist,
    first(place_id ORDER BY dist, place_id) AS nearest_place_id,
    min(dist) AS nearest_dist
FROM namesakes GROUP BY city_id, city HAVING chosen_dist > 10000
"""
