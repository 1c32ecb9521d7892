"""DuckDB SQL reference implementations of the activity queries."""

from fairweather.functions.tags import CATEGORIES
from fairweather.queries.common_sql import CATEGORY_LIST, round_sql, split_tags_sql
from fairweather.queries.places_sql import PLACES_AROUND_CITIES_SQL

_RANKING_ORDER = "rate DESC NULLS LAST, dist, id, name, kinds, lat, lon, feature"


def attractions_sql(features_query: str, city_col: str = "city") -> str:
    """Build SQL that deduplicates the silver features from ``features_query`` by location and then by name."""
    return f"""
    SELECT * FROM (
        SELECT * FROM ({features_query})
        QUALIFY row_number() OVER (
            PARTITION BY {city_col}, {round_sql("lat", 3)}, {round_sql("lon", 3)} ORDER BY {_RANKING_ORDER}) = 1
    )
    QUALIFY row_number() OVER (PARTITION BY {city_col}, name ORDER BY {_RANKING_ORDER}) = 1
    """


def categorised_attractions_sql(attractions_query: str) -> str:
    """Build SQL that explodes attractions to one row per occurrence of a top-level tag, returned as ``kind``."""
    return f"""
    SELECT * FROM (SELECT *, unnest({split_tags_sql("kinds")}) AS kind FROM ({attractions_query})) WHERE kind IN {CATEGORY_LIST}
    """


SILVER_FEATURES_SQL = """
WITH documents AS MATERIALIZED (SELECT * FROM activity_files WHERE ends_with(object_key, '.json'))
SELECT item ->> '$.properties.xid' AS id, city, nullif(item ->> '$.properties.name', '') AS name,
    item ->> '$.type' AS feature, (item ->> '$.properties.dist')::DOUBLE AS dist,
    (item ->> '$.properties.rate')::INTEGER AS rate, nullif(item ->> '$.properties.kinds', '') AS kinds,
    (item ->> '$.geometry.coordinates[1]')::DOUBLE AS lat, (item ->> '$.geometry.coordinates[0]')::DOUBLE AS lon
FROM (SELECT split_part(object_key, '/', 3) AS city, unnest(body -> '$.features[*]') AS item FROM documents)
"""

ATTRACTIONS_SQL = attractions_sql(SILVER_FEATURES_SQL)

ATTRACTIONS_BY_CATEGORY_SQL = f"SELECT city, name, kind, rate, dist, lat, lon FROM ({categorised_attractions_sql(ATTRACTIONS_SQL)})"

ACTIVITY_COUNTS_SQL = f"""
SELECT city, kind, count(DISTINCT id) AS attraction_count FROM ({categorised_attractions_sql(ATTRACTIONS_SQL)}) GROUP BY city, kind
"""

NUMBERED_ATTRACTIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY city, rate DESC NULLS LAST, name) AS position, * FROM ({ATTRACTIONS_SQL})
"""

_ALL_CITY_FEATURES_SQL = f"""
SELECT city_id, xid AS id, nullif(name, '') AS name, dist, rate, nullif(kinds, '') AS kinds, lat, lon, '' AS feature
FROM ({PLACES_AROUND_CITIES_SQL})
"""

CATALOGUE_ATTRACTIONS_SQL = f"SELECT * EXCLUDE (feature) FROM ({attractions_sql(_ALL_CITY_FEATURES_SQL, 'city_id')})"

DEDUPLICATION_AUDIT_SQL = f"""
WITH first_pass AS (
    SELECT *, {round_sql("lat", 3)}::VARCHAR::DOUBLE AS cell_lat, {round_sql("lon", 3)}::VARCHAR::DOUBLE AS cell_lon,
        row_number() OVER location > 1 AS lost_location, first_value(id) OVER location AS location_winner
    FROM ({SILVER_FEATURES_SQL})
    WINDOW location AS (PARTITION BY city, {round_sql("lat", 3)}, {round_sql("lon", 3)} ORDER BY {_RANKING_ORDER})
),
second_pass AS (
    SELECT *, row_number() OVER naming > 1 AS lost_name, first_value(id) OVER naming AS name_winner FROM first_pass
    WINDOW naming AS (PARTITION BY city, name, lost_location ORDER BY {_RANKING_ORDER})
)
SELECT city, id, name, rate, cell_lat, cell_lon,
    CASE WHEN lost_location THEN 'same_location' WHEN lost_name THEN 'same_name' ELSE 'kept' END AS outcome,
    CASE WHEN lost_location THEN location_winner WHEN lost_name THEN name_winner END AS winner_id
FROM second_pass
"""

ATTRACTIONS_PER_CITY_SQL = f"""
SELECT city, feature_count, attraction_count
FROM (SELECT city, count(*) AS feature_count FROM ({SILVER_FEATURES_SQL}) GROUP BY city)
JOIN (SELECT city, count(*) AS attraction_count FROM ({ATTRACTIONS_SQL}) GROUP BY city) USING (city)
"""

FIRST_FEATURES_SQL = f"""
SELECT (row_number() OVER (ORDER BY city DESC, {_RANKING_ORDER}))::INTEGER AS position, *
FROM ({SILVER_FEATURES_SQL}) QUALIFY position <= 30
"""

_CATEGORY_COLUMNS = ", ".join(
    f"""count(DISTINCT id) FILTER (list_contains(tags, '{category}')) AS "{category}" """
    for category in CATEGORIES
)

CATEGORY_MATRIX_SQL = f"""
SELECT city, count(*) AS attraction_count, {_CATEGORY_COLUMNS},
    count(*) FILTER (tags IS NULL OR list_filter(tags, lambda tag: tag IN {CATEGORY_LIST}) = []) AS uncategorised
FROM (SELECT *, {split_tags_sql("kinds")} AS tags FROM ({ATTRACTIONS_SQL})) GROUP BY city
"""

SHARED_POINTS_SQL = f"""
WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY city) AS size
    FROM (SELECT DISTINCT city, id FROM ({SILVER_FEATURES_SQL}) WHERE id IS NOT NULL)
)
SELECT a.city AS city_a, b.city AS city_b, count(*) AS shared_count, count(*) / (a.size + b.size - count(*)) AS overlap
FROM listed AS a JOIN listed AS b ON a.id = b.id AND a.city < b.city GROUP BY a.city, b.city, a.size, b.size
"""
