"""DuckDB SQL fragments shared by the reference queries. They favour readability over performance."""

from pyspark.sql.types import StructType

from fairweather.functions.tags import CATEGORIES

CATEGORY_LIST = "({})".format(", ".join(f"'{category}'" for category in CATEGORIES))
MEASURE_LIST = "temperature_2m, rain, uv_index, sunshine_duration"


def slug_sql(name: str) -> str:
    return f"lower(replace({name}, ' ', '_'))"


def valid_coordinates_sql(lat: str, lon: str) -> str:
    return f"(abs({lat}) <= 90 AND abs({lon}) <= 180)"


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"""(2 * 6371008.8 * asin(sqrt(least(1,
        pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))))"""


def round_sql(value: str, decimals: int) -> str:
    """Build SQL that rounds a double's shortest decimal representation, so 0.5005 is treated as an exact tie."""
    return f"round(({value})::VARCHAR::DECIMAL(38, 24), {decimals})"


def split_tags_sql(kinds: str) -> str:
    return f"list_transform(string_split({kinds}, ','), lambda tag: trim(tag, ' '))"


def distinct_tags_sql(kinds: str) -> str:
    return f"list_distinct(list_filter({split_tags_sql(kinds)}, lambda tag: tag != ''))"


def snap_to_zero_sql(value: str) -> str:
    return f"CASE WHEN abs({value}) <= 1e-9 THEN 0 ELSE {value} END"


def column_profile_sql(table: str, schema: StructType) -> str:
    """Build SQL that returns one row per column of ``table`` with its non-null and null counts."""
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, '{field.name}' AS column_name, {position} AS position,
            '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
            count({field.name}) AS non_null_count, count(*) FILTER ({field.name} IS NULL) AS null_count
        FROM {table}
        """ for position, field in enumerate(schema, 1))


def connected_components_sql(edges_query: str) -> str:
    """Build SQL that maps (a, b) edges to (node, component). Edges must be symmetric, with a self-loop per node."""
    return f"""
    WITH RECURSIVE links AS MATERIALIZED ({edges_query}),
    reached (node, origin) AS (
        SELECT a, a FROM links GROUP BY a HAVING a = min(b)
        UNION
        SELECT b, origin FROM reached JOIN links ON a = node WHERE origin < b
    )
    SELECT node, min(origin) AS component FROM reached GROUP BY node
    """


TOP_CITIES_SQL = (
    "SELECT * FROM city_catalogue ORDER BY population DESC NULLS LAST, city_id LIMIT 50"
)

CITIES_BY_SLUG_SQL = f"""
SELECT {slug_sql("city")} AS slug, * FROM city_catalogue WHERE city IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY slug ORDER BY population DESC NULLS LAST, city_id) = 1
"""

BEST_PLACES_SQL = f"""
SELECT {slug_sql("name")} AS slug, * FROM gazetteer
QUALIFY row_number() OVER (PARTITION BY slug ORDER BY population DESC NULLS LAST, place_id) = 1
"""

LOCATED_PLACES_SQL = (
    f"SELECT DISTINCT * FROM poi_places WHERE {valid_coordinates_sql('lat', 'lon')}"
)
LOCATED_CITIES_SQL = (
    f"SELECT * FROM city_catalogue WHERE {valid_coordinates_sql('lat', 'lng')}"
)

WINNING_HOURS_SQL = """
SELECT *, ts::DATE AS date FROM weather_hourly
QUALIFY source_file = max(source_file) OVER (PARTITION BY city, ts::DATE)
"""

DAILY_MEASURE_LIST = """
    coalesce(sum(sunshine_duration), 0) AS daily_sunshine_seconds,
    avg(temperature_2m) AS daily_avg_temperature,
    max(temperature_2m) AS daily_max_temperature,
    min(temperature_2m) AS daily_min_temperature,
    coalesce(sum(rain), 0) AS daily_rain,
    max(uv_index) AS daily_max_uv
"""
