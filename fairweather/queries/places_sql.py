"""DuckDB reference SQL for the point of interest queries, using brute-force pairwise comparison."""

from fairweather.queries.common_sql import (
    CATEGORY_LIST,
    LOCATED_CITIES_SQL,
    LOCATED_PLACES_SQL,
    connected_components_sql,
    distinct_tags_sql,
    haversine_sql,
    round_sql,
    split_tags_sql,
)

PLACES_AROUND_CITIES_SQL = f"""
WITH near AS (
    SELECT city_id, p.*, {haversine_sql("c.lat", "c.lng", "p.lat", "p.lon")} AS dist
    FROM ({LOCATED_CITIES_SQL}) AS c JOIN ({LOCATED_PLACES_SQL}) AS p ON p.lat BETWEEN c.lat - 0.1 AND c.lat + 0.1
    WHERE rate >= 2 AND dist <= 10000
)
SELECT city_id, xid, (row_number() OVER (PARTITION BY city_id ORDER BY dist, xid))::INTEGER AS position,
    dist, name, rate, kinds, lat, lon
FROM near QUALIFY position <= 50
"""

NEAREST_CITY_SQL = f"""
WITH near AS (
    SELECT xid, city_id, {haversine_sql("p.lat", "p.lon", "c.lat", "c.lng")} AS dist
    FROM ({LOCATED_PLACES_SQL}) AS p JOIN ({LOCATED_CITIES_SQL}) AS c ON p.lat BETWEEN c.lat - 0.1 AND c.lat + 0.1
    WHERE dist <= 10000 QUALIFY row_number() OVER (PARTITION BY xid ORDER BY dist, city_id) = 1
)
SELECT xid, city_id, dist FROM (SELECT DISTINCT xid FROM poi_places) LEFT JOIN near USING (xid)
"""

SIGHT_NEIGHBOURS_SQL = f"""
WITH points AS ({LOCATED_PLACES_SQL}),
near AS (
    SELECT a.xid, b.xid AS neighbour_xid, {haversine_sql("a.lat", "a.lon", "b.lat", "b.lon")} AS dist
    FROM points AS a JOIN points AS b ON b.lat BETWEEN a.lat - 0.005 AND a.lat + 0.005
    WHERE a.rate = 7 AND b.rate >= 2 AND a.xid != b.xid AND dist <= 500
)
SELECT xid, (row_number() OVER (PARTITION BY xid ORDER BY dist, neighbour_xid))::INTEGER AS position,
    neighbour_xid, dist
FROM near QUALIFY position <= 5
"""

_LARGE_CITIES_SQL = f"SELECT * FROM ({LOCATED_CITIES_SQL}) WHERE population >= 50000"
_CITY_EDGES_SQL = f"""
SELECT x.city_id AS a, y.city_id AS b FROM ({_LARGE_CITIES_SQL}) AS x, ({_LARGE_CITIES_SQL}) AS y
WHERE {haversine_sql("x.lat", "x.lng", "y.lat", "y.lng")} <= 20000
"""

METRO_AREAS_SQL = f"""
SELECT city_id,
    first_value(city_id) OVER (PARTITION BY component ORDER BY population DESC, city_id) AS metro_id,
    count(*) OVER (PARTITION BY component) AS metro_cities,
    (sum(population) OVER (PARTITION BY component))::BIGINT AS metro_population
FROM city_catalogue JOIN ({connected_components_sql(_CITY_EDGES_SQL)}) ON node = city_id
"""

_PLACES_IN_DENSE_CELLS_SQL = f"""
SELECT xid, rate, {round_sql("lat", 2)} AS cell_lat, {round_sql("lon", 2)} AS cell_lon, cell_lat || ' ' || cell_lon AS cell
FROM ({LOCATED_PLACES_SQL}) QUALIFY count(*) OVER (PARTITION BY cell) >= 3
"""
_CELL_EDGES_SQL = """
SELECT x.cell AS a, y.cell AS b FROM cells AS x, cells AS y
WHERE abs(x.cell_lat - y.cell_lat) <= 0.01 AND abs(x.cell_lon - y.cell_lon) <= 0.01
"""

SIGHTSEEING_DISTRICTS_SQL = f"""
WITH busy AS MATERIALIZED ({_PLACES_IN_DENSE_CELLS_SQL}),
cells AS MATERIALIZED (SELECT DISTINCT cell, cell_lat, cell_lon FROM busy),
districts AS MATERIALIZED ({connected_components_sql(_CELL_EDGES_SQL)})
SELECT min(xid) AS district_id, count(DISTINCT cell) AS cell_count, count(*) AS poi_count, avg(rate) AS avg_rate
FROM busy JOIN districts ON node = cell GROUP BY component
"""

_NAME_EDGES_SQL = f"""
WITH named AS (SELECT *, lower(trim(name, ' ')) AS text FROM ({LOCATED_PLACES_SQL}) WHERE text != '')
SELECT x.xid AS a, y.xid AS b FROM named AS x JOIN named AS y ON y.lat BETWEEN x.lat - 0.001 AND x.lat + 0.001
WHERE {haversine_sql("x.lat", "x.lon", "y.lat", "y.lon")} <= 100
    AND (x.text = y.text OR starts_with(x.text, y.text || ' ') OR starts_with(y.text, x.text || ' '))
UNION SELECT xid, xid FROM poi_places
"""

LANDMARK_CLUSTERS_SQL = f"""
SELECT xid, component AS cluster_id, count(*) OVER (PARTITION BY component) AS cluster_size,
    row_number() OVER (PARTITION BY component ORDER BY rate DESC NULLS LAST, xid) = 1 AS is_best
FROM (SELECT DISTINCT xid, rate FROM poi_places) JOIN ({connected_components_sql(_NAME_EDGES_SQL)}) ON node = xid
"""

PLACE_TAGS_SQL = f"""
SELECT *, kind IN {CATEGORY_LIST} AS is_category FROM (
    SELECT xid, generate_subscripts(tags, 1)::INTEGER AS position, unnest(tags) AS kind
    FROM (SELECT DISTINCT xid, {split_tags_sql("kinds")} AS tags FROM poi_places)
)
"""

_DISTINCT_PLACE_TAGS_SQL = (
    f"SELECT DISTINCT xid, unnest({distinct_tags_sql('kinds')}) AS tag FROM poi_places"
)

TAG_PAIRS_SQL = f"""
WITH tagged AS (SELECT *, count(*) OVER (PARTITION BY tag) AS total FROM ({_DISTINCT_PLACE_TAGS_SQL}))
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS poi_count,
    count(*) * (SELECT count(DISTINCT xid) FROM tagged) / (a.total * b.total) AS lift
FROM tagged AS a JOIN tagged AS b ON a.xid = b.xid AND a.tag < b.tag GROUP BY a.tag, b.tag, a.total, b.total
"""

HIERARCHY_COUNTS_SQL = f"""
WITH RECURSIVE paths (kind, path) AS (
    SELECT kind, [kind] FROM poi_kinds WHERE parent_kind IS NULL
    UNION ALL
    SELECT k.kind, list_append(path, k.kind) FROM poi_kinds AS k JOIN paths ON k.parent_kind = paths.kind
)
SELECT p.kind, p.path[1] AS root_kind, (len(p.path) - 1)::INTEGER AS depth,
    count(xid) FILTER (tag = p.kind) AS direct_count, count(DISTINCT xid) AS total_count
FROM paths AS p JOIN paths AS below ON list_contains(below.path, p.kind) LEFT JOIN ({_DISTINCT_PLACE_TAGS_SQL}) ON tag = below.kind
GROUP BY p.kind, p.path
"""
