"""The spatial queries in DuckDB SQL. Neighbours are found by brute force."""

from demandcast.queries.inputs_sql import CELL_CTES, PANEL_CTES

CELL_DIMENSION = f"WITH {PANEL_CTES}, {CELL_CTES} SELECT *, sqrt(lat * lat + lon * lon) AS lat_lon_norm FROM cells"

CENTROID_BY_ROWS = f"""
WITH {PANEL_CTES}, {CELL_CTES}
SELECT split, row_id, lat AS gh_lat, lon AS gh_lon,
    lat - avg(lat) OVER (PARTITION BY split) AS gh_dlat, lon - avg(lon) OVER (PARTITION BY split) AS gh_dlon,
    sqrt(gh_dlat * gh_dlat + gh_dlon * gh_dlon) AS gh_dist_centroid
FROM panel JOIN cells USING (geohash)"""

CENTROID_BY_CELLS = f"""
WITH {PANEL_CTES}, {CELL_CTES}
SELECT geohash, lat - avg(lat) OVER () AS gh_dlat, lon - avg(lon) OVER () AS gh_dlon,
    sqrt(gh_dlat * gh_dlat + gh_dlon * gh_dlon) AS gh_dist_centroid
FROM cells"""

NEAREST_CELLS = f"""
WITH {PANEL_CTES}, {CELL_CTES},
distances AS (
    SELECT a.geohash, b.geohash AS neighbour, 2 * asin(sqrt(least(1,
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
    ))) AS dist
    FROM cells a JOIN cells b ON a.geohash <> b.geohash
),
ties AS (
    SELECT *, min(dist) OVER (PARTITION BY geohash ORDER BY dist RANGE BETWEEN 1e-12 PRECEDING AND CURRENT ROW) AS tie
    FROM distances
)
SELECT geohash, (row_number() OVER (PARTITION BY geohash ORDER BY tie, neighbour))::INT AS place, neighbour, dist
FROM ties QUALIFY place <= 8"""

NEIGHBOUR_STATS = f"""
WITH {PANEL_CTES},
levels AS (SELECT geohash AS neighbour, avg(demand) AS v FROM day48 GROUP BY geohash),
edges AS (SELECT * FROM ({NEAREST_CELLS}) LEFT JOIN levels USING (neighbour))
SELECT geohash,
    CASE WHEN count(v) = 8 THEN avg(v) END AS knn_d48_mean,
    CASE WHEN count(v) = 8 THEN stddev_pop(v) END AS knn_d48_std,
    CASE WHEN count(v) = 8 THEN sum(v / (dist + 1e-6)) / sum(1 / (dist + 1e-6)) END AS knn_d48_wmean,
    CASE WHEN count(place) = 8 THEN count(*) FILTER (v > (SELECT avg(v) FROM levels)) END::INT AS knn_high_neighbours
FROM (SELECT DISTINCT geohash FROM panel) LEFT JOIN edges USING (geohash) GROUP BY geohash"""

FEATURES_SPATIAL = f"""
WITH {PANEL_CTES}
SELECT split, row_id, geohash, lat AS gh_lat, lon AS gh_lon, lat_err AS gh_lat_err, lon_err AS gh_lon_err,
    lat_lon_norm AS gh_norm, gh_dlat, gh_dlon, gh_dist_centroid,
    coalesce(COLUMNS('knn_.*')::DOUBLE, median(COLUMNS('knn_.*')::DOUBLE) OVER (PARTITION BY split))
FROM panel
JOIN ({CELL_DIMENSION}) USING (geohash)
JOIN ({CENTROID_BY_CELLS}) USING (geohash)
JOIN ({NEIGHBOUR_STATS}) USING (geohash)"""
