"""DuckDB SQL equivalents of the queries in ``other_features``."""

from incident_atlas.operators.features import SPATIAL_CENTROID_COLUMNS, POSITION_COLUMNS
from incident_atlas.queries.inputs_sql import SECONDS, mode_sql, lloyd_sql

_HAS_POSITION = "isfinite(east_km) AND isfinite(north_km)"
_EXAMPLE_CENTROID_COLUMNS = (
    "'examples' AS set_name, cluster_id, east_km AS c_east, north_km AS c_north"
)
_ANGLE = f"2 * pi() * {SECONDS} / 86400"

KMEANS_OWN_FEATURES = f"""WITH RECURSIVE
located AS (SELECT incident_id, east_km, north_km FROM incidents WHERE {_HAS_POSITION}),
examples AS (SELECT {_EXAMPLE_CENTROID_COLUMNS} FROM example_incidents),
{lloyd_sql("located", "examples", POSITION_COLUMNS, SPATIAL_CENTROID_COLUMNS)}
SELECT incident_id, coalesce(cluster_id, 0) AS cluster_id, c_east, c_north
FROM incidents LEFT JOIN membership USING (incident_id)"""

KMEANS_TIME_AND_PLACE = f"""WITH RECURSIVE
timed AS MATERIALIZED (
    SELECT east_km, north_km, 5 * cos({_ANGLE}) AS x, 5 * sin({_ANGLE}) AS y
    FROM incidents WHERE {_HAS_POSITION} AND x IS NOT NULL),
examples AS (SELECT {_EXAMPLE_CENTROID_COLUMNS}, 5 * cos({_ANGLE}) AS c_cos, 5 * sin({_ANGLE}) AS c_sin FROM example_incidents),
{lloyd_sql("timed", "examples", (*POSITION_COLUMNS, "x", "y"), (*SPATIAL_CENTROID_COLUMNS, "c_cos", "c_sin"))}
SELECT cluster_id, n, c_east, c_north, c_cos, c_sin, (atan2(c_sin, c_cos) * 12 / pi() + 24) % 24 AS typical_hour,
       pass_no AS passes
FROM last_pass"""

DENSITY_HOT_SPOTS = f"""WITH RECURSIVE
placed AS (
    SELECT *, [floor(4 * east_km)::BIGINT, floor(4 * north_km)::BIGINT] AS cell
    FROM incidents WHERE abs(east_km) <= 1000000 AND abs(north_km) <= 1000000),
dense AS (SELECT cell FROM placed GROUP BY cell QUALIFY count(*) * count(*) OVER () >= 3 * sum(count(*)) OVER ()),
reach AS (
    SELECT cell, cell AS other FROM dense
    UNION
    SELECT reach.cell, dense.cell
    FROM reach JOIN dense ON abs(other[1] - dense.cell[1]) <= 1 AND abs(other[2] - dense.cell[2]) <= 1),
inside AS (SELECT * FROM placed JOIN (SELECT cell, min(other) AS spot FROM reach GROUP BY cell) USING (cell))
SELECT spot[1] AS cell_east, spot[2] AS cell_north, n_cells, n, c_east, c_north, category AS top_category
FROM (SELECT spot, count(DISTINCT cell) AS n_cells, count(*) AS n, avg(east_km) AS c_east, avg(north_km) AS c_north
      FROM inside GROUP BY spot)
LEFT JOIN {mode_sql("inside", "spot", "category")} USING (spot)"""
