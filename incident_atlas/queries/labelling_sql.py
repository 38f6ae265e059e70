"""DuckDB reference queries for ``labelling``."""

from incident_atlas.operators.features import CENTROID_COLUMNS, FEATURES
from incident_atlas.queries.inputs_sql import (
    INCIDENT_CTES,
    assign_nearest_sql,
    distance,
)

_SUMS = """SELECT cluster_id, count(*) AS n, sum(f_time) AS sum_time, sum(f_category) AS sum_category,
                  sum(f_area) AS sum_area
           FROM member_points GROUP BY cluster_id"""

SQUARED_DISTANCE = f"""WITH {INCIDENT_CTES}
SELECT incident_id, {distance(FEATURES, CENTROID_COLUMNS, "c.")} AS distance
FROM (SELECT *, (SELECT arg_min(base, cluster_id) FROM base) AS c FROM encoded)"""

ASSIGN_NEAREST = f"WITH {INCIDENT_CTES} SELECT incident_id, cluster_id, distance FROM ({assign_nearest_sql('encoded')})"

ASSIGN_MANY_CENTROIDS = f"""WITH {INCIDENT_CTES}
SELECT incident_id, cluster_id, distance, ranking[2].id AS second_id, ranking[2].distance AS second_distance
FROM ({assign_nearest_sql("points", "fine")})"""

NEAREST_INCIDENTS = f"""WITH {INCIDENT_CTES},
scored AS (
    SELECT *, c.cluster_id, {distance(FEATURES, CENTROID_COLUMNS, "c.")} AS distance
    FROM (SELECT *, unnest((SELECT list(base) FROM base)) AS c FROM points))
SELECT cluster_id, row_number() OVER (PARTITION BY cluster_id ORDER BY distance, incident_id)::INTEGER AS near_rank,
       incident_id, time_of_day, category, area, distance
FROM scored QUALIFY near_rank <= 20"""

LABEL_RECORDS = f"""WITH {INCIDENT_CTES}
SELECT incident_id, time_of_day, category, area, cluster_id FROM incidents LEFT JOIN stored USING (incident_id)"""

ATTACH_CENTROID = f"""WITH {INCIDENT_CTES}
SELECT incident_id, cluster_id, c_time, c_category, c_area FROM members JOIN base USING (cluster_id)"""

RECORD_DETAIL = f"""WITH {INCIDENT_CTES}
SELECT incident_id, time_of_day, category, area, f_time, f_category, f_area, cluster_id, c_time, c_category, c_area,
       {distance(FEATURES, CENTROID_COLUMNS)} AS distance
FROM members JOIN base USING (cluster_id)"""

CLUSTER_SUMS = f"WITH {INCIDENT_CTES} {_SUMS}"

CENTROID_MEANS = f"""WITH {INCIDENT_CTES}
SELECT *, sum_time / n AS c_time, sum_category / n AS c_category, sum_area / n AS c_area FROM ({_SUMS})"""

CENTROID_SHIFT = f"""WITH {INCIDENT_CTES}
SELECT cluster_id, {distance(["sum_time / n", "sum_category / n", "sum_area / n"], CENTROID_COLUMNS)} AS shift,
       sum(shift) OVER () AS total_shift
FROM ({_SUMS}) JOIN base USING (cluster_id)"""

NUMBER_CENTROIDS = f"""WITH {INCIDENT_CTES}
SELECT row_number() OVER (ORDER BY n DESC, old_id) AS cluster_id, old_id, n, c_time, c_category, c_area
FROM (SELECT cluster_id AS old_id, count(*) AS n FROM assigned GROUP BY ALL) JOIN base ON old_id = base.cluster_id"""
