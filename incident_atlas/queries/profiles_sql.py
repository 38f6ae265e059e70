"""DuckDB SQL equivalents of the queries in ``profiles``."""

from incident_atlas.queries.inputs_sql import (
    HOUR,
    INCIDENT_CTES,
    LABELLED_LINES_CTES,
    mode_sql,
)

PROFILE_LOWEST = f"""WITH {INCIDENT_CTES}
SELECT cluster_id, count(*) AS n, first(time_of_day ORDER BY f_time, incident_id) AS time_of_day,
       first(category ORDER BY f_category, incident_id) AS category, min(area) AS area
FROM member_points GROUP BY cluster_id"""

PROFILE_NEAREST = f"""WITH {INCIDENT_CTES},
means AS (
    SELECT cluster_id, sum(f_time) / count(*) AS c_time, sum(f_category) / count(*) AS c_category,
           sum(f_area) / count(*) AS c_area
    FROM member_points GROUP BY cluster_id)
SELECT cluster_id, count(*) AS n, first(time_of_day ORDER BY abs(f_time - c_time), incident_id) AS time_of_day,
       first(category ORDER BY abs(f_category - c_category), incident_id) AS category,
       first(area ORDER BY abs(f_area - c_area), incident_id) AS area
FROM member_points JOIN means USING (cluster_id) GROUP BY cluster_id"""

PROFILE_MODE = f"""WITH {INCIDENT_CTES}
SELECT cluster_id, n, time_of_day, coalesce(n_time_of_day, 0) AS n_time,
       category, coalesce(n_category, 0) AS n_category, area, coalesce(n_area, 0) AS n_area
FROM (SELECT cluster_id, count(*) AS n FROM members GROUP BY cluster_id)
LEFT JOIN {mode_sql("members", "cluster_id", "time_of_day")} USING (cluster_id)
LEFT JOIN {mode_sql("members", "cluster_id", "category")} USING (cluster_id)
LEFT JOIN {mode_sql("members", "cluster_id", "area")} USING (cluster_id)"""

PROFILE_TOP_VALUES = f"""WITH {INCIDENT_CTES},
seen AS (
    SELECT cluster_id, 'area' AS attribute_name, area::VARCHAR AS attribute_value, area AS number FROM members
    UNION ALL SELECT cluster_id, 'category', category, 0 FROM members
    UNION ALL SELECT cluster_id, 'time_of_day', time_of_day, 0 FROM members),
counts AS (SELECT *, count(*) AS n FROM seen WHERE attribute_value IS NOT NULL GROUP BY ALL)
SELECT cluster_id, attribute_name,
       row_number() OVER (own ORDER BY n DESC, number, attribute_value)::INTEGER AS value_rank,
       attribute_value, n, n / sum(n) OVER own AS share_in_cluster,
       share_in_cluster / (sum(n) OVER (PARTITION BY attribute_name, attribute_value)
                           / sum(n) OVER (PARTITION BY attribute_name)) AS lift
FROM counts WINDOW own AS (PARTITION BY cluster_id, attribute_name) QUALIFY value_rank <= 5"""

PROFILE_WEEKLY_HOURS = f"""WITH {INCIDENT_CTES},
counts AS (
    SELECT cluster_id, isodow(occurred_on) AS weekday_no, {HOUR} AS hour_of_day, count(*) AS found
    FROM members WHERE weekday_no + hour_of_day IS NOT NULL GROUP BY ALL),
days AS (SELECT cluster_id, unnest(range(1, 8))::INTEGER AS weekday_no FROM (SELECT DISTINCT cluster_id FROM counts)),
slots AS (SELECT *, unnest(range(24))::INTEGER AS hour_of_day FROM days)
SELECT slots.*, coalesce(found, 0) AS n, n / sum(n) OVER (PARTITION BY cluster_id) AS share_in_cluster,
       row_number() OVER (PARTITION BY cluster_id ORDER BY n DESC, weekday_no, hour_of_day) = 1 AS is_peak
FROM slots LEFT JOIN counts USING (cluster_id, weekday_no, hour_of_day)"""

COMMUNITY_HOT_SPOTS = f"""WITH {LABELLED_LINES_CTES}
SELECT area, n, n / sum(n) OVER () AS share_of_all, rank() OVER (ORDER BY n DESC)::INTEGER AS area_rank,
       category AS top_category, time_of_day AS top_time, cluster_id AS top_cluster_id
FROM (SELECT area, count(*) AS n FROM labelled_lines GROUP BY area)
JOIN {mode_sql("labelled_lines", "area", "category")} USING (area)
JOIN {mode_sql("labelled_lines", "area", "time_of_day")} USING (area)
JOIN {mode_sql("labelled_lines", "area", "cluster_id")} USING (area)"""
