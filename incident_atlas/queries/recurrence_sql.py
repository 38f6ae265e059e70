"""DuckDB SQL equivalents of the queries in ``recurrence``."""

from incident_atlas.queries.inputs_sql import HOUR

BACKTEST_HOT_SPOTS = f"""WITH
timed AS MATERIALIZED (
    SELECT area, {HOUR} AS hour_of_day, occurred_on, received_at, date_trunc('month', occurred_on)::DATE AS month_start
    FROM incidents WHERE area IS NOT NULL AND occurred_on IS NOT NULL AND hour_of_day IS NOT NULL),
months AS (SELECT month_start, count(*) AS n_month FROM timed GROUP BY ALL),
history AS (
    SELECT months.month_start, area, hour_of_day, count(*) AS n_before
    FROM months JOIN timed ON occurred_on < months.month_start AND received_at < months.month_start GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY n_before DESC, area, hour_of_day) AS place,
           count(*) OVER (PARTITION BY month_start) AS n_ranked
    FROM history),
scored AS (
    SELECT *, 100 * (place - 1) < n_ranked * top_percent AS hot
    FROM (SELECT *, unnest([1, 5, 10, 20]) AS top_percent FROM months)
    LEFT JOIN ranked USING (month_start)
    LEFT JOIN (SELECT month_start, area, hour_of_day, count(*) AS n FROM timed GROUP BY ALL)
        USING (month_start, area, hour_of_day))
SELECT month_start, top_percent, coalesce(sum(n_before), 0)::BIGINT AS n_history, count(*) FILTER (hot) AS n_slots,
       n_month, coalesce(sum(n) FILTER (hot), 0)::BIGINT AS n_hits, n_hits / n_month AS hit_rate
FROM scored GROUP BY month_start, top_percent, n_month"""

LINK_INCIDENT_SERIES = """WITH RECURSIVE
points AS MATERIALIZED (
    SELECT category, occurred_on, east_km, north_km, min(incident_id) AS point, count(*) AS copies
    FROM incidents
    WHERE category IS NOT NULL AND occurred_on IS NOT NULL AND isfinite(east_km) AND isfinite(north_km) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT p.point, q.point AS other
    FROM (SELECT *, occurred_on + unnest(range(-7, 8))::INTEGER AS near_day FROM points) p
    JOIN points q ON p.category = q.category AND near_day = q.occurred_on
    WHERE (p.east_km - q.east_km) * (p.east_km - q.east_km) + (p.north_km - q.north_km) * (p.north_km - q.north_km)
          <= 0.04::DOUBLE),
reach AS (
    SELECT point, point AS origin FROM points
    UNION
    SELECT other, origin FROM reach JOIN links USING (point) WHERE origin < other),
series AS (
    SELECT *, (sum(copies) OVER whole)::BIGINT AS n_series,
           min(occurred_on) OVER whole AS first_on, max(occurred_on) OVER whole AS last_on
    FROM points JOIN (SELECT point, min(origin) AS series_id FROM reach GROUP BY point) USING (point)
    WINDOW whole AS (PARTITION BY series_id))
SELECT incident_id, series_id, n_series, first_on, last_on
FROM incidents LEFT JOIN series USING (category, occurred_on, east_km, north_km)"""
