"""DuckDB reference queries for ``kmeans``."""

from incident_atlas.operators.features import CENTROID_COLUMNS, FEATURES
from incident_atlas.queries.inputs_sql import INCIDENT_CTES, lloyd_sql

_SUMS = "sum_f_time AS sum_time, sum_f_category AS sum_category, sum_f_area AS sum_area"
_COSTS = "(SELECT cluster_id, sum(error) AS cost FROM membership GROUP BY cluster_id)"
_RUNS = """(
    SELECT set_name, count(*)::INTEGER AS k, count(*) FILTER (n > 0)::INTEGER AS k_used, max(pass_no) AS passes,
           sum(shift) <= 0.1::DOUBLE AS converged,
           (SELECT coalesce(sum(error), 0) FROM membership m WHERE m.set_name = last_pass.set_name) AS cost
    FROM last_pass GROUP BY set_name)"""

KMEANS_ONE_PASS = f"""WITH RECURSIVE {INCIDENT_CTES}, {lloyd_sql("points", "base")}
SELECT cluster_id, n, {_SUMS}, c_time, c_category, c_area, shift, sum(shift) OVER () AS total_shift
FROM passes WHERE pass_no = 1"""

KMEANS_LLOYD = f"""WITH RECURSIVE {INCIDENT_CTES}, {lloyd_sql("points", "base")}
SELECT cluster_id, n, c_time, c_category, c_area, coalesce(cost, 0) AS cost, pass_no AS passes,
       sum(shift) OVER () <= 0.1::DOUBLE AS converged
FROM last_pass LEFT JOIN {_COSTS} USING (cluster_id)"""

KMEANS_HISTORY = f"""WITH RECURSIVE {INCIDENT_CTES}, {lloyd_sql("points", "base")}
SELECT pass_no, cluster_id, n, {_SUMS}, c_time, c_category, c_area, shift FROM passes"""

_MEAN = "(SELECT coalesce(avg({f}), 0) FROM points)"
_SCALE = "(SELECT coalesce(nullif(stddev_pop({f}), 0), 1) FROM points)"


def _format_per_axis(template: str) -> str:
    return ", ".join(
        template.format(f=feature_col, c=centroid_col)
        for feature_col, centroid_col in zip(FEATURES, CENTROID_COLUMNS)
    )


KMEANS_STANDARDIZED = f"""WITH RECURSIVE {INCIDENT_CTES},
scaled_points AS MATERIALIZED (
    SELECT incident_id, {_format_per_axis(f"({{f}} - {_MEAN}) / {_SCALE} AS {{f}}")} FROM points),
scaled_base AS (SELECT set_name, cluster_id, {_format_per_axis(f"({{c}} - {_MEAN}) / {_SCALE} AS {{c}}")} FROM base),
{lloyd_sql("scaled_points", "scaled_base")},
means AS (
    SELECT cluster_id, sum(error) AS cost, {_format_per_axis("avg(points.{f}) AS {c}")}
    FROM membership JOIN points USING (incident_id) GROUP BY cluster_id)
SELECT cluster_id, n, {_format_per_axis(f"coalesce(means.{{c}}, last_pass.{{c}} * {_SCALE} + {_MEAN}) AS {{c}}")},
       coalesce(cost, 0) AS cost, pass_no AS passes
FROM last_pass LEFT JOIN means USING (cluster_id)"""

KMEANS_BEST_OF_STARTS = f"""WITH RECURSIVE {INCIDENT_CTES},
{lloyd_sql("points", "centroid_sets WHERE set_role = 'start'")}
SELECT set_name, k, k - k_used AS n_empty, passes, converged, cost, cost <= min(cost) OVER () * (1 + 1e-9) AS is_best
FROM {_RUNS}"""

KMEANS_CHOOSE_K = f"""WITH RECURSIVE {INCIDENT_CTES},
{lloyd_sql("points", "centroid_sets WHERE set_role = 'sweep'")},
runs AS (
    SELECT *, (SELECT count(*) FROM points) AS size,
           (SELECT count(*) * (var_pop(f_time) + var_pop(f_category) + var_pop(f_area)) FROM points) AS total
    FROM {_RUNS})
SELECT set_name, k, k_used, passes, cost, 1 - cost / nullif(total, 0) AS explained_share,
       ((total - cost) / nullif(k_used - 1, 0)) / nullif(cost / nullif(size - k_used, 0), 0) AS variance_ratio
FROM runs"""
