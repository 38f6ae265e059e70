"""DuckDB SQL equivalents of the queries in ``quality``."""

from incident_atlas.operators.features import CENTROID_COLUMNS, FEATURES
from incident_atlas.queries.inputs_sql import (
    INCIDENT_CTES,
    distance,
    lloyd_sql,
    rank_centroids_sql,
)

_MEANS = "avg(f_time) AS c_time, avg(f_category) AS c_category, avg(f_area) AS c_area"
_SPREAD_CTES = f"""
means AS (SELECT cluster_id, {_MEANS} FROM assigned GROUP BY cluster_id),
errors AS (SELECT *, {distance(FEATURES, CENTROID_COLUMNS)} AS error FROM assigned JOIN means USING (cluster_id)),
spread AS (
    SELECT cluster_id, c_time, c_category, c_area, count(*) AS n, sum(error) AS cost,
           avg(sqrt(error)) AS mean_radius, max(sqrt(error)) AS max_radius
    FROM errors GROUP BY ALL)"""

ENCODING_COLLISIONS = f"""WITH {INCIDENT_CTES},
texts AS (
    SELECT 'time_of_day' AS attribute_name, f_time::BIGINT AS code, time_of_day AS text, count(*) AS n
    FROM encoded GROUP BY ALL
    UNION ALL SELECT 'category', f_category::BIGINT, category, count(*) FROM encoded GROUP BY ALL)
SELECT attribute_name, code, count(*) AS n_values, sum(n)::BIGINT AS n_rows,
       first(text ORDER BY n DESC, text) AS top_value, (sum(n) - max(n))::BIGINT AS n_other
FROM texts WHERE text IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

_DOMINANCE = " UNION ALL ".join(
    f"""SELECT '{feature}' AS feature_name, count(*) AS n, min({feature}) AS min_value, max({feature}) AS max_value,
               avg({feature}) AS mean_value, var_pop({feature}) AS variance_value,
               count(*) FILTER ({rank_centroids_sql("model", [feature], [centroid_column])}[1].id = cluster_id) AS n_same_label
        FROM (SELECT *, (SELECT list(base) FROM base) AS model FROM assigned)"""
    for feature, centroid_column in zip(FEATURES, CENTROID_COLUMNS)
)
FEATURE_DOMINANCE = f"""WITH {INCIDENT_CTES}
SELECT * EXCLUDE (n_same_label), variance_value / nullif(sum(variance_value) OVER (), 0) AS variance_share, n_same_label
FROM ({_DOMINANCE})"""

CLUSTER_SPREAD = f"""WITH {INCIDENT_CTES}, {_SPREAD_CTES},
rivals AS (
    SELECT a.cluster_id, b.cluster_id AS rival_id,
           (a.mean_radius + b.mean_radius) / sqrt({distance([f"a.{c}" for c in CENTROID_COLUMNS], CENTROID_COLUMNS, "b.")}) AS worst_overlap
    FROM spread a JOIN spread b ON (a.c_time, a.c_category, a.c_area) != (b.c_time, b.c_category, b.c_area)
    QUALIFY row_number() OVER (PARTITION BY a.cluster_id ORDER BY worst_overlap DESC, rival_id) = 1)
SELECT cluster_id, n, cost, mean_radius, max_radius, rival_id, worst_overlap
FROM spread LEFT JOIN rivals USING (cluster_id)"""

CLUSTER_SILHOUETTE = f"""WITH {INCIDENT_CTES}, {_SPREAD_CTES},
totals AS (
    SELECT incident_id, cluster_id, c.cluster_id = cluster_id AS is_own, c.n AS size,
           c.n * ({distance(FEATURES, CENTROID_COLUMNS, "c.")}) + c.cost AS total
    FROM (SELECT *, unnest((SELECT list(spread) FROM spread)) AS c FROM assigned)),
scores AS (
    SELECT cluster_id, min(total / nullif(size - 1, 0)) FILTER (is_own) AS a,
           min(total / size) FILTER (NOT is_own) AS b, coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS score
    FROM totals GROUP BY incident_id, cluster_id)
SELECT cluster_id, count(*) AS n, avg(score) AS silhouette, (SELECT avg(score) FROM scores) AS overall_silhouette
FROM scores GROUP BY cluster_id"""

CLUSTER_OUTLIERS = f"""WITH {INCIDENT_CTES},
cutoffs AS (
    SELECT cluster_id, list(distance ORDER BY distance)[(99 * count(*) + 99) // 100] AS cutoff
    FROM assigned GROUP BY cluster_id)
SELECT incident_id, cluster_id, time_of_day, category, area, distance, cutoff
FROM assigned JOIN cutoffs USING (cluster_id) WHERE distance > cutoff"""


def _table(group_keys: str) -> str:
    return f"""(SELECT {{'pairs': sum(size * (size - 1) / 2), 'entropy': -sum(share * ln(share))}}
                FROM (SELECT count(*) AS size, count(*) / sum(count(*)) OVER () AS share FROM pairs GROUP BY {group_keys}))"""


LABEL_AGREEMENT = f"""WITH {INCIDENT_CTES},
pairs AS (SELECT a.cluster_id AS model_id, s.cluster_id AS stored_id FROM assigned a JOIN stored s USING (incident_id)),
sums AS (
    SELECT count(*) AS n, {_table("model_id, stored_id")} AS joint, {_table("model_id")} AS a,
           {_table("stored_id")} AS b,
           (SELECT sum(most) FROM (SELECT list_max(map_values(histogram(stored_id))) AS most
                                   FROM pairs GROUP BY model_id)) AS pure
    FROM pairs),
chance AS (SELECT *, a.pairs * b.pairs / nullif(n * (n - 1) / 2, 0) AS expected FROM sums)
SELECT n, pure / n AS purity,
       (joint.pairs - expected) / nullif((a.pairs + b.pairs) / 2 - expected, 0) AS adjusted_rand,
       (a.entropy + b.entropy - joint.entropy) / nullif((a.entropy + b.entropy) / 2, 0) AS normalized_mi
FROM chance"""

MODEL_TRANSITIONS = f"""WITH RECURSIVE {INCIDENT_CTES}, {lloyd_sql("points", "base")},
moves AS (
    SELECT a.cluster_id AS from_id, m.cluster_id AS to_id, count(*) AS n
    FROM assigned a JOIN membership m USING (incident_id) GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY from_id) AS share_of_from, n / sum(n) OVER (PARTITION BY to_id) AS share_of_to
FROM moves"""

_MONTHLY_CENTROID_COLUMNS = [
    f"m.{centroid_column}" for centroid_column in CENTROID_COLUMNS
]
CLUSTER_DRIFT_BY_MONTH = f"""WITH {INCIDENT_CTES},
monthly AS (
    SELECT date_trunc('month', occurred_on)::DATE AS month_start, cluster_id, count(*) AS n, {_MEANS}
    FROM assigned WHERE occurred_on IS NOT NULL GROUP BY ALL)
SELECT m.month_start, m.cluster_id, m.n, m.n / sum(m.n) OVER (PARTITION BY m.month_start) AS share_of_month,
       m.c_time, m.c_category, m.c_area, {distance(_MONTHLY_CENTROID_COLUMNS, CENTROID_COLUMNS, "base.")} AS shift_from_model,
       {distance(_MONTHLY_CENTROID_COLUMNS, CENTROID_COLUMNS, "earlier.")} AS shift_from_previous
FROM monthly m JOIN base USING (cluster_id)
LEFT JOIN monthly earlier
    ON earlier.cluster_id = m.cluster_id AND earlier.month_start + INTERVAL 1 MONTH = m.month_start"""
