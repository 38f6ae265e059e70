"""Shared SQL fragments for the DuckDB reference queries. They favour readability over performance."""

from collections.abc import Sequence

from incident_atlas.operators.features import CENTROID_COLUMNS, FEATURES


def _parse_integer_sql(expr: str) -> str:
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), try_cast({expr} AS INTEGER), NULL)"


def _utf16_code_units_sql(expr: str) -> str:
    return f"""flatten(list_transform(regexp_extract_all({expr}, '(?s).'), lambda c:
        if(unicode(c) < 65536, [unicode(c)], [55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024])))::BIGINT[]"""


def hash_code(expr: str) -> str:
    hash_step = (
        "xor(xor(((h * 32 + 2147483648) & 4294967295) - 2147483648, h >> 27), u)"
    )
    return f"(list_reduce({_utf16_code_units_sql(expr)}, lambda h, u: {hash_step}, 0::BIGINT) % 2147483647)"


def byte_sum(expr: str) -> str:
    return f"list_reduce({_utf16_code_units_sql(expr)}, lambda total, u: total + xor(u & 255, 128) - 128, 0::BIGINT)"


def featurize_sql(table: str) -> str:
    return f"""SELECT *, {hash_code("time_of_day")}::DOUBLE AS f_time, {byte_sum("category")}::DOUBLE AS f_category,
                      area::DOUBLE AS f_area FROM {table}"""


def distance(left: Sequence[str], right: Sequence[str], prefix: str = "") -> str:
    return " + ".join(
        f"({a} - {prefix}{b}) * ({a} - {prefix}{b})" for a, b in zip(left, right)
    )


def rank_centroids_sql(
    centroids_expr: str,
    feature_cols: Sequence[str] = FEATURES,
    centroid_cols: Sequence[str] = CENTROID_COLUMNS,
) -> str:
    """Build SQL that maps the list ``centroids_expr`` to (distance, id) structs, sorted nearest first."""
    struct_expr = f"{{'distance': {distance(feature_cols, centroid_cols, 'c.')}, 'id': c.cluster_id}}"
    return f"list_sort(list_transform({centroids_expr}, lambda c: {struct_expr}))"


def assign_nearest_sql(table: str, set_name: str = "base") -> str:
    """Build a query over ``table`` that adds a ``ranking`` of the set's centroids and the nearest one's id and distance."""
    centroids_expr = (
        f"(SELECT list(c) FROM centroid_sets c WHERE set_name = '{set_name}')"
    )
    return f"""SELECT * EXCLUDE (model), {rank_centroids_sql("model")} AS ranking, ranking[1].distance AS distance,
                      if(distance IS NULL, 0, ranking[1].id) AS cluster_id
               FROM (SELECT *, {centroids_expr} AS model FROM {table})"""


def mode_sql(table: str, group_by: str, value_col: str) -> str:
    """Build a subquery for each group's mode of ``value_col`` and its count, breaking ties by lowest value."""
    return f"""(SELECT {group_by}, {value_col}, count(*) AS n_{value_col} FROM {table} WHERE {value_col} IS NOT NULL
                GROUP BY {group_by}, {value_col}
                QUALIFY row_number() OVER (PARTITION BY {group_by} ORDER BY count(*) DESC, {value_col}) = 1)"""


def lloyd_sql(
    points: str,
    initial_centroids: str,
    feature_cols: Sequence[str] = FEATURES,
    centroid_cols: Sequence[str] = CENTROID_COLUMNS,
) -> str:
    """Build the k-means CTEs ``passes``, ``last_pass`` and ``membership``, with one fit per ``set_name`` in ``initial_centroids``."""

    def format_per_axis(template: str) -> str:
        return ", ".join(
            template.format(f=feature_col, c=centroid_col)
            for feature_col, centroid_col in zip(feature_cols, centroid_cols)
        )

    def assign_clusters_sql(centroids_table: str) -> str:
        models_expr = f"(SELECT list(m) FROM (SELECT set_name, list(c) AS model FROM {centroids_table} c GROUP BY set_name) m)"
        return f"""SELECT * EXCLUDE (run), run.set_name, {rank_centroids_sql("run.model", feature_cols, centroid_cols)}[1].id AS cluster_id
                   FROM (SELECT *, unnest({models_expr}) AS run FROM {points})"""

    updated_coords = [
        f"coalesce(total_{feature_col} / size, {centroid_col})"
        for feature_col, centroid_col in zip(feature_cols, centroid_cols)
    ]
    return f"""
passes AS (
    SELECT set_name, 0 AS pass_no, cluster_id, NULL::BIGINT AS n, {format_per_axis("NULL::DOUBLE AS sum_{f}")}, {format_per_axis("{c}")},
           NULL::DOUBLE AS shift
    FROM {initial_centroids}
    UNION ALL (
        WITH moving AS (
            SELECT * FROM passes WHERE pass_no < 100
            QUALIFY pass_no = 0 OR sum(shift) OVER (PARTITION BY set_name) > 0.1::DOUBLE),
        totals AS (
            SELECT set_name, cluster_id, count(*) AS size, {format_per_axis("sum({f}) AS total_{f}")}
            FROM ({assign_clusters_sql("moving")}) GROUP BY ALL)
        SELECT set_name, pass_no + 1, cluster_id, coalesce(size, 0), {format_per_axis("coalesce(total_{f}, 0)")},
               {", ".join(updated_coords)}, {distance(updated_coords, centroid_cols)}
        FROM moving LEFT JOIN totals USING (set_name, cluster_id))),
last_pass AS (SELECT * FROM passes QUALIFY pass_no = max(pass_no) OVER (PARTITION BY set_name)),
pass_before AS (SELECT * FROM passes QUALIFY pass_no = max(pass_no) OVER (PARTITION BY set_name) - 1),
membership AS (
    SELECT *, {distance(feature_cols, centroid_cols)} AS error
    FROM ({assign_clusters_sql("pass_before")}) JOIN last_pass USING (set_name, cluster_id))"""


CLASSIFIED_CTES = f"""
split AS (
    SELECT *, if(line != '' AND rtrim(line, ',') = '', [], string_split(rtrim(line, ','), ',')) AS fields
    FROM incident_lines),
classified AS (
    SELECT *, string_split(rtrim(fields[1], ' '), ' ') AS stamp, string_split(rtrim(stamp[2], ':'), ':') AS clock,
           {_parse_integer_sql("clock[1]")} AS hour_value, {_parse_integer_sql("fields[4]")} AS area,
           CASE WHEN len(fields) != 4 THEN 'field_count'
                WHEN len(stamp) < 3 OR len(clock) < 3 OR hour_value IS NULL THEN 'clock'
                WHEN area IS NULL THEN 'area'
                WHEN fields[2] = '' THEN 'category' END AS reason,
           CASE WHEN reason IS NULL THEN 'kept' WHEN reason = 'field_count' THEN 'filtered'
                ELSE 'malformed' END AS line_status
    FROM split)"""

PARSED_CTES = f"""{CLASSIFIED_CTES},
parsed AS (
    SELECT row_id,
           CASE WHEN stamp[3] = 'PM' AND hour_value != 12
                    THEN ((hour_value::BIGINT + 12 + 2147483648) % 4294967296 - 2147483648)::VARCHAR
                WHEN stamp[3] != 'PM' AND hour_value = 12 THEN '0'
                ELSE clock[1] END || ':' || clock[2] || ':' || clock[3] AS time_of_day,
           fields[2] AS category, area
    FROM classified WHERE reason IS NULL)"""

LABELLED_LINES_CTES = f"""{PARSED_CTES},
encoded_lines AS MATERIALIZED ({featurize_sql("parsed")}),
labelled_lines AS ({assign_nearest_sql("encoded_lines")})"""

LINE_COUNTS = """count(*) AS n_read, count(*) FILTER (line_status = 'filtered') AS n_filtered,
       count(*) FILTER (line_status = 'malformed') AS n_malformed, count(*) FILTER (line_status = 'kept') AS n_kept"""

# Extract the hour and the seconds since midnight; both are null for invalid time strings.
VALID_TIME = (
    "regexp_full_match(time_of_day, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"
)
HOUR = f"hour(if({VALID_TIME}, try_cast(time_of_day AS TIME), NULL))::INTEGER"
SECONDS = f"epoch(if({VALID_TIME}, try_cast(time_of_day AS TIME), NULL))"

INCIDENT_CTES = f"""
base AS (SELECT * FROM centroid_sets WHERE set_name = 'base'),
stored AS (SELECT DISTINCT incident_id, cluster_id FROM incident_labels WHERE cluster_id IS NOT NULL),
encoded AS MATERIALIZED ({featurize_sql("incidents")}),
points AS (SELECT * FROM encoded WHERE f_time + f_category + f_area IS NOT NULL),
members AS (SELECT * FROM encoded JOIN stored USING (incident_id)),
member_points AS (SELECT * FROM points JOIN stored USING (incident_id)),
assigned AS ({assign_nearest_sql("points")})"""
