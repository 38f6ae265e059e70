"""DuckDB SQL equivalents of the queries in ``outputs``."""

from incident_atlas.operators.features import ATTRIBUTES, FEATURES
from incident_atlas.queries.inputs_sql import (
    INCIDENT_CTES,
    LABELLED_LINES_CTES,
    LINE_COUNTS,
    mode_sql,
)

WRITE_RECORDS = f"""WITH {LABELLED_LINES_CTES}
SELECT '((' || time_of_day || ',' || category || ',' || area || '),' || cluster_id || ')' AS line, count(*) AS n
FROM labelled_lines GROUP BY ALL"""

_PROFILES = " UNION ALL ".join(
    f"""SELECT 1, cluster_id, '{name}', first({name} ORDER BY {feature}, row_id)::VARCHAR
        FROM labelled_lines GROUP BY cluster_id
        UNION ALL
        SELECT 2, cluster_id, '{name}', {name}::VARCHAR FROM {mode_sql("labelled_lines", "cluster_id", name)}"""
    for name, feature in zip(ATTRIBUTES, FEATURES)
)
RUN_REPORT = f"""WITH {LABELLED_LINES_CTES}
SELECT unnest([1, 2]) AS run_no, 0::BIGINT AS cluster_id, metric, n::VARCHAR AS metric_value
FROM (UNPIVOT (SELECT {LINE_COUNTS} FROM classified) ON COLUMNS(*) INTO NAME metric VALUE n)
UNION ALL {_PROFILES}"""

SELECT_CLUSTER = f"""WITH {INCIDENT_CTES}
SELECT incident_id, cluster_id, time_of_day, category, area FROM members
WHERE cluster_id = (SELECT cluster_id FROM members GROUP BY cluster_id ORDER BY count(*) DESC, cluster_id LIMIT 1)"""
