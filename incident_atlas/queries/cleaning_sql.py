"""DuckDB reference queries for ``cleaning``."""

from incident_atlas.queries.inputs_sql import (
    CLASSIFIED_CTES,
    LINE_COUNTS,
    PARSED_CTES,
    byte_sum,
    featurize_sql,
    hash_code,
)

SPLIT_FIELDS = f"""WITH {CLASSIFIED_CTES}
SELECT row_id, (generate_subscripts(fields, 1) - 1)::INTEGER AS field_no, unnest(fields) AS field FROM split"""

DROP_INCOMPLETE = f"""WITH {CLASSIFIED_CTES}
SELECT row_id, fields[1] AS timestamp_text, fields[2] AS category, fields[3] AS place, fields[4] AS area_text
FROM split WHERE len(fields) = 4"""

CLASSIFY_LINES = f"""WITH {CLASSIFIED_CTES}
SELECT row_id, len(fields)::INTEGER AS n_fields, line_status, reason FROM classified"""

NORMALIZE_TIME = f"""WITH {PARSED_CTES}
SELECT row_id, fields[1] AS timestamp_text, time_of_day FROM parsed JOIN split USING (row_id)"""

PARSE_INCIDENTS = f"WITH {PARSED_CTES} SELECT * FROM parsed"

INGEST_COUNTS = f"WITH {CLASSIFIED_CTES} SELECT {LINE_COUNTS} FROM classified"

VALIDATE_INCIDENT_FILES = f"""WITH {CLASSIFIED_CTES}
SELECT file_name, {LINE_COUNTS}, n_malformed = 0 AS accepted,
       min(row_id) FILTER (line_status = 'malformed') AS first_bad_row_id,
       arg_min(reason, row_id) FILTER (line_status = 'malformed') AS first_bad_reason,
       arg_min(line, row_id) FILTER (line_status = 'malformed') AS first_bad_line
FROM classified GROUP BY file_name"""

HASH_ENCODE = f"""
SELECT *, {hash_code("time_of_day")} AS code
FROM (SELECT time_of_day, count(*) AS n FROM incidents WHERE time_of_day IS NOT NULL GROUP BY ALL)"""

BYTE_SUM_ENCODE = f"""
SELECT *, {byte_sum("category")} AS code
FROM (SELECT category, count(*) AS n FROM incidents WHERE category IS NOT NULL GROUP BY ALL)"""

FEATURIZE = f"SELECT incident_id, f_time, f_category, f_area FROM ({featurize_sql('incidents')})"
