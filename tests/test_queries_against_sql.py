"""Compare every query that has a SQL equivalent with DuckDB, on both typical and edge-case data."""

import pytest

from incident_atlas.queries import (
    cleaning,
    cleaning_sql,
    kmeans,
    kmeans_sql,
    labelling,
    labelling_sql,
    other_features,
    other_features_sql,
    outputs,
    outputs_sql,
    profiles,
    profiles_sql,
    quality,
    quality_sql,
    recurrence,
    recurrence_sql,
)
from tests.comparing import assert_matches_sql

REFERENCE_SQL = {
    cleaning.split_fields: cleaning_sql.SPLIT_FIELDS,
    cleaning.drop_incomplete: cleaning_sql.DROP_INCOMPLETE,
    cleaning.classify_lines: cleaning_sql.CLASSIFY_LINES,
    cleaning.normalize_time: cleaning_sql.NORMALIZE_TIME,
    cleaning.parse_incidents: cleaning_sql.PARSE_INCIDENTS,
    cleaning.ingest_counts: cleaning_sql.INGEST_COUNTS,
    cleaning.validate_incident_files: cleaning_sql.VALIDATE_INCIDENT_FILES,
    cleaning.hash_encode: cleaning_sql.HASH_ENCODE,
    cleaning.byte_sum_encode: cleaning_sql.BYTE_SUM_ENCODE,
    cleaning.featurize: cleaning_sql.FEATURIZE,
    labelling.squared_distance: labelling_sql.SQUARED_DISTANCE,
    labelling.assign_nearest: labelling_sql.ASSIGN_NEAREST,
    labelling.assign_many_centroids: labelling_sql.ASSIGN_MANY_CENTROIDS,
    labelling.nearest_incidents: labelling_sql.NEAREST_INCIDENTS,
    labelling.label_records: labelling_sql.LABEL_RECORDS,
    labelling.attach_centroid: labelling_sql.ATTACH_CENTROID,
    labelling.record_detail: labelling_sql.RECORD_DETAIL,
    labelling.cluster_sums: labelling_sql.CLUSTER_SUMS,
    labelling.centroid_means: labelling_sql.CENTROID_MEANS,
    labelling.centroid_shift: labelling_sql.CENTROID_SHIFT,
    labelling.number_centroids: labelling_sql.NUMBER_CENTROIDS,
    kmeans.kmeans_one_pass: kmeans_sql.KMEANS_ONE_PASS,
    kmeans.kmeans_lloyd: kmeans_sql.KMEANS_LLOYD,
    kmeans.kmeans_history: kmeans_sql.KMEANS_HISTORY,
    kmeans.kmeans_standardized: kmeans_sql.KMEANS_STANDARDIZED,
    kmeans.kmeans_best_of_starts: kmeans_sql.KMEANS_BEST_OF_STARTS,
    kmeans.kmeans_choose_k: kmeans_sql.KMEANS_CHOOSE_K,
    other_features.kmeans_own_features: other_features_sql.KMEANS_OWN_FEATURES,
    other_features.kmeans_time_and_place: other_features_sql.KMEANS_TIME_AND_PLACE,
    other_features.density_hot_spots: other_features_sql.DENSITY_HOT_SPOTS,
    profiles.profile_lowest: profiles_sql.PROFILE_LOWEST,
    profiles.profile_nearest: profiles_sql.PROFILE_NEAREST,
    profiles.profile_mode: profiles_sql.PROFILE_MODE,
    profiles.profile_top_values: profiles_sql.PROFILE_TOP_VALUES,
    profiles.profile_weekly_hours: profiles_sql.PROFILE_WEEKLY_HOURS,
    profiles.community_hot_spots: profiles_sql.COMMUNITY_HOT_SPOTS,
    quality.encoding_collisions: quality_sql.ENCODING_COLLISIONS,
    quality.feature_dominance: quality_sql.FEATURE_DOMINANCE,
    quality.cluster_spread: quality_sql.CLUSTER_SPREAD,
    quality.cluster_silhouette: quality_sql.CLUSTER_SILHOUETTE,
    quality.cluster_outliers: quality_sql.CLUSTER_OUTLIERS,
    quality.label_agreement: quality_sql.LABEL_AGREEMENT,
    quality.model_transitions: quality_sql.MODEL_TRANSITIONS,
    quality.cluster_drift_by_month: quality_sql.CLUSTER_DRIFT_BY_MONTH,
    recurrence.backtest_hot_spots: recurrence_sql.BACKTEST_HOT_SPOTS,
    recurrence.link_incident_series: recurrence_sql.LINK_INCIDENT_SERIES,
    outputs.write_records: outputs_sql.WRITE_RECORDS,
    outputs.run_report: outputs_sql.RUN_REPORT,
    outputs.select_cluster: outputs_sql.SELECT_CLUSTER,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)
