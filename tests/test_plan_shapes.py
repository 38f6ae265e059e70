"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest

from incident_atlas.clustering.assignment import assign_nearest
from incident_atlas.operators.features import FEATURES, featurize
from incident_atlas.operators.frames import cached
from incident_atlas.operators.parsing import parse_incidents
from incident_atlas.operators.sampling import sample_per_group
from incident_atlas.queries import (
    cleaning,
    kmeans,
    labelling,
    outputs,
    profiles,
    quality,
)
from incident_atlas.session import setting
from incident_atlas.sources.tables import read_centroid_set, read_table
from tests.comparing import get_executed_plan


def test_parsing_encoding_and_labelling_run_in_single_jvm_stage(spark, sample_dir):
    incidents_df = featurize(
        parse_incidents(read_table(spark, sample_dir, "incident_lines"))
    )
    plan = get_executed_plan(
        assign_nearest(
            incidents_df, FEATURES, read_centroid_set(spark, sample_dir)
        ).select("cluster_id")
    )
    assert not re.search("Exchange|Python|Arrow|Join", plan)
    assert "ReadSchema: struct<line:string>" in plan


def test_filters_do_not_duplicate_parsing_or_assignment_expressions(spark, sample_dir):
    incidents_df = featurize(
        parse_incidents(read_table(spark, sample_dir, "incident_lines"))
    )
    labelled_df = assign_nearest(
        incidents_df, FEATURES, read_centroid_set(spark, sample_dir)
    )
    with setting(spark, "spark.sql.debug.maxToStringFields", 1000):
        base_plan = get_executed_plan(labelled_df)
        filtered_plan = get_executed_plan(
            labelled_df.filter("cluster_id = 3 AND distance > 1")
        )
    assert all(
        filtered_plan.count(expr) == base_plan.count(expr) > 0
        for expr in ("split(", "least(")
    )


@pytest.mark.parametrize(
    "query",
    [
        cleaning.validate_incident_files,
        labelling.centroid_means,
        profiles.profile_mode,
        profiles.profile_lowest,
        profiles.profile_weekly_hours,
        profiles.approx_frequent_profiles,
        quality.approx_distance_quantiles,
    ],
)
def test_partial_aggregation_precedes_shuffle_by_cluster_or_file(
    spark, sample_dir, query
):
    plan_lines = get_executed_plan(query(spark, sample_dir)).splitlines()
    shuffle_indices = [
        i
        for i, line in enumerate(plan_lines)
        if re.search(r"hashpartitioning\((cluster_id|file_name)", line)
    ]
    assert shuffle_indices and all(
        "partial_" in plan_lines[i + 1] for i in shuffle_indices
    )
    assert not re.search("Python|Cartesian|NestedLoop", "".join(plan_lines))


@pytest.mark.parametrize(
    "query",
    [
        kmeans.kmeans_one_pass,
        outputs.write_centroids,
        labelling.number_centroids,
        profiles.community_hot_spots,
    ],
)
def test_single_pass_has_no_shuffle_between_scan_and_assignment(
    spark, sample_dir, monkeypatch, query
):
    plans, df_class = [], type(spark.range(0))
    for name in ("collect", "checkpoint"):
        action = getattr(df_class, name)
        monkeypatch.setattr(
            df_class,
            name,
            lambda df, original=action: plans.append(get_executed_plan(df))
            or original(df),
        )
    plans.append(get_executed_plan(query(spark, sample_dir)))
    upstream_plans = [
        plan.rpartition("least(")[2].partition("FileScan")[0]
        for plan in plans
        if "least(" in plan
    ]
    assert upstream_plans and "Exchange" not in "".join(upstream_plans)


def test_sample_per_group_applies_partial_limit_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        sample_per_group(
            read_table(spark, sample_dir, "incidents"), "area", "incident_id", 50
        )
    )
    assert re.search(r"hashpartitioning\(area.*\n.*WindowGroupLimit.*Partial", plan)


def test_labels_are_never_broadcast_and_shuffled_only_once(spark, sample_dir):
    plan = get_executed_plan(labelling.label_records(spark, sample_dir))
    assert plan.count("Exchange") == 2 and "Broadcast" not in plan


def test_seed_sampling_runs_as_single_stage_job(spark, sample_dir):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "seeds")
    kmeans.sample_seeds(spark, sample_dir)
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    [job_id] = sc.statusTracker().getJobIdsForGroup("seeds")
    assert len(sc.statusTracker().getJobInfo(job_id).stageIds) == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_executed_plan(quality.feature_dominance(spark, sample_dir))
    assert (
        "PushedFilters: [IsNotNull(time_of_day), IsNotNull(category), IsNotNull(area)]"
        in plan
    )
    assert "ReadSchema: struct<time_of_day:string,category:string,area:int>" in plan


def test_iterations_unpersist_own_cache_and_preserve_caller_cache(spark, sample_dir):
    kmeans.kmeans_auto_start(spark, sample_dir)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    with cached(spark.range(3)) as outer_df:
        with cached(spark.range(3)):
            pass
        assert outer_df.storageLevel.useMemory
