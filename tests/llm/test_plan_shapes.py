"""Tests for the physical plan properties needed to scale to large corpora."""

import re
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from incident_atlas.llm.exact_dedup import find_copies
from incident_atlas.llm.mixing import plan_mix
from incident_atlas.llm.quality_classifier import drop_low_quality
from incident_atlas.llm.quality_rules import judge_quality
from incident_atlas.llm.queries import read_trusted_ids
from incident_atlas.llm.rows import ROW_KEY, select_kept_documents
from incident_atlas.llm.sharding import build_uniform_tree, shard_documents
from incident_atlas.session import setting, get_shared_folder
from incident_atlas.sources.scratch import materialize_to_parquet
from incident_atlas.sources.tables import read_table
from tests.comparing import get_executed_plan

REPORTS = {
    "copies": find_copies,
    "rules": judge_quality,
    "shards": partial(shard_documents, tree=build_uniform_tree(40)),
    "mix": partial(plan_mix, weights=[1, 2]),
}


@pytest.mark.parametrize("name", REPORTS)
def test_report_uses_native_sql_and_scans_text_once(
    spark, sample_dir, monkeypatch, name
):
    plans = []
    paths = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path, **options):
        plans.append(get_executed_plan(writer._df))
        paths.append(path)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    get_shared_folder(spark)
    plans.append(
        get_executed_plan(REPORTS[name](read_table(spark, sample_dir, "documents")))
    )
    [text_scan_plan] = [plan for plan in plans if re.search(r"\btext#", plan)]
    assert "Exchange" not in text_scan_plan
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )
    assert {Path(path).parent for path in paths} == {Path(get_shared_folder(spark))}


def test_quality_filter_measures_text_once_without_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        drop_low_quality(
            read_table(spark, sample_dir, "documents"),
            read_trusted_ids(spark, sample_dir),
        )
    )
    assert "Exchange" not in plan and plan.count("measure(") == 1


def test_select_kept_documents_shuffles_documents_once_after_partial_dedup(
    spark, sample_dir
):
    docs_df = read_table(spark, sample_dir, "documents")
    decisions_df = materialize_to_parquet(
        docs_df.selectExpr(f"{ROW_KEY} AS row_key", "true AS kept")
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = get_executed_plan(select_kept_documents(decisions_df, docs_df))
    assert plan.count("Exchange") == 2
    assert re.search(r"hashpartitioning\(row_key.*\n.*WindowGroupLimit.*Partial", plan)


def test_distinct_rows_have_distinct_row_keys(spark):
    df = spark.range(16).selectExpr(
        "if(id & 1 = 0, '', NULL) AS text",
        "timestamp_micros(id & 2) AS seen",
        "map('k', id & 4) AS tags",
        "binary(string(id & 8)) AS row_key",
    )
    assert df.union(df).selectExpr(ROW_KEY).distinct().count() == 16
