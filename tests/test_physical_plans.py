"""Physical plans: filters reach the scan, top-k needs no global sort, and the
relational jobs stay in the JVM (no Python evaluation)."""

from __future__ import annotations

import pytest

from conftest import data_dir
from skillgrid import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_top_ratings_pushes_scale_and_prunes_columns(spark):
    text = _formatted(jobs.top_ratings(spark, data_dir("sf0.01")))
    assert "EqualTo(scale_id,IM)" in text
    assert "TakeOrderedAndProject" in text
    assert "ReadSchema: struct<onet_soc_code:string,element_id:string,scale_id:string,data_value:string>" in text


@pytest.mark.parametrize(
    "name",
    [
        "top_ratings", "top_by_average", "null_percentages", "orphan_keys", "numeric_stats", "duplicate_keys",
        "all_foreign_keys", "key_conflicts", "coerce_numeric", "normalize_codes", "scale_ranges",
        "occupation_element_profile", "rollup_importance", "file_quality_audit", "ratings_upsert",
        "correction_changes", "element_coverage", "cross_domain_summary",
    ],
)
def test_relational_jobs_run_without_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_rating_aggregates_combine_map_side(spark):
    text = _formatted(jobs.orphan_keys(spark, data_dir("sf0.01")))
    assert text.count("HashAggregate") >= 8  # partial and final per sheet
