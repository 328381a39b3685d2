"""Physical plans stay distributed: no cartesian products, no Python outside
the JSON walk, pruned scans, and the same answers under repartitioning."""

from __future__ import annotations

import pytest

from curalink.jobs import JOBS
from curalink.plans import inputs
from tests.normalize import spark_rows


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["candidate_table", "missing_compounds", "resolved_mentions", "compound_cooccurrence", "registry_snapshot_diff",
     "correction_suggestions", "near_duplicate_trials", "mention_outcomes"],
)
def test_no_cartesian_or_python(spark, small_dir, name):
    plan = plan_text(JOBS[name](spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_python_only_in_json_walk(spark, small_dir):
    plan = plan_text(JOBS["trial_interventions"](spark, small_dir))
    # Arrow batches would hold thousands of documents at once.
    assert "ArrowEvalPython" not in plan
    assert "BatchEvalPython" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_text(JOBS["latest_study_per_trial"](spark, small_dir))
    assert "body" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    before = spark_rows(JOBS["candidate_table"](spark, small_dir))
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        after = spark_rows(JOBS["candidate_table"](spark, small_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert before == after


def test_one_candidate_row_per_catalog_row(spark, small_dir):
    assert JOBS["candidate_table"](spark, small_dir).count() == inputs.catalog(spark, small_dir).count()


def test_current_registry_filter_reaches_the_scan(spark, small_dir):
    plan = plan_text(inputs.current(spark, small_dir))
    assert "EqualTo(snapshot_date," in plan


def test_registry_scan_prunes_unused_columns(spark, small_dir):
    plan = plan_text(JOBS["trial_mentions"](spark, small_dir))
    schemas = [part.split("\n")[0] for part in plan.split("ReadSchema")[1:]]
    assert schemas and all("fetched_at" not in s for s in schemas)


def test_linking_shuffles_no_raw_lines_and_no_titles(spark, small_dir):
    plan = JOBS["trial_mentions"](spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    distinct = next(line for line in plan.splitlines() if "Aggregate [" in line)
    grouped = distinct.split("], [")[0]
    assert "Drugs" in grouped and "Title" not in grouped and "line#" not in grouped
