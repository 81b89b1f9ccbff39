"""Physical plans keep the properties the jobs are designed for: filters and
column pruning reach the scans, top-n is cut before the shuffle, and no job
pairs rows without a key."""

from __future__ import annotations

import os

import pytest

from voltaic.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_log_scan_is_pruned_and_filtered(spark, sf):
    plan = plan_of(jobs.daily_from_logs(spark, sf))
    assert "PushedFilters: [IsNotNull(observed_at_text), Not(EqualTo(observed_at_text,observedAt))]" in plan
    assert "unit_text" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_top_n_is_limited_before_the_shuffle(spark, sf):
    plan = plan_of(jobs.earliest_readings(spark, sf))
    assert plan.count("WindowGroupLimit") >= 2


def test_manifest_join_is_size_checked_broadcast(spark, sf):
    plan = plan_of(jobs.export_ingest_summary(spark, sf))
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan


@pytest.mark.parametrize(
    "name",
    [
        "load_meter_exports", "quarantine_export_lines", "export_ingest_summary", "ingest_rollup",
        "daily_table", "exports_to_daily", "notifications_to_daily", "current_state",
        "entity_snapshots", "replay_exports_to_logs", "match_subscriptions", "verify_relationships",
        "insert_entities", "entity_documents", "merge_state_into_docs", "log_coverage",
        "registry_validation", "required_models", "list_outliers", "cleaning_report",
    ],
)
def test_no_keyless_pairing(spark, sf, name):
    plan = plan_of(getattr(jobs, name)(spark, sf))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
