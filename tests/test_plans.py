"""Physical plans: filters and column selections reach the Parquet scans,
lookups are broadcast, and the SQL jobs run no Python per row."""

from __future__ import annotations

import pytest

from fareline.plans import reports, warehouse
from fareline.streaming import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_is_pushed_and_columns_pruned(spark, sf_dir):
    plan = _plan(reports.trips_on_day_job(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz>" in plan


def test_lookups_are_broadcast(spark, sf_dir):
    plan = _plan(warehouse.clean_trips_job(spark, sf_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    fact = _plan(warehouse._fact_from_source(spark, sf_dir))
    assert fact.count("BroadcastHashJoin") == 3


def test_dedup_is_partially_aggregated(spark, sf_dir):
    plan = _plan(warehouse.clean_trips_job(spark, sf_dir))
    assert "partial_min" in plan


@pytest.mark.parametrize("job", [
    warehouse.clean_trips_job, warehouse.monthly_zone_revenue_job, reports.revenue_drill_down_job,
    reports.revenue_growth_yoy_job, reports.top_zones_by_revenue_job, jobs.lateness_audit_job,
    jobs.busiest_window_job,
], ids=lambda f: f.__name__)
def test_no_python_in_sql_jobs(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
