"""Physical plans stay JVM-side, pair rows only through equi-joins, and push
filters into the Parquet scans."""

import pytest

from launchlake.plans import jobs
from tests.conftest import feeds_dir

REPORTS = [
    "rocket_launch_stats", "top_manufacturers", "launch_overview", "core_flights", "mission_delivered_payloads",
    "most_successful_pads", "recent_launches", "latest_launches", "payload_manufacturer", "landing_pad_counters",
    "orphan_locations", "pad_counter_reconciliation", "audit_foreign_keys", "audit_unique_keys", "flatten_launches",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian_operators(spark, capsys, name):
    plan = plan_of(getattr(jobs, name)(spark, feeds_dir("sf0.001")), capsys)
    for operator in FORBIDDEN:
        assert operator not in plan, f"{name} plans {operator}"


def test_date_filter_reaches_the_scan(spark, capsys):
    plan = plan_of(jobs.recent_launches(spark, feeds_dir("sf0.001")), capsys)
    assert "PushedFilters: [IsNotNull(launch_date), GreaterThan(launch_date," in plan
    # Stored launches are partitioned by year; the year predicate prunes folders.
    assert "PartitionFilters: [isnotnull(launch_year" in plan and "(launch_year" in plan


def test_reports_read_only_the_columns_they_use(spark, capsys):
    plan = plan_of(jobs.max_core_reuse(spark, feeds_dir("sf0.001")), capsys)
    assert "ReadSchema: struct<reuse_count:int>" in plan
