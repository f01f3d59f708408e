"""Physical-plan properties the jobs rely on to scale: no Python in the
hot path, no cartesian or nested-loop joins, map-side reduction of hot
groups, and column pruning at the scan."""

from __future__ import annotations

import pytest

from tillroll import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["project_fact", "build_product_dim", "build_customer_dim", "quality_gate",
                                  "source_profile_report", "categorize_products", "source_overlap",
                                  "country_ticket", "products_to_review", "monthly_revenue_view"])
def test_no_python_or_cartesian(spark, tiny, name):
    plan = plan_of(getattr(jobs, name)(spark, tiny))
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plans {word}"


def test_dedup_limits_groups_before_the_shuffle(spark, tiny):
    plan = plan_of(jobs.dedup_by_source_priority(spark, tiny))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reports_aggregate_partially_and_prune_columns(spark, tiny):
    df = jobs.top_products_by_return_rate(spark, tiny)
    plan = plan_of(df)
    assert "partial_sum" in plan
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
             if "FileScan parquet" in line and "tipo_linea" in line]
    assert scans and all("natural_key" not in s and "revenue_bruto" not in s for s in scans)
