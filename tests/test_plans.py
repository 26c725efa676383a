"""Plan checks: the batch jobs stay inside the JVM (no row-at-a-time Python),
never build a Cartesian product, and filters and column pruning reach the
Parquet scans."""

from __future__ import annotations

import pytest

from table_checks import data_dir
from workforce_analytics.operators import latest
from workforce_analytics.plans import hr, releases, sampling

JOBS = {
    **{name: getattr(hr, name) for name in [
        "department_salary_avg", "employee_project_summary", "timesheet_dedup", "employee_project_hours",
        "weekly_hours_by_employee", "timesheet_salary_asof", "project_labor_cost", "department_monthly_labor_cost",
        "department_payroll_month_end", "department_salary_median", "hr_constraint_audit", "employee_work_streaks",
        "department_hours_rollup", "salary_chain_breaks", "department_headcount_monthly", "top_earners_per_department",
    ]},
    "release_deploy_plan": releases.release_deploy_plan,
    "object_inventory": releases.object_inventory,
    "timesheet_stratified_sample": sampling.timesheet_stratified_sample,
    "approx_hours_quantiles_by_project": sampling.approx_hours_quantiles_by_project,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_is_jvm_only_and_has_no_cartesian_product(spark, name):
    plan = _plan(JOBS[name](spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_windows_without_partition_are_bounded(spark):
    # The only window without a partition key ranks the distinct totals at
    # or above the top-k cut-off: at most k rows.
    for name in sorted(JOBS):
        plan = _plan(JOBS[name](spark, data_dir("sf0.001")))
        assert "Window [" not in plan or "SinglePartition" not in plan, name


def test_scan_prunes_columns_and_pushes_filters(spark):
    plan = _plan(hr.daily_overbooking(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(timesheet_id)]" in plan
    plan = _plan(hr.department_salary_avg(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<employee_id:bigint,new_salary:decimal(18,2)>" in plan


def test_effective_timesheets_are_dealt_into_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(latest, "ROWS_PER_TASK", 10)
    rows = spark.range(200).selectExpr(
        "id AS timesheet_id", "id AS employee_id", "id AS project_id", "DATE'2024-01-01' AS work_date",
        "CAST(1 AS DECIMAL(9,2)) AS hours_worked", "TIMESTAMP'2024-01-02' AS submitted_at")
    effective = latest.effective_timesheets(rows)
    assert effective.rdd.getNumPartitions() == 20 and effective.count() == 200
