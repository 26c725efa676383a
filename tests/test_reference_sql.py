"""Each job against the reference SQL that states its result, on the small
scale and on the odd tables (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, data_dir, duck
from workforce_analytics.plans import hr, releases

CASES = {
    "department_salary_avg": (hr.department_salary_avg, hr.DEPARTMENT_SALARY_AVG_SQL),
    "employee_project_summary": (hr.employee_project_summary, hr.EMPLOYEE_PROJECT_SUMMARY_SQL),
    "timesheet_dedup": (hr.timesheet_dedup, hr.EFFECTIVE_TIMESHEETS_SQL),
    "employee_project_hours": (hr.employee_project_hours, hr.EMPLOYEE_PROJECT_HOURS_SQL),
    "weekly_hours_by_employee": (hr.weekly_hours_by_employee, hr.WEEKLY_HOURS_BY_EMPLOYEE_SQL),
    "monthly_project_hours": (hr.monthly_project_hours, hr.MONTHLY_PROJECT_HOURS_SQL),
    "month_close_restatement": (hr.month_close_restatement, hr.MONTH_CLOSE_RESTATEMENT_SQL),
    "daily_overbooking": (hr.daily_overbooking, hr.DAILY_OVERBOOKING_SQL),
    "late_timesheets": (hr.late_timesheets, hr.LATE_TIMESHEETS_SQL),
    "timesheet_id_conflicts": (hr.timesheet_id_conflicts, hr.TIMESHEET_ID_CONFLICTS_SQL),
    "work_before_join": (hr.work_before_join, hr.WORK_BEFORE_JOIN_SQL),
    "employee_work_streaks": (hr.employee_work_streaks, hr.EMPLOYEE_WORK_STREAKS_SQL),
    "employee_activity_span": (hr.employee_activity_span, hr.EMPLOYEE_ACTIVITY_SPAN_SQL),
    "employees_without_timesheets": (hr.employees_without_timesheets, hr.EMPLOYEES_WITHOUT_TIMESHEETS_SQL),
    "projects_without_timesheets": (hr.projects_without_timesheets, hr.PROJECTS_WITHOUT_TIMESHEETS_SQL),
    "weekday_hours_profile": (hr.weekday_hours_profile, hr.WEEKDAY_HOURS_PROFILE_SQL),
    "department_hours_rollup": (hr.department_hours_rollup, hr.DEPARTMENT_HOURS_ROLLUP_SQL),
    "top_projects_by_hours": (hr.top_projects_by_hours, hr.TOP_PROJECTS_BY_HOURS_SQL),
    "current_salary": (hr.current_salary, hr.PRESENT_SALARY_SQL),
    "salary_validity_intervals": (hr.salary_validity_intervals, hr.SALARY_VALIDITY_INTERVALS_SQL),
    "salary_chain_breaks": (hr.salary_chain_breaks, hr.SALARY_CHAIN_BREAKS_SQL),
    "salary_raise_stats_by_department_year": (hr.salary_raise_stats_by_department_year, hr.SALARY_RAISE_STATS_SQL),
    "department_salary_median": (hr.department_salary_median, hr.DEPARTMENT_SALARY_MEDIAN_SQL),
    "salary_zscore_outliers": (hr.salary_zscore_outliers, hr.SALARY_ZSCORE_OUTLIERS_SQL),
    "top_earners_per_department": (hr.top_earners_per_department, hr.TOP_EARNERS_SQL),
    "employee_salary_growth": (hr.employee_salary_growth, hr.EMPLOYEE_SALARY_GROWTH_SQL),
    "salary_date_anomalies": (hr.salary_date_anomalies, hr.SALARY_DATE_ANOMALIES_SQL),
    "department_payroll_month_end": (hr.department_payroll_month_end, hr.DEPARTMENT_PAYROLL_MONTH_END_SQL),
    "timesheet_salary_asof": (hr.timesheet_salary_asof, hr.TIMESHEET_SALARY_ASOF_SQL),
    "project_labor_cost": (hr.project_labor_cost, hr.PROJECT_LABOR_COST_SQL),
    "project_budget_burn": (hr.project_budget_burn, hr.PROJECT_BUDGET_BURN_SQL),
    "department_monthly_labor_cost": (hr.department_monthly_labor_cost, hr.DEPARTMENT_MONTHLY_LABOR_COST_SQL),
    "employee_department_history": (hr.employee_department_history, hr.EMPLOYEE_DEPARTMENT_HISTORY_SQL),
    "employee_transfer_events": (hr.employee_transfer_events, hr.EMPLOYEE_TRANSFER_EVENTS_SQL),
    "department_headcount_monthly": (hr.department_headcount_monthly, hr.DEPARTMENT_HEADCOUNT_MONTHLY_SQL),
    "hr_constraint_audit": (hr.hr_constraint_audit, hr.HR_CONSTRAINT_AUDIT_SQL),
    "data_quality_scorecard": (hr.data_quality_scorecard, hr.DATA_QUALITY_SCORECARD_SQL),
    "current_employee_versions": (hr.current_employee_versions, hr.CURRENT_EMPLOYEES_SQL),
    "list_procedures": (releases.list_procedures, releases.LIST_PROCEDURES_SQL),
    "list_tables_and_views": (releases.list_tables_and_views, releases.LIST_TABLES_AND_VIEWS_SQL),
    "object_inventory": (releases.object_inventory, releases.OBJECT_INVENTORY_SQL),
    "schema_object_summary": (releases.schema_object_summary, releases.SCHEMA_OBJECT_SUMMARY_SQL),
    "stale_catalog_objects": (releases.stale_catalog_objects, releases.STALE_CATALOG_OBJECTS_SQL),
    "procedure_overloads": (releases.procedure_overloads, releases.PROCEDURE_OVERLOADS_SQL),
    "drop_table_statements": (releases.drop_table_statements, releases.DROP_TABLE_STATEMENTS_SQL),
    "normalize_ddl_terminators": (releases.normalize_ddl_terminators, releases.NORMALIZE_DDL_TERMINATORS_SQL),
    "read_manifests": (releases.read_manifests, releases.READ_MANIFESTS_SQL),
    "categorize_paths": (releases.categorize_paths, releases.CATEGORIZE_PATHS_SQL),
    "missing_scripts": (releases.missing_scripts, releases.MISSING_SCRIPTS_SQL),
    "manifest_repeated_paths": (releases.manifest_repeated_paths, releases.MANIFEST_REPEATED_PATHS_SQL),
    "release_category_summary": (releases.release_category_summary, releases.RELEASE_CATEGORY_SUMMARY_SQL),
    "split_statements": (releases.split_statements, releases.SCRIPT_STATEMENTS_SQL),
    "script_statement_stats": (releases.script_statement_stats, releases.SCRIPT_STATEMENT_STATS_SQL),
    "release_deploy_plan": (releases.release_deploy_plan, releases.RELEASE_DEPLOY_PLAN_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    path = data_dir(folder)
    got = job(spark, path).collect()
    want = duck(path).execute(sql).fetchall()
    assert_same_rows(got, want, f"{name}@{folder}")
