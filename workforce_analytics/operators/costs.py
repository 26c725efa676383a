"""Labor cost: hours valued at the salary in force on each work day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce_analytics.functions.dates import month_start
from workforce_analytics.functions.numeric import round_ratio_half_away
from workforce_analytics.operators.asof import HOURS_PER_YEAR, costed_entries, entry_cost
from workforce_analytics.operators.timesheets import project_names, with_department


def _total_cost(raw_cost_sum) -> F.Column:
    """Exact sum of hours * salary (4 places) / 2080, rounded to cents, 0.00
    when there is nothing to sum."""
    cost = round_ratio_half_away(raw_cost_sum, 4, F.lit(HOURS_PER_YEAR), 2)
    return F.coalesce(cost, F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)")


def timesheet_salary_asof(effective: DataFrame, salary_history: DataFrame) -> DataFrame:
    """Each effective entry with its salary in force and rounded cost."""
    rows = costed_entries(effective, salary_history)
    return rows.select(
        "timesheet_id", "employee_id", "work_date", "hours_worked", "salary_in_force",
        entry_cost(F.col("hours_worked"), F.col("salary_in_force")).cast("decimal(38,2)").alias("entry_cost"),
    )


def project_labor_cost(effective: DataFrame, salary_history: DataFrame) -> DataFrame:
    """Entries, costed entries and exact labor cost per project."""
    entries = effective.where(F.col("project_id").isNotNull() & F.col("hours_worked").isNotNull())
    rows = costed_entries(entries, salary_history)
    agg = rows.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("salary_in_force").alias("costed_entries"),
        F.sum("raw_cost").alias("_raw"),
    )
    return agg.select("project_id", "entries", "costed_entries", _total_cost(F.col("_raw")).alias("cost"))


def project_budget_burn(projects: DataFrame, effective: DataFrame, salary_history: DataFrame) -> DataFrame:
    """Labor cost against budget for every project id in ``projects``."""
    costs = project_labor_cost(effective, salary_history).select("project_id", "cost")
    joined = project_names(projects).select("project_id", "budget").join(costs, "project_id", "left")
    cost = F.coalesce(F.col("cost"), F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)")
    positive = F.col("budget") > 0
    return joined.select(
        "project_id", "budget", cost.alias("cost"),
        F.when(positive, F.lit(100.0) * cost.cast("double") / F.col("budget").cast("double")).alias("burn_pct"),
        F.when(positive, cost > F.col("budget")).alias("over_budget"),
    )


def department_monthly_labor_cost(
    effective: DataFrame, salary_history: DataFrame, employees: DataFrame
) -> DataFrame:
    """Entries, hours and exact labor cost per department and month."""
    rows = with_department(costed_entries(effective, salary_history), employees)
    agg = rows.groupBy("department_id", month_start(F.col("work_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("hours_worked").alias("hours"),
        F.sum("raw_cost").alias("_raw"),
    )
    return agg.select("department_id", "month", "entries", "hours", _total_cost(F.col("_raw")).alias("cost"))
