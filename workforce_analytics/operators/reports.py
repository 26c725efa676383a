"""The two published HR reports and their building blocks.

* :func:`department_salary_avg` -- mean new salary per department name over
  every salary history row, rounded half away from zero to four places.
* :func:`employee_project_summary` -- every timesheet row with the employee's
  display name and the project name.

Both join the tables as given: repeated parent rows multiply child rows and
NULL or unmatched keys drop out, exactly like the warehouse views.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce_analytics.functions.numeric import mean_from_parts
from workforce_analytics.functions.text import employee_name


def project_columns(df: DataFrame, exprs: list[Column | str], names: list[str]) -> DataFrame:
    """Select expressions and name the outputs by position."""
    return df.select(*exprs).toDF(*names)


def grouped_average(df: DataFrame, keys: list[str], value: str, scale: int = 4,
                    out_type: str = "decimal(21,4)", value_scale: int = 2) -> DataFrame:
    """Exact mean of a decimal per group, NULLs ignored, rounded half away
    from zero; NULL for a group with no values."""
    agg = df.groupBy(*keys).agg(F.sum(value).alias("_sum"), F.count(value).alias("_n"))
    return agg.select(
        *keys, mean_from_parts(F.col("_sum"), F.col("_n"), value_scale, scale, out_type).alias(value)
    )


def department_salary_avg(
    salary_history: DataFrame, employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Average new salary per department name, rounded to four places.

    Every history row counts (not each employee's latest), all of it credited
    to the employee's department rows; names group exactly as stored and
    departments without history give no row.

    Salary rows are summed per employee before the join.  That aggregate
    leaves the shuffle already partitioned by employee id, so the join with
    employees needs no second exchange on that side, and the rows crossing it
    shrink to one per employee.  A repeated employee or department row still
    multiplies the employee's sum and count, as the row-level join would.
    """
    per_employee = (
        salary_history.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.sum("new_salary").alias("_sum"), F.count("new_salary").alias("_n"))
    )
    joined = (
        per_employee.join(employees.select("employee_id", "department_id"), "employee_id", "inner")
        .join(departments.select("department_id", "department_name"), "department_id", "inner")
    )
    agg = joined.groupBy("department_name").agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
    return agg.select(
        "department_name",
        mean_from_parts(F.col("_sum"), F.col("_n"), 2, 4, "decimal(21,4)").alias("avg_salary"),
    )


def timesheets_with_names(timesheets: DataFrame, employees: DataFrame, projects: DataFrame) -> DataFrame:
    """Timesheet rows joined to employees and to projects (inner joins)."""
    return (
        timesheets.select("employee_id", "project_id", "work_date", "hours_worked")
        .join(employees.select("employee_id", "first_name", "last_name"), "employee_id", "inner")
        .join(projects.select("project_id", "project_name"), "project_id", "inner")
    )


def employee_project_summary(timesheets: DataFrame, employees: DataFrame, projects: DataFrame) -> DataFrame:
    """Every timesheet row with ``first_name || 'M ' || last_name`` and the
    project name; no aggregation or deduplication."""
    joined = timesheets_with_names(timesheets, employees, projects)
    return project_columns(
        joined,
        [employee_name(F.col("first_name"), F.col("last_name")), "project_name", "work_date", "hours_worked"],
        ["employee_name", "project_name", "work_date", "hours_worked"],
    )
