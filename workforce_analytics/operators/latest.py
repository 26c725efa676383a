"""Picking one row per key: effective timesheets, current employee versions,
present salaries.

All use ``row_number() = 1`` over a window partitioned by the key.  Spark
plans that filter as a window group limit, which also runs before the
shuffle, so each map task forwards at most one row per key it holds.  Keys
here are near-unique (timesheet ids, employee ids), so no partition is hot.
Timesheets are dealt by id first, into tasks of bounded size: a limit before
the shuffle would sort all that a task reads and leave out next to nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TIMESHEET_COLUMNS = ["timesheet_id", "employee_id", "project_id", "work_date", "hours_worked", "submitted_at"]
EMPLOYEE_COLUMNS = ["employee_id", "first_name", "last_name", "department_id", "join_date", "updated_at"]

# A task that sorts or groups this many timesheet rows needs some 200 MB.
ROWS_PER_TASK = 1_000_000


def dealt_by_key(rows: DataFrame, key: str, count: int) -> DataFrame:
    """``rows`` dealt by a near-unique key into tasks of about ROWS_PER_TASK, for ``count`` rows in all."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, -(-count // ROWS_PER_TASK)), key)


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key group under ``order``; ties beyond it are
    exact repeats or do not matter to the caller."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def effective_timesheets(timesheets: DataFrame) -> DataFrame:
    """One effective entry per timesheet id: the latest resubmission wins.

    Greatest ``submitted_at``, then greatest ``hours_worked`` and then
    greatest ``project_id`` (NULLs last in both).  Rows without an id are
    dropped.
    """
    order = [
        F.col("submitted_at").desc(),
        F.col("hours_worked").desc_nulls_last(),
        F.col("project_id").desc_nulls_last(),
        F.col("employee_id").desc_nulls_last(),
        F.col("work_date").desc_nulls_last(),
    ]
    rows = timesheets.select(*TIMESHEET_COLUMNS).where(F.col("timesheet_id").isNotNull())
    return first_per_key(dealt_by_key(rows, "timesheet_id", timesheets.count()), ["timesheet_id"], order)


def current_employees(employees: DataFrame) -> DataFrame:
    """One row per employee id: the version with the greatest ``updated_at``.

    Ties among differing rows go to the greatest department, join date,
    first name and last name, NULLs last in each.  The result does not
    depend on input order, so re-applying a feed gives the same table.
    """
    order = [
        F.col("updated_at").desc(),
        F.col("department_id").desc_nulls_last(),
        F.col("join_date").desc_nulls_last(),
        F.col("first_name").desc_nulls_last(),
        F.col("last_name").desc_nulls_last(),
    ]
    return first_per_key(employees.select(*EMPLOYEE_COLUMNS), ["employee_id"], order)


def employee_departments(employees: DataFrame) -> DataFrame:
    """``(employee_id, department_id)`` from each employee's current version."""
    return current_employees(employees).select("employee_id", "department_id")


def earliest_join_dates(employees: DataFrame) -> DataFrame:
    """``(employee_id, join_date)``: the earliest non-NULL join date over all
    versions; employees without one are absent."""
    return (
        employees.where(F.col("join_date").isNotNull())
        .groupBy("employee_id")
        .agg(F.min("join_date").alias("join_date"))
    )


def present_salaries(salary_history: DataFrame) -> DataFrame:
    """Each employee's latest salary change (future-dated rows included).

    Greatest ``change_date``, then greatest ``entry_id``, then greatest
    ``new_salary`` with NULLs last.  Rows without employee or date are
    ignored.  ``new_salary`` may be NULL.
    """
    order = [
        F.col("change_date").desc(),
        F.col("entry_id").desc(),
        F.col("new_salary").desc_nulls_last(),
    ]
    rows = salary_history.select("employee_id", "entry_id", "change_date", "new_salary").where(
        F.col("employee_id").isNotNull() & F.col("change_date").isNotNull()
    )
    return first_per_key(rows, ["employee_id"], order)


def present_salaries_with_department(salary_history: DataFrame, employees: DataFrame) -> DataFrame:
    """Present salary and current department of every known employee whose
    present salary is not NULL: ``(employee_id, department_id, new_salary)``."""
    salaries = present_salaries(salary_history).where(F.col("new_salary").isNotNull())
    return salaries.join(employee_departments(employees), "employee_id", "inner").select(
        "employee_id", "department_id", "new_salary"
    )
