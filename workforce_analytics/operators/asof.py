"""Salary validity intervals and the as-of join of work days to salaries.

Spark has no as-of join.  Rather than sorting timesheets and salaries
together per employee (which puts a busy employee's whole history in one
task), the salary history is first turned into disjoint validity intervals
``[valid_from, valid_to)`` per employee, and timesheets join them on the
employee id with a range condition.  Each entry matches at most one interval.
The join is an ordinary equi-join, so adaptive execution can split a hot
employee's timesheets across tasks, and a small interval table is broadcast
automatically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce_analytics.functions.numeric import round_ratio_half_away

# Annual salary to hourly rate: 52 weeks of 40 hours.
HOURS_PER_YEAR = 2080


def _salary_rows(salary_history: DataFrame) -> DataFrame:
    """Distinct salary rows with an employee and a change date, hash
    partitioned by (employee, change date): the dedup, the per-day window
    and the per-day summary below all reuse that one shuffle."""
    rows = salary_history.where(
        F.col("employee_id").isNotNull() & F.col("change_date").isNotNull()
    ).select("entry_id", "employee_id", "change_date", "old_salary", "new_salary")
    return rows.repartition("employee_id", "change_date").dropDuplicates()


def _tie_order() -> list:
    """Order of an employee's rows within one change date."""
    return [F.col("entry_id").asc(), F.col("new_salary").asc_nulls_first(), F.col("old_salary").asc_nulls_first()]


def salary_days(rows: DataFrame) -> DataFrame:
    """Per (employee, change date): the next and previous change dates and
    the new salary of the day's last row (by entry id, new salary NULLs
    first, old salary NULLs first).

    The window runs over distinct change dates per employee, so its size is
    bounded by the calendar, not by how many rows an employee has.
    """
    days = rows.groupBy("employee_id", "change_date").agg(
        F.max(F.struct("entry_id", "new_salary", "old_salary")).alias("_last")
    )
    w = Window.partitionBy("employee_id").orderBy("change_date")
    return days.select(
        "employee_id", "change_date",
        F.lead("change_date").over(w).alias("next_date"),
        F.lag("change_date").over(w).alias("prev_date"),
        F.col("_last.new_salary").alias("day_last_new_salary"),
        F.lag(F.col("_last.new_salary")).over(w).alias("prev_day_last_new_salary"),
    )


def salary_rows_in_order(salary_history: DataFrame) -> DataFrame:
    """Each distinct salary row with its neighbours in the employee's history
    (ordered by change date, entry id, new salary NULLs first, old salary
    NULLs first): ``next_change_date``, ``previous_new_salary`` and
    ``has_previous``.

    Neighbours inside one change date come from a window over that date's
    rows; across dates from :func:`salary_days`.  No window ever holds all
    of one employee's rows.
    """
    rows = _salary_rows(salary_history)
    w_day = Window.partitionBy("employee_id", "change_date").orderBy(*_tie_order())
    in_day = rows.select(
        "*",
        F.lead(F.lit(1)).over(w_day).isNotNull().alias("_has_next_in_day"),
        F.lag(F.lit(1)).over(w_day).isNotNull().alias("_has_prev_in_day"),
        F.lag("new_salary").over(w_day).alias("_prev_in_day"),
    )
    joined = in_day.join(salary_days(in_day), ["employee_id", "change_date"], "inner")
    return joined.select(
        "employee_id", "entry_id", "change_date", "old_salary", "new_salary",
        F.when(F.col("_has_next_in_day"), F.col("change_date")).otherwise(F.col("next_date")).alias(
            "next_change_date"),
        F.when(F.col("_has_prev_in_day"), F.col("_prev_in_day")).otherwise(
            F.col("prev_day_last_new_salary")).alias("previous_new_salary"),
        (F.col("_has_prev_in_day") | F.col("prev_date").isNotNull()).alias("has_previous"),
    )


def salary_intervals(salary_history: DataFrame) -> DataFrame:
    """Validity intervals of each employee's salary.

    Exact repeats count once; rows without employee or change date are
    ignored.  Rows are ordered by change date, entry id, then new salary
    (NULLs first); ``valid_to`` is the next row's change date (exclusive,
    possibly equal to ``valid_from``), NULL for the last row.

    Columns: employee_id, entry_id, new_salary, valid_from, valid_to.
    """
    return salary_rows_in_order(salary_history).select(
        "employee_id", "entry_id", "new_salary",
        F.col("change_date").alias("valid_from"), F.col("next_change_date").alias("valid_to"),
    )


def attach_salary_in_force(entries: DataFrame, intervals: DataFrame, date_col: str = "work_date") -> DataFrame:
    """Left-join each entry to the salary in force on ``date_col``.

    Adds ``salary_in_force`` (NULL when no salary row is dated on or before
    the day).  ``entries`` must carry ``employee_id``.
    """
    # An interval that ends on its first day holds no day.
    iv = intervals.where("valid_to IS NULL OR valid_to > valid_from").select(
        F.col("employee_id").alias("_iv_employee"),
        F.col("new_salary").alias("salary_in_force"),
        "valid_from",
        "valid_to",
    )
    cond = (
        (F.col("employee_id") == F.col("_iv_employee"))
        & (F.col(date_col) >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col(date_col) < F.col("valid_to")))
    )
    return entries.join(iv, cond, "left").drop("_iv_employee", "valid_from", "valid_to")


def entry_cost(hours, salary):
    """hours * salary / 2080, rounded half away from zero to cents."""
    return round_ratio_half_away(hours * salary, 4, F.lit(HOURS_PER_YEAR), 2)


def costed_entries(effective_entries: DataFrame, salary_history: DataFrame) -> DataFrame:
    """Effective entries with non-NULL employee and work date, each with its
    salary in force and exact (unrounded) cost in 1e-4 units.

    Columns: timesheet_id, employee_id, project_id, work_date, hours_worked,
    salary_in_force, raw_cost (hours * salary, decimal with 4 places).
    """
    entries = effective_entries.where(
        F.col("employee_id").isNotNull() & F.col("work_date").isNotNull()
    ).select("timesheet_id", "employee_id", "project_id", "work_date", "hours_worked")
    joined = attach_salary_in_force(entries, salary_intervals(salary_history))
    return joined.withColumn("raw_cost", F.col("hours_worked") * F.col("salary_in_force"))
