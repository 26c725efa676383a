"""Analyses of booked time.

Most start from the effective entries (one row per timesheet id, see
:func:`workforce_analytics.operators.latest.effective_timesheets`).  Every
grouping aggregates with partial aggregation before its shuffle, so a hot
project or employee collapses to one row per map task before it moves.
Windows only run over already aggregated rows (distinct days, per-project
totals), never over raw rows of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce_analytics.functions.dates import iso_weekday, month_start, utc_date, week_start
from workforce_analytics.operators.latest import (
    TIMESHEET_COLUMNS,
    earliest_join_dates,
    employee_departments,
)


def with_department(entries: DataFrame, employees: DataFrame) -> DataFrame:
    """Add ``department_id`` from each entry's employee's current version;
    NULL for a NULL or unknown employee."""
    return entries.join(employee_departments(employees), "employee_id", "left")


def employee_project_hours(effective: DataFrame) -> DataFrame:
    """Totals per (employee, project), NULL ids forming their own groups."""
    return effective.groupBy("employee_id", "project_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("hours_worked").alias("hours"),
        F.min("work_date").alias("first_work_date"),
        F.max("work_date").alias("last_work_date"),
    )


def weekly_hours_by_employee(effective: DataFrame, overtime_threshold: str = "40.00") -> DataFrame:
    """Hours per employee and Monday-based week, with overtime above 40."""
    rows = effective.where(F.col("employee_id").isNotNull() & F.col("work_date").isNotNull())
    agg = rows.groupBy("employee_id", week_start(F.col("work_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(F.sum("hours_worked"), F.lit(0).cast("decimal(19,2)")).alias("hours"),
    )
    over = F.col("hours") - F.lit(overtime_threshold).cast("decimal(4,2)")
    return agg.withColumn(
        "overtime", F.when(over > 0, over).otherwise(F.lit(0)).cast("decimal(20,2)")
    )


def monthly_project_hours(effective: DataFrame) -> DataFrame:
    """Hours, entries and distinct staff per project and calendar month."""
    rows = effective.where(F.col("work_date").isNotNull())
    return rows.groupBy("project_id", month_start(F.col("work_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("hours_worked").alias("hours"),
        F.countDistinct("employee_id").alias("staff"),
    )


def daily_overbooking(effective: DataFrame, limit: str = "24.00") -> DataFrame:
    """Employee days with more than ``limit`` hours booked."""
    rows = effective.where(
        F.col("employee_id").isNotNull() & F.col("work_date").isNotNull() & F.col("hours_worked").isNotNull()
    )
    agg = rows.groupBy("employee_id", "work_date").agg(
        F.sum("hours_worked").alias("hours"),
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("project_id").alias("projects"),
    )
    return agg.where(F.col("hours") > F.lit(limit).cast("decimal(4,2)"))


def late_timesheets(timesheets: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Raw rows submitted more than ``max_lag_days`` after the day worked
    (UTC calendar day of the submission)."""
    rows = timesheets.where(F.col("work_date").isNotNull()).select(
        *TIMESHEET_COLUMNS[:4], "submitted_at",
        F.datediff(utc_date(F.col("submitted_at")), F.col("work_date")).alias("lag_days"),
    )
    return rows.where(F.col("lag_days") > max_lag_days)


def timesheet_id_conflicts(timesheets: DataFrame) -> DataFrame:
    """Ids carried by two or more distinct rows, with submission range."""
    versions = (
        timesheets.where(F.col("timesheet_id").isNotNull())
        .groupBy(*TIMESHEET_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    agg = versions.groupBy("timesheet_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("_copies").alias("raw_rows"),
        F.min("submitted_at").alias("first_submitted"),
        F.max("submitted_at").alias("last_submitted"),
    )
    return agg.where(F.col("versions") >= 2)


def work_before_join(effective: DataFrame, employees: DataFrame) -> DataFrame:
    """Effective entries dated before the employee's earliest join date."""
    rows = effective.where(F.col("employee_id").isNotNull() & F.col("work_date").isNotNull())
    joined = rows.join(earliest_join_dates(employees), "employee_id", "inner")
    return joined.where(F.col("work_date") < F.col("join_date")).select(
        "timesheet_id", "employee_id", "work_date", "join_date"
    )


def employee_work_streaks(effective: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar days with time booked.

    Gaps and islands over distinct (employee, day) pairs: within a run,
    ``day - row_number`` is constant.  The window sees at most one row per
    day per employee, however many entries the day holds.
    """
    days = (
        effective.where(F.col("employee_id").isNotNull() & F.col("work_date").isNotNull())
        .select("employee_id", "work_date")
        .distinct()
    )
    w = Window.partitionBy("employee_id").orderBy("work_date")
    islands = days.withColumn("_grp", F.date_sub(F.col("work_date"), F.row_number().over(w)))
    return islands.groupBy("employee_id", "_grp").agg(
        F.min("work_date").alias("streak_start"),
        F.max("work_date").alias("streak_end"),
        F.count(F.lit(1)).cast("int").alias("days"),
    ).drop("_grp")


def employee_activity_span(employees: DataFrame, effective: DataFrame) -> DataFrame:
    """First and last day worked, distinct days and hours for every employee
    id in ``employees``, including those who never booked."""
    ids = employees.select("employee_id").distinct()
    activity = effective.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.min("work_date").alias("first_day"),
        F.max("work_date").alias("last_day"),
        F.countDistinct("work_date").alias("days_worked"),
        F.sum("hours_worked").alias("hours"),
    )
    return ids.join(activity, "employee_id", "left").select(
        "employee_id", "first_day", "last_day",
        F.coalesce(F.col("days_worked"), F.lit(0).cast("bigint")).alias("days_worked"),
        "hours",
    )


def employees_without_timesheets(employees: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Employee ids that appear on no timesheet row."""
    booked = timesheets.where(F.col("employee_id").isNotNull()).select("employee_id").distinct()
    return employees.select("employee_id").distinct().join(booked, "employee_id", "left_anti")


def project_names(projects: DataFrame) -> DataFrame:
    """Per project id: least non-NULL name (code point order) and greatest
    non-NULL budget."""
    return projects.groupBy("project_id").agg(
        F.min("project_name").alias("project_name"), F.max("budget").alias("budget")
    )


def projects_without_timesheets(projects: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Projects that appear on no timesheet row."""
    booked = timesheets.where(F.col("project_id").isNotNull()).select("project_id").distinct()
    return project_names(projects).join(booked, "project_id", "left_anti")


def weekday_hours_profile(effective: DataFrame, employees: DataFrame) -> DataFrame:
    """Entries and hours per department and ISO weekday (1 = Monday)."""
    rows = with_department(effective.where(F.col("work_date").isNotNull()), employees)
    return rows.groupBy("department_id", iso_weekday(F.col("work_date")).alias("weekday")).agg(
        F.count(F.lit(1)).alias("entries"), F.sum("hours_worked").alias("hours")
    )


def department_hours_rollup(effective: DataFrame, employees: DataFrame) -> DataFrame:
    """Hours per (department, project), department subtotals and a total.

    Aggregates to (department, project) first and rolls up that small
    result, so the rollup's row expansion never touches raw entries.
    """
    fine = with_department(effective, employees).groupBy("department_id", "project_id").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("hours_worked").alias("hours")
    )
    rolled = fine.rollup("department_id", "project_id").agg(
        F.sum("entries").alias("entries"),
        F.sum("hours").alias("hours"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "project").when(F.col("_gid") == 1, "department").otherwise("total")
    )
    return rolled.select(
        level.alias("level"), "department_id", "project_id",
        F.col("entries").cast("bigint").alias("entries"), F.col("hours").cast("decimal(19,2)").alias("hours"),
    )


def top_projects_by_hours(effective: DataFrame, projects: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` projects with most hours, ties at the cut kept.

    The cut-off is the ``k``-th largest total, found with a distributed
    top-k (each task keeps its best ``k``); projects at or above it are kept
    and ranked through their distinct totals, so the ranking window never
    sees more than ``k`` rows.
    """
    totals = (
        effective.where(F.col("project_id").isNotNull() & F.col("hours_worked").isNotNull())
        .groupBy("project_id")
        .agg(F.sum("hours_worked").alias("hours"))
    )
    cutoff = totals.orderBy(F.col("hours").desc()).limit(k).agg(F.min("hours")).scalar()
    kept = totals.where(F.col("hours") >= cutoff)
    # At most k distinct totals reach the cut-off, however many projects
    # tie, so ranking the distinct totals is a window over k rows.
    levels = kept.groupBy("hours").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col("hours").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = levels.select("hours", (F.sum("_n").over(w) - F.col("_n") + 1).cast("int").alias("rank"))
    ranked = kept.join(levels, "hours", "inner")
    names = projects.groupBy("project_id").agg(F.min("project_name").alias("project_name"))
    return ranked.join(names, "project_id", "left").select("rank", "project_id", "project_name", "hours")
