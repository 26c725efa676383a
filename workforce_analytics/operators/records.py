"""Restated months and whole employee records, over all versions of the HR rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce_analytics.operators.latest import TIMESHEET_COLUMNS

# Day of the following month on which a month's books close, at midnight UTC.
CLOSING_DAY = 8


def month_close_restatement(timesheets: DataFrame) -> DataFrame:
    """Hours per project and month as known when the month's books closed, and as known now.

    A submission is in force until the next one of its timesheet id, so one
    window over each id tells both states; no state is rebuilt per month.
    """
    order = ["submitted_at", "hours_worked", "project_id", "employee_id", "work_date"]  # NULLs first: they lose ties
    following = F.lead("submitted_at").over(Window.partitionBy("timesheet_id").orderBy(*order))
    rows = timesheets.select(*TIMESHEET_COLUMNS).where(F.col("timesheet_id").isNotNull()).withColumn("_next", following)
    rows = rows.where(F.col("work_date").isNotNull() & F.col("hours_worked").isNotNull())
    month = F.trunc("work_date", "month")
    closing_day = F.date_add(F.add_months(month, 1), CLOSING_DAY - 1)
    close = F.timestamp_seconds(F.unix_date(closing_day).cast("long") * 86400)  # midnight UTC in any session
    at_close = (F.col("submitted_at") < close) & (F.col("_next").isNull() | (F.col("_next") >= close))
    states = rows.select(
        "project_id", month.alias("month"), "hours_worked", at_close.alias("_close"), F.col("_next").isNull().alias("_now"))

    def hours(state: str):
        return F.coalesce(F.sum(F.when(F.col(state), F.col("hours_worked"))), F.lit(0)).cast("decimal(19,2)")

    return states.where("_close OR _now").groupBy("project_id", "month").agg(
        F.count_if(F.col("_close")).alias("entries_at_close"), hours("_close").alias("hours_at_close"),
        F.count_if(F.col("_now")).alias("entries_now"), hours("_now").alias("hours_now"),
    )


def employee_records(employees: DataFrame, salary_history: DataFrame, timesheets: DataFrame) -> DataFrame:
    """One nested record per employee id found in any table: versions, salary changes and time entries.

    Repeated rows count once.  Each table is grouped on its own before the
    records are joined, so a list is never repeated.
    """
    def listed(df: DataFrame, name: str, fields: list[str]) -> DataFrame:
        rows = df.where(F.col("employee_id").isNotNull()).select("employee_id", *fields).distinct()
        return rows.groupBy("employee_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))

    parts = {
        "versions": (employees, ["updated_at", "department_id", "join_date", "first_name", "last_name"]),
        "salary_changes": (salary_history, ["change_date", "entry_id", "old_salary", "new_salary"]),
        "entries": (timesheets, ["work_date", "submitted_at", "timesheet_id", "project_id", "hours_worked"]),
    }
    lists = [listed(df, name, fields) for name, (df, fields) in parts.items()]
    joined = lists[0].join(lists[1], "employee_id", "full").join(lists[2], "employee_id", "full")
    return joined.select("employee_id", *[
        F.coalesce(F.col(name), F.array().cast(joined.schema[name].dataType)).alias(name) for name in parts])
