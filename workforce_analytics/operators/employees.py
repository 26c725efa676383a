"""Employee versions: current state, department history, transfers,
headcount, and name-based duplicate and conflict finding."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce_analytics.functions.dates import month_end_from_index, month_index, month_index_of, utc_date
from workforce_analytics.functions.text import normalized_name
from workforce_analytics.operators.latest import EMPLOYEE_COLUMNS, current_employees
from workforce_analytics.operators.sequence import ordered_neighbours


def merge_employee_versions(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of employee versions into a current-state table.

    Ids in the batch take their latest version (ties broken as in
    :func:`current_employees`), ids absent from the batch keep their row.
    The rule is order-free, so re-applying a batch, or applying batches in
    any order, gives the same table.
    """
    rows = batch.select(*EMPLOYEE_COLUMNS)
    if current is not None:
        rows = current.select(*EMPLOYEE_COLUMNS).unionByName(rows)
    return current_employees(rows)


def _version_neighbours(employees: DataFrame) -> DataFrame:
    """Distinct (employee, updated_at, department) versions with their
    neighbours in updated_at order (department NULLs first on ties)."""
    rows = employees.select("employee_id", "updated_at", "department_id")
    return ordered_neighbours(
        rows, "employee_id", utc_date(F.col("updated_at")), ["updated_at", "department_id"],
        ["updated_at", "department_id"], distinct=True,
    )


def employee_department_history(employees: DataFrame) -> DataFrame:
    """Department validity intervals per employee, the last one current."""
    rows = _version_neighbours(employees)
    return rows.select(
        "employee_id", "department_id",
        F.col("updated_at").alias("valid_from"),
        F.col("next_updated_at").alias("valid_to"),
        (~F.col("has_next")).alias("is_current"),
    )


def employee_transfer_events(employees: DataFrame) -> DataFrame:
    """Consecutive versions whose department differs (NULL-aware)."""
    rows = _version_neighbours(employees)
    return rows.where(
        F.col("has_prev") & ~F.col("prev_department_id").eqNullSafe(F.col("department_id"))
    ).select(
        "employee_id",
        F.col("prev_department_id").alias("from_department_id"),
        F.col("department_id").alias("to_department_id"),
        F.col("updated_at").alias("changed_at"),
    )


def department_headcount_monthly(
    employees: DataFrame, first_month: str = "2021-01", last_month: str = "2025-12"
) -> DataFrame:
    """Employees who had joined by each month end, per current department.

    Joiners are counted per (department, first month end on or after the
    join date), accumulated per department and carried across months with
    no joiners; the work grows with departments times months, not with
    employees times months.
    """
    first = month_index_of(*map(int, first_month.split("-")))
    last = month_index_of(*map(int, last_month.split("-")))
    current = current_employees(employees).where(F.col("join_date").isNotNull())
    start = F.greatest(month_index(F.col("join_date")), F.lit(first))
    joins = (
        current.select("department_id", start.alias("m"))
        .where(F.col("m") <= last)
        .groupBy("department_id", "m")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    w = Window.partitionBy("department_id").orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_next = Window.partitionBy("department_id").orderBy("m")
    levels = joins.select(
        "department_id", "m",
        F.sum("_n").over(w).alias("headcount"),
        F.coalesce(F.lead("m").over(w_next), F.lit(last + 1)).alias("_next"),
    )
    months = levels.select(
        "department_id", "headcount", F.explode(F.sequence(F.col("m"), F.col("_next") - 1)).alias("_m")
    )
    return months.select(
        "department_id", month_end_from_index(F.col("_m")).alias("month_end"),
        F.col("headcount").cast("bigint").alias("headcount"),
    )


def possible_duplicate_employees(employees: DataFrame) -> DataFrame:
    """Distinct ids sharing an NFKC-normalized full name and a join date."""
    current = current_employees(employees).where(
        F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("join_date").isNotNull()
    )
    named = current.select(
        "employee_id", "join_date",
        normalized_name(F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")), "NFKC").alias("norm_name"),
    )
    groups = named.groupBy("norm_name", "join_date").agg(
        F.array_sort(F.collect_set("employee_id")).alias("employee_ids")
    )
    return groups.select(
        "norm_name", "join_date", "employee_ids", F.size("employee_ids").cast("bigint").alias("ids")
    ).where(F.col("ids") >= 2)


def department_name_conflicts(departments: DataFrame) -> DataFrame:
    """Normalized department names carried by several ids or raw spellings."""
    named = departments.where(F.col("department_name").isNotNull()).select(
        "department_id", "department_name",
        normalized_name(F.col("department_name"), "NFC").alias("norm_name"),
    ).where(F.length("norm_name") > 0)
    groups = named.groupBy("norm_name").agg(
        F.array_sort(F.collect_set("department_id")).alias("department_ids"),
        F.array_sort(F.collect_set("department_name")).alias("raw_names"),
    )
    return groups.where((F.size("department_ids") >= 2) | (F.size("raw_names") >= 2))
