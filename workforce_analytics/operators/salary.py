"""Salary history analyses: present salaries, chains, raises, quantiles,
outliers, top earners and month-end payroll."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce_analytics.functions.dates import month_end_from_index, month_index, month_index_of
from workforce_analytics.operators.asof import salary_intervals, salary_rows_in_order
from workforce_analytics.operators.latest import (
    earliest_join_dates,
    employee_departments,
    present_salaries_with_department,
)


def salary_chain_breaks(salary_history: DataFrame) -> DataFrame:
    """Changes whose old salary differs from the previous new salary.

    Exact repeats count once; each employee's first row has no previous
    row.  NULL equals NULL and differs from any value.
    """
    rows = salary_rows_in_order(salary_history)
    return rows.where(
        F.col("has_previous") & ~F.col("old_salary").eqNullSafe(F.col("previous_new_salary"))
    ).select("employee_id", "entry_id", "change_date", "old_salary", "previous_new_salary")


def salary_raise_stats_by_department_year(salary_history: DataFrame, employees: DataFrame) -> DataFrame:
    """Changes, mean raise percentage and pay cuts per department and year."""
    rows = salary_history.where(F.col("change_date").isNotNull()).distinct()
    rows = rows.join(employee_departments(employees), "employee_id", "inner")
    old = F.col("old_salary").cast("double")
    new = F.col("new_salary").cast("double")
    raise_pct = F.when(
        F.col("old_salary").isNotNull() & F.col("new_salary").isNotNull() & (F.col("old_salary") > 0),
        F.lit(100.0) * (new - old) / old,
    )
    return rows.groupBy("department_id", F.year("change_date").alias("year")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.avg(raise_pct).alias("mean_raise_pct"),
        F.count(F.when(F.col("new_salary") < F.col("old_salary"), 1)).alias("cuts"),
    )


def exact_quantiles(
    df: DataFrame, group: str, value: str, quantiles: dict[str, float], buckets: int = 64
) -> DataFrame:
    """Exact quantiles with linear interpolation at position q * (n - 1),
    per group (NULL is a group), NULL values ignored.

    No task ranks a whole group.  Values are counted per distinct value;
    approximate per-group boundaries cut each group into about ``buckets``
    ordered buckets; each bucket is ranked on its own, and running counts
    over a group's buckets (a few dozen rows) turn ranks within a bucket
    into positions within the group.  The boundaries only decide the
    bucketing, so the answer stays exact.  Returns ``group``, ``n`` and one
    double column per quantile name.
    """
    gkey = F.concat(F.col(group).isNull().cast("string"), F.lit(":"),
                    F.coalesce(F.col(group).cast("string"), F.lit("")))
    rows = df.where(F.col(value).isNotNull()).select(gkey.alias("_g"), group, value)
    counts = rows.groupBy("_g", group, value).agg(F.count(F.lit(1)).alias("_c"))
    cuts = [i / buckets for i in range(1, buckets)]
    # Rough boundaries over the distinct values are enough: they only
    # balance the buckets.
    bounds = counts.groupBy("_g").agg(F.percentile_approx(value, cuts, 4 * buckets).alias("_bounds"))
    # A value's bucket is the number of boundaries strictly below it, so
    # buckets are ordered by value.
    bucketed = counts.join(bounds, "_g").select(
        "_g", group, value, "_c", F.size(F.filter("_bounds", lambda b: b < F.col(value))).alias("_b")
    )
    per_bucket = bucketed.groupBy("_g", "_b").agg(F.sum("_c").alias("_bc"))
    w_cum = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = per_bucket.select(
        "_g", "_b",
        (F.sum("_bc").over(w_cum) - F.col("_bc")).alias("_start"),
        F.sum("_bc").over(Window.partitionBy("_g")).alias("_n"),
    )
    w_val = Window.partitionBy("_g", "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = bucketed.withColumn("_vcum", F.sum("_c").over(w_val)).join(offsets, ["_g", "_b"])
    # The value covers group positions [first, last], counted from 0.
    first = F.col("_start") + F.col("_vcum") - F.col("_c")
    last = F.col("_start") + F.col("_vcum") - 1
    aggs = [F.first(group).alias(group), F.max("_n").alias("n")]
    for name, q in quantiles.items():
        pos = F.lit(q) * (F.col("_n") - 1)
        for side, at in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            aggs.append(F.max(F.when((first <= at) & (at <= last), F.col(value))).alias(f"_{name}_{side}"))
    picked = ranked.groupBy("_g").agg(*aggs)
    cols = [group, "n"]
    for name, q in quantiles.items():
        pos = F.lit(q) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_{name}_lo").cast("double"), F.col(f"_{name}_hi").cast("double")
        cols.append((lo + (hi - lo) * frac).alias(name))
    return picked.select(*cols)


def department_salary_median(salary_history: DataFrame, employees: DataFrame) -> DataFrame:
    """Exact p25, median and p75 of present salaries per department."""
    present = present_salaries_with_department(salary_history, employees)
    q = exact_quantiles(present, "department_id", "new_salary", {"p25": 0.25, "median": 0.5, "p75": 0.75})
    return q.select("department_id", F.col("n").alias("employees"), "p25", "median", "p75")


def approx_salary_percentiles_by_department(
    salary_history: DataFrame, employees: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate p10, p50 and p90 of present salaries per department.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges partial summaries across tasks; with the default accuracy the
    rank error is at most n / 10000.
    """
    present = present_salaries_with_department(salary_history, employees)
    agg = present.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("employees"),
        F.percentile_approx("new_salary", [0.1, 0.5, 0.9], accuracy).alias("_p"),
    )
    return agg.select(
        "department_id", "employees",
        *[F.col("_p")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(["p10", "p50", "p90"])],
    )


def salary_zscore_outliers(salary_history: DataFrame, employees: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Employees whose present salary is more than ``threshold`` population
    standard deviations from their department's mean."""
    present = present_salaries_with_department(salary_history, employees)
    stats = present.groupBy(F.col("department_id").alias("_dept")).agg(
        F.avg(F.col("new_salary").cast("double")).alias("_mean"),
        F.stddev_pop(F.col("new_salary").cast("double")).alias("_sd"),
    )
    joined = present.join(stats, F.col("department_id").eqNullSafe(F.col("_dept")), "inner")
    z = (F.col("new_salary").cast("double") - F.col("_mean")) / F.col("_sd")
    return joined.where((F.col("_sd") > 0) & (F.abs(z) > threshold)).select(
        "employee_id", "department_id", "new_salary", z.alias("z")
    )


def top_earners_per_department(salary_history: DataFrame, employees: DataFrame, k: int = 3) -> DataFrame:
    """Employees ranked in the top ``k`` of their department by present
    salary, ties kept.  Spark applies the rank limit inside each task before
    the shuffle, so only candidates move."""
    present = present_salaries_with_department(salary_history, employees)
    w = Window.partitionBy("department_id").orderBy(F.col("new_salary").desc())
    ranked = present.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("department_id", "employee_id", "new_salary", "rank")


def employee_salary_growth(salary_history: DataFrame) -> DataFrame:
    """First and latest salary, number of changes and growth per employee."""
    rows = salary_history.where(
        F.col("employee_id").isNotNull() & F.col("change_date").isNotNull() & F.col("new_salary").isNotNull()
    ).distinct()
    key = F.struct("change_date", "entry_id", "new_salary")
    agg = rows.groupBy("employee_id").agg(
        F.min(key).alias("_first"), F.max(key).alias("_last"), F.count(F.lit(1)).alias("changes")
    )
    first, last = F.col("_first.new_salary"), F.col("_last.new_salary")
    growth = F.when(first != 0, F.lit(100.0) * (last.cast("double") - first.cast("double")) / first.cast("double"))
    return agg.select(
        "employee_id", first.alias("first_salary"), last.alias("latest_salary"), "changes", growth.alias("growth_pct")
    )


def salary_date_anomalies(salary_history: DataFrame, employees: DataFrame, as_of: str = "2025-12-31") -> DataFrame:
    """Changes dated after ``as_of`` ('future') or before the employee's
    earliest join date ('before_join')."""
    cutoff = F.lit(dt.date.fromisoformat(as_of))
    rows = salary_history.where(F.col("change_date").isNotNull()).distinct()
    joined = rows.join(earliest_join_dates(employees), "employee_id", "left")
    reason = F.when(F.col("change_date") > cutoff, "future").when(
        F.col("join_date").isNotNull() & (F.col("change_date") < F.col("join_date")), "before_join"
    )
    return joined.select("entry_id", "employee_id", "change_date", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def department_payroll_month_end(
    salary_history: DataFrame, employees: DataFrame, first_month: str = "2021-01", last_month: str = "2025-12"
) -> DataFrame:
    """Headcount and annual payroll in force at each month end, per
    department.

    Each salary validity interval adds its salary at the first month end it
    covers and removes it at the first month end past it.  Those events are
    summed per (department, month), accumulated per department and carried
    across months without events.  The work is proportional to the salary
    history, not to employees times months.
    """
    first = month_index_of(*map(int, first_month.split("-")))
    last = month_index_of(*map(int, last_month.split("-")))
    iv = salary_intervals(salary_history).where(F.col("new_salary").isNotNull())
    iv = iv.join(employee_departments(employees), "employee_id", "inner")
    # Month ends M with valid_from <= M < valid_to, as month indexes [start, stop).
    start = F.greatest(month_index(F.col("valid_from")), F.lit(first))
    stop = F.least(
        F.coalesce(month_index(F.col("valid_to")), F.lit(last + 1)), F.lit(last + 1)
    )
    spans = iv.select("department_id", "new_salary", start.alias("_start"), stop.alias("_stop")).where(
        F.col("_start") < F.col("_stop")
    )
    events = spans.select(
        "department_id",
        F.explode(F.array(
            F.struct(F.col("_start").alias("m"), F.lit(1).alias("d"), F.col("new_salary").alias("s")),
            F.struct(F.col("_stop").alias("m"), F.lit(-1).alias("d"), (-F.col("new_salary")).alias("s")),
        )).alias("_e"),
    ).select("department_id", "_e.*")
    deltas = events.groupBy("department_id", "m").agg(F.sum("d").alias("d"), F.sum("s").alias("s"))
    w = Window.partitionBy("department_id").orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_next = Window.partitionBy("department_id").orderBy("m")
    levels = deltas.select(
        "department_id", "m",
        F.sum("d").over(w).alias("employees"),
        F.sum("s").over(w).alias("payroll"),
        F.coalesce(F.lead("m").over(w_next), F.lit(last + 1)).alias("_next"),
    ).where((F.col("employees") > 0) & (F.col("m") <= last))
    months = levels.select(
        "department_id", "employees", "payroll",
        F.explode(F.sequence(F.col("m"), F.least(F.col("_next"), F.lit(last + 1)) - 1)).alias("_m"),
    )
    return months.select(
        "department_id",
        month_end_from_index(F.col("_m")).alias("month_end"),
        F.col("employees").cast("bigint").alias("employees"),
        F.col("payroll").cast("decimal(28,2)").alias("payroll"),
    )
