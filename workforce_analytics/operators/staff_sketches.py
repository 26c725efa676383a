"""Different employees of a department in any range of months, from summaries that merge.

A summary is a HyperLogLog sketch of the employees who booked time in one
month.  Sketches of several months merge into that of the range, so a range
needs no timesheet row again.  With ``SKETCH_BITS`` of 12 the standard error is 1.6%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce_analytics.operators.latest import employee_departments

SKETCH_BITS = 12


def monthly_staff_sketches(timesheets: DataFrame, employees: DataFrame) -> DataFrame:
    """``(department_id, month, staff)``: one sketch per department and month with a timesheet row.

    Departments are those of each employee's current version, NULL if there is none.
    """
    booked = timesheets.where("employee_id IS NOT NULL AND work_date IS NOT NULL").select(
        "employee_id", F.trunc("work_date", "month").alias("month")).distinct()
    return booked.join(employee_departments(employees), "employee_id", "left").groupBy("department_id", "month").agg(
        F.hll_sketch_agg("employee_id", SKETCH_BITS).alias("staff"))


def staff_by_month_range(summaries: DataFrame) -> DataFrame:
    """``(department_id, from_month, to_month, staff)`` for every range between a department's first and last month.

    Months without a summary count as nobody.  A department's summaries are
    merged in one row: a few kilobytes for each month of the calendar.
    """
    months = F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))
    departments = summaries.groupBy("department_id").agg(
        F.min("month").alias("first"), F.max("month").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("month", "staff"))).alias("by_month"),
    ).select("department_id", months.alias("months"), F.transform(months, lambda m: F.col("by_month")[m]).alias("sketches"))

    def merged(a, b):
        return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.hll_union(a, b))

    def ranges_from(month, i):
        later = F.slice("sketches", i + 1, F.size("sketches"))
        none = F.array().cast("array<binary>")
        running = F.aggregate(later, none, lambda done, s: F.concat(done, F.array(merged(F.get(done, F.size(done) - 1), s))))
        return F.struct(month.alias("from_month"), F.transform(running, F.hll_sketch_estimate).alias("staff"))

    ranges = departments.select("department_id", "months", F.explode(F.transform("months", ranges_from)).alias("_"))
    ends = ranges.select("department_id", "months", "_.from_month", F.posexplode("_.staff").alias("place", "staff"))
    return ends.select(
        "department_id", "from_month", F.add_months("from_month", F.col("place")).alias("to_month"),
        F.coalesce("staff", F.lit(0)).alias("staff"))
