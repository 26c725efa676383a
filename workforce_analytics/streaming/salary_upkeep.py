"""Average salary per department, kept current from arriving changes.

Salary rows and employee versions arrive in any order and any batches.  What is
stored are sums: one row per employee (salary total, counts, current version)
and one per department.  A micro-batch reads the stored rows of the employees
it names, works out what they add to or take from departments, and writes the
new sums of both; salary history is never read again.

Equal salary rows count once, however far apart they arrive; the stream's state
store remembers them.  Each micro-batch starts from the sums of the batch before
it and writes folders of its own, so a batch that runs again replaces them and
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from workforce_analytics.functions.numeric import mean_from_parts
from workforce_analytics.sources.extracts import RAW_SCHEMAS
from workforce_analytics.streaming.timesheet_streams import compact_running_totals, read_running_totals

# Sums over salary rows: their number, the number of known salaries and the total of those.
SUMS = ["salary_rows", "salaries", "total"]
# The greatest version is the current one: the latest, ties going to the greatest department, day and names.
VERSION = ["updated_at", "department_id", "join_date", "first_name", "last_name"]


def _changes(salary_history: DataFrame, employees: DataFrame) -> DataFrame:
    """Both streams as ``(employee_id, new_salary, version)``; ``version`` is NULL for salary rows."""
    version = F.struct(*VERSION).alias("version")
    salaries = salary_history.select(*RAW_SCHEMAS["salary_history"].names).where("employee_id IS NOT NULL").dropDuplicates()
    versions = employees.select("employee_id", F.lit(None).cast("decimal(18,2)").alias("new_salary"), version)
    no_version = F.lit(None).cast(versions.schema["version"].dataType).alias("version")
    return salaries.select("employee_id", "new_salary", no_version).unionByName(versions)


def _employee_moves(changes: DataFrame, stored: DataFrame | None) -> DataFrame:
    """``(employee_id, before, after)`` of each employee named in a batch; ``before`` is NULL for new ones."""
    added = changes.groupBy("employee_id").agg(
        F.count_if(F.col("version").isNull()).alias("salary_rows"), F.count("new_salary").alias("salaries"),
        F.coalesce(F.sum("new_salary"), F.lit(0)).cast("decimal(38,2)").alias("total"), F.max("version").alias("version"))
    after = F.struct(*SUMS, "version")
    if stored is None:
        return added.select("employee_id", F.lit(None).cast(added.select(after).schema[0].dataType).alias("before"), after.alias("after"))
    before = stored.select("employee_id", after.alias("before"))
    sums = [(F.col(c) + F.coalesce(F.col(f"before.{c}"), F.lit(0))).cast(added.schema[c].dataType).alias(c) for c in SUMS]
    return added.join(before, "employee_id", "left").select(
        "employee_id", "before", F.struct(*sums, F.greatest("version", "before.version").alias("version")).alias("after"))


def _department_sums(moves: DataFrame, stored: DataFrame | None) -> DataFrame:
    """New sums of each department that an employee's change touches."""
    def signed(side: str, sign: int) -> DataFrame:
        return moves.select(f"{side}.version.department_id", *[(F.col(f"{side}.{c}") * sign).alias(c) for c in SUMS])

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("department_id").agg(
            *[F.sum(c).cast("decimal(38,2)" if c == "total" else "long").alias(c) for c in SUMS])

    deltas = summed(signed("after", 1).unionByName(signed("before", -1)).where("department_id IS NOT NULL"))
    if stored is None:
        return deltas
    return summed(deltas.unionByName(stored.join(deltas, "department_id", "left_semi")))


def start_salary_upkeep(
    salary_history: DataFrame, employees: DataFrame, checkpoint: str, output: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the stored sums under ``output`` current from a stream of salary rows and one of employee versions.

    Restarted with the same checkpoint, it goes on after the last finished batch.
    """
    spark = salary_history.sparkSession

    def apply_changes(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession

        def stored(table: str, key: str) -> DataFrame | None:
            return read_running_totals(session, f"{output}/{table}", [key], batch_id - 1) if batch_id else None

        folder = f"batch_id={batch_id}"
        _employee_moves(batch, stored("employees", "employee_id")).write.mode("overwrite").parquet(f"{output}/moves/{folder}")
        moves = session.read.parquet(f"{output}/moves/{folder}")
        moves.select("employee_id", "after.*").write.mode("overwrite").parquet(f"{output}/employees/{folder}")
        _department_sums(moves, stored("departments", "department_id")).write.mode("overwrite").parquet(
            f"{output}/departments/{folder}")

    for table, key in (("employees", "employee_id"), ("departments", "department_id")):
        compact_running_totals(spark, f"{output}/{table}", [key])
    query = _changes(salary_history, employees).writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply_changes)
    return query.trigger(**(trigger or {"availableNow": True})).start()


def read_salary_report(spark: SparkSession, output: str, departments: DataFrame) -> DataFrame:
    """``(department_name, salaries, avg_salary)`` from the stored sums.

    One row per name with a salary row; the mean is exact, rounded half away
    from zero to four places, and NULL if no salary is known.
    """
    sums = read_running_totals(spark, f"{output}/departments", ["department_id"]).where("salary_rows > 0")
    names = departments.select("department_id", "department_name").distinct()
    by_name = sums.join(names, "department_id").groupBy("department_name").agg(
        F.sum("salaries").alias("salaries"), F.sum("total").alias("total"))
    return by_name.select(
        "department_name", "salaries", mean_from_parts(F.col("total"), F.col("salaries"), 2, 4, "decimal(21,4)").alias("avg_salary"))


# Reference SQL (DuckDB, over the raw tables) for the report once all rows have arrived.

SALARY_REPORT_SQL = """
WITH pay AS (SELECT DISTINCT * FROM salary_history),
names AS (SELECT DISTINCT department_id, department_name FROM departments),
versions AS (
  SELECT employee_id, department_id, row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC,
         department_id DESC NULLS LAST, join_date DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST) AS rn
  FROM employees
), sums AS (
  SELECT department_name, count(new_salary) AS n, CAST(sum(new_salary) * 100 AS HUGEINT) AS cents
  FROM pay JOIN versions USING (employee_id) JOIN names USING (department_id) WHERE rn = 1 GROUP BY department_name
)
SELECT department_name, n AS salaries,
       CAST(CAST(sign(cents) * ((abs(cents) * 200 + n) // nullif(2 * n, 0)) AS DECIMAL(24,0)) * 0.0001 AS DECIMAL(21,4)) AS avg_salary
FROM sums
"""
