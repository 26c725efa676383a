"""End-to-end HR jobs over a folder of raw extracts.

Each function takes a session and the folder holding the extracts
(``departments.parquet``, ``employees.parquet``, ...) and returns the
result DataFrame, unevaluated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workforce_analytics.operators import checks, costs, employees as emp, records, reports, salary, timesheets as ts
from workforce_analytics.operators.asof import salary_intervals
from workforce_analytics.operators.contained_columns import contained_columns
from workforce_analytics.operators.identities import employee_identities
from workforce_analytics.operators.latest import current_employees, effective_timesheets, present_salaries
from workforce_analytics.operators.staff_sketches import monthly_staff_sketches
from workforce_analytics.operators.staff_sketches import staff_by_month_range as ranges_of_months
from workforce_analytics.session import fresh_work_dir
from workforce_analytics.sources.extracts import RAW_SCHEMAS, Extracts, sized_extracts

HR_TABLE_NAMES = ["departments", "employees", "projects", "salary_history", "timesheets"]


def _x(spark: SparkSession, data_dir: str) -> Extracts:
    return Extracts(spark, data_dir)


# Reports

def department_salary_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _x(spark, data_dir)
    return reports.department_salary_avg(x.salary_history, x.employees, x.departments)


def employee_project_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    x = sized_extracts(spark, data_dir)
    return reports.employee_project_summary(x.timesheets, x.employees, x.projects)


# Timesheets

def timesheet_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return effective_timesheets(sized_extracts(spark, data_dir).timesheets)


def employee_project_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.employee_project_hours(timesheet_dedup(spark, data_dir))


def weekly_hours_by_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.weekly_hours_by_employee(timesheet_dedup(spark, data_dir))


def monthly_project_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.monthly_project_hours(timesheet_dedup(spark, data_dir))


def daily_overbooking(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.daily_overbooking(timesheet_dedup(spark, data_dir))


def late_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.late_timesheets(sized_extracts(spark, data_dir).timesheets)


def timesheet_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.timesheet_id_conflicts(sized_extracts(spark, data_dir).timesheets)


def work_before_join(spark: SparkSession, data_dir: str) -> DataFrame:
    x = sized_extracts(spark, data_dir)
    return ts.work_before_join(effective_timesheets(x.timesheets), x.employees)


def employee_work_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.employee_work_streaks(timesheet_dedup(spark, data_dir))


def employee_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    x = sized_extracts(spark, data_dir)
    return ts.employee_activity_span(x.employees, effective_timesheets(x.timesheets))


def employees_without_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    x = sized_extracts(spark, data_dir)
    return ts.employees_without_timesheets(x.employees, x.timesheets)


def projects_without_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    x = sized_extracts(spark, data_dir)
    return ts.projects_without_timesheets(x.projects, x.timesheets)


def weekday_hours_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    x = sized_extracts(spark, data_dir)
    return ts.weekday_hours_profile(effective_timesheets(x.timesheets), x.employees)


def department_hours_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    x = sized_extracts(spark, data_dir)
    return ts.department_hours_rollup(effective_timesheets(x.timesheets), x.employees)


def top_projects_by_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    x = sized_extracts(spark, data_dir)
    return ts.top_projects_by_hours(effective_timesheets(x.timesheets), x.projects)


# Salaries and labor cost

def current_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return present_salaries(_x(spark, data_dir).salary_history)


def salary_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_intervals(_x(spark, data_dir).salary_history)


def salary_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.salary_chain_breaks(_x(spark, data_dir).salary_history)


def salary_raise_stats_by_department_year(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _x(spark, data_dir)
    return salary.salary_raise_stats_by_department_year(x.salary_history, x.employees)


def department_salary_median(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _x(spark, data_dir)
    return salary.department_salary_median(x.salary_history, x.employees)


def approx_salary_percentiles_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _x(spark, data_dir)
    return salary.approx_salary_percentiles_by_department(x.salary_history, x.employees)


def salary_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _x(spark, data_dir)
    return salary.salary_zscore_outliers(x.salary_history, x.employees)


def top_earners_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _x(spark, data_dir)
    return salary.top_earners_per_department(x.salary_history, x.employees)


def employee_salary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary.employee_salary_growth(_x(spark, data_dir).salary_history)


def salary_date_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _x(spark, data_dir)
    return salary.salary_date_anomalies(x.salary_history, x.employees)


def department_payroll_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _x(spark, data_dir)
    return salary.department_payroll_month_end(x.salary_history, x.employees)


def timesheet_salary_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    x = sized_extracts(spark, data_dir)
    return costs.timesheet_salary_asof(effective_timesheets(x.timesheets), x.salary_history)


def project_labor_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    x = sized_extracts(spark, data_dir)
    return costs.project_labor_cost(effective_timesheets(x.timesheets), x.salary_history)


def project_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    x = sized_extracts(spark, data_dir)
    return costs.project_budget_burn(x.projects, effective_timesheets(x.timesheets), x.salary_history)


def department_monthly_labor_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    x = sized_extracts(spark, data_dir)
    return costs.department_monthly_labor_cost(effective_timesheets(x.timesheets), x.salary_history, x.employees)


# Employees and departments

def current_employee_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_employees(_x(spark, data_dir).employees)


def employee_department_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return emp.employee_department_history(_x(spark, data_dir).employees)


def employee_transfer_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return emp.employee_transfer_events(_x(spark, data_dir).employees)


def department_headcount_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return emp.department_headcount_monthly(_x(spark, data_dir).employees)


def possible_duplicate_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return emp.possible_duplicate_employees(_x(spark, data_dir).employees)


def employee_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return employee_identities(_x(spark, data_dir).employees)


def staff_by_month_range(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stores one summary per department and month under ``out`` and answers all ranges from them."""
    x, out = sized_extracts(spark, data_dir), out or fresh_work_dir(spark, "staff-summaries")
    monthly_staff_sketches(x.timesheets, x.employees).write.mode("overwrite").parquet(f"{out}/months")
    return ranges_of_months(spark.read.parquet(f"{out}/months"))


def foreign_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    # A row has up to three values of one kind, and a value is counted for every column of its kind.
    x = sized_extracts(spark, data_dir, rows_per_task=250_000)
    return contained_columns({name: getattr(x, name) for name in HR_TABLE_NAMES})


def department_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return emp.department_name_conflicts(_x(spark, data_dir).departments)


# Data quality

def _hr_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    x = sized_extracts(spark, data_dir)
    return {name: getattr(x, name) for name in HR_TABLE_NAMES}


def hr_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.hr_constraint_audit(_hr_tables(spark, data_dir))


def data_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.data_quality_scorecard(_hr_tables(spark, data_dir))


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.month_close_restatement(sized_extracts(spark, data_dir).timesheets)


def employee_record_export(spark: SparkSession, data_dir: str) -> DataFrame:
    x = sized_extracts(spark, data_dir)
    return records.employee_records(x.employees, x.salary_history, x.timesheets)


# Reference SQL (DuckDB dialect, over the raw extracts registered as views
# under their table names) stating what several jobs above return.  Tests
# compare each job with its statement.

EFFECTIVE_TIMESHEETS_SQL = """
SELECT timesheet_id, employee_id, project_id, work_date, hours_worked, submitted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY timesheet_id ORDER BY submitted_at DESC,
         hours_worked DESC NULLS LAST, project_id DESC NULLS LAST,
         employee_id DESC NULLS LAST, work_date DESC NULLS LAST) AS rn
  FROM timesheets WHERE timesheet_id IS NOT NULL) WHERE rn = 1
"""

CURRENT_EMPLOYEES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT employee_id, first_name, last_name, department_id, join_date, updated_at,
         row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC,
           department_id DESC NULLS LAST, join_date DESC NULLS LAST,
           first_name DESC NULLS LAST, last_name DESC NULLS LAST) AS rn
  FROM employees) WHERE rn = 1
"""

PRESENT_SALARY_SQL = """
SELECT employee_id, entry_id, change_date, new_salary FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY change_date DESC, entry_id DESC,
         new_salary DESC NULLS LAST) AS rn
  FROM salary_history WHERE employee_id IS NOT NULL AND change_date IS NOT NULL) WHERE rn = 1
"""

PRESENT_WITH_DEPARTMENT_SQL = f"""
SELECT s.employee_id, e.department_id, s.new_salary
FROM ({PRESENT_SALARY_SQL}) s JOIN ({CURRENT_EMPLOYEES_SQL}) e USING (employee_id)
WHERE s.new_salary IS NOT NULL
"""

# Salary in force for each effective entry, by brute force: every salary
# row dated on or before the work day, best one per entry.
SALARY_ASOF_SQL = f"""
SELECT t.timesheet_id, t.employee_id, t.project_id, t.work_date, t.hours_worked, s.new_salary AS salary_in_force
FROM ({EFFECTIVE_TIMESHEETS_SQL}) t
LEFT JOIN (
  SELECT * FROM (
    SELECT t2.timesheet_id, sh.new_salary, row_number() OVER (PARTITION BY t2.timesheet_id
           ORDER BY sh.change_date DESC, sh.entry_id DESC, sh.new_salary DESC NULLS LAST) AS rn
    FROM ({EFFECTIVE_TIMESHEETS_SQL}) t2
    JOIN salary_history sh ON sh.employee_id = t2.employee_id AND sh.change_date <= t2.work_date)
  WHERE rn = 1) s USING (timesheet_id)
WHERE t.employee_id IS NOT NULL AND t.work_date IS NOT NULL
"""

# Round x / d half away from zero to cents, x having 4 places (exact).
_COST = ("CAST(sign({x}) * ((abs(CAST({x} * 10000 AS HUGEINT)) * 2 + 2080 * 100) "
         "// (2 * 2080 * 100)) AS DECIMAL(38,0)) / 100")

DEPARTMENT_SALARY_AVG_SQL = """
SELECT department_name,
       CAST(CAST(sign(cents) * ((abs(cents) * 200 + n) // nullif(2 * n, 0)) AS DECIMAL(24,0))
            * 0.0001 AS DECIMAL(21,4)) AS avg_salary
FROM (SELECT department_name, CAST(sum(new_salary) * 100 AS HUGEINT) AS cents, count(new_salary) AS n
      FROM salary_history JOIN employees USING (employee_id) JOIN departments USING (department_id)
      GROUP BY department_name)
"""

EMPLOYEE_PROJECT_SUMMARY_SQL = """
SELECT e.first_name || 'M ' || e.last_name AS employee_name, p.project_name, t.work_date, t.hours_worked
FROM timesheets t JOIN employees e ON t.employee_id = e.employee_id JOIN projects p ON t.project_id = p.project_id
"""

EMPLOYEE_PROJECT_HOURS_SQL = f"""
SELECT employee_id, project_id, count(*) AS entries, sum(hours_worked) AS hours,
       min(work_date) AS first_work_date, max(work_date) AS last_work_date
FROM ({EFFECTIVE_TIMESHEETS_SQL}) GROUP BY employee_id, project_id
"""

WEEKLY_HOURS_BY_EMPLOYEE_SQL = f"""
SELECT employee_id, week_start, entries, hours,
       CAST(CASE WHEN hours > 40 THEN hours - 40 ELSE 0 END AS DECIMAL(20,2)) AS overtime
FROM (SELECT employee_id, CAST(date_trunc('week', work_date) AS DATE) AS week_start, count(*) AS entries,
             coalesce(sum(hours_worked), 0) AS hours
      FROM ({EFFECTIVE_TIMESHEETS_SQL}) WHERE employee_id IS NOT NULL AND work_date IS NOT NULL
      GROUP BY 1, 2)
"""

MONTHLY_PROJECT_HOURS_SQL = f"""
SELECT project_id, CAST(date_trunc('month', work_date) AS DATE) AS month, count(*) AS entries,
       sum(hours_worked) AS hours, count(DISTINCT employee_id) AS staff
FROM ({EFFECTIVE_TIMESHEETS_SQL}) WHERE work_date IS NOT NULL GROUP BY 1, 2
"""

DAILY_OVERBOOKING_SQL = f"""
SELECT employee_id, work_date, sum(hours_worked) AS hours, count(*) AS entries,
       count(DISTINCT project_id) AS projects
FROM ({EFFECTIVE_TIMESHEETS_SQL})
WHERE employee_id IS NOT NULL AND work_date IS NOT NULL AND hours_worked IS NOT NULL
GROUP BY 1, 2 HAVING sum(hours_worked) > 24
"""

LATE_TIMESHEETS_SQL = """
SELECT * FROM (
  SELECT timesheet_id, employee_id, project_id, work_date, submitted_at,
         CAST(CAST(timezone('UTC', submitted_at) AS DATE) - work_date AS INTEGER) AS lag_days
  FROM timesheets WHERE work_date IS NOT NULL) WHERE lag_days > 7
"""

TIMESHEET_ID_CONFLICTS_SQL = """
SELECT timesheet_id, count(*) AS versions, sum(c) AS raw_rows, min(submitted_at) AS first_submitted,
       max(submitted_at) AS last_submitted
FROM (SELECT timesheet_id, employee_id, project_id, work_date, hours_worked, submitted_at, count(*) AS c
      FROM timesheets WHERE timesheet_id IS NOT NULL GROUP BY ALL)
GROUP BY timesheet_id HAVING count(*) >= 2
"""

WORK_BEFORE_JOIN_SQL = f"""
SELECT t.timesheet_id, t.employee_id, t.work_date, j.join_date
FROM ({EFFECTIVE_TIMESHEETS_SQL}) t
JOIN (SELECT employee_id, min(join_date) AS join_date FROM employees WHERE join_date IS NOT NULL GROUP BY 1) j
  USING (employee_id)
WHERE t.work_date < j.join_date
"""

EMPLOYEE_WORK_STREAKS_SQL = f"""
SELECT employee_id, min(work_date) AS streak_start, max(work_date) AS streak_end, CAST(count(*) AS INTEGER) AS days
FROM (SELECT employee_id, work_date,
             work_date - CAST(row_number() OVER (PARTITION BY employee_id ORDER BY work_date) AS INTEGER) AS g
      FROM (SELECT DISTINCT employee_id, work_date FROM ({EFFECTIVE_TIMESHEETS_SQL})
            WHERE employee_id IS NOT NULL AND work_date IS NOT NULL))
GROUP BY employee_id, g
"""

EMPLOYEE_ACTIVITY_SPAN_SQL = f"""
SELECT e.employee_id, min(t.work_date) AS first_day, max(t.work_date) AS last_day,
       count(DISTINCT t.work_date) AS days_worked, sum(t.hours_worked) AS hours
FROM (SELECT DISTINCT employee_id FROM employees) e
LEFT JOIN ({EFFECTIVE_TIMESHEETS_SQL}) t USING (employee_id)
GROUP BY e.employee_id
"""

EMPLOYEES_WITHOUT_TIMESHEETS_SQL = """
SELECT DISTINCT employee_id FROM employees
WHERE employee_id NOT IN (SELECT employee_id FROM timesheets WHERE employee_id IS NOT NULL)
"""

PROJECTS_WITHOUT_TIMESHEETS_SQL = """
SELECT project_id, min(project_name) AS project_name, max(budget) AS budget FROM projects
WHERE project_id NOT IN (SELECT project_id FROM timesheets WHERE project_id IS NOT NULL)
GROUP BY project_id
"""

WEEKDAY_HOURS_PROFILE_SQL = f"""
SELECT e.department_id, CAST(isodow(t.work_date) AS INTEGER) AS weekday, count(*) AS entries,
       sum(t.hours_worked) AS hours
FROM ({EFFECTIVE_TIMESHEETS_SQL}) t LEFT JOIN ({CURRENT_EMPLOYEES_SQL}) e USING (employee_id)
WHERE t.work_date IS NOT NULL GROUP BY 1, 2
"""

DEPARTMENT_HOURS_ROLLUP_SQL = f"""
SELECT CASE grouping(e.department_id, t.project_id) WHEN 0 THEN 'project' WHEN 1 THEN 'department'
            ELSE 'total' END AS level,
       e.department_id, t.project_id, count(*) AS entries, sum(t.hours_worked) AS hours
FROM ({EFFECTIVE_TIMESHEETS_SQL}) t LEFT JOIN ({CURRENT_EMPLOYEES_SQL}) e USING (employee_id)
GROUP BY ROLLUP (e.department_id, t.project_id)
"""

TOP_PROJECTS_BY_HOURS_SQL = f"""
SELECT * FROM (
  SELECT CAST(rank() OVER (ORDER BY h.hours DESC) AS INTEGER) AS rank, h.project_id, p.project_name, h.hours
  FROM (SELECT project_id, sum(hours_worked) AS hours FROM ({EFFECTIVE_TIMESHEETS_SQL})
        WHERE project_id IS NOT NULL AND hours_worked IS NOT NULL GROUP BY 1) h
  LEFT JOIN (SELECT project_id, min(project_name) AS project_name FROM projects GROUP BY 1) p USING (project_id))
WHERE rank <= 10
"""

SALARY_VALIDITY_INTERVALS_SQL = """
SELECT employee_id, entry_id, new_salary, change_date AS valid_from,
       lead(change_date) OVER (PARTITION BY employee_id ORDER BY change_date, entry_id,
                               new_salary NULLS FIRST, old_salary NULLS FIRST) AS valid_to
FROM (SELECT DISTINCT * FROM salary_history WHERE employee_id IS NOT NULL AND change_date IS NOT NULL)
"""

SALARY_CHAIN_BREAKS_SQL = """
SELECT employee_id, entry_id, change_date, old_salary, prev AS previous_new_salary FROM (
  SELECT *, lag(new_salary) OVER w AS prev, row_number() OVER w AS rn
  FROM (SELECT DISTINCT * FROM salary_history WHERE employee_id IS NOT NULL AND change_date IS NOT NULL)
  WINDOW w AS (PARTITION BY employee_id ORDER BY change_date, entry_id, new_salary NULLS FIRST,
               old_salary NULLS FIRST))
WHERE rn > 1 AND old_salary IS DISTINCT FROM prev
"""

SALARY_RAISE_STATS_SQL = f"""
SELECT e.department_id, CAST(year(s.change_date) AS INTEGER) AS year, count(*) AS changes,
       avg(CASE WHEN s.old_salary > 0 AND s.new_salary IS NOT NULL
                THEN 100.0 * (CAST(s.new_salary AS DOUBLE) - CAST(s.old_salary AS DOUBLE)) / CAST(s.old_salary AS DOUBLE)
           END) AS mean_raise_pct,
       count(CASE WHEN s.new_salary < s.old_salary THEN 1 END) AS cuts
FROM (SELECT DISTINCT * FROM salary_history WHERE change_date IS NOT NULL) s
JOIN ({CURRENT_EMPLOYEES_SQL}) e USING (employee_id)
GROUP BY 1, 2
"""

DEPARTMENT_SALARY_MEDIAN_SQL = f"""
SELECT department_id, count(*) AS employees,
       quantile_cont(CAST(new_salary AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(new_salary AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(new_salary AS DOUBLE), 0.75) AS p75
FROM ({PRESENT_WITH_DEPARTMENT_SQL}) GROUP BY department_id
"""

SALARY_ZSCORE_OUTLIERS_SQL = f"""
SELECT employee_id, department_id, new_salary, z FROM (
  SELECT *, (CAST(new_salary AS DOUBLE) - avg(CAST(new_salary AS DOUBLE)) OVER d)
            / stddev_pop(CAST(new_salary AS DOUBLE)) OVER d AS z,
         stddev_pop(CAST(new_salary AS DOUBLE)) OVER d AS sd
  FROM ({PRESENT_WITH_DEPARTMENT_SQL}) WINDOW d AS (PARTITION BY department_id))
WHERE sd > 0 AND abs(z) > 3
"""

TOP_EARNERS_SQL = f"""
SELECT department_id, employee_id, new_salary, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY department_id ORDER BY new_salary DESC) AS INTEGER) AS rank
  FROM ({PRESENT_WITH_DEPARTMENT_SQL})) WHERE rank <= 3
"""

EMPLOYEE_SALARY_GROWTH_SQL = """
SELECT employee_id, first_salary, latest_salary, changes,
       CASE WHEN first_salary <> 0 THEN 100.0 * (CAST(latest_salary AS DOUBLE) - CAST(first_salary AS DOUBLE))
            / CAST(first_salary AS DOUBLE) END AS growth_pct
FROM (SELECT employee_id, arg_min(new_salary, (change_date, entry_id, new_salary)) AS first_salary,
             arg_max(new_salary, (change_date, entry_id, new_salary)) AS latest_salary, count(*) AS changes
      FROM (SELECT DISTINCT * FROM salary_history
            WHERE employee_id IS NOT NULL AND change_date IS NOT NULL AND new_salary IS NOT NULL)
      GROUP BY employee_id)
"""

SALARY_DATE_ANOMALIES_SQL = """
SELECT * FROM (
  SELECT s.entry_id, s.employee_id, s.change_date,
         CASE WHEN s.change_date > DATE '2025-12-31' THEN 'future'
              WHEN j.join_date IS NOT NULL AND s.change_date < j.join_date THEN 'before_join' END AS reason
  FROM (SELECT DISTINCT * FROM salary_history WHERE change_date IS NOT NULL) s
  LEFT JOIN (SELECT employee_id, min(join_date) AS join_date FROM employees GROUP BY 1) j USING (employee_id))
WHERE reason IS NOT NULL
"""

# Brute force: each employee's salary in force at each of the 60 month ends.
DEPARTMENT_PAYROLL_MONTH_END_SQL = f"""
WITH months AS (
  SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
  FROM generate_series(DATE '2021-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS g(m)),
inforce AS (
  SELECT * FROM (
    SELECT m.month_end, s.employee_id, s.new_salary,
           row_number() OVER (PARTITION BY m.month_end, s.employee_id
             ORDER BY s.change_date DESC, s.entry_id DESC, s.new_salary DESC NULLS LAST) AS rn
    FROM months m JOIN salary_history s ON s.change_date <= m.month_end
    WHERE s.employee_id IS NOT NULL) WHERE rn = 1 AND new_salary IS NOT NULL)
SELECT e.department_id, i.month_end, count(*) AS employees, sum(i.new_salary) AS payroll
FROM inforce i JOIN ({CURRENT_EMPLOYEES_SQL}) e USING (employee_id)
GROUP BY 1, 2
"""

TIMESHEET_SALARY_ASOF_SQL = f"""
SELECT timesheet_id, employee_id, work_date, hours_worked, salary_in_force,
       {_COST.format(x="hours_worked * salary_in_force")} AS entry_cost
FROM ({SALARY_ASOF_SQL})
"""

PROJECT_LABOR_COST_SQL = f"""
SELECT project_id, count(*) AS entries, count(salary_in_force) AS costed_entries,
       coalesce({_COST.format(x="sum(hours_worked * salary_in_force)")}, 0) AS cost
FROM ({SALARY_ASOF_SQL}) WHERE project_id IS NOT NULL AND hours_worked IS NOT NULL
GROUP BY project_id
"""

PROJECT_BUDGET_BURN_SQL = f"""
SELECT p.project_id, p.budget, coalesce(c.cost, 0) AS cost,
       CASE WHEN p.budget > 0 THEN 100.0 * CAST(coalesce(c.cost, 0) AS DOUBLE) / CAST(p.budget AS DOUBLE) END AS burn_pct,
       CASE WHEN p.budget > 0 THEN coalesce(c.cost, 0) > p.budget END AS over_budget
FROM (SELECT project_id, max(budget) AS budget FROM projects GROUP BY 1) p
LEFT JOIN ({PROJECT_LABOR_COST_SQL}) c USING (project_id)
"""

DEPARTMENT_MONTHLY_LABOR_COST_SQL = f"""
SELECT e.department_id, CAST(date_trunc('month', a.work_date) AS DATE) AS month, count(*) AS entries,
       sum(a.hours_worked) AS hours,
       coalesce({_COST.format(x="sum(a.hours_worked * a.salary_in_force)")}, 0) AS cost
FROM ({SALARY_ASOF_SQL}) a LEFT JOIN ({CURRENT_EMPLOYEES_SQL}) e USING (employee_id)
GROUP BY 1, 2
"""

EMPLOYEE_DEPARTMENT_HISTORY_SQL = """
SELECT employee_id, department_id, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT employee_id, updated_at, department_id FROM employees)
WINDOW w AS (PARTITION BY employee_id ORDER BY updated_at, department_id NULLS FIRST)
"""

EMPLOYEE_TRANSFER_EVENTS_SQL = """
SELECT employee_id, prev AS from_department_id, department_id AS to_department_id, updated_at AS changed_at
FROM (SELECT *, lag(department_id) OVER w AS prev, row_number() OVER w AS rn
      FROM (SELECT DISTINCT employee_id, updated_at, department_id FROM employees)
      WINDOW w AS (PARTITION BY employee_id ORDER BY updated_at, department_id NULLS FIRST))
WHERE rn > 1 AND prev IS DISTINCT FROM department_id
"""

DEPARTMENT_HEADCOUNT_MONTHLY_SQL = f"""
WITH months AS (
  SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
  FROM generate_series(DATE '2021-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS g(m))
SELECT e.department_id, m.month_end, count(*) AS headcount
FROM months m JOIN ({CURRENT_EMPLOYEES_SQL}) e ON e.join_date <= m.month_end
GROUP BY 1, 2
"""

HR_CONSTRAINT_AUDIT_SQL = """
WITH bad AS (
  SELECT 'projects' AS t, 'type' AS c, 'budget' AS col, CAST(budget AS VARCHAR) AS v FROM projects
    WHERE abs(round(budget, 2)) >= 1e16
  UNION ALL SELECT 'salary_history', 'type', 'old_salary', CAST(old_salary AS VARCHAR) FROM salary_history
    WHERE abs(round(old_salary, 2)) >= 1e16
  UNION ALL SELECT 'salary_history', 'type', 'new_salary', CAST(new_salary AS VARCHAR) FROM salary_history
    WHERE abs(round(new_salary, 2)) >= 1e16
  UNION ALL SELECT 'timesheets', 'type', 'hours_worked', CAST(hours_worked AS VARCHAR) FROM timesheets
    WHERE abs(round(hours_worked, 2)) >= 1000
  UNION ALL SELECT 'departments', 'null', 'department_id', NULL FROM departments WHERE department_id IS NULL
  UNION ALL SELECT 'employees', 'null', 'employee_id', NULL FROM employees WHERE employee_id IS NULL
  UNION ALL SELECT 'projects', 'null', 'project_id', NULL FROM projects WHERE project_id IS NULL
  UNION ALL SELECT 'salary_history', 'null', 'entry_id', NULL FROM salary_history WHERE entry_id IS NULL
  UNION ALL SELECT 'timesheets', 'null', 'timesheet_id', NULL FROM timesheets WHERE timesheet_id IS NULL
  UNION ALL SELECT 'departments', 'length', 'department_name', department_name FROM departments
    WHERE length(department_name) > 100
  UNION ALL SELECT 'projects', 'length', 'project_name', project_name FROM projects WHERE length(project_name) > 100
  UNION ALL SELECT 'employees', 'length', 'first_name', first_name FROM employees WHERE length(first_name) > 50
  UNION ALL SELECT 'employees', 'length', 'last_name', last_name FROM employees WHERE length(last_name) > 50
  UNION ALL SELECT 'employees', 'orphan_key', 'department_id', CAST(department_id AS VARCHAR) FROM employees
    WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments)
  UNION ALL SELECT 'salary_history', 'orphan_key', 'employee_id', CAST(employee_id AS VARCHAR) FROM salary_history
    WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees)
  UNION ALL SELECT 'timesheets', 'orphan_key', 'employee_id', CAST(employee_id AS VARCHAR) FROM timesheets
    WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees)
  UNION ALL SELECT 'timesheets', 'orphan_key', 'project_id', CAST(project_id AS VARCHAR) FROM timesheets
    WHERE project_id IS NOT NULL AND project_id NOT IN (SELECT project_id FROM projects)),
dups AS (
  SELECT 'departments' AS t, 'department_id' AS col, CAST(department_id AS VARCHAR) AS v, count(*) AS n
    FROM departments WHERE department_id IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
  UNION ALL SELECT 'employees', 'employee_id', CAST(employee_id AS VARCHAR), count(*)
    FROM employees WHERE employee_id IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
  UNION ALL SELECT 'projects', 'project_id', CAST(project_id AS VARCHAR), count(*)
    FROM projects WHERE project_id IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
  UNION ALL SELECT 'salary_history', 'entry_id', CAST(entry_id AS VARCHAR), count(*)
    FROM salary_history WHERE entry_id IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
  UNION ALL SELECT 'timesheets', 'timesheet_id', CAST(timesheet_id AS VARCHAR), count(*)
    FROM timesheets WHERE timesheet_id IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1)
SELECT t AS table_name, c AS check_name, col AS column_name, v AS bad_value, count(*) AS row_count
FROM bad GROUP BY ALL
UNION ALL
SELECT t, 'duplicate_key', col, v, n FROM dups
"""

# One SELECT per column of the five extracts, in declared order.
DATA_QUALITY_SCORECARD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count, "
    f"count(*) - count({field.name}) AS nulls, count(DISTINCT {field.name}) AS distinct_values FROM {table}"
    for table in HR_TABLE_NAMES
    for field in RAW_SCHEMAS[table].fields
)

# Every month's state is built anew from the rows submitted before its close.
MONTH_CLOSE_RESTATEMENT_SQL = """
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', work_date) AS DATE) AS month FROM timesheets
                WHERE work_date IS NOT NULL),
states AS (
  SELECT m.month, t.* FROM months m JOIN timesheets t
    ON epoch_us(t.submitted_at) < epoch_us(CAST(m.month + INTERVAL 1 MONTH + INTERVAL 7 DAY AS TIMESTAMP))
  UNION ALL SELECT NULL, t.* FROM timesheets t),
effective AS (
  SELECT * FROM states WHERE timesheet_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY month, timesheet_id ORDER BY submitted_at DESC, hours_worked DESC NULLS LAST,
          project_id DESC NULLS LAST, employee_id DESC NULLS LAST, work_date DESC NULLS LAST) = 1)
SELECT project_id, CAST(date_trunc('month', work_date) AS DATE) AS month,
       count(*) FILTER (month IS NOT NULL) AS entries_at_close,
       coalesce(sum(hours_worked) FILTER (month IS NOT NULL), 0) AS hours_at_close,
       count(*) FILTER (month IS NULL) AS entries_now,
       coalesce(sum(hours_worked) FILTER (month IS NULL), 0) AS hours_now
FROM effective
WHERE work_date IS NOT NULL AND hours_worked IS NOT NULL
  AND (month IS NULL OR month = date_trunc('month', work_date))
GROUP BY project_id, date_trunc('month', work_date)
"""
