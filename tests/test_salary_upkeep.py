"""The salary report kept current from batches of changes, compared after each batch with the whole tables."""

from __future__ import annotations

import os

import duckdb
from table_checks import assert_same_rows, data_dir

from workforce_analytics.session import fresh_work_dir
from workforce_analytics.sources.extracts import read_extract
from workforce_analytics.streaming import salary_upkeep


def test_report_equals_the_rows_received_so_far(spark):
    # Random batches; the third repeats rows that earlier ones held.
    source, work = data_dir("odd"), fresh_work_dir(spark, "upkeep-test")
    landing = {name: f"{work}/{name}" for name in ("salary_history", "employees")}
    parts = {name: read_extract(spark, source, name).randomSplit([0.4, 0.3, 0.3], 5) for name in landing}
    parts["salary_history"][2] = parts["salary_history"][2].unionAll(parts["salary_history"][0])
    departments = read_extract(spark, source, "departments")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW departments AS FROM read_parquet('{os.path.join(source, 'departments.parquet')}')")
    for batch in range(3):
        for name, path in landing.items():
            parts[name][batch].write.mode("append").parquet(path)
            con.execute(f"CREATE OR REPLACE VIEW {name} AS FROM read_parquet('{path}/*.parquet')")
        streams = [spark.readStream.schema(parts[name][0].schema).parquet(path) for name, path in landing.items()]
        salary_upkeep.start_salary_upkeep(*streams, f"{work}/checkpoint", f"{work}/output").awaitTermination()
        report = salary_upkeep.read_salary_report(spark, f"{work}/output", departments)
        assert_same_rows(report.collect(), con.execute(salary_upkeep.SALARY_REPORT_SQL).fetchall(), f"batch {batch}")


def test_department_without_salary_rows_leaves_the_report(spark):
    # Made-up employee 1 moves from department 10 to 20, which takes all salary rows along.
    work = fresh_work_dir(spark, "transfer-test")
    pay = "entry_id long, employee_id long, change_date date, old_salary decimal(18,2), new_salary decimal(18,2)"
    staff = "employee_id long, first_name string, last_name string, department_id long, join_date date, updated_at timestamp"
    departments = spark.createDataFrame([(10, "Old"), (20, "New")], "department_id long, department_name string")
    seen = []
    for salaries, versions in [
        ("(1, 1, null, null, 100.00)", "(1, 'A', 'B', 10, null, timestamp'2024-01-01')"),
        ("(2, 1, null, null, null)", "(1, 'A', 'B', 20, null, timestamp'2024-02-01')"),
    ]:
        streams = []
        for name, schema, row in (("pay", pay, salaries), ("staff", staff, versions)):
            names = [c.split()[0] for c in schema.split(", ")]
            rows = spark.sql(f"SELECT * FROM VALUES {row} AS t({', '.join(names)})")
            typed = spark.createDataFrame([], schema).schema
            rows.select(*[rows[f.name].cast(f.dataType) for f in typed]).write.mode("append").parquet(f"{work}/{name}")
            streams.append(spark.readStream.schema(typed).parquet(f"{work}/{name}"))
        salary_upkeep.start_salary_upkeep(*streams, f"{work}/checkpoint", f"{work}/output").awaitTermination()
        report = salary_upkeep.read_salary_report(spark, f"{work}/output", departments)
        seen.append([(r[0], r[1], float(r[2])) for r in report.collect()])
    assert seen == [[("Old", 1, 100.0)], [("New", 1, 100.0)]]
