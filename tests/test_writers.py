"""Jobs that write: warehouse loads, current-employee upserts, the partitioned
export and the definition archive, read back and checked."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from table_checks import data_dir
from workforce_analytics.contracts import DEPARTMENTS, HR_TABLES
from workforce_analytics.operators import reports
from workforce_analytics.plans import releases, valid_rows, warehouse
from workforce_analytics.sources import warehouse as wh
from workforce_analytics.sources.extracts import read_extract
from workforce_analytics.sources.files import write_text_files


def _schema(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    wh.create_schema(spark, name, tempfile.mkdtemp(prefix="wh-"))
    return name


def test_load_reports_and_typed_tables(spark):
    schema = _schema(spark)
    status = {r.name: r for r in warehouse.load_hr_warehouse(spark, data_dir("sf0.001"), schema).collect()}
    assert [status[c.name].kind for c in HR_TABLES] == ["table"] * 5
    assert status["department_salary_avg"].status == "published"
    assert status["employee_project_summary"].status == "published"
    for contract in HR_TABLES:
        row = status[contract.name]
        table = wh.scan_table(spark, schema, contract.name)
        assert table.columns == contract.column_names
        assert [f.dataType for f in table.schema.fields][0] == T.DecimalType(38, 0)
        if row.status == "loaded":
            assert row.error is None and row.row_count == read_extract(spark, data_dir("sf0.001"), contract.name).count()
        else:
            assert row.status == "failed" and row.error and row.row_count is None


def test_failed_load_keeps_previous_rows(spark):
    schema = _schema(spark)
    good = spark.createDataFrame([(1, "Eng"), (2, "Ops")], "department_id long, department_name string")
    bad = spark.createDataFrame([(3, "x" * 101)], "department_id long, department_name string")
    null_key = spark.createDataFrame([(None, "Ops")], "department_id long, department_name string")
    assert wh.replace_table(spark, schema, DEPARTMENTS, good) == 2
    for rows in (bad, null_key):
        status = wh.load_warehouse(spark, schema, {"departments": rows}, views=[]).collect()
        assert status[0].status == "failed" and status[0].error
        kept = sorted(tuple(r) for r in wh.scan_table(spark, schema, "departments").collect())
        assert kept == [(Decimal(1), "Eng"), (Decimal(2), "Ops")]


@pytest.mark.parametrize("after", [False, True])
def test_a_stop_while_replacing_leaves_a_whole_table(spark, monkeypatch, after):
    old, new = [(1, "Eng"), (2, "Ops")], [(3, "New")]
    frames = [spark.createDataFrame(rows, "department_id long, department_name string") for rows in (old, new)]
    run, seen = SparkSession.sql, set()
    for stop_at in range(10):
        schema = _schema(spark)
        wh.replace_table(spark, schema, DEPARTMENTS, frames[0])
        steps = iter(range(100))

        def stopped(session, query, **kwargs):
            due = next(steps) == stop_at
            if due and not after:
                raise KeyboardInterrupt
            result = run(session, query, **kwargs)
            if due:
                raise KeyboardInterrupt
            return result

        with monkeypatch.context() as patch:
            patch.setattr(SparkSession, "sql", stopped)
            try:
                wh.replace_table(spark, schema, DEPARTMENTS, frames[1])
                finished = True
            except KeyboardInterrupt:
                finished = False
        spark.catalog.refreshTable(f"{schema}.departments")
        rows = sorted((int(r[0]), r[1]) for r in wh.scan_table(spark, schema, "departments").collect())
        assert rows in (old, new)
        seen.add((finished, len(rows)))
    assert (True, 1) in seen and any(not finished for finished, _ in seen)


def test_views_equal_dataframe_reports(spark):
    schema = _schema(spark)
    d = data_dir("sf0.001")
    tables = {c.name: read_extract(spark, d, c.name) for c in HR_TABLES}
    # Made-up clean copies of the extracts, so every table loads.
    tables["departments"] = tables["departments"].where(F.length("department_name") <= 100)
    tables["employees"] = tables["employees"].where(
        (F.coalesce(F.length("first_name"), F.lit(0)) <= 50) & (F.coalesce(F.length("last_name"), F.lit(0)) <= 50))
    tables["projects"] = tables["projects"].where(
        (F.coalesce(F.length("project_name"), F.lit(0)) <= 100) & (F.coalesce(F.abs("budget"), F.lit(0)) < 10**16))
    tables["timesheets"] = tables["timesheets"].where(
        F.col("timesheet_id").isNotNull() & (F.coalesce(F.abs("hours_worked"), F.lit(0)) < 1000))
    status = wh.load_warehouse(spark, schema, tables).collect()
    assert all(r.status in ("loaded", "published") for r in status), status
    view = wh.scan_table(spark, schema, "department_salary_avg").collect()
    frame = reports.department_salary_avg(tables["salary_history"], tables["employees"], tables["departments"])
    assert sorted(map(tuple, view), key=str) == sorted(map(tuple, frame.collect()), key=str)
    summary = wh.scan_table(spark, schema, "employee_project_summary")
    frame = reports.employee_project_summary(tables["timesheets"], tables["employees"], tables["projects"])
    assert summary.count() == frame.count()
    assert summary.exceptAll(frame.withColumn("hours_worked", F.col("hours_worked").cast("decimal(5,2)"))).isEmpty()


def test_upsert_is_idempotent_and_order_free(spark):
    emp = read_extract(spark, data_dir("odd"), "employees")
    early = emp.where(F.year("updated_at") < 2024)
    late = emp.where(F.year("updated_at") >= 2024)
    t1, t2 = tempfile.mkdtemp(prefix="emp-"), tempfile.mkdtemp(prefix="emp-")
    warehouse.upsert_current_employees(spark, early, t1)
    warehouse.upsert_current_employees(spark, late, t1)
    once = warehouse.upsert_current_employees(spark, late, t1)
    warehouse.upsert_current_employees(spark, late, t2)
    other = warehouse.upsert_current_employees(spark, early, t2)
    whole = warehouse.employee_change_upsert(spark, data_dir("odd"), tempfile.mkdtemp(prefix="emp-"))
    assert once.exceptAll(whole).isEmpty() and whole.exceptAll(once).isEmpty()
    assert other.exceptAll(whole).isEmpty() and whole.exceptAll(other).isEmpty()
    assert whole.count() == emp.select("employee_id").distinct().count()


def test_partitioned_export_round_trip_and_rerun(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "t")
    got = warehouse.timesheet_partitioned_export(spark, data_dir("odd"), out)
    eff = warehouse.effective_timesheets(read_extract(spark, data_dir("odd"), "timesheets"))
    want = eff.withColumn("work_month", F.date_format("work_date", "yyyy-MM"))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    months = {d for d in os.listdir(out) if d.startswith("work_month=")}
    assert "work_month=__HIVE_DEFAULT_PARTITION__" in months
    # A rerun with one month replaces that month only.
    one = want.where(F.col("work_month") == "2024-03").limit(5).drop("work_month")
    warehouse.export_partitioned_by_month(one, out)
    again = spark.read.parquet(out)
    assert again.where(F.col("work_month") == "2024-03").count() == 5
    assert again.where(F.col("work_month") != "2024-03").count() == want.where(
        F.col("work_month") != "2024-03").count()


def test_ddl_archive_files(spark):
    out = tempfile.mkdtemp(prefix="archive-")
    table = warehouse.ddl_archive_export(spark, data_dir("odd"), out).collect()
    assert len({r.path for r in table}) == len(table)
    for r in table:
        with open(os.path.join(out, "files", r.path), encoding="utf-8") as f:
            assert f.read() == r.ddl_text
        assert r.ddl_text.endswith(";\n") and not r.ddl_text.endswith(";;\n")
        assert r.path.split("/")[2] in ("Tables", "Views", "Procedures")
    assert {os.path.basename(p) for p in os.listdir(os.path.join(out, "table")) if "=" in p} <= {
        f"database_name={r.database_name}" for r in table} | {"_SUCCESS"}


def test_ddl_archive_writes_one_table_file_per_database_and_kind(spark):
    out, setting = tempfile.mkdtemp(prefix="archive-"), "spark.sql.adaptive.coalescePartitions.enabled"
    schemata = spark.createDataFrame([(f"D{d}", "S") for d in range(6)], "database_name string, schema_name string")
    objects = spark.createDataFrame(
        [(f"D{d}", "S", f"V{n}", "VIEW", "select 1") for d in range(6) for n in range(20)],
        "database_name string, schema_name string, object_name string, object_type string, ddl string")
    spark.conf.set(setting, "false")
    try:
        assert warehouse.export_ddl_archive(schemata, objects, out).count() == 120
    finally:
        spark.conf.set(setting, "true")
    assert len([f for f in _files(f"{out}/table") if f.endswith(".parquet")]) == 6


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


def test_upsert_writes_only_buckets_that_change(spark):
    table = tempfile.mkdtemp(prefix="emp-")
    emp = read_extract(spark, data_dir("odd"), "employees")
    warehouse.upsert_current_employees(spark, emp, table)
    before = _files(table)
    warehouse.upsert_current_employees(spark, emp, table)
    assert _files(table) == before
    # A made-up later version of one employee.
    one = warehouse.read_current_employees(spark, table).limit(1).withColumn("updated_at", F.expr("timestamp '2030-01-01'"))
    after = warehouse.upsert_current_employees(spark, one, table)
    assert after.where("updated_at >= timestamp '2030-01-01'").count() == 1
    assert after.count() == emp.select("employee_id").distinct().count()
    now = _files(table)
    assert before.items() <= now.items()
    assert len([d for d in os.listdir(os.path.join(table, "data", "v000002")) if "=" in d]) == 1


def test_upsert_skips_what_a_failed_run_left(spark):
    table = tempfile.mkdtemp(prefix="emp-")
    emp = read_extract(spark, data_dir("odd"), "employees")
    warehouse.upsert_current_employees(spark, emp.where(F.year("updated_at") < 2024), table)
    # Folders as a failed run would leave them: files but no _SUCCESS marker.
    for folder in ("data", "versions"):
        os.makedirs(os.path.join(table, folder, "v000002"))
        with open(os.path.join(table, folder, "v000002", "part-0.parquet"), "wb") as f:
            f.write(b"not parquet")
    merged = warehouse.upsert_current_employees(spark, emp.where(F.year("updated_at") >= 2024), table)
    whole = warehouse.employee_change_upsert(spark, data_dir("odd"), tempfile.mkdtemp(prefix="emp-"))
    assert merged.exceptAll(whole).isEmpty() and whole.exceptAll(merged).isEmpty()
    assert os.path.exists(os.path.join(table, "versions", "v000003", "_SUCCESS"))


def test_text_files_stay_inside_their_folder(spark):
    root = tempfile.mkdtemp(prefix="texts-")
    # Made-up names that would lead out of the folder.
    rows = spark.createDataFrame([("DB/S/../../../../x.sql", "a"), ("/y.sql", "b")], "path string, text string")
    write_text_files(rows, os.path.join(root, "files")).collect()
    assert os.listdir(root) == ["files"]
    assert len([f for f in _files(root) if f.endswith(".sql")]) == 2


def test_valid_rows_load_once_and_others_are_set_aside(spark):
    schema, batch = _schema(spark), tempfile.mkdtemp(prefix="batch-")
    tables = {c.name: read_extract(spark, data_dir("odd"), c.name) for c in HR_TABLES}
    got = valid_rows.load_valid_rows(spark, schema, tables, batch).collect()
    again = valid_rows.load_valid_rows(spark, schema, tables, batch).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    loaded_keys: dict[str, set] = {}
    for c in HR_TABLES:
        rows = tables[c.name].collect()
        valid, want = {}, Counter()
        for r in rows:
            key = r[c.primary_key]
            if key is None:
                outcome = "null_key"
            elif any(r[s.name] is not None and abs(r[s.name]) >= 10 ** (s.data_type.precision - s.data_type.scale)
                     for s in c.columns if s.name in ("budget", "hours_worked")):
                outcome = "type"
            elif any(s.max_length and r[s.name] and len(r[s.name]) > s.max_length for s in c.columns):
                outcome = "length"
            elif any(r[f] is not None and r[f] not in loaded_keys[p] for f, p in c.foreign_keys.items()):
                outcome = "orphan"
            else:
                outcome = "duplicate_key" if key in valid else "loaded"
                valid.setdefault(key, []).append(r)
            want[(key, outcome)] += 1
        loaded_keys[c.name] = set(valid)
        assert {(r.row_key, r.outcome): r.row_count for r in got if r.table_name == c.name} == dict(want)
        table = wh.scan_table(spark, schema, c.name).collect()
        assert len(table) == len(valid) and {int(r[0]) for r in table} == set(valid)
        if c.name == "timesheets":
            latest = {k: {r.hours_worked for r in v if r.submitted_at == max(x.submitted_at for x in v)} for k, v in valid.items()}
            assert all(r.hours_worked in latest[int(r.timesheet_id)] for r in table)


def test_append_keeps_rows_when_a_batch_fails(spark):
    schema = _schema(spark)
    first = spark.createDataFrame([(1, "Eng")], "department_id long, department_name string")
    more = spark.createDataFrame([(2, "Ops")], "department_id long, department_name string")
    bad = spark.createDataFrame([(None, "Ops")], "department_id long, department_name string")
    wh.replace_table(spark, schema, DEPARTMENTS, first)
    wh.append_rows(more, schema, DEPARTMENTS)
    try:
        wh.append_rows(bad, schema, DEPARTMENTS)
        raise AssertionError("a NULL key was appended")
    except Exception as exc:
        assert "NULL primary key" in str(exc)
    rows = sorted(tuple(r) for r in wh.scan_table(spark, schema, "departments").collect())
    assert rows == [(Decimal(1), "Eng"), (Decimal(2), "Ops")]


def test_deploy_plan_reports_missing_scripts_beside_it(spark):
    out = tempfile.mkdtemp(prefix="plan-")
    plan = releases.release_deploy_plan(spark, data_dir("odd"), out)
    missing = spark.read.parquet(f"{out}/missing")
    want = releases.missing_scripts(spark, data_dir("odd"))
    assert missing.count() == want.count() > 0 and missing.exceptAll(want).isEmpty()
    assert plan.join(missing, ["release_id", "line_no"]).isEmpty()
