"""The pseudonymized copy and the comparison of live definitions with files. Definitions are made up for the test."""

from __future__ import annotations

from collections import Counter

from table_checks import data_dir
from workforce_analytics.operators.catalog import definition_drift
from workforce_analytics.plans import warehouse
from workforce_analytics.sources.extracts import read_extract


def test_copy_joins_as_before_and_shows_no_name(spark, tmp_path):
    folder, replaced = data_dir("odd"), {}
    copy = warehouse.pseudonymized_hr_copy(spark, folder, "a secret", f"{tmp_path}/one")
    again = warehouse.pseudonymized_hr_copy(spark, folder, "a secret", f"{tmp_path}/two")
    other = warehouse.pseudonymized_hr_copy(spark, folder, "another", f"{tmp_path}/three")
    assert copy.exceptAll(again).isEmpty() and again.count() == copy.count() == other.count()
    ids = {c: {r[0] for r in copy.select(c).distinct().collect()} - {None} for c in ("employee_id", "entry_id", "timesheet_id")}
    for name in warehouse.HR_TABLE_NAMES:
        old, new = read_extract(spark, folder, name), read_extract(spark, f"{tmp_path}/one", name)
        assert new.dtypes == old.dtypes
        kept = [c for c in old.columns if c not in (*ids, "first_name", "last_name")]
        assert Counter(map(tuple, old.select(kept).collect())) == Counter(map(tuple, new.select(kept).collect()))
        for c in set(ids) & set(old.columns):
            before, after = (Counter(r[0] for r in t.select(c).collect()) for t in (old, new))
            # Repeats and NULLs stay; no id keeps its value.
            assert sorted(before.values()) == sorted(after.values()) and before[None] == after[None]
            assert not (set(before) & set(after)) - {None}
            replaced.setdefault(c, set()).update(set(before) - {None})
    assert {c: len(v) for c, v in replaced.items()} == {c: len(v) for c, v in ids.items()}
    assert not ids["employee_id"] & {r[0] for r in other.select("employee_id").distinct().collect()}
    people = [read_extract(spark, f, "employees") for f in (folder, f"{tmp_path}/one")]
    old_names, new_names = ({r[0] for r in p.select("last_name").collect()} - {None} for p in people)
    assert all(len(n) == 6 for n in new_names) and not old_names & new_names
    joined = [p.join(read_extract(spark, f, "salary_history"), "employee_id").count()
              for p, f in zip(people, (folder, f"{tmp_path}/one"))]
    assert joined[0] == joined[1] > 0


def test_drift_between_catalog_and_files(spark):
    schemata = spark.createDataFrame([("db", "s"), ("db", "PUBLIC")], "database_name string, schema_name string")
    objects = spark.createDataFrame([
        ("db", "s", "same", "BASE TABLE", "create table same\r\n(a int);"), ("db", "s", "Edited", "VIEW", "create view v as select 1"),
        ("db", "s", "live", "PROCEDURE", "create procedure p"), ("db", "PUBLIC", "system", "VIEW", "create view x"),
        ("db", "s", "twice", "VIEW", "create view a"), ("db", "s", "TWICE", "VIEW", "create view b"), ("db", "s", "none", "VIEW", None),
    ], "database_name string, schema_name string, object_name string, object_type string, ddl string")
    scripts = spark.createDataFrame([
        ("root/DB/S/tables/SAME.sql", "CREATE table same\n(a int);;\n"), ("root/db/s/Views/edited.sql", "create view v as select 2"),
        ("root/db/s/Views/twice.sql", "create view b"), ("root/db/s/Views/gone.sql", "create view gone"),
        ("db/s/Views/short.sql", "x"), ("root/db/s/Triggers/t.sql", "x"), ("a/root/db/s/Views/deep.sql", "x"),
    ], "path string, body string")
    assert {tuple(r) for r in definition_drift(schemata, objects, scripts).collect()} == {
        ("DB/S/VIEWS/EDITED.SQL", "changed"), ("DB/S/PROCEDURES/LIVE.SQL", "no_file"), ("DB/S/VIEWS/GONE.SQL", "not_live")}
