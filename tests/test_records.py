"""Whole employee records against plain Python over the same rows, and the object listings of one schema."""

from __future__ import annotations

from table_checks import data_dir
from workforce_analytics.operators import catalog
from workforce_analytics.plans import hr
from workforce_analytics.sources.extracts import read_extract

LISTS = {
    "versions": ("employees", ["updated_at", "department_id", "join_date", "first_name", "last_name"]),
    "salary_changes": ("salary_history", ["change_date", "entry_id", "old_salary", "new_salary"]),
    "entries": ("timesheets", ["work_date", "submitted_at", "timesheet_id", "project_id", "hours_worked"]),
}


def _nulls_first(values):
    return [(v is not None, v) if v is not None else (False,) for v in values]


def test_employee_records_hold_every_distinct_row(spark):
    got = {r.employee_id: r for r in hr.employee_record_export(spark, data_dir("odd")).collect()}
    ids = set()
    for name, (table, fields) in LISTS.items():
        rows: dict = {}
        for r in read_extract(spark, data_dir("odd"), table).collect():
            if r.employee_id is not None:
                rows.setdefault(r.employee_id, set()).add(tuple(r[f] for f in fields))
        ids |= set(rows)
        for employee, record in got.items():
            assert [tuple(x) for x in record[name]] == sorted(rows.get(employee, ()), key=_nulls_first)
    assert set(got) == ids


def test_tables_and_views_of_a_schema(spark):
    objects = read_extract(spark, data_dir("odd"), "catalog_objects")
    rows = objects.collect()
    for schema in (None, rows[0].schema_name):
        want = sorted(tuple(r)[:4] for r in rows if r.object_type in ("BASE TABLE", "VIEW") and schema in (None, r.schema_name))
        assert sorted(map(tuple, catalog.list_tables_and_views(objects, schema).collect())) == want
