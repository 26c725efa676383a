"""Contained columns and mergeable staff counts against plain versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from table_checks import data_dir
from workforce_analytics.operators.contained_columns import contained_columns
from workforce_analytics.operators.latest import employee_departments
from workforce_analytics.plans import hr
from workforce_analytics.sources.extracts import read_extract


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_foreign_keys_match_sets_of_values(spark, folder):
    columns = {}
    for table in hr.HR_TABLE_NAMES:
        frame = read_extract(spark, data_dir(folder), table)
        rows = frame.collect()
        for field in frame.schema.fields:
            values = [r[field.name] for r in rows if r[field.name] is not None]
            columns[table, field.name] = (field.dataType.typeName(), values, set(values))
    want = set()
    for child, (kind, values, _) in columns.items():
        for parent, (other, _, held) in columns.items():
            if child != parent and kind == other and values:
                inside = sum(v in held for v in values)
                if 100 * inside >= 95 * len(values):
                    want.add((*child, *parent, len(values), inside))
    got = [tuple(r) for r in hr.foreign_key_discovery(spark, data_dir(folder)).collect()]
    assert len(got) == len(want) and set(got) == want
    assert any(r[:4] == ("timesheets", "employee_id", "employees", "employee_id") for r in got)


def test_columns_of_one_table_and_mixed_precision(spark):
    a = spark.createDataFrame([(Decimal("1.50"), None, "x"), (Decimal("2.00"), None, "X ")],
                              "p decimal(5,2), q decimal(20,4), s string")
    b = spark.createDataFrame([(Decimal("1.5000"), "x"), (Decimal("2"), "x")], "r decimal(20,4), t string")
    got = {tuple(r) for r in contained_columns({"a": a, "b": b}).collect()}
    assert got == {("a", "p", "b", "r", 2, 2), ("b", "r", "a", "p", 2, 2), ("b", "t", "a", "s", 2, 2)}


def test_staff_of_every_range_is_near_the_true_number(spark):
    folder = data_dir("sf0.01")
    departments = {r.employee_id: r.department_id for r in employee_departments(read_extract(spark, folder, "employees")).collect()}
    staff = defaultdict(lambda: defaultdict(set))
    for r in read_extract(spark, folder, "timesheets").select("employee_id", "work_date").distinct().collect():
        if None not in tuple(r):
            month = r.work_date.year * 12 + r.work_date.month - 1
            staff[departments.get(r.employee_id)][month].add(r.employee_id)
    want = {}
    for group, months in staff.items():
        for first in range(min(months), max(months) + 1):
            seen = set()
            for last in range(first, max(months) + 1):
                seen |= months.get(last, set())
                want[group, dt.date(first // 12, first % 12 + 1, 1), dt.date(last // 12, last % 12 + 1, 1)] = len(seen)
    rows = hr.staff_by_month_range(spark, folder).collect()
    got = {tuple(r)[:3]: r.staff for r in rows}
    assert len(rows) == len(got) and set(got) == set(want)
    errors = [abs(got[k] - n) / n if n else got[k] for k, n in want.items()]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all((got[k] == 0) == (n == 0) for k, n in want.items()) and 0 in want.values()
