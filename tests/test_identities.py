"""Persons behind misspelt names, against a comparison of all pairs. All names are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from itertools import combinations

import pytest

from table_checks import data_dir
from workforce_analytics.operators.identities import employee_identities
from workforce_analytics.operators.latest import current_employees
from workforce_analytics.sources.extracts import read_extract

DAY, OTHER = dt.date(2020, 1, 1), dt.date(2020, 1, 2)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_persons(rows):
    """``rows`` are (employee_id, first_name, last_name, join_date)."""
    person, days = {r[0]: r[0] for r in rows}, {}
    for i, first, last, day in rows:
        if None not in (first, last, day):
            name = " ".join(unicodedata.normalize("NFKC", f"{first} {last}").lower().split())
            days.setdefault(day, []).append((i, name))
    for members in days.values():
        for (i, a), (j, b) in combinations(members, 2):
            if abs(len(a) - len(b)) <= 2 and person[i] != person[j] and distance(a, b) <= 2:
                low, high = sorted((person[i], person[j]))
                person = {k: low if p == high else p for k, p in person.items()}
    sizes = list(person.values())
    return {i: (p, sizes.count(p)) for i, p in person.items()}


@pytest.mark.parametrize("paired_names", [0, 1000])
def test_misspelt_names_match_all_pairs(spark, paired_names):
    rng = random.Random(6)
    names = ["Ana Li", "An Li", "Jo Wu", "Jörg Groß", "jorg  gross", "李 伟", "王 芳", "A B", "Maria Lopez", "Mariah Lopes"]
    rows = []
    for i in range(160):
        name = list(rng.choice(names))
        for _ in range(rng.choice([0, 1, 2, 3])):
            at = rng.randrange(len(name))
            name[at:at + rng.choice([0, 1])] = rng.choice(["", "x", "é", "𝄞", "ab"])
        first, _, last = "".join(name).partition(" ")
        rows.append((i, first, last, rng.choice([DAY, DAY, OTHER, None])))
    rows += [(500, None, "Li", DAY), (501, "Ana", None, DAY), (502, "", "", DAY), (503, "x", "", DAY)]
    stamp = dt.datetime(2021, 1, 1)
    frame = spark.createDataFrame(
        [(i, f, n, 1, d, stamp) for i, f, n, d in rows],
        "employee_id long, first_name string, last_name string, department_id long, join_date date, updated_at timestamp")
    got = {r.employee_id: (r.person_id, r.ids) for r in employee_identities(frame, paired_names).collect()}
    assert got == plain_persons(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_identities_of_the_extract(spark, folder):
    employees = read_extract(spark, data_dir(folder), "employees")
    rows = [tuple(r) for r in current_employees(employees).select("employee_id", "first_name", "last_name", "join_date").collect()]
    got = employee_identities(employees).collect()
    assert len(got) == len(rows)
    assert {r.employee_id: (r.person_id, r.ids) for r in got} == plain_persons(rows)
