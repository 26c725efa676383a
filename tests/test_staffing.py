"""Project sets against a count of all subsets, on small made-up timesheets."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from workforce_analytics.operators.staffing import projects_staffed_together

SCHEMA = "employee_id long, project_id long, work_date date"


@pytest.mark.parametrize("least_share", [0.02, 0.1])
def test_sets_equal_a_count_of_all_subsets(spark, least_share):
    rng = random.Random(4)
    rows = [(None, 1, dt.date(2024, 1, 1)), (1, None, dt.date(2024, 1, 1)), (1, 1, None)]
    for _ in range(900):
        first = rng.choice([1, 1, 1, 2, 3, 4, 5, 6])
        employee, day = rng.randint(1, 30), dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 60))
        rows += [(employee, p, day) for p in ([first, first, 7] if first < 3 else [first])]
    weeks = defaultdict(set)
    for employee, project, day in rows[3:]:
        weeks[employee, day - dt.timedelta(days=day.weekday())].add(project)
    split = [w for w in weeks.values() if len(w) > 1]
    seen = Counter(s for w in split for n in range(1, len(w) + 1) for s in combinations(sorted(w), n))
    want = {
        s: (len(s), n, pytest.approx(n / len(split)), pytest.approx(
            n / len(split) / math.prod(seen[p,] / len(split) for p in s)))
        for s, n in seen.items() if len(s) > 1 and n >= least_share * len(split)
    }
    got = {tuple(r[0]): tuple(r[1:]) for r in projects_staffed_together(spark.createDataFrame(rows, SCHEMA), least_share).collect()}
    assert got == want and any(len(s) > 2 for s in got)


def test_no_split_weeks_give_no_sets(spark):
    for rows in ([], [(1, 1, dt.date(2024, 1, 1)), (2, 2, dt.date(2024, 1, 1))]):
        assert projects_staffed_together(spark.createDataFrame(rows, SCHEMA)).collect() == []
