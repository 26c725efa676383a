"""Results do not depend on row order or partitioning, and keyword
normalization only changes letter case."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from table_checks import data_dir
from workforce_analytics.functions.text import uppercase_keywords
from workforce_analytics.operators import costs, reports, salary
from workforce_analytics.operators.latest import effective_timesheets
from workforce_analytics.sources.extracts import read_extract


def _tables(spark, shuffle_seed=None, partitions=None):
    out = {}
    for name in ["departments", "employees", "salary_history", "timesheets", "projects"]:
        df = read_extract(spark, data_dir("odd"), name)
        if partitions:
            df = df.repartition(partitions)
        if shuffle_seed is not None:
            df = df.orderBy(F.rand(shuffle_seed))
        out[name] = df
    return out


JOBS = {
    "salary_report": lambda t: reports.department_salary_avg(t["salary_history"], t["employees"], t["departments"]),
    "effective_timesheets": lambda t: effective_timesheets(t["timesheets"]),
    "payroll": lambda t: salary.department_payroll_month_end(t["salary_history"], t["employees"]),
    "labor_cost": lambda t: costs.project_labor_cost(effective_timesheets(t["timesheets"]), t["salary_history"]),
    "chain_breaks": lambda t: salary.salary_chain_breaks(t["salary_history"]),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_independent_of_order_and_partitioning(spark, name):
    base = JOBS[name](_tables(spark))
    for seed, parts in [(1, 3), (7, 11)]:
        other = JOBS[name](_tables(spark, seed, parts))
        assert base.exceptAll(other).isEmpty() and other.exceptAll(base).isEmpty()


@settings(max_examples=25, deadline=None)
@given(st.lists(st.sampled_from(["select", "From", "t.date", "'as'", "\"on\"", " ", "\n", "--x\n", "/* join */",
                                 "Where", "a1", ";", "(", ")", "é", "ß"]), max_size=30))
def test_keyword_case_only_and_idempotent(spark, parts):
    text = "".join(parts)
    row = spark.createDataFrame([(text,)], "s string").select(uppercase_keywords(F.col("s")).alias("u")).first()
    assert row.u.lower() == text.lower()
    again = spark.createDataFrame([(row.u,)], "s string").select(uppercase_keywords(F.col("s")).alias("u")).first()
    assert again.u == row.u
