"""Hand-built edge cases for the reports, rounding and SQL text handling.

All names and rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from workforce_analytics.functions.numeric import round_ratio_half_away
from workforce_analytics.functions.text import (
    deploy_category,
    is_flagged,
    normalize_terminator,
    split_statements,
    uppercase_keywords,
)
from workforce_analytics.operators import reports
from workforce_analytics.operators.checks import duplicate_keys, orphan_keys
from workforce_analytics.contracts import TIMESHEETS

D = Decimal
DAY = dt.date(2024, 1, 2)


def _hr(spark):
    departments = spark.createDataFrame(
        [(1, "Eng"), (2, "Eng"), (3, "Ops"), (4, None), (5, "Empty")], "department_id long, department_name string"
    )
    employees = spark.createDataFrame(
        [(1, "Ada", "Ito", 1), (2, "Bo", None, 2), (3, "Cy", "Oh", 3), (4, "Di", "Wu", 4), (5, "Ed", "Li", None),
         (6, "Fa", "Ng", 99)],
        "employee_id long, first_name string, last_name string, department_id long",
    )
    projects = spark.createDataFrame([(1, "Atlas"), (2, "Idle")], "project_id long, project_name string")
    salary = spark.createDataFrame(
        [(1, 1, D("100.00")), (2, 1, D("200.00")), (3, 2, D("400.00")), (4, 2, None), (5, 3, None),
         (6, 4, D("50.00")), (7, 5, D("900.00")), (8, 6, D("900.00")), (9, None, D("900.00"))],
        "entry_id long, employee_id long, new_salary decimal(18,2)",
    )
    timesheets = spark.createDataFrame(
        [(1, 1, 1, DAY, D("8.00")), (2, 1, 1, DAY, D("8.00")), (3, 2, 1, DAY, D("4.50")), (4, 5, 1, DAY, None),
         (5, 1, 77, DAY, D("1.00")), (5, None, 1, DAY, D("1.00"))],
        "timesheet_id long, employee_id long, project_id long, work_date date, hours_worked decimal(9,2)",
    )
    return departments, employees, projects, salary, timesheets


def test_salary_report_hand_built(spark):
    departments, employees, _, salary, _ = _hr(spark)
    got = {tuple(r) for r in reports.department_salary_avg(salary, employees, departments).collect()}
    assert got == {("Eng", D("233.3333")), ("Ops", None), (None, D("50.0000"))}


def test_timesheet_summary_hand_built(spark):
    _, employees, projects, _, timesheets = _hr(spark)
    got = sorted(
        (tuple(r) for r in reports.employee_project_summary(timesheets, employees, projects).collect()), key=str
    )
    want = sorted([("AdaM Ito", "Atlas", DAY, D("8.00")), ("AdaM Ito", "Atlas", DAY, D("8.00")),
                   (None, "Atlas", DAY, D("4.50")), ("EdM Li", "Atlas", DAY, None)], key=str)
    assert got == want


def test_key_checks_hand_built(spark):
    _, employees, projects, _, timesheets = _hr(spark)
    dups = [tuple(r) for r in duplicate_keys(timesheets, TIMESHEETS).collect()]
    assert dups == [(5, 2)]
    assert [tuple(r) for r in orphan_keys(timesheets, projects, "project_id").collect()] == [(77, 1)]


def _mean(spark, values):
    df = spark.createDataFrame([(1, v) for v in values], "department_name long, new_salary decimal(18,2)")
    return reports.grouped_average(df, ["department_name"], "new_salary").collect()[0]["new_salary"]


def test_exact_mean_rounding(spark):
    # Spark's round(avg(x), 4) gives 0.0001 here; the exact mean is 0.0000497...
    assert _mean(spark, [D("0.01")] + [D("0")] * 200) == D("0.0000")
    assert _mean(spark, [D("0.01")] + [D("0")] * 7) == D("0.0013")
    assert _mean(spark, [D("-0.01")] + [D("0")] * 7) == D("-0.0013")
    assert _mean(spark, [D("0.01"), D("0.02")]) == D("0.0150")


def test_ratios_of_very_large_sums_stay_exact(spark):
    rows = [(D("12345678901234567890123456789.1250"), 1), (D("-98765432109876543210987654.3210"), 2080), (D("1.0000"), 0), (None, 3)]
    df = spark.createDataFrame(rows, "total decimal(38,4), n int")
    got = [r[0] for r in df.select(round_ratio_half_away(F.col("total"), 4, F.col("n"), 2)).collect()]
    with localcontext(prec=60):
        want = [(t / n).quantize(D("0.01"), ROUND_HALF_UP) if t is not None and n else None for t, n in rows]
    assert got == want


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("r")).collect()[0]["r"]


def test_deploy_categories(spark):
    assert _one(spark, deploy_category, "db/views/a.sql") == "VIEWS"
    assert _one(spark, deploy_category, "db/Procedures/purge_tables.sql") == "TABLES"
    assert _one(spark, deploy_category, "reviews/a.sql") == "VIEWS"
    assert _one(spark, deploy_category, "db/Table/a.sql") is None
    assert _one(spark, deploy_category, "x/Triggers/t.sql") == "TRIGGERS"


def test_statement_split(spark):
    assert _one(spark, split_statements, "a;\nb;\n") == ["a", "b"]
    assert _one(spark, split_statements, "a;  \n\n\tb;") == ["a", "b;"]
    assert _one(spark, split_statements, "a; b;\n") == ["a; b"]
    assert _one(spark, split_statements, "a; -- c\nb") == ["a; -- c\nb"]
    assert _one(spark, split_statements, "x 'p;\nq'") == ["x 'p", "q'"]
    assert _one(spark, split_statements, "a;\r\nb") == ["a", "b"]
    assert _one(spark, split_statements, " \n") == []
    body = "Create Or Replace Procedure p() begin x;\ny; end;\n"
    assert _one(spark, split_statements, body) == [body]


def test_statement_flags(spark):
    assert _one(spark, is_flagged, "user_x") is True
    assert _one(spark, is_flagged, "select created_at") is True
    assert _one(spark, is_flagged, "drop table t") is False
    assert _one(spark, is_flagged, "INSERT into t values (1)") is True


def test_terminator(spark):
    assert _one(spark, normalize_terminator, "\t a;; \n") == "a;\n"
    assert _one(spark, normalize_terminator, "a; ;") == "a; ;\n"
    assert _one(spark, normalize_terminator, "a") == "a;\n"


def test_uppercase_keywords(spark):
    text = "select t.date, 'from' from \"as\" -- on"
    assert _one(spark, uppercase_keywords, text) == "SELECT t.date, 'from' FROM \"as\" -- on"
    text = "create or replace view v as /* select */ select a from b join c on b.k = c.k;\n"
    out = _one(spark, uppercase_keywords, text)
    assert out == "CREATE OR REPLACE VIEW v AS /* select */ SELECT a FROM b JOIN c ON b.k = c.k;\n"
    # Only letter case changes, and applying it twice changes nothing more.
    assert out.lower() == text.lower()
    assert _one(spark, uppercase_keywords, out) == out
    assert _one(spark, uppercase_keywords, "it's 'unterminated") == "it's 'unterminated"


def test_block_numbering_matches_row_number(spark):
    from pyspark.sql import Window

    from workforce_analytics.operators.sequence import number_rows, prefix_sum

    # Made-up groups: one spanning many blocks, one small, a NULL group.
    rows = [("a", i * 3, i % 5) for i in range(40)] + [("b", 7, 2), ("b", 1, 4)] + [(None, 2, 1), (None, 9, 1)]
    df = spark.createDataFrame(rows, "g string, k long, w long")
    got = number_rows(prefix_sum(df, ["g"], F.col("k"), F.col("w"), "p", block=4), ["g"], F.col("k"), "n", block=4)
    w = Window.partitionBy("g").orderBy("k")
    want = df.select("g", "k", "w", (F.sum("w").over(w) - F.col("w")).alias("p"),
                     F.row_number().over(w).cast("int").alias("n"))
    assert sorted(map(tuple, got.select("g", "k", "w", "p", "n").collect()), key=str) == sorted(
        map(tuple, want.collect()), key=str)


def test_salary_neighbours_across_and_within_days(spark):
    from pyspark.sql import Window

    from workforce_analytics.operators.asof import salary_rows_in_order

    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)
    # Made-up history: several rows on one day, NULL salaries, an exact repeat.
    rows = [(1, 7, d1, None, D("10.00")), (2, 7, d1, D("10.00"), None), (3, 7, d1, None, D("12.00")),
            (4, 7, d2, D("12.00"), D("15.00")), (4, 7, d2, D("12.00"), D("15.00")), (5, 7, d3, D("1.00"), None),
            (6, 8, d2, None, D("5.00")), (2, 7, d1, D("9.00"), None)]
    df = spark.createDataFrame(rows, "entry_id long, employee_id long, change_date date, old_salary decimal(18,2), "
                                     "new_salary decimal(18,2)")
    got = salary_rows_in_order(df).select("entry_id", "old_salary", "next_change_date", "previous_new_salary",
                                          "has_previous")
    w = Window.partitionBy("employee_id").orderBy("change_date", "entry_id", F.col("new_salary").asc_nulls_first(),
                                                  F.col("old_salary").asc_nulls_first())
    want = df.distinct().select(
        "entry_id", "old_salary", F.lead("change_date").over(w).alias("next_change_date"),
        F.lag("new_salary").over(w).alias("previous_new_salary"), (F.row_number().over(w) > 1).alias("has_previous"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_ordered_neighbours_match_plain_window(spark):
    from pyspark.sql import Window

    from workforce_analytics.operators.sequence import ordered_neighbours

    t = dt.datetime
    # Made-up versions: several on one day, NULL departments, one lone key.
    rows = [(1, t(2024, 1, 1, 9), 10), (1, t(2024, 1, 1, 9), None), (1, t(2024, 1, 1, 17), 11),
            (1, t(2024, 1, 3, 8), 11), (1, t(2024, 2, 1, 8), None), (2, t(2024, 1, 2, 8), 5)]
    df = spark.createDataFrame(rows, "k long, ts timestamp, d long")
    got = ordered_neighbours(df, "k", F.to_date("ts"), ["ts", "d"], ["ts", "d"])
    w = Window.partitionBy("k").orderBy("ts", F.col("d").asc_nulls_first())
    want = df.select("k", "ts", "d", F.lag("ts").over(w), F.lag("d").over(w), F.lead("ts").over(w),
                     F.lead("d").over(w), F.lag(F.lit(1)).over(w).isNotNull(), F.lead(F.lit(1)).over(w).isNotNull())
    cols = ["k", "ts", "d", "prev_ts", "prev_d", "next_ts", "next_d", "has_prev", "has_next"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_scale_settings_size_partitions_from_input():
    from workforce_analytics.session import scale_settings

    big = scale_settings(100 * 2**40, total_cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 << 20)
    assert int(big["spark.sql.files.maxPartitionBytes"]) == 256 << 20
    small = scale_settings(10 << 20, total_cores=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16


def test_keyword_upper_casing_changes_only_case_on_catalog(spark):
    from table_checks import data_dir
    from workforce_analytics.plans import releases

    for folder in ["sf0.01", "odd"]:
        for r in releases.uppercase_keywords(spark, data_dir(folder)).collect():
            assert r.ddl_text.lower() == r.ddl.lower()


def test_archive_text_is_stripped_terminated_and_case_only(spark):
    from table_checks import data_dir
    from workforce_analytics.plans import warehouse
    import tempfile

    objects = {(r.database_name, r.schema_name, r.object_name): r.ddl for r in
               warehouse.read_extract(spark, data_dir("odd"), "catalog_objects").collect() if r.ddl is not None}
    archive = warehouse.ddl_archive_export(spark, data_dir("odd"), tempfile.mkdtemp(prefix="archive-")).collect()
    assert archive
    by_text = {}
    for ddl in objects.values():
        by_text.setdefault(ddl.strip().rstrip(";").lower() + ";\n", True)
    for r in archive:
        assert r.ddl_text.lower() in by_text
