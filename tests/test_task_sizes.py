"""Tasks stay the same size however many timesheets there are."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from workforce_analytics.plans import hr, sampling
from workforce_analytics.session import sized_session
from workforce_analytics.sources.extracts import RAW_SCHEMAS


@pytest.fixture(scope="module")
def many_timesheets(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("many"))
    for name in ("departments", "employees", "projects", "salary_history", "timesheets"):
        rows = spark.range(6_500_000 if name == "timesheets" else 1)
        rows.select(*[F.lit(1).cast(f.dataType).alias(f.name) if f.dataType.typeName() not in ("date", "timestamp")
                      else F.lit("2024-01-01").cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[name].fields]
                    ).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job, partitions", [
    (hr.foreign_key_discovery, 26),
    (hr.employee_work_streaks, 7),
    (hr.hr_constraint_audit, 7),
    (hr.monthly_project_hours, 7),
    (sampling.approx_distinct_employees_per_project, 7),
])
def test_shuffles_grow_with_the_timesheets(spark, many_timesheets, job, partitions):
    result = job(spark, many_timesheets)
    assert int(result.sparkSession.conf.get("spark.sql.shuffle.partitions")) == partitions


def test_a_project_has_one_sketch_in_all(spark, many_timesheets, capsys):
    sampling.approx_distinct_employees_per_project(spark, many_timesheets).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "REPARTITION_BY_NUM" in plan


def test_a_sized_session_keeps_settings_and_leaves_the_first_alone(spark):
    before = spark.conf.getAll
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        own = sized_session(spark, 10_000_000)
        assert own.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
        assert own.conf.get("spark.sql.shuffle.partitions") == "10"
        assert sized_session(spark, 5).conf.get("spark.sql.shuffle.partitions") == before["spark.sql.shuffle.partitions"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before["spark.sql.session.timeZone"])
    assert spark.conf.getAll == before
