"""Sets of projects that the same people work on in the same weeks."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce_analytics.functions.dates import week_start
from workforce_analytics.session import checkpoint_root


def projects_staffed_together(effective: DataFrame, least_share: float = 0.001) -> DataFrame:
    """Project sets found in at least ``least_share`` of the person-weeks that are split between projects.

    A person-week is one employee's Monday-based week; only those with time
    on two projects or more count.  Entries without an employee, project or
    day are left out, and repeated entries count once.  The sets are found by
    parallel FP-growth, so no pairs are written out.

    Columns: project_ids (sorted), projects, person_weeks, share, and lift:
    how many times as often the set occurs as it would if the projects were
    booked independently of each other.
    """
    checkpoint_root(effective.sparkSession)
    weeks = (
        effective.where("employee_id IS NOT NULL AND project_id IS NOT NULL AND work_date IS NOT NULL")
        .select("employee_id", week_start(F.col("work_date")).alias("week"), "project_id").distinct()
        .groupBy("employee_id", "week").agg(F.collect_list("project_id").alias("items"))
        .where(F.size("items") > 1).select("items")
        # Every pass of the search reads the person-weeks.
        .checkpoint()
    )
    total = F.lit(weeks.count())
    found = FPGrowth(itemsCol="items", minSupport=least_share).fit(weeks).freqItemsets.select(
        F.array_sort("items").alias("project_ids"), F.col("freq").alias("person_weeks"))
    single = found.where(F.size("project_ids") == 1).select(
        F.col("project_ids")[0].alias("project_id"), F.ln(F.col("person_weeks") / total).alias("log_share"))
    share = F.col("person_weeks") / total
    return (
        found.where(F.size("project_ids") > 1)
        .withColumn("project_id", F.explode("project_ids")).join(single, "project_id")
        .groupBy("project_ids", "person_weeks").agg(F.sum("log_share").alias("log_expected"))
        .select(
            "project_ids", F.size("project_ids").alias("projects"), "person_weeks", share.alias("share"),
            (share / F.exp("log_expected")).alias("lift"),
        )
    )
