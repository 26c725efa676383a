"""Approximate and sampled summaries of timesheets.

The sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries
for quantiles) are Spark built-ins: fixed-size per group, merged across
tasks, so a hot project costs no more memory than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce_analytics.operators.latest import TIMESHEET_COLUMNS, dealt_by_key
from workforce_analytics.session import checkpoint_root


def approx_distinct_employees_per_project(timesheets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct employees per project (relative
    standard deviation ``rsd``; 0 when every employee id is NULL).

    A sketch takes some 13 kB, so rows are dealt by project first: each project
    then has one sketch in all, not one in every task that reads some of its rows.
    """
    rows = timesheets.select("project_id", "employee_id").where(F.col("project_id").isNotNull())
    return (
        dealt_by_key(rows, "project_id", timesheets.count())
        .groupBy("project_id")
        .agg(F.approx_count_distinct("employee_id", rsd).alias("employees"))
    )


def approx_hours_quantiles_by_project(effective: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and p90 of hours per entry, exact entry counts."""
    rows = effective.where(F.col("project_id").isNotNull() & F.col("hours_worked").isNotNull())
    agg = rows.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.percentile_approx("hours_worked", [0.5, 0.9], accuracy).alias("_p"),
    )
    return agg.select(
        "project_id", "entries",
        F.col("_p")[0].cast("decimal(9,2)").alias("p50"),
        F.col("_p")[1].cast("decimal(9,2)").alias("p90"),
    )


def heavy_hitter_projects(timesheets: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Projects holding at least ``min_share`` of all rows with a project.

    Row counts per project merge partially in every task, so the shuffle
    carries one row per project per task; the total is a scalar subquery.
    """
    rows = timesheets.where(F.col("project_id").isNotNull())
    counts = rows.groupBy("project_id").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    share = F.col("_n") / total
    return counts.select("project_id", share.cast("double").alias("share")).where(F.col("share") >= min_share)


# Fine buckets of the sampling key used to find each stratum's cut-off
# without sorting a whole stratum in one task.
_SAMPLE_BUCKETS = 1 << 20


def stratified_sample(
    df: DataFrame, stratum: str, fraction: float = 0.01, seed: int = 42, columns: list[str] | None = None,
    position: list[str] | None = None, margin_sigmas: float = 6.0, margin_rows: int = 30,
) -> DataFrame:
    """Exactly ``max(1, round(n * fraction))`` rows of each stratum of ``n``
    rows, without replacement; the same seed and input give the same rows.

    Every row gets a key ``u`` in [0, 1) hashed from the seed, its content
    and its position in the input, so repeated rows are separate rows.  A
    stratum keeps its rows with the smallest keys:

    1. candidates are rows whose key falls under a per-stratum bound chosen
       so that, with overwhelming probability, at least ``k`` fall under it;
       a stratum with fewer candidates than that takes all its rows, so the
       result is exact whatever the keys;
    2. candidates are ranked within fine buckets of ``u``, and running
       counts over a stratum's buckets turn those ranks into positions;
    3. positions up to ``k`` are kept.

    No step sorts a whole stratum, or a whole group of repeated rows, in
    one task.

    ``margin_sigmas`` and ``margin_rows`` set how far the candidate bound
    reaches past the expected ``k`` rows.

    ``position`` names columns that fix each row's place in the input (for
    files: file name and row index); without them the position is the row's
    order in the scan, which is stable for a given input and split size.
    """
    columns = columns or [c for c in df.columns if c not in (position or [])]
    # Non-NULL stand-in for the stratum so that equi-joins keep the NULL one.
    skey = F.concat(
        F.col(stratum).isNull().cast("string"), F.lit(":"), F.coalesce(F.col(stratum).cast("string"), F.lit(""))
    )
    # The row position separates repeated rows without grouping them.
    if position:
        pos = F.xxhash64(*[F.col(c) for c in position])
    else:
        pos = F.monotonically_increasing_id()
    keyed = df.select(*columns, *(position or [])).withColumn("_s", skey).withColumn("_pos", pos)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns], F.col("_pos"))
    keyed = keyed.withColumn("_u", F.abs(h % F.lit(1 << 52)).cast("double") / float(1 << 52))
    keyed = keyed.withColumn("_b", F.floor(F.col("_u") * _SAMPLE_BUCKETS).cast("long"))

    sizes = keyed.groupBy("_s").agg(F.count(F.lit(1)).alias("_n"))
    k = F.greatest(F.lit(1), F.round(F.col("_n") * F.lit(fraction))).cast("long")
    # Expected candidates k + 6 sqrt(k) + 30 by default: falling short is a
    # >6 sigma event, and a stratum that does fall short takes all its rows.
    bound = F.least(F.lit(1.0), (k + F.sqrt(k) * margin_sigmas + margin_rows) / F.col("_n"))
    checkpoint_root(df.sparkSession)
    sizes = sizes.select("_s", k.alias("_k"), bound.alias("_bound")).checkpoint()

    with_bound = keyed.join(sizes, "_s", "inner")
    candidates = with_bound.where(F.col("_u") < F.col("_bound")).checkpoint()
    # Strata whose candidates fall short of k take all their rows, which needs another look at the input.
    short = (
        candidates.groupBy("_s").agg(F.count(F.lit(1)).alias("_c"))
        .join(sizes, "_s", "right").where(F.coalesce(F.col("_c"), F.lit(0)) < F.col("_k")).select("_s")
    )
    if not short.isEmpty():
        rest = with_bound.where(F.col("_u") >= F.col("_bound")).join(short, "_s", "left_semi")
        candidates = candidates.unionByName(rest)
    # Each fine bucket is ranked on its own; running counts over a stratum's
    # buckets turn those ranks into positions within the stratum.
    per_bucket = candidates.groupBy("_s", "_b").agg(F.count(F.lit(1)).alias("_bn"))
    w_cum = Window.partitionBy("_s").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = per_bucket.select("_s", "_b", (F.sum("_bn").over(w_cum) - F.col("_bn")).alias("_start"))
    w_rank = Window.partitionBy("_s", "_b").orderBy("_u", "_pos")
    ranked = candidates.withColumn("_r", F.row_number().over(w_rank)).join(offsets, ["_s", "_b"])
    return ranked.where(F.col("_start") + F.col("_r") <= F.col("_k")).select(*columns)


def timesheet_stratified_sample(
    timesheets: DataFrame, fraction: float = 0.01, seed: int = 42,
    position: tuple[str, ...] = ("_metadata.file_name", "_metadata.row_index"),
) -> DataFrame:
    """One-percent sample of raw timesheet rows per project (NULL project is
    a stratum).  ``position`` names the columns that tell equal rows apart;
    by default a row's file and its index there, which need a table read
    straight from files and do not depend on how it is split into tasks."""
    names = [f"_position{k}" for k in range(len(position))]
    rows = timesheets.select(*TIMESHEET_COLUMNS, *[F.col(c).alias(n) for c, n in zip(position, names)])
    return stratified_sample(rows, "project_id", fraction, seed, TIMESHEET_COLUMNS, names)
