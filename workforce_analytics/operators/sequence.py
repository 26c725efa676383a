"""Running sums and row numbers within a group without sorting the whole
group in one task.

Rows are cut into blocks of consecutive order keys.  Block totals are
accumulated per group over a handful of rows per group, and each block is
numbered on its own, so the largest window holds one block, however big
the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096


def prefix_sum(df: DataFrame, group: list[str], order: Column, weight: Column,
               out: str = "prefix", block: int = BLOCK) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over rows of the same group with a
    smaller ``order`` (a non-negative whole number, unique within a group).
    """
    keyed = df.withColumn("_ord", order.cast("long")).withColumn("_w", weight).withColumn(
        "_blk", F.floor(F.col("_ord") / block)
    )
    totals = keyed.groupBy(*group, "_blk").agg(F.sum("_w").alias("_bt"))
    w_blocks = Window.partitionBy(*group).orderBy("_blk")
    offsets = totals.select(
        *[F.col(g).alias(f"_o_{g}") for g in group], F.col("_blk").alias("_o_blk"),
        (F.sum("_bt").over(w_blocks) - F.col("_bt")).alias("_boff"),
    )
    w_rows = Window.partitionBy(*group, "_blk").orderBy("_ord")
    inside = keyed.withColumn("_in", F.sum("_w").over(w_rows) - F.col("_w"))
    # NULL group keys are groups too, so the keys match NULL-safely.
    cond = [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in group] + [F.col("_blk") == F.col("_o_blk")]
    joined = inside.join(offsets, cond, "inner").drop(*[f"_o_{g}" for g in group], "_o_blk")
    return joined.withColumn(out, F.col("_boff") + F.col("_in")).drop("_ord", "_w", "_blk", "_boff", "_in")


def number_rows(df: DataFrame, group: list[str], order: Column, out: str = "row_no", block: int = BLOCK) -> DataFrame:
    """Add ``out``: 1, 2, ... within each group in ``order`` (a non-negative
    whole number, unique within a group)."""
    numbered = prefix_sum(df, group, order, F.lit(1).cast("long"), "_p", block)
    return numbered.withColumn(out, (F.col("_p") + 1).cast("int")).drop("_p")


def ordered_neighbours(df: DataFrame, key: str, day: Column, order: list[str], carry: list[str],
                       distinct: bool = False) -> DataFrame:
    """Previous and next rows of each row within its ``key`` group.

    Rows are ordered by ``order`` (column names, ascending, NULLs first, all
    distinct within a group).  Adds ``prev_<c>`` and ``next_<c>`` for each
    column in ``carry``, plus ``has_prev`` and ``has_next``.

    Neighbours inside one ``day`` (a coarse, order-preserving bucket of the
    first order column) come from a window over that day's rows; across days
    from a window over the group's distinct days, carrying each day's first
    and last row.  So no window holds a whole group, only one day of it or
    one row per day.  With ``distinct``, exact repeats count once.  One
    shuffle by (key, day) serves the dedup, the in-day window and the day
    summaries.
    """
    rows = df.withColumn("_day", day).repartition(key, "_day")
    if distinct:
        rows = rows.dropDuplicates()
    w_in = Window.partitionBy(key, "_day").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    inside = rows.select(
        "*",
        F.lag(F.lit(1)).over(w_in).isNotNull().alias("_p_in"),
        F.lead(F.lit(1)).over(w_in).isNotNull().alias("_n_in"),
        *[F.lag(c).over(w_in).alias(f"_pi_{c}") for c in carry],
        *[F.lead(c).over(w_in).alias(f"_ni_{c}") for c in carry],
    )
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_c_{c}") for c in carry])
    days = inside.groupBy(key, "_day").agg(F.min(packed).alias("_first"), F.max(packed).alias("_last"))
    w_days = Window.partitionBy(key).orderBy("_day")
    days = days.select(
        F.col(key).alias("_k"), F.col("_day").alias("_d"),
        F.lag("_last").over(w_days).alias("_prev_last"),
        F.lead("_first").over(w_days).alias("_next_first"),
    )
    joined = inside.join(days, F.col(key).eqNullSafe(F.col("_k")) & (F.col("_day") == F.col("_d")), "inner")
    out = joined.select(
        *df.columns,
        *[F.when(F.col("_p_in"), F.col(f"_pi_{c}")).otherwise(F.col(f"_prev_last._c_{c}")).alias(f"prev_{c}")
          for c in carry],
        *[F.when(F.col("_n_in"), F.col(f"_ni_{c}")).otherwise(F.col(f"_next_first._c_{c}")).alias(f"next_{c}")
          for c in carry],
        (F.col("_p_in") | F.col("_prev_last").isNotNull()).alias("has_prev"),
        (F.col("_n_in") | F.col("_next_first").isNotNull()).alias("has_next"),
    )
    return out
