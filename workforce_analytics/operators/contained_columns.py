"""Columns whose values occur in another column: candidates for undeclared foreign keys.

Every value is counted once for all columns of its kind, so one shuffle by
value answers every pair of columns.  A value that a third of all rows share is
added up before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEAST_SHARE = 0.95
# Decimals of any precision compare as this type, all others as they are.
COMPARED_DECIMAL = "decimal(38,10)"


def _kind(data_type: T.DataType) -> str:
    return COMPARED_DECIMAL if isinstance(data_type, T.DecimalType) else data_type.simpleString()


def _contained(tables: dict[str, DataFrame], columns: list[tuple[str, str]], kind: str) -> DataFrame:
    """``(child, parent, n)``: the child's rows whose value the parent has too, columns given by their place in the list.

    A column is its own parent for all its rows.
    """
    parts = []
    for name, table in tables.items():
        values = [F.struct(F.lit(i).alias("column"), F.col(c).cast(kind).alias("value"))
                  for i, (t, c) in enumerate(columns) if t == name]
        if values:
            parts.append(table.select(F.explode(F.array(*values)).alias("_")).select("_.*").where("value IS NOT NULL"))
    counts = F.array(*[F.count_if(F.col("column") == i) for i in range(len(columns))])
    held = reduce(DataFrame.union, parts).groupBy("value").agg(counts.alias("counts"))
    children = held.select("counts", F.posexplode("counts").alias("child", "n")).where("n > 0")
    return children.select("child", "n", F.posexplode("counts").alias("parent", "also")).where("also > 0").groupBy(
        "child", "parent").agg(F.sum("n").alias("n"))


def contained_columns(tables: dict[str, DataFrame], least_share: float = LEAST_SHARE) -> DataFrame:
    """``(child_table, child_column, parent_table, parent_column, child_rows, contained_rows)``.

    One row for each pair of columns of the same kind of which at least
    ``least_share`` of the child's non-NULL rows hold a value that the
    parent has too.  Columns without values are no children.
    """
    kinds: dict[str, list[tuple[str, str]]] = {}
    for name, table in tables.items():
        for field in table.schema.fields:
            kinds.setdefault(_kind(field.dataType), []).append((name, field.name))
    found = []
    for kind, columns in kinds.items():
        pairs = _contained(tables, columns, kind)
        names = F.array(*[F.struct(F.lit(t).alias("table"), F.lit(c).alias("column")) for t, c in columns])
        totals = pairs.where("child = parent").select("child", F.col("n").alias("child_rows"))
        found.append(pairs.where("child != parent").join(F.broadcast(totals), "child").select(
            names[F.col("child")].alias("child"), names[F.col("parent")].alias("parent"), "child_rows", "n"))
    return reduce(DataFrame.union, found).where(F.col("n") >= least_share * F.col("child_rows")).select(
        F.col("child.table").alias("child_table"), F.col("child.column").alias("child_column"),
        F.col("parent.table").alias("parent_table"), F.col("parent.column").alias("parent_column"),
        "child_rows", F.col("n").alias("contained_rows"))
