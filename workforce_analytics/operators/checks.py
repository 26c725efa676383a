"""Constraint checks for the HR tables.

The warehouse declares types, required keys, lengths, primary and foreign
keys; these functions find the rows that break them.  Each check is one
aggregation with partial aggregation before its shuffle; key checks count
per key value first, so an anti-join sees distinct values, not raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workforce_analytics.contracts import HR_TABLES, TableContract
from workforce_analytics.functions.numeric import fits_decimal

AUDIT_COLUMNS = ["table_name", "check_name", "column_name", "bad_value", "row_count"]


def type_violation(col: Column, source_type: T.DataType, target: T.DataType) -> Column:
    """True for a non-NULL value that does not fit ``target``.

    Text is converted with ``try_cast`` (NULL means it does not parse);
    numbers must fit the declared precision after rounding half away from
    zero to the declared scale.
    """
    value = col
    if isinstance(source_type, T.StringType) and not isinstance(target, T.StringType):
        parse_as = "decimal(38,10)" if isinstance(target, T.DecimalType) else target.simpleString()
        value = col.try_cast(parse_as)
        bad = col.isNotNull() & value.isNull()
    else:
        bad = F.lit(False)
    if isinstance(target, T.DecimalType):
        bad = bad | (value.isNotNull() & ~fits_decimal(value, target.precision, target.scale))
    return bad


def duplicate_keys(df: DataFrame, contract: TableContract) -> DataFrame:
    """Non-NULL primary key values on more than one row, with row counts."""
    pk = contract.primary_key
    counts = df.where(F.col(pk).isNotNull()).groupBy(pk).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("row_count") > 1)


def orphan_keys(child: DataFrame, parent: DataFrame, fk: str) -> DataFrame:
    """Non-NULL foreign key values with no parent row, with row counts."""
    counts = child.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("row_count"))
    parents = parent.select(fk).where(F.col(fk).isNotNull()).distinct()
    return counts.join(parents, fk, "left_anti")


def _union(parts: list[DataFrame], columns: list[str], like: DataFrame) -> DataFrame:
    if not parts:
        spark = like.sparkSession
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in columns))
    return reduce(DataFrame.unionByName, parts)


def row_violations(df: DataFrame, contract: TableContract) -> DataFrame:
    """Type, NULL-key and length violations of one table in a single scan:
    ``(check_name, column_name, bad_value)`` per offending value."""
    flags = []
    for spec in contract.columns:
        source = df.schema[spec.name].dataType
        if spec.name == contract.primary_key:
            flags.append((F.col(spec.name).isNull(), "null", spec.name, F.lit(None).cast("string")))
        if spec.max_length is not None:
            flags.append((F.length(spec.name) > spec.max_length, "length", spec.name, F.col(spec.name)))
        checkable = not isinstance(spec.data_type, T.StringType) and (
            isinstance(source, T.StringType)
            or not (spec.name == contract.primary_key or spec.name in contract.foreign_keys)
        )
        if checkable:
            bad = type_violation(F.col(spec.name), source, spec.data_type)
            flags.append((bad, "type", spec.name, F.col(spec.name).cast("string")))
    found = F.filter(
        F.array(*[
            F.when(cond, F.struct(F.lit(check).alias("check_name"), F.lit(col).alias("column_name"),
                                  value.cast("string").alias("bad_value")))
            for cond, check, col, value in flags
        ]),
        lambda x: x.isNotNull(),
    )
    return df.select(F.explode(found).alias("_v")).select("_v.*")


def hr_constraint_audit(tables: dict[str, DataFrame], contracts: tuple[TableContract, ...] = HR_TABLES) -> DataFrame:
    """Every violation of types, required keys, lengths, primary and foreign
    keys across the HR tables, one row per (table, check, column, value).

    Row-level rules take one scan per table; primary and foreign keys are
    counted per key value (partial aggregation before the shuffle) before
    the duplicate filter and the anti-join with the parent keys.
    """
    parts = []
    for contract in contracts:
        df = tables[contract.name]
        pk = contract.primary_key
        parts.append(
            row_violations(df, contract)
            .groupBy("check_name", "column_name", "bad_value").agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(contract.name).alias("table_name"), "check_name", "column_name", "bad_value", "row_count")
        )
        parts.append(
            duplicate_keys(df, contract).select(
                F.lit(contract.name).alias("table_name"), F.lit("duplicate_key").alias("check_name"),
                F.lit(pk).alias("column_name"), F.col(pk).cast("string").alias("bad_value"), "row_count",
            )
        )
        for fk, parent_name in contract.foreign_keys.items():
            parts.append(
                orphan_keys(df, tables[parent_name], fk).select(
                    F.lit(contract.name).alias("table_name"), F.lit("orphan_key").alias("check_name"),
                    F.lit(fk).alias("column_name"), F.col(fk).cast("string").alias("bad_value"), "row_count",
                )
            )
    return reduce(DataFrame.unionByName, parts).select(*AUDIT_COLUMNS)


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Row, NULL and exact distinct counts for every column of one table.

    One narrow aggregation per column: each scan reads only its column and
    each shuffle carries only that column's distinct values (merged
    partially first), instead of one aggregation that copies every row once
    per column before shuffling.
    """
    parts = [
        df.select(c).agg(
            F.count(F.lit(1)).alias("row_count"),
            (F.count(F.lit(1)) - F.count(c)).alias("nulls"),
            F.countDistinct(c).alias("distinct_values"),
        ).select(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                 "row_count", "nulls", "distinct_values")
        for c in df.columns
    ]
    return reduce(DataFrame.unionByName, parts)


def data_quality_scorecard(tables: dict[str, DataFrame]) -> DataFrame:
    """Column profiles of several tables, one row per (table, column)."""
    return reduce(DataFrame.unionByName, [column_profile(df, name) for name, df in tables.items()])
