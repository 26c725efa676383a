"""Loads the valid rows of the HR extracts into typed tables and sets all other rows aside, with the reason."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workforce_analytics.contracts import CONTRACTS, HR_TABLES, TableContract
from workforce_analytics.functions.numeric import fits_decimal
from workforce_analytics.session import fresh_work_dir
from workforce_analytics.sources import warehouse as wh
from workforce_analytics.sources.extracts import read_extract
from workforce_analytics.sources.files import path_exists

# Columns that tell which of a key's rows is the latest.
VERSION_COLUMNS = ("updated_at", "submitted_at")


def _any(conditions: list[Column]) -> Column:
    found = F.lit(False)
    for c in conditions:
        found = found | F.coalesce(c, F.lit(False))
    return found


def _loaded_keys(spark: SparkSession, schema: str, contract: TableContract) -> DataFrame:
    return wh.scan_table(spark, schema, contract.name).select(F.col(contract.primary_key).cast("long").alias("_key"))


def judge_rows(spark: SparkSession, schema: str, contract: TableContract, rows: DataFrame) -> DataFrame:
    """``rows`` with ``outcome``: null_key, type, length, orphan, or valid."""
    decimals = [c for c in contract.columns if isinstance(c.data_type, T.DecimalType) and c.data_type.scale > 0]
    too_large = _any([~fits_decimal(F.col(c.name), c.data_type.precision, c.data_type.scale) for c in decimals])
    too_long = _any([F.length(c.name) > c.max_length for c in contract.columns if c.max_length])
    orphan = F.lit(False)
    for column, parent in contract.foreign_keys.items():
        keys = _loaded_keys(spark, schema, CONTRACTS[parent]).withColumn(f"_has_{column}", F.lit(True))
        rows = rows.join(keys, F.col(column) == F.col("_key"), "left").drop("_key")
        orphan = orphan | (F.col(column).isNotNull() & F.col(f"_has_{column}").isNull())
    outcome = F.when(F.col(contract.primary_key).isNull(), "null_key").when(too_large, "type").when(
        too_long, "length").when(orphan, "orphan").otherwise("valid")
    return rows.withColumn("outcome", outcome).drop(*[f"_has_{c}" for c in contract.foreign_keys])


def load_valid_rows(spark: SparkSession, schema: str, tables: dict[str, DataFrame], batch_path: str) -> DataFrame:
    """Append each table's valid rows to the typed tables of ``schema``, parents first.

    Every input row is kept under ``batch_path/<table>`` by its outcome; all
    folders there but ``outcome=loaded`` are the quarantine.  One row per key
    loads, the latest.  A repeated call with the same ``batch_path`` takes up
    where the last one ended and adds nothing twice.  Returns
    ``(table_name, row_key, outcome, row_count)``.
    """
    counts = []
    for contract in HR_TABLES:
        key, path = contract.primary_key, f"{batch_path}/{contract.name}"
        if not wh.table_exists(spark, schema, contract.name):
            wh.replace_table(spark, schema, contract)
        if not path_exists(spark, f"{path}/_SUCCESS"):
            judged_path = f"{batch_path}/_judged/{contract.name}-{uuid.uuid4().hex[:8]}"
            judged = judge_rows(spark, schema, contract, tables[contract.name])
            # Row numbers are written down, so that later steps agree on them.
            judged.withColumn("_row", F.monotonically_increasing_id()).write.parquet(judged_path)
            judged = spark.read.parquet(judged_path)
            latest = F.struct(*[c for c in VERSION_COLUMNS if c in judged.columns], "_row")
            winners = judged.where("outcome = 'valid'").groupBy(F.col(key).alias("_key")).agg(F.max(latest)["_row"].alias("_row"))
            winners = winners.join(_loaded_keys(spark, schema, contract), "_key", "left_anti")
            chosen = judged.join(winners.select("_row", F.lit(True).alias("_wins")), "_row", "left")
            outcome = F.when(F.col("outcome") != "valid", F.col("outcome")).when(F.col("_wins"), "loaded").otherwise("duplicate_key")
            chosen.withColumn("outcome", outcome).drop("_row", "_wins").write.mode("overwrite").partitionBy("outcome").parquet(path)
        done = spark.read.schema(T.StructType([*tables[contract.name].schema, T.StructField("outcome", T.StringType())])).parquet(path)
        new = done.where("outcome = 'loaded'").join(_loaded_keys(spark, schema, contract), F.col(key) == F.col("_key"), "left_anti")
        wh.append_rows(new, schema, contract)
        counts.append(done.groupBy(F.lit(contract.name).alias("table_name"), F.col(key).alias("row_key"), "outcome").agg(
            F.count(F.lit(1)).alias("row_count")))
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


def load_valid_hr_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five extracts into new typed tables; one row per table, key and outcome."""
    schema = f"hr_valid_{uuid.uuid4().hex[:10]}"
    wh.create_schema(spark, schema, fresh_work_dir(spark, "hr-valid"))
    tables = {c.name: read_extract(spark, data_dir, c.name) for c in HR_TABLES}
    return load_valid_rows(spark, schema, tables, fresh_work_dir(spark, "hr-valid-batch"))
