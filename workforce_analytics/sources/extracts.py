"""Readers for the raw extracts: one Parquet file (or folder) per table.

Schemas are declared, never inferred.  Each reader returns the columns as
delivered, before any load or cast; Spark prunes unused columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from workforce_analytics.session import sized_session

# Raw extract schemas, column by column as delivered.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "departments": T.StructType([
        T.StructField("department_id", T.LongType()),
        T.StructField("department_name", T.StringType()),
    ]),
    "employees": T.StructType([
        T.StructField("employee_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("department_id", T.LongType()),
        T.StructField("join_date", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "projects": T.StructType([
        T.StructField("project_id", T.LongType()),
        T.StructField("project_name", T.StringType()),
        T.StructField("budget", T.DecimalType(20, 2)),
    ]),
    "salary_history": T.StructType([
        T.StructField("entry_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("change_date", T.DateType()),
        T.StructField("old_salary", T.DecimalType(18, 2)),
        T.StructField("new_salary", T.DecimalType(18, 2)),
    ]),
    "timesheets": T.StructType([
        T.StructField("timesheet_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("work_date", T.DateType()),
        T.StructField("hours_worked", T.DecimalType(9, 2)),
        T.StructField("submitted_at", T.TimestampType()),
    ]),
    "catalog_schemata": T.StructType([
        T.StructField("database_name", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "catalog_objects": T.StructType([
        T.StructField("database_name", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("object_name", T.StringType()),
        T.StructField("object_type", T.StringType()),
        T.StructField("ddl", T.StringType()),
    ]),
    "release_manifests": T.StructType([
        T.StructField("release_id", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "sql_scripts": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("body", T.StringType()),
    ]),
    "build_scripts": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("body", T.StringType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw extract with its declared schema."""
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


class Extracts:
    """Lazy access to every extract under one folder, by attribute name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise AttributeError(name)
        return read_extract(self.spark, self.data_dir, name)


def sized_extracts(spark: SparkSession, data_dir: str, rows_per_task: int = 1_000_000) -> Extracts:
    """The extracts, for jobs whose tasks stay the same size however many timesheets there are."""
    rows = read_extract(spark, data_dir, "timesheets").count()
    return Extracts(sized_session(spark, rows, rows_per_task), data_dir)
