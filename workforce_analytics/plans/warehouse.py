"""Jobs that write: the warehouse load, the current-employee upsert, the
partitioned timesheet export and the definition archive.

Each job writes under the session's shared checkpoint folder (see
:mod:`workforce_analytics.session`) in a fresh folder per run, and returns
what it wrote, read back.
"""

from __future__ import annotations

import secrets
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workforce_analytics.operators.catalog import ddl_archive
from workforce_analytics.operators.employees import merge_employee_versions
from workforce_analytics.operators.latest import EMPLOYEE_COLUMNS, TIMESHEET_COLUMNS, effective_timesheets
from workforce_analytics.operators.pseudonyms import pseudonymized
from workforce_analytics.session import fresh_work_dir
from workforce_analytics.sources import warehouse as wh
from workforce_analytics.sources.extracts import RAW_SCHEMAS, read_extract
from workforce_analytics.sources.files import list_subfolders, path_exists, write_text_files

HR_TABLE_NAMES = ["departments", "employees", "projects", "salary_history", "timesheets"]


def load_hr_warehouse(spark: SparkSession, data_dir: str, schema: str | None = None) -> DataFrame:
    """Load the five extracts into typed tables, then publish both report
    views; one status row per object."""
    if schema is None:
        schema = f"hr_{uuid.uuid4().hex[:10]}"
        wh.create_schema(spark, schema, fresh_work_dir(spark, "hr-warehouse"))
    else:
        wh.create_schema(spark, schema)
    tables = {name: read_extract(spark, data_dir, name) for name in HR_TABLE_NAMES}
    return wh.load_warehouse(spark, schema, tables)


# Current-employee table: employees are dealt to buckets by a hash of their id.
# data/v000002/bucket=7 holds bucket 7 as the second upsert left it, and
# versions/v000002 lists the newest folder of every bucket.  Nothing written is
# changed later; readers take the newest complete list.

VERSION_SCHEMA = "bucket int, version int, buckets int"


def _bucket_versions(spark: SparkSession, table_path: str) -> list[Row]:
    lists = [n for n in list_subfolders(spark, f"{table_path}/versions")
             if path_exists(spark, f"{table_path}/versions/{n}/_SUCCESS")]
    return spark.read.schema(VERSION_SCHEMA).parquet(f"{table_path}/versions/{lists[-1]}").collect() if lists else []


def _read_buckets(spark: SparkSession, table_path: str, places: list[Row]) -> DataFrame | None:
    paths = [f"{table_path}/data/v{p.version:06d}/bucket={p.bucket}" for p in places]
    return spark.read.schema(RAW_SCHEMAS["employees"]).parquet(*paths) if paths else None


def read_current_employees(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The current table, or None before the first upsert."""
    return _read_buckets(spark, table_path, _bucket_versions(spark, table_path))


def upsert_current_employees(spark: SparkSession, batch: DataFrame, table_path: str, buckets: int = 64) -> DataFrame | None:
    """Merge a batch of employee versions into the current table.

    Changed ids are updated, new ids inserted, ids missing from the batch
    kept.  Only buckets in which a row changes are written, so re-running a
    batch writes nothing.  Readers never see a half-written table, and a
    failed run leaves the previous one.  ``buckets`` counts for a new table.
    """
    places = _bucket_versions(spark, table_path)
    buckets = places[0].buckets if places else buckets
    bucket = F.pmod(F.hash("employee_id"), F.lit(buckets)).alias("bucket")
    touched = {r.bucket for r in batch.select(bucket).distinct().collect()}
    current = _read_buckets(spark, table_path, [p for p in places if p.bucket in touched])
    merged = merge_employee_versions(current, batch)
    if current is not None:
        touched = {r.bucket for r in merged.exceptAll(current.select(*merged.columns)).select(bucket).distinct().collect()}
    if touched:
        # Number past every folder, complete or not: one left by a failed run is never reused.
        version = max([int(n[1:]) for n in list_subfolders(spark, f"{table_path}/data")], default=0) + 1
        changed = merged.select("*", bucket).where(F.col("bucket").isin(sorted(touched)))
        changed.hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(f"{table_path}/data/v{version:06d}")
        places = [(p.bucket, p.version, buckets) for p in places if p.bucket not in touched]
        places += [(b, version, buckets) for b in sorted(touched)]
        spark.createDataFrame(places, VERSION_SCHEMA).coalesce(1).write.parquet(f"{table_path}/versions/v{version:06d}")
    return read_current_employees(spark, table_path)


def employee_change_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Apply the employees extract, as one change batch, to a current table."""
    table_path = table_path or fresh_work_dir(spark, "current-employees")
    batch = read_extract(spark, data_dir, "employees")
    return upsert_current_employees(spark, batch, table_path).select(*EMPLOYEE_COLUMNS)


def export_partitioned_by_month(effective: DataFrame, out: str) -> DataFrame:
    """Write entries partitioned by ``work_month`` ('YYYY-MM', NULL in its
    own partition).  Re-running replaces only the months it writes.

    Rows are dealt by month before the write; months too large for one task
    are split, and small ones share a task.
    """
    rows = effective.withColumn("work_month", F.date_format("work_date", "yyyy-MM"))
    (
        rows.hint("rebalance", F.col("work_month"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("work_month")
        .parquet(out)
    )
    spark = effective.sparkSession
    schema = T.StructType(list(RAW_SCHEMAS["timesheets"].fields) + [T.StructField("work_month", T.StringType())])
    return spark.read.schema(schema).parquet(out).select(*TIMESHEET_COLUMNS, "work_month")


def timesheet_partitioned_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = out or fresh_work_dir(spark, "timesheets-by-month")
    effective = effective_timesheets(read_extract(spark, data_dir, "timesheets"))
    return export_partitioned_by_month(effective, out)


def export_ddl_archive(schemata: DataFrame, objects: DataFrame, out: str) -> DataFrame:
    """Write the definition archive: one SQL file per path under
    ``out/files`` and the archive table under ``out/table``, partitioned by
    database and kind.  Returns the table read back.

    Entries are dealt by database and kind first, so that few tasks write to
    the same folder, however many databases there are.
    """
    spark = objects.sparkSession
    archive = ddl_archive(schemata, objects).hint("rebalance", F.col("database_name"), F.col("kind")).persist()
    try:
        archive.write.mode("overwrite").partitionBy("database_name", "kind").parquet(f"{out}/table")
        write_text_files(archive, f"{out}/files", "path", "ddl_text").agg(F.count(F.lit(1))).collect()
    finally:
        archive.unpersist()
    schema = "path string, qualified_name string, ddl_text string, database_name string, kind string"
    return spark.read.schema(schema).parquet(f"{out}/table").select(
        "database_name", "kind", "path", "qualified_name", "ddl_text"
    )


def ddl_archive_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    out = out or fresh_work_dir(spark, "ddl-archive")
    return export_ddl_archive(
        read_extract(spark, data_dir, "catalog_schemata"), read_extract(spark, data_dir, "catalog_objects"), out
    )


def pseudonymized_hr_copy(spark: SparkSession, data_dir: str, secret: str | None = None, out: str | None = None) -> DataFrame:
    """Write a copy of the five HR extracts that names no employee, one Parquet
    folder per table under ``out``; returns all copied rows with their table's name.

    The same ``secret`` gives the same copy.  Without one, a secret is drawn and forgotten.
    """
    secret, out = secret or secrets.token_hex(32), out or fresh_work_dir(spark, "pseudonymized-hr")
    copies = []
    for name in HR_TABLE_NAMES:
        pseudonymized(read_extract(spark, data_dir, name), secret).write.mode("overwrite").parquet(f"{out}/{name}.parquet")
        copies.append(read_extract(spark, out, name).withColumn("table_name", F.lit(name)))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), copies)
    return rows.select(
        "table_name", "department_id", "department_name", "project_id", "project_name", "budget", "employee_id", "first_name",
        "last_name", "join_date", "updated_at", "entry_id", "change_date", "old_salary", "new_salary", "timesheet_id",
        "work_date", "hours_worked", "submitted_at")
