"""Structured Streaming jobs over timesheet rows arriving in submission
order.

* :func:`start_first_submissions` keeps the first submission of every
  timesheet id, remembering seen ids (with their least row) in
  checkpointed state.
* :func:`start_running_totals` keeps entry counts and hour sums per key
  (project and week, project and day) in checkpointed state and writes each
  micro-batch's updated totals to a table.
* :func:`start_incremental_append` appends each batch's new distinct rows to
  a target table, never a row the target already holds.

Every job takes any streaming DataFrame (a landing folder of files, a
message bus) and a checkpoint folder.  Restarting with the same checkpoint
resumes after the last committed micro-batch; writes of a re-run batch
replace that batch's own output, so nothing is lost or counted twice.  No
aggregate drops late rows: totals are keyed by work day or week, whose
number is bounded by the calendar, not by the stream.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from workforce_analytics.functions.dates import week_start
from workforce_analytics.operators.latest import TIMESHEET_COLUMNS
from workforce_analytics.sources.extracts import RAW_SCHEMAS
from workforce_analytics.sources.files import delete_path, list_subfolders, path_exists, rename_path

TIMESHEET_SCHEMA: T.StructType = RAW_SCHEMAS["timesheets"]
_WITH_BATCH_ID = T.StructType(list(TIMESHEET_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])


def first_submission_key() -> F.Column:
    """Ordering of a timesheet id's rows: least ``submitted_at``, then least
    hours and least project (NULLs last), then employee and day; the row's
    own columns ride along so the least key carries the whole row."""
    return F.struct(
        F.col("submitted_at"),
        F.col("hours_worked").isNull(), F.col("hours_worked"),
        F.col("project_id").isNull(), F.col("project_id"),
        F.col("employee_id").isNull(), F.col("employee_id"),
        F.col("work_date").isNull(), F.col("work_date"),
    ).alias("_key")


def start_first_submissions(
    stream: DataFrame, checkpoint: str, output_path: str, trigger: dict | None = None
) -> StreamingQuery:
    """Stream each timesheet id's first submission to a Parquet folder.

    A streaming aggregation keeps, per id, the least row so far and the
    micro-batch times it was first and last seen, all in the checkpointed
    state store (JVM rows, no per-key Python).  Each micro-batch appends the
    ids first seen in it, as ``batch_id=<n>`` folders that are written aside
    and renamed into place, so a downstream file stream or a reader sees a
    batch whole or not at all, and a re-run batch adds nothing.  With rows
    arriving in submission order the first sighting is the earliest row.
    """
    rows = (
        stream.select(*TIMESHEET_COLUMNS)
        .where(F.col("timesheet_id").isNotNull())
        .withColumn("_batch_time", F.current_timestamp())  # fixed per micro-batch, kept on replay
    )
    firsts = rows.groupBy("timesheet_id").agg(
        F.min(first_submission_key()).alias("_first"),
        F.min("_batch_time").alias("_seen_first"),
        F.max("_batch_time").alias("_seen_last"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{output_path}/batch_id={batch_id}"
        if path_exists(spark, target):
            return
        new = batch.where(F.col("_seen_first") == F.col("_seen_last")).select(
            "timesheet_id", *[F.col(f"_first.{c}").alias(c) for c in TIMESHEET_COLUMNS[1:]]
        )
        staging = f"{output_path}/_staging/batch_id={batch_id}-{uuid.uuid4().hex[:8]}"
        new.write.parquet(staging)
        if not rename_path(spark, staging, target):
            delete_path(spark, staging)

    query = (
        firsts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    return query.trigger(**(trigger or {"availableNow": True})).start()


def read_first_submissions(spark: SparkSession, output_path: str) -> DataFrame:
    """The deduplicated rows committed so far."""
    return spark.read.schema(_WITH_BATCH_ID).parquet(output_path).select(*TIMESHEET_COLUMNS)


def first_submissions_stream(spark: SparkSession, output_path: str) -> DataFrame:
    """The committed first submissions as a stream, for downstream jobs."""
    return spark.readStream.schema(_WITH_BATCH_ID).parquet(output_path).select(*TIMESHEET_COLUMNS)


def weekly_project_totals(entries: DataFrame) -> DataFrame:
    """Entries and hours per (project, Monday week) of entries with a date."""
    rows = entries.where(F.col("work_date").isNotNull())
    return rows.groupBy("project_id", week_start(F.col("work_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("entries"), F.sum("hours_worked").alias("hours")
    )


def daily_project_totals(rows: DataFrame) -> DataFrame:
    """Entries and hours per (project, work day), NULL keys included."""
    return rows.groupBy("project_id", "work_date").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("hours_worked").alias("hours")
    )


def start_running_totals(
    totals: DataFrame, checkpoint: str, table_path: str, trigger: dict | None = None
) -> StreamingQuery:
    """Maintain streaming aggregates and write updated totals per batch.

    ``totals`` is a streaming aggregation.  Each micro-batch writes the keys
    it changed, with their new totals, into ``batch_id=<n>`` of the table
    (replacing that folder if the batch runs again).  Read the current
    totals with :func:`read_running_totals`.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    query = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    return query.trigger(**(trigger or {"availableNow": True})).start()


def _batch_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    return sorted(int(n[len(prefix):]) for n in list_subfolders(spark, folder) if n.startswith(prefix))


def read_running_totals(
    spark: SparkSession, table_path: str, keys: list[str], last_batch: int | None = None
) -> DataFrame:
    """Latest totals per key: the row of the newest batch that updated it.

    Reads the newest compacted base, if there is one, and the batches after it,
    up to ``last_batch`` if that is given.
    """
    bases = _batch_numbers(spark, f"{table_path}/base", "upto=")
    upto = bases[-1] if bases else -1
    batches = [n for n in _batch_numbers(spark, table_path, "batch_id=") if n > upto and (last_batch is None or n <= last_batch)]
    if not bases and not batches:
        raise FileNotFoundError(table_path)
    parts = []
    if bases:
        parts.append(spark.read.parquet(f"{table_path}/base/upto={upto}").withColumn("batch_id", F.lit(upto)))
    if batches:
        paths = [f"{table_path}/batch_id={n}" for n in batches]
        parts.append(spark.read.option("basePath", table_path).parquet(*paths))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    # The newest version wins; versions merge per task before the shuffle.
    latest = rows.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact_running_totals(spark: SparkSession, table_path: str, keys: list[str]) -> None:
    """Fold all batches but the newest, which may still run again, into one base.

    Readers then skip the folded batches; their folders stay, for the owner's
    retention rules to remove.
    """
    batches = _batch_numbers(spark, table_path, "batch_id=")[:-1]
    bases = _batch_numbers(spark, f"{table_path}/base", "upto=")
    new = [n for n in batches if not bases or n > bases[-1]]
    if not new:
        return
    staging = f"{table_path}/_staging/{uuid.uuid4().hex}"
    read_running_totals(spark, table_path, keys, new[-1]).write.parquet(staging)
    if not rename_path(spark, staging, f"{table_path}/base/upto={new[-1]}"):
        delete_path(spark, staging)


def start_incremental_append(
    stream: DataFrame, checkpoint: str, target_path: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each micro-batch's new distinct rows to a target table.

    A row counts as already present when the target holds an equal row
    (NULLs equal) from an earlier batch; only target rows inside the
    batch's submission range are read for that check.  Each batch writes to
    its own ``batch_id=<n>`` folder, replaced if the batch runs again, and
    the checkpoint records which batches committed.
    """
    columns = TIMESHEET_COLUMNS

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*columns).distinct().persist()
        try:
            bounds = rows.agg(F.min("submitted_at").alias("lo"), F.max("submitted_at").alias("hi")).first()
            if bounds["lo"] is None:
                return
            fresh = rows
            if path_exists(spark, target_path):
                earlier = (
                    spark.read.schema(_WITH_BATCH_ID)
                    .parquet(target_path)
                    .where(F.col("batch_id") < batch_id)
                    .where(F.col("submitted_at").between(bounds["lo"], bounds["hi"]))
                    .select(*columns)
                )
                cond = [rows[c].eqNullSafe(earlier[c]) for c in columns]
                fresh = rows.join(earlier, cond, "left_anti")
            fresh.write.mode("overwrite").parquet(f"{target_path}/batch_id={batch_id}")
        finally:
            rows.unpersist()

    query = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return query.trigger(**(trigger or {"availableNow": True})).start()


def read_appended(spark: SparkSession, target_path: str) -> DataFrame:
    return spark.read.schema(TIMESHEET_SCHEMA).parquet(target_path).select(*TIMESHEET_COLUMNS)


# Reference SQL (DuckDB, over the raw timesheets) for the final state of
# each stream once the whole table has arrived.

FIRST_SUBMISSIONS_SQL = """
SELECT timesheet_id, employee_id, project_id, work_date, hours_worked, submitted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY timesheet_id ORDER BY submitted_at,
         hours_worked NULLS LAST, project_id NULLS LAST, employee_id NULLS LAST, work_date NULLS LAST) AS rn
  FROM timesheets WHERE timesheet_id IS NOT NULL) WHERE rn = 1
"""

WEEKLY_PROJECT_HOURS_SQL = f"""
SELECT project_id, CAST(date_trunc('week', work_date) AS DATE) AS week_start, count(*) AS entries,
       sum(hours_worked) AS hours
FROM ({FIRST_SUBMISSIONS_SQL}) WHERE work_date IS NOT NULL GROUP BY 1, 2
"""

DAILY_PROJECT_HOURS_SQL = """
SELECT project_id, work_date, count(*) AS entries, sum(hours_worked) AS hours FROM timesheets GROUP BY 1, 2
"""

DISTINCT_TIMESHEET_ROWS_SQL = """
SELECT DISTINCT timesheet_id, employee_id, project_id, work_date, hours_worked, submitted_at FROM timesheets
"""
