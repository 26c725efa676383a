"""Payroll weeks closed from the timesheet stream.

A week starts on Monday and closes at 00:00 UTC ``DAYS_OPEN`` days later.  When a row
submitted at or after that moment arrives, all earlier rows have arrived too,
because the stream comes in order of submission.  The week is then worked out
from the rows submitted before its close and appended once; what is
submitted later never changes it.

Each micro-batch reads the rows that the batch before it kept and writes four
folders of its own: closed weeks, late rows, kept rows and the time up to
which weeks are closed.  A batch that runs again replaces its own folders, so nothing
is lost or repeated.  Kept rows are those of open weeks: about as many as are
submitted in ``DAYS_OPEN`` days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from workforce_analytics.functions.dates import utc_date, week_start
from workforce_analytics.operators.latest import TIMESHEET_COLUMNS
from workforce_analytics.sources.extracts import RAW_SCHEMAS
from workforce_analytics.sources.files import path_exists

DAYS_OPEN = 14
CLOSED_SCHEMA = "employee_id long, week_start date, entries long, hours decimal(19,2)"
_NEVER = dt.date(1000, 1, 1)


def _closing_day(work_date: F.Column) -> F.Column:
    """The day at whose start (UTC) the week of a work day closes."""
    return F.date_add(week_start(work_date), DAYS_OPEN)


def _with_superseded(rows: DataFrame) -> DataFrame:
    """Adds the submission day of the row that replaces a row, NULL for the last row of each timesheet id.

    Rows of an id are ordered as effective entries are chosen: by submission,
    then hours, project, employee and day, NULLs first.
    """
    order = ["submitted_at", "hours_worked", "project_id", "employee_id", "work_date"]
    ids = Window.partitionBy("timesheet_id").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return rows.withColumn("replaced_on", utc_date(F.lead("submitted_at").over(ids)))


def closed_weeks(rows: DataFrame, closed_until: dt.date, closing_until: dt.date) -> DataFrame:
    """``(employee_id, week_start, entries, hours)`` of the weeks that close after one day and up to another.

    ``rows`` has ``replaced_on``.  A row counts in its week unless it, or the row that
    replaces it, was submitted after the close.
    """
    closes = _closing_day(F.col("work_date"))
    in_time = (utc_date(F.col("submitted_at")) < closes) & (F.col("replaced_on").isNull() | (F.col("replaced_on") >= closes))
    counted = rows.where(in_time & (closes > F.lit(closed_until)) & (closes <= F.lit(closing_until)) & F.col("employee_id").isNotNull())
    return counted.groupBy("employee_id", week_start(F.col("work_date")).alias("week_start")).agg(
        F.count("*").alias("entries"),
        F.coalesce(F.sum("hours_worked"), F.lit(0)).cast("decimal(19,2)").alias("hours"))


def still_needed(rows: DataFrame, closed_until: dt.date) -> DataFrame:
    """Rows that can matter to open weeks: those submitted since the last close, and before it the
    last row of each id if its own week is open."""
    recent = utc_date(F.col("submitted_at")) >= F.lit(closed_until)
    last_before = F.col("replaced_on").isNull() | (F.col("replaced_on") >= F.lit(closed_until))
    return rows.where(recent | (last_before & (_closing_day(F.col("work_date")) > F.lit(closed_until))))


def start_payroll_weeks(stream: DataFrame, checkpoint: str, output: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each closed week to ``output/closed`` and rows submitted after their week's close to ``output/late``.

    The stream must deliver rows in order of ``submitted_at``; how it is cut into micro-batches doesn't matter.
    """
    def close_weeks(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Saved first: it is read several times, and a stream's batch would be fetched anew each time.
        arrived = f"{output}/arrived/batch_id={batch_id}"
        batch.select(*TIMESHEET_COLUMNS).write.mode("overwrite").parquet(arrived)
        new = spark.read.schema(RAW_SCHEMAS["timesheets"]).parquet(arrived)
        new.where(utc_date(F.col("submitted_at")) >= _closing_day(F.col("work_date"))).write.mode("overwrite").parquet(
            f"{output}/late/batch_id={batch_id}")
        rows, closed_until = new.where("timesheet_id IS NOT NULL"), _NEVER
        if path_exists(spark, f"{output}/progress/batch_id={batch_id - 1}"):
            closed_until = spark.read.parquet(f"{output}/progress/batch_id={batch_id - 1}").first()[0]
            rows = rows.unionByName(
                spark.read.schema(RAW_SCHEMAS["timesheets"]).parquet(f"{output}/kept/batch_id={batch_id - 1}"))
        newest = new.agg(F.max(week_start(utc_date(F.col("submitted_at"))))).first()[0] or _NEVER
        closing_until = max(closed_until, newest)
        rows = _with_superseded(rows)
        closed_weeks(rows, closed_until, closing_until).write.mode("overwrite").parquet(f"{output}/closed/batch_id={batch_id}")
        still_needed(rows, closing_until).select(*TIMESHEET_COLUMNS).write.mode("overwrite").parquet(
            f"{output}/kept/batch_id={batch_id}")
        spark.createDataFrame([(closing_until,)], "closed_until date").coalesce(1).write.mode("overwrite").parquet(
            f"{output}/progress/batch_id={batch_id}")

    query = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(close_weeks)
    return query.trigger(**(trigger or {"availableNow": True})).start()


def read_closed_weeks(spark: SparkSession, output: str) -> DataFrame:
    """``(employee_id, week_start, entries, hours)`` of all weeks closed so far."""
    return spark.read.schema(CLOSED_SCHEMA).parquet(f"{output}/closed").select("employee_id", "week_start", "entries", "hours")


def read_late_rows(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMAS["timesheets"]).parquet(f"{output}/late").select(*TIMESHEET_COLUMNS)


# Reference SQL (DuckDB, over the raw timesheets) for the closed weeks once the whole table has arrived.

CLOSED_WEEKS_SQL = f"""
WITH weeks AS (
  SELECT DISTINCT CAST(date_trunc('week', work_date) AS DATE) AS week_start FROM timesheets WHERE work_date IS NOT NULL
), closed AS (
  SELECT week_start, CAST(week_start + {DAYS_OPEN} AS TIMESTAMP) AS close_at FROM weeks
  WHERE CAST(week_start + {DAYS_OPEN} AS TIMESTAMP) <= (SELECT max(submitted_at AT TIME ZONE 'UTC') FROM timesheets)
), known AS (
  SELECT w.week_start, t.*, row_number() OVER (PARTITION BY w.week_start, timesheet_id ORDER BY submitted_at DESC,
         hours_worked DESC NULLS LAST, project_id DESC NULLS LAST, employee_id DESC NULLS LAST,
         work_date DESC NULLS LAST) AS rn
  FROM closed w JOIN timesheets t ON t.submitted_at AT TIME ZONE 'UTC' < w.close_at WHERE timesheet_id IS NOT NULL
)
SELECT employee_id, week_start, count(*) AS entries, CAST(coalesce(sum(hours_worked), 0) AS DECIMAL(19,2)) AS hours
FROM known WHERE rn = 1 AND employee_id IS NOT NULL AND date_trunc('week', work_date) = week_start GROUP BY 1, 2
"""

LATE_ROWS_SQL = f"""
SELECT timesheet_id, employee_id, project_id, work_date, hours_worked, submitted_at FROM timesheets
WHERE submitted_at AT TIME ZONE 'UTC' >= date_trunc('week', work_date) + INTERVAL {DAYS_OPEN} DAY
"""
