"""Typed warehouse tables in Spark's catalog: create, replace, append,
publish views, and load a whole set of tables with one status per object.

Tables are Parquet tables created from a :class:`TableContract`, so they
hold exactly the declared columns and types.  Loads validate while they
write: every cast is guarded with ``raise_error``, so a value that does not
fit, a NULL primary key or an over-long string fails the write job in the
same pass that writes the rows.  A table is replaced by writing a new folder
and pointing the table to it, so a failed load leaves the previous rows alone.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workforce_analytics.contracts import HR_TABLES, TableContract
from workforce_analytics.functions.numeric import fits_decimal
from workforce_analytics.sources.files import delete_path

STATUS_SCHEMA = "name string, kind string, status string, row_count bigint, error string"


def create_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`{where}")


def scan_table(spark: SparkSession, schema: str, name: str) -> DataFrame:
    """A warehouse table by qualified name."""
    return spark.table(f"`{schema}`.`{name}`")


def table_exists(spark: SparkSession, schema: str, name: str) -> bool:
    return spark.catalog.tableExists(f"`{schema}`.`{name}`")


def _guarded(col: str, spec, contract: TableContract, source: T.DataType) -> Column:
    """The column cast to its declared type, raising on a rule violation."""
    c = F.col(col)
    where = f"{contract.name}.{col}"
    target = spec.data_type
    value = c
    checks: list[tuple[Column, str]] = []
    if col == contract.primary_key:
        checks.append((c.isNull(), f"NULL primary key in {where}"))
    if spec.max_length is not None:
        checks.append((F.length(c) > spec.max_length, f"value longer than {spec.max_length} characters in {where}"))
    if isinstance(target, T.DecimalType):
        if isinstance(source, T.StringType):
            value = c.try_cast("decimal(38,10)")
            checks.append((c.isNotNull() & value.isNull(), f"value that is not a number in {where}"))
        if not (isinstance(source, (T.LongType, T.IntegerType)) and target.precision - target.scale >= 19):
            checks.append((
                value.isNotNull() & ~fits_decimal(value, target.precision, target.scale),
                f"value too large for DECIMAL({target.precision},{target.scale}) in {where}",
            ))
        value = F.round(value, target.scale)
    elif isinstance(target, T.DateType) and isinstance(source, T.StringType):
        value = c.try_cast("date")
        checks.append((c.isNotNull() & value.isNull(), f"value that is not a date in {where}"))
    out = value.cast(target)
    for bad, message in reversed(checks):
        out = F.when(bad, F.raise_error(F.lit(message)).cast(target)).otherwise(out)
    return out.alias(col)


def typed_rows(df: DataFrame, contract: TableContract) -> DataFrame:
    """Rows with exactly the declared columns and types; evaluating them
    fails on the first value that breaks a declared rule."""
    return df.select(*[
        _guarded(spec.name, spec, contract, df.schema[spec.name].dataType) for spec in contract.columns
    ])


def _create_empty(spark: SparkSession, schema: str, name: str, contract: TableContract) -> None:
    spark.sql(f"CREATE TABLE `{schema}`.`{name}` ({contract.ddl_columns()}) USING parquet")


def _declared_alike(spark: SparkSession, schema: str, contract: TableContract) -> bool:
    """Whether the table exists with exactly the contract's columns."""
    if not table_exists(spark, schema, contract.name):
        return False
    described = spark.sql(f"DESCRIBE TABLE `{schema}`.`{contract.name}`").collect()
    return [(r.col_name, r.data_type.upper()) for r in described] == [(c.name, c.sql_type) for c in contract.columns]


def replace_table(spark: SparkSession, schema: str, contract: TableContract, df: DataFrame | None = None) -> int:
    """Create or replace a table from its contract, holding ``df``'s rows
    (none when ``df`` is None).  Returns the number of rows written.

    Rows go to a new folder first.  Then one change in the catalog points the
    table there, so a stop at any moment leaves the old or the new rows under
    its name.  Only a table whose declared columns change is dropped and
    created anew, in two steps.  Views over the table resolve by name and keep
    working.  Folders of earlier loads stay for readers that have begun; remove them by
    the store's retention rules.  Use one writer per table at a time.
    """
    database = spark.catalog.getDatabase(f"`{schema}`").locationUri.rstrip("/")
    folder = f"{database}/{contract.name}__load_{uuid.uuid4().hex[:8]}"
    rows = typed_rows(df, contract) if df is not None else spark.createDataFrame([], contract.schema)
    try:
        rows.write.parquet(folder)
        count = spark.read.schema(contract.schema).parquet(folder).count()
    except Exception:
        delete_path(spark, folder)
        raise
    table = f"`{schema}`.`{contract.name}`"
    if _declared_alike(spark, schema, contract):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} ({contract.ddl_columns()}) USING parquet LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    return count


def append_rows(df: DataFrame, schema: str, contract: TableContract) -> None:
    """Append validated rows; a failed append keeps the existing rows."""
    typed_rows(df, contract).write.insertInto(f"`{schema}`.`{contract.name}`")


def replace_view(spark: SparkSession, schema: str, name: str, columns: list[str], query: str) -> None:
    """Create or replace a view with named output columns."""
    cols = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.`{name}` ({cols}) AS {query}")


@dataclass(frozen=True)
class ViewDefinition:
    name: str
    columns: list[str]
    query_template: str  # '{schema}' stands for the warehouse schema

    def query(self, schema: str) -> str:
        return self.query_template.format(schema=f"`{schema}`")


# The two published reports as views over the typed tables.  The salary
# average rounds the exact mean half away from zero in whole numbers (see
# workforce_analytics.functions.numeric).
REPORT_VIEWS = [
    ViewDefinition(
        "department_salary_avg",
        ["department_name", "avg_salary"],
        """
        SELECT department_name,
               CAST(CASE WHEN n > 0 THEN (CASE WHEN s < 0 THEN -1 ELSE 1 END)
                    * FLOOR(CAST(ABS(s) * 200 + n AS DECIMAL(26,0)) / CAST(2 * n AS DECIMAL(12,0)))
                    / 10000 END AS DECIMAL(21,4)) AS avg_salary
        FROM (SELECT d.department_name, CAST(SUM(sh.new_salary) * 100 AS DECIMAL(38,0)) AS s,
                     COUNT(sh.new_salary) AS n
              FROM {schema}.salary_history sh
              JOIN {schema}.employees e ON sh.employee_id = e.employee_id
              JOIN {schema}.departments d ON e.department_id = d.department_id
              GROUP BY d.department_name) per_department
        """,
    ),
    ViewDefinition(
        "employee_project_summary",
        ["employee_name", "project_name", "work_date", "hours_worked"],
        """
        SELECT e.first_name || 'M ' || e.last_name AS employee_name, p.project_name, t.work_date, t.hours_worked
        FROM {schema}.timesheets t
        JOIN {schema}.employees e ON t.employee_id = e.employee_id
        JOIN {schema}.projects p ON t.project_id = p.project_id
        """,
    ),
]


def load_warehouse(
    spark: SparkSession,
    schema: str,
    tables: dict[str, DataFrame],
    views: list[ViewDefinition] = REPORT_VIEWS,
    contracts: tuple[TableContract, ...] = HR_TABLES,
) -> DataFrame:
    """Load tables in contract order, then publish views.

    Every table of the contracts exists afterwards (empty if it never
    loaded), so the views always resolve.  One failure never stops later
    objects.  Returns ``(name, kind, status, row_count, error)``.
    """
    status = []
    for contract in contracts:
        if not table_exists(spark, schema, contract.name):
            _create_empty(spark, schema, contract.name, contract)
    for contract in contracts:
        if contract.name not in tables:
            continue
        try:
            rows = replace_table(spark, schema, contract, tables[contract.name])
            status.append((contract.name, "table", "loaded", rows, None))
        except Exception as exc:  # the load's own failure is reported, not raised
            status.append((contract.name, "table", "failed", None, _message(exc)))
    for view in views:
        try:
            replace_view(spark, schema, view.name, view.columns, view.query(schema))
            status.append((view.name, "view", "published", None, None))
        except Exception as exc:
            status.append((view.name, "view", "failed", None, _message(exc)))
    return spark.createDataFrame(status, STATUS_SCHEMA)


def _message(exc: Exception) -> str:
    return str(exc).strip() or type(exc).__name__
