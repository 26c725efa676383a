"""Declared shape of the five HR warehouse tables.

One :class:`TableContract` per table drives the casts of a load, the
constraint checks and the table definition.  Keys are NUMBER(38,0), money
NUMBER(18,2), hours NUMBER(5,2); names are VARCHAR(n), checked in
characters.  Primary keys are required; foreign keys point to the parent's
column of the same name.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    data_type: T.DataType
    max_length: int | None = None  # VARCHAR(n): characters allowed

    @property
    def sql_type(self) -> str:
        if self.max_length is not None:
            return f"VARCHAR({self.max_length})"
        return self.data_type.simpleString().upper()


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: str
    foreign_keys: dict[str, str] = field(default_factory=dict)  # column -> parent table

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        return next(c for c in self.columns if c.name == name)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([
            T.StructField(c.name, c.data_type, c.name != self.primary_key) for c in self.columns
        ])

    def ddl_columns(self) -> str:
        return ", ".join(f"{c.name} {c.sql_type}" for c in self.columns)


KEY = T.DecimalType(38, 0)
MONEY = T.DecimalType(18, 2)
HOURS = T.DecimalType(5, 2)

DEPARTMENTS = TableContract(
    "departments",
    (ColumnSpec("department_id", KEY), ColumnSpec("department_name", T.StringType(), 100)),
    primary_key="department_id",
)

EMPLOYEES = TableContract(
    "employees",
    (
        ColumnSpec("employee_id", KEY),
        ColumnSpec("first_name", T.StringType(), 50),
        ColumnSpec("last_name", T.StringType(), 50),
        ColumnSpec("department_id", KEY),
        ColumnSpec("join_date", T.DateType()),
    ),
    primary_key="employee_id",
    foreign_keys={"department_id": "departments"},
)

PROJECTS = TableContract(
    "projects",
    (
        ColumnSpec("project_id", KEY),
        ColumnSpec("project_name", T.StringType(), 100),
        ColumnSpec("budget", MONEY),
    ),
    primary_key="project_id",
)

SALARY_HISTORY = TableContract(
    "salary_history",
    (
        ColumnSpec("entry_id", KEY),
        ColumnSpec("employee_id", KEY),
        ColumnSpec("change_date", T.DateType()),
        ColumnSpec("old_salary", MONEY),
        ColumnSpec("new_salary", MONEY),
    ),
    primary_key="entry_id",
    foreign_keys={"employee_id": "employees"},
)

TIMESHEETS = TableContract(
    "timesheets",
    (
        ColumnSpec("timesheet_id", KEY),
        ColumnSpec("employee_id", KEY),
        ColumnSpec("project_id", KEY),
        ColumnSpec("work_date", T.DateType()),
        ColumnSpec("hours_worked", HOURS),
    ),
    primary_key="timesheet_id",
    foreign_keys={"employee_id": "employees", "project_id": "projects"},
)

# Load order: parents before children.
HR_TABLES: tuple[TableContract, ...] = (DEPARTMENTS, EMPLOYEES, PROJECTS, SALARY_HISTORY, TIMESHEETS)
CONTRACTS: dict[str, TableContract] = {c.name: c for c in HR_TABLES}
