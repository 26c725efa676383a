"""Test data folders, and comparison of a DataFrame's rows with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "departments", "employees", "projects", "salary_history", "timesheets",
    "catalog_schemata", "catalog_objects", "release_manifests", "sql_scripts",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() or True else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(("f", round(v, 4) if not math.isnan(v) else "nan"))
        elif v is None:
            out.append(("n", ""))
        else:
            out.append(("v", repr(float(v)) if isinstance(v, decimal.Decimal) else repr(v)))
    return tuple(out)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, duck_rows, name: str = ""):
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"{name}: {len(left)} rows from Spark, {len(right)} expected"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"{name}: row widths differ: {a} vs {b}"
        assert all(_same(x, y) for x, y in zip(a, b)), f"{name}: row {i} differs:\n  spark {a}\n  sql   {b}"
