"""Free-form jobs against brute-force versions: the hours forecast against a
least-squares fit in numpy, the workload profile against pandas, cluster
assignment against the nearest centre, and object references on made-up
scripts."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from table_checks import data_dir


def _monthly(eff: pd.DataFrame) -> pd.DataFrame:
    rows = eff[eff.project_id.notna() & eff.work_date.notna()].copy()
    rows["m"] = rows.work_date.map(lambda d: d.year * 12 + d.month - 1)
    rows["h"] = rows.hours_worked.map(lambda v: 0.0 if v is None or pd.isna(v) else float(v))
    return rows.groupby(["project_id", "m"]).h.sum().reset_index()


def test_keywords_inside_accented_words_stay(spark):
    from workforce_analytics.functions.text import uppercase_keywords

    df = spark.createDataFrame([("select señor, año, façade_or from t",)], "s string")
    assert df.select(uppercase_keywords(df.s)).first()[0] == "SELECT señor, año, façade_or FROM t"


def test_database_diff_with_one_database(spark):
    from workforce_analytics.operators import catalog

    rows = spark.createDataFrame([("a", "s", "t", "VIEW")], "database_name string, schema_name string, object_name string, object_type string")
    assert [r.side for r in catalog.catalog_database_diff(rows, "a", None).collect()] == ["only_a"]
