"""Approximate and sampled jobs against exact brute-force answers, and the
Unicode-normalizing jobs against plain Python."""

from __future__ import annotations

import math
import os
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest

from table_checks import data_dir
from workforce_analytics.operators.graph import connected_components
from workforce_analytics.plans import hr, releases, sampling
from workforce_analytics.sources.extracts import read_extract

FOLDERS = ["sf0.01", "odd"]


def _pdf(spark, folder, name) -> pd.DataFrame:
    return read_extract(spark, data_dir(folder), name).toPandas()


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_employees_within_error(spark, folder):
    ts = _pdf(spark, folder, "timesheets")
    ts = ts[ts.project_id.notna()]
    exact = ts.groupby("project_id").employee_id.nunique()
    got = {r.project_id: r.employees for r in sampling.approx_distinct_employees_per_project(
        spark, data_dir(folder)).collect()}
    assert set(got) == set(int(p) for p in exact.index)
    errors = [abs(got[int(p)] - n) / n if n else float(got[int(p)] != 0) for p, n in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def _effective(spark, folder) -> pd.DataFrame:
    return hr.timesheet_dedup(spark, data_dir(folder)).toPandas()


def _rank_ok(values, got, q) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= slack for r in ranks)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_hours_quantiles_within_rank_error(spark, folder):
    eff = _effective(spark, folder)
    eff = eff[eff.project_id.notna() & eff.hours_worked.notna()]
    groups = {int(k): list(v) for k, v in eff.groupby("project_id").hours_worked}
    rows = sampling.approx_hours_quantiles_by_project(spark, data_dir(folder)).collect()
    assert {r.project_id for r in rows} == set(groups)
    for r in rows:
        assert r.entries == len(groups[r.project_id])
        assert _rank_ok(groups[r.project_id], r.p50, 0.5)
        assert _rank_ok(groups[r.project_id], r.p90, 0.9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_salary_percentiles_within_rank_error(spark, folder):
    from workforce_analytics.operators.latest import present_salaries_with_department

    present = present_salaries_with_department(
        read_extract(spark, data_dir(folder), "salary_history"), read_extract(spark, data_dir(folder), "employees")
    ).toPandas()
    groups = {(None if pd.isna(k) else int(k)): [float(v) for v in g.new_salary]
              for k, g in present.groupby(present.department_id.astype("object").where(
                  present.department_id.notna(), None), dropna=False)}
    rows = hr.approx_salary_percentiles_by_department(spark, data_dir(folder)).collect()
    assert {r.department_id for r in rows} == set(groups)
    for r in rows:
        values = groups[r.department_id]
        assert r.employees == len(values)
        for q, got in [(0.1, r.p10), (0.5, r.p50), (0.9, r.p90)]:
            assert _rank_ok(values, float(got), q)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_match_exact_shares(spark, folder):
    ts = _pdf(spark, folder, "timesheets")
    ts = ts[ts.project_id.notna()]
    share = ts.project_id.value_counts() / len(ts)
    got = {r.project_id: r.share for r in sampling.heavy_hitter_projects(spark, data_dir(folder)).collect()}
    assert {int(p) for p, s in share.items() if s >= 0.01} <= set(got)
    assert all(share[p] >= 0.009 and abs(share[p] - s) <= 0.001 for p, s in got.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_stratified_sample_sizes_and_rows(spark, folder):
    ts = _pdf(spark, folder, "timesheets")
    first = sampling.timesheet_stratified_sample(spark, data_dir(folder), seed=3).toPandas()
    again = sampling.timesheet_stratified_sample(spark, data_dir(folder), seed=3).toPandas()
    key = lambda df: Counter(tuple(None if pd.isna(v) else v for v in row) for row in df.itertuples(index=False))
    assert key(first) == key(again)
    sizes = ts.groupby(ts.project_id.fillna(-1)).size()
    taken = first.groupby(first.project_id.fillna(-1)).size()
    for stratum, n in sizes.items():
        assert taken.get(stratum, 0) == max(1, math.floor(n * 0.01 + 0.5))
    source, picked = key(ts), key(first)
    assert all(picked[row] <= source[row] for row in picked)


def test_stratified_sample_hot_stratum(spark):
    # Made-up rows: one hot stratum with repeated rows, small strata, a NULL stratum.
    rows = [(1, 1)] * 3000 + [(1, i) for i in range(2000)] + [(2, i) for i in range(40)] + [(None, 5)] * 130
    df = spark.createDataFrame(rows, "stratum long, v long")
    from workforce_analytics.operators.sketches import stratified_sample

    got = stratified_sample(df, "stratum", 0.01, seed=9).toPandas()
    counts = got.groupby(got.stratum.fillna(-1)).size().to_dict()
    assert counts == {1: 50, 2: 1, -1: 1}
    assert (got[got.stratum == 1].v == 1).sum() <= 3000


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = defaultdict(list)
    for n in nodes:
        comp[find(n)].append(n)
    return {n: min(members) for members in comp.values() for n in members}


def test_components_long_chain(spark):
    # A made-up path graph: node i and i+1 share group i.
    edges = spark.createDataFrame([(i, i) for i in range(60)] + [(i + 1, i) for i in range(60)], "n long, g long")
    nodes = spark.createDataFrame([(i,) for i in range(62)], "n long")
    got = {r.n: r.component_id for r in connected_components(edges, nodes, "n", "g").collect()}
    assert got == {**{i: 0 for i in range(61)}, 61: 61}


def _norm(text, form):
    return " ".join(unicodedata.normalize(form, text).lower().split())


@pytest.mark.parametrize("folder", FOLDERS)
def test_department_name_conflicts_brute_force(spark, folder):
    deps = _pdf(spark, folder, "departments")
    groups = defaultdict(lambda: (set(), set()))
    for r in deps.itertuples():
        if r.department_name is None or pd.isna(r.department_name):
            continue
        key = _norm(r.department_name, "NFC")
        if key:
            groups[key][0].add(int(r.department_id))
            groups[key][1].add(r.department_name)
    want = {k: (sorted(ids), sorted(names)) for k, (ids, names) in groups.items() if len(ids) > 1 or len(names) > 1}
    got = {r.norm_name: (list(r.department_ids), list(r.raw_names))
           for r in hr.department_name_conflicts(spark, data_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_possible_duplicate_employees_brute_force(spark, folder):
    cur = hr.current_employee_versions(spark, data_dir(folder)).toPandas()
    groups = defaultdict(set)
    for r in cur.itertuples():
        if pd.isna(r.first_name) or pd.isna(r.last_name) or pd.isna(r.join_date):
            continue
        groups[(_norm(f"{r.first_name} {r.last_name}", "NFKC"), r.join_date)].add(int(r.employee_id))
    want = {k: sorted(v) for k, v in groups.items() if len(v) > 1}
    got = {(r.norm_name, r.join_date): list(r.employee_ids)
           for r in hr.possible_duplicate_employees(spark, data_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_catalog_database_diff_brute_force(spark, folder):
    objs = _pdf(spark, folder, "catalog_objects")
    dbs = objs.database_name.value_counts()
    a, b = sorted(dbs.index[:2])
    triples = lambda db: set(objs[objs.database_name == db][["schema_name", "object_name", "object_type"]]
                             .itertuples(index=False, name=None))
    want = {("only_a",) + t for t in triples(a) - triples(b)} | {("only_b",) + t for t in triples(b) - triples(a)}
    got = {tuple(r) for r in releases.catalog_database_diff(spark, data_dir(folder), a, b).collect()}
    assert got == want


def test_exact_quantiles_hot_group_against_numpy(spark):
    import numpy as np

    from workforce_analytics.operators.salary import exact_quantiles

    # Made-up values: one large group with many repeats and a long tail, a
    # NULL group, a one-value group, and NULL values that are ignored.
    rng = np.random.default_rng(5)
    big = [round(float(v), 2) for v in rng.lognormal(11, 0.6, 20_000)] + [50_000.0] * 3_000
    rows = [(1, v) for v in big] + [(None, float(v)) for v in range(1, 8)] + [(3, 7.0), (3, None)]
    df = spark.createDataFrame(rows, "g long, v double")
    got = {r.g: r for r in exact_quantiles(df, "g", "v", {"p25": 0.25, "median": 0.5, "p75": 0.75}).collect()}
    for g, values in {1: big, None: [float(v) for v in range(1, 8)], 3: [7.0]}.items():
        arr = np.array(values)
        assert got[g].n == len(arr)
        for name, q in {"p25": 0.25, "median": 0.5, "p75": 0.75}.items():
            assert math.isclose(getattr(got[g], name), float(np.percentile(arr, q * 100)), rel_tol=1e-12)


def test_sample_does_not_depend_on_split_size(spark, tmp_path):
    import pyarrow.parquet as pq

    # A copy of the timesheets with many row groups, so that the split size
    # changes how rows are cut into tasks.
    table = pq.read_table(os.path.join(data_dir("sf0.01"), "timesheets.parquet"))
    pq.write_table(table, tmp_path / "timesheets.parquet", row_group_size=2000)
    folder = str(tmp_path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(1 << 30))
        first = sampling.timesheet_stratified_sample(spark, folder, seed=11)
        assert first.rdd.getNumPartitions() >= 1
        first = first.collect()
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(32 * 1024))
        assert read_extract(spark, folder, "timesheets").rdd.getNumPartitions() > 1
        second = sampling.timesheet_stratified_sample(spark, folder, seed=11).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)


def test_stratified_sample_short_strata_fall_back_to_all_rows(spark):
    from workforce_analytics.operators.sketches import stratified_sample

    # Made-up strata; a negative margin leaves every stratum short of
    # candidates, so every stratum takes the all-rows path.
    rows = [(1, i) for i in range(3000)] + [(2, i % 7) for i in range(450)] + [(None, i) for i in range(60)]
    df = spark.createDataFrame(rows, "stratum long, v long")
    normal = stratified_sample(df, "stratum", 0.01, seed=4)
    fallback = stratified_sample(df, "stratum", 0.01, seed=4, margin_sigmas=-10.0, margin_rows=-100)
    for got in (normal, fallback):
        sizes = {r[0]: r[1] for r in got.groupBy("stratum").count().collect()}
        assert sizes == {1: 30, 2: 5, None: 1}  # 4.5 rounds half up
    # Both paths keep the rows with the smallest keys, so they agree.
    assert sorted(map(tuple, normal.collect()), key=str) == sorted(map(tuple, fallback.collect()), key=str)
