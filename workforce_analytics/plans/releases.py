"""End-to-end jobs over the catalog inventory and the release corpus.

Each function takes a session and the folder holding the extracts
(``catalog_schemata``, ``catalog_objects``, ``release_manifests``,
``sql_scripts``) and returns the result DataFrame, unevaluated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce_analytics.operators import build_order, catalog, scripts
from workforce_analytics.session import fresh_work_dir
from workforce_analytics.sources.extracts import Extracts
from workforce_analytics.sources.files import read_manifest_files, read_script_files, write_text_files


def _x(spark: SparkSession, data_dir: str) -> Extracts:
    return Extracts(spark, data_dir)


# Catalog inventory

def list_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.list_procedures(_x(spark, data_dir).catalog_objects)


def list_tables_and_views(spark: SparkSession, data_dir: str, schema_name: str | None = None) -> DataFrame:
    return catalog.list_tables_and_views(_x(spark, data_dir).catalog_objects, schema_name)


def object_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _x(spark, data_dir)
    return catalog.object_inventory(x.catalog_schemata, x.catalog_objects)


def schema_object_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _x(spark, data_dir)
    return catalog.schema_object_summary(x.catalog_schemata, x.catalog_objects)


def stale_catalog_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _x(spark, data_dir)
    return catalog.stale_catalog_objects(x.catalog_schemata, x.catalog_objects)


def procedure_overloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.procedure_overloads(_x(spark, data_dir).catalog_objects)


def drop_table_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.drop_table_statements(_x(spark, data_dir).catalog_objects)


def table_column_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.table_column_dictionary(_x(spark, data_dir).catalog_objects)


def normalize_ddl_terminators(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.normalize_ddl_terminators(_x(spark, data_dir).catalog_objects)


def definition_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _x(spark, data_dir)
    return catalog.definition_drift(x.catalog_schemata, x.catalog_objects, x.sql_scripts)


def uppercase_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.uppercase_definition_keywords(_x(spark, data_dir).catalog_objects)


def catalog_database_diff(spark: SparkSession, data_dir: str, db_a: str | None = None,
                          db_b: str | None = None) -> DataFrame:
    """Compare two databases, by default the first two in order of their names."""
    objects = _x(spark, data_dir).catalog_objects
    if db_a is None or db_b is None:
        first = objects.select("database_name").distinct().orderBy("database_name").limit(2).collect()
        names = [r["database_name"] for r in first] + [None, None]
        db_a, db_b = db_a or names[0], db_b or names[1]
    return catalog.catalog_database_diff(objects, db_a, db_b)


# Release corpus

def read_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return scripts.read_manifests(_x(spark, data_dir).release_manifests)


def categorize_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return scripts.categorize_paths(_x(spark, data_dir).release_manifests)


def missing_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _x(spark, data_dir)
    return scripts.missing_scripts(x.release_manifests, x.sql_scripts)


def manifest_repeated_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return scripts.manifest_repeated_paths(_x(spark, data_dir).release_manifests)


def release_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _x(spark, data_dir)
    return scripts.release_category_summary(x.release_manifests, x.sql_scripts)


def split_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return scripts.script_statements(_x(spark, data_dir).sql_scripts)


def script_statement_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return scripts.script_statement_stats(_x(spark, data_dir).sql_scripts)


def release_deploy_plan(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Writes each release's statements in run order to ``out/plan`` and, beside
    them, the manifest lines without a script to ``out/missing``; returns the plan."""
    out = out or fresh_work_dir(spark, "deploy-plan")
    x = _x(spark, data_dir)
    scripts.missing_scripts(x.release_manifests, x.sql_scripts).write.parquet(f"{out}/missing")
    scripts.release_deploy_plan(x.release_manifests, x.sql_scripts).write.parquet(f"{out}/plan")
    return spark.read.parquet(f"{out}/plan")


def bundle_release_files(spark: SparkSession, notes: str, script_root: str, out: str) -> DataFrame:
    """One SQL file per release under ``out/files``, from folders of release notes
    and scripts; returns the bundles with the paths that have no script."""
    found = scripts.release_bundles(read_manifest_files(spark, notes), read_script_files(spark, script_root))
    found.write.parquet(f"{out}/bundles")
    bundles = spark.read.parquet(f"{out}/bundles")
    files = bundles.select(F.concat("release_id", F.lit(".sql")).alias("path"), "bundle_sql")
    write_text_files(files, f"{out}/files", "path", "bundle_sql").write.parquet(f"{out}/written")
    return bundles


def script_object_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return scripts.script_object_references(_x(spark, data_dir).sql_scripts)


def script_build_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build order over the scripts of both script tables."""
    x = _x(spark, data_dir)
    return build_order.script_build_order(x.sql_scripts.unionByName(x.build_scripts))


def release_dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _x(spark, data_dir)
    return scripts.release_dependency_violations(x.release_manifests, x.sql_scripts)


# Reference SQL (DuckDB dialect, over the raw extracts registered as views
# under their table names) stating what several jobs above return.  Tests
# compare each job with its statement.

# Whitespace as Python's str.strip() sees it, for RE2.
_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(x: str) -> str:
    return "regexp_replace(" + x + ", '^" + _WS + "+|" + _WS + "+$', '', 'g')"


_CATEGORY = ("CASE WHEN upper({p}) LIKE '%TABLES%' THEN 'TABLES' WHEN upper({p}) LIKE '%VIEWS%' THEN 'VIEWS' "
             "WHEN upper({p}) LIKE '%PROCEDURES%' THEN 'PROCEDURES' "
             "WHEN upper({p}) LIKE '%TRIGGERS%' THEN 'TRIGGERS' END")

MANIFEST_LINES_SQL = f"""
SELECT release_id, line_no, path, {_CATEGORY.format(p="path")} AS category
FROM (SELECT release_id, line_no, {_strip("line")} AS path FROM release_manifests)
"""

LIST_PROCEDURES_SQL = """
SELECT database_name, schema_name, object_name AS procedure_name FROM catalog_objects
WHERE object_type = 'PROCEDURE'
"""

LIST_TABLES_AND_VIEWS_SQL = """
SELECT database_name, schema_name, object_name, object_type FROM catalog_objects
WHERE object_type IN ('BASE TABLE', 'VIEW')
"""

OBJECT_INVENTORY_SQL = """
SELECT o.database_name, o.schema_name, o.object_name,
       CASE o.object_type WHEN 'BASE TABLE' THEN 'TABLES' WHEN 'VIEW' THEN 'VIEWS' ELSE 'PROCEDURES' END AS kind,
       CASE o.object_type WHEN 'BASE TABLE' THEN 'Tables' WHEN 'VIEW' THEN 'Views' ELSE 'Procedures' END AS folder
FROM catalog_objects o
WHERE o.object_type IN ('BASE TABLE', 'VIEW', 'PROCEDURE')
  AND EXISTS (SELECT 1 FROM catalog_schemata s WHERE s.database_name = o.database_name
              AND s.schema_name = o.schema_name AND s.schema_name NOT IN ('INFORMATION_SCHEMA', 'PUBLIC'))
"""

SCHEMA_OBJECT_SUMMARY_SQL = """
SELECT s.database_name, s.schema_name,
       count(CASE WHEN o.object_type = 'BASE TABLE' THEN 1 END) AS base_tables,
       count(CASE WHEN o.object_type = 'VIEW' THEN 1 END) AS views,
       count(CASE WHEN o.object_type = 'PROCEDURE' THEN 1 END) AS procedures
FROM (SELECT DISTINCT database_name, schema_name FROM catalog_schemata
      WHERE schema_name NOT IN ('INFORMATION_SCHEMA', 'PUBLIC')) s
LEFT JOIN catalog_objects o ON o.database_name = s.database_name AND o.schema_name = s.schema_name
GROUP BY 1, 2
"""

STALE_CATALOG_OBJECTS_SQL = """
SELECT database_name, schema_name, object_name, object_type FROM catalog_objects o
WHERE NOT EXISTS (SELECT 1 FROM catalog_schemata s WHERE s.database_name = o.database_name
                  AND s.schema_name = o.schema_name)
"""

PROCEDURE_OVERLOADS_SQL = """
SELECT database_name, schema_name, object_name, count(*) AS versions, count(DISTINCT ddl) AS distinct_definitions
FROM catalog_objects WHERE object_type = 'PROCEDURE' GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

DROP_TABLE_STATEMENTS_SQL = """
SELECT database_name, schema_name, object_name,
       'DROP TABLE IF EXISTS "' || schema_name || '"."' || object_name || '";' AS statement
FROM catalog_objects WHERE object_type = 'BASE TABLE'
"""

NORMALIZE_DDL_TERMINATORS_SQL = f"""
SELECT database_name, schema_name, object_name, object_type,
       regexp_replace({_strip("ddl")}, ';+$', '') || ';' || chr(10) AS ddl_text
FROM catalog_objects WHERE ddl IS NOT NULL
"""

READ_MANIFESTS_SQL = f"""
SELECT release_id, CAST(row_number() OVER (PARTITION BY release_id ORDER BY line_no) AS INTEGER) AS position,
       line_no, path
FROM ({MANIFEST_LINES_SQL}) WHERE length(path) > 0
"""

CATEGORIZE_PATHS_SQL = f"""
SELECT path, {_CATEGORY.format(p="path")} AS category,
       CAST(CASE {_CATEGORY.format(p="path")} WHEN 'TABLES' THEN 1 WHEN 'VIEWS' THEN 2 WHEN 'PROCEDURES' THEN 3
            WHEN 'TRIGGERS' THEN 4 END AS INTEGER) AS category_rank
FROM (SELECT DISTINCT path FROM ({MANIFEST_LINES_SQL}) WHERE length(path) > 0)
"""

MISSING_SCRIPTS_SQL = f"""
SELECT release_id, line_no, path, category FROM ({MANIFEST_LINES_SQL})
WHERE length(path) > 0 AND category IS NOT NULL AND path NOT IN (SELECT path FROM sql_scripts)
"""

MANIFEST_REPEATED_PATHS_SQL = f"""
SELECT release_id, path, count(*) AS occurrences, min(line_no) AS first_line, max(line_no) AS last_line
FROM ({MANIFEST_LINES_SQL}) WHERE length(path) > 0 GROUP BY 1, 2 HAVING count(*) >= 2
"""

RELEASE_CATEGORY_SUMMARY_SQL = f"""
SELECT release_id,
       count(CASE WHEN length(path) > 0 AND category = 'TABLES' THEN 1 END) AS tables,
       count(CASE WHEN length(path) > 0 AND category = 'VIEWS' THEN 1 END) AS views,
       count(CASE WHEN length(path) > 0 AND category = 'PROCEDURES' THEN 1 END) AS procedures,
       count(CASE WHEN length(path) > 0 AND category = 'TRIGGERS' THEN 1 END) AS triggers,
       count(CASE WHEN length(path) > 0 AND category IS NULL THEN 1 END) AS uncategorized,
       count(CASE WHEN length(path) = 0 THEN 1 END) AS blank,
       count(CASE WHEN length(path) > 0 AND category IS NOT NULL
                   AND path NOT IN (SELECT path FROM sql_scripts) THEN 1 END) AS missing
FROM ({MANIFEST_LINES_SQL}) GROUP BY release_id
"""

SCRIPT_STATEMENTS_SQL = f"""
SELECT path, CAST(n AS INTEGER) AS statement_no, statement,
       lower(statement) LIKE 'use%' OR lower(statement) LIKE '%create%' OR lower(statement) LIKE '%insert%' AS flagged
FROM (
  SELECT path, generate_subscripts(stmts, 1) AS n, unnest(stmts) AS statement FROM (
    SELECT path, CASE WHEN lower(body) LIKE '%create or replace procedure%' THEN [body]
           ELSE list_filter(list_transform(string_split_regex(body, ';{_WS}*\\n'),
                                           lambda x: {_strip("x")}), lambda x: length(x) > 0) END AS stmts
    FROM sql_scripts))
"""

SCRIPT_STATEMENT_STATS_SQL = f"""
SELECT s.path, lower(s.body) LIKE '%create or replace procedure%' AS whole_block,
       CAST(count(t.statement_no) AS INTEGER) AS statements,
       CAST(count(CASE WHEN t.flagged THEN 1 END) AS INTEGER) AS flagged,
       CAST(length(s.body) AS INTEGER) AS body_chars
FROM sql_scripts s LEFT JOIN ({SCRIPT_STATEMENTS_SQL}) t USING (path)
GROUP BY s.path, s.body
"""

RELEASE_DEPLOY_PLAN_SQL = f"""
SELECT m.release_id,
       CAST(row_number() OVER (PARTITION BY m.release_id ORDER BY
         CASE m.category WHEN 'TABLES' THEN 1 WHEN 'VIEWS' THEN 2 WHEN 'PROCEDURES' THEN 3 ELSE 4 END,
         m.line_no, s.statement_no) AS INTEGER) AS seq,
       m.category, m.line_no, m.path, s.statement_no, s.statement, s.flagged
FROM ({MANIFEST_LINES_SQL}) m JOIN ({SCRIPT_STATEMENTS_SQL}) s USING (path)
WHERE length(m.path) > 0 AND m.category IS NOT NULL
"""
