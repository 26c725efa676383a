"""Queries over a catalog inventory of warehouse objects.

Inputs are snapshot tables covering any number of databases:
``schemata(database_name, schema_name, ...)`` and
``objects(database_name, schema_name, object_name, object_type, ddl)``.
Names compare exactly and case-sensitively, so 'public' is a user schema
and 'base table' is not a base table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce_analytics.functions import definitions
from workforce_analytics.functions.text import normalize_terminator, strip_whitespace, uppercase_keywords

# Schemas every database has that hold no user objects.
SYSTEM_SCHEMAS = ["INFORMATION_SCHEMA", "PUBLIC"]

# Exported object types: catalog type -> (kind, archive folder).
EXPORTED_TYPES = {
    "BASE TABLE": ("TABLES", "Tables"),
    "VIEW": ("VIEWS", "Views"),
    "PROCEDURE": ("PROCEDURES", "Procedures"),
}

SCHEMA_KEYS = ["database_name", "schema_name"]


def user_schemas(schemata: DataFrame) -> DataFrame:
    """Distinct (database, schema) pairs other than the system schemas."""
    return schemata.where(~F.col("schema_name").isin(SYSTEM_SCHEMAS)).select(*SCHEMA_KEYS).distinct()


def _in_schema(objects: DataFrame, schema: str | None) -> DataFrame:
    return objects if schema is None else objects.where(F.col("schema_name") == schema)


def list_tables_and_views(objects: DataFrame, schema: str | None = None) -> DataFrame:
    """Base tables and views per schema; repeated rows repeat."""
    return _in_schema(objects, schema).where(F.col("object_type").isin("BASE TABLE", "VIEW")).select(
        *SCHEMA_KEYS, "object_name", "object_type"
    )


def list_procedures(objects: DataFrame, schema: str | None = None) -> DataFrame:
    """Procedure names per schema; overloads and repeated rows repeat."""
    return _in_schema(objects, schema).where(F.col("object_type") == "PROCEDURE").select(
        *SCHEMA_KEYS, F.col("object_name").alias("procedure_name")
    )


def _kind(col) -> F.Column:
    expr = None
    for typ, (kind, _) in EXPORTED_TYPES.items():
        expr = F.when(col == typ, kind) if expr is None else expr.when(col == typ, kind)
    return expr


def _folder(col) -> F.Column:
    expr = None
    for typ, (_, folder) in EXPORTED_TYPES.items():
        expr = F.when(col == typ, folder) if expr is None else expr.when(col == typ, folder)
    return expr


def user_objects(schemata: DataFrame, objects: DataFrame) -> DataFrame:
    """Exported-type objects whose schema is a user schema, with kind and
    folder labels.  One scan of the objects and a semi-join with the small
    schema list replaces a query per schema and type."""
    rows = objects.where(F.col("object_type").isin(list(EXPORTED_TYPES))).join(
        user_schemas(schemata), SCHEMA_KEYS, "left_semi"
    )
    return rows.withColumn("kind", _kind(F.col("object_type"))).withColumn("folder", _folder(F.col("object_type")))


def object_inventory(schemata: DataFrame, objects: DataFrame) -> DataFrame:
    """Every table, view and procedure in user schemas, with kind and folder."""
    return user_objects(schemata, objects).select(*SCHEMA_KEYS, "object_name", "kind", "folder")


def drop_table_statements(objects: DataFrame) -> DataFrame:
    """A DROP TABLE IF EXISTS statement per base table row; nothing runs."""
    stmt = F.concat(
        F.lit('DROP TABLE IF EXISTS "'), F.col("schema_name"), F.lit('"."'), F.col("object_name"), F.lit('";')
    )
    return objects.where(F.col("object_type") == "BASE TABLE").select(
        *SCHEMA_KEYS, "object_name", stmt.alias("statement")
    )


def table_column_dictionary(objects: DataFrame) -> DataFrame:
    """Every column of every base table, read from the stored definitions.

    Returns ``(database_name, schema_name, table_name, position, column_name,
    data_type, nullable, in_primary_key, references_table)``.  Repeated rows
    count once; tables without a definition or a column list give no rows.
    """
    tables = objects.where((F.col("object_type") == "BASE TABLE") & F.col("ddl").isNotNull()).distinct()
    items = tables.select(
        *SCHEMA_KEYS, F.col("object_name").alias("table_name"), definitions.table_items(F.col("ddl")).alias("items")
    )
    keys = F.transform(F.filter("items", definitions.is_constraint), lambda item: F.named_struct(
        F.lit("primary"), definitions.declares(item, "primary", "key"),
        F.lit("parent"), F.when(definitions.declares(item, "foreign", "key"), definitions.parent_table(item)),
        F.lit("columns"), definitions.constrained_columns(item),
    ))
    columns = items.select(
        *SCHEMA_KEYS, "table_name", keys.alias("keys"),
        F.posexplode(F.filter("items", lambda item: ~definitions.is_constraint(item))).alias("at", "item"),
    ).withColumn("column_name", definitions.column_name(F.col("item")))

    def holds_column(key: Column) -> Column:
        return F.array_contains(key["columns"], F.col("column_name"))

    item = F.col("item")
    in_primary_key = definitions.declares(item, "primary", "key") | F.exists(
        "keys", lambda key: key["primary"] & holds_column(key))
    parents = F.filter("keys", lambda key: key["parent"].isNotNull() & holds_column(key))
    return columns.select(
        *SCHEMA_KEYS, "table_name", (F.col("at") + 1).alias("position"), "column_name",
        definitions.column_type(item).alias("data_type"),
        (~definitions.declares(item, "not", "null") & ~in_primary_key).alias("nullable"),
        in_primary_key.alias("in_primary_key"),
        F.coalesce(definitions.parent_table(item), F.try_element_at(parents, F.lit(-1))["parent"]).alias("references_table"),
    )


def schema_object_summary(schemata: DataFrame, objects: DataFrame) -> DataFrame:
    """Base tables, views and procedures per user schema, zero when none."""
    counts = objects.groupBy(*SCHEMA_KEYS).agg(
        F.count(F.when(F.col("object_type") == "BASE TABLE", 1)).alias("base_tables"),
        F.count(F.when(F.col("object_type") == "VIEW", 1)).alias("views"),
        F.count(F.when(F.col("object_type") == "PROCEDURE", 1)).alias("procedures"),
    )
    joined = user_schemas(schemata).join(counts, SCHEMA_KEYS, "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        *SCHEMA_KEYS,
        *[F.coalesce(F.col(c), zero).alias(c) for c in ["base_tables", "views", "procedures"]],
    )


def stale_catalog_objects(schemata: DataFrame, objects: DataFrame) -> DataFrame:
    """Objects whose (database, schema) is missing from the schema list."""
    return objects.join(schemata.select(*SCHEMA_KEYS).distinct(), SCHEMA_KEYS, "left_anti").select(
        *SCHEMA_KEYS, "object_name", "object_type"
    )


def procedure_overloads(objects: DataFrame) -> DataFrame:
    """Procedure names occurring more than once in a schema."""
    procs = objects.where(F.col("object_type") == "PROCEDURE")
    agg = procs.groupBy(*SCHEMA_KEYS, "object_name").agg(
        F.count(F.lit(1)).alias("versions"), F.countDistinct("ddl").alias("distinct_definitions")
    )
    return agg.where(F.col("versions") >= 2)


def catalog_database_diff(objects: DataFrame, db_a: str | None, db_b: str | None) -> DataFrame:
    """(schema, name, type) triples present in exactly one of two databases.

    One aggregation marks which databases hold each triple; no join.  A name
    of None stands for a database without objects.
    """
    keys = ["schema_name", "object_name", "object_type"]
    marks = objects.where(F.col("database_name").isin(db_a, db_b)).groupBy(*keys).agg(
        F.max(F.col("database_name").eqNullSafe(db_a).cast("int")).alias("_a"),
        F.max(F.col("database_name").eqNullSafe(db_b).cast("int")).alias("_b"),
    )
    side = F.when((F.col("_a") == 1) & (F.col("_b") == 0), "only_a").when(
        (F.col("_a") == 0) & (F.col("_b") == 1), "only_b"
    )
    return marks.select(side.alias("side"), *keys).where(F.col("side").isNotNull())


def normalize_ddl_terminators(objects: DataFrame) -> DataFrame:
    """Each definition with one final ';' and line feed, nothing else changed."""
    return objects.where(F.col("ddl").isNotNull()).select(
        *SCHEMA_KEYS, "object_name", "object_type", normalize_terminator(F.col("ddl")).alias("ddl_text")
    )


def uppercase_definition_keywords(objects: DataFrame) -> DataFrame:
    """Each definition with its SQL keywords upper-cased; names, quoted text
    and comments unchanged."""
    return objects.where(F.col("ddl").isNotNull()).select(
        *SCHEMA_KEYS, "object_name", "object_type", "ddl", uppercase_keywords(F.col("ddl")).alias("ddl_text")
    )


def archive_text(ddl) -> F.Column:
    """Stripped definition without trailing semicolons, keywords upper-cased,
    ending in exactly one ';' and a line feed."""
    body = F.regexp_replace(strip_whitespace(ddl), r";+\z", "")
    return F.concat(uppercase_keywords(body), F.lit(";\n"))


def archive_entries(schemata: DataFrame, objects: DataFrame) -> DataFrame:
    """``(database_name, kind, path, qualified_name, ddl_text)`` of every defined user object.

    ``path`` is ``DB/SCHEMA/Folder/NAME.sql`` with the three names
    upper-cased; objects whose names differ only in case share a path.
    """
    rows = user_objects(schemata, objects).where(F.col("ddl").isNotNull())
    path = F.concat_ws(
        "/", F.upper("database_name"), F.upper("schema_name"), F.col("folder"),
        F.concat(F.upper("object_name"), F.lit(".sql")),
    )
    qualified = F.concat(
        F.col("database_name"), F.lit("."), F.col("schema_name"), F.lit('."'), F.col("object_name"), F.lit('"'),
        F.when(F.col("kind") == "PROCEDURES", F.lit("()")).otherwise(F.lit("")),
    )
    return rows.select(
        "database_name", "kind", path.alias("path"), qualified.alias("qualified_name"),
        archive_text(F.col("ddl")).alias("ddl_text"),
    )


def ddl_archive(schemata: DataFrame, objects: DataFrame) -> DataFrame:
    """One archive entry per path: of those that share it, the least by qualified name, then text."""
    w = Window.partitionBy("path").orderBy("qualified_name", "ddl_text")
    entries = archive_entries(schemata, objects)
    return entries.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


# Definition files in a repository: root/database/schema/folder/name.sql.
DEFINITION_FILE = r"\A[^/]+/([^/]+/[^/]+/(?i:Tables|Views|Procedures)/[^/]+\.sql)\z"


def definition_drift(schemata: DataFrame, objects: DataFrame, scripts: DataFrame) -> DataFrame:
    """``(path, status)`` of every definition that differs between the catalog and the files of a repository.

    ``status`` is ``no_file``, ``not_live`` or ``changed``; a path on which any
    live text equals a file's gives no row.  Paths compare upper-cased, texts
    in the archive's form and with LF line ends.
    """
    live = archive_entries(schemata, objects).select("path", "ddl_text", F.lit(True).alias("live"))
    path = F.regexp_extract("path", DEFINITION_FILE, 1)
    files = scripts.select(path.alias("path"), archive_text(F.col("body")).alias("ddl_text"), F.lit(False).alias("live"))
    texts = live.unionByName(files.where("path != ''")).groupBy(
        F.upper("path").alias("path"), F.sha2(F.replace("ddl_text", F.lit("\r\n"), F.lit("\n")), 256).alias("text")
    ).agg(F.bool_or("live").alias("live"), F.bool_or(~F.col("live")).alias("filed"))
    paths = texts.groupBy("path").agg(
        F.bool_or("live").alias("live"), F.bool_or("filed").alias("filed"), F.bool_or(F.col("live") & F.col("filed")).alias("agree"))
    status = F.when(~F.col("filed"), "no_file").when(~F.col("live"), "not_live").otherwise("changed")
    return paths.where("NOT agree").select("path", status.alias("status"))
