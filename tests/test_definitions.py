"""Columns read from table definitions. The hand-written definitions are made up for the test."""

from __future__ import annotations

import re

from table_checks import data_root

from workforce_analytics.operators.catalog import table_column_dictionary

DEFINITION = """create table "D"."S"."T" ( -- it's, (a comment
  id number(38, 0) not null primary key, "Mixed, Name" varchar (10) default 'a,(b' comment 'x)', /* c, d */
  at timestamp with time zone, boss int references hr . "Emp" (id) on delete cascade,
  dep int check (dep > (1 + 2) * 3 and dep is not null), amount double precision with tag (a = 'b'),
  constraint pk primary key ("Mixed, Name", dep), foreign key (AT) references A.B Copy(c), unique (amount)
) comment = 'x';"""


def columns_of(spark, *definitions: str | None) -> list:
    rows = [("D", "S", f"T{k}", "BASE TABLE", ddl) for k, ddl in enumerate(definitions)]
    objects = spark.createDataFrame(
        rows, "database_name string, schema_name string, object_name string, object_type string, ddl string")
    return table_column_dictionary(objects).orderBy("table_name", "position").collect()


def test_columns_types_and_keys(spark):
    got = columns_of(spark, DEFINITION)
    assert [r["position"] for r in got] == [1, 2, 3, 4, 5, 6]
    fields = ["column_name", "data_type", "nullable", "in_primary_key", "references_table"]
    assert [tuple(r[f] for f in fields) for r in got] == [
        ("ID", "NUMBER(38,0)", False, True, None),
        ("Mixed, Name", "VARCHAR(10)", False, True, None),
        ("AT", "TIMESTAMPWITHTIMEZONE", True, False, "A.B COPY"),
        ("BOSS", "INT", True, False, 'HR."EMP"'),
        ("DEP", "INT", False, True, None),
        ("AMOUNT", "DOUBLEPRECISION", True, False, None),
    ]


def test_definitions_without_a_column_list(spark):
    none = [None, "", "create table t", "create table t as select f(a) from x", "create table t (a int", "(a int)"]
    assert columns_of(spark, *none) == []
    assert [r["column_name"] for r in columns_of(spark, 'create table s.q"b Copy (a int)')] == ["A"]


def test_odd_names_comments_and_deep_parentheses(spark):
    deep = "(" * 12 + "1" + ")" * 12
    got = columns_of(
        spark, f'''CREATE TABLE "a(b" (
          "say ""hi""" INT/* , x int */NOT\nNULL, länge INT DEFAULT {deep}, c$1 NUMBER(3 , 1) COMMENT 'not null', d, -- , e
          )''',
    )
    assert [(r["column_name"], r["data_type"], r["nullable"]) for r in got] == [
        ('say "hi"', "INT", False), ("LÄNGE", "INT", True), ("C$1", "NUMBER(3,1)", True), ("D", None, True),
    ]


def test_dictionary_of_the_catalog(spark):
    objects = spark.read.parquet(f"{data_root()}/sf0.01/catalog_objects.parquet")
    tables = {tuple(r) for r in objects.where("object_type = 'BASE TABLE' AND ddl IS NOT NULL").collect()}
    # Stored definitions hold one item per line.
    lines = sum(len(re.findall(r"(?m)^\t(?!primary key)", r[-1].lower())) for r in tables)
    got = table_column_dictionary(objects).collect()
    assert len(got) == lines > 0
    assert sum(r["in_primary_key"] for r in got) == len(tables)
    assert {r["data_type"] for r in got} == {"NUMBER(38,0)", "VARCHAR(100)", "DATE", "NUMBER(18,2)", "TIMESTAMP_NTZ(9)"}
