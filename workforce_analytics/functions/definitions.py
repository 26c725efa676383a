"""Expressions that read the columns and keys of a table from its definition text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from workforce_analytics.functions.text import SQL_TOKEN

# Parentheses may stand this deep in each other inside a column list.
NESTING = 16

# Words between a table's name and a parenthesis that then holds no column list.
NO_LIST = "as|by|clone|like|select|using"

# Words that end a column's type or the name of a foreign key's parent.
CLAUSES = (
    "as|autoincrement|check|collate|comment|constraint|default|deferrable|disable|enable|enforced|foreign|generated|"
    "identity|initially|masking|match|norely|not|null|on|primary|references|rely|tag|unique"
)

_LETTER = r"\p{L}\p{M}\p{N}_$"
_END = f"(?![{_LETTER}])"
_QUOTED = """'[^']*+'|"[^"]*+\""""
_GROUP = rf"""\((?:[^()'"]++|{_QUOTED}|['"])*+\)"""
for _ in range(NESTING):
    _GROUP = rf"""\((?:[^()'"]++|{_QUOTED}|{_GROUP}|['"])*+\)"""

_HEAD = rf"""(?i)^[^('"]*?\btable{_END}(?:{_QUOTED}|(?! (?:{NO_LIST}){_END})[^('"]|['"])*+"""
_ITEM = rf"""(?:[^(),'"]++|{_QUOTED}|{_GROUP}|['"])"""
_NAME = rf"""(?:"[^"]*+")++|[{_LETTER}]++"""
_CONSTRAINT = f"(?i)^ *(?:(?:primary|foreign) +key|unique|check|constraint){_END}"
# WITH belongs to a type only in WITH [LOCAL] TIME ZONE.
_CLAUSE = f"(?:{CLAUSES}){_END}|with{_END}(?! +(?:local|time){_END})"
_UNTIL_CLAUSE = f"(?!{_CLAUSE})[{_LETTER}]++|[^({_LETTER}]"
_PARENT = (
    f"(?i)^(?:{_QUOTED}|{_GROUP}|(?!references{_END})[{_LETTER}]++|[^({_LETTER}])*+"
    f"references((?:{_QUOTED}|{_UNTIL_CLAUSE})*+)"
)


def table_items(ddl: Column) -> Column:
    """Array of the items in the parentheses after the table's name; empty without such a list.

    Comments and line breaks come out as spaces.  Commas count outside inner
    parentheses and quotes, and a quote that is never closed is an ordinary
    character.  A list with parentheses deeper than ``NESTING`` counts as none.
    """
    tokens = F.regexp_extract_all(ddl, F.lit(SQL_TOKEN), F.lit(0))
    plain = F.array_join(F.transform(tokens, lambda t: F.when(t.rlike(r"^(?:--|/\*.|\s)"), " ").otherwise(t)), "")
    inside = F.regexp_extract(plain, rf"{_HEAD}\(((?:{_ITEM}|,)*+)\)", 1)
    return F.filter(F.regexp_extract_all(inside, F.lit(f"{_ITEM}++"), F.lit(0)), lambda item: F.trim(item) != "")


def is_constraint(item: Column) -> Column:
    """Whether an item states a key or a check, not a column."""
    return item.rlike(_CONSTRAINT)


def _plain_name(name: Column) -> Column:
    unquoted = F.regexp_replace(F.regexp_replace(name, '^"|"$', ""), '""', '"')
    return F.when(name.rlike('^".*"$'), unquoted).otherwise(F.upper(name))


def column_name(item: Column) -> Column:
    """Upper-cased name of a column item, or the name as it stands in double quotes."""
    return _plain_name(F.regexp_extract(item, f"^ *({_NAME}|.)", 1))


def column_type(item: Column) -> Column:
    """Declared type with its arguments, upper-cased and without white space; NULL if there is none."""
    declared = F.regexp_extract(item, f"(?i)^ *(?:{_NAME}|.)((?:{_QUOTED}|{_GROUP}|{_UNTIL_CLAUSE})*+)", 1)
    return F.nullif(F.upper(F.regexp_replace(declared, r"\s", "")), F.lit(""))


def declares(item: Column, first: str, second: str) -> Column:
    """Whether two words follow each other in an item, outside its quotes and parentheses."""
    return F.regexp_replace(item, f"{_QUOTED}|{_GROUP}", " . ").rlike(rf"(?i)(?<![{_LETTER}]){first} +{second}{_END}")


def parent_table(item: Column) -> Column:
    """Upper-cased name after REFERENCES, without spaces around its dots; NULL if there is none."""
    name = F.regexp_replace(F.regexp_extract(item, _PARENT, 1), r'("[^"]*+")| *+(\.) *+|( ) *+', "$1$2$3")
    return F.nullif(F.upper(F.trim(name)), F.lit(""))


def constrained_columns(item: Column) -> Column:
    """Names in the first parentheses of a constraint."""
    group = F.regexp_extract(item, rf"""^(?:{_QUOTED}|[^('"]|['"])*+({_GROUP})""", 1)
    return F.transform(F.regexp_extract_all(group, F.lit(_NAME), F.lit(0)), _plain_name)
