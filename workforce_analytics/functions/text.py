"""String expressions for names, release paths and SQL text.

Everything here is a built-in Spark expression (regular expressions, arrays,
higher-order functions), so it runs inside whole-stage code generation.  The
one exception is Unicode normalization, which Spark lacks; it is an
Arrow-batched pandas function over a single column.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whitespace as Python's str.strip() sees it: Java's Unicode \s plus the
# four information separators U+001C..U+001F.
WS_CLASS = r"[\s\x{1C}-\x{1F}]"

# Deploy categories of a release, tested in this order as substrings of the
# upper-cased script path; the first hit wins.
DEPLOY_CATEGORIES = ["TABLES", "VIEWS", "PROCEDURES", "TRIGGERS"]

# Marker of a script that deploys as one block instead of being split.
WHOLE_BLOCK_MARKER = "create or replace procedure"

# Statement splitter: a semicolon, optional whitespace, then a line feed.
STATEMENT_SPLIT = r"(?U);" + WS_CLASS + r"*\n"


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing whitespace, Unicode whitespace included."""
    return F.regexp_replace(col, r"(?U)\A" + WS_CLASS + r"+|" + WS_CLASS + r"+\z", "")


def employee_name(first: Column, last: Column, separator: str = "M ") -> Column:
    """Display name: first name, separator, last name; NULL if a part is NULL.

    The default separator is the letter M and a space, as the published
    timesheet summary has always shown it.
    """
    return F.concat(first, F.lit(separator), last)


def deploy_category(path: Column) -> Column:
    """First of TABLES, VIEWS, PROCEDURES, TRIGGERS contained in upper(path)."""
    upper = F.upper(path)
    expr = None
    for category in DEPLOY_CATEGORIES:
        cond = upper.contains(category)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr


def category_rank(category: Column) -> Column:
    """1 to 4 in deploy order, NULL for no category."""
    expr = None
    for rank, name in enumerate(DEPLOY_CATEGORIES, start=1):
        cond = category == F.lit(name)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.cast("int")


def is_whole_block(body: Column) -> Column:
    """True when a script deploys as one block (a procedure definition)."""
    return F.lower(body).contains(WHOLE_BLOCK_MARKER)


def split_statements(body: Column) -> Column:
    """Array of statements of a script, as the release runner cuts it.

    A procedure script stays one unstripped statement.  Otherwise the body is
    cut at each semicolon followed by optional whitespace and a line feed,
    pieces are stripped and empty ones dropped.  Quotes and comments are not
    respected.
    """
    pieces = F.transform(F.split(body, STATEMENT_SPLIT, -1), lambda p: strip_whitespace(p))
    split = F.filter(pieces, lambda p: F.length(p) > 0)
    return F.when(is_whole_block(body), F.array(body)).otherwise(split)


def is_flagged(statement: Column) -> Column:
    """Statements the runner recognises: start with 'use', or contain
    'create' or 'insert', in any case."""
    low = F.lower(statement)
    return low.startswith("use") | low.contains("create") | low.contains("insert")


def normalize_terminator(ddl: Column) -> Column:
    """Strip whitespace, then trailing semicolons, then end with ';' and LF."""
    stripped = strip_whitespace(ddl)
    return F.concat(F.regexp_replace(stripped, r";+\z", ""), F.lit(";\n"))


# Tokens of SQL text: quoted strings, quoted names, line and block comments,
# words (with dots and $, so qualified names stay one token), or any single
# character.  Concatenating the tokens gives back the text unchanged.
SQL_TOKEN = r"""(?s)'[^']*'|"[^"]*"|--[^\n]*|/\*.*?\*/|[\p{L}\p{M}\p{N}_.$]+|."""

# Standard SQL keywords (plus the common warehouse DDL words) that keyword
# normalization upper-cases.  Names, literals and comments are never changed.
SQL_KEYWORDS = [
    "add", "all", "alter", "and", "any", "array", "as", "asc", "begin", "between",
    "by", "call", "cascade", "case", "cast", "char", "check", "cluster", "column",
    "comment", "commit", "constraint", "copy", "create", "cross", "current",
    "cursor", "database", "date", "decimal", "declare", "default", "delete",
    "desc", "distinct", "do", "drop", "else", "end", "except", "execute",
    "exists", "false", "fetch", "float", "for", "foreign", "from", "full",
    "function", "grant", "group", "having", "if", "immediate", "in", "index",
    "inner", "insert", "int", "integer", "intersect", "interval", "into", "is",
    "join", "key", "language", "left", "like", "limit", "merge", "natural",
    "not", "null", "number", "numeric", "of", "offset", "on", "or", "order",
    "outer", "over", "owner", "partition", "primary", "procedure", "qualify",
    "references", "replace", "return", "returns", "revoke", "right", "rollback",
    "schema", "select", "sequence", "set", "string", "table", "then", "timestamp",
    "to", "transient", "trigger", "true", "truncate", "union", "unique", "update",
    "use", "using", "values", "varchar", "view", "when", "where", "window", "with",
]


def uppercase_keywords(sql: Column, keywords: list[str] | None = None) -> Column:
    """Upper-case SQL keywords and leave every other character as it is.

    The text is cut into tokens with :data:`SQL_TOKEN`; a word token whose
    lower-case form is a keyword is upper-cased.  Quoted text, comments and
    dotted names are single tokens and never match.
    """
    words = [w.lower() for w in (keywords or SQL_KEYWORDS)]
    tokens = F.regexp_extract_all(sql, F.lit(SQL_TOKEN), 0)
    fixed = F.transform(tokens, lambda t: F.when(F.lower(t).isin(words), F.upper(t)).otherwise(t))
    return F.when(sql.isNotNull(), F.array_join(fixed, ""))


def _normalize_name_series(values: pd.Series, form: str) -> pd.Series:
    def norm(v):
        if v is None:
            return None
        return " ".join(unicodedata.normalize(form, v).lower().split())

    return values.map(norm, na_action="ignore")


@F.pandas_udf(T.StringType())
def _nfc_name(values: pd.Series) -> pd.Series:
    return _normalize_name_series(values, "NFC")


@F.pandas_udf(T.StringType())
def _nfkc_name(values: pd.Series) -> pd.Series:
    return _normalize_name_series(values, "NFKC")


def normalized_name(col: Column, form: str = "NFC") -> Column:
    """Unicode-normalize (NFC or NFKC), lower-case, trim and collapse
    whitespace runs to single spaces.  NULL stays NULL."""
    if form == "NFC":
        return _nfc_name(col)
    if form == "NFKC":
        return _nfkc_name(col)
    raise ValueError(f"unknown normalization form {form!r}")
