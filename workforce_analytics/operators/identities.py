"""Employees recorded several times under misspelt names.

Two names are alike when at most two characters must be inserted, deleted or
replaced to turn one into the other.  Only names with the same join date are
compared: in pairs where a day has at most ``PAIRED_NAMES`` of them.

On fuller days each name is written in every form that has up to two characters
taken out or blanked, and alike names share a form:

* A blank stands for a replaced character, so it blanks both names.
* An inserted or deleted character is taken out of the longer name.

How far a form is from its name is known, so names that share it can be linked
without comparing them: all to one that has nothing taken out, or, without
blanks, all that lack one character to each other.  The links tie exactly the
groups that alike names form, and a form shared by many names costs one link for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce_analytics.functions.text import normalized_name
from workforce_analytics.operators.graph import connected_components
from workforce_analytics.operators.latest import current_employees
from workforce_analytics.session import checkpoint_root

# Normalized names hold no line feed.
BLANK = "\n"
MOST_EDITS = 2
# A name of 20 characters has about 800 forms, which cost more than comparing it with this many names.
PAIRED_NAMES = 1000
FORMS_AT_ONCE = 50_000


def name_forms(name: str) -> set[tuple[str, int]]:
    """Every form of a name with at most two characters blanked or taken out, and how many were taken out."""
    forms = {(name, 0)}
    for i in range(len(name)):
        before, after = name[:i], name[i + 1:]
        forms |= {(before + BLANK + after, 0), (before + after, 1)}
    for i, j in combinations(range(len(name)), 2):
        before, between, after = name[:i], name[i + 1:j], name[j + 1:]
        forms |= {
            (before + BLANK + between + BLANK + after, 0), (before + BLANK + between + after, 1),
            (before + between + BLANK + after, 1), (before + between + after, 2),
        }
    return forms


def _links_by_pairs(names: DataFrame) -> DataFrame:
    other = names.select("join_date", F.col("node").alias("hub"), F.col("norm_name").alias("other_name"))
    alike = F.levenshtein("norm_name", "other_name", MOST_EDITS) >= 0
    return names.join(other, "join_date").where((F.col("node") > F.col("hub")) & alike).select("node", "hub")


def _links_by_forms(names: DataFrame) -> DataFrame:
    def forms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["form", "taken_out", "node", "join_date"]
        rows = []
        for batch in batches:
            for node, day, name in zip(batch["node"], batch["join_date"], batch["norm_name"]):
                rows += [(*form, node, day) for form in name_forms(name)]
                if len(rows) >= FORMS_AT_ONCE:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
        yield pd.DataFrame(rows, columns=columns)

    written = names.select("node", "join_date", "norm_name").mapInPandas(
        forms, "form string, taken_out int, node long, join_date date")
    whole = F.min(F.when(F.col("taken_out") == 0, F.col("node")))
    lacking_one = F.min(F.when((F.col("taken_out") == 1) & ~F.contains("form", F.lit(BLANK)), F.col("node")))
    shared = written.groupBy("join_date", "form").agg(
        F.count("*").alias("n"), whole.alias("whole"), lacking_one.alias("lacking_one")).where("n > 1")
    hub = F.coalesce("whole", F.when(F.col("taken_out") < 2, F.col("lacking_one")))
    return written.join(shared, ["join_date", "form"]).select("node", hub.alias("hub")).where("node != hub").distinct()


def alike_name_links(names: DataFrame, paired_names: int = PAIRED_NAMES) -> DataFrame:
    """``(node, hub)`` pairs whose connected components are those of all alike names of one day.

    ``names`` holds ``(node, join_date, norm_name)``, each name once a day.
    """
    full = names.groupBy("join_date").count().where(F.col("count") > paired_names).select("join_date")
    pairs = _links_by_pairs(names.join(full, "join_date", "left_anti"))
    return pairs.union(_links_by_forms(names.join(full, "join_date", "left_semi")))


def employee_identities(employees: DataFrame, paired_names: int = PAIRED_NAMES) -> DataFrame:
    """``(employee_id, person_id, ids)``: ids with the same join date and alike names are one person.

    Names are taken from each employee's current version and compared
    without regard to case, white space and Unicode form.  ``person_id`` is the least id of
    the person and ``ids`` the number of its ids.  Employees without a first
    name, last name or join date are persons of their own.
    """
    checkpoint_root(employees.sparkSession)
    full = F.concat("first_name", F.lit(" "), "last_name")
    current = current_employees(employees).select(
        "employee_id", "join_date", normalized_name(full, "NFKC").alias("norm_name"))
    named = current.where("join_date IS NOT NULL AND norm_name IS NOT NULL")
    names = named.groupBy("join_date", "norm_name").agg(F.min("employee_id").alias("node"))
    links = alike_name_links(names, paired_names).checkpoint()
    linked = links.select("node").union(links.select("hub")).distinct()
    ties = links.union(linked.select("node", F.col("node").alias("hub")))
    groups = connected_components(ties, linked, "node", "hub")
    persons = names.join(groups, "node", "left").select(
        "join_date", "norm_name", F.coalesce("component_id", "node").alias("person_id"))
    found = current.join(persons, ["join_date", "norm_name"], "left").select(
        "employee_id", F.coalesce("person_id", "employee_id").alias("person_id"))
    sizes = found.groupBy("person_id").agg(F.count("*").alias("ids"))
    return found.join(sizes, "person_id").select("employee_id", "person_id", "ids")
