"""Connected teams: employees linked through shared projects.

Components are found by minimum-label propagation over the employee–project
graph, expressed as joins and grouped minimums:

1. a project's label is the least label of its employees;
2. an employee's label becomes the least label of its projects;
3. pointer jumping: an employee takes its label's own label, which halves
   long chains each round.

Rounds repeat until no label changes (at most the graph's diameter, and far
fewer with pointer jumping); since labels only decrease, an unchanged sum
of labels means an unchanged labelling.  Each round's labels are
checkpointed to the shared checkpoint folder, so the plan never grows with
the number of rounds and a lost executor costs one round, not the whole
job.  A project shared by a third of all employees is one group in a
partially aggregated minimum, never a list of pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce_analytics.session import checkpoint_root

# Shared internal projects (general overhead and the like) that link
# everyone and so are left out of collaboration links by default.
INTERNAL_PROJECTS = list(range(1001, 1009))
# Parts that the rows of one group or label are dealt to.
SALTS = 256


def connected_components(edges: DataFrame, nodes: DataFrame, node: str, group: str) -> DataFrame:
    """Least ``node`` id of each node's component in a bipartite graph.

    ``edges`` holds distinct ``(node, group)`` pairs; two nodes are linked
    when they share a group.  ``nodes`` lists every node (nodes without
    edges are alone).  Returns ``(node, component_id)``.
    """
    checkpoint_root(edges.sparkSession)
    # A group or a label can hold most nodes.  Its rows are dealt to salts, and
    # each lookup table has one row for every salt that its key occurs with.
    salt = F.pmod(F.hash(node), F.lit(SALTS)).alias("_salt")
    edges = edges.select(node, group).distinct().select(node, group, salt).checkpoint()
    labels = nodes.select(node).distinct().withColumn("label", F.col(node)).checkpoint()
    # Labels only ever decrease, so a round changed something exactly when
    # the sum of labels dropped; one aggregation over the checkpointed
    # labels answers that, with no join of old and new labels.
    total = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
    while True:
        salted = edges.join(labels, node).groupBy(group, "_salt").agg(F.min("label").alias("_low"))
        group_label = salted.select(group, "_salt", F.min("_low").over(Window.partitionBy(group)).alias("glabel"))
        via_groups = edges.join(group_label, [group, "_salt"]).groupBy(node).agg(F.min("glabel").alias("nlabel"))
        stepped = labels.join(via_groups, node, "left").select(
            node, salt, F.least(F.col("label"), F.coalesce(F.col("nlabel"), F.col("label"))).alias("label")
        )
        used = stepped.select(F.col("label").alias("_parent"), F.col("_salt").alias("_copy")).distinct()
        parent = used.join(
            stepped.select(F.col(node).alias("_parent"), F.col("label").alias("plabel")).where("plabel < _parent"), "_parent")
        labels = stepped.join(parent, (F.col("label") == F.col("_parent")) & (F.col("_salt") == F.col("_copy")), "left").select(
            node, F.least(F.col("label"), F.coalesce(F.col("plabel"), F.col("label"))).alias("label")
        ).checkpoint()
        new_total = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if new_total == total:
            return labels.withColumnRenamed("label", "component_id")
        total = new_total


def collaboration_components(effective: DataFrame, excluded: list[int] | None = None) -> DataFrame:
    """Teams of employees linked by booking time on the same project.

    Nodes are the employees of effective entries with employee and project;
    links come from projects not in ``excluded`` (default: the shared
    internal projects).  ``component_id`` is the least employee id of the
    team.
    """
    excluded = INTERNAL_PROJECTS if excluded is None else excluded
    checkpoint_root(effective.sparkSession)
    rows = effective.where(F.col("employee_id").isNotNull() & F.col("project_id").isNotNull())
    pairs = rows.select("employee_id", "project_id").distinct().checkpoint()
    nodes, edges = pairs.select("employee_id"), pairs.where(~F.col("project_id").isin(excluded))
    return connected_components(edges, nodes, "employee_id", "project_id")
