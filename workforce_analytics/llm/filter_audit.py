"""How quality filters overlap, and what each removes in any order of running them.

Five filters, by letter:

* A: too few words.
* B: too few distinct words for its length.
* C: too many capital letters.
* D: holds a character of markup or code.
* E: the same text as a document with a smaller id.

Documents are reduced to the set of filters that they fail.  All orders are then
worked out on the counts of these sets, never on documents again.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce_analytics.llm.term_matrix import document_terms, row_sums
from workforce_analytics.session import fresh_work_dir

FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_PERCENT_DISTINCT = 80
MOST_PERCENT_CAPITALS = 10
MARKUP = "[#$%&*|]"


def failed_filters(docs: DataFrame) -> DataFrame:
    """``(doc_id, lang, fails)``, one row per input row; ``fails`` holds the letters of the filters that it fails.

    NULL texts count as empty.  Among equal texts the rows with the least id
    pass E, and so do rows without an id.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", "lang", text.alias("text"))
    row = F.struct(
        "doc_id", "lang", F.unhex(F.sha2("text", 256)).alias("digest"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > MOST_PERCENT_CAPITALS * F.length("text")).alias("C"),
        F.col("text").rlike(MARKUP).alias("D"),
    )
    matrix, _ = document_terms(texts, row)
    # Stored, as both sides of the join below need it.
    spark = docs.sparkSession
    path = f"{fresh_work_dir(spark, 'filter-audit')}/rows"
    row_sums(matrix).select(
        "row.*", (F.col("words") < LEAST_WORDS).alias("A"),
        (100 * F.col("distinct_words") < LEAST_PERCENT_DISTINCT * F.col("words")).alias("B"),
    ).write.parquet(path)
    rows = spark.read.parquet(path)
    # Joined by id as well as text, so a text that a third of all documents share is no hot key.
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    judged = rows.join(firsts, ["doc_id", "digest"], "left").withColumn(
        "E", F.col("first").isNull() & F.col("doc_id").isNotNull())
    return judged.select("doc_id", "lang", F.concat(*[F.when(F.col(f), f).otherwise("") for f in FILTERS]).alias("fails"))


def audit_orders(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per language, order of the filters and step, with what that step removes.

    ``failed`` comes from :func:`failed_filters`; ``labels`` are
    ``(doc_id, quality, toxic)``, of which 1 counts if a document has several.
    NULL languages count as the empty one.
    """
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    sets = failed.join(known, "doc_id", "left").groupBy(
        F.coalesce("lang", F.lit("")).alias("part"), "fails", F.coalesce("good", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic"),
    ).agg(F.count("*").alias("n"))
    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    steps = F.sequence(F.lit(1), F.lit(len(FILTERS)))
    never = len(FILTERS) + 1
    removed_at = F.least(*[
        F.when(F.contains("fails", F.lit(f)), F.position(F.lit(f), "filter_order")).otherwise(never) for f in FILTERS])
    runs = (
        sets.withColumn("filter_order", F.explode(orders)).withColumn("removed_at", removed_at)
        .withColumn("step", F.explode(steps)).withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    )
    here, fails = F.col("removed_at") == F.col("step"), F.contains("fails", "filter")

    def documents(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    report = runs.groupBy("part", "filter_order", "step", "filter").agg(
        documents(F.col("removed_at") > F.col("step")).alias("kept"),
        documents(here).alias("removed"),
        documents(fails & (F.col("removed_at") < F.col("step"))).alias("redundant"),
        documents(F.col("fails") == F.col("filter")).alias("unique_fails"),
        documents(here & F.col("good")).alias("good_lost"),
        documents(here & F.col("toxic")).alias("toxic_lost"),
    )
    # A filter's fair share of the removals: what it removes in each order, summed over all orders.
    return report.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")
