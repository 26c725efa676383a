"""Prepares the documents table for training, in stages.

Each stage takes ``(spark, docs, data_dir)``, with everything that the stage
before it kept, and returns a DataFrame.  :func:`run` writes each result as
Parquet and reads it back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce_analytics.llm import bpe, decontamination, jobs, sentence_spans, simhash, toxicity
from workforce_analytics.session import fresh_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the learned lexicon does not call toxic."""
    return docs.where(toxicity.toxicity_score(jobs.toxicity_lexicon(spark, data_dir)) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the least id of each near-duplicate group."""
    others = simhash.near_duplicate_groups(docs).where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without long passages that an earlier document or an earlier part of the same one holds."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    kept = sentence_spans.remove_repeated_spans(packed, "row", least_words=jobs.PASSAGE_WORDS)
    renewed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[renewed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    matches = decontamination.benchmark_matches(docs, jobs.read_table(spark, data_dir, "benchmark"))
    leaks = matches.where("n_hit > 0").select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``(doc_id, ids, n_tokens)``: the token ids of every document."""
    return bpe.encode_texts(docs, jobs.tokenizer_ranks()).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the last result."""
    docs = jobs.read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_work_dir(spark, name)
        stage(spark, docs, data_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
