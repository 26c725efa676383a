"""Corpus jobs: each reads its tables under ``data_dir`` and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce_analytics.llm import (
    bpe,
    byte_suffixes,
    decontamination,
    fill_in_middle,
    filter_audit,
    license_scan,
    passage_attention,
    secret_scan,
    sentence_spans,
    simhash,
    toxicity,
)

# Rank file of the multilingual byte-level vocabulary, in the tokenizer folder.
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Repeated passages of fewer words stay. Those of 50 words and more lose at least this many,
# as their first and last sentences can differ between documents.
PASSAGE_WORDS = 35
# How many words off its place each word of a benchmark passage may stand in a near match.
NEAR_WORDS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_ranks(folder: str | None = None) -> str:
    """Path of the rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def id_fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the sentences of passages that occur earlier in the corpus."""
    return sentence_spans.remove_repeated_spans(read_table(spark, data_dir, "documents"), least_words=PASSAGE_WORDS)


def toxicity_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Lexicon learned from four fifths of the labelled documents; the rest is held out."""
    labels = read_table(spark, data_dir, "labels").where(id_fold(5) != 0)
    return toxicity.learn_lexicon(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every document."""
    score = toxicity.toxicity_score(toxicity_lexicon(spark, data_dir)).alias("score")
    return read_table(spark, data_dir, "documents").select("doc_id", score).select(
        "doc_id", (id_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def token_id_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, for every document."""
    return bpe.encoding_digests(read_table(spark, data_dir, "documents"), tokenizer_ranks())


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie inside benchmark passages, and of which items.

    ``near_matches`` also lists passages whose words stand there in another order or with others between them.
    """
    found = decontamination.benchmark_matches(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), slop=NEAR_WORDS
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "near_matches",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: near-duplicate groups over all documents."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every document; three quarters of the labels are learned from."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = passage_attention.learn_quality(docs, labels.where(id_fold(4) != 2))
    return docs.select("doc_id", passage_attention.quality_score(model).alias("score")).select(
        "doc_id", (id_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def earlier_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document left after removing 50-byte strings that earlier documents hold, as counts and a digest."""
    kept = byte_suffixes.remove_earlier_strings(read_table(spark, data_dir, "documents"))
    return kept.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, licenses, notices)``: the licences that each document states, and the notices themselves."""
    found = license_scan.scan_licenses(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five quality filters removes at each step of every order of running them, per language."""
    failed = filter_audit.failed_filters(read_table(spark, data_dir, "documents"))
    return filter_audit.audit_orders(failed, read_table(spark, data_dir, "labels"))


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the secrets of known form in each document, and all spans as ``kind:start:end`` lists."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))

    def count(kind):
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed("known"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def middles_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fill-in-the-middle form of every document, with digests of the result and of the text restored from it."""
    arranged = fill_in_middle.fill_in_middle("text", fill_in_middle.draws(7, "doc_id"))
    made = read_table(spark, data_dir, "documents").select("doc_id", arranged.alias("made"))
    restored = fill_in_middle.restore_text(F.col("made.text"), F.col("made.form"))
    return made.select(
        "doc_id", F.col("made.lines").alias("n"), "made.form", "made.prefix_chars", "made.middle_chars",
        F.col("made.sha256").alias("output_sha256"), restored["sha256"].alias("restored_sha256"),
    )
