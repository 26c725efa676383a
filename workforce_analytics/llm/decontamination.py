"""Benchmark passages in a corpus, by a positional inverted index.

A benchmark item is a set of windows, each ``WINDOW_WORDS`` consecutive words
(all words of a shorter item).  A window is looked up through its two rarest
words: their corpus positions, each less the word's place in the window, must
name the same start.  The few places left are compared word by word.  Only
words that are among the rarest of some window need postings, so the index
stays a small part of the corpus.

Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce_analytics.session import checkpoint_root

WINDOW_WORDS = 10
# A word is a run of ASCII letters, digits and all characters beyond ASCII.
WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Largest lookup table sent to every executor; a larger one is joined by a shuffle.
BROADCAST_BYTES = 32 << 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case; NULL has none."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), WORD_BREAK)
    return F.filter(parts, lambda w: w != "")


def _small(table: DataFrame, column: str) -> DataFrame:
    """The table, marked for broadcast if its strings are measured to be small."""
    size = table.agg(F.sum(F.octet_length(column) + 40)).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def item_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``(window, item_ids)``: each distinct window as an array of words, with the items that hold it."""
    words = benchmark.where("item_id IS NOT NULL").select("item_id", words_of(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (size - 1), F.lit(1)))
    return (
        words.where(F.size("words") > 0)
        .select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", F.slice("words", F.col("start"), size).alias("window"))
        .groupBy("window").agg(F.collect_set("item_id").alias("item_ids"))
    )


def _postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``(term, doc_id, position)`` of each of the given terms in the corpus; positions start at 1."""
    placed = docs.select("doc_id", F.posexplode(words_of(F.col("text"))).alias("before", "term"))
    return placed.join(terms, "term").select("term", "doc_id", (F.col("before") + 1).alias("position"))


def _rarest_terms(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``(window_id, window, term, offset, term2, offset2)``: each window's two rarest words in the corpus.

    Windows with a word that the corpus lacks are left out.  A window with one
    distinct word has it twice.
    """
    terms = windows.select("window_id", F.posexplode("window").alias("offset", "term"))
    vocabulary = _small(terms.select("term").distinct(), "term")
    counts = _postings(docs, vocabulary).groupBy("term").agg(F.count("*").alias("n"))
    by_count = F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "offset")))
    rare = terms.join(counts, "term", "left").groupBy("window_id").agg(by_count.alias("terms"))
    first = F.col("terms")[0]
    other = F.coalesce(F.get(F.filter("terms", lambda t: t["term"] != first["term"]), F.lit(0)), first)
    return (
        rare.where(first["n"] > 0)
        .select("window_id", first["term"].alias("term"), first["offset"].alias("offset"),
                other["term"].alias("term2"), other["offset"].alias("offset2"))
        .join(windows.select("window_id", "window"), "window_id")
    )


def _places(docs: DataFrame, windows: DataFrame, slop: int) -> DataFrame:
    """``(doc_id, places)``: where the two rarest words of a window stand as they do in it."""
    rare = _rarest_terms(docs, windows).checkpoint()
    terms = _small(rare.select("term").union(rare.select("term2")).distinct(), "term")
    index = _postings(docs.where("doc_id IS NOT NULL"), terms).distinct().checkpoint()
    starts = index.join(rare, "term").select(
        "doc_id", "window_id", "window", "term2", "offset2", (F.col("position") - F.col("offset")).alias("start")
    )
    if slop:
        nearby = F.explode(F.sequence(F.col("start") + F.col("offset2") - slop, F.col("start") + F.col("offset2") + slop))
        starts = starts.withColumn("position", nearby)
    else:
        starts = starts.withColumn("position", F.col("start") + F.col("offset2"))
    second = index.withColumnRenamed("term", "term2")
    return (
        starts.join(second, ["term2", "doc_id", "position"], "left_semi")
        .groupBy("doc_id").agg(F.collect_set(F.struct("start", "window_id", "window")).alias("places"))
    )


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """``(doc_id, n_words, n_hit, matches, near_matches, item_ids)``, one row per input row.

    ``matches`` lists the exact phrase matches as ``(start, length,
    window_id)``, ``start`` being the 1-based word; ``n_hit`` counts the words
    inside any of them and ``item_ids`` the items they belong to, as sorted
    strings.  With ``slop`` above 0, ``near_matches`` lists the places where
    all words of a window stand in any order within ``slop`` words of where
    the phrase would be; without it they equal ``matches``.

    NULL and blank texts have no words, items without words have no windows,
    and rows with NULL ``doc_id`` are counted but not matched.
    """
    checkpoint_root(docs.sparkSession)
    windows = item_windows(benchmark, size).withColumn("window_id", F.xxhash64("window")).checkpoint()

    def phrase(place: Column) -> Column:
        at = F.greatest(place["start"], F.lit(1))
        return (place["start"] > 0) & (F.slice("words", at, F.size(place["window"])) == place["window"])

    def nearby(place: Column) -> Column:
        first = F.greatest(place["start"] - slop, F.lit(1))
        span = place["start"] + F.size(place["window"]) + slop - first
        return F.size(F.array_except(place["window"], F.slice("words", first, span))) == 0

    def kept(test) -> Column:
        hits = F.filter(F.coalesce("places", F.array()), test)
        return F.transform(hits, lambda p: F.struct(
            p["start"].alias("start"), F.size(p["window"]).alias("length"), p["window_id"].alias("window_id")))

    found = (
        docs.select("doc_id", "text").join(_places(docs, windows, slop), "doc_id", "left")
        .select("doc_id", "places", words_of(F.col("text")).alias("words"))
        .select("doc_id", F.size("words").cast("long").alias("n_words"), kept(phrase).alias("matches"),
                kept(nearby if slop else phrase).alias("near_matches"))
        .checkpoint()
    )
    items = (
        found.select("doc_id", F.explode("matches.window_id").alias("window_id")).distinct()
        .join(windows.select("window_id", F.explode("item_ids").alias("item_id")), "window_id")
        .groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    )
    inside = F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + m["length"] - 1)))
    return found.join(items, "doc_id", "left").select(
        "doc_id", "n_words", F.size(F.array_distinct(inside)).cast("long").alias("n_hit"), "matches", "near_matches",
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
