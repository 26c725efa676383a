"""Document fingerprints from spot signatures.

A signature is a common word (the anchor) with the next few content words
after it.  Anchors occur all over running prose and hardly in menus or other
boilerplate, so the set of a text's signatures follows its prose.  Where no
common word is near, as in other languages and word lists, every word is an
anchor, so no long part of a text goes without signatures.  Two sets
are compared by their Jaccard index, side by side (:func:`compare_texts`) or
across a corpus (:func:`near_copies`).  The index cannot exceed the ratio of
the lengths, so the corpus is partitioned by set length and only neighbouring
partitions are joined.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce_analytics.session import checkpoint_root

CHAIN_WORDS = 2
# A word with no common word among this many before it is an anchor itself.
ANCHOR_REACH = 8
# Least likeness of near copies.
NEAR_COPY = 0.8
CACHED_WORDS = 100_000

# The most common words of English, German, French and Spanish.
ANCHORS = frozenset("""
    the of and to in a is that it for was on as with be by this are at an from or have not they
    der die das und ist den von zu mit sich des auf nicht ein eine dem im für auch als er es sie
    le la les et des en un une du que est dans pour par pas sur avec qui au ce il ne se plus
    el los las de y que en un una del se por con no para es al lo como su más o
""".split())

_WORDS = re.compile(r"\w+")
_ORDER = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(8)], dtype=np.uint64)


class WordHashes(dict):
    """64-bit hashes of words, odd for common words and even for content words; bounded in size."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word) & ~1 | (word in ANCHORS)
        return value


def signatures(text: str | None, hashes: WordHashes, chain: int = CHAIN_WORDS) -> np.ndarray:
    """Sorted distinct signature hashes.

    The start of the text counts as an anchor too, and chains may be shorter at
    the end, so every text with a content word has a signature.
    """
    words = _WORDS.findall((text or "").lower())
    if not words:
        return np.zeros(0, dtype=np.uint64)
    values = np.array([1, *[hashes[w] for w in words]], dtype=np.uint64)
    common = (values & np.uint64(1)).astype(bool)
    places = np.arange(len(values))
    # Place of the last common word so far; the start of the text is none.
    last = np.where(common, places, -ANCHOR_REACH)
    last[0] = -ANCHOR_REACH
    anchors = np.flatnonzero(common | (places - np.maximum.accumulate(last) > ANCHOR_REACH))
    content = np.flatnonzero(~common)
    following = np.searchsorted(content, anchors, side="right")
    after = np.concatenate([values[content], np.zeros(chain, dtype=np.uint64)])
    total = values[anchors] * _ORDER[0]
    for k in range(chain):
        total += after[following + k] * _ORDER[k + 1]
    return np.unique(total[following < len(content)] if len(content) else total)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard index of two sorted sets; two empty sets are alike."""
    if not len(a) and not len(b):
        return 1.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def fingerprint(found: np.ndarray) -> str:
    """Number of signatures and a digest of them; equal for equal sets."""
    return f"{len(found)}-{xxhash.xxh3_128_hexdigest(found.tobytes())}"


def compare_texts(text: str, *others: str) -> Column:
    """Fingerprints of a text column and of others, with the likeness of each other one to the first.

    A struct ``(fingerprints, likeness)`` of arrays.  NULL counts as an empty text.
    """

    @F.pandas_udf("fingerprints array<string>, likeness array<double>")
    def compare(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        hashes, recent = WordHashes(), {}

        def of(value: str | None) -> np.ndarray:
            # Neighbouring rows often share texts, so the last few are remembered.
            if value not in recent:
                if len(recent) > 3:
                    del recent[next(iter(recent))]
                recent[value] = signatures(value, hashes)
            return recent[value]

        for columns in batches:
            rows = []
            for values in zip(*columns):
                first, *rest = sets = [of(v) for v in values]
                rows.append(([fingerprint(s) for s in sets], [likeness(first, s) for s in rest]))
            yield pd.DataFrame(rows, columns=["fingerprints", "likeness"])

    return compare(text, *others)


def near_copies(docs: DataFrame, least: float = NEAR_COPY) -> tuple[DataFrame, DataFrame]:
    """All texts whose signature sets are alike by ``least`` or more, as ``(members, links)``.

    ``members`` is ``(doc_id, fingerprint)``, one row per document; documents
    with equal sets share a fingerprint, as do all empty and NULL texts.
    ``links`` is ``(fingerprint, other, likeness)``, one row per pair of
    different sets.  Rows without ``doc_id`` are left out.

    Sets that are alike enough share one of their rarest signatures, so each
    set is looked up by those alone, in its own partition and the next longer one.
    """
    checkpoint_root(docs.sparkSession)

    @F.pandas_udf("fingerprint string, signatures array<long>")
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for texts in batches:
            found = [signatures(t, hashes) for t in texts]
            yield pd.DataFrame({"fingerprint": [fingerprint(f) for f in found], "signatures": [f.view(np.int64) for f in found]})

    found = docs.where("doc_id IS NOT NULL").select("doc_id", signed("text").alias("set")).select("doc_id", "set.*").checkpoint()
    sets = found.select("fingerprint", "signatures").where(F.size("signatures") > 0).dropDuplicates(["fingerprint"]).checkpoint()
    single = sets.select("fingerprint", F.explode("signatures").alias("signature"))
    counts = single.groupBy("signature").agg(F.count("*").alias("n_sets"))
    ranked = single.join(counts, "signature").groupBy("fingerprint").agg(
        F.sort_array(F.collect_list(F.struct("n_sets", "signature"))).alias("ranked"))
    size = F.size("ranked")
    # The small terms keep rounding errors from hiding a pair that is alike by exactly ``least``.
    index = ranked.select(
        "fingerprint", size.alias("size"), F.floor(F.log(size) / (1e-6 - math.log(least))).alias("partition"),
        F.explode(F.slice("ranked.signature", 1, size - F.ceil(size * least - 1e-6).cast("int") + 1)).alias("signature"))
    longer = index.select("signature", "partition", F.col("fingerprint").alias("other"), F.col("size").alias("other_size"))
    pairs = (
        index.withColumn("partition", F.explode(F.array("partition", F.col("partition") + 1)))
        .join(longer, ["signature", "partition"])
        .where(F.struct("size", "fingerprint") < F.struct("other_size", "other"))
        .where(F.col("size") >= F.col("other_size") * least - 1e-6)
        .select("fingerprint", "other").distinct()
    )
    others = sets.select(F.col("fingerprint").alias("other"), F.col("signatures").alias("other_signatures"))
    shared = F.size(F.array_intersect("signatures", "other_signatures"))
    links = pairs.join(sets, "fingerprint").join(others, "other").select(
        "fingerprint", "other", (shared / (F.size("signatures") + F.size("other_signatures") - shared)).alias("likeness"))
    return found.select("doc_id", "fingerprint"), links.where(F.col("likeness") >= least)
