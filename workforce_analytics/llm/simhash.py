"""Near-duplicate groups by SimHash fingerprints.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its
word shingles.  Two fingerprints that differ in at most ``distance`` bits
agree on at least ``blocks - distance`` of ``blocks`` bit blocks, so every
close pair meets in a bucket named by the bits of some choice of that many
blocks; pairs meeting there are verified by Hamming distance.

Only distinct fingerprints are compared, so exact copies cost nothing more.
A bucket hands back one link per member, never all its pairs.  Buckets above
``BUCKET_LIMIT`` fingerprints are not collected: there, two fingerprints at
distance four or less are found through a value at most half the distance
from both, and at most a few thousand fingerprints surround any value.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from workforce_analytics.operators.graph import connected_components
from workforce_analytics.session import checkpoint_root

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCKS = 6
# Fingerprints compared in one task: 32,768 of them take 256 KB.
BUCKET_LIMIT = 1 << 15


def text_fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit number (0 without words).

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case; shingles are ``size`` words, or all of them when fewer.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], stops[:-1]))
    last = min(size, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], 42) for a, b in zip(starts.tolist(), (stops[last:] - 1).tolist())], dtype="<u8"
    )
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row; a NULL or blank text gives 0."""

    @F.pandas_udf(T.LongType())
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, size) for t in texts], dtype="int64")

    return docs.select("doc_id", simhash("text").alias("fingerprint"))


def _bucket_masks(blocks: int, distance: int) -> list[int]:
    """Signed 64-bit masks, one for each choice of blocks that a close pair can share."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _close_groups(values: np.ndarray, distance: int) -> np.ndarray:
    """For each value the index of the first member of its group, groups being chains of close values."""
    # Unsigned: bitwise_count takes the absolute value of a signed number first.
    values = values.view(np.uint64)
    group = np.arange(len(values))
    for value in values:
        met = np.unique(group[np.bitwise_count(values ^ value) <= distance])
        if len(met) > 1:
            group[np.isin(group, met)] = met[0]
    return group


def _links_in_buckets(buckets: DataFrame, distance: int) -> DataFrame:
    """``(node, hub)`` pairs tying every member of a close group to one member of it."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes, hubs = [], []
            for members in batch["members"]:
                values = np.array([m["value"] for m in members], dtype=np.int64)
                ids = np.array([m["node"] for m in members], dtype=np.int64)
                group = _close_groups(values, distance)
                shared = np.bincount(group, minlength=len(group))[group] > 1
                nodes.append(ids[shared])
                hubs.append(ids[group[shared]])
            if nodes:
                yield pd.DataFrame({"node": np.concatenate(nodes), "hub": np.concatenate(hubs)})

    return buckets.select("members").mapInPandas(link, "node long, hub long")


def _links_through_neighbours(values: DataFrame, distance: int) -> DataFrame:
    """The same pairs for values that crowd one bucket, in linear work.

    Values at most ``distance`` bits apart share a neighbour at most half of
    that (rounded up) from both; members around one neighbour are close to
    the least of them only through it, so with an odd distance each is
    verified against the least.
    """
    reach = distance // 2
    flips = [sum(1 << b for b in bits) for n in range(reach + 1) for bits in combinations(range(64), n)]
    flips = [m - (1 << 64) if m >> 63 else m for m in flips]
    around = values.select(
        "node", F.explode(F.transform(F.lit(flips), lambda m: m.bitwiseXOR(F.col("value")))).alias("neighbour")
    )
    # At most len(flips) values surround one neighbour, so these windows are small.
    least = F.min("node").over(Window.partitionBy("neighbour"))
    return around.select("node", least.alias("hub")).where("node != hub").distinct()


def close_fingerprint_links(
    values: DataFrame, distance: int = MAX_DISTANCE, blocks: int = BLOCKS, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Links between distinct fingerprints at most ``distance`` bits apart.

    ``values`` holds ``(value, node)``.  Returns ``(node, hub)`` pairs whose
    connected components are those of all close pairs.  ``distance`` must be
    even, so that crowded buckets can be linked through shared neighbours.
    """
    if distance % 2 or not 0 <= distance < blocks:
        raise ValueError("distance must be even and below the number of blocks")
    masks = _bucket_masks(blocks, distance)
    keyed = values.select(
        "value", "node", F.posexplode(F.array(*[F.col("value").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "bits")
    )
    crowded = keyed.groupBy("choice", "bits").count().where(F.col("count") > bucket_limit).select("choice", "bits")
    buckets = (
        keyed.join(crowded, ["choice", "bits"], "left_anti")
        .groupBy("choice", "bits").agg(F.collect_list(F.struct("value", "node")).alias("members"))
        .where(F.size("members") > 1)
    )
    rest = keyed.join(crowded, ["choice", "bits"], "left_semi").select("value", "node").distinct()
    return _links_in_buckets(buckets, distance).union(_links_through_neighbours(rest, distance)).distinct()


def near_duplicate_groups(
    docs: DataFrame, size: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE, blocks: int = BLOCKS
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per input row.

    Documents are linked when their fingerprints differ in at most
    ``distance`` bits; ``component_id`` is the least ``doc_id`` that can be
    reached over links.  Texts without words share fingerprint 0 and are
    linked like any others.  A row with NULL ``doc_id`` gets its group's id,
    or NULL when no row of the group has one.  Raise ``blocks`` for corpora
    of billions of documents: buckets then share more bits.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, size).checkpoint()
    values = prints.groupBy(F.col("fingerprint").alias("value")).agg(F.min("doc_id").alias("node"))
    links = close_fingerprint_links(values.where(F.col("node").isNotNull()), distance, blocks).checkpoint()
    members = links.select("node").union(links.select("hub")).distinct()
    ties = links.union(members.select("node", F.col("node").alias("hub")))
    components = connected_components(ties, members, "node", "hub")
    group_of = values.join(components, "node", "left").select(
        F.col("value").alias("fingerprint"), F.coalesce("component_id", "node").alias("component_id")
    )
    return prints.join(group_of, "fingerprint").select("doc_id", "fingerprint", "component_id")
