"""Removal of byte strings that an earlier document also holds, whatever their place.

A string of ``STRING_BYTES`` bytes goes when it also starts in a document with
a smaller id.  Suffixes are put in buckets step by step (bucket-pointer
refinement): the bucket of a suffix by its first bytes, joined with the bucket
of the suffix a few bytes later, gives its bucket by more bytes, and each step
reuses the buckets of the one before.  Buckets are 64-bit numbers that follow
from the bytes alone, so every document refines its own suffixes and only
bucket numbers are compared across the corpus:

1. Each string is named by the least bucket of the 20-byte strings inside it.
   Neighbouring strings mostly share that name, so there are few, and a string
   with a name that no other document has needs no more work.
2. Neighbours with one name form a run.  A run that an earlier document holds
   as a whole is settled, which is nearly everything inside copied text.
3. Names are compared again without the settled runs.  Few are still shared:
   those around the ends of copied text.  Their strings are compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRING_BYTES = 50
NAME_BYTES = 20
# Strings of NAME_BYTES in one of STRING_BYTES; also the longest run.
RUN = STRING_BYTES - NAME_BYTES + 1

_A, _B, _C = (np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
_NONE = np.zeros(0, dtype=np.uint64)


def _refine(buckets: np.ndarray, later: np.ndarray, offset: int) -> np.ndarray:
    """Buckets of longer strings, from those of their beginnings and of the strings ``offset`` bytes later."""
    n = min(len(buckets), len(later) - offset)
    joined = buckets[:n] * _A + (later[offset:offset + n] ^ (later[offset:offset + n] >> np.uint64(31))) * _B
    joined ^= joined >> np.uint64(32)
    joined *= _C
    return joined ^ (joined >> np.uint64(29))


class Strings:
    """All strings of STRING_BYTES of a text: their names, buckets and runs."""

    def __init__(self, data: bytes):
        self.count = max(len(data) - STRING_BYTES + 1, 0)
        if not self.count:
            self.starts, self.names = np.zeros(0, dtype=np.int64), _NONE
            return
        eight = np.frombuffer(data, dtype=np.uint8).astype(np.uint64)
        for width in (1, 2, 4):
            eight = eight[:-width] | eight[width:] << np.uint64(8 * width)
        self.named = _refine(_refine(eight, eight, 8), eight, NAME_BYTES - 8)
        least, width = self.named, 1
        while 2 * width <= RUN:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        least = np.minimum(least[:self.count], least[RUN - width:][:self.count])
        # Runs start where the name changes, and after every RUN strings with one name.
        edges = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1, [self.count]))
        sizes = np.diff(edges)
        if sizes.max() > RUN:
            pieces = -(-sizes // RUN)
            within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            self.starts = np.repeat(edges[:-1], pieces) + RUN * within
        else:
            self.starts = edges[:-1]
        self.names = least[self.starts]

    def compare(self) -> tuple[np.ndarray, np.ndarray]:
        """Buckets of all strings, and of all runs."""
        if not self.count:
            return _NONE, _NONE
        longer = _refine(self.named, self.named, NAME_BYTES)
        single = _refine(longer, longer, STRING_BYTES - 2 * NAME_BYTES)
        # The first and last string of a run overlap, so together they hold all its bytes.
        sizes = self.sizes()
        return single, _refine(single[self.starts], single[self.starts + sizes - 1] + sizes.astype(np.uint64), 0)

    def sizes(self) -> np.ndarray:
        return np.diff(np.append(self.starts, self.count))


def _as_buckets(values) -> np.ndarray:
    return _NONE if values is None else np.asarray(values, dtype=np.int64).view(np.uint64)


def _packed(pairs: np.ndarray) -> bytes:
    """Buckets, then the steps from id to id, byte by byte of their value: small steps compress to almost nothing."""
    steps = np.diff(pairs[:, 1], prepend=0)
    return pairs[:, 0].tobytes() + steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    buckets, steps = np.frombuffer(data, dtype=np.uint8).reshape(2, -1)
    ids = np.cumsum(np.ascontiguousarray(steps.reshape(8, -1).T).view(np.int64)[:, 0])
    return np.column_stack([buckets.view(np.int64), ids])


def _held_elsewhere(
    docs: DataFrame, buckets_of: Callable[..., np.ndarray], earlier: bool, name: str
) -> DataFrame:
    """``(doc_id, name)``: each document's buckets that another document has too (an earlier one, if ``earlier``).

    ``buckets_of`` gives the buckets of a text and the further columns of
    ``docs``.  Buckets travel packed, by ranges of their values.  Every batch
    of documents first settles what it can by itself and passes on one
    document for each bucket, so a bucket that very many documents have does
    not pile up in one task.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def holders(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs in order, which of them are the first of their bucket, and which are held elsewhere."""
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        first = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
        lead = ids[np.flatnonzero(first)][np.cumsum(first) - 1] if len(keys) else ids
        held = ids > lead
        if not earlier:
            several = np.zeros(int(first.sum()), dtype=bool)
            several[(np.cumsum(first) - 1)[held]] = True
            held = several[np.cumsum(first) - 1] if len(keys) else held
        return np.column_stack([keys.view(np.int64), ids]), first, held

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [buckets_of(*row) for row in batch.drop(columns="doc_id").itertuples(index=False, name=None)]
            ids = np.repeat(batch["doc_id"].to_numpy(dtype=np.int64), [len(f) for f in found])
            pairs, first, held = holders(np.concatenate([_NONE, *found]), ids)
            open_pairs, settled = pairs[first], pairs[held]
            part = (open_pairs[:, 0].view(np.uint64) if len(open_pairs) else _NONE) % np.uint64(parts)
            order = np.lexsort((open_pairs[:, 1], part))
            cuts = np.searchsorted(part[order], np.arange(parts + 1).astype(np.uint64))
            rows = [(k, False, _packed(open_pairs[order[a:b]])) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            # What is settled needs no company; it spreads by the documents' ids.
            at = settled[:, 1] % parts
            rows += [(parts + int(k), True, _packed(settled[at == k])) for k in np.unique(at)]
            yield pd.DataFrame(rows, columns=["part", "settled", "pairs"])

    def find(group: pd.DataFrame) -> pd.DataFrame:
        pairs = np.concatenate([_unpacked(p) for p in group["pairs"]])
        if not group["settled"].iloc[0]:
            pairs, _, held = holders(np.ascontiguousarray(pairs[:, 0]).view(np.uint64), np.ascontiguousarray(pairs[:, 1]))
            pairs = pairs[held]
        return pd.DataFrame({"doc_id": pairs[:, 1], "bucket": pairs[:, 0]})

    packed = docs.mapInPandas(pack, "part int, settled boolean, pairs binary")
    found = packed.groupBy("part").applyInPandas(find, "doc_id long, bucket long")
    return found.groupBy("doc_id").agg(F.collect_list("bucket").alias(name))


def remove_earlier_strings(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, kept, removed)``, one row per input row.

    ``kept`` is what is left of the text's UTF-8 bytes, ``removed`` lists the
    maximal removed runs as ``(start, length)``.  Strings are judged on the
    input.  NULL counts as an empty text; texts shorter than a string stay
    whole, as do rows with NULL ``doc_id``, and rows with equal ``doc_id``
    count as one document.
    """
    texts = docs.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("data"))
    known = texts.where("doc_id IS NOT NULL")

    @F.pandas_udf("binary")
    def compressed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        packer = zstandard.ZstdCompressor(level=1)
        for texts in batches:
            yield texts.map(packer.compress)

    def names(data: bytes) -> np.ndarray:
        return Strings(data).names

    def runs(packed: bytes, shared) -> np.ndarray:
        strings = Strings(zstandard.decompress(packed))
        return strings.compare()[1][np.isin(strings.names, _as_buckets(shared))]

    def unsettled(packed: bytes, shared, settled) -> np.ndarray:
        strings = Strings(zstandard.decompress(packed))
        shared = np.isin(strings.names, _as_buckets(shared))
        if settled is None:
            return strings.names[shared]
        return strings.names[shared & ~np.isin(strings.compare()[1], _as_buckets(settled))]

    def ends(packed: bytes, settled, contested) -> np.ndarray:
        strings = Strings(zstandard.decompress(packed))
        single, run = strings.compare()
        chosen = np.isin(strings.names, _as_buckets(contested)) & ~np.isin(run, _as_buckets(settled))
        return single[np.repeat(chosen, strings.sizes())]

    @F.pandas_udf("n_bytes long, kept binary, removed array<struct<start: int, length: int>>")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            rows = []
            for packed, settled, single in zip(*columns):
                data = zstandard.decompress(packed)
                rows.append((len(data), *_cut(data, settled, single)))
            yield pd.DataFrame(rows, columns=["n_bytes", "kept", "removed"])

    # Every step joins the same columns of the documents, so their shuffle is made once and reused.
    # It is most of what lies on disk, so texts travel compressed.
    packed = known.select("doc_id", compressed("data").alias("packed"))
    shared = packed.join(_held_elsewhere(known, names, False, "shared"), "doc_id")
    settled = _held_elsewhere(shared, runs, True, "settled")
    left = shared.join(settled, "doc_id", "left")
    contested = _held_elsewhere(left, unsettled, False, "contested")
    open_runs = packed.join(settled, "doc_id", "left").join(contested, "doc_id")
    single = _held_elsewhere(open_runs, ends, True, "single")
    nothing = F.lit(None).cast("array<bigint>")
    return (
        packed.join(settled, "doc_id", "left").join(single, "doc_id", "left")
        .unionByName(texts.where("doc_id IS NULL").select(
            "doc_id", compressed("data").alias("packed"), nothing.alias("settled"), nothing.alias("single")
        ))
        .select("doc_id", cut("packed", "settled", "single").alias("cut"))
        .select("doc_id", "cut.*")
    )


def _cut(data: bytes, settled, single) -> tuple[bytes, list[dict]]:
    """Bytes outside all strings of the given runs and buckets, and the maximal runs of removed bytes."""
    if settled is None and single is None:
        return data, []
    strings = Strings(data)
    buckets, runs = strings.compare()
    gone = np.repeat(np.isin(runs, _as_buckets(settled)), strings.sizes()) | np.isin(buckets, _as_buckets(single))
    starts = np.flatnonzero(gone)
    depth = np.zeros(len(data) + 1, dtype=np.int64)
    depth[starts] += 1
    depth[starts + STRING_BYTES] -= 1
    covered = np.concatenate(([False], np.cumsum(depth)[:-1] > 0, [False]))
    edges = np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2)
    kept = np.frombuffer(data, dtype=np.uint8)[~covered[1:-1]].tobytes()
    return kept, [{"start": int(a), "length": int(b - a)} for a, b in edges]
