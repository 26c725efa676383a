"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

For every prefix of a byte string there is exactly one token that can end its
encoding.  :func:`extend` stores that last token for each prefix, so a longer
string reuses all stored prefixes (exact appends), and an edit re-encodes
only from the edited byte on.  Following last tokens back from the end gives
the encoding.

A token can end a prefix when it forms a stable pair with the last token of
the prefix before it: no merge across their border comes earlier than the
merges that built the two tokens.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Contractions, then letters, digits and other signs with an optional space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Encoded pieces kept per Python worker, about 60 MB.
CACHED_PIECES = 300_000
CACHED_PAIRS = 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file (base64 token, space, rank on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class ByteEncoder:
    """Encodes and decodes single pieces of text with a fixed set of ranked tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        # Finds all tokens in a string; it takes text, so bytes stand as the characters of the same number.
        self.found = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.found.add_word(token.decode("latin-1"), (len(token), rank))
        self.found.make_automaton()
        self.halves = {}
        for token, rank in ranks.items():
            self.halves[rank] = self._last_merge(token)
        self.joined = {pair: rank for rank, pair in self.halves.items() if pair}
        self._stable: dict[tuple[int, int], bool] = {}

    def _last_merge(self, token: bytes) -> tuple[int, int] | None:
        """The two tokens whose merge builds this one, or None for a single byte."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            merges = [self.ranks.get(a + b, 1 << 40) for a, b in zip(parts, parts[1:])]
            at = min(range(len(merges)), key=merges.__getitem__)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None

    def stable(self, left: int, right: int) -> bool:
        """Whether two tokens side by side stay as they are.

        Undoes the merges of both tokens from the latest to the earliest.  If
        the parts that touch at the border can merge, and that merge comes
        before the one just undone, the pair would not have formed.
        """
        known = self._stable.get((left, right))
        if known is None:
            if len(self._stable) >= CACHED_PAIRS:
                self._stable.clear()
            self._stable[left, right] = known = self._undo(left, right)
        return known

    def _undo(self, left: int, right: int) -> bool:
        # Equal ranks merge from left to right, so a merge on the left also blocks one of the same rank across.
        undone = (1 << 40, 0)
        while True:
            across = self.joined.get((left, right))
            if across is not None and (across, 1) < undone:
                return False
            halves_left, halves_right = self.halves[left], self.halves[right]
            if halves_left and (not halves_right or left > right):
                undone, left = (left, 0), halves_left[1]
            elif halves_right:
                undone, right = (right, 2), halves_right[0]
            else:
                return True

    def extend(self, last: list[int], data: bytes, start: int = 0) -> list[int]:
        """Last tokens of all prefixes of ``data``; ``last`` has those of its first ``start`` bytes."""
        last = last[:start]
        known, stable = self._stable, self.stable
        for end, (length, token) in self.found.iter(data.decode("latin-1"), max(0, start - self.longest + 1)):
            if end == len(last):
                if length > end:
                    last.append(token)
                else:
                    pair = (last[end - length], token)
                    if known[pair] if pair in known else stable(*pair):
                        last.append(token)
        if len(last) < len(data):
            raise ValueError("the ranks lack a token for a single byte")
        return last

    def follow(self, last: list[int]) -> list[int]:
        """The encoding of the whole string, from its last tokens."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def encode(self, data: bytes) -> list[int]:
        token = self.ranks.get(data)
        return [token] if token is not None else self.follow(self.extend([], data))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class PieceIds(dict):
    """Ids of pieces seen so far, as little-endian 32-bit integers; bounded in size."""

    def __init__(self, encoder: ByteEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encoder.encode(piece.encode()), dtype="<u4").tobytes()
        if len(self) >= CACHED_PIECES:
            self.clear()
        self[piece] = ids
        return ids


_workers: dict[str, PieceIds] = {}


def _piece_ids(name: str) -> PieceIds:
    """This worker's encoder for a rank file shipped with the job, built once."""
    if name not in _workers:
        _workers[name] = PieceIds(ByteEncoder(read_ranks(SparkFiles.get(name))))
    return _workers[name]


def ship_file(spark, path: str) -> str:
    """Send a driver-side file to every executor; returns the name to open it by."""
    name = path.rsplit("/", 1)[-1]
    spark.sparkContext.addFile(path)
    return name


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``(doc_id, ids)``: each text's token ids; NULL and empty texts give no ids."""
    name = ship_file(docs.sparkSession, ranks_path)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known, pieces = _piece_ids(name), regex.compile(SPLIT_PATTERN).findall
        for texts in batches:
            yield pd.Series([
                np.frombuffer(b"".join([known[p] for p in pieces(t or "")]), dtype="<i4") for t in texts
            ])

    return docs.select("doc_id", encode("text").alias("ids"))


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``(doc_id, ids, data)``: the bytes that each row's ids stand for."""
    name = ship_file(encoded.sparkSession, ranks_path)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _piece_ids(name).encoder
        for rows in batches:
            yield pd.Series([encoder.decode(ids.tolist()) for ids in rows])

    return encoded.select("doc_id", "ids", decode("ids").alias("data"))


def encoding_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``.

    Digests of each text's ids, as little-endian 32-bit integers, and of the
    bytes that they decode to.
    """
    name = ship_file(docs.sparkSession, ranks_path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, pieces = _piece_ids(name), regex.compile(SPLIT_PATTERN).findall
        for texts in batches:
            rows = []
            for text in texts:
                ids = b"".join([known[p] for p in pieces(text or "")])
                data = known.encoder.decode(np.frombuffer(ids, dtype="<u4").tolist())
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(data).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digest("text").alias("found")).select("doc_id", "found.*")
