"""Token counts that follow edits without encoding the text again.

Each document keeps a segment tree over its pre-tokens (the pieces that the
split pattern cuts).  A leaf holds the characters and tokens of a few
consecutive pieces, an inner node those of everything below it; the root is
the document's token count.  An edit cuts and encodes only the leaves it
touches, from the leaf before the edit until a piece ends where an old leaf
ended, and updates the sums above them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column
from pyspark.sql import functions as F

from workforce_analytics.llm.bpe import SPLIT_PATTERN, read_ranks, ship_file

LEAF_PIECES = 32
CACHED_PIECES = 400_000
# Whether a piece ends at a place depends on at most this many characters after it.
LOOKAHEAD = 2

TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"
EDIT_TYPE = "array<struct<start: int, removed: int, inserted: string>>"


class PieceCounts(dict):
    """Token counts of pieces seen so far; bounded in size."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.encode = tiktoken.Encoding(
            "pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> int:
        if len(self) >= CACHED_PIECES:
            self.clear()
        self[piece] = n = len(self.encode(piece))
        return n


class TokenTree:
    """Characters and tokens of a text; node ``i`` sums nodes ``2i`` and ``2i + 1``, and node 1 sums all."""

    pieces = regex.compile(SPLIT_PATTERN)

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self.leaves = len(chars) // 2

    @classmethod
    def build(cls, text: str, counts: PieceCounts) -> TokenTree:
        found = cls.pieces.findall(text)
        leaves = 1 << max(-(-len(found) // LEAF_PIECES) - 1, 0).bit_length()
        tree = cls([0] * (2 * leaves), [0] * (2 * leaves))
        tree._fill(0, leaves, found, counts)
        for node in range(leaves - 1, 0, -1):
            tree._sum(node)
        return tree

    def _fill(self, first: int, stop: int, found: list[str], counts: PieceCounts) -> None:
        """Deal pieces out evenly over leaves ``first`` to ``stop - 1``."""
        each = max(-(-len(found) // (stop - first)), 1)
        for k in range(stop - first):
            part = found[k * each:(k + 1) * each]
            self.chars[self.leaves + first + k] = sum(map(len, part))
            self.tokens[self.leaves + first + k] = sum([counts[p] for p in part])

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, or the last one, and where the leaf starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.leaves, start

    def edit(self, text: str, start: int, removed: int, inserted: str, counts: PieceCounts) -> tuple[str, int]:
        """Replace ``removed`` characters from ``start`` on; returns the new text and how many characters were read again."""
        start = min(max(start, 0), len(text))
        end = min(start + max(removed, 0), len(text))
        edited = text[:start] + inserted + text[end:]
        first, begin = self._leaf_at(max(start - LOOKAHEAD, 0))
        last, left = self._leaf_at(end)
        # Ends of the leaves from the edit on, in the new text.
        stop, old_end = last + 1, left + self.chars[self.leaves + last] + len(edited) - len(text)
        found, at = [], begin
        for match in self.pieces.finditer(edited, begin):
            found.append(match.group())
            at = match.end()
            while stop < self.leaves and old_end < at:
                old_end += self.chars[self.leaves + stop]
                stop += 1
            if old_end == at and at >= start + len(inserted):
                break
        else:
            stop = self.leaves
        self._fill(first, stop, found, counts)
        low, high = (self.leaves + first) // 2, (self.leaves + stop - 1) // 2
        while low:
            for node in range(low, high + 1):
                self._sum(node)
            low, high = low // 2, high // 2
        return edited, at - begin


_workers: dict[str, PieceCounts] = {}


def _piece_counts(name: str) -> PieceCounts:
    if name not in _workers:
        _workers[name] = PieceCounts(read_ranks(SparkFiles.get(name)))
    return _workers[name]


def token_tree(spark, ranks_path: str, text: str = "text") -> Column:
    """The segment tree of a text column, to be kept beside it; its token count is ``tokens[1]``.

    NULL and empty texts have a tree of one empty leaf.
    """
    name = ship_file(spark, ranks_path)

    @F.pandas_udf(TREE_TYPE)
    def build(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counts = _piece_counts(name)
        for texts in batches:
            trees = [TokenTree.build(t or "", counts) for t in texts]
            yield pd.DataFrame({"chars": [t.chars for t in trees], "tokens": [t.tokens for t in trees]})

    return build(text)


def apply_edits(spark, ranks_path: str, text: str, tree: str, edits: str) -> Column:
    """Edited text, its tree and the number of characters encoded again, from kept trees.

    ``edits`` is an array of ``(start, removed, inserted)``, applied in order;
    places beyond the text are moved to its end, and NULL counts as nothing.
    """
    name = ship_file(spark, ranks_path)

    @F.pandas_udf(f"text string, tree {TREE_TYPE}, n_chars_encoded long")
    def update(batches: Iterator[tuple[pd.Series, pd.DataFrame, pd.Series]]) -> Iterator[pd.DataFrame]:
        counts = _piece_counts(name)
        for texts, trees, edit_lists in batches:
            rows = []
            for value, chars, tokens, changes in zip(texts, trees["chars"], trees["tokens"], edit_lists):
                value, kept, again = value or "", TokenTree(list(map(int, chars)), list(map(int, tokens))), 0
                for change in changes if changes is not None else ():
                    value, n = kept.edit(
                        value, change["start"] or 0, change["removed"] or 0, change["inserted"] or "", counts)
                    again += n
                rows.append((value, {"chars": np.array(kept.chars), "tokens": np.array(kept.tokens)}, again))
            yield pd.DataFrame(rows, columns=["text", "tree", "n_chars_encoded"])

    return update(text, tree, edits)
