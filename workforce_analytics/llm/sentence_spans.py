"""Removal of passages that repeat across a corpus, by spans of sentences.

Texts are cut into sentences, and every run of ``SPAN_SENTENCES`` consecutive
sentences is hashed.  A run seen in an earlier document (smaller ``doc_id``),
or earlier in the same document, marks all its sentences for removal; the
first occurrence always stays.  Sentences longer than ``SENTENCE_WORDS``
words count as several.  They are cut where the words themselves decide, so a
passage is cut alike wherever in a sentence it stands, and about 50 words in
common hold a whole run.  Shorter stretches than the caller's least passage
are everyday wording, such as greetings and menus, and stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workforce_analytics.session import checkpoint_root

SPAN_SENTENCES = 3
SENTENCE_WORDS = 10
# A long sentence is cut before each word whose hash is the least among this many words on either side.
CUT_REACH = 3

# White space after a sentence end, or any line end.
_BREAK = re.compile(r"((?<=[.!?])\s+|(?<=[。！？])\s*|\n\s*)")
_WORD = re.compile(r"\s*\S+\s*")
# Odd 64-bit factors that make a run's hash depend on the order of its sentences.
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(16)], dtype=np.uint64)


def _pieces(sentence: str) -> list[str]:
    """A long sentence in pieces of up to ``SENTENCE_WORDS`` words.

    Stretches still too long are cut before the word of least hash that keeps to the sizes.
    """
    words = _WORD.findall(sentence)
    if len(words) <= SENTENCE_WORDS:
        return [sentence]
    hashes = [xxhash.xxh64_intdigest(w) for w in sentence.lower().split()]
    cuts, at = [0], CUT_REACH
    while at < len(words) - CUT_REACH:
        ahead = hashes[at:at + CUT_REACH + 1]
        least = min(ahead)
        if ahead[0] != least:
            at += ahead.index(least)
        elif least < min(hashes[at - CUT_REACH:at]):
            cuts.append(at)
            at += CUT_REACH + 1
        else:
            at += 1
    bounds = []
    for start, stop in zip(cuts, [*cuts[1:], len(words)]):
        bounds.append(start)
        while stop - start > SENTENCE_WORDS:
            ahead = hashes[start + CUT_REACH:min(start + SENTENCE_WORDS, stop - CUT_REACH) + 1]
            start += CUT_REACH + ahead.index(min(ahead))
            bounds.append(start)
    return ["".join(words[a:b]) for a, b in zip(bounds, [*bounds[1:], len(words)])]


def split_sentences(text: str) -> list[str]:
    """Sentences with the white space after them; joined, they give the text back."""
    parts = _BREAK.split(text)
    out: list[str] = []
    for sentence, gap in zip(parts[::2], [*parts[1::2], ""]):
        whole = sentence + gap
        if not sentence.strip():
            if out:
                out[-1] += whole
            elif whole:
                out.append(whole)
        elif sentence.count(" ") < SENTENCE_WORDS:
            out.append(whole)
        else:
            out.extend(_pieces(whole))
    return out


def span_hashes(sentences: list[str], size: int = SPAN_SENTENCES) -> np.ndarray:
    """Hash of the run starting at each sentence, ignoring case and spacing."""
    if len(sentences) < size:
        return np.zeros(0, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    single = np.array([digest(" ".join(s.lower().split())) for s in sentences], dtype=np.uint64)
    runs = len(single) - size + 1
    total = np.zeros(runs, dtype=np.uint64)
    for k in range(size):
        total += single[k:k + runs] * _FACTORS[k]
    return total.view(np.int64)


def _keep_short(gone: np.ndarray, n_words: list[int], least_words: int) -> None:
    """Unmark stretches of marked sentences that hold fewer than ``least_words`` words together."""
    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
    for start, stop in zip(edges[::2], edges[1::2]):
        if sum(n_words[start:stop]) < least_words:
            gone[start:stop] = False


def _without_repeats(text: str | None, repeated: np.ndarray | None, size: int, least_words: int) -> tuple:
    """Text without its repeated sentences, with counts of sentences, removed sentences and removed words."""
    if text is None:
        return None, 0, 0, 0
    sentences = split_sentences(text)
    spans = span_hashes(sentences, size)
    marked = np.ones(len(spans), dtype=bool)
    marked[np.unique(spans, return_index=True)[1]] = False
    if repeated is not None and len(repeated):
        marked |= np.isin(spans, repeated)
    if not marked.any():
        return text, len(sentences), 0, 0
    gone = np.zeros(len(sentences), dtype=bool)
    for k in range(size):
        gone[k:k + len(marked)] |= marked
    n_words = [len(s.split()) for s in sentences]
    _keep_short(gone, n_words, least_words)
    kept = "".join(s for s, g in zip(sentences, gone) if not g)
    return kept, len(sentences), int(gone.sum()), sum(n for n, g in zip(n_words, gone) if g)


def remove_repeated_spans(
    docs: DataFrame, *columns: str, size: int = SPAN_SENTENCES, least_words: int = 0
) -> DataFrame:
    """``(doc_id, *columns, text, n_sentences, n_removed, n_words_removed)``, one row per input row.

    Sentences of repeated runs go where at least ``least_words`` words in a row would go.
    Texts shorter than ``size`` sentences, empty and NULL texts come back
    unchanged.  Repeated rows (equal ``doc_id``) count as one document.  Rows
    with NULL ``doc_id`` lose only what repeats inside them.
    """
    checkpoint_root(docs.sparkSession)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def distinct_spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([np.unique(span_hashes(split_sentences(t or ""), size)) for t in texts])

    @F.pandas_udf("text string, n_sentences int, n_removed int, n_words_removed int")
    def strip(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, repeated in batches:
            yield pd.DataFrame(
                [_without_repeats(t, r, size, least_words) for t, r in zip(texts, repeated)],
                columns=["text", "n_sentences", "n_removed", "n_words_removed"],
            )

    spans = docs.where("doc_id IS NOT NULL").select("doc_id", distinct_spans("text").alias("spans")).checkpoint()
    seen = spans.select("doc_id", F.explode("spans").alias("span"))
    repeats = (
        seen.groupBy("span").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .where("first_doc < last_doc").select("span", "first_doc")
    )
    marks = (
        seen.join(repeats, "span").where("doc_id > first_doc")
        .groupBy("doc_id").agg(F.collect_set("span").alias("repeated"))
    )
    return (
        docs.select("doc_id", "text", *columns).join(marks, "doc_id", "left")
        .select("doc_id", *columns, strip("text", "repeated").alias("kept")).select("doc_id", *columns, "kept.*")
    )
