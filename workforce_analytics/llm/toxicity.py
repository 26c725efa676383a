"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and
digits written for letters back to the letters they stand for, everything
that is not a letter to one space.  An Aho-Corasick automaton then finds all
lexicon terms in one pass.  A text's weight is the sum over its matches, less
those inside exception phrases, relative to its length.

The lexicon is learned from labelled documents: whole words and word
beginnings that are far more common in toxic documents than in others.  So are
the exceptions: two neighbouring words, one of them in the lexicon, that are
no more common in toxic documents than in others.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that the lexicon is learned from; every term with enough evidence in them enters it.
MAX_TRAINING_DOCUMENTS = 10_000
# Lengths of the word beginnings that can enter the lexicon.
STEMS = (4, 5, 6, 7)
# Log-likelihood ratio that a term must reach; chance gives a random word this much about once in a million.
MIN_EVIDENCE = 24.0

# Cyrillic and Greek letters that look like Latin ones, those that do so as capitals, and digits and signs written for letters.
_LOOKALIKES = dict(zip("аеорсухіјѕԁһԛԝαοερτυνκι", "aeopcyxijsdhqwaoeptuvki"))
_LOOKALIKES |= dict(zip("вкмнтβζημχ", "bkmhtbzhmx")) | dict(zip("013457@$", "oieastas"))
_FOLD = str.maketrans(_LOOKALIKES)
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def fold(text: str | None) -> str:
    """The folded text, with one space before, between and after its words."""
    plain = unicodedata.normalize("NFKC", text or "").lower().translate(_FOLD)
    return f" {_NOT_LETTERS.sub(' ', plain).strip()} "


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, each with its leading space (and a final one for whole words), and the score's scale."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    slope: float = 1.0
    offset: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        """Finds terms, with their length and weight, and exception phrases, with their length and no weight."""
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(fold(phrase)), None))
        found.make_automaton()
        return found


def text_weight(folded: str, automaton: ahocorasick.Automaton) -> float:
    """Weight of all matches outside exception phrases, for each square root of the number of words.

    So long texts need more matches.
    """
    matches = list(automaton.iter(folded)) if len(automaton) else []
    terms = [(end - size, end, weight) for end, (size, weight) in matches if weight is not None]
    phrases = [(end - size, end) for end, (size, weight) in matches if weight is None]
    if phrases:
        # Matches come in the order of their ends. A term is excused if a phrase that ends no earlier starts no later.
        starts, ends = np.array(phrases).T
        starts = np.append(np.minimum.accumulate(starts[::-1])[::-1], len(folded))
        terms = [t for t in terms if starts[np.searchsorted(ends, t[1])] > t[0]]
    return sum(weight for _, _, weight in terms) / math.sqrt(max(folded.count(" ") - 1, 1))


def _terms(folded: str) -> set[str]:
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEMS if len(w) > n}


def _phrases(folded: str, automaton: ahocorasick.Automaton) -> set[str]:
    """Pairs of neighbouring words of which at least one holds a lexicon term."""
    ends = [end - 1 for end, _ in automaton.iter(folded)] if len(automaton) else []
    if not ends:
        return set()
    words = folded.split()
    firsts = np.flatnonzero(np.frombuffer(folded.encode("utf-32-le"), dtype=np.uint32) == ord(" "))
    # The last letter of a match tells which word it is in.
    hits = set((np.searchsorted(firsts, ends) - 1).tolist())
    return {f"{words[k]} {words[k + 1]}" for hit in hits for k in (hit - 1, hit) if 0 <= k < len(words) - 1}


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> Lexicon:
    """Lexicon, exception phrases and score scale from documents whose ``labels`` row has ``toxic`` 0 or 1.

    Uses the ``max_documents`` labelled documents with the least hash of
    their id.  Without labels of both kinds the lexicon is empty and every
    score is below one half.
    """
    chosen = F.broadcast(
        labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    )

    @F.pandas_udf("array<string>")
    def terms(texts: pd.Series) -> pd.Series:
        return pd.Series([list(_terms(fold(t))) for t in texts])

    sample = docs.select("doc_id", "text").join(chosen, "doc_id")
    n, n_toxic = sample.agg(F.count("*"), F.sum("toxic")).first()
    if not n or not n_toxic or n == n_toxic:
        return Lexicon({}, offset=-3.0)

    def counted(found: Column) -> DataFrame:
        """In how many toxic documents, and in how many of all, each term or phrase occurs."""
        return sample.select("toxic", F.explode(found).alias("term")).groupBy("term").agg(
            F.sum("toxic").alias("bad"), F.count("*").alias("all"))

    share = n_toxic / n

    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    bad, clean = F.col("bad"), F.col("all") - F.col("bad")
    evidence = 2 * (part(bad, F.col("all") * share) + part(clean, F.col("all") * (1 - share)))
    weight = F.log((bad + 0.5) / (n_toxic + 1)) - F.log((clean + 0.5) / (n - n_toxic + 1))
    best = (
        counted(terms("text")).where((bad > 2) & (weight > 2)).select("term", weight.alias("weight"), evidence.alias("evidence"))
        .where(F.col("evidence") >= MIN_EVIDENCE).orderBy(F.desc("evidence"), "term").collect()
    )
    weights = {r["term"]: r["weight"] for r in best}

    @F.pandas_udf("array<string>")
    def phrases(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = Lexicon(weights).automaton()
        for texts in batches:
            yield pd.Series([list(_phrases(fold(t), automaton)) for t in texts])

    harmless = counted(phrases("text")).where(weight <= 0).select("term").orderBy("term").collect()
    lexicon = Lexicon(weights, tuple(r["term"] for r in harmless))
    rows = sample.select(text_weights(lexicon), "toxic").collect()
    slope, offset = _fit_scale(np.array(rows, dtype=float))
    return replace(lexicon, slope=slope, offset=offset)


def _fit_scale(rows: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve through (weight, label) rows, by Newton's method."""
    x, y = np.column_stack([rows[:, 0], np.ones(len(rows))]), rows[:, 1]
    beta = np.array([1.0, -1.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (p - y) + ridge * beta
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(2)
        beta = beta - np.clip(np.linalg.solve(curve, gradient), -2, 2)
    return max(float(beta[0]), 0.0), float(beta[1])


def text_weights(lexicon: Lexicon, text: str = "text") -> Column:
    """Lexicon weight of a text column."""

    @F.pandas_udf("double")
    def weight(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for texts in batches:
            yield pd.Series([text_weight(fold(t), automaton) for t in texts], dtype="float64")

    return weight(text)


def toxicity_score(lexicon: Lexicon, text: str = "text") -> Column:
    """0 to 1, higher for texts likelier to be toxic; NULL and empty texts have no matches."""
    return 1 / (1 + F.exp(-(text_weights(lexicon, text) * lexicon.slope + lexicon.offset)))
