"""Text quality by attention over passages (multiple-instance learning).

A label belongs to a whole document, though often only parts of it show why.
Every passage is encoded as a vector; a gated attention layer, learned from
the document labels, weighs the passages; and the weighted sum of their
vectors gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that the model is fitted to.
MAX_TRAINING_DOCUMENTS = 4_000
PASSAGE_WORDS = 80
# Passages scored at once, unless a single text has more.
SCORED_PASSAGES = 8_000
# Shares of the ASCII characters, of the others, of distinct words, of repeats of the word before, and word length.
FEATURES = 128 + 3
HIDDEN = 12


def encode_passages(text: str | None) -> np.ndarray:
    """One row for each passage of the text; a text without words has one row of zeros."""
    words = (text or "").encode().split()
    if not words:
        return np.zeros((1, FEATURES), dtype=np.float32)
    rows = np.empty((-(-len(words) // PASSAGE_WORDS), FEATURES), dtype=np.float32)
    for k, row in enumerate(rows):
        part = words[k * PASSAGE_WORDS:(k + 1) * PASSAGE_WORDS]
        codes = np.minimum(np.frombuffer(b" ".join(part), dtype=np.uint8), 127)
        row[:128] = np.sqrt(np.bincount(codes, minlength=128) / len(codes))
        row[128:] = len(set(part)) / len(part), sum(map(bytes.__eq__, part, part[1:])) / len(part), len(codes) / len(part) / 20
    return rows


@dataclass
class AttentionModel:
    """Scales of the features, gated attention (``tanh`` and ``sigmoid`` halves and their weights) and the output layer."""

    mean: np.ndarray
    scale: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    bias: float

    def forward(self, x: np.ndarray, starts: np.ndarray) -> tuple:
        """Scores of texts whose passages start at ``starts``, with what the gradient needs."""
        sizes = np.diff(np.append(starts, len(x)))
        content, gate = np.tanh(x @ self.content), _sigmoid(x @ self.gate)
        energy = (content * gate) @ self.attention
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), sizes))
        weight = energy / np.repeat(np.add.reduceat(energy, starts), sizes)
        line = np.add.reduceat(weight * (x @ self.output), starts) + self.bias
        return _sigmoid(line), weight, content, gate, sizes

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        starts = np.cumsum([0, *[len(b) for b in bags[:-1]]])
        return self.forward((np.concatenate(bags) - self.mean) / self.scale, starts)[0]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_attention(
    bags: list[np.ndarray], labels: np.ndarray, epochs: int = 40, batch: int = 128, rate: float = 0.01, decay: float = 1e-4
) -> AttentionModel:
    """Fit the model to passages and labels of some documents (Adam on the logistic loss)."""
    rng = np.random.default_rng(0)
    every = np.concatenate(bags)
    model = AttentionModel(
        every.mean(axis=0), every.std(axis=0) + 0.02, rng.normal(0, 0.05, (FEATURES, HIDDEN)),
        rng.normal(0, 0.05, (FEATURES, HIDDEN)), rng.normal(0, 0.3, HIDDEN), np.zeros(FEATURES), 0.0)
    names = ("content", "gate", "attention", "output", "bias")
    first, second, step = {n: 0.0 for n in names}, {n: 0.0 for n in names}, 0
    bags = [(b - model.mean) / model.scale for b in bags]
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            x = np.concatenate([bags[i] for i in chosen])
            starts = np.cumsum([0, *[len(bags[i]) for i in chosen[:-1]]])
            p, weight, content, gate, sizes = model.forward(x, starts)
            error = np.repeat((p - labels[chosen]) / len(chosen), sizes)
            # Through the weighted sum, then through the softmax of each document.
            value = x @ model.output
            centred = value - np.repeat(np.add.reduceat(weight * value, starts), sizes)
            energy = error * weight * centred
            mixed = energy[:, None] * model.attention
            slopes = {
                "content": x.T @ (mixed * gate * (1 - content**2)) + decay * model.content,
                "gate": x.T @ (mixed * content * gate * (1 - gate)) + decay * model.gate,
                "attention": (content * gate).T @ energy + decay * model.attention,
                "output": x.T @ (error * weight) + decay * model.output,
                "bias": error @ weight,
            }
            step += 1
            for n, slope in slopes.items():
                first[n] = 0.9 * first[n] + 0.1 * slope
                second[n] = 0.999 * second[n] + 0.001 * slope**2
                move = rate * (first[n] / (1 - 0.9**step)) / (np.sqrt(second[n] / (1 - 0.999**step)) + 1e-8)
                setattr(model, n, getattr(model, n) - move)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> AttentionModel:
    """Model from documents whose ``labels`` row has ``quality`` 0 or 1.

    Uses the ``max_documents`` labelled documents with the least hash of
    their id, with all their passages.  Without any labelled document every text scores one half.
    """
    chosen = F.broadcast(
        labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    )

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([encode_passages(t).tobytes() for t in texts])

    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "quality", encode("text").alias("bag"))
    rows = sorted(sample.collect())
    bags = [np.frombuffer(r["bag"], dtype=np.float32).reshape(-1, FEATURES) for r in rows]
    if not bags:
        return fit_attention([encode_passages(None)], np.zeros(1), epochs=0)
    return fit_attention(bags, np.array([r["quality"] for r in rows], dtype=float))


def quality_score(model: AttentionModel, text: str = "text") -> Column:
    """0 to 1, higher for texts likelier to be good; NULL counts as an empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            scores, bags, held = [np.zeros(0)], [], 0
            for text in texts:
                bags.append(encode_passages(text))
                held += len(bags[-1])
                if held >= SCORED_PASSAGES:
                    scores.append(model.score(bags))
                    bags, held = [], 0
            if bags:
                scores.append(model.score(bags))
            yield pd.Series(np.concatenate(scores))

    return score(text)
