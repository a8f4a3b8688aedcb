"""Toxicity scores from subword embeddings and a linear softmax, trained together.

A text is a bag of subwords: each distinct lower-cased word in angle brackets,
plus all its runs of three and four characters, hashed into a fixed number of buckets.
The vectors of the buckets are averaged over a stretch of ``STRETCH`` words and a linear
softmax turns the average into a probability.  Misspelt words share most of their runs with
the words they disguise, so they score alike without having been seen.

A text is as toxic as its most toxic stretch: in a long text an average over all words
would bury a few insults.  Labels are given for whole texts only.  Training therefore starts
with whole texts, and then twice picks each text's most toxic stretch and learns from those.

Vectors and softmax are fitted with numpy on a bounded sample of labelled
documents.  Scoring reads every word of every text.  As the softmax is linear,
a word's share of the score is one number, kept in a bounded cache per task.

NULL and empty texts have no subwords and get the score of the bias alone.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomline.llm.corpus import labelled_sample

BUCKETS = 1 << 17
RUN_LENGTHS = (3, 4)
STRETCH = 6
# Blank subwords added to every stretch, so that one odd word in a short text does not decide alone.
PADDING = 30
TEXT_PADDING = 500  # and to whole texts
ROUNDS = 2
SAMPLE_PER_CLASS = 2000
CACHED_WORDS = 400_000


def subword_ids(word: str) -> list[int]:
    """Buckets of a word and of its character runs."""
    marked = f"<{word}>"
    runs = [marked]
    for n in RUN_LENGTHS:
        runs += [marked[i : i + n] for i in range(len(marked) - n + 1) if n < len(marked)]
    return [crc32(run.encode("utf-8", "replace")) % BUCKETS for run in runs]


@dataclass
class ToxicityModel:
    """``bucket_logits``: what a subword adds to the logit of the toxic class; ``bias``: the rest."""

    bucket_logits: np.ndarray
    bias: float

    def word_logits(self) -> dict[str, complex]:
        """What each word adds to the logit, with its number of subwords as the imaginary part."""
        logits = self.bucket_logits

        class Words(dict):
            def __missing__(self, word: str) -> complex:
                ids = subword_ids(word)
                if len(self) >= CACHED_WORDS:
                    self.clear()
                self[word] = found = complex(logits[ids].sum(), len(ids))
                return found

        return Words()

    def strongest(self, text: str | None, cache: dict[str, complex]) -> tuple[float, list[str]]:
        """The logit and the words of the text's most toxic stretch."""
        words = text.lower().split() if text else []
        if not words:
            return self.bias, words
        sums = np.cumsum(np.fromiter(map(cache.__getitem__, words), complex, len(words)))
        ends = sums[STRETCH - 1 :].copy() if len(words) > STRETCH else sums[-1:].copy()
        ends[1:] -= sums[: len(ends) - 1]
        scores = ends.real / (ends.imag + PADDING)
        first = int(scores.argmax())
        return self.bias + float(scores[first]), words[first : first + STRETCH]

    def score(self, texts: pd.Series, cache: dict[str, complex]) -> np.ndarray:
        logits = np.array([self.strongest(text, cache)[0] for text in texts], float)
        return 1.0 / (1.0 + np.exp(-np.clip(logits, -500, 500)))


def train(rows: list[tuple[str, int]], rounds: int = ROUNDS) -> ToxicityModel:
    """Learn from whole texts, then in each round from their most toxic stretches under the last model.

    Clean texts keep the stretches of earlier rounds, which once looked toxic and are not.
    With no rows, or rows of one class only, the model gives every text the share of toxic rows.
    """
    model = fit_vectors(rows, TEXT_PADDING, epochs=5, common=0.01)
    clean: list[tuple[str, int]] = []
    for turn in range(1, rounds + 1):
        cache = model.word_logits()
        stretches = [(" ".join(model.strongest(text, cache)[1]), label) for text, label in rows]
        clean += [row for row in stretches if not row[1]]
        model = fit_vectors(clean + turn * [row for row in stretches if row[1]], PADDING)
    return model


def fit_vectors(
    rows: list[tuple[str, int]],
    padding: int,
    dim: int = 8,
    epochs: int = 12,
    batch: int = 64,
    rate: float = 0.3,
    common: float = 0.004,
    seed: int = 11,
) -> ToxicityModel:
    """Fit vectors and softmax by stochastic gradient descent with per-weight step sizes.

    Subwords in under a share ``common`` of the rows keep a zero vector: one
    seen in a few texts says which texts it was in, not whether they are toxic.

    With no rows, or rows of one class only, the model gives every text the share of toxic rows.
    """
    positive = sum(label for _, label in rows)
    if not rows or positive in (0, len(rows)):
        share = (positive + 1e-6) / (len(rows) + 2e-6) if rows else 1e-6
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    known: dict[str, array] = {}  # packed, as the driver holds one for each distinct word
    bags = []
    for text, _ in rows:
        ids = array("i")
        for word in set(text.lower().split()):
            if word not in known:
                known[word] = array("i", subword_ids(word))
            ids += known[word]
        found, counts = np.unique(np.array(ids, np.int32), return_counts=True)
        bags.append((found, (counts / (len(ids) + padding)).astype(np.float32)))
    del known
    spread = np.bincount(np.concatenate([ids for ids, _ in bags]), minlength=BUCKETS)
    kept = spread >= max(2, common * len(rows))
    if not kept.any():
        kept[:] = True
    bags = [(ids[kept[ids]], shares[kept[ids]]) for ids, shares in bags]
    labels = np.array([label for _, label in rows])
    rng = np.random.default_rng(seed)
    vectors = (rng.normal(0, 0.1, (BUCKETS, dim)) * kept[:, None]).astype(np.float32)
    softmax = rng.normal(0, 0.5, (dim, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    seen_vectors = np.full(BUCKETS, 1e-12, np.float32)
    seen_softmax = np.full((dim, 2), 1e-12, np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(len(rows))
        for start in range(0, len(order), batch):
            chosen = order[start : start + batch]
            sizes = [len(bags[i][0]) for i in chosen]
            ids = np.concatenate([bags[i][0] for i in chosen])
            weights = np.concatenate([bags[i][1] for i in chosen])
            owner = np.repeat(np.arange(len(chosen)), sizes)
            edges = np.searchsorted(owner, np.arange(len(chosen)))
            filled = np.array(sizes) > 0
            means = np.zeros((len(chosen), dim), np.float32)
            if filled.any():
                means[filled] = np.add.reduceat(vectors[ids] * weights[:, None], edges[filled])
            logits = means @ softmax + bias
            logits -= logits.max(1, keepdims=True)
            error = np.exp(logits)
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            pull = error @ softmax.T
            slope = means.T @ error
            seen_softmax += slope**2
            softmax -= step * slope / np.sqrt(seen_softmax)
            bias -= 0.02 * step * error.mean(0)
            touched, place = np.unique(ids, return_inverse=True)
            moves = np.stack(
                [np.bincount(place, weights * pull[owner, k], len(touched)) for k in range(dim)], 1
            ).astype(np.float32)
            seen_vectors[touched] += (moves**2).mean(1)
            vectors[touched] -= step * moves / np.sqrt(seen_vectors[touched])[:, None]
    contrast = softmax[:, 1] - softmax[:, 0]
    return ToxicityModel((vectors @ contrast).astype(np.float32), float(bias[1] - bias[0]))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, fold: Column | None = None, rows_per_class: int = SAMPLE_PER_CLASS
) -> ToxicityModel:
    """Train on at most ``rows_per_class`` documents of each class where ``fold`` holds.

    The bias is then set for the share of toxic documents among all labelled ones.
    """
    rows, shift = labelled_sample(docs, labels, "toxic", F.lit(True) if fold is None else fold, rows_per_class)
    model = train(rows)
    model.bias += shift
    return model


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The probability, from 0 to 1, that the whole text is toxic."""

    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache = model.word_logits()
        for texts in batches:
            yield pd.Series(model.score(texts, cache))

    return F.pandas_udf(scored, "double")(text)
