"""Text quality: random-indexing word vectors, averaged per document, and a small network.

Each word has a sparse random vector drawn from its hash. A word's vector adds up the
random vectors of the words around it in the training texts, so words used alike lie close
together without any matrix being factored. A document is the mean of its word vectors; a
network with one hidden layer turns it into a probability, whose temperature is set on
labelled rows kept out of the training.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled rows the model is fitted on at most, and the longest text among them.
MAX_TRAINING_ROWS = 4000
MAX_TRAINING_CHARS = 200_000
MAX_TERMS = 20_000
DIMENSIONS = 64
HIDDEN = 32
_PIECE = 1 << 14


class Terms(dict[str, int]):
    """Row of each word's vector. A word outside the vocabulary stands under its shape."""

    def __missing__(self, word: str) -> int:
        return self.get(shape(word), 0)


def shape(word: str) -> str:
    """``^`` (upper case) or ``~``, then the last character if it is no letter or digit, else ``a``."""
    last = word[-1]
    return ("^" if word.isupper() else "~") + ("a" if last.isalnum() else last)


@dataclass
class QualityModel:
    terms: Terms
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def pooled(self, texts: list[str | None]) -> np.ndarray:
        """Mean word vector of each text, its length, and the share of words that repeat the one before."""
        out = np.zeros((len(texts), DIMENSIONS + 2), np.float32)
        for row, text in enumerate(texts):
            if words := (text or "").split():
                ids = np.fromiter(map(self.terms.__getitem__, words), np.int32, len(words))
                for part in np.array_split(ids, len(ids) // _PIECE + 1):
                    out[row, :DIMENSIONS] += self.vectors.take(part, axis=0).sum(axis=0) / len(ids)
                out[row, -1] = sum(map(eq, words, islice(words, 1, None))) / len(words)
        out[:, -2] = np.linalg.norm(out[:, :DIMENSIONS], axis=1)
        return out

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each pooled document."""
        return _sigmoid(_logits((pooled - self.centre) / self.scale, self.hidden, self.output)[1] / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _ones(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1), x.dtype)])


def _logits(x: np.ndarray, hidden: np.ndarray, output: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = np.tanh(_ones(x) @ hidden)
    return middle, _ones(middle) @ output


def _word_vectors(documents: list[list[int]], names: list[str], reach: int = 2) -> np.ndarray:
    """Sum of the random vectors of neighbouring terms, and the term's own, at length one."""
    own = np.zeros((len(names), DIMENSIONS), np.float32)
    for i, name in enumerate(names):
        rng = np.random.default_rng(xxhash.xxh64_intdigest(name.encode("utf-8", "replace")))
        places = rng.choice(DIMENSIONS, 8, replace=False)
        own[i, places] = np.repeat([1, -1], 4)
    near = np.zeros_like(own)
    for ids in (np.array(d, np.int64) for d in documents):
        for step in range(1, reach + 1):
            np.add.at(near, ids[step:], own[ids[:-step]])
            np.add.at(near, ids[:-step], own[ids[step:]])
    return _unit(_unit(own) + _unit(near))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _fit_network(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, epochs: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Hidden and output weights, by Adam on the log loss with a little weight decay."""
    weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1] + 1, HIDDEN)), rng.normal(0, HIDDEN**-0.5, HIDDEN + 1)]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
            middle, logit = _logits(x[rows], *weights)
            error = (_sigmoid(logit) - y[rows]) / len(rows)
            back = np.outer(error, weights[1][:-1]) * (1 - middle**2)
            step += 1
            for i, gradient in enumerate((_ones(x[rows]).T @ back, _ones(middle).T @ error)):
                gradient = gradient + 1e-4 * weights[i]
                means[i] = 0.9 * means[i] + 0.1 * gradient
                squares[i] = 0.999 * squares[i] + 0.001 * gradient**2
                weights[i] -= 0.003 * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8)
    return weights[0], weights[1]


def fit(texts: list[str | None], labels: list[int], seed: int = 11) -> QualityModel:
    """Fit on labelled texts; a fifth of them sets the temperature only."""
    split = [(t or "").split() for t in texts]
    counts = Counter(w for words in split for w in words)
    shapes = sorted({shape(w) for w in counts})
    names = ["", *shapes, *(w for w, n in counts.most_common(MAX_TERMS) if n > 2 and w not in shapes)]
    terms = Terms(zip(names, range(len(names)), strict=True))
    vectors = _word_vectors([[terms[w] for w in words] for words in split], names)
    inputs = DIMENSIONS + 2
    model = QualityModel(terms, vectors, np.zeros(inputs), np.ones(inputs), np.zeros((inputs + 1, HIDDEN)), np.zeros(HIDDEN + 1))
    y = np.array(labels, float)
    if len(y) == 0:
        return model
    pooled = model.pooled(texts)
    model.centre, model.scale = pooled.mean(0), pooled.std(0) + 1e-6
    x, rng = (pooled - model.centre) / model.scale, np.random.default_rng(seed)
    held = rng.random(len(y)) < 0.2 if len(y) >= 50 else np.zeros(len(y), bool)
    model.hidden, model.output = _fit_network(x[~held], y[~held], rng)
    if held.any():
        logit = _logits(x[held], model.hidden, model.output)[1]
        sign = np.where(y[held] == 1, 1, -1)
        model.temperature = float(min(np.geomspace(0.5, 8, 40), key=lambda t: np.logaddexp(0, -sign * logit / t).mean()))
    return model


def train(texts: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text", max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit on a seeded sample of at most ``max_rows`` labelled texts of at most ``MAX_TRAINING_CHARS``."""
    known = labels.where(F.col(label).isNotNull()).select(key, F.col(label).alias("label"))
    rows = texts.select(key, F.col(text).alias("text")).where(F.coalesce(F.length("text"), F.lit(0)) <= MAX_TRAINING_CHARS)
    chosen = known.orderBy(F.xxhash64(F.col(key), F.lit(7)), key, "label").limit(max_rows)
    sample = sorted(((r[key], r["text"] or "", r["label"]) for r in rows.join(chosen, key).collect()))
    return fit([t for _, t, _ in sample], [y for *_, y in sample])


def score(texts: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) for each row, from its whole text; null and empty texts count as having no words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"], "score": model.scores(model.pooled(list(batch["text"]))).astype(float)})

    rows = texts.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInPandas(run, "key long, score double").withColumnRenamed("key", key)


def keep(texts: DataFrame, model: QualityModel, threshold: float, text: str = "text") -> DataFrame:
    """The rows whose text scores at least ``threshold``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(model.pooled(batch.column(text).to_pylist()))
            yield batch.filter(pa.array(scores >= threshold))

    return texts.mapInArrow(run, texts.schema)
