"""Toxic texts: a bidirectional gated recurrent network with attention over words and their characters.

A word's input is the sum of an embedding of its own and of embeddings of its character
runs, so words never seen still resemble those they are built like. Texts are read in
windows of ``WINDOW`` words that overlap by half. In each window one recurrent layer runs
forwards and one backwards, attention pools their states, and a logistic unit scores the
window. A text is as toxic as its worst window; a last logistic unit turns that window's
score and the number of windows into the text's probability.

Labels are for whole texts. Training therefore starts with all windows of a toxic text as
toxic and then keeps only those that the network itself finds about as toxic as the worst.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Toxic rows that the model is fitted on at most (and twice as many others), and the longest text among them.
MAX_TRAINING_ROWS = 1000
MAX_TRAINING_CHARS = 3000
WINDOW, STRIDE = 32, 16
EMBEDDING, HIDDEN = 16, 12
#: Windows of a toxic text that keep its label: those whose logit is this close to the worst.
TOXIC_MARGIN = 1.5
MAX_WORDS, CHARACTER_RUNS = 4000, 1 << 14
#: Training texts that must hold a word or character run for it to have an embedding.
MIN_TEXTS = 6
#: Share of embeddings left out at random in training.
DROPPED = 0.5
#: How strongly the calibration is held to the worst window's own logit.
PULL = np.array([5.0, 5.0, 0.1])
#: Words whose network input a worker keeps.
CACHED_WORDS = 200_000
#: Longest word read at once, and how far the pieces of a longer one overlap.
PIECE, OVERLAP = 12, 8
#: Lengths of the character runs taken from every place of a word, its marked ends included.
RUN_LENGTHS = (4, 6)
_WIDTH = 1 + sum(PIECE + 3 - n for n in RUN_LENGTHS)
_BREAK = re.compile(r"[\W_]+")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    words: dict[str, int]
    weights: dict[str, np.ndarray]
    #: Embeddings in use; those of what too few training texts hold stay out.
    live: np.ndarray = field(default_factory=lambda: np.ones(MAX_WORDS + 1 + CHARACTER_RUNS, bool))
    calibration: np.ndarray = field(default_factory=lambda: np.array([1.0, 0.0, 0.0]))

    def features(self, word: str) -> list[int]:
        """Rows of the embeddings that a word adds up: its own, and one for each character run."""
        marked = f"<{word}>"
        runs = [marked[i : i + n].encode("utf-8", "replace") for n in RUN_LENGTHS for i in range(len(marked) - n + 1)]
        rows = [self.words.get(word, 0), *(MAX_WORDS + 1 + zlib.crc32(run) % CHARACTER_RUNS for run in runs)]
        return rows + [0] * (_WIDTH - len(rows))

    def rows(self, words: Iterable[str]) -> np.ndarray:
        """Features of each word, 0 (an embedding of zeros) in place of those not in use."""
        rows = np.array([self.features(word) for word in words])
        return np.where(self.live[rows], rows, 0)


def read_words(text: str | None) -> list[str]:
    """Every letter and digit of a text, in lower case, in words of at most ``PIECE`` characters.

    Punctuation parts words. A longer word, or a sentence in a script without spaces, is read in
    pieces that overlap, so that no part of it goes unseen.
    """
    words = _BREAK.sub(" ", (text or "").lower()).split()
    if all(len(w) <= PIECE for w in words):
        return words
    step = PIECE - OVERLAP
    return [w[i : i + PIECE] for w in words for i in range(0, max(1, len(w) - OVERLAP), step)]


def windows(n_words: int) -> np.ndarray:
    """First words of the windows that cover a text; a text without words has one, empty."""
    return np.arange(0, max(1, n_words - STRIDE), STRIDE)


def _run(inputs: np.ndarray, recurrent: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
    """Gated recurrent states [step, window, HIDDEN] and what the way back needs."""
    h = np.zeros((inputs.shape[1], HIDDEN), np.float32)
    states, saved = np.empty((len(inputs), *h.shape), np.float32), []
    for t, x in enumerate(inputs):
        gates = _sigmoid(x[:, : 2 * HIDDEN] + h @ recurrent[:, : 2 * HIDDEN])
        update, reset = gates[:, :HIDDEN] * mask[t], gates[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN :] + (reset * h) @ recurrent[:, 2 * HIDDEN :])
        saved.append((h, update, reset, new))
        h = h + update * (new - h)
        states[t] = h
    return states, saved


def _run_back(grad: np.ndarray, saved: list, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and of the recurrent weights."""
    d_inputs = np.empty((len(grad), grad.shape[1], 3 * HIDDEN), np.float32)
    d_recurrent, dh = np.zeros_like(recurrent), np.zeros_like(grad[0])
    for t in reversed(range(len(grad))):
        h, update, reset, new = saved[t]
        dh = dh + grad[t]
        d_new = dh * update * (1 - new**2)
        d_reset_h = d_new @ recurrent[:, 2 * HIDDEN :].T
        d_gates = np.hstack([dh * (new - h) * update * (1 - update), d_reset_h * h * reset * (1 - reset)])
        d_recurrent[:, : 2 * HIDDEN] += h.T @ d_gates
        d_recurrent[:, 2 * HIDDEN :] += (reset * h).T @ d_new
        d_inputs[t, :, : 2 * HIDDEN], d_inputs[t, :, 2 * HIDDEN :] = d_gates, d_new
        dh = dh * (1 - update) + d_reset_h * reset + d_gates @ recurrent[:, : 2 * HIDDEN].T
    return d_inputs, d_recurrent


def _forward(inputs: np.ndarray, mask: np.ndarray, w: dict[str, np.ndarray]) -> tuple[np.ndarray, tuple]:
    """Logit of each window; inputs [step, window, 6 * HIDDEN], mask [step, window, 1]."""
    ahead, saved_ahead = _run(inputs[..., : 3 * HIDDEN], w["ahead"], mask)
    back, saved_back = _run(inputs[::-1, :, 3 * HIDDEN :], w["back"], mask[::-1])
    states = np.concatenate([ahead, back[::-1]], axis=2)
    focus = np.exp(np.clip(states @ w["attention"], -30, 30)) * mask[..., 0]
    focus /= focus.sum(axis=0) + 1e-9
    pooled = np.einsum("tb,tbh->bh", focus, states)
    return pooled @ w["out"][:-1] + w["out"][-1], (states, focus, pooled, saved_ahead, saved_back)


def _gradients(error: np.ndarray, kept: tuple, w: dict[str, np.ndarray]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    states, focus, pooled, saved_ahead, saved_back = kept
    d_pooled = np.outer(error, w["out"][:-1]).astype(np.float32)
    d_focus = focus * (states @ w["out"][:-1] * error - (d_pooled * pooled).sum(axis=1))
    d_states = focus[..., None] * d_pooled + d_focus[..., None] * w["attention"]
    d_ahead, g_ahead = _run_back(d_states[..., :HIDDEN], saved_ahead, w["ahead"])
    d_back, g_back = _run_back(d_states[::-1, :, HIDDEN:], saved_back, w["back"])
    own = {
        "ahead": g_ahead,
        "back": g_back,
        "attention": np.einsum("tb,tbh->h", d_focus, states),
        "out": np.append(pooled.T @ error, error.sum()),
    }
    return np.concatenate([d_ahead, d_back[::-1]], axis=2), own


def _sum_by(group: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of the rows of each group; groups are numbered from 0 without gaps."""
    order = np.argsort(group, kind="stable")
    return np.add.reduceat(rows[order], np.searchsorted(group[order], np.arange(group.max() + 1)), axis=0)


def _train_windows(feats: np.ndarray, ids: np.ndarray, labels: np.ndarray, w: dict[str, np.ndarray], state: dict, rng: np.random.Generator) -> None:
    """One pass of Adam over windows of word numbers (-1: no word); feats has each word's embedding rows."""
    for rows in np.array_split(rng.permutation(len(ids)), max(1, len(ids) // 128)):
        at = ids[rows].T
        mask = (at >= 0).astype(np.float32)[..., None]
        words, place = np.unique(at, return_inverse=True)
        rows_in = feats[words]
        rows_in = np.where(rng.random(rows_in.shape) < DROPPED, 0, rows_in)  # so that no single feature decides
        x = w["embeddings"][rows_in].sum(axis=1)[place.reshape(at.shape)]
        logit, kept = _forward(x @ w["input"][:-1] + w["input"][-1], mask, w)
        error = ((_sigmoid(logit) - labels[rows]) / len(rows)).astype(np.float32)
        d_inputs, grads = _gradients(error, kept, w)
        d_inputs *= mask
        flat = d_inputs.reshape(-1, 6 * HIDDEN)
        grads["input"] = np.vstack([x.reshape(-1, EMBEDDING).T @ flat, flat.sum(axis=0)])
        d_words = _sum_by(place.reshape(-1), flat @ w["input"][:-1].T)
        used, places = np.unique(rows_in, return_inverse=True)
        d_used = _sum_by(places.reshape(-1), np.repeat(d_words, feats.shape[1], axis=0))
        state["step"] += 1
        for name, grad, rows_of in [*((n, g, slice(None)) for n, g in grads.items()), ("embeddings", d_used, used)]:
            mean, square = state[name]
            mean[rows_of] = 0.9 * mean[rows_of] + 0.1 * grad
            square[rows_of] = 0.99 * square[rows_of] + 0.01 * grad**2
            fix = np.sqrt(1 - 0.99 ** state["step"]) / (1 - 0.9 ** state["step"])
            w[name][rows_of] -= 0.01 * fix * mean[rows_of] / (np.sqrt(square[rows_of]) + 1e-8)
        w["embeddings"][0] = 0


def fit(texts: list[str | None], labels: list[int], rate: float | None = None, seed: int = 5, rounds: int = 6) -> ToxicityModel:
    """Fit on labelled texts (1: toxic); ``rate`` is the share of toxic texts where these come from."""
    rng = np.random.default_rng(seed)
    split = [read_words(t) for t in texts]
    counts = Counter(w for words in split for w in set(words))
    common = [w for w, n in counts.most_common(MAX_WORDS) if n >= MIN_TEXTS]
    model = ToxicityModel({w: i + 1 for i, w in enumerate(common)}, {})
    shapes = {"embeddings": (MAX_WORDS + 1 + CHARACTER_RUNS, EMBEDDING), "input": (EMBEDDING + 1, 6 * HIDDEN), "ahead": (HIDDEN, 3 * HIDDEN), "back": (HIDDEN, 3 * HIDDEN), "attention": (2 * HIDDEN,), "out": (2 * HIDDEN + 1,)}
    w = model.weights = {n: rng.normal(0, 0.1 if n == "embeddings" else s[0] ** -0.5, s).astype(np.float32) for n, s in shapes.items()}
    if not texts:
        return model
    number = {word: i for i, word in enumerate(sorted({x for words in split for x in words}))}
    feats = model.rows([*number, ""])
    held = np.zeros(len(model.live), np.int64)
    for words in split:
        held[np.unique(feats[[number[x] for x in words]])] += 1
    model.live = held >= MIN_TEXTS
    model.live[0] = False
    feats = np.where(model.live[feats], feats, 0)
    w["embeddings"][0] = 0
    ids, owner = [], []
    for doc, words in enumerate(split):
        numbers = np.array([number[x] for x in words] + [-1] * WINDOW)
        for start in windows(len(words)):
            ids.append(numbers[start : start + WINDOW])
            owner.append(doc)
    ids, owner, y = np.array(ids), np.array(owner), np.array(labels, np.float32)
    fitted = rng.random(len(y)) >= 0.2 if len(y) >= 50 else np.ones(len(y), bool)  # the others calibrate
    state = {n: (np.zeros_like(v), np.zeros_like(v)) for n, v in w.items()} | {"step": 0}
    chosen = fitted[owner]
    for turn in range(rounds):
        _train_windows(feats, ids[chosen], y[owner[chosen]], w, state, rng)
        if turn:
            logits = _window_logits(ids, _inputs(feats, w), w)
            worst = np.full(len(y), -np.inf)
            np.maximum.at(worst, owner, logits)
            chosen = fitted[owner] & ((y[owner] == 0) | (logits >= worst[owner] - TOXIC_MARGIN))
    apart = ~fitted if len(set(y[~fitted])) > 1 else fitted
    model.calibration = _calibrate(worst[apart], np.bincount(owner)[apart], y[apart])
    if rate and 0 < y.mean() < 1:
        model.calibration[2] += np.log(rate / (1 - rate)) - np.log(y.mean() / (1 - y.mean()))
    return model


def _inputs(feats: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    return w["embeddings"][feats].sum(axis=1) @ w["input"][:-1] + w["input"][-1]


def _window_logits(ids: np.ndarray, inputs: np.ndarray, w: dict[str, np.ndarray], at_once: int = 1024) -> np.ndarray:
    """Logits of windows of word numbers, -1 where a window has no word."""
    parts = [_forward(inputs[part.T], (part.T >= 0).astype(np.float32)[..., None], w)[0] for part in np.array_split(ids, len(ids) // at_once + 1)]
    return np.concatenate(parts)


def _calibrate(worst: np.ndarray, n_windows: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression of the label on the worst logit and the log of the number of windows.

    Weights are held near (1, 0, 0), which keeps them finite where the scores part the labels.
    """
    x, start = np.column_stack([worst, np.log(n_windows), np.ones(len(y))]), np.array([1.0, 0.0, 0.0])

    def loss(weights: np.ndarray) -> float:
        logit = x @ weights
        return float((np.logaddexp(0, logit) - y * logit).sum() + ((weights - start) ** 2 @ PULL) / 2)

    weights = start
    for _ in range(30):
        p = _sigmoid(x @ weights)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(PULL), x.T @ (p - y) + PULL * (weights - start))
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights - step
    return weights


class Scorer:
    """Scores whole texts; keeps the network inputs of up to ``CACHED_WORDS`` words."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model, self.number = model, {}
        self.inputs = np.zeros((0, 6 * HIDDEN), np.float32)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        split = [read_words(t) for t in texts]
        new = set().union(*split).difference(self.number)
        if len(self.number) + len(new) > CACHED_WORDS:
            self.number, self.inputs = {}, self.inputs[:0]
            new = set().union(*split)
        if new:
            self.number.update(zip(new, range(len(self.inputs), len(self.inputs) + len(new)), strict=True))
            feats = self.model.rows(new)
            self.inputs = np.vstack([self.inputs, _inputs(feats, self.model.weights).astype(np.float32)])
        worst, counts = np.empty(len(texts)), np.empty(len(texts))
        ids, owner = [], []
        for doc, words in enumerate(split):
            numbers = np.full(max(len(words), STRIDE) + WINDOW, -1, np.int32)
            numbers[: len(words)] = np.fromiter(map(self.number.__getitem__, words), np.int32, len(words))
            starts = windows(len(words))
            ids.append(np.lib.stride_tricks.sliding_window_view(numbers, WINDOW)[starts])
            owner.append(len(starts))
        inputs = self.inputs if len(self.inputs) else np.zeros((1, 6 * HIDDEN), np.float32)
        logits = _window_logits(np.concatenate(ids), inputs, self.model.weights)
        counts = np.array(owner)
        worst = np.maximum.reduceat(logits, np.concatenate([[0], np.cumsum(counts)[:-1]]))
        return _sigmoid(np.column_stack([worst, np.log(counts), np.ones(len(counts))]) @ self.model.calibration)


def train(texts: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text", max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit on a seeded sample of texts of at most ``MAX_TRAINING_CHARS``: up to ``max_rows`` toxic ones and twice as many others.

    The sample is drawn from keys and labels alone; only the texts drawn are gathered.
    """
    short = texts.where(F.length(text) <= MAX_TRAINING_CHARS).select(key)
    known = labels.select(key, F.col(label).alias("label")).join(short, key)
    rate = known.agg(F.avg(F.col("label").cast("double"))).first()[0]
    order = F.xxhash64(F.col(key), F.lit(3))
    drawn = [known.where(F.col("label") == value).orderBy(order, key).limit(max_rows * (2 - value)) for value in (0, 1)]
    found = texts.select(key, F.col(text).alias("text")).join(F.broadcast(drawn[0].union(drawn[1])), key)
    sample = sorted((r[key], r["text"] or "", r["label"]) for r in found.where(F.length("text") <= MAX_TRAINING_CHARS).collect())
    return fit([t for _, t, _ in sample], [y for *_, y in sample], rate if rate and rate < 1 else None)


def score(texts: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) for each row, from all windows of its text.

    Null and empty texts have one empty window, repeated rows are scored each, and other
    columns, whatever their names, play no part. An empty table has no scores.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(model)
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.iloc[start : start + 200]
                yield pd.DataFrame({"key": part["key"], "score": scorer.scores(list(part["text"]))})

    rows = texts.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInPandas(run, "key long, score double").withColumnRenamed("key", key)
