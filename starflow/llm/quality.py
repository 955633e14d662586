"""Document quality by attention-based multiple-instance learning.

A text is a bag of passages. Each passage is encoded by how it is written (letters, capitals,
symbols, repeated words and the like), gated attention weighs the passages, and a logistic layer
scores the weighted sum. Encoder, attention and score are learned together from document labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starflow.llm.training import labelled_texts
from starflow.llm.wordstream import END, SPACE, SpanHashes, byte_values, steps, stream, words

PASSAGE_WORDS = 50
HIDDEN = 12

_SYMBOLS = b"!|*#$%&@=<>{}[]_~^\\/+"
_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",;:", b"!?",
            _SYMBOLS, b"|", b"'\"()-", bytes(range(0x80, 0x100))]
_CLASS_OF = np.full(256, len(_CLASSES), np.int64)
for _i, _bytes in enumerate(_CLASSES):
    _CLASS_OF[list(_bytes)] = _i
WIDTH = len(_CLASSES) + 1 + 6


def passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of all passages and the text number of each; a text without words has one
    passage of zeros."""
    data = stream(texts, lower=False)
    start, end, text = words(data)
    per_text = np.bincount(text, minlength=len(texts))
    bags = np.maximum(-(-per_text // PASSAGE_WORDS), 1)
    first_bag = np.cumsum(bags) - bags
    place = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    bag = first_bag[text] + place // PASSAGE_WORDS
    n = int(bags.sum())
    size = np.maximum(np.bincount(bag, minlength=n), 1)

    of_word = np.zeros(len(data), np.int64)
    of_word[start] = 1
    byte_bag = bag[np.maximum(np.cumsum(of_word) - 1, 0)] if len(bag) else np.zeros(len(data), np.int64)
    inside = (data != SPACE) & (data != END)
    kinds = np.bincount(byte_bag[inside] * WIDTH + _CLASS_OF[data[inside]], minlength=n * WIDTH)
    x = kinds.reshape(n, WIDTH).astype(np.float64)
    length = np.maximum(x.sum(axis=1), 1)
    x = np.sqrt(x / length[:, None])

    hashes = SpanHashes(data)(start, end)
    order = np.lexsort((hashes, bag))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (bag[order][1:] != bag[order][:-1])
    repeats = np.zeros(len(bag))
    repeats[1:] = (hashes[1:] == hashes[:-1]) & (bag[1:] == bag[:-1])
    symbol_end = np.isin(data[end - 1], np.frombuffer(_SYMBOLS, np.uint8))
    k = len(_CLASSES) + 1
    x[:, k] = np.bincount(bag[order], fresh, n) / size
    x[:, k + 1] = np.bincount(bag, repeats, n) / size
    x[:, k + 2] = np.bincount(bag, symbol_end, n) / size
    x[:, k + 3] = np.minimum(length / size / 10, 3)
    x[:, k + 4] = np.bincount(bag, end - start == 1, n) / size
    x[:, k + 5] = size / PASSAGE_WORDS
    return x, np.repeat(np.arange(len(texts)), bags)


@dataclass
class QualityModel:
    """Learned arrays: centre and spread of the features, then encoder (w, b), attention
    (v, u, a) and score (c, d)."""

    scale: tuple[np.ndarray, np.ndarray]
    parts: list[np.ndarray]

    def score(self, x: np.ndarray, bag: np.ndarray, n: int) -> np.ndarray:
        """Probability of label 1 for each of ``n`` bags of passage rows ``x``."""
        return _forward(self.parts, (x - self.scale[0]) / self.scale[1], bag, n)[-1]


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * z))


def _by_bag(values: np.ndarray, bag: np.ndarray, n: int) -> np.ndarray:
    """Sums of rows per bag; rows of a bag stand together and no bag is empty."""
    return np.add.reduceat(values, np.searchsorted(bag, np.arange(n)), axis=0)


def _forward(parts: list[np.ndarray], x: np.ndarray, bag: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    w, b, v, u, a, c, d = parts
    h = np.tanh(x @ w + b)
    t, g = np.tanh(h @ v), _sigmoid(h @ u)
    raw = np.exp(np.clip((t * g) @ a, -30, 30))
    attention = raw / _by_bag(raw, bag, n)[bag]
    z = _by_bag(attention[:, None] * h, bag, n)
    return h, t, g, attention, z, _sigmoid(z @ c + d[0])


def fit(x: np.ndarray, bag: np.ndarray, label: np.ndarray, weight: np.ndarray,
        rounds: int = 400, rate: float = 0.02, decay: float = 1e-4, seed: int = 1) -> QualityModel:
    """Minimise the weighted log loss of the document labels with Adam."""
    scale = x.mean(axis=0), x.std(axis=0) + 0.05
    x, n = (x - scale[0]) / scale[1], len(label)
    rng = np.random.default_rng(seed)
    shapes = [(WIDTH, HIDDEN), (HIDDEN,), (HIDDEN, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN,), (HIDDEN,), (1,)]
    parts = [rng.normal(0, 0.3, s) if len(s) == 2 else rng.normal(0, 0.1, s) for s in shapes]
    mean, square = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
    weight = weight / weight.sum()
    for step in range(1, rounds + 1):
        w, b, v, u, a, c, d = parts
        h, t, g, attention, z, p = _forward(parts, x, bag, n)
        error = (p - label) * weight
        dz = error[:, None] * c
        dattention = (h * dz[bag]).sum(axis=1)
        draw = attention * (dattention - _by_bag(attention * dattention, bag, n)[bag])
        dgate = draw[:, None] * a
        dt, dg = dgate * g * (1 - t * t), dgate * t * g * (1 - g)
        dh = (attention[:, None] * dz[bag] + dt @ v.T + dg @ u.T) * (1 - h * h)
        slopes = [x.T @ dh, dh.sum(axis=0), h.T @ dt, h.T @ dg, (t * g).T @ draw, z.T @ error, error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            slope = slope + decay * parts[i]
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.99 * square[i] + 0.01 * slope**2
            parts[i] = parts[i] - rate * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-9)
    return QualityModel(scale, parts)


def train(docs: DataFrame, labels: DataFrame, text: str, label: str, key: str, per_class: int = 2000) -> QualityModel:
    """Learn from about ``per_class`` texts of each label (0 or 1; others are ignored).
    ``docs`` holds ``key`` and ``text``, ``labels`` holds ``key`` and ``label``.

    Spark tasks encode every passage of the sampled texts and the driver fits them. With a single label, or none, every text
    scores close to that label, or 0.5.
    """
    @arrow_udf("array<float>")
    def encode(texts: pa.Array) -> pa.Array:
        rows = []
        for part in steps(byte_values(texts)):
            x, bag = passages(part)
            rows += [own.astype(np.float32).ravel() for own in np.split(x, np.searchsorted(bag, np.arange(1, len(part))))]
        return pa.array(rows, type=pa.list_(pa.float32()))

    sample = labelled_texts(docs, labels, text, label, key, per_class)
    rows = sample.select(F.col(label).cast("double"), "_weight", encode(F.col(text)).alias("x")).toArrow()
    if not rows.num_rows:
        return QualityModel((np.zeros(WIDTH), np.ones(WIDTH)), [np.zeros(s) for s in (
            (WIDTH, HIDDEN), HIDDEN, (HIDDEN, HIDDEN), (HIDDEN, HIDDEN), HIDDEN, HIDDEN, 1)])
    bags = rows[2].combine_chunks()
    x = bags.values.to_numpy().astype(np.float64).reshape(-1, WIDTH)
    bag = np.repeat(np.arange(len(bags)), np.diff(bags.offsets.to_numpy()) // WIDTH)
    return fit(x, bag, rows[0].to_numpy(), rows[1].to_numpy())


def score(text: Column, model: QualityModel) -> Column:
    """Quality of each whole text from 0 to 1; null counts as an empty text."""
    @arrow_udf("double")
    def of_texts(texts: pa.Array) -> pa.Array:
        found = [np.empty(0)]
        for part in steps(byte_values(texts)):
            x, bag = passages(part)
            found.append(model.score(x, bag, len(part)))
        return pa.array(np.concatenate(found))

    return of_texts(text)
