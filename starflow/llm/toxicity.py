"""Toxic sentences found from document labels by multiple-instance learning.

Every sentence gets a probability from its words; a document is toxic when any sentence is
(noisy-or), so labels of whole documents are enough to learn which sentences offend.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starflow.llm.training import labelled_texts
from starflow.llm.wordstream import SpanHashes, byte_values, steps, stream, words

SLOTS = 1 << 18
#: A word is read as a whole and by its first letters, which catches inflected forms.
PREFIX_BYTES = (4, 5, 6)
SENTENCE_WORDS = 40
#: Standard errors by which a feature's share of toxic texts must differ from that of clean ones.
MIN_DEVIATION = 4.0
RESULT = "struct<score:double,sentences:array<struct<first_word:int,words:int,score:double>>>"


def sentences(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature slots (words x features), first word of each sentence, its text number, and its
    place among the words of that text.

    A sentence ends with a word that ends in ``.``, ``!`` or ``?``, or after 40 words.
    """
    data = stream(texts)
    start, end, text = words(data)
    if not len(start):
        return np.empty((0, 1 + len(PREFIX_BYTES)), np.int64), *[np.empty(0, np.int64)] * 3
    closing = np.isin(data[end - 1], np.frombuffer(b".!?", np.uint8))
    for _ in range(3):
        trim = (end - start > 1) & np.isin(data[end - 1], np.frombuffer(b".,;:!?\"')", np.uint8))
        end = end - trim
    opens = np.ones(len(start), bool)
    opens[1:] = closing[:-1] | (text[1:] != text[:-1])
    run = np.flatnonzero(opens)
    place = np.arange(len(start)) - np.repeat(run, np.diff(np.append(run, len(start))))
    first = np.flatnonzero(place % SENTENCE_WORDS == 0)
    spans = SpanHashes(data)
    kinds = [spans(start, end), *(spans(start, np.minimum(start + k, end)) + np.uint64(k) for k in PREFIX_BYTES)]
    slots = np.stack([(k % np.uint64(SLOTS)).astype(np.int64) for k in kinds], axis=1)
    text_start = np.searchsorted(text, text[first])
    return slots, first, text[first], first - text_start


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * z))


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def sentence_scores(self, slots: np.ndarray, first: np.ndarray) -> np.ndarray:
        if not len(first):
            return np.empty(0)
        return _sigmoid(np.add.reduceat(self.weights[slots].sum(axis=1), first) + self.bias)


def noisy_or(p: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Chance that at least one sentence of each of ``n`` texts offends; 0 without sentences."""
    return -np.expm1(np.bincount(text, np.log1p(-np.minimum(p, 1 - 1e-12)), n))


def fit(slots: np.ndarray, first: np.ndarray, text: np.ndarray, label: np.ndarray, weight: np.ndarray,
        rounds: int = 300, rate: float = 0.05, decay: float = 2e-6) -> ToxicityModel:
    """Minimise the weighted log loss of the noisy-or with Adam.

    Only features found in clearly different shares of toxic and clean texts get a weight, so that
    words which happen to stand in one text are not learned by heart.
    """
    sentence = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(slots))))
    pairs = np.unique(text[sentence][:, None] * SLOTS + slots)
    toxic = label[pairs // SLOTS] > 0.5
    with_toxic, with_clean = (np.bincount(pairs[k] % SLOTS, minlength=SLOTS) for k in (toxic, ~toxic))
    n_toxic, n_clean = max((label > 0.5).sum(), 1), max((label <= 0.5).sum(), 1)
    share = (with_toxic + with_clean + 1) / (len(label) + 2)
    spread = np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_clean))
    common = np.abs(with_toxic / n_toxic - with_clean / n_clean) > MIN_DEVIATION * spread
    feature = (np.cumsum(common) - 1)
    used = common[slots]
    column, row = feature[slots[used]], np.broadcast_to(sentence[:, None], slots.shape)[used]
    size = int(common.sum())
    theta, bias, weight = np.zeros(size), -5.0, weight / weight.sum()
    mean, square, bias_mean, bias_square = np.zeros(size), np.zeros(size), 0.0, 0.0
    for step in range(1, rounds + 1):
        p = _sigmoid(np.bincount(row, theta[column], len(first)) + bias)
        risk = np.maximum(np.bincount(text, -np.log1p(-np.minimum(p, 1 - 1e-12)), len(label)), 1e-9)
        pull = weight * np.where(label > 0.5, -1 / np.expm1(np.minimum(risk, 50)), 1.0)
        dz = p * pull[text]
        slope = np.bincount(column, dz[row], size) + decay * np.sign(theta)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
        bias_mean, bias_square = 0.9 * bias_mean + 0.1 * dz.sum(), 0.99 * bias_square + 0.01 * dz.sum()**2
        bias -= rate * bias_mean / (1 - 0.9**step) / (np.sqrt(bias_square / (1 - 0.99**step)) + 1e-7)
    weights = np.zeros(SLOTS)
    weights[common] = theta
    return ToxicityModel(weights, bias)


def train(docs: DataFrame, labels: DataFrame, text: str, label: str, key: str, per_class: int = 2000) -> ToxicityModel:
    """Learn from about ``per_class`` texts of each label (0 or 1; others are ignored).
    ``docs`` holds ``key`` and ``text``, ``labels`` holds ``key`` and ``label``.

    Texts of the sample come to the driver as feature slots. Without toxic examples nothing scores
    as toxic.
    """
    @arrow_udf("struct<slots:array<int>,first:array<int>>")
    def encode(texts: pa.Array) -> pa.Array:
        all_slots, all_first = [], []
        for one in byte_values(texts):
            slots, first, _, _ = sentences([one])
            all_slots.append(slots.astype(np.int32).ravel())
            all_first.append(first.astype(np.int32))
        kind = pa.list_(pa.int32())
        return pa.StructArray.from_arrays([pa.array(all_slots, kind), pa.array(all_first, kind)], ["slots", "first"])

    sample = labelled_texts(docs, labels, text, label, key, per_class)
    rows = sample.select(F.col(label).cast("double").alias("y"), "_weight", encode(F.col(text)).alias("x"))
    table = rows.select("y", "_weight", "x.slots", "x.first").toArrow()
    label_of, width = table[0].to_numpy(), 1 + len(PREFIX_BYTES)
    if not (label_of > 0.5).any():
        return ToxicityModel(np.zeros(SLOTS), -20.0)
    slots, first = table[2].combine_chunks(), table[3].combine_chunks()
    n_words = np.diff(slots.offsets.to_numpy()) // width
    bag = np.repeat(np.arange(len(first)), np.diff(first.offsets.to_numpy()))
    starts = first.values.to_numpy() + (np.cumsum(n_words) - n_words)[bag]
    return fit(slots.values.to_numpy().reshape(-1, width).astype(np.int64), starts, bag, label_of, table[1].to_numpy())


def score(text: Column, model: ToxicityModel, sentence_threshold: float = 0.5) -> Column:
    """A struct (score, sentences) for each whole text.

    ``score`` is the noisy-or over all sentences, 0 for null texts and texts without words.
    ``sentences`` locates those at or over ``sentence_threshold`` by first word and word count.
    """
    @arrow_udf(RESULT)
    def of_texts(texts: pa.Array) -> pa.Array:
        scores, offending = [np.empty(0)], []
        for part in steps(byte_values(texts)):
            slots, first, owner, place = sentences(part)
            p = model.sentence_scores(slots, first)
            scores.append(noisy_or(p, owner, len(part)))
            length = np.diff(np.append(first, len(slots)))
            found = [[] for _ in part]
            for i in np.flatnonzero(p >= sentence_threshold):
                found[owner[i]].append({"first_word": int(place[i]), "words": int(length[i]), "score": float(p[i])})
            offending.extend(found)
        kind = pa.list_(pa.struct([("first_word", pa.int32()), ("words", pa.int32()), ("score", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.array(offending, kind)],
                                          ["score", "sentences"])

    return of_texts(text)
