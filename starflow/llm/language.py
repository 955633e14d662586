"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1. One linear classifier per code position reads hashed
byte n-grams and predicts that position; the language whose codeword loses least over all
positions wins. A small lead over the runner-up flags the text as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starflow.llm.training import sample_per_class
from starflow.llm.wordstream import END, SpanHashes, byte_values, steps, stream

UNDETERMINED = "und"
FEATURES = 2048
GRAMS = (2, 3)
RESULT = "struct<language:string,score:double,ambiguous:boolean>"


def features(texts: list[bytes]) -> np.ndarray:
    """One unit-length row per text: square roots of its hashed byte n-gram counts. Digits and
    ASCII punctuation count as spaces."""
    data = stream([t.translate(_LETTERS) for t in texts])
    text = np.cumsum(data == END) - (data == END)
    spans, at = SpanHashes(data), np.arange(len(data))
    counts = np.zeros(len(texts) * FEATURES)
    for n in GRAMS:
        start = at[: max(len(data) - n + 1, 0)]
        start = start[text[start] == text[start + n - 1]]
        slot = (spans(start, start + n) % np.uint64(FEATURES)).astype(np.int64)
        counts += np.bincount(text[start] * FEATURES + slot, minlength=len(counts))
    rows = np.sqrt(counts.reshape(len(texts), FEATURES))
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


_LETTERS = bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in range(256))


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A +1/-1 codeword per language, far apart: the best of many seeded draws."""
    length = max(15, 4 * int(np.ceil(np.log2(max(languages, 2)))))
    rng, best, distance = np.random.default_rng(seed), None, -1
    for _ in range(300 if languages <= 64 else 5):
        code = rng.choice([-1.0, 1.0], size=(languages, length))
        apart = (length - code @ code.T) / 2 + np.eye(languages) * length
        if apart.min() > distance:
            best, distance = code, apart.min()
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[bytes], min_lead: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the chosen language, its score and the ambiguity flag of each text."""
        margins = features(texts) @ self.weights
        loss = np.exp(-2 * margins[:, None, :] * self.code[None, :, :]).sum(axis=2)
        share = np.exp(loss.min(axis=1, keepdims=True) - loss)
        share /= share.sum(axis=1, keepdims=True)
        ranked = np.sort(share, axis=1)
        lead = ranked[:, -1] - (ranked[:, -2] if share.shape[1] > 1 else 0)
        return loss.argmin(axis=1), ranked[:, -1], lead < min_lead


def train(labelled: DataFrame, text: str, language: str, key: str,
          per_language: int = 1000, ridge: float = 1.0) -> LanguageModel:
    """Learn from about ``per_language`` texts of each language, encoded by Spark tasks and fitted
    on the driver. Rows with a null language are ignored; without any labelled row the model
    knows no language and every text is undetermined."""
    @arrow_udf("array<float>")
    def encode(texts: pa.Array) -> pa.Array:
        rows = [r.astype(np.float32) for part in steps(byte_values(texts)) for r in features(part)]
        return pa.array(rows, type=pa.list_(pa.float32()))

    sample = sample_per_class(labelled.select(text, language, key), language, key, per_language)
    rows = sample.select(F.col(language), encode(F.col(text)).alias("x")).toArrow()
    names = sorted(set(rows[0].to_pylist()))
    if not names:
        return LanguageModel([], np.zeros((0, 15)), np.zeros((FEATURES, 15)))
    code = codewords(len(names))
    label = np.searchsorted(names, rows[0].to_pylist())
    weight = (len(label) / len(names) / np.bincount(label, minlength=len(names)))[label][:, None]
    squares, target = ridge * np.eye(FEATURES), np.zeros((FEATURES, code.shape[1]))
    for at in range(0, len(label), 500):  # only a part of the sample is copied and held in double precision
        x = rows[1].slice(at, 500).combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
        part, of_row = x.astype(np.float64), weight[at : at + 500]
        squares += part.T @ (part * of_row)
        target += part.T @ (code[label[at : at + 500]] * of_row)
    del rows, x, part  # solving takes as much memory again
    weights = np.linalg.solve(squares, target)
    return LanguageModel(names, code, weights)


def identify(text: Column, model: LanguageModel, min_lead: float = 0.1) -> Column:
    """A struct (language, score from 0 to 1, ambiguous) for each whole text.

    Null texts and texts without any letter are ``und`` with score 0. ``ambiguous`` is set when the
    best language leads the next by less than ``min_lead``; an exact tie goes to the language that
    sorts first.
    """
    names = np.array([*model.languages, UNDETERMINED], dtype=object)

    @arrow_udf(RESULT)
    def score(texts: pa.Array) -> pa.Array:
        best, share, unsure = [np.empty(0, int)], [np.empty(0)], [np.empty(0, bool)]
        for part in steps(byte_values(texts)):
            if model.languages:
                found = model.predict(part, min_lead)
            else:
                found = np.zeros(len(part), int), np.zeros(len(part)), np.ones(len(part), bool)
            for into, values in zip((best, share, unsure), found, strict=True):
                into.append(values)
        return pa.StructArray.from_arrays(
            [pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(share)),
             pa.array(np.concatenate(unsure))], ["language", "score", "ambiguous"])

    undetermined = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"),
                            F.lit(True).alias("ambiguous"))
    once = score.asNondeterministic()  # else a filter on the result scores every text again
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), once(text)).otherwise(undetermined)
