"""Importance resampling: draw the documents of a corpus that look most like a target collection.

Both collections are counted as bags of hashed word runs. The gain of a bucket says how much more common
it is in the target, and a document weighs the mean gain of its features. Gumbel noise on top of the
weights makes the highest scores a sample without replacement in proportion to the exponentials of the
weights. The score at which the sample ends is found by counting, so documents are sorted only once they
are drawn.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starflow.llm.tables import stored
from starflow.llm.wordstream import byte_values
from starflow.operators.ordinals import global_positions

#: ASCII letters in lower case, digits and all other scripts; every other byte parts words.
_FOLD = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
#: Cuts that one counting job tries at once.
CUTS = 15


def features(text: bytes, run_words: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to ``run_words`` consecutive words."""
    words = text.translate(_FOLD).split()
    runs = list(words)
    for n in range(2, run_words + 1):
        runs += map(b" ".join, zip(*[words[i:] for i in range(n)]))
    return len(words), np.fromiter(map(crc32, runs), np.uint32, len(runs)) % buckets


def bucket_counts(rows: DataFrame, text: str, run_words: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts. Every task adds up its own before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for t in byte_values(batch.column(0)):
                total += np.bincount(features(t, run_words, buckets)[1], minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    per_task = rows.select(F.col(f"`{text}`").alias("text")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for bucket, n in per_task.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of the smoothed shares of each bucket, rounded down."""
    k, s_all, t_all = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + k) / ((s + 1) * (t_all + k))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _weigh(text: Column, gain: np.ndarray, run_words: int) -> Column:
    @arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def of_texts(texts: pa.Array) -> pa.Array:
        out = []
        for t in byte_values(texts):
            n_words, found = features(t, run_words, len(gain))
            out.append((n_words, len(found), int(gain[found].sum()) // max(len(found), 1)))
        columns = np.array(out, np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight"])

    return of_texts(text)


def _noise(key: Column, seed: int) -> Column:
    """A thousand times Gumbel noise, rounded down; it depends on ``seed`` and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def smallest_reaching(rows: DataFrame, value: Column, wanted: int) -> int:
    """The smallest v for which at least ``wanted`` rows have an integer ``value`` of v or less.

    The range of values shrinks by exact counts, several cuts in each job. ``wanted`` must lie between
    1 and the number of rows.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        step = max(1, -(-(high - low) // (CUTS + 1)))
        cuts = list(range(low, high, step))
        counts = rows.agg(*[F.count_if(value <= c) for c in cuts]).first()
        reached = [c for c, n in zip(cuts, counts) if n >= wanted]
        missed = [c for c, n in zip(cuts, counts) if n < wanted]
        low, high = (missed[-1] + 1 if missed else low), (reached[0] if reached else high)
    return low


def resample(docs: DataFrame, text: str, key: str, target: DataFrame, target_text: str, percent: int = 10,
             min_words: int = 20, run_words: int = 1, buckets: int = 10_000, seed: int = 0) -> DataFrame:
    """Every row of ``docs`` as (key, n_features, weight, score, rank): ``rank`` is 1, 2, 3... for the
    drawn rows, by falling score, and null for the others.

    Of the rows with at least ``min_words`` words, ``percent`` in a hundred are drawn, rounded down; equal
    scores go to the smaller key. ``key`` is an integer. Null and empty texts have no features and weight 0. Rows
    that repeat a key have the same noise, and the one that comes first among them is arbitrary. An empty
    target makes rare words weigh more.
    """
    gain = gains(bucket_counts(docs, text, run_words, buckets), bucket_counts(target, target_text, run_words, buckets))
    weighed = docs.select(F.col(f"`{key}`").alias("key"), _weigh(F.col(f"`{text}`"), gain, run_words).alias("w"))
    scored = stored(weighed.select("key", "w.*", (F.col("w.weight") + _noise(F.col("key"), seed)).alias("score")))
    able = scored.where(F.col("n_words") >= min_words)
    wanted = able.count() * percent // 100
    result = ["key", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))
    cut = -smallest_reaching(able, -F.col("score"), wanted)
    drawn = F.col("score") >= cut
    above, tied = able.agg(F.count_if(F.col("score") > cut), F.count_if((F.col("score") == cut) & F.col("key").isNotNull())).first()
    if wanted - above < tied:
        last = smallest_reaching(able.where((F.col("score") == cut) & F.col("key").isNotNull()), F.col("key"), wanted - above)
        drawn = (F.col("score") > cut) | (drawn & F.coalesce(F.col("key") <= last, F.lit(False)))
    drawn = drawn & (F.col("n_words") >= min_words)
    placed = global_positions(scored.where(drawn).select(*result), [F.col("score").desc(), F.col("key").asc_nulls_last()], "place")
    ranked = placed.select(*result, F.when(F.col("place") < wanted, F.col("place") + 1).alias("rank"))
    return ranked.unionByName(scored.where(~drawn).select(*result, F.lit(None).cast("long").alias("rank")))
