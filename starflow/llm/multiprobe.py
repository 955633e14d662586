"""Nearest neighbours by inner product with multiprobe p-stable hashing.

Vectors are scaled and lifted onto a sphere, so that the largest inner product is the nearest
point. Each hash table projects them on a few random Gaussian directions cut into steps. A query
ranks all buckets of a table by the chance that a true neighbour lies there, and visits them in
that order until their chances add up to a target. Visited vectors are ranked by their exact
inner product, and the tables' finds are merged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.window import Window

from starflow.session import checkpoint_root

TABLES, HASHES, STEP, EDGE = 2, 5, 2.0, 3
#: Vectors of one shard: neighbouring buckets of a table that are searched together.
SHARD_ROWS = 16_384
#: Queries that pass one copy of a shard; beyond that the shard is copied.
SHARD_QUERIES = 1_000_000


def _chance_below(z: np.ndarray) -> np.ndarray:
    """Standard normal distribution function (Abramowitz and Stegun 26.2.17)."""
    t = 1 / (1 + 0.2316419 * np.abs(z))
    weights = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)
    tail = np.exp(-z * z / 2) / math.sqrt(2 * math.pi) * sum(w * t ** (i + 1) for i, w in enumerate(weights))
    return np.where(z > 0, 1 - tail, tail)


@dataclass
class HashTables:
    """Random directions and offsets of each table, the largest norm, and the similarity expected of
    a true neighbour. A bucket number holds one digit per hash, clipped at the edges."""

    directions: np.ndarray
    offsets: np.ndarray
    norm: float
    similarity: float

    def buckets(self, x: np.ndarray) -> np.ndarray:
        """Bucket of every vector in every table."""
        x = x / self.norm
        lifted = np.hstack([x, np.sqrt(np.maximum(1 - (x * x).sum(axis=1, keepdims=True), 0))])
        digit = np.floor((np.einsum("nd,tdh->tnh", lifted, self.directions) + self.offsets[:, None]) / STEP)
        digit = np.clip(digit, -EDGE, EDGE - 1).astype(np.int64) + EDGE
        return (digit @ (2 * EDGE) ** np.arange(HASHES)).T

    def visits(self, x: np.ndarray, table: int, existing: np.ndarray, target: float) -> np.ndarray:
        """Which of the ``existing`` buckets each query visits: likeliest first, up to ``target``."""
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        at = self.similarity * np.hstack([x, np.zeros((len(x), 1))]) @ self.directions[table]
        spread = math.sqrt(max(1 - self.similarity**2, 1e-6))
        edges = STEP * np.arange(-EDGE, EDGE + 1.0)[None, None, :] - self.offsets[table][None, :, None]
        below = _chance_below((edges - at[:, :, None]) / spread)
        below[:, :, 0], below[:, :, -1] = 0, 1
        each, chance = np.diff(below, axis=2), np.ones((len(x), len(existing)))
        for h in range(HASHES):
            chance *= each[:, h, existing // (2 * EDGE) ** h % (2 * EDGE)]
        order = np.argsort(-chance, axis=1)
        ranked = np.take_along_axis(chance, order, axis=1)
        wanted = np.empty(chance.shape, bool)
        np.put_along_axis(wanted, order, np.cumsum(ranked, axis=1) - ranked < target, axis=1)
        return wanted


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows (id, x) whose vector can be searched: a key, finite components, a length over zero, and
    the most frequent number of components."""
    x = F.col(vector).cast("array<double>")
    broken = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = vectors.select(F.col(key).cast("long").alias("id"), x.alias("x")).where(
        F.col("id").isNotNull() & F.col("x").isNotNull() & ~broken & F.exists("x", lambda v: v != 0))
    width = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return rows.where(F.size("x") == (width["width"] if width else 0))


def fit(rows: DataFrame, total: int, k: int, sample_rows: int = 4096, seed: int = 5) -> HashTables:
    """Draw the tables and learn the neighbours' similarity from about ``sample_rows`` vectors."""
    norm = math.sqrt(rows.agg(F.max(F.aggregate("x", F.lit(0.0), lambda s, v: s + v * v))).first()[0])
    share = F.pmod(F.xxhash64("id", F.lit("fit")), F.lit(1 << 30)) < min(1.0, sample_rows / total) * (1 << 30)
    found = rows.where(share).select("x").toArrow()[0].to_pylist() or [rows.first()["x"]]
    x = np.array(found) / norm
    products = np.sort(x[:256] @ x.T / np.linalg.norm(x[:256], axis=1, keepdims=True), axis=1)
    rank = min(max(round(k * len(x) / total), 1) + 1, len(x))
    rng = np.random.default_rng(seed)
    return HashTables(rng.normal(size=(TABLES, x.shape[1] + 1, HASHES)), rng.uniform(0, STEP, (TABLES, HASHES)),
                      norm, float(np.clip(np.quantile(products[:, -rank], 0.25), 0, 0.99)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _search(k: int):
    """Best ``k`` of each query within its cell; a cell's vectors come before its queries."""
    def of_partition(batches):
        cell, ids, xs, buckets, points = None, [], [], [], None
        for batch in batches:
            cells = batch.column("cell").to_numpy(zero_copy_only=False)
            is_query = batch.column("is_query").to_numpy(zero_copy_only=False)
            change = np.flatnonzero(np.append(True, (cells[1:] != cells[:-1]) | (is_query[1:] != is_query[:-1])))
            for a, b in zip(change, np.append(change[1:], len(cells)), strict=True):
                part = batch.slice(int(a), int(b - a))
                if cells[a] != cell:
                    cell, ids, xs, buckets, points = cells[a], [], [], [], None
                if not is_query[a]:
                    ids.append(part.column("id").to_numpy())
                    xs.append(_matrix(part.column("x")))
                    buckets.append(part.column("buckets").flatten().to_numpy())
                    continue
                if not ids:
                    continue
                if points is None:
                    points = np.concatenate(ids), np.concatenate(xs), np.concatenate(buckets)
                for at in range(0, len(part), 256):
                    yield from _best(part.slice(at, 256), *points, k)

    return of_partition


def _best(queries: pa.RecordBatch, ids: np.ndarray, x: np.ndarray, bucket: np.ndarray, k: int):
    query_ids, q = queries.column("id").to_numpy(), _matrix(queries.column("x"))
    scores = q @ x.T
    out = []
    for i, visited in enumerate(queries.column("buckets").to_pylist()):
        open_buckets = np.zeros(int(bucket.max()) + 1, bool)
        open_buckets[[b for b in visited if b < len(open_buckets)]] = True
        candidates = np.flatnonzero(open_buckets[bucket] & (ids != query_ids[i]))
        if len(candidates) > k:
            rough = scores[i, candidates]
            bar = np.partition(rough, -k)[-k]
            candidates = candidates[rough >= bar - 1e-9 * max(abs(bar), 1.0)]
        exact = (x[candidates] * q[i]).sum(axis=1)  # one order of adding up, so that copies tie
        best = np.lexsort((ids[candidates], -exact))[:k]
        out.append((np.full(len(best), query_ids[i]), ids[candidates[best]], exact[best]))
    yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["query_id", "id", "score"])


def nearest(vectors: DataFrame, key: str, vector: str, is_query, k: int = 20, target: float = 0.85) -> DataFrame:
    """The ``k`` largest inner products of each query row with all other rows.

    Returns query_id, rank (from 1), ``key`` and score, ties to the smaller key. ``target`` is the
    chance to meet a neighbour in one table; two tables at 0.85 find about 98% of them. Vectors that
    are null, all zero, of another length than most, or hold null or non-finite components take no
    part, nor do rows without a key. Rows that share a key never match each other and count once,
    with their best score. Without usable vectors the result is empty.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = usable(vectors, key, vector).checkpoint()
    total = rows.count()
    empty = spark.createDataFrame([], f"query_id long, rank int, `{key}` long, score double")
    if not total:
        return empty
    tables = fit(rows, total, k)

    @arrow_udf("array<int>")
    def hashed(x: pa.Array) -> pa.Array:
        found = tables.buckets(_matrix(x)).astype(np.int32)
        return pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), TABLES).cast(pa.list_(pa.int32()))

    points = rows.select("id", "x", F.posexplode(hashed("x")).alias("table", "bucket"))
    counts = sorted((r[0], r[1], r[2]) for r in points.groupBy("table", "bucket").count().collect())
    shard_of, shard, held = {}, 0, 0  # (table, bucket): first shard and number of shards
    for i, (table, bucket, n) in enumerate(counts):
        if held and (held + n > SHARD_ROWS or counts[i - 1][0] != table):
            shard, held = shard + 1, 0
        split = -(-n // SHARD_ROWS)
        shard_of[table, bucket] = (shard, split)
        shard, held = (shard + split, 0) if split > 1 else (shard, held + n)
    places = {t: [(b, *shard_of[t, b]) for u, b, _ in counts if u == t] for t in range(TABLES)}

    @arrow_udf("array<struct<shard:int,buckets:array<int>>>")
    def visited(x: pa.Array) -> pa.Array:
        out = [[] for _ in range(len(x))]
        for table, known in places.items():
            bucket = np.array([b for b, _, _ in known])
            pairs = [(i, s) for i, (_, first, split) in enumerate(known) for s in range(first, first + split)]
            column, shards = np.array([i for i, _ in pairs]), np.array([s for _, s in pairs])
            for at in range(0, len(x), 512):
                for i, wanted in enumerate(tables.visits(_matrix(x.slice(at, 512)), table, bucket, target)):
                    open_column = wanted[column]
                    for s in np.unique(shards[open_column]):
                        out[at + i].append({"shard": int(s), "buckets": bucket[column[open_column & (shards == s)]].tolist()})
        kind = pa.struct([("shard", pa.int32()), ("buckets", pa.list_(pa.int32()))])
        return pa.array(out, pa.list_(kind))

    shards = spark.createDataFrame([(t, b, s, n) for (t, b), (s, n) in shard_of.items()],
                                   "table int, bucket int, first int, split int")
    asked = rows.where(is_query(F.col("id")))
    copies = -(-asked.count() // SHARD_QUERIES)
    salted = lambda shard, copy: F.xxhash64(shard.cast("int"), copy.cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(max(copies - 1, 0))))
    stored = points.join(F.broadcast(shards), ["table", "bucket"]).select(
        (F.col("first") + F.pmod(F.xxhash64("id"), F.col("split"))).alias("shard"), every.alias("copy"), "id", "x", "bucket").select(
        salted(F.col("shard"), F.col("copy")).alias("cell"), F.lit(False).alias("is_query"), "id", "x", F.array("bucket").alias("buckets"))
    asking = asked.select("id", "x", F.explode(visited("x")).alias("v")).select(
        salted(F.col("v.shard"), F.pmod(F.xxhash64("id"), F.lit(max(copies, 1)))).alias("cell"),
        F.lit(True).alias("is_query"), "id", "x", F.col("v.buckets").alias("buckets"))
    cells = stored.unionByName(asking).repartition("cell").sortWithinPartitions("cell", "is_query")
    found = cells.mapInArrow(_search(k), "query_id long, id long, score double").groupBy("query_id", "id").agg(
        F.max("score").alias("score"))
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score")
