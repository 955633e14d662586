"""Language-model scoring by context-tree weighting over bytes.

A text is read as its lower-cased words, each followed by a space, and a closing newline. Every
byte is eight binary choices. For each choice, the last 0 to 5 bytes name a path of contexts; every
context keeps a Krichevsky-Trofimov estimate from the whole training corpus, and context-tree
weighting mixes the estimates of all depths by how well each explains that corpus.

A byte's probability depends only on the byte and its context, together a *gram*. So every distinct
gram of the corpus is counted once and gets its probability once. Grams that share their nearest
three context bytes meet in one task, which weighs that part of the tree; the few contexts of up to
two bytes are weighed on the driver. Texts then add up the values of their grams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starflow.llm.tables import numbered, quoted, restored, stored
from starflow.llm.wordstream import END, SpanHashes, byte_values, steps, stream, words

DEPTH = 5
#: Contexts up to this many bytes are weighed on the driver. Text in UTF-8 has at most a few million
#: different sequences of three bytes, whatever its size.
SHARED_DEPTH = 2
#: Values of the most frequent grams and words that tasks receive; others are joined to the texts.
COMMON_GRAMS, COMMON_WORDS = 1 << 20, 1 << 17
#: Text bytes counted and scored in one step, distinct keys a counting task holds before it passes
#: them on, and grams weighed in one step.
COUNT_BYTES, SCORE_BYTES = 2_000_000, 1_000_000
HELD_KEYS, TREE_ROWS = 3_000_000, 500_000
GRAM, WORD = 0, 1
#: The key under which the end of a text is counted among the words.
END_KEY = 0


def grams(data: np.ndarray) -> np.ndarray:
    """For every byte of a stream, its context and the byte itself in one integer: the nearest
    context byte highest, the byte lowest. Each text begins after imaginary newlines."""
    place_of = lambda back: 8 * (DEPTH + 1 - back)
    packed = data.astype(np.int64)
    for back in range(1, DEPTH + 1):
        packed[back:] |= data[:-back].astype(np.int64) << place_of(back)
    starts = np.append(0, np.flatnonzero(data[:-1] == END) + 1)
    ends = np.append(starts[1:], len(data))
    for place in range(DEPTH):
        at = (starts + place)[starts + place < ends]
        known = 0xFF | sum(0xFF << place_of(back) for back in range(1, place + 1))
        packed[at] = packed[at] & known | sum(END << place_of(back) for back in range(place + 1, DEPTH + 1))
    return packed


def word_keys(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words of a stream and the text number of each, and then those of the ends."""
    start, end, text = words(data)
    n = int((data == END).sum())
    return np.append(SpanHashes(data)(start, end).view(np.int64), np.full(n, END_KEY)), np.append(text, np.arange(n))


# --- counting ---------------------------------------------------------------------------------------

def _sums(parts: list[tuple[np.ndarray, np.ndarray, bool]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    key, which = np.unique(np.concatenate([k for k, _, _ in parts]), return_inverse=True)
    n = np.concatenate([n for _, n, _ in parts])
    learned = np.concatenate([n * training for _, n, training in parts])
    return key, np.bincount(which, n).astype(np.int64), np.bincount(which, learned).astype(np.int64)


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grams and words of a task's texts with their counts in all and in training texts, summed up in
    runs of a bounded size."""
    held: dict[int, list] = {GRAM: [], WORD: []}

    def emptied():
        for kind, parts in held.items():
            if parts:
                sums = _sums(parts)
                parts.clear()
                for at in range(0, len(sums[0]), 100_000):
                    columns = [pa.array(c[at : at + 100_000]) for c in sums]
                    yield pa.record_batch([pa.array(np.full(len(columns[0]), kind, np.int8)), *columns], ["kind", "key", "n", "learned"])

    for batch in batches:
        training = batch.column(1).to_numpy(zero_copy_only=False)
        texts = byte_values(batch.column(0))
        for learns in (False, True):
            for part in steps([t for t, own in zip(texts, training, strict=True) if own == learns], COUNT_BYTES):
                data = stream(part)
                for kind, keys in ((GRAM, grams(data)), (WORD, word_keys(data)[0])):
                    held[kind].append((*np.unique(keys, return_counts=True), learns))
                if sum(len(k) for parts in held.values() for k, _, _ in parts) > HELD_KEYS:
                    yield from emptied()
    yield from emptied()


# --- the tree ---------------------------------------------------------------------------------------

def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln Γ(x) for x >= 0.5 by Stirling's series after eight steps of the recurrence."""
    steps_up = sum(np.log((x + i) * (x + i + 1) * (x + i + 2) * (x + i + 3)) for i in (0, 4))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - steps_up


def _nodes(rows: np.ndarray, bit: int) -> np.ndarray:
    """First row of each node of one binary choice: a context with the bits chosen before."""
    node = rows >> (8 - bit)
    return np.flatnonzero(np.append(True, node[1:] != node[:-1])) if len(rows) else np.empty(0, np.int64)


def _node_of_rows(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    first = np.zeros(len(rows), np.int64)
    first[starts] = 1
    return np.cumsum(first) - 1


@dataclass
class Level:
    """All contexts of one depth. ``rows`` are sorted (context, byte) pairs. For each bit and node, ``one``
    is the chance of a one and ``stay`` the share of the mixture that stays at this depth, 0 where
    the training texts never came."""

    rows: np.ndarray
    one: list[np.ndarray]
    stay: list[np.ndarray]


def weigh(rows: np.ndarray, n: np.ndarray, below: list[np.ndarray] | None) -> tuple[Level, list[np.ndarray]]:
    """The level of (context, byte) pairs seen ``n`` times, and the log probability of each node's subtree.
    ``below`` holds the sums of these over the next longer contexts, None at the longest."""
    level, mixed, half = Level(rows, [], []), [], math.log(0.5)
    for bit in range(8):
        starts = _nodes(rows, bit)
        total = np.add.reduceat(n, starts) if len(rows) else n
        ones = np.add.reduceat(n * (rows >> (7 - bit) & 1), starts) if len(rows) else n
        own = _log_gamma(total - ones + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(total + 1.0) - math.log(math.pi)
        mixed.append(own if below is None else half + np.logaddexp(own, below[bit]))
        level.one.append((ones + 0.5) / (total + 1))
        stay = 1.0 if below is None else np.maximum(np.exp(own + half - mixed[bit]), np.finfo(float).tiny)
        level.stay.append(np.where(total > 0, stay, 0.0))
    return level, mixed


def shorten(rows: np.ndarray, n: np.ndarray, mixed: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Rows, counts and sums of ``mixed`` for contexts without their farthest byte."""
    shorter, parent = np.unique(rows >> 16 << 8 | rows & 0xFF, return_inverse=True)
    below = []
    for bit in range(8):
        starts = _nodes(shorter, bit)
        above = _node_of_rows(shorter, starts)[parent[_nodes(rows, bit)]]
        below.append(np.bincount(above, mixed[bit], len(starts)))
    return shorter, np.bincount(parent, n, len(shorter)).astype(np.int64), below


def _weigh_down_to(depth: int, lowest: int, rows: np.ndarray, n: np.ndarray, below: list[np.ndarray] | None):
    """Levels of ``depth`` down to ``lowest``, longest first, and what the next shorter one starts from."""
    levels = []
    for _ in range(depth, lowest - 1, -1):
        level, mixed = weigh(rows, n, below)
        levels.append(level)
        rows, n, below = shorten(rows, n, mixed)
    return levels, (rows, n, below)


def log10_of(keys: np.ndarray, levels: list[Level]) -> np.ndarray:
    """log10 probability of each gram's byte; ``levels`` are those of depth 0 to DEPTH and hold it."""
    total, byte = np.zeros(len(keys)), keys & 0xFF
    row = [np.searchsorted(level.rows, keys >> 8 * (DEPTH + 1 - d) << 8 | byte) for d, level in enumerate(levels)]
    for bit in range(8):
        chance, rest, last = np.zeros(len(keys)), np.ones(len(keys)), np.full(len(keys), 0.5)
        for level, at in zip(levels, row, strict=True):
            node = _node_of_rows(level.rows, _nodes(level.rows, bit))[at]
            one, stay = level.one[bit][node], level.stay[bit][node]
            chance += rest * stay * one
            rest *= 1 - stay
            last = np.where(stay > 0, one, last)
        chance += rest * last
        total += np.log10(np.where(byte >> (7 - bit) & 1, chance, 1 - chance))
    return total


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Columns key, n and learned of sorted grams, in steps that never part grams with the same nearest
    three context bytes. Such a group has at most 256**3 grams."""
    near, held, size = 8 * (DEPTH - SHARED_DEPTH), [], 0
    for batch in batches:
        held.append(np.stack([c.to_numpy() for c in batch.columns]))
        size += batch.num_rows
        if size >= TREE_ROWS:
            rows = np.concatenate(held, axis=1)
            cut = np.searchsorted(rows[0], rows[0, -1] >> near << near)
            held, size = [rows[:, cut:]], len(rows[0]) - cut
            if cut:
                yield rows[:, :cut]
    if size:
        yield np.concatenate(held, axis=1)


def _shared_levels(found: DataFrame) -> list[Level]:
    """The levels of the shortest contexts, from sums over all longer ones."""
    def sums(batches):
        for key, _, learned in _whole_groups(batches):
            _, (rows, n, below) = _weigh_down_to(DEPTH, SHARED_DEPTH + 1, key, learned, None)
            for bit in range(9):
                node, value = (rows, n.astype(float)) if bit == 8 else (rows[_nodes(rows, bit)] >> (8 - bit), below[bit])
                yield pa.record_batch([pa.array(np.full(len(node), bit, np.int8)), pa.array(node), pa.array(value)], ["bit", "node", "value"])

    table = found.mapInArrow(sums, "bit byte, node long, value double").groupBy("bit", "node").agg(F.sum("value").alias("value")).toArrow()
    bit, node, value = (c.to_numpy() for c in table.columns)
    order = np.lexsort((node, bit))
    bit, node, value = bit[order], node[order], value[order]
    rows, n = node[bit == 8], value[bit == 8].astype(np.int64)
    levels, _ = _weigh_down_to(SHARED_DEPTH, 0, rows, n, [value[bit == b] for b in range(8)])
    return levels[::-1]


def gram_values(counts: DataFrame) -> DataFrame:
    """Columns key, n and log10 (the log10 probability of the gram's byte after its context) for every row
    (key, n, learned) of distinct grams."""
    near = F.shiftright("key", 8 * (DEPTH - SHARED_DEPTH))
    found = counts.select("key", "n", "learned").repartition(near).sortWithinPartitions("key")
    shared = counts.sparkSession.sparkContext.broadcast(_shared_levels(found))

    def values(batches):
        for key, n, learned in _whole_groups(batches):
            levels, _ = _weigh_down_to(DEPTH, SHARED_DEPTH + 1, key, learned, None)
            yield pa.record_batch([pa.array(key), pa.array(n), pa.array(log10_of(key, shared.value + levels[::-1]))], ["key", "n", "log10"])

    return found.mapInArrow(values, "key long, n long, log10 double")


# --- scoring ----------------------------------------------------------------------------------------

class Lookup:
    """Place of 64-bit keys in an array of distinct keys, by hashing with open addressing."""

    def __init__(self, keys: np.ndarray):
        self._bits = max(int(4 * len(keys)).bit_length(), 4)
        self._keys = np.append(keys, 0)
        self._slots = np.full(1 << self._bits, -1, np.int32)
        left, slot = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = self._slots[slot] < 0
            self._slots[slot[free]] = left[free]
            lost = self._slots[slot] != left
            left, slot = left[lost], (slot[lost] + 1) & (len(self._slots) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self._bits)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key, -1 where it is absent."""
        slot = self._slot(keys)
        place = self._slots[slot]
        wrong = np.flatnonzero((place >= 0) & (self._keys[place] != keys))
        while len(wrong):
            slot[wrong] = (slot[wrong] + 1) & (len(self._slots) - 1)
            place[wrong] = self._slots[slot[wrong]]
            wrong = wrong[(place[wrong] >= 0) & (self._keys[place[wrong]] != keys[wrong])]
        return place


@dataclass
class Common:
    """Values of the most frequent keys of one kind; the last one stands for absent keys."""

    find: Lookup
    log10: np.ndarray
    known: np.ndarray

    def sums(self, keys: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Per text the sum of values, the number of known keys and the list of absent keys."""
        place = self.find(keys)
        absent = place < 0
        order = np.argsort(text[absent], kind="stable")
        bounds = np.append(0, np.cumsum(np.bincount(text[absent], minlength=n)))
        return (np.bincount(text, self.log10[place], n), np.bincount(text, self.known[place], n).astype(np.int64),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(keys[absent][order])))


def _common(values: DataFrame, limit: int) -> Common:
    """The most frequent rows of ``values``, at most ``limit``."""
    size = F.floor(F.log2("n") * 8)
    room, lowest = limit, math.inf
    for row in sorted(values.groupBy(size.alias("size")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        lowest = row["size"]
    table = values.where(size >= F.lit(float(lowest))).select("key", "log10", "known").toArrow()
    key, log10, known = (c.to_numpy() for c in table.columns)
    return Common(Lookup(key), np.append(log10, 0.0), np.append(known, False))


RESULT = ("struct<n_bytes:long,n_tokens:long,log10_probability:double,word_log10:double,n_known:long,"
          "grams:array<long>,words:array<long>>")


def score(docs: DataFrame, text: str, training: Column) -> DataFrame:
    """Score every whole text by what the rows where ``training`` holds teach, with an add-one word model
    beside the byte model.

    Replaces ``text`` by n_tokens (words and one end), n_known (those seen in training), train_tokens
    (all tokens of training), word_log10 and log10_probability (of the text under either model) and
    bits_per_byte (code length under the byte model); other columns stay, but for earlier ones of
    these names. A null text counts as empty, and a null ``training`` as false. Without training
    rows every binary choice is even.
    """
    added = ["n_tokens", "n_known", "train_tokens", "word_log10", "log10_probability", "bits_per_byte"]
    kept = [c for c in docs.columns if c not in (text, *added)]
    learns = F.coalesce(training, F.lit(False))
    counts = stored(docs.select(F.col(quoted(text)), learns).mapInArrow(_count_keys, "kind byte, key long, n long, learned long").groupBy(
        "kind", "key").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned")))
    of_words = counts.where(f"kind = {WORD}")
    size = of_words.agg(F.coalesce(F.sum("learned"), F.lit(0)).alias("tokens"), F.count_if(F.col("learned") > 0).alias("distinct")).first()
    values = stored(gram_values(counts.where(f"kind = {GRAM}")).select(F.lit(GRAM).alias("kind"), "key", "n", "log10", F.lit(False).alias("known")).unionByName(
        of_words.select(F.lit(WORD).alias("kind"), "key", "n", F.log10(F.col("learned") + 1.0).alias("log10"), (F.col("learned") > 0).alias("known"))))
    shared = docs.sparkSession.sparkContext.broadcast(
        [_common(values.where(f"kind = {kind}"), limit) for kind, limit in ((GRAM, COMMON_GRAMS), (WORD, COMMON_WORDS))])

    @arrow_udf(RESULT)
    def of_texts(texts: pa.Array) -> pa.Array:
        gram, word = shared.value
        kind = pa.struct([*((c, pa.int64()) for c in ("n_bytes", "n_tokens")), *((c, pa.float64()) for c in ("log10_probability", "word_log10")),
                          ("n_known", pa.int64()), *((c, pa.list_(pa.int64())) for c in ("grams", "words"))])
        done = []
        for part in steps(byte_values(texts), SCORE_BYTES):
            data, n = stream(part), len(part)
            ended = data == END
            owner = np.cumsum(ended) - ended
            probability, _, open_grams = gram.sums(grams(data), owner, n)
            keys, word_owner = word_keys(data)
            word_log10, known, open_words = word.sums(keys, word_owner, n)
            done.append(pa.StructArray.from_arrays([
                pa.array(np.bincount(owner, minlength=n)), pa.array(np.bincount(word_owner, minlength=n)), pa.array(probability),
                pa.array(word_log10), pa.array(known), open_grams, open_words], fields=list(kind)))
        return pa.concat_arrays(done) if done else pa.array([], kind)

    scored = stored(docs.select(*numbered(kept), of_texts(F.col(quoted(text))).alias("s")).withColumn("row", F.monotonically_increasing_id()))
    left = scored.select("row", F.lit(GRAM).alias("kind"), F.explode("s.grams").alias("key")).unionByName(
        scored.select("row", F.lit(WORD).alias("kind"), F.explode("s.words").alias("key")))
    rest = left.join(values, ["kind", "key"]).groupBy("row").agg(
        F.sum(F.when(F.col("kind") == GRAM, F.col("log10"))).alias("gram_log10"),
        F.sum(F.when(F.col("kind") == WORD, F.col("log10"))).alias("word_log10"), F.count_if("known").alias("known"))
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    unseen = math.log10(size.tokens + size.distinct + 1)
    probability = plus("s.log10_probability", "gram_log10")
    return scored.join(rest, "row", "left").select(
        *restored(kept), F.col("s.n_tokens").alias("n_tokens"), plus("s.n_known", "known").alias("n_known"),
        F.lit(size.tokens).cast("long").alias("train_tokens"),
        (plus("s.word_log10", "word_log10") - F.col("s.n_tokens") * unseen).alias("word_log10"),
        probability.alias("log10_probability"), (-probability * math.log2(10) / F.col("s.n_bytes")).alias("bits_per_byte"))
