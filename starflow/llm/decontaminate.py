"""Find benchmark passages in documents with one Aho-Corasick automaton.

Items are cut into windows of consecutive words; every window of every item goes into one automaton
that reads a document once. Words are runs of digits, lower-cased letters and non-ASCII bytes, so
case, punctuation and white space don't hide a copy. Matches are mapped back to character offsets
of the original text.
"""

from __future__ import annotations

from collections import defaultdict

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starflow.llm.tables import numbered, quoted, restored
from starflow.llm.wordstream import SPACE, byte_values
from starflow.session import checkpoint_root

#: Bytes of benchmark text that one automaton holds; a larger benchmark is searched in parts.
PART_BYTES = 16_000_000
_FOLD = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else SPACE
              for b in range(256))
RESULT = ("struct<n_words:long,hits:array<struct<first:int,last:int>>,spans:array<struct<start:int,end:int>>,"
          "items:array<string>>")


def windows(text: bytes, size: int) -> list[bytes]:
    """Windows of ``size`` words with a space around each word; a shorter text is one window."""
    found = text.translate(_FOLD).split()
    return [b" " + b" ".join(found[i : i + size]) + b" " for i in range(max(len(found) - size, 0) + 1)] if found else []


def build(items: list[tuple[str | None, bytes]], size: int) -> ahocorasick.Automaton | None:
    """The automaton over the windows of (item id, text) pairs; None without any window."""
    owners = defaultdict(set)
    for item, text in items:
        for window in windows(text, size):
            owners[window].add(item)
    if not owners:
        return None
    automaton = ahocorasick.Automaton()
    for window, ids in owners.items():
        automaton.add_word(window.decode("latin-1"), (window.count(b" ") - 1, tuple(ids)))
    automaton.make_automaton()
    return automaton


def _runs(hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of hits."""
    edge = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1


def search(text: bytes, automaton: ahocorasick.Automaton | None, earlier: dict | None = None) -> dict:
    """Words, runs of hit words, their character spans in ``text``, and the items found, together with
    what an ``earlier`` search of the same text found."""
    folded = text.translate(_FOLD)
    found = folded.split()
    line = b" " + b" ".join(found) + b" "
    matches = list(automaton.iter(line.decode("latin-1"))) if automaton and found else []
    if not matches and earlier:
        return earlier
    if not matches:
        return {"n_words": len(found), "hits": [], "spans": [], "items": []}
    closed = np.flatnonzero(np.frombuffer(line, np.uint8) == SPACE)
    hit = np.zeros(len(found) + 1, np.int64)
    last = np.searchsorted(closed, [end for end, _ in matches])
    np.add.at(hit, last - [n for _, (n, _) in matches], 1)
    np.add.at(hit, last, -1)
    for run in earlier["hits"] if earlier else ():
        hit[run["first"]] += 1
        hit[run["last"] + 1] -= 1
    first_word, last_word = _runs(np.cumsum(hit)[:-1] > 0)
    raw = np.frombuffer(text, np.uint8)
    start, end = _runs(np.frombuffer(folded, np.uint8) != SPACE)
    characters = np.cumsum((raw & 0xC0) != 0x80)
    return {"n_words": len(found),
            "hits": [{"first": int(a), "last": int(b)} for a, b in zip(first_word, last_word, strict=True)],
            "spans": [{"start": int(characters[start[a]]) - 1, "end": int(characters[end[b]])}
                      for a, b in zip(first_word, last_word, strict=True)],
            "items": sorted({i for _, (_, ids) in matches for i in ids if i is not None}.union(earlier["items"] if earlier else ()))}


def _scan(text: Column, earlier: Column, automaton) -> Column:
    @arrow_udf(RESULT)
    def of_texts(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        pair = lambda a, b: pa.list_(pa.struct([(a, pa.int32()), (b, pa.int32())]))
        kind = pa.struct([("n_words", pa.int64()), ("hits", pair("first", "last")), ("spans", pair("start", "end")),
                          ("items", pa.list_(pa.string()))])
        return pa.array([search(t, automaton.value, e) for t, e in zip(byte_values(texts), earlier.to_pylist(), strict=True)], kind)

    return of_texts(text, earlier)


def find_passages(docs: DataFrame, text: str, benchmark: DataFrame, item: str, item_text: str,
                  into: str = "overlap", window: int = 10, part_bytes: int = PART_BYTES) -> DataFrame:
    """Add the column ``into`` to ``docs``: a struct of ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``spans`` (hit character ranges) and ``items`` (sorted ids found).

    Null and empty texts have no words. Items without words match nothing; items with a null id
    mark words but aren't listed; rows that repeat an id count as one item. A column of the name
    ``into`` is replaced. An empty benchmark finds nothing.
    """
    spark = docs.sparkSession
    item, item_text = F.col(quoted(item)), F.col(quoted(item_text))
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    parts = max(1, -(-size // part_bytes))
    part = F.pmod(F.xxhash64(item_text), F.lit(parts))
    kept = [c for c in docs.columns if c != into]
    rows_left = docs.select(*numbered(kept), F.col(quoted(text)).alias("text"), F.lit(None).cast(RESULT).alias("found"))
    for i in range(parts):
        rows = benchmark.where((part == i) & item_text.isNotNull()).select(item.cast("string"), item_text)
        automaton = build([(r[0], r[1].encode()) for r in rows.toLocalIterator()], window)
        rows_left = rows_left.withColumn("found", _scan(F.col("text"), F.col("found"), spark.sparkContext.broadcast(automaton)))
        if parts > 1:  # one automaton at a time in a task's memory
            checkpoint_root(spark)
            rows_left = rows_left.checkpoint()
    n_hit = F.aggregate("found.hits", F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"] + 1)
    return rows_left.select(*restored(kept), F.struct("found.n_words", n_hit.alias("n_hit"), "found.spans", "found.items").alias(into))
