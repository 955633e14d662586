"""Near-duplicate groups by SimHash with bit-sliced comparison.

Texts whose fingerprints differ in few bits are linked, and links join texts into groups. Two such
fingerprints agree on at least one of ``radius + 1`` bands of bits, so only fingerprints that share
a band are compared. There they are stored as 64 bit planes: one machine word compares one bit of
64 fingerprints, carry-save counters add up the distances, and a block of columns is abandoned as
soon as all its distances exceed the radius.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starflow.llm.components import connected_components
from starflow.llm.wordstream import byte_values
from starflow.session import checkpoint_root

#: Fingerprints of one band value compared in one block; larger groups are split into blocks and
#: every pair of blocks is compared.
BLOCK = 4096
_SMALL = 512
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """The 64-bit fingerprint: a bit is set if it is in over half of the shingle hashes."""
    found = text.lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    end = np.cumsum([len(w) + 1 for w in found]) - 1
    start = np.append(0, end[:-1] + 1)
    n = max(len(found) - shingle_words + 1, 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(start[:n].tolist(), end[-n:].tolist(), strict=True)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of each whole text as a signed long; 0 for null texts and texts without words."""
    @arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint_of(t, shingle_words) for t in byte_values(texts)], np.uint64).view(np.int64))

    return of_texts(text)


def within_radius(queries: np.ndarray, others: np.ndarray, radius: int) -> np.ndarray:
    """Boolean matrix: which ``others`` differ from each query in at most ``radius`` bits."""
    n = len(others)
    padded = np.zeros(-(-n // 64) * 64, np.uint64)
    padded[:n] = others
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)
    masks = np.where((queries[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1), _ALL, np.uint64(0))
    alive = np.arange(planes.shape[1])
    over = np.zeros((len(queries), len(alive)), np.uint64)
    counters = [np.zeros_like(over) for _ in range(max(radius.bit_length(), 1))]
    for bit in range(64):
        carry = planes[bit, alive] ^ masks[:, bit : bit + 1]
        for c in counters:
            np.bitwise_xor(c, carry, out=c)
            carry = carry & ~c
        over |= carry
        if bit % 8 == 7:
            open_blocks = (over != _ALL).any(axis=0)
            if not open_blocks.all():
                alive, over = alive[open_blocks], over[:, open_blocks]
                counters = [c[:, open_blocks] for c in counters]
            if not len(alive):
                break
    equal = np.full_like(over, _ALL)
    for place in range(len(counters) - 1, -1, -1):
        if radius >> place & 1:
            equal &= counters[place]
        else:
            over |= equal & counters[place]
            equal &= ~counters[place]
    near = np.zeros((len(queries), planes.shape[1]), np.uint64)
    near[:, alive] = ~over
    return np.unpackbits(near.view(np.uint8), axis=1, bitorder="little")[:, :n].astype(bool)


def spanning_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join ``prints`` exactly as all pairs within the radius do, one per print at most."""
    root = np.arange(len(prints))
    for at in range(0, len(prints), 64):
        near = within_radius(prints[at : at + 64], prints, radius)
        for row in near:
            roots = root[row]
            lowest = roots.min()
            if roots.max() > lowest:
                root[np.isin(root, roots)] = lowest
    joined = np.flatnonzero(root != np.arange(len(prints)))
    return prints[joined], prints[root[joined]]


def _compare(radius: int):
    """Links within runs of equal ``cell``. Small cells share a block: any pair found is a link."""
    def of_partition(batches):
        held_cell, held_print = np.empty(0, np.int64), np.empty(0, np.int64)

        def links(cell: np.ndarray, prints: np.ndarray):
            opens = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
            size = np.diff(np.append(opens, len(cell)))
            opens, size = opens[size > 1], size[size > 1]  # a print alone in its cell has no partner there
            block, found = [], []
            for start, n in zip(opens.tolist(), size.tolist(), strict=True):
                block.append(prints[start : start + n])
                if sum(map(len, block)) >= _SMALL:
                    found.append(spanning_links(np.unique(np.concatenate(block)).view(np.uint64), radius))
                    block = []
            if block:
                found.append(spanning_links(np.unique(np.concatenate(block)).view(np.uint64), radius))
            for a, b in found:
                yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            held_cell = np.append(held_cell, batch.column(0).to_numpy(zero_copy_only=False))
            held_print = np.append(held_print, batch.column(1).to_numpy(zero_copy_only=False))
            ready = int(np.searchsorted(held_cell, held_cell[-1])) if len(held_cell) else 0
            if ready:
                yield from links(held_cell[:ready], held_print[:ready])
                held_cell, held_print = held_cell[ready:], held_print[ready:]
        if len(held_cell):
            yield from links(held_cell, held_print)

    return of_partition


def link_fingerprints(prints: DataFrame, column: str, radius: int, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other."""
    edges = np.linspace(0, 64, radius + 2).astype(int)
    bands = [F.shiftrightunsigned(F.col(column), int(lo)).bitwiseAND(F.lit((1 << int(hi - lo)) - 1 if hi - lo < 64 else -1))
             for lo, hi in zip(edges[:-1], edges[1:], strict=True)]
    rows = prints.select(column).distinct().select(
        F.col(column).alias("print"), F.posexplode(F.array(*bands)).alias("band", "value"))
    crowded = rows.groupBy("band", "value").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("blocks > 1")
    rows = rows.join(crowded, ["band", "value"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.xxhash64("band", "value", F.least("own", "other"), F.greatest("own", "other"))
    cells = rows.select(cell.alias("cell"), "print").repartition("cell").sortWithinPartitions("cell")
    return cells.mapInArrow(_compare(radius), "a long, b long")


def near_duplicates(prints: DataFrame, key: str, column: str, radius: int = 2) -> DataFrame:
    """Columns (``key``, ``column``, component): the smallest key that links lead to, itself included.

    Equal fingerprints, zero among them, always share a component. Rows with a null key take part
    and get the component of their group, null if no row in it has a key. ``prints`` is read more
    than once, so pass a materialised table.
    """
    checkpoint_root(prints.sparkSession)
    roots = connected_components(link_fingerprints(prints, column, radius))
    of_print = prints.groupBy(column).agg(F.min(key).alias("_first"))
    linked = of_print.join(roots, of_print[column] == roots["node"], "left").select(
        column, "_first", F.coalesce("root", column).alias("_root"))
    smallest = linked.groupBy("_root").agg(F.min("_first").alias("component"))
    return prints.select(key, column).join(linked.join(smallest, "_root").select(column, "component"), column).select(
        key, column, "component")
