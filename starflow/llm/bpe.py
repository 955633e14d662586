"""Byte-level BPE: texts to token ids and back, by replaying merges over many new words at once.

A pattern splits texts into words, and no token crosses a word. Words that the Python worker already knows
are looked up. The others are encoded together: an index lists the places of every pair of neighbouring
tokens that can merge, merges run through all of them in rank order, and each one renews only the
pairs with its neighbours.
"""

from __future__ import annotations

from base64 import b64decode
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

#: Words of English-style byte-level vocabularies: contractions, letters, digits and other signs, each
#: with one space before it, then white space.
WORDS = r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A single space between two other signs: the patterns above never match across its left side.
_SEAM = regex.compile(r"(?<=\S) (?=\S)")
#: Characters split in one step, and how many words a worker may still know when a batch begins.
PIECE_CHARS = 1_000_000
KNOWN_WORDS = 1_000_000
#: New words encoded together, which bounds the memory of a step.
REPLAY_WORDS = 60_000
#: Ranks whose places are indexed at once.
SPAN = 1024
_NEVER = np.iinfo(np.int32).max


class Vocabulary:
    """Ranks of a tokenizer trained by byte-pair merges. A token's rank is its id and the place of its
    merge.

    ``lines`` is a rank file: on each line a token in Base64, a space and its rank. It must hold all
    256 single bytes.
    """

    def __init__(self, lines: bytes):
        self.rank = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        tokens = [b""] * (max(self.rank.values(), default=0) + 1)
        for token, rank in self.rank.items():
            tokens[rank] = token
        missing = [b for b in range(256) if bytes([b]) not in self.rank]
        if missing:
            raise ValueError(f"the vocabulary lacks {len(missing)} single bytes, {missing[0]} among them")
        self.of_byte = np.array([self.rank[bytes([b])] for b in range(256)], np.int32)
        self.size = len(tokens)
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._length = np.array([len(t) for t in tokens], np.int32)
        self._first = np.cumsum(self._length, dtype=np.int32) - self._length
        rank_of = self.rank.get
        pairs = sorted((left * self.size + right, rank) for token, rank in self.rank.items() for cut in range(1, len(token))
                       if (left := rank_of(token[:cut])) is not None and (right := rank_of(token[cut:])) is not None)
        self._pairs, self._merged = np.array([*pairs, (1 << 62, _NEVER)], np.int64).T.copy()
        self.of_bytes = self.merged(np.repeat(self.of_byte, 256), np.tile(self.of_byte, 256))  # for every pair of bytes

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair of tokens forms, _NEVER if there is none."""
        pair = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self._pairs, pair)
        return np.where(self._pairs[at] == pair, self._merged[at], _NEVER).astype(np.int32)


    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens stand for."""
        return _runs(self._bytes, self._first[ids], self._length[ids]).tobytes()


def _runs(values: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Runs of ``values`` one behind another, given where each starts and how long it is."""
    ends = np.cumsum(counts, dtype=np.int64)
    place = np.repeat(first - ends + counts, counts)
    place += np.arange(len(place))
    return values[place]


class _Places:
    """Index from the rank that a pair would merge to, to the places of such pairs."""

    def __init__(self) -> None:
        self.ranks: list[int] = []
        self._of: dict[int, list[np.ndarray]] = {}

    def add(self, ranks: np.ndarray, at: np.ndarray) -> None:
        by_rank = np.argsort(ranks, kind="stable")
        ranks, at = ranks[by_rank], at[by_rank]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()] if len(ranks) else []
        for rank, start, end in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
            if rank not in self._of:
                self._of[rank] = []
                heappush(self.ranks, rank)
            self._of[rank].append(at[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its places in ascending order."""
        rank = heappop(self.ranks)
        found = self._of.pop(rank)
        return rank, found[0] if len(found) == 1 else np.sort(np.concatenate(found))


def _without_overlap(at: np.ndarray, middle: np.ndarray) -> np.ndarray:
    """Places whose pairs share no token: of pairs in a chain, the first, the third and so on."""
    chained = np.append(False, middle[:-1] == at[1:])
    if not chained.any():
        return at
    n = np.arange(len(at))
    return at[(n - np.maximum.accumulate(np.where(chained, 0, n))) % 2 == 0]


def replay(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all ``words`` (none empty) after all merges in one array, and how many each word has.

    In every word the merge with the lowest rank goes first, and of equal ones the leftmost.
    """
    data = np.frombuffer(b"".join(words), np.uint8)
    size, ends = len(data), np.cumsum([len(w) for w in words])
    opens = np.zeros(size + 1, bool)  # where words start, and behind the last one
    opens[0] = opens[ends] = True
    token, live = vocabulary.of_byte[data], np.ones(size, bool)
    stop, before = np.arange(1, size + 1), np.arange(-1, size - 1)
    rank_at = np.full(size, _NEVER, np.int32)  # of the merge with the next token
    inner = np.flatnonzero(~opens[1:])
    rank_at[inner] = vocabulary.of_bytes[data[inner].astype(np.int32) * 256 + data[inner + 1]]
    for bound in range(SPAN, vocabulary.size + SPAN, SPAN):
        places = _Places()
        due = np.flatnonzero(rank_at < bound)
        places.add(rank_at[due], due)
        while places.ranks:
            rank, at = places.pop()
            at = at[rank_at[at] == rank]  # earlier merges may have taken one of the two tokens
            at = _without_overlap(at, stop[at])
            middle = stop[at]
            end = stop[middle]
            token[at], stop[at], live[middle] = rank, end, False
            rank_at[at] = rank_at[middle] = _NEVER
            right = at[~opens[end]]
            before[stop[right]] = right
            changed = np.concatenate([before[at[~opens[at]]], right])
            new = vocabulary.merged(token[changed], token[stop[changed]])
            rank_at[changed] = new
            soon = new < bound
            if soon.any():
                places.add(new[soon], changed[soon])
    return token[live], np.diff(np.append(0, np.cumsum(live)[ends - 1]))


def _pieces(text: str) -> Iterator[str]:
    """``text`` in pieces of about PIECE_CHARS that split into the same words as the whole."""
    start = 0
    while len(text) - start > PIECE_CHARS and (seam := _SEAM.search(text, start + PIECE_CHARS)):
        yield text[start : seam.start()]
        start = seam.start()
    yield text[start:]


class Encoder:
    """Encodes batches of texts and remembers the words it has met."""

    def __init__(self, vocabulary: Vocabulary, words: str = WORDS):
        self.vocabulary = vocabulary
        self._split = regex.compile(words).findall
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = defaultdict()
        self._number.default_factory = self._number.__len__  # words are numbered as they come
        self._ids, self._first, self._count = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int32)

    def _learn(self) -> None:
        """Encode the words that were numbered last. One that is a token as a whole stays whole."""
        new = [w.encode() for w in islice(self._number, len(self._first), None)]
        whole = np.array([self.vocabulary.rank.get(w, -1) for w in new], np.int32)
        parted = whole < 0
        counts = np.ones(len(new), np.int32)
        rest = [w for w, p in zip(new, parted) if p]
        steps = [replay(rest[i : i + REPLAY_WORDS], self.vocabulary) for i in range(0, len(rest), REPLAY_WORDS)]
        ids, counts[parted] = (np.concatenate(part) for part in zip(*steps)) if steps else (whole[:0], 0)
        out = np.empty(counts.sum(), np.int32)
        of_parted = np.repeat(parted, counts)
        out[of_parted], out[~of_parted] = ids, whole[~parted]
        self._first = np.concatenate([self._first, (len(self._ids) + np.cumsum(counts) - counts).astype(np.int32)])
        self._count = np.concatenate([self._count, counts])
        self._ids = np.concatenate([self._ids, out])

    def _look_up(self, words: np.ndarray) -> np.ndarray:
        return _runs(self._ids, self._first[words], self._count[words])

    def __call__(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Ids of each text; none for null and empty texts."""
        if len(self._number) > KNOWN_WORDS:
            self._forget()
        number = self._number.__getitem__
        words = [np.concatenate([np.fromiter(map(number, self._split(p)), np.int32) for p in _pieces(t or "")]) for t in texts]
        self._learn()
        return [self._look_up(w) for w in words]


@lru_cache(maxsize=1)
def _encoder(ranks: bytes, words: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(Vocabulary(ranks), words)


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The content of a rank file, wherever the session can read files."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def encode(text: Column, ranks: bytes, words: str = WORDS) -> Column:
    """Token ids of each whole text as an array of integers, without special tokens; an empty array
    for null and empty texts. ``ranks`` is the content of a rank file (see ``read_ranks``)."""
    @arrow_udf("array<int>")
    def of_texts(texts: pa.Array) -> pa.Array:
        ids = _encoder(ranks, words)(t.as_py() for t in texts)
        offsets = np.append(0, np.cumsum([len(i) for i in ids])).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))

    return of_texts(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that token ids stand for; null and empty arrays give no bytes. Ids outside the
    vocabulary fail."""
    @arrow_udf("binary")
    def of_ids(rows: pa.Array) -> pa.Array:
        bytes_of = _encoder(ranks, WORDS).vocabulary.decode
        return pa.array([bytes_of(r.values.to_numpy()) if r.is_valid else b"" for r in rows], pa.binary())

    return of_ids(ids)


def packed(ids: Column) -> Column:
    """Token ids as little-endian unsigned 32-bit integers, the form of token files."""
    @arrow_udf("binary")
    def of_ids(rows: pa.Array) -> pa.Array:
        return pa.array([r.values.to_numpy().astype("<u4").tobytes() if r.is_valid else b"" for r in rows], pa.binary())

    return of_ids(ids)
