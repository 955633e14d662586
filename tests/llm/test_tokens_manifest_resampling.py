"""Tokenizing, dataset manifests and importance resampling against written-out versions, on small
invented rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from starflow.llm import bpe, manifest, resampling

RNG = random.Random(5)
ODD_TEXTS = [None, "", " ", "\n\n  x", "it's  they'll 12 34", "ünïcode 中文 текст 🙂🙂", "a" * 5000, "ab" * 3000 + " " * 400, "  \t end ",
             *["".join(RNG.choices("abcde'st  \n\té中 12!?-", k=RNG.randint(1, 80))) for _ in range(200)]]


# --- byte-level BPE -------------------------------------------------------------------------------

@pytest.fixture(scope="module")
def ranks() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def test_ids_equal_a_reference_encoder_and_decode_to_the_text(spark, ranks):
    reference = tiktoken.Encoding("reference", pat_str=bpe.WORDS, mergeable_ranks=bpe.Vocabulary(ranks).rank, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "i int, text string").select("i", "text", bpe.encode(F.col("text"), ranks).alias("ids"))
    for r in docs.select("*", bpe.packed(F.col("ids")).alias("packed"), bpe.decode(F.col("ids"), ranks).alias("bytes")).collect():
        assert r.ids == reference.encode_ordinary(r.text or ""), r.text
        assert r.bytes == (r.text or "").encode()
        assert np.frombuffer(r.packed, "<u4").tolist() == r.ids


def test_blocks_split_long_texts_at_word_ends_only(ranks, monkeypatch):
    texts = [" ".join(t or "-" for t in ODD_TEXTS), "x" * 300, None]
    whole = bpe.Encoder(bpe.Vocabulary(ranks))(texts)
    monkeypatch.setattr(bpe, "PIECE_CHARS", 10)
    monkeypatch.setattr(bpe, "KNOWN_WORDS", 3)
    encoder = bpe.Encoder(bpe.Vocabulary(ranks))
    for _ in range(2):
        assert all(np.array_equal(a, b) for a, b in zip(encoder(texts), whole, strict=True))


def test_overlapping_pairs_merge_from_the_left():
    vocabulary = bpe.Vocabulary(b"\n".join(bpe_line(bytes([b]), b) for b in range(256)) + b"\n" + bpe_line(b"aa", 256) + b"\n" + bpe_line(b"aab", 257))
    ids, counts = bpe.replay([b"aaaaa", b"aaab", b"ba", b"a"], vocabulary)
    assert ids.tolist() == [256, 256, 97, 256, 97, 98, 98, 97, 97] and counts.tolist() == [3, 3, 2, 1]


def bpe_line(token: bytes, rank: int) -> bytes:
    import base64

    return base64.b64encode(token) + b" " + str(rank).encode()


def test_vocabulary_without_all_bytes_is_refused():
    with pytest.raises(ValueError, match="single bytes"):
        bpe.Vocabulary(bpe_line(b"a", 0))


# --- manifest -------------------------------------------------------------------------------------

def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def written_out(leaves: list[str], fan_out: int) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i : i + fan_out]) for i in range(0, len(levels[-1]), fan_out)])
    return levels


def way(levels: list[list[str]], i: int, fan_out: int) -> list[tuple[str, str]]:
    out = []
    for level in levels[:-1]:
        first = i // fan_out * fan_out
        out.append(("".join(level[first:i]), "".join(level[i + 1 : first + fan_out])))
        i //= fan_out
    return out


@pytest.mark.parametrize("fan_out,sizes", [(8, {"de": 1, "en": 70, None: 9}), (2, {"en": 5, "": 2, "é": 3, "z": 8}), (3, {"en": 1})])
def test_proofs_equal_the_written_out_trees(spark, fan_out, sizes):
    # The columns low, tree and a.b must come back as they are.
    rows = [(g, i, sha(str(g), str(i)), f"low {i}", "t", i) for g, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "g string, k long, leaf string, low string, tree string, `a.b` int").repartition(5)
    found = {(r.g, r.k): r for r in manifest.prove(df, "g", "k", "leaf", fan_out=fan_out).withColumn(
        "folded", manifest.fold(F.col("leaf"), F.col("merkle.path"))).collect()}
    names = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: written_out([sha(str(g), str(i)) for i in range(sizes[g])], fan_out) for g in names}
    top = written_out([trees[g][-1][0] for g in names], fan_out)
    assert len(found) == len(rows)
    for g, k, leaf, low, tree, extra in rows:
        r = found[g, k]
        assert (r.leaf, r.low, r.tree, r["a.b"]) == (leaf, low, tree, extra)
        assert (r.merkle.subroot, r.merkle.root, r.folded) == (trees[g][-1][0], top[-1][0], top[-1][0])
        assert [tuple(s) for s in r.merkle.path] == way(trees[g], k, fan_out) + way(top, names.index(g), fan_out)


def test_manifest_of_repeated_rows_and_of_no_rows(spark):
    df = spark.createDataFrame([("en", None, "a"), ("en", 1, "b"), ("en", 1, "b")], "g string, k long, leaf string")
    rows = manifest.prove(df, "g", "k", "leaf").withColumn("folded", manifest.fold(F.col("leaf"), F.col("merkle.path"))).collect()
    assert len(rows) == 3 and {r.folded for r in rows} == {sha("a", "b", "b")}
    assert manifest.prove(df.limit(0), "g", "k", "leaf").collect() == []


def test_fields_do_not_run_into_each_other(spark):
    r = spark.sql("SELECT 'é' AS a, CAST(NULL AS STRING) AS b, '' AS c, 12L AS d").select(*[manifest.field(F.col(c)) for c in "abcd"]).first()
    assert tuple(r) == ("2:é", "-", "0:", "2:12")


# --- importance resampling ------------------------------------------------------------------------

def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def runs(text: str | None, n: int) -> tuple[int, list[bytes]]:
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text or ""))
    return len(words), [" ".join(words[i : i + k]).encode() for k in range(1, n + 1) for i in range(len(words) - k + 1)]


def expected_draw(docs, target, percent, min_words, run_words, buckets, seed):
    bucket = lambda f: zlib.crc32(f) % buckets
    s = Counter(bucket(f) for _, t in docs for f in runs(t, run_words)[1])
    t = Counter(bucket(f) for x in target for f in runs(x, run_words)[1])
    n_s, n_t = sum(s.values()), sum(t.values())
    gain = defaultdict(int, {b: math.floor(1000 * math.log((t[b] + 1) * (n_s + buckets) / ((s[b] + 1) * (n_t + buckets)))) for b in range(buckets)})
    out, able = {}, []
    for key, text in docs:
        n_words, found = runs(text, run_words)
        weight = sum(gain[bucket(f)] for f in found) // max(len(found), 1)
        h = int(sha(f"{seed}:{key}")[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out[key] = [len(found), weight, score, None]
        able += [(-score, key)] if n_words >= min_words else []
    for rank, (_, key) in enumerate(sorted(able)[: len(able) * percent // 100], 1):
        out[key][3] = rank
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("run_words,buckets,percent", [(1, 1000, 10), (2, 50, 35), (3, 7, 100)])
def test_draw_equals_sorting_all_scores(spark, run_words, buckets, percent):
    rng = random.Random(run_words)
    vocabulary = ["Law", "court", "Übung", "x1", "price", "buy", "now", "judge", "中文"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 30)))) for i in range(300)] + [(300, None), (301, ""), (302, "-.-"), (303, "buy " * 5000)]
    target = ["The judge, the court: LAW!", None, "law judge"]
    df = spark.createDataFrame([(i, t, -1) for i, t in docs], "id long, text string, score int").repartition(7)
    found = resampling.resample(df, "text", "id", spark.createDataFrame([(t,) for t in target], "t string"), "t",
                                percent=percent, min_words=5, run_words=run_words, buckets=buckets, seed=9)
    assert found.columns == ["key", "n_features", "weight", "score", "rank"]
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected_draw(docs, target, percent, 5, run_words, buckets, 9)


def test_the_smallest_value_reaching_a_count(spark):
    rng = random.Random(2)
    values = sorted([rng.choice([7, 8, rng.randint(-10**12, 10**12)]) for _ in range(300)])
    df = spark.createDataFrame([(v,) for v in values], "v long").coalesce(1)
    for wanted in (1, 2, 150, 299, 300):
        assert resampling.smallest_reaching(df, F.col("v"), wanted) == values[wanted - 1]


def test_tied_scores_go_to_smaller_keys_and_repeated_keys_do_not_add_rows(spark, monkeypatch):
    monkeypatch.setattr(resampling, "_noise", lambda key, seed: F.lit(0).cast("long"))
    keys = [4, 3, 3, 9, 1, None, 8, 7]
    df = spark.createDataFrame([(k, "a b") for k in keys], "k long, t string")
    drawn = resampling.resample(df, "t", "k", df.limit(0), "t", percent=25, min_words=1).where("rank IS NOT NULL")
    assert sorted((r["rank"], r.key) for r in drawn.collect()) == [(1, 1), (2, 3)]
    assert resampling.resample(df.limit(0), "t", "k", df, "t").collect() == []
