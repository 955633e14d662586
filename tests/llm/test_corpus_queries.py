"""The ready-made corpus jobs and the pipeline on the smallest tables, against their definitions in plain
Python."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter
from functools import cache

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starflow.llm import queries


@cache
def folder() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@cache
def table(name: str) -> list[dict]:
    return pq.read_table(f"{folder()}/{name}.parquet").to_pylist()


def results(spark, job) -> dict:
    """Rows of a job by their first column, which must name every document once."""
    rows = job(spark, folder()).collect()
    found = {r[0]: r for r in rows}
    assert len(found) == len(rows)
    return found


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.mark.parametrize(("job", "label", "folds", "held", "threshold"), [
    (queries.document_quality, "quality", 5, 0, 0.3), (queries.document_toxicity, "toxic", 3, 1, 0.7)])
def test_scores_of_labelled_documents(spark, job, label, folds, held, threshold):
    found = results(spark, job)
    assert set(found) == {d["doc_id"] for d in table("documents")}
    for doc_id, r in found.items():
        assert r.held_out == (fold(doc_id, folds) == held)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= threshold)
    known = [(found[x["doc_id"]].predicted, x[label]) for x in table("labels") if x["doc_id"] in found and x[label] is not None]
    assert sum(a == b for a, b in known) >= 0.8 * len(known)


def test_document_languages(spark):
    found = results(spark, queries.document_languages)
    right = []
    for d in table("documents"):
        r = found[d["doc_id"]]
        assert r.held_out == (fold(d["doc_id"], 3) == 1) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") >= (not any(c.isalpha() for c in d["text"] or ""))
        right.append(r.lang_pred == d["lang"])
    assert sum(right) >= 0.9 * len(right)


def test_language_model_scores(spark):
    found = results(spark, queries.language_model_scores)
    split = lambda t: [*re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()), None]
    seen = Counter(w for d in table("documents") if fold(d["doc_id"], 7) != 2 for w in split(d["text"]))
    n, v = sum(seen.values()), len(seen)
    for d in table("documents"):
        r, tokens = found[d["doc_id"]], split(d["text"])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold(d["doc_id"], 7) == 2, len(tokens), sum(t in seen for t in tokens), n)
        assert r.base_score == pytest.approx(sum(math.log10((seen[t] + 1) / (n + v + 1)) for t in tokens))
        assert r.score < 0 < r.bits_per_byte


def test_benchmark_overlap(spark):
    found = results(spark, queries.benchmark_overlap)
    word = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall((t or "").encode().lower())
    windows = {}
    for b in table("benchmark"):
        w = split(b["text"])
        for k in range(max(len(w) - 10, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(b["item_id"])
    sizes = {len(w) for w in windows}
    for d in table("documents"):
        words, hit, items = split(d["text"]), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= own
        r = found[d["doc_id"]]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(words), len(hit), len(items), bool(hit))


def test_url_verdicts(spark):
    found = results(spark, queries.url_verdicts)
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    for p in table("pages"):
        _, there, rest = (p["url"] or "").partition("://")
        host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", rest if there else "", re.S).groups()
        fits = [r for r in rules if re.search(rf"(\A|\.){re.escape(r.partition('/')[0])}\Z", host.lower()) and path.startswith(r[r.index("/"):])]
        r, rule = found[p["page_id"]], max(fits, key=len, default=None)
        assert (r.host, r.path, r.rule) == (host.lower(), path, rule)
        assert r.verdict in ([rules[rule]] if rule else ["allow", "block"])


def test_pipeline_stages_on_odd_rows(spark):
    """The rows are made up: null, empty, repeated and mixed ones beside the documents."""
    docs = spark.read.parquet(f"{folder()}/documents.parquet")
    leak = next(b["text"] for b in table("benchmark") if len(b["text"].split()) > 12)
    odd = [(-1, None), (-2, ""), (None, "Write to jo@mail.example.org"), (-4, leak), (-5, "one text twice over"), (-6, "one text twice over")]
    odd = spark.createDataFrame(odd, "doc_id long, text string")
    rows = docs.unionByName(odd, allowMissingColumns=True).select(docs.columns).checkpoint()
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, rows, folder())
        assert name == "mix" or out.columns == docs.columns
        kept[name] = [(r.doc_id, r.text) for r in out.where("doc_id < 0 OR doc_id IS NULL").collect()]
        assert stage(spark, rows.limit(0), folder()).count() == 0
    ids = {name: {i for i, _ in found} for name, found in kept.items()}
    assert not ids["language"] & {-1, -2} and -4 not in ids["benchmark_leaks"] and {-1, -2, -5} <= ids["benchmark_leaks"]
    assert len(ids["near_duplicates"] & {-5, -6}) == 1 and len(ids["near_duplicates"] & {-1, -2}) == 1
    assert len(kept["personal_data"]) == 6 and "jo@mail.example.org" not in dict(kept["personal_data"])[None]


def test_clean_documents_pass_the_filters(spark):
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.read.parquet(f"{folder()}/documents.parquet"), folder())
    expected = {d["doc_id"] for d in table("documents")} - {
        r.doc_id for r in queries.benchmark_overlap(spark, folder()).where(F.col("contaminated")).collect()}
    assert {r.doc_id for r in kept.collect()} == expected
