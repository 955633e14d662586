"""Ready-made corpus jobs over a folder with the tables documents, labels, pages, embeddings and
benchmark. Each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.llm import (bpe, contexttree, decontaminate, language, manifest, mixing, multiprobe, quality, resampling,
                          simhash, surrogates, toxicity, urlfilter)
from starflow.llm.training import fold
from starflow.llm.urlfilter import ALLOW, BLOCK, Rule
from starflow.session import checkpoint_root

QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.3, 0.7
URL_RULES = [Rule(ALLOW, "com", "/"), Rule(BLOCK, "example.com", "/en/"), Rule(ALLOW, "www.example.com", "/en/"),
             Rule(BLOCK, "net", "/es/"), Rule(BLOCK, "net", "/fr/")]
#: Languages of the training mix; unlisted nodes weigh 1.
MIX_WEIGHTS = {"language": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}, "domain": {"note": 1.0, "article": 4.0, "book": 2.0}}
#: Stands for a secret that the owner of a corpus supplies.
SURROGATE_KEY = "replace-with-a-secret"
RESAMPLING_SEED = 2024
#: Ranks of the byte-level vocabulary, in the folder that TOKENIZER_DIR names.
RANK_FILE = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one fold of five is held out from training."""
    held_out = fold(F.col("doc_id"), 5) == 0
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality.train(docs, labels.where(~held_out), "text", "quality", "doc_id")
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document with its offending sentences; one fold of three is held out."""
    held_out = fold(F.col("doc_id"), 3) == 1
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.train(docs, labels.where(~held_out), "text", "toxic", "doc_id")
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"), "t.sentences")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by surrogates."""
    return surrogates.pseudonymise(_table(spark, folder, "documents"), "text", SURROGATE_KEY, "n_replaced")


def _domain() -> F.Column:
    """What kind of text a document is, by its length."""
    words = mixing.tokens_of(F.col("text"))
    return F.when(words < 100, "note").when(words < 2000, "article").otherwise("book")


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn to target weights over domain, language and source."""
    return mix_documents(_table(spark, folder, "documents"))


def mix_documents(docs: DataFrame) -> DataFrame:
    levels = {"domain": _domain(), "language": F.col("lang"), "source": F.col("source")}
    return mixing.mix(docs, "text", "doc_id", levels, MIX_WEIGHTS)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return multiprobe.nearest(_table(spark, folder, "embeddings"), "vec_id", "embedding", lambda i: i % 20 == 0)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under byte contexts and under an add-one word model."""
    held_out = fold(F.col("doc_id"), 7) == 2
    docs = _table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return contexttree.score(docs, "text", ~F.col("held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", F.col("word_log10").alias("base_score"),
        F.col("log10_probability").alias("score"), "bits_per_byte")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, "text", _table(spark, folder, "benchmark"), "item_id", "text")
    return found.select("doc_id", "overlap.n_words", "overlap.n_hit", F.size("overlap.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
                        (F.col("overlap.n_hit") > 0).alias("contaminated"), "overlap.spans")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL."""
    return urlfilter.judge(_table(spark, folder, "pages").select("page_id", "url"), "url", URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    checkpoint_root(spark)
    prints = _table(spark, folder, "documents").select("doc_id", simhash.fingerprint(F.col("text")).alias("print")).checkpoint()
    groups = simhash.near_duplicates(prints, "doc_id", "print")
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one fold of three is held out from training."""
    held_out = fold(F.col("doc_id"), 3) == 1
    docs = _table(spark, folder, "documents")
    model = language.train(docs.where(~held_out), "text", "lang", "doc_id")
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.language").alias("lang_pred"), "l.score", "l.ambiguous")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark, and the rank of the tenth drawn by it."""
    docs, target = _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    return resampling.resample(docs, "text", "doc_id", target, "text", seed=RESAMPLING_SEED).withColumnRenamed("key", "doc_id")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of every document, checked against copies of which a third have lower-cased texts."""
    docs = _table(spark, folder, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    seen = F.when(altered, F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))
    row = [manifest.field(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "lang", manifest.digest(*row, manifest.field(F.col("text"))).alias("leaf"),
                         manifest.digest(*row, manifest.field(seen)).alias("leaf_seen"))
    proved = manifest.prove(leaves, "lang", "doc_id", "leaf").withColumn("folded_root", manifest.fold(F.col("leaf_seen"), F.col("merkle.path")))
    return proved.select("doc_id", "leaf", "merkle.subroot", "merkle.root",
                         manifest.digest(manifest.siblings(F.col("merkle.path"))).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("merkle.root")).alias("verified"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the bytes that they decode to."""
    ranks = bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    tokens = _table(spark, folder, "documents").select("doc_id", bpe.encode(F.col("text"), ranks).alias("ids"))
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(bpe.packed(F.col("ids")), 256).alias("ids_sha256"),
                         F.sha2(bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))
