"""Prepare a document corpus for training: languages, near duplicates, benchmark leaks, personal
data and the final mix.

Each stage reads all rows the previous one kept and its decisions take effect. Stages take (spark,
docs, folder), where ``folder`` holds the corpus tables, and all but the last keep the columns of
the documents. ``run`` writes every stage as Parquet under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.llm import decontaminate, language, queries, simhash, surrogates
from starflow.session import scratch_dir


def keep_identified_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without an identifiable language; ``lang`` is the language found."""
    model = language.train(docs, "text", "lang", "doc_id")
    found = docs.withColumn("_l", language.identify(F.col("text"), model)).where(F.col("_l.language") != language.UNDETERMINED)
    return found.select(*[F.col("_l.language").alias("lang") if c == "lang" else F.col(f"`{c}`") for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group whose fingerprints link up."""
    rows = scratch_dir(spark, "fingerprinted")
    docs.withColumns({"_row": F.monotonically_increasing_id(), "_print": simhash.fingerprint(F.col("text"))}).write.parquet(rows)
    marked = spark.read.parquet(rows)
    groups = simhash.near_duplicates(marked.select("_row", "_print"), "_row", "_print")
    return marked.join(groups.where("_row = component").select("_row"), "_row", "left_semi").select(*[f"`{c}`" for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontaminate.find_passages(docs, "text", benchmark, "item_id", "text", into="_overlap")
    return found.where("_overlap.n_hit = 0").drop("_overlap")


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put surrogates in place of personal data; ``n_chars`` follows the new text."""
    clean = surrogates.pseudonymise(docs, "text", queries.SURROGATE_KEY)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*[f"`{c}`" for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents to the target weights; ``epoch`` counts repeated readings."""
    return queries.mix_documents(docs)


STAGES = [
    ("language", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; returns the mixed corpus."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
