"""URL filtering by host and path rules, and by gradient-boosted trees where no rule fits.

The URLs that rules judge are the labelled examples from which the trees learn what blocked URLs
look like: length, depth, digit ratio, entropy, parameters and statistics of the host's suffix.
Everything runs on DataFrame functions and Spark's own tree learner.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.llm.tables import numbered, quoted, restored

ALLOW, BLOCK = "allow", "block"
#: Suffixes with statistics of their own; each has at least this part of all labelled URLs.
MAX_SUFFIXES = 100_000
FEATURES = ["length", "host_length", "depth", "digits", "entropy", "parameters", "labels", "hyphens", "suffix_rows",
            "suffix_blocked"]


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains and for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def _folded(text: Column) -> Column:
    """A to Z in lower case, other letters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; '' if there is none."""
    return _folded(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as a struct (name, verdict), or null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _with_lexical(rows: DataFrame) -> DataFrame:
    """Lexical features of the column ``_url``."""
    url, host = F.col("_url"), F.col("_host")
    length = F.greatest(F.length(url), F.lit(1))
    letters = F.array_distinct(F.split(url, ""))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length
    entropy = F.aggregate(letters, F.lit(0.0), lambda s, c: s - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))
    return rows.select(
        "*", F.length(url).cast("double").alias("length"), F.length(host).cast("double").alias("host_length"),
        F.regexp_count("_path", F.lit("/")).cast("double").alias("depth"),
        (F.regexp_count(url, F.lit("[0-9]")) / length).alias("digits"), entropy.alias("entropy"),
        F.regexp_count(url, F.lit("[?&][^=&?]+=")).cast("double").alias("parameters"),
        F.regexp_count(host, F.lit(r"\.")).cast("double").alias("labels"),
        F.regexp_count(host, F.lit("-")).cast("double").alias("hyphens"),
        F.substring_index(host, ".", -1).alias("_suffix"))


def _suffix_statistics(labelled: DataFrame, n_rows: int) -> DataFrame:
    """Rows and blocked share of every host suffix with at least 1/MAX_SUFFIXES of all labelled URLs, and
    under the suffix null those of all others together."""
    each = labelled.groupBy(F.substring_index("_host", ".", -1).alias("_suffix")).agg(F.count("*").alias("n"), F.sum("label").alias("blocked"))
    return each.groupBy(F.when(F.col("n") * MAX_SUFFIXES >= n_rows, F.col("_suffix")).alias("_suffix")).agg(
        F.log1p(F.sum("n")).alias("suffix_rows"), (F.sum("blocked") / F.sum("n")).alias("suffix_blocked"))


def judge(pages: DataFrame, url: str, rules: list[Rule], sample_rows: int = 20_000, trees: int = 10) -> DataFrame:
    """Add host, path, rule (its name or null) and verdict to ``pages``; earlier columns of these
    names are replaced.

    Suffix statistics cover all URLs that rules judge. The trees learn from about ``sample_rows``
    different ones, half of each verdict where there are enough. For every other one of these the
    suffix counts as unknown, so that the trees also learn to judge by looks alone. A null or
    malformed URL has an empty host and is judged by the trees like any other. If the rules leave
    examples of one verdict only, that verdict holds for the rest; without any example it is allow.
    """
    kept, given = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")], F.col(quoted(url))
    rows = pages.select(*numbered(kept), F.coalesce(given, F.lit("")).alias("_url"), host_of(given).alias("_host"), path_of(given).alias("_path"))
    rows = rows.withColumn("_rule", rule_of(F.col("_host"), F.col("_path"), rules))
    result = lambda part, verdict: part.select(*restored(kept), F.col("_host").alias("host"), F.col("_path").alias("path"),
                                               F.col("_rule.name").alias("rule"), F.coalesce("_rule.verdict", verdict).alias("verdict"))
    labelled = rows.where("_rule IS NOT NULL").select("_url", "_host", "_path", (F.col("_rule.verdict") == BLOCK).cast("double").alias("label"))
    counts = {r["label"]: r for r in labelled.groupBy("label").agg(F.count("*").alias("n"), F.approx_count_distinct("_url").alias("urls")).collect()}
    if len(counts) < 2:
        return result(rows, F.lit(BLOCK if 1.0 in counts else ALLOW))
    suffixes = _suffix_statistics(labelled, sum(r["n"] for r in counts.values())).cache()
    others = suffixes.where("_suffix IS NULL").first()
    unknown = {"suffix_rows": 0.0, "suffix_blocked": others["suffix_blocked"] if others else counts[1.0]["n"] / sum(r["n"] for r in counts.values())}
    # At most MAX_SUFFIXES rows, so every task can hold them.
    with_suffix = lambda part: part.join(F.broadcast(suffixes), "_suffix", "left").fillna(unknown)
    slots, place = 1 << 30, F.pmod(F.xxhash64("_url"), F.lit(1 << 30))
    share = F.when(F.col("label") == 1.0, min(1.0, sample_rows / 2 / counts[1.0]["urls"])).otherwise(min(1.0, sample_rows / 2 / counts[0.0]["urls"]))
    sample = with_suffix(_with_lexical(labelled.where(place < share * slots).distinct().withColumn("_weight", 1 / share)))
    hidden = F.pmod(F.xxhash64("_url", F.lit("suffix")), F.lit(2)) == 0
    sample = sample.withColumns({c: F.when(hidden, value).otherwise(F.col(c)) for c, value in unknown.items()})
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    learner = GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_block", weightCol="_weight",
                            maxIter=trees, maxDepth=4, seed=3)
    model = learner.fit(assembler.transform(sample))
    scored = model.transform(assembler.transform(with_suffix(_with_lexical(rows.where("_rule IS NULL")))))
    return result(rows.where("_rule IS NOT NULL"), F.lit(ALLOW)).unionByName(
        result(scored, F.when(F.col("_block") == 1.0, BLOCK).otherwise(ALLOW)))
