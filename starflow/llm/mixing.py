"""Mix sources to target weights with a hierarchical token budget.

A tree of levels (for example domain, language, source) carries a weight for every node. The budget
flows from the root to the leaves by weight. A node that can't fill its share leaves the rest to its
siblings, and only what a whole branch lacks goes to the branch's own siblings. Each leaf then
reads its documents in seeded epochs and keeps the prefix that fills its budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starflow.llm.tables import numbered, quoted, restored
from starflow.session import checkpoint_root

#: Leaves up to this number are sent to every task; more are joined by a shuffle.
BROADCAST_LEAVES = 100_000
_BUCKET_DOCS = 1000


def tokens_of(text: Column) -> Column:
    """Words between white space; 0 for null and blank texts."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _weight(level: Column, weights: dict[str, float]) -> Column:
    """Weight of a node by its name; nodes that aren't listed weigh 1."""
    if not weights:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for name, w in weights.items() for x in (name, float(w))])
    return F.coalesce(F.try_element_at(table, level), F.lit(1.0))


def allocate(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float) -> DataFrame:
    """Add ``share`` to leaves (levels..., capacity): the tokens each leaf gets of ``budget``.

    Among siblings, nodes fill in order of capacity per weight; the level at which the others stand
    is the highest that any remaining budget per remaining weight reaches.
    """
    rows = leaves.withColumn("_given", F.lit(float(budget)))
    for depth, level in enumerate(levels):
        path = levels[: depth + 1]
        nodes = rows.groupBy(*path).agg(F.sum("capacity").cast("double").alias("cap"), F.first("_given").alias("given")).withColumn(
            "w", _weight(F.col(level), weights.get(level, {})))
        siblings = Window.partitionBy(*levels[:depth]) if depth else Window.partitionBy(F.lit(0))
        order = siblings.orderBy(F.col("cap") / F.col("w"), level)
        nodes = nodes.where("w > 0").withColumn("filled", F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1))).withColumn(
            "left_w", F.sum("w").over(order.rowsBetween(0, Window.unboundedFollowing)))
        nodes = nodes.withColumn("height", F.max((F.col("given") - F.coalesce("filled", F.lit(0.0))) / F.col("left_w")).over(siblings))
        nodes = nodes.select(*path, F.greatest(F.least("cap", F.col("w") * F.col("height")), F.lit(0.0)).alias("_given"))
        rows = rows.drop("_given").join(nodes, path, "left").fillna({"_given": 0.0})
    return rows.withColumnRenamed("_given", "share")


def mix(docs: DataFrame, text: str, key: str, levels: dict[str, Column], weights: dict[str, dict[str, float]],
        budget_share: float = 1.0, max_epochs: int = 2, seed: int = 0, epoch: str = "epoch") -> DataFrame:
    """``docs`` drawn to the target weights, with the column ``epoch`` (from 1) for repeated reading.

    ``levels`` maps level names, root first, to expressions over ``docs``; a null node is named
    '(none)'. The budget is ``budget_share`` of all tokens, and no leaf is read more than
    ``max_epochs`` times. The document at the end of a prefix is kept whole, so a leaf exceeds its
    budget by less than one document (or copies of one). Documents without tokens cost nothing and
    follow the same order. An earlier column named ``epoch`` is replaced.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    names = [f"_{name}" for name in levels]
    node = [F.coalesce(c.cast("string"), F.lit("(none)")).alias(n) for n, c in zip(names, levels.values(), strict=True)]
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(quoted(key)).cast("string"), F.col(quoted(text))), 1).alias("_place")
    rows = docs.select(*node, place, tokens_of(F.col(quoted(text))).alias("tokens")).checkpoint()
    leaves = rows.groupBy(*names).agg(F.sum("tokens").alias("own"), F.count("*").alias("docs")).checkpoint()
    total = leaves.agg(F.sum("own")).first()[0] or 0
    shares = allocate(leaves.withColumn("capacity", F.col("own") * max_epochs), names,
                      {f"_{k}": v for k, v in weights.items()}, total * budget_share)
    epochs = F.when(F.col("own") > 0, F.floor(F.col("share") / F.col("own") + 1e-9)).otherwise(F.when(F.col("share") >= 0, 1))
    shares = shares.withColumn("full", F.least(epochs, F.lit(max_epochs)).cast("int")).withColumn(
        "rest", F.col("share") - F.col("full") * F.col("own")).withColumn(
        "buckets", F.ceil(F.col("docs") / _BUCKET_DOCS)).checkpoint()
    small = shares.count() <= BROADCAST_LEAVES
    sent = F.broadcast if small else (lambda table: table)

    # The end of each prefix: first the bucket of the order in which it falls, then the document.
    partial = rows.join(sent(shares.where("rest > 0.5 AND own > 0").select(*names, "rest", "buckets")), names).withColumn(
        "bucket", F.floor(F.col("_place") / F.lit(float(1 << 63)) * F.col("buckets")))
    filled = F.sum("size").over(Window.partitionBy(*names).orderBy("bucket"))
    last = partial.groupBy(*names, "bucket", "rest").agg(F.sum("tokens").alias("size")).withColumn("before", filled - F.col("size")).where(
        "before < rest AND before + size >= rest").select(*names, "bucket", "before")
    inside = F.sum("tokens").over(Window.partitionBy(*names).orderBy("_place").rowsBetween(Window.unboundedPreceding, -1))
    ends = partial.join(sent(last), [*names, "bucket"]).withColumn("sum", F.col("before") + F.coalesce(inside, F.lit(0))).where(
        "sum < rest").groupBy(*names).agg(F.max("_place").alias("end"))
    plan = shares.select(*names, "full").join(ends, names, "left").checkpoint()
    kept = [c for c in docs.columns if c != epoch]
    times = F.col("full") + F.coalesce(F.col("_place") <= F.col("end"), F.lit(False)).cast("int")
    return docs.select(*numbered(kept), *node, place).join(sent(plan), names).withColumn("_times", times).where(
        "_times > 0").select(*restored(kept), F.explode(F.sequence(F.lit(1), F.col("_times"))).alias(epoch))
