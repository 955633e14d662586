"""Merkle manifest of a dataset: one digest for all rows, one per group, and a proof for every row.

Rows are leaves, in order within their group. Every node carries the interval of leaf ranks that it
covers. Runs of nodes hash to a parent until one node, the group's subroot, remains; the subroots
hash to the root in the same way. On the way back down, each level joins its nodes to the ancestor whose
interval contains theirs. The intervals of a family that lie before and after a node's own are its
siblings; with the siblings of its ancestors they prove the node.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.llm.tables import stored
from starflow.operators.ordinals import broadcast_if_small, global_positions

_PATH = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts as UTF-8, joined without a separator."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def field(value: Column) -> Column:
    """A value in a form that can't run into its neighbours: its size in bytes, ':' and the value, or '-'
    for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its ``path`` of siblings."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def siblings(path: Column) -> Column:
    """All digests of a ``path`` in one text, level by level from the leaf up, each from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def _digests(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def _levels(leaves: DataFrame, fan_out: int) -> list[DataFrame]:
    """Families of every level, from the leaves up, of trees with several leaves.

    ``leaves`` has (tree, size, low, high, digest, row): a tree and its number of leaves, the interval
    [low, high) of leaf ranks, and what the leaf stands for. A family is a parent node with ``children``.
    """
    levels, nodes, covers = [], leaves, 1
    while True:
        nodes = nodes.where(F.col("size") > covers)
        if nodes.isEmpty():
            return levels
        covers *= fan_out
        child = F.struct("low", "high", "digest", *(["row"] if not levels else []))
        families = nodes.groupBy("tree", "size", F.floor(F.col("low") / covers)).agg(F.sort_array(F.collect_list(child)).alias("children"))
        nodes = stored(families.select("tree", "size", F.element_at("children", 1)["low"].alias("low"),
                                       F.element_at("children", -1)["high"].alias("high"),
                                       digest(_digests(F.col("children"))).alias("digest"), "children"))
        levels.append(nodes)


def _tops(leaves: DataFrame, levels: list[DataFrame], fan_out: int) -> DataFrame:
    """(tree, digest) of the last node of every tree."""
    last = [leaves.where("size = 1")] + [nodes.where(F.col("size") <= fan_out ** n) for n, nodes in enumerate(levels, 1)]
    return reduce(DataFrame.unionByName, [nodes.select("tree", "digest") for nodes in last])


def _proved(leaves: DataFrame, levels: list[DataFrame], fan_out: int) -> DataFrame:
    """(tree, digest, row, path) of every leaf: the siblings on its way to the top of its tree."""
    nothing = F.array().cast(_PATH).alias("path")
    columns = ["tree", "digest", "row", "path"]
    out = leaves.where("size = 1").select("tree", "digest", "row", nothing)
    above = None
    for depth in range(len(levels), 0, -1):
        families, covers = levels[depth - 1], fan_out ** depth
        placed = families.where(F.col("size") <= covers).select("tree", "children", nothing)
        if above is not None:
            f, a = families.alias("f"), above.alias("a")
            contained = ((F.col("f.tree") == F.col("a.tree")) & (F.floor(F.col("f.low") / covers) == F.floor(F.col("a.low") / covers))
                         & (F.col("a.low") <= F.col("f.low")) & (F.col("f.high") <= F.col("a.high")))
            placed = placed.unionByName(f.join(a, contained).select("f.tree", "f.children", "a.path"))
        own = placed.withColumn("own", F.explode("children"))
        step = F.struct(_digests(F.filter("children", lambda c: c["high"] <= F.col("own.low"))).alias("before"),
                        _digests(F.filter("children", lambda c: c["low"] >= F.col("own.high"))).alias("after"))
        above = own.select("tree", "own.*", F.concat(F.array(step), "path").alias("path"))
        above = stored(above) if depth > 1 else above
    return out if above is None else out.unionByName(above.select(*columns))


def prove(rows: DataFrame, group: str, key: str, leaf: str, into: str = "merkle", fan_out: int = 8) -> DataFrame:
    """``rows`` with the struct column ``into``: ``subroot`` of the row's group, ``root`` of all rows, and
    the ``path`` of siblings that leads from the row's digest in ``leaf`` to the root (see ``fold``).

    Leaves are ordered by ``key`` and then by digest, null keys first. Groups are ordered by their value,
    null first; a null group is a group like any other. Repeated rows are leaves of their own. A column
    of the name ``into`` is replaced, and an empty table stays empty.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c != into]
    table = rows.select(F.col(f"`{group}`").alias("name"), F.col(f"`{key}`").alias("key"), F.col(f"`{leaf}`").alias("digest"),
                        F.struct(*kept).alias("row"))
    placed = global_positions(table, [F.col("name").asc_nulls_first(), F.col("key").asc_nulls_first(), "digest"], "place")
    # The place of a group's first leaf names its tree and orders the trees.
    trees = placed.groupBy("name").agg(F.min("place").alias("tree"), F.count("*").alias("size"))
    low = F.col("place") - F.col("tree")
    leaves = placed.join(broadcast_if_small(trees).withColumnRenamed("name", "_name"), F.col("name").eqNullSafe(F.col("_name"))).select(
        "tree", "size", low.alias("low"), (low + 1).alias("high"), "digest", "row")
    levels = _levels(leaves, fan_out)
    subroots = stored(_tops(leaves, levels, fan_out))
    n = subroots.count()
    order = global_positions(subroots, ["tree"], "low").select(
        F.lit(0).cast("long").alias("tree"), F.lit(n).cast("long").alias("size"), "low", (F.col("low") + 1).alias("high"), "digest",
        F.struct("tree", F.col("digest").alias("subroot")).alias("row"))
    upper = _levels(order, fan_out)
    root = _tops(order, upper, fan_out).first()
    groups = stored(_proved(order, upper, fan_out).select("row.*", F.col("path").alias("rest")))
    proof = F.struct("subroot", F.lit(root and root["digest"]).alias("root"), F.concat("path", "rest").alias("path"))
    return _proved(leaves, levels, fan_out).join(broadcast_if_small(groups), "tree").select("row.*", proof.alias(into))
