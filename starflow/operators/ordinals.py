"""Positions in a total order, computed without a single-partition window.

``Window.orderBy(...)`` with no partition, or a window partitioned by a low-cardinality
column such as a year, moves every row through one task. The operators here express the
same results with a distributed range sort instead:

1. range-partition on the sort key and sort inside each partition (what ``ORDER BY`` does),
2. take each row's position, or a running sum, inside its partition,
3. collect one total per partition (a few numbers per partition reach the driver) and add the
   sum of all earlier partitions to every row.

The range-sorted frame is checkpointed before the per-partition totals are taken, because
range bounds are sampled and a recomputation could place rows differently. Checkpoints go to
the session's ``spark.checkpoint.dir``.

Rank and dense rank are computed on the frame pre-aggregated to one row per (partition, value)
with its multiplicity, so a value tied by a large share of the rows costs one row there and a
shuffle join back, which adaptive execution splits when it is skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflow.session import checkpoint_root

_PART = "_sf_part"
# Largest number of rows a side table may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000


# monotonically_increasing_id() holds the partition above this bit and the row's position below it.
_POSITION_BITS = 33


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _range_sorted(df: DataFrame, order: list[Column], num_partitions: int | None) -> DataFrame:
    """``df`` sorted over all partitions. Without an explicit count, adaptive execution sizes the
    range partitions to the data; it only merges neighbouring ranges, so their order holds."""
    ranged = (df.repartitionByRange(num_partitions, *order) if num_partitions
              else df.repartitionByRange(*order))
    return ranged.sortWithinPartitions(*order)


def _offset(totals: dict[int, int], partition: Column) -> Column:
    """Sum of the totals of all partitions before ``partition``."""
    offsets, running = [], 0
    for p in range(max(totals, default=-1) + 1):
        offsets.append(F.lit(running).cast("long"))
        running += totals.get(p, 0)
    return F.element_at(F.array(*offsets), partition.cast("int") + 1) if offsets else F.lit(0).cast("long")


def global_positions(df: DataFrame, order_by: Sequence[str | Column], name: str,
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the number of rows before the row in the order ``order_by``, with one shuffle.

    Tied rows are placed in an arbitrary but fixed order. The result is materialised in the
    checkpoint folder.
    """
    checkpoint_root(df.sparkSession)
    placed = (_range_sorted(df, [_as_col(c) for c in order_by], num_partitions)
              .withColumn(_PART, F.monotonically_increasing_id()).checkpoint(eager=True))
    part = F.shiftright(_PART, _POSITION_BITS)
    totals = {row["part"]: row["count"] for row in placed.groupBy(part.alias("part")).count().collect()}
    inside = F.col(_PART).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return placed.withColumn(name, _offset(totals, part) + inside).drop(_PART)


def global_prefix_sums(df: DataFrame, order_by: Sequence[str | Column],
                       weights: dict[str, Column], num_partitions: int | None = None) -> DataFrame:
    """Add, for each ``name -> weight``, the column ``name`` holding the sum of ``weight``
    over all rows strictly before the row in the order ``order_by``.

    Rows tied on the whole sort key are placed in an arbitrary but fixed order. Weights must be
    non-negative integers (counts). The result is materialised in the checkpoint folder.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order = [_as_col(c) for c in order_by]
    weight_names = list(weights)
    tmp = {name: f"_sf_w_{i}" for i, name in enumerate(weight_names)}
    weighted = df.withColumns({tmp[name]: w.cast("long") for name, w in weights.items()})
    ranged = _range_sorted(weighted, order, num_partitions).withColumn(_PART, F.spark_partition_id())
    local = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumns({
        f"{tmp[name]}_before": F.coalesce(F.sum(tmp[name]).over(local), F.lit(0))
        for name in weight_names
    }).checkpoint(eager=True)
    totals = (ranged.groupBy(_PART)
              .agg(*[F.sum(tmp[name]).alias(name) for name in weight_names])
              .collect())
    out = ranged
    for name in weight_names:
        offset = _offset({row[_PART]: int(row[name] or 0) for row in totals}, F.col(_PART))
        out = out.withColumn(name, F.col(f"{tmp[name]}_before") + offset)
    drop = [_PART, *tmp.values(), *[f"{t}_before" for t in tmp.values()]]
    return out.drop(*drop)


def broadcast_if_small(side: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``side`` marked for broadcast when it has at most ``limit`` rows (counted, not guessed);
    beyond that it is joined by a shuffle, which adaptive execution splits when skewed."""
    return F.broadcast(side) if side.limit(limit + 1).count() <= limit else side


def dense_keys(df: DataFrame, key: str, key_name: str = "surrogate_key", start: int | Column = 0,
               num_partitions: int | None = None) -> DataFrame:
    """Number the distinct non-NULL values of ``key`` ``start+1, start+2, ...`` in ascending
    order, with no gap or repeat. Returns (key, key_name)."""
    ids = df.select(key).where(F.col(key).isNotNull()).distinct()
    positioned = global_positions(ids, [F.col(key).asc()], "_sf_pos", num_partitions)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return positioned.select(key, (F.col("_sf_pos") + 1 + start_col.cast("long")).alias(key_name))


def row_numbers(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                name: str = "row_number", num_partitions: int | None = None) -> DataFrame:
    """``row_number() OVER (PARTITION BY partition_by ORDER BY order_by)`` as an INT column,
    computed by one distributed sort. Rows tied on the whole order are numbered in an arbitrary
    order; they are spread over partitions by a row id so copies never pile up in one task."""
    part_order = [F.col(c).asc_nulls_first() for c in partition_by]
    tiebreak = F.monotonically_increasing_id()
    keyed = df.withColumn("_sf_tb", tiebreak)
    positioned = global_positions(keyed, [*part_order, *order_by, F.col("_sf_tb").asc()],
                                  "_sf_pos", num_partitions)
    return _relative_to_partition(positioned, partition_by, {"_sf_pos": name}).drop("_sf_tb")


def _relative_to_partition(df: DataFrame, partition_by: Sequence[str],
                           names: dict[str, str]) -> DataFrame:
    """Turn global prefix sums into 1-based positions inside each partition group."""
    if not partition_by:
        return df.withColumns({new: (F.col(old) + 1).cast("int") for old, new in names.items()}) \
            .drop(*names)
    starts = df.groupBy(*partition_by).agg(*[F.min(old).alias(f"{old}_start") for old in names])
    joined = df.alias("_l").join(
        broadcast_if_small(starts).alias("_s"),
        [F.col(f"_l.{c}").eqNullSafe(F.col(f"_s.{c}")) for c in partition_by], "inner")
    return joined.select(
        *[F.col(f"_l.{c}") for c in df.columns if c not in names],
        *[(F.col(f"_l.{old}") - F.col(f"_s.{old}_start") + 1).cast("int").alias(new)
          for old, new in names.items()])


def value_ranks(df: DataFrame, partition_by: Sequence[str], value: str, descending: bool = True,
                rank_name: str | None = "rank", dense_name: str | None = "dense_rank",
                num_partitions: int | None = None) -> DataFrame:
    """Rank and dense rank of ``value`` inside each ``partition_by`` group, NULL values last.

    Returns one row per distinct (partition_by, value) with its multiplicity ``_sf_rows`` and the
    requested rank columns: rank is 1 plus the number of rows ordered strictly before,
    dense rank is 1 plus the number of distinct values ordered strictly before.
    """
    groups = df.groupBy(*partition_by, value).agg(F.count(F.lit(1)).alias("_sf_rows"))
    val = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    order = [*[F.col(c).asc_nulls_first() for c in partition_by], val]
    positioned = global_prefix_sums(groups, order, {"_sf_rb": F.col("_sf_rows"), "_sf_gb": F.lit(1)},
                                    num_partitions)
    names = {}
    if rank_name:
        names["_sf_rb"] = rank_name
    if dense_name:
        names["_sf_gb"] = dense_name
    out = _relative_to_partition(positioned, partition_by, names)
    return out.drop(*[c for c in ("_sf_rb", "_sf_gb") if c in out.columns])


def add_value_ranks(df: DataFrame, partition_by: Sequence[str], value: str, descending: bool = True,
                    rank_name: str | None = "rank", dense_name: str | None = "dense_rank",
                    num_partitions: int | None = None) -> DataFrame:
    """``df`` with rank and/or dense-rank columns of ``value`` within ``partition_by``."""
    ranks = value_ranks(df, partition_by, value, descending, rank_name, dense_name, num_partitions)
    keys = [*partition_by, value]
    rank_cols = [c for c in (rank_name, dense_name) if c]
    joined = df.alias("_l").join(
        ranks.alias("_r"), [F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in keys], "inner")
    return joined.select(*[F.col(f"_l.{c}") for c in df.columns],
                         *[F.col(f"_r.{c}") for c in rank_cols])
