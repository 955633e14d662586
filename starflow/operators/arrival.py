"""Arrival order and "latest arrival per key" deduplication.

Landing rows carry the file they came in (``source_file``) and that file's arrival time
(``landed_at``). A later arrival supersedes an earlier one: greatest ``landed_at``, then
greatest ``source_file``, then the remaining columns compared in table order with NULL lowest.

``latest_per_key`` expresses this as ``max(struct(...))`` grouped by the key. Spark evaluates
it with a partial aggregate before the shuffle, so exact copies and re-sent rows collapse on
the map side and a key holding a large share of the rows never lands whole in one task.
The result is independent of physical order and partitioning, unlike ``dropDuplicates``.

``latest_where_few_repeat`` gives the same rows for tables in which most keys occur once, such as orders:
only the keys are moved to find those that repeat, and whole rows are compared for these alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.sources.files import written_once

ARRIVAL_COLUMNS = ("landed_at", "source_file")
#: Repeated keys that are sent to every task at most; beyond that, all rows are moved.
MAX_REPEATED_KEYS = 4_000_000


def arrival_order_columns(df: DataFrame, keys: Sequence[str],
                          arrival: Sequence[str] = ARRIVAL_COLUMNS) -> list[str]:
    """Columns compared to order two rows of one key: arrival columns, then the rest."""
    rest = [c for c in df.columns if c not in keys and c not in arrival]
    return [*arrival, *rest]


def arrival_struct(df: DataFrame, keys: Sequence[str],
                   arrival: Sequence[str] = ARRIVAL_COLUMNS) -> Column:
    """A struct whose natural ordering is the arrival order of rows sharing ``keys``."""
    return F.struct(*[F.col(c) for c in arrival_order_columns(df, keys, arrival)])


def latest_per_key(df: DataFrame, keys: Sequence[str] | str,
                   arrival: Sequence[str] = ARRIVAL_COLUMNS,
                   drop_null_keys: bool = False) -> DataFrame:
    """One row per distinct key: the latest arrival, with all columns unchanged.

    NULL keys form their own group unless ``drop_null_keys`` is set.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    order_cols = arrival_order_columns(df, keys, arrival)
    latest = (df.groupBy(*keys)
              .agg(F.max(F.struct(*[F.col(c) for c in order_cols])).alias("_latest")))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c)
                           for c in df.columns])


def latest_where_few_repeat(df: DataFrame, key: str) -> DataFrame:
    """``latest_per_key`` for a table in which few keys repeat: rows whose key occurs once stay where they
    are. The repeated keys are looked up first, so ``df`` is read once more, but just its key."""
    repeated = written_once(df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_sf_n"))
                            .where("_sf_n > 1").select(F.col(key).alias("_sf_repeated")))
    if repeated.count() > MAX_REPEATED_KEYS:
        return latest_per_key(df, key)
    marked = df.join(F.broadcast(repeated), F.col(key) == F.col("_sf_repeated"), "left")
    once = F.col("_sf_repeated").isNull() & F.col(key).isNotNull()
    return marked.where(once).select(*df.columns).unionByName(latest_per_key(marked.where(~once).select(*df.columns), key))
