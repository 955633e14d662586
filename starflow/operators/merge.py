"""Keyed upsert of a source into a target, expressed with joins.

``upsert`` replaces target rows whose key occurs in the source, inserts source rows with new
keys and keeps every other target row; it never deletes. It equals MERGE ... WHEN MATCHED
UPDATE * WHEN NOT MATCHED INSERT * as long as keys are unique on both sides, which
``merge_into`` checks before anything is written. Keys are matched NULL-safely, so a row
whose key holds a NULL matches the row with the same NULL key instead of being inserted again.

The source is written to the session's scratch folder once, so its plan runs once and Spark knows
its size: the anti join that finds the rows to keep is a broadcast for a small source, and the
target is then read without a shuffle. A merge that would repeat a key fails before a table version
is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starflow.session import bounded_tasks, scoped_conf
from starflow.sources import catalog
from starflow.sources.files import written_once


class DuplicateKeyError(ValueError):
    """The merge source or target holds the same key more than once."""


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur in more than one row (NULLs compare equal), with their row count."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def repeated_key(df: DataFrame, keys: Sequence[str]) -> list[Row]:
    """One of the keys that repeat in ``df``, if any."""
    with scoped_conf(df.sparkSession, bounded_tasks(df.sparkSession)):
        return duplicate_keys(df, keys).limit(1).collect()


def check_unique(df: DataFrame, keys: Sequence[str], side: str) -> None:
    """Fail with ``DuplicateKeyError`` when ``keys`` repeat in ``df``."""
    sample = repeated_key(df, keys)
    if sample:
        raise DuplicateKeyError(f"{side} holds duplicate keys {list(keys)}, e.g. {sample[0].asDict()}")


def untouched_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key (NULL-safe) does not occur in the source."""
    t, s = target.alias("_t"), source.select(*keys).alias("_s")
    return t.join(s, [F.col(f"_t.{k}").eqNullSafe(F.col(f"_s.{k}")) for k in keys], "left_anti")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is absent from the source, plus every source row.

    Columns are aligned by name: the target's columns first, then columns only the source has; a
    column missing on one side is NULL for that side's rows.
    """
    source = written_once(source)
    return untouched_rows(target, source, keys).unionByName(source, allowMissingColumns=True)


def merge_into(source: DataFrame, name: str, root: str, keys: Sequence[str]) -> str:
    """Upsert ``source`` into the table ``name`` stored under ``root``; create it when no
    complete version exists. Returns the path of the current version.

    Keys that repeat in the source, or in target rows that the source does not replace, fail the
    job with ``DuplicateKeyError`` before anything is written. A source without rows or new columns
    leaves the current version in place.
    """
    spark = source.sparkSession
    source = written_once(source)
    check_unique(source, keys, f"merge source for {name}")
    current = catalog.latest_version(spark, root)
    if current is None:
        return catalog.publish(source, name, root)
    target = spark.read.parquet(current)
    if set(source.columns) <= set(target.columns) and source.isEmpty():
        catalog.point_table(spark, name, current)
        return current
    kept = untouched_rows(target, source, keys)
    if repeated_key(target, keys):  # rare, and no fault if the source replaces those rows
        check_unique(kept, keys, f"target {name}")
    return catalog.publish(kept.unionByName(source, allowMissingColumns=True), name, root)
