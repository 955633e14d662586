"""Version history (type-2 slowly changing dimension) and change logs.

``scd2_history`` turns keyed, sequenced change rows into one row per version with half-open
validity intervals ``[valid_from, valid_to)``. It is a pure function of the distinct change
rows, so the result does not depend on arrival order, late versions, re-sent rows or how the
rows were batched; an incremental maintainer recomputes the touched keys with it.

The windows are partitioned by the entity key and run on distinct versions only, after a
map-side de-duplication of re-sent rows, so the per-task work is bounded by the number of
versions of one entity rather than by the number of rows that mention it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class SequenceConflictError(ValueError):
    """Two different versions of one key share a sequence value, or a sequence is NULL."""


def check_sequence(versions: DataFrame, key: str, sequence: str) -> None:
    """Fail when a key has two different versions at one sequence value or a NULL sequence."""
    bad = (versions.groupBy(key, sequence).agg(F.count(F.lit(1)).alias("versions"))
           .where((F.col("versions") > 1) | F.col(sequence).isNull())
           .limit(1).collect())
    if bad:
        raise SequenceConflictError(f"ambiguous or missing sequence for {bad[0].asDict()}")


def scd2_history(changes: DataFrame, key: str, sequence: str, tracked: Sequence[str],
                 check: bool = True) -> DataFrame:
    """One row per kept version: key, tracked columns, valid_from, valid_to, is_current.

    Per key, distinct (sequence, tracked values) are taken in sequence order and a version whose
    tracked values all equal the previous kept one's (NULL equal to NULL) is dropped.
    ``valid_to`` is the next kept version's ``valid_from``, NULL for the current version.
    """
    tracked = list(tracked)
    versions = changes.select(key, sequence, *tracked).distinct()
    if check:
        check_sequence(versions, key, sequence)
    by_key = Window.partitionBy(key).orderBy(F.col(sequence).asc())
    values = F.struct(*[F.col(c) for c in tracked])
    previous = F.lag(values).over(by_key)
    kept = (versions.withColumn("_sf_prev", previous)
            .where(F.col("_sf_prev").isNull() | ~F.col("_sf_prev").eqNullSafe(values))
            .drop("_sf_prev"))
    return (kept.withColumn("valid_to", F.lead(F.col(sequence)).over(by_key))
            .select(key, *tracked, F.col(sequence).alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def as_of(history: DataFrame, moment: Column | datetime | str,
          valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """The version of each key valid at ``moment``: valid_from <= moment < valid_to (or open)."""
    t = moment if isinstance(moment, Column) else F.lit(moment).cast("timestamp")
    return history.where((F.col(valid_from) <= t) & (F.col(valid_to).isNull() | (F.col(valid_to) > t)))


def value_changes(history: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Consecutive versions of a key whose ``value`` differs (NULL differs from any number and
    equals NULL): key, changed_at (the new version's ``order``), old and new value."""
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return (history.select(key, order, value,
                           F.lag(value).over(w).alias("_sf_old"),
                           F.row_number().over(w).alias("_sf_n"))
            .where((F.col("_sf_n") > 1) & ~F.col("_sf_old").eqNullSafe(F.col(value)))
            .select(key, F.col(order).alias("changed_at"), F.col("_sf_old").alias(f"old_{value}"),
                    F.col(value).alias(f"new_{value}")))


def attribute_changes(rows: DataFrame, key: str, order: Sequence[Column], tracked: Sequence[str],
                      changed_at: str) -> DataFrame:
    """Per key, rows in ``order``; for every row whose tracked values differ from the previous
    row's (NULL equal to NULL), one output row per differing column: key, changed_at,
    column_name, old_value, new_value (values as text).

    A row equal to its predecessor produces nothing, so comparing with the previous row equals
    comparing with the previous row that was kept. Exact copies of a row are therefore dropped
    first, with a partial aggregate before the shuffle, so a large group of copies never reaches
    the per-key window as more than one row.
    """
    tracked = list(tracked)
    rows = rows.distinct()
    w = Window.partitionBy(key).orderBy(*order)
    values = F.struct(*[F.col(c).cast("string").alias(c) for c in tracked])
    with_prev = rows.select(key, changed_at, values.alias("_sf_new"),
                            F.lag(values).over(w).alias("_sf_old"))
    diffs = F.filter(
        F.array(*[F.struct(F.lit(c).alias("column_name"),
                           F.col(f"_sf_old.{c}").alias("old_value"),
                           F.col(f"_sf_new.{c}").alias("new_value"))
                  for c in tracked]),
        lambda d: ~d["old_value"].eqNullSafe(d["new_value"]))
    return (with_prev.where(F.col("_sf_old").isNotNull())
            .select(key, F.col(changed_at).alias("changed_at"), F.explode(diffs).alias("_sf_d"))
            .select(key, "changed_at", "_sf_d.column_name", "_sf_d.old_value", "_sf_d.new_value"))
