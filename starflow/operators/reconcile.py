"""Compare two tables row by row, without keys: which rows of one have no counterpart in the other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(expected: DataFrame, actual: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per value of ``by``: ``expected_rows``, ``actual_rows``, ``missing_rows`` (expected without a
    counterpart) and ``surplus_rows`` (actual without one).

    Rows pair off one to one when all ``columns`` are equal, NULL equal to NULL. Equal rows are counted
    before the shuffle, so many copies of a row cost no more than one.
    """
    sides = [side.select(*columns, F.lit(e).alias("_expected"), F.lit(1 - e).alias("_actual")) for side, e in ((expected, 1), (actual, 0))]
    rows = sides[0].unionByName(sides[1]).groupBy(*columns).agg(F.sum("_expected").alias("_e"), F.sum("_actual").alias("_a"))
    return rows.groupBy(*by).agg(
        F.sum("_e").alias("expected_rows"), F.sum("_a").alias("actual_rows"),
        F.sum(F.greatest(F.col("_e") - F.col("_a"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("_a") - F.col("_e"), F.lit(0))).alias("surplus_rows"))
