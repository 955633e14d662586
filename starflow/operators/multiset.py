"""Multisets stored as (row, count) and expanded back into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expand_counts(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Each row of ``df`` repeated ``count_col`` times (the count column is dropped).

    Counts are first cut into chunks of at most ``chunk`` copies and the chunks are spread over
    partitions before they are expanded, so a row repeated a huge number of times is expanded by
    many tasks instead of one, and no task materialises more than ``chunk`` copies at once.
    """
    columns = [c for c in df.columns if c != count_col]
    n = F.col(count_col).cast("long")
    chunks = (df.where(n > 0)
              .withColumn("_sf_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                            F.floor((n - 1) / F.lit(chunk)).cast("long"))))
              .withColumn("_sf_size", F.least(F.lit(chunk).cast("long"), n - F.col("_sf_chunk") * F.lit(chunk)))
              .repartition("_sf_chunk", *columns))
    return (chunks.withColumn("_sf_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_sf_size"))))
            .select(*columns))
