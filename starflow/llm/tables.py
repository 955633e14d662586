"""Intermediate tables of jobs, and column names that can't clash with those of the input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.session import scratch_dir


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written as Parquet under the shared checkpoint folder and read back.

    Unlike a checkpoint, the result carries no size estimate from the plan before it; in a loop of
    joins such estimates multiply until planning takes all the driver's memory.
    """
    path = scratch_dir(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def quoted(column: str) -> str:
    """The name of a column as an expression, whatever signs it holds."""
    return "`" + column.replace("`", "``") + "`"


def numbered(columns: list[str]) -> list[Column]:
    """Columns under the names c0, c1 and so on, which leave all others free; see ``restored``."""
    return [F.col(quoted(c)).alias(f"c{i}") for i, c in enumerate(columns)]


def restored(columns: list[str]) -> list[Column]:
    """Numbered columns under their own names."""
    return [F.col(f"c{i}").alias(c) for i, c in enumerate(columns)]
