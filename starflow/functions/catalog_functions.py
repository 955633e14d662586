"""Functions published in the catalog for SQL callers.

Both are SQL functions: Catalyst inlines their bodies, so a call costs the same as the built-in
expression itself.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Share of the list price charged after the catalog discount.
DISCOUNT_FACTOR = "0.90"


def register_discount_func(spark: SparkSession, schema: str | None = None) -> str:
    """Create (or replace) ``discount_func(p_price DOUBLE) RETURNS DOUBLE``.

    With a schema the function is persistent in that schema; without one it is a temporary
    function of the session. Returns the name to call.
    """
    name = f"{schema}.discount_func" if schema else "discount_func"
    kind = "FUNCTION" if schema else "TEMPORARY FUNCTION"
    spark.sql(
        f"CREATE OR REPLACE {kind} {name}(p_price DOUBLE) RETURNS DOUBLE "
        f"RETURN p_price * {DISCOUNT_FACTOR}"
    )
    return name


def register_upper_func(spark: SparkSession) -> str:
    """Create (or replace) ``upper_func(STRING) RETURNS STRING``; NULL in gives NULL out."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION upper_func(p STRING) RETURNS STRING RETURN upper(p)")
    return "upper_func"
