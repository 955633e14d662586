"""Named data-quality rules: keep rows that satisfy every rule, count the ones that do not.

A rule is SQL boolean text. A row passes a rule only when the rule evaluates to TRUE, so a
NULL result fails it. The gate works on batch and streaming DataFrames alike; per-rule failure
counts are available as an aggregate (``rule_failures``) or, without a second pass over the
data, as observed metrics of the gated query (``observe_rule_failures``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# The two rules that product rows must satisfy before they enter the product history.
PRODUCT_RULES = {
    "rule1": "product_id IS NOT NULL",
    "rule2": "product_name IS NOT NULL",
}


def _passes(rule: str) -> Column:
    return F.coalesce(F.expr(rule), F.lit(False))


def expect_all_or_drop(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Rows for which every rule is TRUE; other rows are dropped, not repaired."""
    if not rules:
        return df
    return df.where(reduce(lambda a, b: a & b, [_passes(r) for r in rules.values()]))


def _failure_aggregates(rules: dict[str, str]) -> list[Column]:
    fails = {name: ~_passes(rule) for name, rule in rules.items()}
    any_fail = reduce(lambda a, b: a | b, fails.values()) if fails else F.lit(False)
    return [
        *[F.count_if(cond).alias(name) for name, cond in fails.items()],
        F.count_if(any_fail).alias("any"),
        F.count(F.lit(1)).alias("checked_rows"),
    ]


def rule_failures(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """One row per rule (plus ``any``): rule_name, failed_rows, checked_rows."""
    totals = df.agg(*_failure_aggregates(rules))
    names = [*rules, "any"]
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return totals.select(F.expr(f"stack({len(names)}, {stack}) AS (rule_name, failed_rows)"),
                         F.col("checked_rows"))


def observe_rule_failures(df: DataFrame, rules: dict[str, str],
                          name: str = "quality") -> tuple[DataFrame, Observation | str]:
    """Attach per-rule failure counts to ``df`` as observed metrics.

    For a batch frame returns an ``Observation`` whose ``get`` holds the counts after the first
    action; for a stream returns the metric name reported in the query progress.
    """
    if df.isStreaming:
        return df.observe(name, *_failure_aggregates(rules)), name
    obs = Observation(name)
    return df.observe(obs, *_failure_aggregates(rules)), obs
