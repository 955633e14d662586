"""Jobs whose results are approximate or rely on Python semantics, checked against exact
brute-force answers computed with DuckDB or Python."""

from __future__ import annotations

import math

import pytest

from conftest import duck, folder
from starflow import queries as q
from starflow.query_sql import CURRENT_ORDERS_CTE, SILVER_CUSTOMERS_CTE


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_approx_distinct_customers_within_five_percent(spark, data):
    got = {r.domains: r.approx_customers for r in q.approx_distinct_customers_by_domain(spark, folder(data)).collect()}
    exact = dict(duck(folder(data)).execute(
        f"WITH {SILVER_CUSTOMERS_CTE} SELECT domains, count(DISTINCT customer_id) FROM silver_customers "
        f"GROUP BY domains").fetchall())
    assert set(got) == set(exact)
    for domain, n in exact.items():
        if n == 0:
            assert got[domain] == 0
        else:
            assert abs(got[domain] - n) <= 0.05 * n, (domain, got[domain], n)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_quantiles_land_within_one_percent_of_rank(spark, data):
    con = duck(folder(data))
    amounts = {}
    for year, amount in con.execute(
            f"WITH {CURRENT_ORDERS_CTE} SELECT year, total_amount FROM current_orders "
            f"WHERE year IS NOT NULL AND total_amount IS NOT NULL").fetchall():
        amounts.setdefault(year, []).append(amount)
    rows = q.order_amount_quantiles_by_year(spark, folder(data)).collect()
    assert {r.year for r in rows} == set(amounts)
    for r in rows:
        values = sorted(amounts[r.year])
        n = len(values)
        assert r.amounts == n
        for quantile, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low = max(1, math.floor(quantile * n - 0.01 * n))
            high = min(n, math.ceil(quantile * n + 0.01 * n))
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and any(low <= p <= high for p in positions), (r.year, quantile, got)


def test_upper_func_matches_python_upper(spark):
    path = folder("odd")
    rows = q.python_udf_upper(spark, path).collect()
    assert len(rows) == duck(path).execute("SELECT count(*) FROM shop_products").fetchone()[0]
    for r in rows:
        assert r.brand_upper == (r.brand.upper() if r.brand is not None else None)
        assert r.brand_upper is None or r.brand_upper.upper() == r.brand_upper
