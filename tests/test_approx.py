"""Approximate jobs stay within their stated error of the exact answer."""


import pytest

from starhouse import jobs
from tests.compare import duckdb_rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_distinct_customers_within_five_percent(spark, request, folder):
    source = request.getfixturevalue(folder)
    _, exact = duckdb_rows(
        "SELECT CAST(date_trunc('month', OrderDate) AS DATE), COUNT(DISTINCT CustomerID) "
        "FROM order_header GROUP BY 1", source)
    exact = dict(exact)
    got = {r.month: r.customers for r in jobs.approx_distinct_customers_monthly(spark, source).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_quantiles_within_one_percent_of_rank(spark, small_dir):
    _, rows = duckdb_rows("SELECT TerritoryID, TotalDue FROM order_header", small_dir)
    groups = {}
    for t, v in rows:
        groups.setdefault(t, []).append(v)
    got = {r.TerritoryID: (r.p50, r.p95) for r in jobs.approx_order_value_quantiles(spark, small_dir).collect()}
    assert set(got) == set(groups)
    for t, values in groups.items():
        values.sort()
        n = len(values)
        for q, value in zip((0.5, 0.95), got[t]):
            target = q * n
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1.0, 0.01 * n) + 1


def test_top_products_cover_every_product_on_one_percent_of_lines(spark, small_dir):
    _, rows = duckdb_rows("SELECT ProductID, COUNT(*) FROM order_detail GROUP BY 1", small_dir)
    total = sum(n for _, n in rows)
    got = {r.ProductID: r.lines for r in jobs.approx_top_products(spark, small_dir).collect()}
    for product, n in rows:
        if n >= 0.01 * total:
            assert abs(got[product] - n) <= 0.001 * total
    assert all(dict(rows)[p] >= 0.009 * total for p in got)
