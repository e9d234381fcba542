"""Sales levels: the cut of a series against all cuts, and whole series per product."""

import math
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from starhouse import jobs
from starhouse.models.levels import level_periods
from starhouse.operators.star_sql import FACT_SALES_SQL
from tests.compare import duckdb_rows


def best_of_all_cuts(counts):
    n = len(counts)
    found = []
    for boundaries in (c for k in range(n) for c in combinations(range(1, n), k)):
        edges = (0, *boundaries, n)
        parts = [(sum(counts[a:b]), b - a) for a, b in zip(edges, edges[1:])]
        score = sum(s * math.log(s / m) for s, m in parts if s) - len(boundaries) * math.log(n)
        found.append((-round(score, 7), len(boundaries), boundaries))
    edges = (0, *min(found)[2], n)
    return list(zip(edges, edges[1:]))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2, 3, 10, 11, 40]), min_size=1, max_size=9))
def test_the_cut_is_the_best_of_all(counts):
    assert level_periods(counts) == best_of_all_cuts(counts)


def test_a_lasting_change_is_found_and_noise_is_not():
    assert level_periods([20, 22, 19, 21, 60, 58, 63, 61]) == [(0, 4), (4, 8)]
    assert level_periods([20, 22, 19, 21, 20, 23, 18, 21]) == [(0, 8)]


def test_periods_cover_each_series(spark, small_dir):
    _, months = duckdb_rows(
        f"""WITH f AS (SELECT ProductKey, SalesOrderID, CAST(date_trunc('month', OrderDate) AS DATE) AS m FROM ({FACT_SALES_SQL}))
        SELECT ProductKey, MIN(m), (SELECT MAX(m) FROM f), (SELECT COUNT(*) FROM (SELECT DISTINCT SalesOrderID, m FROM f g WHERE g.ProductKey = f.ProductKey))
        FROM f GROUP BY 1""", small_dir)
    found = {}
    for row in sorted(jobs.product_level_shifts(spark, small_dir).collect()):
        found.setdefault(row.ProductKey, []).append(row)
    assert set(found) == {row[0] for row in months}
    for product, first, last, orders in months:
        periods = found[product]
        assert (periods[0].first_month, periods[-1].last_month) == (first, last)
        assert sum(p.orders for p in periods) == orders
        for a, b in zip(periods, periods[1:]):
            assert (b.first_month.year * 12 + b.first_month.month) - (a.last_month.year * 12 + a.last_month.month) == 1
