"""Customers counted from stored daily summaries, against exact counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starhouse import jobs
from starhouse.plans.reach import CustomerReach, most_ordered_products
from starhouse.session import run_folder
from starhouse.sources import load_sources
from tests.compare import duckdb_rows

EXACT = """
WITH h AS (SELECT SalesOrderID, CustomerID, CAST(date_trunc('month', OrderDate) AS DATE) AS m FROM order_header),
l AS (SELECT DISTINCT ProductID, CustomerID, m FROM order_detail JOIN h USING (SalesOrderID)),
top AS (
  SELECT ProductID FROM order_detail JOIN h USING (SalesOrderID)
  GROUP BY 1 ORDER BY COUNT(DISTINCT SalesOrderID) DESC, 1 LIMIT 2),
months AS (SELECT CAST(UNNEST(generate_series(MIN(m), MAX(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM h),
p AS (SELECT a.m AS first_month, b.m AS last_month FROM months a JOIN months b ON a.m <= b.m),
buyers AS (
  SELECT first_month, last_month, CustomerID, COUNT(DISTINCT ProductID) AS products
  FROM p JOIN l ON m BETWEEN first_month AND last_month WHERE ProductID IN (FROM top) GROUP BY ALL)
SELECT first_month, last_month,
  (SELECT COUNT(DISTINCT CustomerID) FROM h WHERE m BETWEEN p.first_month AND p.last_month),
  (SELECT COUNT(*) FROM buyers b WHERE b.first_month = p.first_month AND b.last_month = p.last_month AND products = 2),
  (SELECT COUNT(*) FROM buyers b WHERE b.first_month = p.first_month AND b.last_month = p.last_month)
FROM p
"""


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_every_period_is_within_five_percent(spark, request, folder):
    source = request.getfixturevalue(folder)
    exact = {row[:2]: row[2:] for row in duckdb_rows(EXACT, source)[1]}
    found = {(r.first_month, r.last_month): (r.customers, r.customers_both) for r in jobs.customer_reach(spark, source).collect()}
    assert set(found) == set(exact)
    for period, (customers, both, either) in exact.items():
        assert abs(found[period][0] - customers) <= 0.05 * customers
        assert abs(found[period][1] - both) <= 0.05 * either


def test_days_can_be_added_one_after_another_and_again(spark, tiny_dir):
    source = load_sources(spark, tiny_dir)
    headers, lines = source["order_header"], source["order_detail"]
    products = most_ordered_products(headers, lines)
    whole, parts = (CustomerReach(spark, run_folder(spark, "reach")) for _ in range(2))
    whole.add(headers, lines)
    cut = F.lit(dt.datetime(2023, 5, 17))
    for part in (headers.where(F.col("OrderDate") < cut), headers.where(F.col("OrderDate") >= cut)):
        parts.add(part, lines)
    parts.add(headers.where(F.col("OrderDate") >= cut), lines)
    assert sorted(parts.by_period(*products).collect()) == sorted(whole.by_period(*products).collect())


def test_no_orders_give_no_periods(spark, tiny_dir):
    source = load_sources(spark, tiny_dir)
    reach = CustomerReach(spark, run_folder(spark, "reach"))
    reach.add(source["order_header"].limit(0), source["order_detail"])
    assert reach.by_period(None, None).collect() == []
