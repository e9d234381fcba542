"""Quarantines and the tables they guard partition their inputs exactly."""

from starhouse import jobs
from starhouse.sources import load_sources


def test_accounts_are_in_the_dimension_or_rejected(spark, odd_dir):
    accounts = load_sources(spark, odd_dir)["sales_customer"].select("CustomerID")
    kept = {r.CustomerID for r in jobs.dim_customer(spark, odd_dir).select("CustomerID").distinct().collect()}
    rejected = [r.CustomerID for r in jobs.customer_rejected_accounts(spark, odd_dir).collect()]
    assert len(rejected) == len(set(rejected))
    assert not kept & set(rejected)
    assert kept | set(rejected) == {r.CustomerID for r in accounts.collect()}


def test_fact_and_rejected_lines_add_up_to_all_lines(spark, odd_dir):
    lines = load_sources(spark, odd_dir)["order_detail"].count()
    fact = jobs.fact_sales(spark, odd_dir).count()
    rejected = jobs.fact_rejected_lines(spark, odd_dir).count()
    assert fact + rejected == lines
