"""Frequent sets against an exact level-wise count in Python, pair affinity
against DuckDB, and duplicate matching against pairwise comparison."""

import math
import os
import unicodedata
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from starhouse import jobs
from starhouse.operators.basket import product_pair_affinity
from starhouse.operators.analytics_sql import PRODUCT_PAIR_AFFINITY_SQL
from starhouse.operators.matching import person_duplicates
from tests.compare import assert_same_rows


def exact_frequent_sets(baskets, min_count):
    """Level-wise enumeration with exact counts over every basket."""
    result = {}
    level = [frozenset([p]) for p in {p for b in baskets for p in b}]
    size = 1
    while level:
        counts = Counter()
        for b in baskets:
            if len(b) < size:
                continue
            for cand in level:
                if cand <= b:
                    counts[cand] += 1
        frequent = {c: n for c, n in counts.items() if n >= min_count}
        result.update(frequent)
        size += 1
        keys = list(frequent)
        level = list({a | b for a, b in combinations(keys, 2) if len(a | b) == size})
        level = [c for c in level if all(frozenset(s) in frequent for s in combinations(c, size - 1))]
    return result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_product_sets_are_exact(spark, folder):
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    table = pq.read_table(os.path.join(source, "order_detail.parquet"), columns=["SalesOrderID", "ProductID"])
    by_order = {}
    for order, product in zip(table.column(0).to_pylist(), table.column(1).to_pylist()):
        by_order.setdefault(order, set()).add(product)
    baskets = [frozenset(v) for v in by_order.values()]
    expected = exact_frequent_sets(baskets, math.ceil(len(baskets) / 100))
    got = {frozenset(r["items"]): r["orders"] for r in jobs.frequent_product_sets(spark, source).collect()}
    assert got == expected
    assert all(list(r["items"]) == sorted(r["items"]) for r in jobs.frequent_product_sets(spark, source).collect())


def test_pairs_of_large_equal_orders(spark):
    lines = spark.range(20 * 60).selectExpr("id % 20 AS SalesOrderID", "id div 20 AS ProductID")
    pairs = product_pair_affinity(lines, lines.select("ProductID").distinct()).collect()
    assert len(pairs) == 60 * 59 // 2
    assert all(p.product_a < p.product_b and p.orders == 20 and p.confidence_ab == 1 for p in pairs)


def test_pair_affinity_matches_pair_count(spark, odd_dir):
    assert_same_rows(jobs.product_pair_affinity(spark, odd_dir), PRODUCT_PAIR_AFFINITY_SQL, odd_dir)


def _fold(name):
    text = " ".join(name.split())
    text = unicodedata.normalize("NFKD", text)
    return "".join(ch for ch in text if not unicodedata.combining(ch)).casefold()


def test_duplicate_persons_match_pairwise_comparison(spark):
    # made-up persons for this test
    people = [
        (1, "Zoë", "Adler"), (2, " zoe ", "ADLER"), (3, "Zoe", "Adlér"),
        (4, "José", "Ruiz"), (5, "Jose", "Ruiz  Diaz"), (6, "jose", "ruiz diaz"),
        (7, "Ann", "Lee"), (8, None, "Lee"), (9, "Ann", None), (10, "Anna", "Lee"),
    ]
    person = spark.createDataFrame(people, "BusinessEntityID long, FirstName string, LastName string").selectExpr(
        "*", "CAST(NULL AS STRING) AS MiddleName", "CAST(NULL AS STRING) AS Suffix"
    )
    links = spark.createDataFrame([(1, 100), (2, 101), (3, 102), (5, 103), (6, 103)], "BusinessEntityID long, AddressID long")
    address = spark.createDataFrame(
        [(100, "01000"), (101, "01000"), (102, "02000"), (103, "03000")], "AddressID long, PostalCode string"
    )
    got = {r.BusinessEntityID: (r.cluster_id, r.cluster_size, r.shares_postal_code)
           for r in person_duplicates(person, links, address).collect()}
    named = [(i, _fold(f), _fold(l)) for i, f, l in people if f is not None and l is not None]
    clusters = {}
    for i, f, l in named:
        same = sorted(j for j, g, m in named if (g, m) == (f, l))
        if len(same) >= 2:
            clusters[i] = (same[0], len(same))
    assert {k: v[:2] for k, v in got.items()} == clusters
    assert {k for k, v in got.items() if v[2]} == {1, 2, 5, 6}
