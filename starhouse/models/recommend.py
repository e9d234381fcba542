"""Product recommendations from products bought together.

A customer's candidates are the products that share orders with what the
customer has bought. Each bought product votes for its partners with the share
of its orders that also hold the partner; the votes add up to the score.
Products the customer already has are left out.

There are far more votes than purchases or partners, so they are never stored
or shuffled: groups of customers meet blocks of partners, and each such pair
adds up its votes in memory and returns only its best products per customer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from starhouse.operators.basket import pair_orders, product_orders
from starhouse.session import checkpointed

# What one task holds at most, but for uneven hashing: purchases of its
# customers, and links from a product to a partner.
GROUP_PURCHASES = 8_000_000
BLOCK_LINKS = 8_000_000
# Smaller groups than this aren't worth another copy of the links.
LEAST_PURCHASES = 100_000
# Votes added up at a time.
RUN_VOTES = 1_000_000


def partners(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """``ProductKey``, ``partner`` and ``share`` (of the product's orders that
    hold the partner) for every pair of products in ``min_orders`` orders."""
    bought = lines.select("SalesOrderID", F.col("ProductKey").alias("ProductID")).distinct()
    singles = checkpointed(product_orders(bought, min_orders))
    pairs = checkpointed(pair_orders(bought, singles, min_orders))
    both = pairs.select(F.col("product_a").alias("ProductID"), F.col("product_b").alias("partner"), "orders").unionByName(
        pairs.select(F.col("product_b").alias("ProductID"), F.col("product_a").alias("partner"), "orders")
    )
    return both.join(singles, "ProductID").select(
        F.col("ProductID").alias("ProductKey"), "partner", (F.col("orders") / F.col("product_orders")).alias("share")
    )


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The lengths of a column's lists, and their values in one array."""
    lists = column.combine_chunks()
    return lists.value_lengths().to_numpy(zero_copy_only=False), lists.flatten().to_numpy(zero_copy_only=False)


def _summed(cells: np.ndarray, shares: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``cells`` (below ``size``) in ascending order and the sum of ``shares`` of each."""
    if size <= 4 * len(cells):
        sums = np.bincount(cells, shares, size)
        found = np.flatnonzero(sums)
        return found, sums[found]
    found, at = np.unique(cells, return_inverse=True)
    return found, np.bincount(at, shares, len(found))


def _best(rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest positive ``scores`` of each row, the first of equals; ``rows`` ascend."""
    if not len(rows):
        return np.empty(0, np.int64)
    scores = scores.copy()
    starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    lengths = np.diff(np.r_[starts, len(rows)])
    best = []
    for _ in range(k):
        highest = np.maximum.reduceat(scores, starts)
        equal = np.flatnonzero((scores == np.repeat(highest, lengths)) & (scores > 0))
        first = equal[np.unique(rows[equal], return_index=True)[1]]
        best.append(first)
        scores[first] = 0
    return np.concatenate(best)


def _runs(votes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of customers with about ``RUN_VOTES`` of ``votes`` together, or one customer with more."""
    ends, start = np.cumsum(votes), 0
    while start < len(votes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + RUN_VOTES, "right")))
        yield start, stop
        start = stop


def best_partners(links: pa.Table, buyers: pa.Table, k: int) -> pa.Table:
    """The ``k`` best new products of each of ``buyers`` among the partners in ``links``."""
    n_partners, partner = _lists(links["partners"])
    share = _lists(links["shares"])[1]
    n_bought, bought = _lists(buyers["products"])
    partners, partner = np.unique(partner, return_inverse=True)
    products = links["ProductKey"].to_numpy()
    by_key = np.argsort(products)
    starts = np.cumsum(n_partners) - n_partners

    def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return at, keys[at] == wanted

    found = [np.empty(0, np.int64)], [np.empty(0, partners.dtype)], [np.empty(0)]
    if len(partners) and len(bought):
        at, votes = find(products[by_key], bought)
        link, own = by_key[at], find(partners, bought)
        count = np.where(votes, n_partners[link], 0)
        ends = np.r_[0, np.cumsum(n_bought)]
        total = np.r_[0, np.cumsum(count)][ends]
        for first, last in _runs(np.diff(total)):
            part = slice(ends[first], ends[last])
            row = np.repeat(np.arange(last - first), n_bought[first:last]) * len(partners)
            n = count[part]
            vote = np.repeat(starts[link[part]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            cells, scores = _summed(np.repeat(row, n) + partner[vote], share[vote], (last - first) * len(partners))
            if len(cells):
                at, known = find(cells, (row + own[0][part])[own[1][part]])
                scores[at[known]] = 0
            rows, columns = np.divmod(cells, len(partners))
            best = _best(rows, scores, k)
            for values, new in zip(found, (rows[best] + first, partners[columns[best]], scores[best])):
                values.append(new)
    rows, keys, scores = map(np.concatenate, found)
    return pa.table({"CustomerKey": buyers["CustomerKey"].take(pa.array(rows)), "ProductKey": keys, "score": scores})


def recommend(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best new products per customer: CustomerKey, ProductKey, rank, score.

    All partners of each product vote. Ties go to the smaller product key. A
    customer whose purchases have no new partner gets no row.
    """
    bought = checkpointed(fact.select("CustomerKey", "ProductKey").distinct())
    linked = checkpointed(partners(fact))
    purchases = bought.count()
    blocks = max(1, -(-linked.count() // BLOCK_LINKS))
    cores = fact.sparkSession.sparkContext.defaultParallelism
    groups = max(1, -(-purchases // GROUP_PURCHASES), min(-(-cores // blocks), purchases // LEAST_PURCHASES))

    links = (
        linked.groupBy("ProductKey", F.pmod(F.xxhash64("partner"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list("partner").alias("partners"), F.collect_list("share").alias("shares"))
        .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    )
    buyers = (
        bought.groupBy("CustomerKey")
        .agg(F.sort_array(F.collect_list("ProductKey")).alias("products"))
        .withColumn("group", F.pmod(F.xxhash64("CustomerKey"), F.lit(groups)).cast("int"))
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    )
    kinds = StructType([fact.schema["CustomerKey"], fact.schema["ProductKey"], StructField("score", DoubleType())])
    scored = links.groupBy("group", "block").cogroup(buyers.groupBy("group", "block")).applyInArrow(
        lambda links, buyers: best_partners(links, buyers, k), kinds
    )
    best = Window.partitionBy("CustomerKey").orderBy(F.desc("score"), "ProductKey")
    return (
        scored.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("CustomerKey", "ProductKey", "rank", "score")
    )
