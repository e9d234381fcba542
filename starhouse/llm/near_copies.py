"""Near-duplicate documents by SimHash, found in a binary trie.

A fingerprint has one bit per bit position of its shingles' hashes: the value
that more than half of them have set. Documents whose fingerprints differ in
few bits are linked, and links chain into groups.

The links come from joining the binary trie of all fingerprints with itself.
Two nodes are walked together and the bits in which their paths differ are
added up; a pair of nodes is dropped as soon as it exceeds the budget. The top
of the trie is walked by Spark: a fingerprint goes to the pairs that its prefix
forms with every prefix within the budget. Each pair of subtrees is then one
task's walk. Equal fingerprints are one leaf, so copies cost nothing there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.groups import smallest_reachable
from starhouse.llm.rows import row_key, take_rows
from starhouse.llm.workers import limit_batches
from starhouse.session import checkpointed

SUBTREE_ROWS = 20_000
_ONE = np.uint64(1)


def _fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(b" ".join(words), seed)
    shifted = [words[i:] for i in range(shingle_words)]
    hashes = np.fromiter(
        (digest(b" ".join(shingle), seed) for shingle in zip(*shifted)),
        np.uint64,
        len(words) - shingle_words + 1,
    )
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        part = hashes[at : at + (1 << 15)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    set_bits = np.flatnonzero(2 * counts > len(hashes))
    return sum(1 << int(bit) for bit in set_bits)


def simhash(text: Column | str, shingle_words: int = 3, seed: int = 42) -> Column:
    """64-bit SimHash of a text as a long.

    ASCII letters are lower-cased; shingles are ``shingle_words`` consecutive
    words joined by a space, repeats included; a shorter text is one shingle.
    A null text or one without words has fingerprint 0.
    """
    limit_batches(SparkSession.active())

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = (
                _fingerprint(value.as_buffer().to_pybytes() if value.is_valid else b"", shingle_words, seed)
                for value in texts.cast(pa.large_binary())
            )
            yield pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return fingerprints(text)


def _differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _walk(left: np.ndarray, right: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of two sorted fingerprint arrays that differ in at most
    ``budget`` bits, by walking both tries together from the root. A node is a
    range of the sorted array; node pairs are kept as arrays and go down one
    bit at a time. A pair of single leaves is compared at once."""
    found_left, found_right = [], []
    lo_l, hi_l = np.array([0]), np.array([len(left)])
    lo_r, hi_r = np.array([0]), np.array([len(right)])
    spent = np.array([0])
    for bit in range(63, -1, -1):
        leaves = (hi_l - lo_l == 1) & (hi_r - lo_r == 1)
        if leaves.any():
            a, b = lo_l[leaves], lo_r[leaves]
            near = _differing(left[a], right[b]) <= budget
            found_left.append(a[near])
            found_right.append(b[near])
            rest = ~leaves
            lo_l, hi_l, lo_r, hi_r, spent = (x[rest] for x in (lo_l, hi_l, lo_r, hi_r, spent))
        if not len(lo_l):
            break
        mid_l, mid_r = _split(left, lo_l, hi_l, bit), _split(right, lo_r, hi_r, bit)
        zero_l, one_l, zero_r, one_r = (lo_l, mid_l), (mid_l, hi_l), (lo_r, mid_r), (mid_r, hi_r)
        pairs = ((zero_l, zero_r, 0), (one_l, one_r, 0), (zero_l, one_r, 1), (one_l, zero_r, 1))
        lo_l, hi_l, lo_r, hi_r, spent = (
            np.concatenate(x)
            for x in zip(*((a[0], a[1], b[0], b[1], spent + cost) for a, b, cost in pairs))
        )
        alive = (hi_l > lo_l) & (hi_r > lo_r) & (spent <= budget)
        lo_l, hi_l, lo_r, hi_r, spent = (x[alive] for x in (lo_l, hi_l, lo_r, hi_r, spent))
    found_left.append(lo_l)
    found_right.append(lo_r)
    return np.concatenate(found_left), np.concatenate(found_right)


def _split(values: np.ndarray, lo: np.ndarray, hi: np.ndarray, bit: int) -> np.ndarray:
    """Where the one-branch of each node starts: the first value of the range
    with ``bit`` set. All values of a node agree in the bits above."""
    start = (values[lo] >> np.uint64(bit) | _ONE) << np.uint64(bit)
    return np.clip(np.searchsorted(values, start), lo, hi)


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``n`` nodes over the links."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        hooked = root.copy()
        np.minimum.at(hooked, root[a], low)
        np.minimum.at(hooked, root[b], low)
        hooked = hooked[hooked]
        if np.array_equal(hooked, root):
            return root
        root = hooked


def _balanced_first(fingerprints: DataFrame, rows: int) -> Column:
    """The fingerprint with its bits in another order, which leaves distances as
    they are. Bits that half of all fingerprints have set come first. A passage
    shared by many documents biases other bits, on which the top of the trie
    would not part them."""
    bit = lambda number: F.shiftrightunsigned("fingerprint", number).bitwiseAND(F.lit(1).cast("long"))
    ones = fingerprints.agg(*[F.sum(bit(number)).alias(str(number)) for number in range(64)]).first()
    by_balance = sorted(range(64), key=lambda number: abs(2 * (ones[number] or 0) - rows))
    moved = [F.shiftleft(bit(number), 63 - place) for place, number in enumerate(by_balance)]
    return reduce(lambda a, b: a.bitwiseOR(b), moved)


def _prefix(depth: int) -> Column:
    return F.shiftrightunsigned("ordered", 64 - depth) if depth else F.lit(0).cast("long")


def _depth(ordered: DataFrame, rows: int) -> int:
    """How many levels of the trie Spark walks: so many that subtrees have about
    ``SUBTREE_ROWS`` fingerprints, and up to six more while one is far larger."""
    depth = usual = max(0, int(np.ceil(np.log2(max(1, rows) / SUBTREE_ROWS))))
    while rows > SUBTREE_ROWS and depth < usual + 6:
        largest = ordered.groupBy(_prefix(depth)).count().agg(F.max("count")).first()[0]
        if largest <= 4 * SUBTREE_ROWS:
            break
        depth += 2
    return depth


def near_fingerprints(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (``a``, ``b``) between different values of the column
    ``fingerprint`` that connect all values at most ``max_bits`` apart.

    A walk returns its links as a spanning forest: every linked value once,
    with one value that stands for all it is connected to. That loses no connection and
    keeps the output linear in a dense group.
    """
    distinct = checkpointed(fingerprints.select("fingerprint").where("fingerprint is not null").distinct())
    rows = distinct.count()
    ordered = distinct.select("fingerprint", _balanced_first(distinct, rows).alias("ordered"))
    depth = _depth(ordered, rows)
    flips = [
        sum(1 << bit for bit in bits)
        for k in range(min(max_bits, depth) + 1)
        for bits in combinations(range(depth), k)
    ]
    paired = ordered.select(
        "fingerprint", "ordered", _prefix(depth).alias("own"), F.explode(F.array(*[F.lit(x).cast("long") for x in flips])).alias("flip")
    ).select(
        "fingerprint",
        "ordered",
        F.least("own", F.col("own").bitwiseXOR(F.col("flip"))).alias("node"),
        "flip",
        (F.col("own").bitwiseXOR(F.col("flip")) < F.col("own")).alias("second"),
    )

    def join_subtrees(rows: pa.Table) -> pa.Table:
        values = rows["ordered"].to_numpy().view(np.uint64)
        order = np.argsort(values)
        values, given = values[order], rows["fingerprint"].to_numpy()[order]
        second = rows["second"].to_numpy(zero_copy_only=False)[order]
        left, left_given = values[~second], given[~second]
        right, right_given = (values[second], given[second]) if second.any() else (left, left_given)
        if rows["flip"][0].as_py() and right is left:
            right = left[:0]
        if not len(left) or not len(right):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        i, j = _walk(left, right, max_bits)
        nodes = np.concatenate([left_given, right_given]) if right is not left else left_given
        root = _forest(len(nodes), i, j + (len(left) if right is not left else 0))
        linked = root != np.arange(len(nodes))
        return pa.table({"a": nodes[root[linked]], "b": nodes[linked]})

    return paired.groupBy("node", "flip").applyInArrow(join_subtrees, "a long, b long")


def _fingerprint_roots(marked: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint``, its smallest ``first_doc`` and the ``root`` of its group."""
    groups = smallest_reachable(near_fingerprints(marked, max_bits))
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    return classes.join(groups, classes["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root")
    )


def near_copy_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, seed: int = 42
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    ``component_id`` is the smallest doc_id that links reach, the document's
    own included. Texts without words share fingerprint 0 and so form a group
    like any other. A row without a doc_id gets a null component unless its
    fingerprint is linked to a document that has one.
    """
    marked = checkpointed(
        docs.select("doc_id", simhash(F.col("text"), shingle_words, seed).alias("fingerprint"))
    )
    placed = _fingerprint_roots(marked, max_bits)
    smallest = placed.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    by_fingerprint = placed.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(by_fingerprint, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group: that with the smallest doc_id.

    A row without a doc_id stays only where no row of its group has one. Among
    rows that share the doc_id, or have none, a hash of the row decides.
    """
    marked = checkpointed(
        docs.select("doc_id", row_key(docs).alias("row"), simhash(F.col("text"), shingle_words).alias("fingerprint"))
    )
    # Within a fingerprint first, so that a common one is summed up before the join.
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")
    firsts = marked.groupBy("fingerprint").agg(F.min(order).alias("first"))
    kept = (
        firsts.join(_fingerprint_roots(marked, max_bits).select("fingerprint", "root"), "fingerprint")
        .groupBy("root")
        .agg(F.min("first").alias("first"))
    )
    return take_rows(docs, kept.select("first.row", F.lit(1).alias("copies")))
