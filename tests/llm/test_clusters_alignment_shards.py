"""Clustering, tokenizer alignment and sharding against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starhouse.llm import alignment, clusters, shards
from starhouse.llm.tokens import vocabulary_path


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster string")


def test_clusters_equal_a_plain_k_means(spark):
    draw = random.Random(2)
    rows = [(i, [draw.gauss(i % 5, 0.4) for _ in range(3)], "kept") for i in range(300)]
    rows += [(300 + i, rows[0][1], "copy") for i in range(40)]
    odd = [(400, None, ""), (401, [1.0], ""), (402, [1.0, None, 2.0], ""), (403, [1.0, math.nan, 2.0], ""),
           (404, [1.0, math.inf, 2.0], ""), (405, [1e30, 0.0, 0.0], ""), (None, [0.0, 0.0, 0.0], "")]
    found = clusters.cluster_vectors(vectors(spark, rows + odd), clusters=6, rounds=4, dimensions=3)
    kept = rows + odd[-1:]
    points = np.floor(1024 * np.array([row[1] for row in kept], np.float32).astype(float)).astype(int)
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest())
    centroids = points[order[:6]].copy()
    nearest = lambda: ((points[:, None] - centroids) ** 2).sum(axis=2)
    for _ in range(4):
        cluster = nearest().argmin(axis=1)
        for k in set(cluster):
            centroids[k] = points[cluster == k].sum(axis=0) // (cluster == k).sum()
    expected = {row[0]: (d.argmin(), d.min()) for row, d in zip(kept, nearest())}
    assert {row.vec_id: (row.cluster, row.distance) for row in found.assigned.collect()} == expected
    assert found.centroids.tolist() == centroids.tolist()
    described = clusters.described(found).collect()
    assert {row.inertia for row in described} == {sum(d for _, d in expected.values())}


def test_search_takes_the_smaller_of_equally_near_centroids():
    search = clusters.Orchard(np.array([[4, 0], [0, 0], [4, 0], [2, 2], [-2, 0]]))
    points = np.array([[2, 0], [4, 1], [0, 0], [-1, 0], [3, 1]])
    assert search.nearest(points)[0].tolist() == [0, 0, 1, 1, 0]


def test_clusters_of_few_or_no_vectors(spark):
    assert clusters.described(clusters.cluster_vectors(vectors(spark, []), dimensions=2)).count() == 0
    two = clusters.cluster_vectors(vectors(spark, [(1, [0.0, 1.0], ""), (2, [5.0, 1.0], "")]), dimensions=2)
    assert sorted(row.distance for row in two.assigned.collect()) == [0, 0]


# Made-up texts with special strings, odd blanks and characters that one vocabulary can't spell.
PIECES = ["a", "the", "Ing", " ", "  ", "\n", "\t", ".", "\r", "$", "});", "é", "漢", "▁", "<s>", "<|endoftext|>",
          "12", "\xa0", "́", "\x00", "'s", "…"]


def unit_bytes():
    """The character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


def aligned(text, first, second, units):
    """Groups and links of one text, token by token."""
    a = first.encode(f" {text}", add_special_tokens=False).ids
    b = second.encode(text)
    a_bytes = [bytes(units[c] for c in first.id_to_token(i)) for i in a]
    b_bytes = [
        bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
        else second.id_to_piece(i).replace("▁", " ").encode() for i in b
    ]
    if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {f" {text}".encode()}:
        return [], [], [], []
    a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
    groups, links, start = [], [], 0
    for end in sorted(set(a_ends) & set(b_ends)):
        inside = [[i for i, stop in zip(ids, ends) if start < stop <= end] for ids, ends in ((a, a_ends), (b, b_ends))]
        groups.append("|".join(",".join(map(str, ids)) for ids in inside))
        links.append((inside[0][-1], inside[1][-1]))
        start = end
    return a, b, groups, links


def test_alignment_equals_one_token_by_token(spark, monkeypatch):
    monkeypatch.setattr(alignment, "_SPARSE", 8)  # so that common pairs take dense bitmaps
    draw = random.Random(7)
    texts = ["".join(draw.choice(PIECES) for _ in range(draw.randint(0, 30))) for _ in range(400)]
    texts += [None, "", " ", "a the a the a", "the " * 400] + ["one more copy"] * 30
    a_path, b_path = vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")
    first, second = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    first.encode_special_tokens = True
    units = unit_bytes()
    each = [aligned(text or "", first, second, units) for text in texts]
    links = Counter(link for *_, found in each for link in found)
    highest = defaultdict(int)
    for (_, b), n in links.items():
        highest[b] = max(highest[b], n)
    expected = [
        (i, len(a), len(b), len(groups), len(found), sum(links[x] == highest[x[1]] for x in found),
         sum(links[x] for x in found), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for i, (a, b, groups, found) in enumerate(each)
    ]
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, a int")
    found = alignment.align_tokenizers(docs.repartition(3), a_path, b_path)
    assert sorted(tuple(row) for row in found.documents.collect()) == expected
    held = Counter(link for *_, found in each for link in set(found))
    assert {(row.a, row.b): (row.links, row.documents) for row in found.pairs.collect()} == {
        pair: (n, held[pair]) for pair, n in links.items()
    }
    assert alignment.align_tokenizers(docs.limit(0), a_path, b_path).documents.count() == 0


def sharded(spark, links, count=4):
    rows = spark.createDataFrame(list(enumerate(links)), "id long, link string")
    found = shards.balanced_shards(rows, F.col("link"), ["id", "link"], count).collect()
    assert sorted(row.id for row in found) == list(range(len(links)))
    slots = defaultdict(list)
    for row in found:
        slots[row.shard].append(row.slot)
    assert all(sorted(slot) == list(range(len(slot))) for slot in slots.values())
    sizes = [len(slots[shard]) for shard in range(count)]
    assert max(sizes) - min(sizes) <= 1
    where = defaultdict(set)
    for row in found:
        where[row.link].add(row.shard)
    return where


def test_shards_keep_linked_rows_together(spark):
    draw = random.Random(1)
    links = [f"pair {i // 2}" for i in range(60)] + [f"alone {i}" for i in range(101)] + ["ten"] * 10 + [None] * 3
    draw.shuffle(links)
    assert all(len(found) == 1 for found in sharded(spark, links).values())


def test_shards_without_free_rows_swap(spark):
    where = sharded(spark, [f"pair {i // 2}" for i in range(400)])
    assert sum(len(found) > 1 for found in where.values()) <= 10


def test_shards_split_a_group_larger_than_a_shard(spark):
    where = sharded(spark, ["hot"] * 150 + [f"pair {i // 2}" for i in range(100)] + [f"alone {i}" for i in range(50)])
    assert len(where["hot"]) > 1
    assert sum(len(found) > 1 for link, found in where.items() if link != "hot") <= 5


@pytest.mark.parametrize("links", [[], ["x"], ["x", "x"], [None, None, "y"]])
def test_shards_of_few_rows(spark, links):
    sharded(spark, links)
