"""Benchmark passages in documents, against a search of all windows. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from starhouse.llm import decontaminate


def shingles(words):
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def similarity(a, b):
    a, b = Counter(a), Counter(b)
    return sum((a & b).values()) / sum((a | b).values())


def best_window(text, item):
    found, wanted = shingles(text.split()), shingles(item.split())
    starts = range(max(1, len(found) - len(wanted) + 1))
    return max((similarity(found[at : at + len(wanted)], wanted) for at in starts if found), default=0)


def sentence(draw, length):
    return [f"w{draw.randint(0, 3000)}" for _ in range(length)]


def edited(draw, words):
    """The words with up to two of them replaced, dropped or doubled."""
    words = list(words)
    for _ in range(draw.randint(0, 2)):
        at = draw.randrange(len(words))
        words[at : at + 1] = draw.choice([["other"], [], [words[at]] * 2])
    return words


def test_finds_what_a_search_of_all_windows_finds(spark):
    draw = random.Random(11)
    items = [sentence(draw, draw.randint(5, 90)) for _ in range(60)]
    texts = []
    for _ in range(250):
        inner = edited(draw, draw.choice(items)) if draw.random() < 0.8 else []
        texts.append(" ".join(sentence(draw, draw.randint(0, 60)) + inner + sentence(draw, draw.randint(0, 60))))
    names = [" ".join(item) for item in items]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(names)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontaminate.contaminated(docs, benchmark).collect()}
    expected = {}
    for i, text in enumerate(texts):
        words = set(text.split())
        for k, name in enumerate(names):
            if len(words & set(items[k])) > 3 and (best := best_window(text, name)) >= 0.8:
                expected[i, k] = best
    assert len(expected) > 100 and not set(found) - set(expected)
    assert len(found) >= 0.99 * len(expected)
    assert all(value <= expected[pair] + 1e-9 for pair, value in found.items())


def test_each_row_is_judged_by_its_own_text(spark):
    item = " ".join(f"word{i}" for i in range(30))
    rows = [(None, f"so {item}", 1, "a"), (1, f"{item} then", 2, "b"), (1, "clean text of another row", 3, "c"), (None, None, 4, "d"),
            (2, f"so {item}", 5, "e"), (2, "", 6, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item long, text_key string")
    benchmark = spark.createDataFrame([(9, item), (9, item), (8, "short"), (7, None)], "item_id long, text string")
    kept = decontaminate.without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(row.item for row in kept.collect()) == [3, 4, 6]
    found = decontaminate.contaminated(docs, benchmark).collect()
    assert sorted((row.doc_id or 0, row.item_id) for row in found) == [(0, 9), (1, 9), (2, 9)]


def test_a_phrase_of_many_items_points_to_none_of_them(spark):
    draw = random.Random(5)
    phrase = "which of the following is the right answer to this".split()
    texts = [" ".join(phrase + sentence(draw, 40)) for _ in range(50)]
    items = decontaminate._items(spark.createDataFrame([(x,) for x in texts], "text string"))
    places = items.select("item", "length", F.posexplode("item_shingles").alias("item_at", "shingle"))
    common = spark.createDataFrame([(" ".join(phrase),)], "text string").select(
        F.explode(decontaminate.shingles("text")).alias("shingle")
    )
    assert common.join(decontaminate._anchors(places, 0.8), "shingle").count() == 0
