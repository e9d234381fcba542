"""Benchmark decontamination: passages of a benchmark found in documents.

A text that holds an item has most of its shingles, so it has one of any few of
them. The rarest few of each item point to the texts that may hold it. For
every shingle that such a text shares with the item, the window of the item's
size that lines the two up gets a SimHash fingerprint. Fingerprints within
``RADIUS`` bits are found by blocks: cut into one block more than the radius,
two such fingerprints agree in at least one whole block, so an equality join on
the item's blocks returns every one of them. An exact weighted-shingle
similarity then decides. Equal texts are searched once. Only Spark's own
functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.session import checkpointed

SHINGLE = 5
RADIUS = 20
_BITS = 64 // (RADIUS + 1)
#: Size up to which a table of the benchmark is sent to every executor.
BROADCAST_BYTES = 64 << 20


def shingles(text: str) -> Column:
    """Hashes of the runs of five words of a text, in order. Words are runs of
    letters and digits in lower case, so case and punctuation don't matter."""
    words = rf"filter(split(lower(coalesce({text}, '')), '[^\\p{{L}}\\p{{N}}]+'), x -> x <> '')"
    parts = ", ".join(f"get(w, i + {k})" for k in range(SHINGLE))
    return F.expr(
        f"""transform(array({words}), w -> if(size(w) < {SHINGLE}, cast(array() as array<bigint>),
              transform(sequence(0, size(w) - {SHINGLE}), i -> xxhash64({parts}))))[0]"""
    )


def fingerprint(hashes: str) -> Column:
    """SimHash of an array of hashes: the bits set in more than half of them."""
    return F.expr(
        f"""aggregate(sequence(0, 63), 0L, (bits, b) -> bits | if(
              2 * aggregate({hashes}, 0, (n, h) -> n + cast(shiftrightunsigned(h, b) & 1L as int)) > size({hashes}),
              shiftleft(1L, b), 0L))"""
    )


def _blocks(bits: str) -> Column:
    """The fingerprint's ``RADIUS`` + 1 blocks; the last takes the bits left over."""
    return F.expr(
        f"""transform(sequence(0, {RADIUS}), i -> if(i = {RADIUS}, shiftrightunsigned({bits}, i * {_BITS}),
              shiftrightunsigned({bits}, i * {_BITS}) & {(1 << _BITS) - 1}L))"""
    )


def _counted(hashes: str) -> Column:
    """The hashes with the number of each occurrence mixed in, so that set
    operations weigh a shingle by how often it occurs."""
    return F.expr(
        f"transform(array(sort_array({hashes})), s -> transform(s, (h, i) -> xxhash64(h, i - array_position(s, h))))[0]"
    )


def _small(df: DataFrame, size: int) -> DataFrame:
    """``df`` marked to be sent to every executor if its ``size`` in bytes allows."""
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def _row_bytes(df: DataFrame) -> int:
    """Bytes of a stored table that has only numbers."""
    return df.count() * 8 * (len(df.columns) + 1)


def _text_key() -> Column:
    """128-bit hash that stands for a row's text."""
    return F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b")).alias("text_key")


def _anchors(places: DataFrame, similarity: float) -> DataFrame:
    """``shingle`` and ``item`` for the rarest shingles of each item, so many
    that no similar window can do without all of them."""
    spread = places.groupBy("shingle").agg(F.count_distinct("item").alias("items"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy("items", "shingle", "item_at"))
    missing = F.floor((1 - similarity) * F.col("length") + 1e-9)
    return places.join(spread, "shingle").withColumn("rank", rank).where(
        F.col("rank") <= missing + 1
    ).select("shingle", "item").distinct()


def _leaks(docs: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """``text_key`` and ``item`` of each text that holds an item, with the ``best`` window."""
    places = checkpointed(
        items.select("item", "length", F.posexplode("item_shingles").alias("item_at", "shingle"))
    )
    anchors = checkpointed(_anchors(places, similarity))
    pairs = checkpointed(
        docs.select(_text_key(), F.explode(shingles("text")).alias("shingle"))
        .join(_small(anchors, _row_bytes(anchors)), "shingle")
        .select("text_key", "item").distinct()
    )
    suspects = pairs.select("text_key").distinct()
    texts = checkpointed(
        docs.select(_text_key(), "text").join(_small(suspects, _row_bytes(pairs)), "text_key")
        .groupBy("text_key").agg(F.first("text").alias("text"))
        .select("text_key", shingles("text").alias("all_shingles"))
    )
    windows = (
        texts.join(pairs, "text_key").select("text_key", "item", F.posexplode("all_shingles").alias("at", "shingle"))
        .join(_small(places, _row_bytes(places)), ["item", "shingle"])
        .select("text_key", "item", "length", F.greatest(F.lit(0), F.col("at") - F.col("item_at")).alias("start"))
        .distinct()
    )
    marked = (
        windows.join(texts, "text_key")
        .select("text_key", "item", "start", F.slice("all_shingles", F.col("start") + 1, F.col("length")).alias("shingles"))
        .withColumn("bits", fingerprint("shingles"))
    )
    indexed = marked.select("*", F.posexplode(_blocks("bits")).alias("block", "value"))
    index = checkpointed(
        items.select("item", "item_bits", F.posexplode(_blocks("item_bits")).alias("block", "value"))
    )
    differing = F.col("bits").bitwiseXOR(F.col("item_bits"))
    # A pair that agrees in several blocks is kept at the first of them.
    near = (
        indexed.join(_small(index, _row_bytes(index)), ["item", "block", "value"])
        .withColumn("differing", differing)
        .where(F.bit_count("differing") <= RADIUS)
        .withColumn("agreeing", _blocks("differing"))
        .where(F.array_position("agreeing", 0) == F.col("block") + 1)
        .select("text_key", "item", "start", F.bit_count("differing").alias("distance"), "shingles")
    )
    scored = near.join(items.select("item", "item_shingles"), "item").select(
        "text_key", "item", "start", "distance", _counted("shingles").alias("a"), _counted("item_shingles").alias("b")
    ).withColumn("similarity", F.size(F.array_intersect("a", "b")) / F.size(F.array_union("a", "b")))
    best = F.max(F.struct("similarity", -F.col("start"), F.col("start"), F.col("distance")))
    found = scored.where(F.col("similarity") >= similarity).groupBy("text_key", "item").agg(best.alias("best"))
    return checkpointed(found)


def _items(benchmark: DataFrame) -> DataFrame:
    """The distinct shingle lists of the benchmark; ``item`` numbers them by a hash."""
    lists = benchmark.select(shingles("text").alias("item_shingles")).where(F.size("item_shingles") > 0).distinct()
    return checkpointed(
        lists.select(
            F.xxhash64("item_shingles").alias("item"), "item_shingles", F.size("item_shingles").alias("length"),
            fingerprint("item_shingles").alias("item_bits"),
        )
    )


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id`` and ``item_id`` of each document that holds an item, with the
    best window: ``start`` (the document's words before it), ``similarity`` and
    ``distance`` (differing fingerprint bits).

    A null text holds nothing. An item of fewer than five words has no
    shingle and is not searched for: such strings are everyday phrases. Each
    row is judged by its own text, also one without a doc_id; rows that are
    equal in id and text count once. Other columns are ignored. Each document
    is searched in whole.
    """
    found = _leaks(docs, _items(benchmark), similarity)
    named = benchmark.select("item_id", F.xxhash64(shingles("text")).alias("item")).distinct()
    return (
        docs.select("doc_id", _text_key()).join(_small(found, 2 * _row_bytes(found)), "text_key").distinct()
        .join(named, "item")
        .select("doc_id", "item_id", "best.start", "best.similarity", "best.distance")
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item."""
    found = _leaks(docs, _items(benchmark), similarity).select("text_key").distinct()
    # The key is computed in the condition, so that no column of the table can clash with it.
    bare = found.select(F.col("text_key.a").alias("a"), F.col("text_key.b").alias("b"))
    key = [F.xxhash64(docs["text"]) == bare["a"], F.xxhash64(F.lit(1), docs["text"]) == bare["b"]]
    return docs.join(_small(bare, _row_bytes(found)), key, "left_anti")
