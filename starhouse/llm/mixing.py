"""Mixing sources to target weights.

Every document gets a hash-random key. Within a source, documents are ordered
by that key, the words before each document are summed in two steps (whole key
ranges first, then inside a range), and the source is cut at its exact budget.
A source whose budget exceeds its size is taken again from the start, as often
as needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm.rows import free_name, row_key, take_rows
from starhouse.llm.words import word_count

WEIGHTS = (3.0, 1.0, 2.0)
KEY_RANGES = 4096


def source_targets(
    sizes: DataFrame, weights: Sequence[float], total_share: float, max_repeats: float
) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row per source.

    Sources take the weights in turn, in code point order with null last. No
    target exceeds ``max_repeats`` times its source's size. What a capped
    source leaves is shared among the others by weight, which amounts to one
    common level: target = least(cap, level * weight). Sources are sorted by
    the level at which they reach their cap; the level follows from the sums
    before and after each of them. The windows see one row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    choices = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.select(
        "source",
        "source_size",
        F.get(choices, (turn % len(weights)).cast("int")).alias("weight"),
        (F.col("source_size") * F.lit(float(max_repeats))).alias("cap"),
    ).withColumn("full_at", F.col("cap") / F.col("weight"))
    everything = Window.partitionBy()
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    total = F.sum("source_size").over(everything) * F.lit(float(total_share))
    capped = F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    place = F.row_number().over(Window.orderBy("full_at", F.col("source").asc_nulls_last()))
    levels = weighted.withColumns({"level": (total - capped) / open_weight, "place": place})
    # The first source that its level does not fill sets the level for all.
    stands = F.when(F.col("full_at") >= F.col("level"), F.col("place"))
    level = F.min_by("level", stands).over(everything)
    return levels.select(
        "source",
        "source_size",
        F.coalesce(F.least("cap", level * F.col("weight")), F.col("cap")).alias("target"),
    )


def mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 17,
    key_ranges: int = KEY_RANGES,
) -> DataFrame:
    """How much of each document the mix takes.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` (words),
    ``source_size``, ``target`` (of its source), ``taken`` (words, repeats
    counted) and ``copies`` (times the document appears, the last time perhaps
    in part). Null and empty texts have size 0 and are never taken; a null
    source is a source of its own; other columns are ignored. The order hangs
    only on ``doc_id`` and ``seed``, so reruns agree; rows that repeat a
    doc_id are ordered by size, and rows without one by a hash of their text.
    """
    return _mix(docs, [], weights, total_share, max_repeats, seed, key_ranges)


def _mix(
    docs: DataFrame,
    carried: Sequence[str],
    weights: Sequence[float] = WEIGHTS,
    total_share: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 17,
    key_ranges: int = KEY_RANGES,
) -> DataFrame:
    """The result of ``mix`` with the ``carried`` columns of each row."""
    unnamed = F.when(F.isnull("doc_id"), F.xxhash64("text", F.lit(seed)))
    key = unnamed.otherwise(F.xxhash64(F.col("doc_id"), F.lit(seed)))
    keyed = docs.select(
        "doc_id",
        *carried,
        "source",
        word_count("text").alias("size"),
        key.alias("key"),
        F.pmod(F.shiftright(key, 32), F.lit(key_ranges)).alias("key_range"),
    )
    range_sums = keyed.groupBy("source", "key_range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(
        range_sums.groupBy("source").agg(F.sum("range_size").alias("source_size")),
        weights, total_share, max_repeats,
    )
    ranges = range_sums.select(
        "source",
        "key_range",
        F.coalesce(
            F.sum("range_size").over(
                Window.partitionBy("source").orderBy("key_range")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("range_start"),
    ).alias("r")
    placed = ranges.join(
        targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))
    ).select("r.*", "source_size", "target").alias("p")
    inside = Window.partitionBy("source", "key_range").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1
    )
    ordered = keyed.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).alias("k")
    joined = ordered.join(
        placed,
        F.col("k.source").eqNullSafe(F.col("p.source"))
        & (F.col("k.key_range") == F.col("p.key_range")),
    )
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - epochs * F.col("source_size") - F.col("range_start") - F.col("inside")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left))
    return joined.select(
        "doc_id", *carried, "size", "source_size", "target", taken.cast("long").alias("taken")
    ).withColumn(
        "copies",
        F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0).cast("int"),
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is
    taken. The document at a budget's edge stays whole, so a source may exceed
    its target by less than one document. Every row counts by itself, also one
    without a doc_id or with a repeated one."""
    row = free_name(docs, "row_key")
    taken = _mix(docs.withColumn(row, row_key(docs)), [row], **settings).where("copies > 0")
    # Equal rows can stand for each other, so their copies add up.
    return take_rows(docs, taken.groupBy(F.col(row).alias("row")).agg(F.sum("copies").alias("copies")))
