"""Shards of equal size that keep linked rows together, by balanced label propagation.

All rows that share a link value are neighbours. Each shard gets the same
number of rows, give or take one. Linked rows are first dealt to the shards in
turn. In every round, the rows of a group then wish to move to the shard that
holds most of their neighbours. Wishes are granted as far as quotas allow: as
many rows go from one shard to another as come back, and more only while there
is room. Those who gain most neighbours go first. Rows without a neighbour fill
what is left, so the sizes end up exact.

The rows of a group in one shard can stand for each other, so rounds work on
their number alone, and a very common value costs no more than a rare one.
Only Spark's own functions run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.session import checkpointed

#: Parts into which hashes deal rows, so that positions are counted part by part.
LANES = 4096
_MOVE_LANES = 64


def _sum_before(amount: str, partition: list[str], order: list) -> Column:
    """Sum of ``amount`` over all earlier rows."""
    rows = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(amount).over(rows), F.lit(0))


def _lane(columns: list, lanes: int) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(lanes)).cast("int")


def _positions(rows: DataFrame, partition: list[str], amount: str, lane: list, order: list, lanes: int) -> DataFrame:
    """``rows`` with ``before``, the sum of ``amount`` over all earlier rows of
    the partition. ``lane`` columns lead the order; no task sorts more than the
    rows of one lane."""
    marked = rows.withColumn("_lane", _lane(order, lanes))
    keys = [*partition, *lane, "_lane"]
    lane_sums = marked.groupBy(*keys).agg(F.sum(amount).alias("_sum")).withColumn(
        "_first", _sum_before("_sum", partition, [*lane, "_lane"])
    )
    inside = marked.withColumn("_inside", _sum_before(amount, keys, order))
    return inside.join(lane_sums, keys).withColumn("before", F.col("_first") + F.col("_inside")).drop(
        "_lane", "_sum", "_first", "_inside"
    )


def _capacities(total: int, shards: int) -> list[int]:
    """Rows that each shard takes of ``total``, by shard number."""
    return [total // shards + (shard < total % shards) for shard in range(shards)]


def _dealt(groups: DataFrame, shards: int, largest: int) -> DataFrame:
    """The rows of all groups dealt to the shards in turn: ``link``, ``part``,
    ``shard``, ``n``. A group of more than ``largest`` rows is moved in parts."""
    parts = groups.select(
        "link", F.explode(F.expr(f"transform(sequence(0L, (n - 1) div {largest}), p -> "
                                 f"struct(p as part, least({largest}L, n - p * {largest}) as n))")).alias("p")
    ).select("link", "p.part", "p.n")
    placed = _positions(parts, [], "n", [], ["link", "part"], LANES)
    share = f"n div {shards} + if(pmod(s - before, {shards}) < n % {shards}, 1L, 0L)"
    return placed.select(
        "link", "part",
        F.explode(F.expr(f"transform(sequence(0, {shards} - 1), s -> struct(s as shard, {share} as n))")).alias("cell"),
    ).select("link", "part", "cell.shard", "cell.n").where("n > 0")


def _quotas(wishes: DataFrame, loads: DataFrame, capacities: Column) -> DataFrame:
    """How many rows may go from ``shard`` to ``home``. Both tables have a row
    for each shard or pair of shards at most."""
    back = wishes.select(F.col("home").alias("shard"), F.col("shard").alias("home"), F.col("wished").alias("returned"))
    room = loads.select(F.col("shard").alias("home"), (F.get(capacities, "shard") - F.col("load")).alias("room"))
    return (
        wishes.join(F.broadcast(back), ["shard", "home"], "left")
        .join(F.broadcast(room), "home", "left")
        .withColumn("swapped", F.least("wished", F.coalesce("returned", F.lit(0))))
        .withColumn("more", F.col("wished") - F.col("swapped"))
        .withColumn("left", F.coalesce("room", F.get(capacities, "home")) - _sum_before("more", ["home"], ["shard"]))
        .select("shard", "home", (F.col("swapped") + F.greatest(F.lit(0), F.least("more", "left"))).alias("quota"))
    )


def _moved(cells: DataFrame, capacities: Column, number: int) -> DataFrame | None:
    """``cells`` after a round; None if no row moves. Every other round only
    looks at shards that have room."""
    loads = checkpointed(cells.groupBy("shard").agg(F.sum("n").alias("load")))
    room = loads.select("shard", (F.get(capacities, "shard") > F.col("load")).alias("has_room"))
    # Equal numbers of neighbours are told apart by a hash, which spreads groups
    # over the shards and gives them another chance in the next round.
    weight = F.struct("n", F.xxhash64("link", "part", "shard", F.lit(number)).alias("draw"), "shard")
    candidate = F.when(F.col("has_room"), weight) if number % 2 else weight
    wishing = (
        cells.join(F.broadcast(room), "shard")
        .withColumn("best", F.max(candidate).over(Window.partitionBy("link", "part")))
        .withColumn("moves", F.coalesce(weight < F.col("best"), F.lit(False)))
        .select("link", "part", "shard", "n", "moves", F.col("best.shard").alias("home"),
                (-F.floor(F.log2(F.col("best.n") - F.col("n") + 1))).alias("rank"))
    )
    wishing = checkpointed(wishing)
    movers = wishing.where("moves").drop("moves")
    wishes = movers.groupBy("shard", "home").agg(F.sum("n").alias("wished"))
    quotas = checkpointed(_quotas(wishes, loads, capacities))
    if not quotas.where("quota > 0").limit(1).count():
        return None
    granted = (
        _positions(movers, ["shard", "home"], "n", ["rank"], ["link", "part"], _MOVE_LANES)
        .join(F.broadcast(quotas), ["shard", "home"])
        .withColumn("granted", F.greatest(F.lit(0), F.least("n", F.col("quota") - F.col("before"))))
    )
    after = [
        wishing.where("not moves").select("link", "part", "shard", "n"),
        granted.select("link", "part", "shard", (F.col("n") - F.col("granted")).alias("n")),
        granted.select("link", "part", F.col("home").alias("shard"), F.col("granted").alias("n")),
    ]
    merged = reduce(DataFrame.unionByName, after).where("n > 0").groupBy("link", "part", "shard")
    return checkpointed(merged.agg(F.sum("n").alias("n")))


def _propagated(groups: DataFrame, total: int, shards: int, rounds: int) -> DataFrame:
    """``link``, ``shard`` and ``n``: where the rows of each group end up."""
    capacities = F.array(*[F.lit(n).cast("long") for n in _capacities(total, shards)])
    # Half a shard at most, so that the parts of a larger group find room.
    cells = checkpointed(_dealt(groups, shards, max(1, total // shards // 2)))
    idle = 0
    for number in range(rounds):
        moved = _moved(cells, capacities, number)
        idle = idle + 1 if moved is None else 0
        if idle == 2:
            break
        cells = moved or cells
    return cells.groupBy("link", "shard").agg(F.sum("n").alias("n"))


def _shard_at(position: str) -> Column:
    """The shard of a position among the rows that ``counts`` (shard, n) places in order."""
    step = f"""if(done.shard >= 0, done, if({position} < done.upto + c.n,
        named_struct('upto', done.upto, 'shard', c.shard), named_struct('upto', done.upto + c.n, 'shard', done.shard)))"""
    return F.expr(f"aggregate(counts, named_struct('upto', 0L, 'shard', -1), (done, c) -> {step}).shard")


def balanced_shards(
    rows: DataFrame, link: Column, keep: list[Column | str], shards: int = 16, rounds: int = 8
) -> DataFrame:
    """The columns ``keep`` of all ``rows`` with ``shard`` (from 0) and ``slot``,
    the row's place in its shard (from 0, without gaps).

    Rows of equal ``link`` are neighbours; a null is a value like any other.
    Shards differ by one row at most, also where a group is larger than a
    shard. The result hangs only on the rows, not on their order or partitions.
    Rows equal in all kept columns are told apart by their place alone. Keep few
    and small columns, such as an id: they go through every exchange. A table
    without rows gives none.
    """
    # A hash of the link stands for it: 128 bits, which don't collide in practice.
    key = F.struct(F.xxhash64(link, F.isnull(link)).alias("a"), F.xxhash64(F.lit(1), link, F.isnull(link)).alias("b"))
    keyed = checkpointed(
        rows.select(F.struct(*keep).alias("row"), key.alias("link")).withColumn("lane", _lane(["row"], LANES))
    )
    pieces = keyed.groupBy("link", "lane").agg(F.count(F.lit(1)).alias("n")).withColumns({
        "group_size": F.sum("n").over(Window.partitionBy("link")),
        "first": _sum_before("n", ["link"], ["lane"]),
    })
    pieces = checkpointed(pieces)
    total = keyed.count()
    linked = pieces.where("group_size > 1")
    placed = checkpointed(
        _propagated(linked.groupBy("link").agg(F.sum("n").alias("n")), total, shards, rounds)
    )
    counts = F.sort_array(F.collect_list(F.struct(F.col("shard").cast("int").alias("shard"), "n"))).alias("counts")
    with_neighbours = linked.join(placed.groupBy("link").agg(counts), "link").select(
        "link", "lane", "first", "counts"
    )
    # Rows without neighbours are one more group, which takes the places that are left.
    loads = {row.shard: row.load for row in placed.groupBy("shard").agg(F.sum("n").alias("load")).collect()}
    left_over = F.array(*[
        F.struct(F.lit(shard).alias("shard"), F.lit(capacity - loads.get(shard, 0)).cast("long").alias("n"))
        for shard, capacity in enumerate(_capacities(total, shards))
    ])
    alone = _positions(pieces.where("group_size = 1"), [], "n", [], ["link"], LANES).select(
        "link", "lane", F.col("before").alias("first"), left_over.alias("counts")
    )
    inside = F.row_number().over(Window.partitionBy("link", "lane").orderBy("row")) - 1
    sharded = (
        keyed.withColumn("inside", inside)
        .join(with_neighbours.unionByName(alone), ["link", "lane"])
        .withColumn("position", F.col("first") + F.col("inside"))
        .select("row", "lane", _shard_at("position").alias("shard"))
    )
    sharded = checkpointed(sharded)
    starts = sharded.groupBy("shard", "lane").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "lane", _sum_before("n", ["shard"], ["lane"]).alias("first")
    )
    place = F.row_number().over(Window.partitionBy("shard", "lane").orderBy("row")) - 1
    return sharded.withColumn("place", place).join(starts, ["shard", "lane"]).select(
        "row.*", "shard", (F.col("first") + F.col("place")).cast("long").alias("slot")
    )
