"""Uniform shuffle of a table into shards of exact sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regfleet.llm.common import bind, packed, running_total, staged, unpacked
from regfleet.operators.util import small_broadcast

#: Partitions whose counts are dealt out together; the groups are dealt first.
GROUP = 1024


def shard_rows(rows: DataFrame, n_shards: int, seed: int = 7) -> DataFrame:
    """Put every row into a shard, all shards equally likely and at most one row apart.

    1. Each partition shuffles its own rows, where they are.
    2. A matrix says how many rows of each partition go to each shard. It is
       drawn from the hypergeometric law, so it is distributed as if all rows
       had been shuffled together, but only counts are needed to draw it.
    3. The first rows of a partition go to shard 0, the next to shard 1, and
       so on; then each shard shuffles what it received.

    Adds ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (the place in the
    shard, gapless from 0), which replace columns of the same name. Repeated
    rows and rows with nulls count as any other. An empty table stays empty.
    """
    local = (packed(rows).withColumn("draw", F.rand(seed)).sortWithinPartitions("draw").drop("draw")
             .withColumn("id", F.monotonically_increasing_id()))
    local = staged(local, "shard-rows").withColumns({
        "source": F.shiftright("id", 33), "place": F.col("id").bitwiseAND((1 << 33) - 1)})
    matrix = communication_matrix(local.groupBy("source").agg(F.count(F.lit(1)).alias("n")), n_shards, seed)
    ends = staged(matrix.select(F.col("source").alias("of"), F.transform(
        F.sequence(F.lit(1), F.lit(n_shards)), lambda s: total(F.slice("to_shards", 1, s))).alias("ends")), "shard-ends")
    dealt = local.join(small_broadcast(ends), F.col("source") == F.col("of")).select(
        "row", F.size(F.filter("ends", lambda end: end <= F.col("place"))).alias("shard"),
        F.xxhash64(F.lit(seed), "id").alias("order"), F.lit(1).cast("long").alias("one"))
    # partitions hold a bounded number of bytes, and so do a few times as many pieces
    placed = running_total(dealt, "shard", "order", "one", F.lit(4 * ends.count() // n_shards + 1))
    return unpacked(placed, shard=F.col("shard"), slot=F.col("before"))


def communication_matrix(counts: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Draw how many of the ``n`` rows of each ``source`` go to each shard: ``to_shards``.

    The columns add up to shard sizes at most one apart. Sources are dealt in
    groups of ``GROUP``: first each group's row of the matrix, in one task
    that sees one count a group, then the sources of every group in parallel.
    """
    groups = counts.groupBy(F.floor(F.col("source") / GROUP).alias("group")).agg(
        F.sort_array(F.collect_list(F.struct("source", "n"))).alias("members"), F.sum("n").alias("n"))
    shards = F.sequence(F.lit(0), F.lit(n_shards - 1))
    whole = groups.agg(F.sort_array(F.collect_list(F.struct("group", "n"))).alias("groups"), F.sum("n").alias("n"))
    whole = whole.withColumn("room", F.transform(shards, lambda s: (
        F.floor(F.col("n") / n_shards) + F.when(s < F.col("n") % n_shards, 1).otherwise(0)).cast("long")))
    by_group = whole.select(F.inline(F.arrays_zip(
        F.col("groups.group").alias("of"), deal(F.col("groups.n"), F.col("room"), F.lit(seed)).alias("room"))))
    return groups.join(by_group, F.col("group") == F.col("of")).select(F.inline(F.arrays_zip(
        F.col("members.source").alias("source"),
        deal(F.col("members.n"), F.col("room"), F.xxhash64(F.lit(seed), "group")).alias("to_shards"))))


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)


def deal(counts: Column, room: Column, seed: Column) -> Column:
    """One array per count: how many of its rows go to each shard, while ``room`` is left there."""
    start = F.struct(room.alias("room"), F.array().cast("array<array<bigint>>").alias("dealt"))

    def step(state: Column, n: Column) -> Column:
        drawn = deal_one(n, state["room"], F.xxhash64(seed, F.size(state["dealt"])))
        return bind(drawn, lambda x: F.struct(
            F.zip_with(state["room"], x, lambda a, b: a - b).alias("room"),
            F.array_append(state["dealt"], x).alias("dealt")))

    return F.aggregate(counts, start, step, lambda state: state["dealt"])


def deal_one(n: Column, room: Column, seed: Column) -> Column:
    """Deal ``n`` rows to shards with that much room: one hypergeometric draw a shard."""
    start = F.struct(n.cast("long").alias("left"), total(room).alias("room"),
                     F.array().cast("array<bigint>").alias("dealt"))

    def step(state: Column, here: Column) -> Column:
        chance = (F.xxhash64(seed, F.size(state["dealt"])) / F.lit(2.0**64) + 0.5)
        drawn = hypergeometric(state["room"], here, state["left"], chance)
        return bind(drawn, lambda x: F.struct(
            (state["left"] - x).alias("left"), (state["room"] - here).alias("room"),
            F.array_append(state["dealt"], x).alias("dealt")))

    return F.aggregate(room, start, step, lambda state: state["dealt"])


def hypergeometric(size: Column, good: Column, draws: Column, chance: Column) -> Column:
    """How many of ``draws`` from ``size`` items, taken without return, are among the ``good`` ones.

    Inverts the distribution at ``chance`` (0 to 1) by walking the outcomes
    within eight standard deviations of the mean; the rest weighs less than
    the rounding error of a double. Each weight follows from the one before.
    """
    share = good / F.greatest(size, F.lit(1))
    mean = draws * share
    spread = 8 * F.sqrt(F.greatest(mean * (1 - share), F.lit(0.0))) + 12
    low = F.greatest(F.lit(0).cast("long"), draws + good - size, F.floor(mean - spread))
    high = F.least(draws, good, F.ceil(mean + spread))

    def following(weight: Column, k: Column) -> Column:
        return weight * (good - k) * (draws - k) / ((k + 1.0) * (size - good - draws + k + 1))

    def weigh(state: Column, k: Column) -> Column:
        return F.struct(following(state["weight"], k).alias("weight"), (state["sum"] + state["weight"]).alias("sum"))

    def walk(state: Column, k: Column) -> Column:
        return F.struct(following(state["weight"], k).alias("weight"), (state["left"] - state["weight"]).alias("left"),
                        F.when(state["left"] > 0, k).otherwise(state["at"]).alias("at"))

    one = F.lit(1.0)
    return bind(F.sequence(low, high), lambda outcomes: F.aggregate(
        outcomes,
        F.struct(one.alias("weight"),
                 (chance * F.aggregate(outcomes, F.struct(one.alias("weight"), F.lit(0.0).alias("sum")), weigh,
                                       lambda state: state["sum"])).alias("left"),
                 F.element_at(outcomes, 1).alias("at")),
        walk, lambda state: state["at"]))
