"""Interleaving of sources in proportion to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regfleet.llm.common import bind, packed, running_total, staged, unpacked
from regfleet.operators.util import small_broadcast

#: Texts of a source are put in order in parts of about so many bytes.
PART_BYTES = 8 << 20


def mix_sources(docs: DataFrame, weight: Column | None = None, block_bytes: int = 1 << 16, seed: int = 7) -> DataFrame:
    """Give every document its turn in a mix that follows target weights all along.

    The texts of each source, in random order, are cut into blocks of
    ``block_bytes``. One block has each turn. In an ideal mix, all sources flow
    at once at rates in proportion to their weights, and those that last
    longest share the rates of those that are used up. A block is released
    when the ideal mix begins it, and due when the ideal mix ends it. Each turn
    goes to the released block that is due first; so every source stays less
    than one block from its ideal share at any time, see ``plan_laps``.

    ``weight`` is an expression over ``source`` and ``bytes`` (the size of the
    source), by default the square root of ``bytes``, which holds large
    sources back. Weights are rounded to thousandths of their sum; those below
    one, nulls included, count as one thousandth.

    Returns all documents, once each, with ``turn`` (gapless from 0, but for
    blocks within a longer text) and ``place`` (bytes of the same source
    before the document), which replace columns of the same name. Documents
    without a source are a source of their own. A text longer than a block has
    its turn where it begins.
    """
    named = F.coalesce(F.concat(F.lit("="), "row.source"), F.lit(""))
    rows = packed(docs).select(
        "row", named.alias("name"), F.xxhash64(F.lit(seed), "row.doc_id", "row.text").alias("order"),
        (F.coalesce(F.octet_length("row.text"), F.lit(0)) + 1).cast("long").alias("size"))
    sizes = staged(rows.groupBy("name").agg(F.sum("size").alias("bytes")), "source-sizes")
    sources, turns = plan_laps(sizes, F.sqrt("bytes") if weight is None else weight, block_bytes)
    placed = running_total(rows.join(small_broadcast(sources), "name"), "name", "order", "size",
                           F.ceil(F.col("blocks") * block_bytes / PART_BYTES))
    mixed = take_turns(placed.withColumn("block", F.floor(F.col("before") / block_bytes)), staged(turns, "turns"))
    return unpacked(mixed, turn=F.col("turn"), place=F.col("before"))


def plan_laps(sizes: DataFrame, weight: Column, block_bytes: int, lap: int = 1000) -> tuple[DataFrame, DataFrame]:
    """Plan the turns of all blocks of the sources ``name, bytes``, in laps of about ``lap`` turns.

    In a lap each source has a whole number of turns, its ``quota``. So the
    ideal mix ends every lap with whole blocks, and laps can be planned apart
    without a source ever being further from its ideal share. Laps in which
    the same blocks are left to give are alike and are planned once: there are
    twice as many plans as sources at most, however long the mix is.

    Returns the sources (``name, blocks, quota`` and the first laps of all
    ``stretches`` of equal ones) and the turns of one lap of each stretch.
    """
    source = F.when(F.col("name") != "", F.expr("substring(name, 2)"))
    weighted = sizes.withColumn("source", source).withColumn(
        "weight", F.greatest(F.coalesce(weight.cast("double"), F.lit(0.0)), F.lit(0.0)))
    every = weighted.agg(F.sort_array(F.collect_list(F.struct("name", "bytes", "weight"))).alias("sources"),
                         F.sum("weight").alias("sum"))
    plan = every.select(F.transform("sources", lambda s: F.struct(
        s["name"].alias("name"), F.ceil(s["bytes"] / F.lit(block_bytes)).alias("blocks"),
        F.greatest(F.round(F.coalesce(F.try_divide(s["weight"] * lap, F.col("sum")), F.lit(0.0))), F.lit(1))
        .cast("long").alias("quota"))).alias("sources"))
    plan = plan.withColumn("stretches", F.array_sort(F.array_distinct(F.concat(
        F.array(F.lit(0).cast("long")), F.transform("sources", lambda s: F.floor(s["blocks"] / s["quota"])),
        F.transform("sources", lambda s: F.ceil(s["blocks"] / s["quota"]))))))
    sources = plan.select(F.inline("sources"), "stretches")

    spread = sizes.sparkSession.sparkContext.defaultParallelism
    laps = plan.select("sources", F.posexplode("stretches").alias("stretch", "start")).repartition(spread, "stretch")
    laps = laps.withColumn("first", F.aggregate("sources", F.lit(0).cast("long"), lambda n, s: n + F.least(
        s["blocks"], F.col("start") * s["quota"]))).withColumn("sources", F.filter(F.transform("sources", lambda s: F.struct(
            s["name"].alias("name"), F.least(s["blocks"] - F.col("start") * s["quota"], s["quota"]).alias("blocks"),
            s["quota"].alias("weight"))), lambda s: s["blocks"] > 0))
    laps = laps.withColumn("length", F.aggregate("sources", F.lit(0).cast("long"), lambda n, s: n + s["blocks"]))
    laps = laps.withColumn("windows", F.transform("sources", lambda s: F.transform(
        F.sequence(F.lit(0).cast("long"), s["blocks"] - 1), lambda block: F.struct(
            F.ceil(flowed(F.col("sources"), (block + 1) / s["weight"]) - 1e-9).alias("due"),
            F.floor(flowed(F.col("sources"), block / s["weight"]) + 1e-9).alias("release")))))
    turns = laps.select("stretch", "start", "first", "length", "sources",
                        F.posexplode(earliest_due_first(F.col("windows"))).alias("at", "chosen"))
    return sources, turns.select(F.element_at("sources", F.col("chosen.source") + 1)["name"].alias("name"), "stretch",
                                 F.col("chosen.block").cast("long").alias("nth"), "start", "first", "length", "at")


def take_turns(blocks: DataFrame, turns: DataFrame) -> DataFrame:
    """Add ``turn`` to rows with a ``block`` of a source and the source's columns of ``plan_laps``."""
    lap = F.floor(F.col("block") / F.col("quota"))
    found = blocks.withColumns({"lap": lap, "nth": F.col("block") % F.col("quota"),
                                "stretch": F.size(F.filter("stretches", lambda start: start <= lap)) - 1})
    return found.join(small_broadcast(turns), ["name", "stretch", "nth"]).withColumn(
        "turn", F.col("first") + (F.col("lap") - F.col("start")) * F.col("length") + F.col("at"))


def flowed(sources: Column, level: Column) -> Column:
    """Blocks that the ideal mix has taken from all sources once each gave ``level`` blocks a unit of weight."""
    return F.aggregate(sources, F.lit(0.0), lambda sum_, s: sum_ + F.least(s["blocks"], level * s["weight"]))


def earliest_due_first(windows: Column) -> Column:
    """The source and block of each turn; ``windows`` has, for each source, when its blocks are released and due."""
    turns = F.aggregate(windows, F.lit(0), lambda n, blocks: n + F.size(blocks))
    start = F.struct(F.transform(windows, lambda _: F.lit(0)).alias("next"),
                     F.array().cast("array<struct<source:int,block:int>>").alias("chosen"))

    def step(state: Column, turn: Column) -> Column:
        waiting = F.filter(F.transform(windows, lambda blocks, source: bind(
            F.get(blocks, F.get(state["next"], source)), lambda block: F.struct(
                (block["release"] > turn).alias("early"), block["due"].alias("due"), source.alias("source")))),
            lambda x: x["due"].isNotNull())
        return bind(F.array_min(waiting)["source"], lambda source: F.struct(
            F.transform(state["next"], lambda n, i: n + (i == source).cast("int")).alias("next"),
            F.array_append(state["chosen"], F.struct(
                source.alias("source"), F.get(state["next"], source).alias("block"))).alias("chosen")))

    return F.when(turns > 0, F.aggregate(F.sequence(F.lit(0), turns - 1), start, step, lambda state: state["chosen"]))
