"""Gaps and islands: split sorted values into contiguous ranges.

A new range starts where the step from the previous value exceeds
``max_delta``, or where either neighbour is flagged ``alone``. Used to merge
register addresses into read requests and to find covered periods of a
device's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def contiguous_ranges(df: DataFrame, keys: list[str], col: str, max_delta: int,
                      alone: str | None = None) -> DataFrame:
    """One row per range: keys, start, end, n (values are taken once each).

    ``alone``: a boolean column; a flagged value always forms its own range.
    """
    if alone is None:
        vals = df.select(*keys, col).distinct().withColumn("_alone", F.lit(False))
    else:
        vals = df.groupBy(*keys, col).agg(F.max(F.col(alone)).alias("_alone"))
    w = Window.partitionBy(*keys).orderBy(col)
    prev = F.lag(col).over(w)
    prev_alone = F.lag("_alone").over(w)
    brk = (
        prev.isNull()
        | ((F.col(col) - prev) > F.lit(max_delta))
        | F.col("_alone")
        | F.coalesce(prev_alone, F.lit(False))
    ).cast("int")
    runs = vals.withColumn("_brk", brk).withColumn(
        "_run", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return runs.groupBy(*keys, "_run").agg(
        F.min(col).alias("start"), F.max(col).alias("end"), F.count(F.lit(1)).alias("n")
    ).drop("_run")


def register_addresses(regs: DataFrame, keys: list[str]) -> DataFrame:
    """Every address a register occupies (address .. address+width-1), with its alone flag."""
    return regs.select(
        *keys,
        F.explode(F.sequence(F.col("address"), F.col("address") + F.col("width") - 1)).alias("addr"),
        (F.col("read_alone") | F.col("kind").isin("coil", "discrete")).alias("alone"),
    )


def address_ranges(regs: DataFrame, keys: list[str]) -> DataFrame:
    """Contiguous read ranges of the given registers' addresses per key."""
    r = contiguous_ranges(register_addresses(regs, keys), keys, "addr", 1, alone="alone")
    return r.select(*keys, F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end"),
                    F.col("n").cast("int").alias("n"))


WHOLE_RANGE = 2**31 - 1


def read_requests(regs: DataFrame, limits: DataFrame) -> DataFrame:
    """The read requests that fetch the given registers, in sending order per device.

    Addresses in a row form a range, which is split from its start into requests
    of at most the device's ``max_count`` addresses (null, below 1 or no row: no
    limit), never within a register's words; a wider register gets a request of
    its own. Registers flagged ``read_alone``, coils and discrete inputs are
    requested address by address.
    """
    key = ["device_id", "kind"]
    addresses = regs.select(
        *key, (F.col("read_alone") | F.col("kind").isin("coil", "discrete")).alias("alone"),
        F.posexplode(F.sequence(F.col("address"), F.col("address") + F.col("width") - 1)).alias("word", "addr"),
    ).groupBy(*key, "addr").agg(F.max("alone").alias("alone"), F.max(F.col("word") > 0).alias("inside"))
    w = Window.partitionBy(*key).orderBy("addr")
    apart = (
        F.coalesce(F.col("addr") - F.lag("addr").over(w) > 1, F.lit(True))
        | F.col("alone") | F.coalesce(F.lag("alone").over(w), F.lit(False))
    )
    runs = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = (
        addresses.withColumn("apart", apart)
        .withColumns({"range": F.sum(F.col("apart").cast("int")).over(runs),
                      "piece": F.sum((F.col("apart") | ~F.col("inside")).cast("int")).over(runs)})
        .groupBy(*key, "range", "piece").agg(F.min("addr").alias("start"), F.max("addr").alias("end"))
        .groupBy(*key, "range").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("pieces"))
    )
    most = F.when(F.col("max_count") >= 1, F.col("max_count"))
    limited = pieces.join(limits.select("device_id", most.alias("most")), "device_id", "left") \
        .withColumn("most", F.coalesce("most", F.lit(WHOLE_RANGE)))

    def add(requests, piece):
        last = F.try_element_at(requests, F.lit(-1))
        fits = piece["end"] - last["start"] < F.col("most")
        longer = F.struct(last["start"].alias("start"), piece["end"].alias("end"))
        return F.when(fits, F.concat(F.slice(requests, 1, F.size(requests) - 1), F.array(longer))) \
            .otherwise(F.concat(requests, F.array(piece)))

    requests = F.aggregate(F.slice("pieces", 2, F.size("pieces")), F.slice("pieces", 1, 1), add)
    turn = F.array_position(F.array(*map(F.lit, ("input", "holding", "discrete", "coil"))), F.col("kind"))
    out = limited.select(*key, F.inline(requests))
    order = Window.partitionBy("device_id").orderBy(turn, "start")
    return out.select("device_id", F.row_number().over(order).alias("seq"), "kind", "start", "end",
                      (F.col("end") - F.col("start") + 1).alias("n"))


# ---- day-split forms for long per-key histories ------------------------------

DAY_MS = 86_400_000


def with_previous(df: DataFrame, key: list[str], order: str, cols: list[str], day_ms: int = DAY_MS) -> DataFrame:
    """Add ``_prev_<c>`` for each column: its value in the previous row of the key (by ``order``).

    Rows are compared inside (key, day); a day's first row takes the last row
    of the nearest earlier day from a per-day summary, so no task holds a
    whole key. ``order`` must be unique within a key.
    """
    d = df.withColumn("_day", F.floor(F.col(order) / F.lit(day_ms)))
    w = Window.partitionBy(*key, "_day").orderBy(order)
    last = d.groupBy(*key, "_day").agg(F.max_by(F.struct(order, *cols), order).alias("_last"))
    prev_day = last.select(
        *key, "_day", F.lag("_last").over(Window.partitionBy(*key).orderBy("_day")).alias("_pd")
    )
    d = d.withColumn("_first", F.row_number().over(w) == 1)
    for c in [order, *cols]:
        d = d.withColumn(f"_lag_{c}", F.lag(c).over(w))
    d = d.join(prev_day, [*key, "_day"], "left")
    for c in [order, *cols]:
        d = d.withColumn(f"_prev_{c}", F.when(F.col("_first"), F.col("_pd")[c]).otherwise(F.col(f"_lag_{c}")))
    return d.drop("_pd", "_first", *[f"_lag_{c}" for c in [order, *cols]])


def segments(df: DataFrame, key: list[str], order: str, carry: list[str] = ()) -> DataFrame:
    """Split each key's rows (with ``_day``, ``_start`` and ``_prev_<order>``) into segments
    that begin at rows flagged ``_start``: start, end, n_rows and the start row's ``carry``.

    A row's position in its key is the count of earlier days' rows plus its rank
    in its day, so no window spans a whole key's rows.
    """
    carry = list(carry)
    w = Window.partitionBy(*key, "_day").orderBy(order)
    d = df.withColumn("_rn", F.row_number().over(w))
    per_day = d.groupBy(*key, "_day").agg(F.count(F.lit(1)).alias("_cnt"), F.max(order).alias("_dmax"))
    before = per_day.withColumn(
        "_before",
        F.coalesce(F.sum("_cnt").over(Window.partitionBy(*key).orderBy("_day")
                                      .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    totals = per_day.groupBy(*key).agg(F.sum("_cnt").alias("_total"), F.max("_dmax").alias("_end"))
    starts = (
        d.filter("_start").join(before.select(*key, "_day", "_before"), [*key, "_day"])
        .select(*key, order, f"_prev_{order}", *carry, (F.col("_before") + F.col("_rn")).alias("_ord"))
    )
    ws = Window.partitionBy(*key).orderBy(order)
    starts = starts.withColumn("_next_ord", F.lead("_ord").over(ws)).withColumn(
        "_next_prev", F.lead(f"_prev_{order}").over(ws)
    ).join(totals, key)
    return starts.select(
        *key,
        F.col(order).alias("start"),
        F.coalesce("_next_prev", "_end").alias("end"),
        (F.coalesce(F.col("_next_ord"), F.col("_total") + 1) - F.col("_ord")).alias("n"),
        *carry,
    )
