"""Hourly statistics of measured values, weighted by the time each value held."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regfleet.operators import vectors as V

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

#: What a run of polls says about an hour: how long values held, the sum of value and time in units of ``scale``, and the extremes.
SUMS = {"hour": "long", "covered_ms": "long", "units": "long", "scale": "double", "min_value": "double", "max_value": "double"}


def summed_readings(polls: DataFrame, registers: DataFrame, max_hold_ms: int) -> DataFrame:
    """Good readings of numbers, with the hours between them added up within each device and day.

    Of a register's readings in a run of polls only the first and the last
    stay. The last is marked ``summed``: the time between them is in rows of
    ``SUMS``, which have no ``poll_ms``. Polls are shuffled once, by device and day.
    """
    plan = V.Plan(registers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in V.parts(batches):
            found = V.Readings(batch, plan)
            found.faults[V.repeats(found.device, found.poll_ms, last)] = 0
            last = found.device[-1], found.poll_ms[-1]
            yield from sums(found, plan, max_hold_ms)

    n = int(polls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = V.packed_polls(polls, plan).repartition(n, "device_id", F.floor(F.col("poll_ms") / DAY_MS))
    return dealt.sortWithinPartitions("device_id", "poll_ms").mapInArrow(
        run, "device_id long, name string, poll_ms long, value_num double, summed boolean, "
        + ", ".join(f"{name} {kind}" for name, kind in SUMS.items()))


def sums(found: V.Readings, plan: V.Plan, max_hold_ms: int) -> Iterator[pa.RecordBatch]:
    """The first and last readings of every register in each device's day of a batch, then its hours."""
    day = found.poll_ms // DAY_MS
    run = np.cumsum((np.diff(found.device, prepend=0) != 0) | (np.diff(day, prepend=0) != 0))
    column, row = np.nonzero(((found.code != 0) & (found.faults > 0)).T)  # register by register, in time order
    code = found.code[row, column]
    number = ~V.is_text(code, plan.formats)
    column, row, code = column[number], row[number], code[number]
    ms, value = found.poll_ms[row], V.numbers(V.value_num(code, plan.formats))
    follows = np.r_[False, (column[1:] == column[:-1]) & (run[row[1:]] == run[row[:-1]])][:len(row)]
    followed = np.append(follows[1:], False)[:len(row)]

    def rows(row: np.ndarray, column: np.ndarray, **given: np.ndarray) -> pa.RecordBatch:
        kinds = {"poll_ms": pa.int64(), "value_num": pa.float64(), "summed": pa.bool_(),
                 **{name: pa.int64() if kind == "long" else pa.float64() for name, kind in SUMS.items()}}
        return pa.RecordBatch.from_arrays(
            [pa.array(found.device[row]), pa.array(plan.names, pa.string()).take(pa.array(column)),
             *[pa.array(given[name], kind) if name in given else pa.nulls(len(row), kind) for name, kind in kinds.items()]],
            names=["device_id", "name", *kinds])

    edge = ~follows | ~followed
    yield rows(row[edge], column[edge], poll_ms=ms[edge], value_num=value[edge], summed=follows[edge])

    held = np.flatnonzero(followed)
    held = held[ms[held + 1] - ms[held] <= max_hold_ms]
    first = ms[held] // HOUR_MS
    n = (ms[held + 1] - 1) // HOUR_MS - first + 1
    hour = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
    held = np.repeat(held, n)
    if not len(held):
        return
    time = np.minimum(ms[held + 1], (hour + 1) * HOUR_MS) - np.maximum(ms[held], hour * HOUR_MS)
    form = code[held] >> V.FORMAT_AT
    parts = np.stack([column[held], run[row[held]], hour, form])
    begin = np.flatnonzero(np.r_[True, (parts[:, 1:] != parts[:, :-1]).any(axis=0)])
    yield rows(
        row[held[begin]], column[held[begin]], hour=hour[begin], covered_ms=np.add.reduceat(time, begin),
        units=np.add.reduceat(V.whole_number(code[held], plan.formats) * time, begin),
        scale=np.array([float(f.ratio) for f in plan.formats])[form[begin]],
        min_value=np.minimum.reduceat(value[held], begin), max_value=np.maximum.reduceat(value[held], begin))


def hourly_statistics(readings: DataFrame, max_hold_ms: int) -> DataFrame:
    """Mean, extremes and covered time per device, register and UTC hour, from good readings or ``summed_readings``.

    A value holds until the register's next reading, and for no time if that
    comes more than ``max_hold_ms`` later or never. Products of value and time
    are added as decimals, so the mean does not depend on their order.
    """
    key = ["device_id", "name"]
    if "summed" not in readings.columns:
        readings = readings.withColumns({"summed": F.lit(False), **{c: F.lit(None).cast(kind) for c, kind in SUMS.items()}})
    in_time = Window.partitionBy(*key).orderBy(F.col("poll_ms").asc_nulls_last())
    held = readings.select(*key, "poll_ms", "value_num", "summed", *SUMS).withColumns(
        {"start": F.lag("poll_ms").over(in_time), "value": F.lag("value_num").over(in_time)})
    start, end, added = F.col("start"), F.col("poll_ms"), F.col("units").isNotNull()
    hours = F.when(added, F.array("hour")).when(
        ~F.col("summed") & (end - start <= max_hold_ms), F.sequence(F.floor(start / HOUR_MS), F.floor((end - 1) / HOUR_MS)))
    hour_ms = F.col("at") * HOUR_MS
    time = F.when(added, F.col("covered_ms")).otherwise(F.least(end, hour_ms + HOUR_MS) - F.greatest(start, hour_ms))
    weighted = F.when(added, F.col("units").cast("decimal(18,0)") * F.col("scale").cast("decimal(18,8)")).otherwise(
        F.col("value").cast("decimal(24,8)") * time.cast("decimal(8,0)"))
    mean = F.col("total").cast("double") / F.col("covered_ms")
    return held.select("*", F.explode(hours).alias("at")).groupBy(*key, hour_ms.alias("hour_ms")).agg(
        F.sum(time).alias("covered_ms"), F.sum(weighted).alias("total"),
        F.min(F.coalesce("min_value", "value")).alias("min_value"), F.max(F.coalesce("max_value", "value")).alias("max_value"),
    ).select(*key, "hour_ms", "covered_ms",
             F.least(F.greatest(mean, "min_value"), "max_value").alias("mean_value"), "min_value", "max_value")
