"""Charge cycles of batteries, by rainflow counting."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regfleet.session import materialize


def full_cycles(values: Iterable[int]) -> tuple[list[int], list[int]]:
    """The depth of each full cycle in a series, and the turning points that are left without them.

    Of four successive turning points, the middle two are a full cycle if they
    are no further apart than either is from its other neighbour.
    """
    depths, rest = [], []
    for value in values:
        if rest and value == rest[-1]:
            continue
        if len(rest) > 1 and (rest[-2] < rest[-1]) == (rest[-1] < value):
            rest[-1] = value
        else:
            rest.append(value)
        while len(rest) > 3 and abs(rest[-3] - rest[-2]) <= min(abs(rest[-4] - rest[-3]), abs(rest[-2] - rest[-1])):
            depths.append(abs(rest[-3] - rest[-2]))
            del rest[-3:-1]
    return depths, rest


def count_cycles(series: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([full_cycles(values.tolist()) for values in series], columns=["depths", "rest"])


def battery_cycles(charge: DataFrame) -> DataFrame:
    """How many full and half cycles of each depth every device's battery went through.

    ``charge`` has each good reading's ``device_id, poll_ms, charge``. Every UTC
    day is counted by itself. The few turning points that it leaves are strung
    together by device and counted again, which gives the same cycles as
    counting the whole series: a cycle within a day is one in any longer series.
    """
    day = F.floor(F.col("poll_ms") / 86_400_000)
    counted = F.pandas_udf(count_cycles, "depths array<int>, rest array<int>")

    def in_order(time: str, value: str):
        return F.transform(F.array_sort(F.collect_list(F.struct(time, value))), lambda x: x[value])

    days = materialize(charge.groupBy("device_id", day.alias("day")).agg(in_order("poll_ms", "charge").alias("series"))
                       .select("device_id", "day", counted("series").alias("found")).select("device_id", "day", "found.*"))
    whole = materialize(days.groupBy("device_id").agg(F.flatten(in_order("day", "rest")).alias("series"))
                        .select("device_id", counted("series").alias("found")).select("device_id", "found.*"))
    steps = F.transform(F.slice("rest", 2, F.size("rest")), lambda x, i: F.abs(x - F.get("rest", i)))
    full = days.select("device_id", "depths").unionByName(whole.select("device_id", "depths")).select(
        "device_id", F.explode("depths").alias("depth"), F.lit(1).alias("full"), F.lit(0).alias("half"))
    half = whole.select("device_id", F.explode(steps).alias("depth"), F.lit(0).alias("full"), F.lit(1).alias("half"))
    return full.unionByName(half).groupBy("device_id", "depth").agg(
        F.sum("full").alias("full_cycles"), F.sum("half").alias("half_cycles"))
