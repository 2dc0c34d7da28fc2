"""Daily energy from lifetime counters, and how well arrays do by it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regfleet.operators.ranges import with_previous
from regfleet.operators.util import small_broadcast
from regfleet.session import materialize

COUNTERS = ("energy_in", "energy_out")


def daily_energy(readings: DataFrame) -> DataFrame:
    """Energy per device and UTC day: the rises of each counter between good readings.

    A rise counts on the day of the later reading. A counter that shows less
    than before has restarted from 0, so all it shows is new.
    """
    good = readings.filter(F.col("name").isin(*COUNTERS) & ~F.col("error")) \
        .select("device_id", "name", "poll_ms", "value_num")
    value, before = F.col("value_num"), F.col("_prev_value_num")
    rise = F.when(before.isNull(), 0.0).when(value < before, value).otherwise(value - before)
    return with_previous(good, ["device_id", "name"], "poll_ms", ["value_num"]).groupBy(
        "device_id", F.to_date(F.timestamp_millis("poll_ms")).alias("day")
    ).agg(*[F.sum(F.when(F.col("name") == c, rise)).alias(f"{c}_kwh") for c in COUNTERS])


def array_performance(daily: DataFrame) -> DataFrame:
    """Each device's daily yield against its own usual day and the fleet's result that day.

    Only complete days count: those with a yield on the day before and after.
    The usual day is the median of a device's complete days. Days on which the
    whole fleet does badly, for want of sun, are no fault of the array, so a
    day's share of the usual yield is divided by the median share of the fleet.
    """
    device = Window.partitionBy("device_id")
    in_order = device.orderBy("day")
    complete = ((F.date_diff("day", F.lag("day").over(in_order)) == 1)
                & (F.date_diff(F.lead("day").over(in_order), "day") == 1))
    days = daily.filter(F.col("energy_in_kwh").isNotNull()).select("device_id", "day", "energy_in_kwh") \
        .withColumn("complete", complete).filter("complete").drop("complete") \
        .withColumn("usual_kwh", F.median("energy_in_kwh").over(device))
    rated = materialize(days.withColumn("ratio", F.try_divide("energy_in_kwh", "usual_kwh")))
    fleet = rated.groupBy("day").agg(F.median("ratio").alias("fleet_ratio"))
    return rated.join(small_broadcast(fleet), "day").select(
        "device_id", "day", "energy_in_kwh", "usual_kwh", "ratio", "fleet_ratio",
        F.try_divide("ratio", "fleet_ratio").alias("performance"))
