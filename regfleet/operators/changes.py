"""Rows of a history that differ from the one before.

To keep a busy device from landing in one task, rows are compared inside (key,
UTC day), and each day's first row with the last one of the day before (a
small per-day summary).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def changed_rows(df: DataFrame, key: list[str], order: str, value: str) -> DataFrame:
    """Rows whose ``value`` differs from the previous row of the same key (first rows too).

    ``df`` must hold only the rows that take part (for example good readings).
    Adds ``_prev`` (the previous value, null for a key's first row).
    """
    d = df.withColumn("_day", F.floor(F.col(order) / F.lit(DAY_MS)))
    in_day = Window.partitionBy(*key, "_day").orderBy(order)
    d = d.withColumn("_lag", F.lag(value).over(in_day)).withColumn(
        "_first_in_day", F.row_number().over(in_day) == 1
    )
    last_of_day = d.groupBy(*key, "_day").agg(F.max_by(value, order).alias("_day_last"))
    prev_day = last_of_day.select(
        *key, "_day",
        F.lag("_day_last").over(Window.partitionBy(*key).orderBy("_day")).alias("_prev_day_last"),
    )
    d = d.join(prev_day, [*key, "_day"], "left")
    prev = F.when(F.col("_first_in_day"), F.col("_prev_day_last")).otherwise(F.col("_lag"))
    return (
        d.withColumn("_prev", prev)
        .filter(F.col("_prev").isNull() | (F.col("_prev") != F.col(value)))
        .drop("_day", "_lag", "_first_in_day", "_prev_day_last")
    )
