"""As-of lookups: for each probe row, the latest fact at or before its time
(or the first fact after it), per key.

Facts can be huge and skewed (a busy device's readings); probes are few
(profile runs, acks). The lookup is split by UTC day so no task ever holds a
whole key's history, and no fact is paired with a probe:

* same day: the facts of only the (key, day) pairs that probes touch are
  sorted together with the probes, and one running pass finds each answer;
* other days: one summary row per (key, day) of facts, and a window over
  those small summaries finds the nearest day with a fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regfleet.operators.util import small_broadcast
from regfleet.session import materialize

DAY_MS = 86_400_000

#: Up to so many (key, day) pairs with probes are sent to all tasks, as one number each, so that other facts are not shuffled.
TOUCHED_MAX_ROWS = 2_000_000


def last_at_or_before(facts: DataFrame, probes: DataFrame, key: list[str], fact_time: str,
                      probe_time: str, value: str) -> DataFrame:
    """Probes with column ``value`` from the latest fact (by ``fact_time``) at or before ``probe_time``.

    ``facts`` has ``key`` (of the same types as in ``probes``), ``fact_time`` and a ``value`` column (often a struct).
    """
    return _nearest(facts, probes, key, fact_time, fact_time, probe_time, value, sign=1)


def first_after(facts: DataFrame, probes: DataFrame, key: list[str], fact_time: str, order: str,
                probe_time: str, value: str) -> DataFrame:
    """Probes with ``value`` from the first fact (by ``order``) whose ``fact_time`` is after ``probe_time``."""
    return _nearest(facts, probes, key, fact_time, order, probe_time, value, sign=-1)


def _nearest(facts: DataFrame, probes: DataFrame, key: list[str], fact_time: str, order: str,
             probe_time: str, value: str, sign: int) -> DataFrame:
    """Looks back in time; with ``sign`` -1 time runs backwards, and facts at the probe's own time don't count."""
    def timed(df: DataFrame, time: str) -> DataFrame:
        return df.withColumns({"_t": F.col(time) * sign, "_d": F.floor(F.col(time) / F.lit(DAY_MS)) * sign})

    probes = materialize(probes)  # few rows, which are needed three times
    f = timed(facts.dropna(subset=[fact_time, *key]), fact_time).select(
        *key, "_t", "_d", (F.col(order) * sign).alias("_o"), F.col(value).alias("_v"))
    p = timed(probes, probe_time).select(*key, "_t", "_d", F.struct(*probes.columns).alias("_probe"))
    touched = p.select(*key, "_d").distinct()
    # days of equal hash only add facts that no probe sees
    mark = F.xxhash64(*key, "_d").alias("_h")
    marks = small_broadcast(touched.select(mark).distinct(), "touched days", TOUCHED_MAX_ROWS)
    near = f.select("*", mark).join(marks, "_h", "left_semi").drop("_h")
    is_probe = F.col("_probe").isNotNull()
    in_day = (Window.partitionBy(*key, "_d").orderBy("_t", is_probe if sign > 0 else ~is_probe)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same_day = (
        near.unionByName(p, allowMissingColumns=True)
        .withColumn("_same", F.max_by("_v", "_o").over(in_day)).filter(is_probe)
    )
    # a probe's day is marked before its own facts, so it sees earlier days only
    per_day = f.groupBy(*key, "_d").agg(F.max_by("_v", "_o").alias("_dv"), F.lit(True).alias("_fact"))
    days = per_day.unionByName(touched.withColumn("_fact", F.lit(False)), allowMissingColumns=True)
    earlier = Window.partitionBy(*key).orderBy("_d", "_fact").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = (days.withColumn("_prev", F.last("_dv", ignorenulls=True).over(earlier))
              .filter(~F.col("_fact")).select(*key, "_d", "_prev"))
    return same_day.select(*key, "_d", "_probe", "_same").join(before, [*key, "_d"], "left").select(
        "_probe.*", F.coalesce("_same", "_prev").alias(value))
