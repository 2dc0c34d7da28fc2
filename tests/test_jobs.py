"""Whole jobs on the small data folder: reruns, stream equals batch, odd rows."""

import json
import os

from regfleet.plans import jobs as J
from regfleet.plans.context import Inputs
from regfleet.session import fresh_path


def _rows(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_ingest_rerun_leaves_same_table(spark, small):
    inp = Inputs(spark, small)
    target = fresh_path(spark, "test-ingest")
    first = J.ingest_readings(spark, inp.polls, inp.catalog, target)
    n = first.count()
    again = J.ingest_readings(spark, inp.polls, inp.catalog, target)
    assert again.count() == n
    assert again.select("device_id", "poll_ms", "name").distinct().count() == n


def test_history_rerun_appends_nothing(spark, small):
    inp = Inputs(spark, small)
    run = fresh_path(spark, "test-history")
    target, stored = os.path.join(run, "stats"), [inp.table("hist_stats")]
    first = J.log_history(spark, inp.polls, inp.catalog, "stats", 86_400_000, stored, target,
                          os.path.join(run, "s1"))
    n = first.count()
    assert n > 0
    second = J.log_history(spark, inp.polls, inp.catalog, "stats", 86_400_000, stored, target,
                           os.path.join(run, "s2"))
    assert second.count() == 0
    assert spark.read.parquet(target).count() == n
    held = inp.table("hist_stats").select("device_id", "t")
    assert first.join(held, ["device_id", "t"], "left_semi").count() == 0
