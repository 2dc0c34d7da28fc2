"""Reports on small hand-made rows, with the expected results written out."""

import os

from pyspark.sql import functions as F
from regfleet.operators import ranges as R
from regfleet.operators import settings as S
from regfleet.operators.energy import daily_energy
from regfleet.plans import jobs as J
from regfleet.plans import queries as Q
from regfleet.plans.context import Inputs
from regfleet.session import fresh_path

DAY = 86_400_000
READS = "device_id long, name string, poll_ms long, read_ms long, raw array<int>, error boolean"


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_energy_counts_rises_and_restarts(spark):
    reads = spark.createDataFrame([
        (1, "energy_in", 10, 5.0, False), (1, "energy_in", 20, 7.5, False), (1, "energy_in", 30, 99.0, True),
        (1, "energy_in", 3 * DAY, 9.0, False), (1, "energy_in", 3 * DAY + 1, 0.5, False),
        (1, "energy_out", 3 * DAY, 4.0, False), (1, "other", DAY, 4.0, False),
    ], "device_id long, name string, poll_ms long, value_num double, error boolean")
    got = [(r[0], str(r[1]), r[2], r[3]) for r in daily_energy(reads).orderBy("day").collect()]
    assert got == [(1, "1970-01-01", 2.5, None), (1, "1970-01-04", 2.0, 0.0)]


def test_read_requests_keep_registers_whole(spark):
    regs = spark.createDataFrame([
        (1, "input", 10, 1, False), (1, "input", 11, 2, False), (1, "input", 13, 2, False), (1, "input", 15, 5, False),
        (1, "input", 20, 1, True), (1, "input", 21, 1, False), (1, "coil", 3, 1, False), (1, "coil", 4, 1, False),
        (1, "holding", 7, 1, False), (2, "input", 1, 4, False), (2, "input", 5, 1, False), (2, "input", 3, 4, False),
    ], "device_id long, kind string, address int, width int, read_alone boolean")
    limits = spark.createDataFrame([(1, 4), (2, 0)], "device_id long, max_count int")
    assert _rows(R.read_requests(regs, limits), "device_id", "seq") == [
        (1, 1, "input", 10, 12, 3), (1, 2, "input", 13, 14, 2), (1, 3, "input", 15, 19, 5), (1, 4, "input", 20, 20, 1),
        (1, 5, "input", 21, 21, 1), (1, 6, "holding", 7, 7, 1), (1, 7, "coil", 3, 3, 1), (1, 8, "coil", 4, 4, 1),
        (2, 1, "input", 1, 6, 6),
    ]


def test_write_history(spark):
    commands = spark.createDataFrame([
        (1, 1, 7, "lamp", 100, "write_coil", [65280], None), (1, 2, 7, "volts", 100, None, None, "bad value"),
        (2, 1, 7, "volts", 150, "write_register", [12], None),
    ], "request_id long, seq int, device_id long, name string, request_ms long, function string, raw array<int>, error_msg string")
    steps = spark.createDataFrame([
        (9, 1, 7, "volts", 120, "write_register", [13], "fixed"), (9, 2, 7, "lamp", 120, "write_coil", [0], "in_sync"),
    ], "run_id long, step int, device_id long, name string, started_ms long, function string, raw array<int>, outcome string")
    acks = spark.createDataFrame([(1, 1, 110, False, None), (9, 1, 125, False, None), (9, 1, 130, True, "busy")],
                                 "request_id long, seq int, ack_ms long, is_error boolean, message string")
    reads = spark.createDataFrame([(7, "lamp", 105, 109, [0], False), (7, "lamp", 111, 112, [1], False),
                                   (7, "volts", 140, 141, None, True), (7, "volts", 160, 161, [13], False)], READS)
    assert _rows(S.write_history(commands, steps, acks, reads), "source", "request_id", "seq") == [
        ("profile", 9, 1, 7, "volts", 1, 120, [13], 130, True, "busy", 141, None, None),
        ("request", 1, 1, 7, "lamp", 1, 100, [65280], 110, False, None, 112, [1], True),
        ("request", 2, 1, 7, "volts", 2, 150, [12], None, None, None, None, None, None),
    ]


def test_restore_settings(spark):
    regs = spark.createDataFrame([("m", "a", "holding", False, "short"), ("m", "b", "coil", False, "short"),
                                  ("m", "c", "input", False, "short"), ("m", "d", "holding", False, "date_sm_hd_MY")],
                                 "model string, name string, kind string, write_only boolean, dtype string")
    state = "device_id long, model string, name string, kind string, address int, width int, raw array<int>"
    then = spark.createDataFrame([(1, "m", "a", "holding", 5, 2, [1, 2]), (1, "m", "b", "coil", 6, 1, [1]),
                                  (1, "m", "c", "input", 7, 1, [1]), (1, "m", "d", "holding", 8, 1, [1]),
                                  (2, "old", "a", "holding", 5, 2, [1, 2]), (3, "m", "a", "holding", 5, 2, None)], state)
    now = spark.createDataFrame([(1, "m", "a", "holding", 5, 2, [1, 3]), (1, "m", "b", "coil", 6, 1, [1]),
                                 (1, "m", "c", "input", 7, 1, [2]), (1, "m", "d", "holding", 8, 1, [2]),
                                 (2, "m", "a", "holding", 5, 2, [9, 9]), (3, "m", "a", "holding", 5, 2, [1, 2])], state)
    assert _rows(S.restore_settings(then, now, regs), "device_id") == [(1, "a", "write_registers", 5, [1, 2], [1, 3])]


def test_drift_and_audit(spark):
    """One run on a device that reported volts 12: an equal value, then a fixed one, a wrong one, and a skipped one."""
    regs = spark.createDataFrame([("m", n, "holding", i, 1, "short", 1.0) for i, n in enumerate(("volts", "amps", "hours", "days"))],
                                 "model string, name string, kind string, address int, width int, dtype string, scale double")
    steps = spark.createDataFrame([(5, 7, 100, "p", i + 1, n, v) for i, (n, v) in enumerate(
        [("volts", "12"), ("amps", "3"), ("hours", "4"), ("days", "5")])],
        "run_id long, device_id long, started_ms long, profile string, step int, name string, value string")
    models = spark.createDataFrame([(7, 50, "m"), (7, 500, "later")], "device_id long, poll_ms long, model string")
    reads = spark.createDataFrame([
        (7, "volts", 50, 50, [12], False), (7, "volts", 101, 101, [1], False),
        (7, "amps", 50, 50, [2], False), (7, "amps", 120, 120, [3], False),
        (7, "hours", 50, 50, [2], False), (7, "hours", 130, 130, [2], False)], READS)
    acks = spark.createDataFrame([(5, s, 110, False, None) for s in (2, 3, 4)],
                                 "request_id long, seq int, ack_ms long, is_error boolean, message string")
    drift = S.settings_drift(steps, models, reads.filter(~F.col("error")), regs)
    assert [(r["step"], r["raw"], r["drifted"]) for r in drift.orderBy("step").collect()] == [
        (1, [12], False), (2, [3], True), (3, [4], True), (4, [5], True)]
    audit = S.verify_settings(drift, acks, reads)
    assert [r["outcome"] for r in audit.orderBy("step").collect()] == ["in_sync", "fixed", "still_wrong", "skipped"]


def test_history_continues_a_stored_table(spark, small):
    inp = Inputs(spark, small)
    old = inp.table("hist_stats")
    whole = Q.append_history(spark, small).cache()
    new = Q.log_history_stats(spark, small).count()
    assert new > 0 and whole.count() == old.count() + new
    assert whole.select(old.columns).exceptAll(old).count() == new
    kinds = dict(whole.dtypes)
    assert all(kinds[c] == t for c, t in old.dtypes)
    assert kinds["fan_duty"] == kinds["case_temp_raw"] == "int"


def test_backfill_clears_an_empty_day(spark, small):
    inp = Inputs(spark, small)
    target = os.path.join(fresh_path(spark, "test-backfill"), "stats")
    for day in ("1999-01-01", "1999-01-02"):
        spark.range(3).withColumnRenamed("id", "t").write.parquet(f"{target}/date={day}")
    got = J.backfill_history_day(spark, inp.polls, inp.catalog, "stats", DAY, [], "1999-01-01", target)
    assert got.count() == 0
    assert [r[0].isoformat() for r in spark.read.parquet(target).select("date").distinct().collect()] == ["1999-01-02"]
