"""As-of lookups against brute force, and state reports on small rows made up for the tests."""

import json
import random

from regfleet.operators import state as ST
from regfleet.operators.asof import first_after, last_at_or_before
from regfleet.plans.context import Inputs
from regfleet.session import fresh_path
from regfleet.sources import schemas

DAY = 86_400_000


def test_asof_lookups_match_brute_force(spark):
    rng = random.Random(3)
    times = [d * DAY + s for d in (0, 1, 2, 5) for s in (0, 5, 6, 7, DAY - 1)]
    facts = [(k, t, t // 2, f"{k}-{t}") for k in (1, 2) for t in rng.sample(times, 9)]
    probes = [(i, rng.choice((1, 2, 3)), rng.choice(times)) for i in range(60)]
    f = spark.createDataFrame(facts, "k int, t long, o long, v string")
    p = spark.createDataFrame(probes, "id int, k int, at long")
    back = {r["id"]: r["v"] for r in last_at_or_before(f, p, ["k"], "t", "at", "v").collect()}
    ahead = {r["id"]: r["v"] for r in first_after(f, p, ["k"], "t", "o", "at", "v").collect()}
    assert len(back) == len(ahead) == len(probes)
    for i, k, at in probes:
        assert back[i] == max(((t, v) for n, t, _, v in facts if n == k and t <= at), default=(0, None))[1]
        assert ahead[i] == min(((t, v) for n, t, _, v in facts if n == k and t > at), default=(0, None))[1]


def test_stale_registers(spark):
    """Device 1 was never written to; device 2 was, at 95 s and after the report's moment."""
    columns = "device_id long, name string, kind string, address int, width int, read_alone boolean, read_ms long, dbtable string"
    state = spark.createDataFrame([
        (1, "fresh", "input", 1, 1, False, 90_000, "stats"), (1, "old", "input", 2, 1, False, 89_999, "stats"),
        (1, "slow", "holding", 3, 1, False, 14_000, "config"), (2, "before", "holding", 3, 1, False, 94_000, "config"),
        (2, "after", "holding", 4, 1, False, 95_000, "config")], columns)
    acks = spark.createDataFrame([(2, 95_000), (2, 200_000)], "device_id long, ack_ms long")
    got = {(r["device_id"], r["name"]): r["reason"] for r in ST.stale_registers(state, acks, 100_000).collect()}
    assert got == {(1, "old"): "stale", (2, "before"): "written"}


def test_clock_offsets(spark):
    state = spark.createDataFrame([
        (1, "clock", "date_sm_hd_MY", "1970-01-01T00:01:40", 90_999), (2, "clock", "date_sm_hd_MY", "0", 0),
        (3, "volts", "short", None, 5)], "device_id long, name string, dtype string, value_text string, read_ms long")
    assert [tuple(r) for r in ST.clock_offsets(state).collect()] == [(1, "clock", "1970-01-01T00:01:40", 90_999, 10)]


def test_lookup_state(spark):
    """A table name comes before a register of that name; what selects nothing is reported."""
    registers = spark.createDataFrame([("stats", "volts", True), ("config", "stats", True), ("spare", "lamp", False)],
                                      "dbtable string, name string, logged boolean")
    state = spark.createDataFrame([(7, n, "input", float(i), None, 5, False, t, logged) for i, (t, n, logged) in enumerate(
        [("stats", "volts", True), ("config", "stats", True), ("spare", "lamp", False)])],
        "device_id long, name string, kind string, value_num double, value_text string, read_ms long, error boolean, "
        "dbtable string, logged boolean")
    got = ST.lookup_state(state, registers, ["STATS", "Lamp", "spare", "*"]).collect()
    assert sorted((r["selector"], r["device_id"], r["name"], r["unknown"]) for r in got) == [
        ("*", 7, "lamp", False), ("*", 7, "stats", False), ("*", 7, "volts", False), ("Lamp", 7, "lamp", False),
        ("STATS", 7, "volts", False), ("spare", -1, "", True)]


def test_a_changed_catalog_is_read_again(spark):
    folder = fresh_path(spark, "test-catalog")
    for name in ("volts", "amps"):
        doc = {"category": {"made_up": {}}, "registers": {"made_up": [{"type": "input", "name": name, "address": 1}]}}
        spark.createDataFrame([("m1", json.dumps(doc))], schemas.CATALOG_DOCS).write.mode("overwrite").parquet(
            f"{folder}/catalog_docs.parquet")
        assert [r["name"] for r in Inputs(spark, folder).registers.collect()] == [name]
