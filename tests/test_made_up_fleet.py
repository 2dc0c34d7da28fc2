"""Every report over one small fleet, made up for these tests, with its results written out."""

import json

import pytest

from regfleet.plans import queries as Q
from regfleet.session import fresh_path
from regfleet.sources import schemas

REGISTERS = [
    {"type": "input", "name": "volts", "address": 10, "scale": 0.1, "unit": "V", "dbtable": "stats", "id": "A1", "description": "Bank"},
    {"type": "input", "name": "mode", "address": 11, "dbtable": "stats", "status_bits": {"0003h|mode": {"0": "idle", "1": "charging"}}},
    {"type": "holding", "name": "clock", "address": 100, "dtype": "date_sm_hd_MY", "dbtable": "stats"},
    {"type": "holding", "name": "limit", "address": 200, "scale": 0.1, "unit": "V", "dbtable": "config"},
    {"type": "holding", "name": "secret", "address": 201, "write_only": True},
]


def doc(registers):
    return json.dumps({"category": {"made_up": {}}, "registers": {"made_up": registers}})


def good(kind, start, words, ms):
    return (kind, start, len(words), ms, False, words, None)


POLLS = [
    (7, "m1", 1000, [good("input", 10, [130, 1], 1001), good("holding", 200, [150], 1001)]),
    (7, "m1", 2000, [good("input", 10, [130], 2001), ("input", 11, 1, 2002, True, None, None)]),
    (7, "m1", 400_000, [good("input", 10, [131], 400_001)]),
    (8, "m9", 1000, [good("input", 10, [1], 1001)]),
]
TABLES = {
    "catalog_docs": [("m1", doc(REGISTERS)), ("m2", doc([REGISTERS[0] | {"scale": 0.01}]))],
    "polls": POLLS,
    "profiles": [("p", 1, "limit", "15.0"), ("p", 2, "limit", " 14 "), ("p", 3, "clock", "now"), ("p", 4, "nosuch", "1")],
    "assignments": [(7, "p", 0), (8, "p", 0), (9, "zz", 0)],
    "sync_runs": [(1, 7, "p", 3000), (2, 7, "zz", 3000)],
    "acks": [(1, 2, 7, "limit", 3500, False, None)],
    "requests": [],
}


@pytest.fixture(scope="module")
def fleet(spark):
    folder = fresh_path(spark, "made-up-fleet")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    for name, rows in TABLES.items():
        write(name, rows, schemas.FIXED[name])
    stats = [(1, 7, 0), (2, 7, 0), (2, 7, 0), (3, 7, 1), (4, 7, 0), (5, 7, 0), (5, 7, 1), (1, 6, 3)]
    write("hist_stats", [(t, d, 12.5, "x", mode) for t, d, mode in stats], "t long, device_id long, volts double, clock string, mode int")
    write("hist_config", [(1, 7, 15.0), (2, 7, 15.0), (3, 7, 14.5)], "t long, device_id long, `limit` double")
    return folder


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


VOLTS = {"name": "volts", "value": 13.0, "raw": "82", "error": 0, "ts": 1.001, "unit": "V"}
MODE = {"name": "mode", "value": 1.0, "raw": "1", "error": 0, "ts": 1.001, "status_bits": {"0003h": "[0x1] mode charging"}}
LIMIT = {"name": "limit", "value": 15.0, "raw": "96", "error": 0, "ts": 1.001, "unit": "V"}
LATER = VOLTS | {"value": 13.1, "raw": "83", "ts": 400.001}


def test_settings_reports(spark, fleet):
    """The limit is 15.0: step 1 needs no write, step 2 was written but never read back, and the rest was skipped.

    A clock cannot be set to a time before 2000, when the run started.
    """
    assert rows(Q.profile_compliance(spark, fleet)) == [
        (7, "p", "limit", [140], [150], False, None), (7, "p", "nosuch", None, None, None, "unknown register")]
    drift = {r["step"]: (r["drifted"], r["error_msg"]) for r in Q.settings_drift(spark, fleet).collect()}
    assert drift == {1: (False, None), 2: (True, None), 3: (None, "bad value"), 4: (None, "unknown register")}
    assert rows(Q.sync_run_results(spark, fleet)) == [
        (1, 7, "p", "failed", 4, 1, 2, "read_error"), (2, 7, "zz", "unknown_profile", 0, 0, None, None)]
    assert rows(Q.fleet_drift_summary(spark, fleet)) == [
        ("p", 1, "limit", 1, 1, 0, 0, 0, 0, 0), ("p", 2, "limit", 1, 0, 0, 0, 1, 0, 0),
        ("p", 3, "clock", 1, 0, 0, 0, 0, 0, 1), ("p", 4, "nosuch", 1, 0, 0, 0, 0, 0, 1)]
