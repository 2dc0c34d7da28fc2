"""Write requests on hand-built rows (made up for the test): splitting, refusals,
encoding and responses."""

import json

from pyspark.sql import functions as F

from regfleet.operators import settings as S
from regfleet.operators.settings import FORM_TYPE, JSON_TYPE
from regfleet.sources import schemas
from tests.test_polls import catalog


def _requests(spark, rows):
    return spark.createDataFrame(rows, schemas.REQUESTS)


def _models(spark):
    return spark.createDataFrame([(7, "m1")], "device_id long, model string")


ROWS = [
    (1, 7, 1000, "/write", "application/json", b'{"on_time": "19:00:00", "volts": 1e2, "on_time": "06:00:00"}', True),
    (2, 7, 1000, "/write", "application/x-www-form-urlencoded", b"on_time=7%3A5%3A0&nope=1&blank=&clock=now", True),
    (3, 7, 1000, "/on_time", None, b"  23:59:59\xc2\xa0\n", True),
    (4, 7, 1000, "/write", "text/plain", b"x=1", True),
    (5, 7, 1000, "/write", "application/json", b"{oops", True),
    (6, 7, 1000, "/on_time/extra", None, b"1", True),
    (7, 7, 1000, "/ON_TIME", None, b"1", True),
    (8, 7, 1000, "/on_time", None, b"1", False),
    (9, 8, 1000, "/on_time", None, b"1", True),
]


def test_rejects_in_order(spark):
    cat = catalog(spark)
    got = {r["request_id"]: r["code"] for r in
           S.request_rejects(_requests(spark, ROWS), _models(spark), cat.registers).collect()}
    assert got == {4: 400, 5: 400, 6: 404, 7: 404, 8: 501, 9: 404}


def test_split_and_encode(spark):
    cat = catalog(spark)
    reqs = _requests(spark, ROWS).filter(F.col("request_id") <= 3)
    cmds = S.explode_requests(reqs)
    got = {(r["request_id"], r["seq"]): (r["name"], r["value"]) for r in cmds.collect()}
    assert got == {
        (1, 1): ("on_time", "06:00:00"), (1, 2): ("volts", "1e2"),
        (2, 1): ("on_time", "7:5:0"), (2, 2): ("nope", "1"), (2, 3): ("clock", "now"),
        (3, 1): ("on_time", "23:59:59"),
    }
    enc = S.encode_commands(cmds.join(_models(spark), "device_id"), cat.registers)
    e = {(r["request_id"], r["seq"]): (r["function"], r["raw"], r["error_msg"]) for r in enc.collect()}
    assert e[(1, 1)] == ("write_registers", [0, 0, 6], None)
    assert e[(1, 2)] == (None, None, "read-only register")
    assert e[(2, 1)] == ("write_registers", [0, 5, 7], None)
    assert e[(2, 2)] == (None, None, "unknown register")
    # 'now' here is 1970, before the clock's first year (2000), so it cannot be encoded
    assert e[(2, 3)] == (None, None, "bad value")
    assert e[(3, 1)] == ("write_registers", [59, 59, 23], None)


def test_outcomes_use_latest_ack(spark):
    cat = catalog(spark)
    reqs = _requests(spark, ROWS).filter(F.col("request_id").isin(1, 3))
    cmds = S.explode_requests(reqs).join(_models(spark), "device_id")
    enc = S.encode_commands(cmds, cat.registers)
    acks = spark.createDataFrame([
        (1, 1, 7, "on_time", 1100, False, None),
        (1, 1, 7, "on_time", 1200, True, "timeout"),
        (3, 1, 7, "on_time", 1300, False, None),
        (3, 1, 7, "on_time", 1300, True, None),
    ], schemas.ACKS)
    out = {r["request_id"]: r for r in S.request_outcomes(reqs, enc, acks).collect()}
    assert json.loads(out[1]["results"]) == {"on_time": "timeout", "volts": "read-only register"}
    assert (out[1]["status"], out[1]["n_commands"], out[1]["n_failed"]) == (500, 2, 2)
    assert json.loads(out[3]["results"]) == {"on_time": "write failed"}


# Bodies made up for the test: each is odd in one way, and no other value may suffer from it.
ODD_BODIES = [
    (1, JSON_TYPE, b'{"a": 1.50, "b": {"c": 1, "d": 2}, "e": [1], "f": true, "g": null, "h": "x"}',
     [("a", "1.50"), ("b", None), ("e", None), ("f", None), ("g", None), ("h", "x")]),
    (2, JSON_TYPE, b'{"a": "\xff"}', None),
    (3, JSON_TYPE, b"{'a': 1}", None),
    (4, JSON_TYPE, b'{"a": 1} {"b": 2}', None),
    (5, JSON_TYPE, b"[1, 2]", None),
    (6, JSON_TYPE, b'{"a": NaN}', None),
    (7, JSON_TYPE, b'{"a": "\\ud800", "b": 1e400}', [("a", "?"), ("b", "1e400")]),
    (8, JSON_TYPE, b"[" * 100_000, None),
    (9, JSON_TYPE, b"{}", []),
    (10, FORM_TYPE, b"%zz=1&a=5%&b=\xff7&=3&c+d=1+2", [("%zz", "1"), ("a", "5%"), ("b", "7"), ("", "3"), ("c d", "1 2")]),
    (11, FORM_TYPE, b"", []),
]


def test_odd_bodies(spark):
    reqs = _requests(spark, [(i, 7, 1000, "/write", kind, body, True) for i, kind, body, _ in ODD_BODIES])
    cat = catalog(spark)
    refused = {r["request_id"] for r in S.request_rejects(reqs, _models(spark), cat.registers).collect()}
    assert refused == {i for i, _, _, pairs in ODD_BODIES if pairs is None}
    got = {}
    for r in S.explode_requests(reqs).orderBy("request_id", "seq").collect():
        got.setdefault(r["request_id"], []).append((r["name"], r["value"]))
    assert got == {i: pairs for i, _, _, pairs in ODD_BODIES if pairs}


def test_encoding_refuses_what_does_not_fit(spark):
    layouts = {"short": 1, "long": 2, "delay_hm": 1, "delay_smh": 3, "date_sm_hd_MY": 3}
    registers = spark.createDataFrame(
        [("m1", d, "holding", 10, w, d, 0.01 if d == "long" else 1.0) for d, w in layouts.items()],
        "model string, name string, kind string, address int, width int, dtype string, scale double")
    cases = [
        ("short", "1e400", None), ("short", "2.5", [2]), ("short", "-99999", [32768]), ("short", "nan", None),
        ("long", "0.29", [28, 0]), ("long", "1e300", None), ("long", "-0.01", [65535, 65535]),
        ("delay_hm", "7:5", [7 * 256 + 5]), ("delay_hm", "7:5:1", None), ("delay_hm", "24:0", None),
        ("delay_smh", "23:59:58", [58, 59, 23]), ("delay_smh", "99999999999:0:0", None),
        ("date_sm_hd_MY", "999999999999999999", None), ("date_sm_hd_MY", "9" * 40, None),
        ("date_sm_hd_MY", "2024-3-7T17:15:2", [15 * 256 + 2, 7 * 256 + 17, 24 * 256 + 3]),
        ("date_sm_hd_MY", "1709831702", [15 * 256 + 2, 7 * 256 + 17, 24 * 256 + 3]),
        ("date_sm_hd_MY", "now", [15 * 256 + 2, 7 * 256 + 17, 24 * 256 + 3]),
        ("short", None, None),
    ]
    commands = spark.createDataFrame(
        [(i, "m1", name, value, 1709831702999) for i, (name, value, _) in enumerate(cases)],
        "i int, model string, name string, value string, request_ms long")
    for r in S.encode_commands(commands, registers).collect():
        assert r["raw"] == cases[r["i"]][2], cases[r["i"]]
        assert r["error_msg"] == (None if r["raw"] else "bad value")
