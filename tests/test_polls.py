"""Poll decoding on hand-built polls (made up for the test) and on the small data folder."""

import json


from regfleet.operators import carrying as K
from regfleet.operators import polls as P
from regfleet.operators import state as ST
from regfleet.sources import catalog as C
from regfleet.sources import schemas

# The registers of a made-up greenhouse pump, one for every layout and every reason to refuse an entry.
DOC = {
    "category": {"pump": {}},
    "registers": {
        "pump": [
            {"type": "holding", "name": "on_time", "address": 500, "dtype": "delay_smh", "dbtable": "config"},
            {"type": "coil", "name": "load", "address": "7", "dbtable": "stats"},
            {"type": "input", "name": "volts", "address": 40, "scale": 0.1, "dbtable": "stats"},
            {"type": "input", "name": "power", "address": 41, "scale": 0.5, "dtype": "long", "dbtable": "stats"},
            {"type": "input", "name": "9lives", "address": 60},
            {"type": "input", "name": "twice", "address": 61},
            {"type": "input", "name": "state", "address": "50h", "dbtable": "stats",
             "status_bits": {"0070h|tank": {"0": "dry", "1": "low", "5": "full"}, "0002h|leak": {}}},
            {"type": "input", "name": "twice", "address": 62},
            {"type": "input", "name": "off", "address": 63, "disable": True},
            {"type": "holding", "name": "clock", "address": "1F0h", "dtype": "date_sm_hd_MY", "dbtable": "stats"},
            {"type": "holding", "name": "secret", "address": 777, "write_only": True},
        ]
    },
}


def catalog(spark):
    docs = spark.createDataFrame([("m1", json.dumps(DOC))], schemas.CATALOG_DOCS)
    return C.load_catalog(docs)


def block(kind, start, count, read_ms, error=False, words=None, bits=None):
    return (kind, start, count, read_ms, error, words, bits)


def polls_df(spark, rows):
    return spark.createDataFrame(rows, schemas.POLLS)


def test_catalog_accepts_and_rejects(spark):
    cat = catalog(spark)
    regs = {r["name"]: r for r in cat.registers.collect()}
    assert sorted(regs) == ["clock", "load", "on_time", "power", "secret", "state", "volts"]
    assert regs["volts"]["address"] == 40 and regs["state"]["address"] == 0x50
    assert regs["power"]["width"] == 2 and regs["clock"]["width"] == 3
    assert regs["secret"]["logged"] is False and regs["volts"]["logged"] is True
    rejects = sorted((r["position"], r["reason"]) for r in cat.rejects.collect())
    assert rejects == [(5, "bad_name"), (6, "repeated_name"), (8, "repeated_name")]
    fields = {(r["mask_text"], r["code"]): r["label"] for r in cat.status_fields.collect()}
    assert fields[("0070h", 5)] == "full" and ("0002h", 0) not in fields
    defs = {r["mask_text"]: r["shift"] for r in cat.field_defs.collect()}
    assert defs == {"0070h": 4, "0002h": 1}


def test_assemble_torn_short_failed_and_repeated(spark):
    cat = catalog(spark)
    rows = [
        # good poll; the first of two blocks covering address 40 wins
        (1, "m1", 1000, [block("input", 40, 3, 1000, words=[1303, 34464, 1]),
                         block("input", 40, 1, 1001, words=[9]),
                         block("holding", 0x1F0, 3, 1000, words=[3842, 1809, 6147]),
                         block("coil", 7, 1, 1000, bits=[True])]),
        # the same poll again (an exact copy)
        (1, "m1", 1000, [block("input", 40, 3, 1000, words=[1303, 34464, 1]),
                         block("input", 40, 1, 1001, words=[9]),
                         block("holding", 0x1F0, 3, 1000, words=[3842, 1809, 6147]),
                         block("coil", 7, 1, 1000, bits=[True])]),
        # torn long, short clock answer, failed coil
        (1, "m1", 2000, [block("input", 40, 2, 2000, words=[1, 3]),
                         block("input", 42, 1, 2005, words=[0]),
                         block("holding", 0x1F0, 3, 2000, words=[1, 2]),
                         block("coil", 7, 1, 2000, error=True)]),
        # only half of the long requested; unknown model ignored
        (1, "m1", 3000, [block("input", 41, 1, 3000, words=[5])]),
        (2, "zz", 3000, [block("input", 40, 1, 3000, words=[5])]),
    ]
    reads = {(r["poll_ms"], r["name"]): r for r in
             P.decode_readings(polls_df(spark, rows), cat.registers).collect()}
    assert len([k for k in reads if k[0] == 1000]) == 4
    assert reads[(1000, "volts")]["value_num"] == 130.3
    assert reads[(1000, "power")]["value_num"] == 50000.0
    assert reads[(1000, "clock")]["value_text"] == "2024-03-07T17:15:02"
    assert reads[(1000, "load")]["value_num"] == 1.0
    torn = reads[(2000, "power")]
    assert torn["error"] and torn["torn"] and not torn["partial"] and torn["raw"] is None
    assert reads[(2000, "clock")]["failed"] and reads[(2000, "load")]["failed"]
    assert reads[(2000, "volts")]["error"] is False
    half = reads[(3000, "power")]
    assert half["partial"] and half["error"] and half["read_ms"] == 3000
    assert not any(k == (3000, "volts") for k in reads)


def test_explode_polls_first_block_wins(spark):
    rows = [(1, "m1", 1000, [block("input", 10, 2, 1000, words=[1]),
                             block("input", 11, 2, 1003, words=[8, 9]),
                             block("coil", 2, 1, None)])]
    got = {(r["kind"], r["address"]): (r["word"], r["read_ms"], r["error"])
           for r in P.explode_polls(polls_df(spark, rows)).collect()}
    assert got == {("input", 10): (1, 1000, False), ("input", 11): (None, 1000, True),
                   ("input", 12): (9, 1003, False), ("coil", 2): (None, None, True)}


def test_current_state_never_read_and_last_error(spark):
    cat = catalog(spark)
    rows = [
        (1, "m1", 1000, [block("input", 40, 1, 1000, words=[100])]),
        (1, "m1", 2000, [block("input", 40, 1, 2000, error=True)]),
        (1, "m1", 3000, []),
    ]
    st = {r["name"]: r for r in ST.current_state(polls_df(spark, rows), cat.registers).collect()}
    assert st["volts"]["value_num"] == 10.0 and st["volts"]["read_ms"] == 1000 and st["volts"]["error"]
    assert st["power"]["raw_hex"] == "" and st["power"]["value_num"] == 0.0 and st["power"]["error"]
    assert st["clock"]["value_text"] == "0" and st["clock"]["read_ms"] == 0
    assert st["volts"]["last_update_ms"] == 2000


def test_carry_forward_matches_brute_force(spark, small):
    from regfleet.plans.context import Inputs
    inp = Inputs(spark, small)
    regs = ST.table_registers(inp.registers, "stats")
    cf = {(r["device_id"], r["poll_ms"], r["name"]): r for r in K.carried_rows(
        inp.polls, regs, inp.registers, None, ["device_id", "poll_ms", "name", "raw_hex", "read_ms", "fresh", "error"]).collect()}
    reads = P.decode_readings(inp.polls, regs).collect()
    by_key = {}
    for r in reads:
        by_key.setdefault((r["device_id"], r["name"]), []).append(r)
    checked = 0
    for (dev, name), items in by_key.items():
        items.sort(key=lambda r: r["poll_ms"])
        good = None
        for r in items:
            if not r["error"]:
                good = r
            row = cf[(dev, r["poll_ms"], name)]
            assert row["fresh"]
            assert row["error"] == r["error"]
            if good is not None:
                assert row["raw_hex"] == good["raw_hex"] and row["read_ms"] == good["read_ms"]
            else:
                assert row["raw_hex"] == "" and row["read_ms"] == 0
            checked += 1
    assert checked == len(reads) and len(cf) >= len(reads)


def test_decode_shuffles_polls_once(spark, small):
    from regfleet.plans.context import Inputs
    inp = Inputs(spark, small)
    plan = P.readings_table(inp.polls, inp.registers)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
