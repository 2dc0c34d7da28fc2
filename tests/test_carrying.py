"""Carried state, feeds and wide rows against a plain walk over the polls, on made-up polls of devices that change model."""

import json
import random

import pytest

from regfleet.operators import carrying as K
from regfleet.operators import state as ST
from regfleet.sources import catalog as C
from regfleet.sources import schemas

MINUTE = 60_000


def model(**registers):
    return json.dumps({"category": {"made_up": {}}, "registers": {"made_up": [
        {"type": "input", "name": name, **rest} for name, rest in registers.items()]}})


#: ``volts`` moves and changes its scale, and one model does not log it; ``amps`` is in one model only.
DOCS = [
    ("old", model(volts={"address": 10, "scale": 0.01, "dbtable": "stats"}, total={"address": 20, "dtype": "long", "dbtable": "stats"},
                  amps={"address": 30, "dbtable": "stats"})),
    ("new", model(volts={"address": 90, "scale": 0.1, "dbtable": "stats"}, total={"address": 20, "dtype": "long", "dbtable": "stats"})),
    ("mute", model(volts={"address": 10, "dbtable": "none"}, total={"address": 20, "dtype": "long", "dbtable": "stats"})),
]
PLACES = {"old": {"volts": (10, 1, 0.01), "total": (20, 2, 1), "amps": (30, 1, 1)},
          "new": {"volts": (90, 1, 0.1), "total": (20, 2, 1)}, "mute": {"volts": (10, 1, 1), "total": (20, 2, 1)}}
COLUMNS = ["device_id", "poll_ms", "name", "raw_hex", "value_num", "read_ms", "fresh", "error", "reason"]


@pytest.fixture(scope="module")
def catalog(spark):
    return C.load_catalog(spark.createDataFrame(DOCS, schemas.CATALOG_DOCS))


def answer(address, words, ms, error=False):
    return ("input", address, len(words), ms, error, None if error else words, None)


def poll(device, kind, ms, **values):
    """A poll that reads the given registers; None is a failed read."""
    blocks = []
    for name, value in values.items():
        address, width, _ = PLACES[kind][name]
        words = [(value or 0) >> 16 * i & 0xFFFF for i in range(width)]
        blocks.append(answer(address, words, ms + 1, value is None))
    return (device, kind, ms, blocks)


def made_up_polls():
    rng = random.Random(5)
    polls = []
    for device in range(3):
        ms, kind = 0, "old"
        for _ in range(500):
            ms += rng.choice([1, 1, 2, 7, 40]) * MINUTE
            kind = rng.choice(["old", "new", "mute"]) if rng.random() < 0.02 else kind
            asked = [n for n in PLACES[kind] if rng.random() < 0.6]
            polls.append(poll(device, kind, ms, **{n: None if rng.random() < 0.1 else rng.choice([5, 5, 5, 500, 70_000 if n == "total" else 6])
                                                   for n in asked}))
    return polls


def walked(polls, interval):
    """The same by one plain loop: (device, ms, name) to (hex, value, read_ms, fresh, error, reason)."""
    out, state, cursor = {}, {}, {}
    for device, kind, ms, blocks in sorted(polls, key=lambda p: p[:1] + p[2:3]):
        read = {b[1]: b for b in blocks}
        for name, (address, width, scale) in PLACES[kind].items():
            good = state.get((device, name), (("", 0.0, 0), True))
            if address in read:
                b = read[address]
                if not b[4]:
                    value = sum(w << 16 * i for i, w in enumerate(b[5]))
                    divisor = {0.01: 100, 0.1: 10, 1: 1}[scale]
                    good = ((" ".join(f"{w:4x}" for w in b[5]), value / divisor, b[3]), False)
                else:
                    good = (good[0], True)
                state[device, name] = good
            (text, value, read_ms), error = good
            if (kind, name) == ("mute", "volts"):
                continue
            reason, last = None, cursor.get((device, name))
            if not error:
                if last is None:
                    reason = "first"
                elif last[0] != text:
                    reason = "changed"
                elif interval is not None and ms - last[1] >= interval:
                    reason = "due"
                if reason:
                    cursor[device, name] = (text, ms)
            out[device, ms, name] = (text, value, read_ms, address in read, error, reason)
    return out


@pytest.mark.parametrize("slice_polls", [K.SLICE_POLLS, 60])
@pytest.mark.parametrize("interval", [None, 5 * MINUTE, 24 * 60 * MINUTE])
def test_carried_rows_match_a_plain_walk(spark, catalog, interval, slice_polls):
    """Also with every device cut into slices that run in different tasks; 50 polls are sent twice."""
    polls = made_up_polls()
    rows = spark.createDataFrame(polls + polls[100:150], schemas.POLLS).repartition(4)
    stats = ST.table_registers(catalog.registers, "stats")
    found = K.carried_rows(rows, stats, catalog.registers, interval, COLUMNS, slice_polls=slice_polls).collect()
    want = walked(polls, interval)
    assert len(found) == len(want)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == want


def test_a_value_outlives_a_change_of_model(spark, catalog):
    """A good reading of 500 under a model that does not log the register still counts for one that does."""
    rows = spark.createDataFrame([poll(1, "mute", 10, volts=500), poll(1, "new", 20, total=1)], schemas.POLLS)
    stats = ST.table_registers(catalog.registers, "stats")
    wide = K.snapshots(rows, stats, catalog.registers, None, [("volts", "short"), ("total", "long"), ("amps", "short")]).collect()
    assert [tuple(r) for r in wide] == [(1, 20, 21, 500.0, 1.0, 0.0)]
