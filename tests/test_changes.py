"""Change feeds and gaps-and-islands on small built rows, against brute force."""

import random

from regfleet.operators.carrying import carried_rows
from regfleet.operators.changes import changed_rows
from regfleet.operators.ranges import contiguous_ranges
from regfleet.sources import schemas

SCHEMA = "device_id bigint, name string, poll_ms bigint, raw_hex string, error boolean"


def _feed(spark, rows, interval):
    """What is sent of made-up readings, each a register of one word."""
    names, polls = sorted({name for _, name, *_ in rows}), {}
    for device, name, t, value, error in rows:
        polls.setdefault((device, t), []).append(
            ("input", names.index(name), 1, t, error, None if error else [ord(value)], None))
    df = spark.createDataFrame([(d, "m", t, blocks) for (d, t), blocks in polls.items()], schemas.POLLS)
    registers = spark.createDataFrame([("m", name, "input", i, 1, "short", 1.0, False) for i, name in enumerate(names)],
                                      "model string, name string, kind string, address int, width int, dtype string, scale double, signed boolean")
    sent = carried_rows(df, registers, registers, interval, ["device_id", "name", "poll_ms", "reason"], sent_only=True, fresh_only=True)
    return sorted(map(tuple, sent.collect()))


def test_heartbeat_is_a_recurrence(spark):
    s = 1000
    seq = [(0, "A", False), (290, "A", False), (310, "A", False), (600, "A", False), (610, "A", False),
           (620, "B", False), (930, None, True), (940, "B", False), (950, "A", False)]
    rows = [(1, "r", t * s, v, e) for t, v, e in seq]
    got = [(t // s, reason) for _, _, t, reason in _feed(spark, rows, 300 * s)]
    assert got == [(0, "first"), (310, "due"), (610, "due"), (620, "changed"), (940, "due"), (950, "changed")]
    no_beat = [(t // s, reason) for _, _, t, reason in _feed(spark, rows, None)]
    assert no_beat == [(0, "first"), (620, "changed"), (950, "changed")]


def test_errors_do_not_move_the_cursor(spark):
    rows = [(1, "r", 0, "A", False), (1, "r", 10, None, True), (1, "r", 20, "A", False),
            (2, "r", 0, "A", False), (2, "r", 10, "B", False), (2, "r", 20, "A", False)]
    got = _feed(spark, rows, None)
    assert [(d, t) for d, _, t, _ in got] == [(1, 0), (2, 0), (2, 10), (2, 20)]


def _brute(rows, interval):
    out = []
    by_key = {}
    for d, n, t, v, e in rows:
        by_key.setdefault((d, n), []).append((t, v, e))
    for (d, n), items in by_key.items():
        cur = None
        for t, v, e in sorted(items):
            if e:
                continue
            if cur is None:
                reason = "first"
            elif v != cur[0]:
                reason = "changed"
            elif interval is not None and t - cur[1] >= interval:
                reason = "due"
            else:
                continue
            cur = (v, t)
            out.append((d, n, t, reason))
    return sorted(out)


def test_heartbeat_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for d in range(4):
        for n in ("a", "b"):
            t = 0
            for _ in range(300):
                t += rng.choice([5, 10, 15, 40, 200])
                err = rng.random() < 0.1
                rows.append((d, n, t, None if err else rng.choice(["x", "x", "x", "y"]), err))
    for interval in (None, 60, 300):
        assert _feed(spark, rows, interval) == _brute(rows, interval)


def test_changed_rows_cross_days(spark):
    day = 86_400_000
    rows = [(1, "r", 0, "A", False), (1, "r", day + 5, "A", False), (1, "r", 3 * day, "B", False),
            (1, "r", 3 * day + 1, None, True), (1, "r", 5 * day, "B", False), (1, "r", 5 * day + 9, "A", False)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(r["poll_ms"] for r in changed_rows(df.filter("not error"), ["device_id", "name"], "poll_ms", "raw_hex").collect())
    assert got == [0, 3 * day, 5 * day + 9]


def test_changed_rows_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for d in range(3):
        t = 0
        for _ in range(400):
            t += rng.randint(1, 30_000_000)
            rows.append((d, "r", t, rng.choice(["p", "q"]), False))
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r["device_id"], r["poll_ms"]) for r in changed_rows(df, ["device_id", "name"], "poll_ms", "raw_hex").collect())
    assert got == [(d, t) for d, _, t, _ in _brute(rows, None)]


def _ranges(spark, values, max_delta, alone=()):
    df = spark.createDataFrame([(1, v, v in alone) for v in values], "k int, v int, a boolean")
    out = contiguous_ranges(df, ["k"], "v", max_delta, alone="a")
    return sorted((r["start"], r["end"]) for r in out.collect())


def test_contiguous_ranges(spark):
    gaps = [30, 10, 22, 11, 20, 14, 21]  # in no order
    assert _ranges(spark, gaps, 2) == [(10, 11), (14, 14), (20, 22), (30, 30)]
    assert _ranges(spark, gaps, 8) == [(10, 30)]
    assert _ranges(spark, gaps, 8, alone=(14, 30)) == [(10, 11), (14, 14), (20, 22), (30, 30)]
    assert _ranges(spark, [7], 1) == [(7, 7)]
