"""Hourly statistics, battery wear, array performance and causes of settings changes, on small made-up rows."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest

from regfleet.operators import settings as S
from regfleet.operators.battery import battery_cycles, full_cycles
from regfleet.operators.energy import array_performance
from regfleet.plans import jobs as J
from regfleet.session import fresh_path

HOUR = 3_600_000
DAY = 24 * HOUR


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_hourly_statistics(spark):
    """A value holds over the turn of an hour, the last one and one before a long gap for no time."""
    reads = spark.createDataFrame([
        (1, "volts", HOUR // 2, 10.0), (1, "volts", HOUR * 3 // 4, 20.0), (1, "volts", HOUR * 5 // 4, 0.1),
        (1, "volts", HOUR * 9, 5.0), (1, "volts", HOUR * 10, 7.0), (1, "amps", 0, 1.0),
    ], "device_id long, name string, poll_ms long, value_num double")
    target = fresh_path(spark, "hours")
    expected = [(1, "volts", 0, HOUR // 2, 15.0, 10.0, 20.0), (1, "volts", 9 * HOUR, HOUR, 5.0, 5.0, 5.0),
                (1, "volts", HOUR, HOUR // 4, 20.0, 20.0, 20.0)]
    for _ in range(2):
        assert found(J.write_hourly_statistics(spark, reads, 2 * HOUR, target)) == expected
    assert found(spark.read.parquet(target).drop("date")) == expected


def counted_by_rule(values, draw):
    """Full cycles taken out in random order, then the half cycles that are left."""
    points = [v for i, v in enumerate(values) if not i or v != values[i - 1]]
    points = [v for i, v in enumerate(points)
              if i in (0, len(points) - 1) or not min(points[i - 1], points[i + 1]) < v < max(points[i - 1], points[i + 1])]
    full = Counter()
    while True:
        gaps = [abs(a - b) for a, b in zip(points, points[1:], strict=False)]
        inner = [i for i in range(1, len(gaps) - 1) if gaps[i] <= min(gaps[i - 1], gaps[i + 1])]
        if not inner:
            return full, Counter(gaps)
        i = draw.choice(inner)
        full[gaps[i]] += 1
        del points[i:i + 2]


def test_battery_cycles(spark):
    draw = random.Random(5)
    charge = {1: [50, 80, 60, 70, 40], 2: [30, 30, 30], 3: [9],
              **{d: [draw.randint(0, 30 * (d % 3 + 1)) for _ in range(150)] for d in range(4, 12)}}
    rows = [(d, i * DAY // 7, v) for d, values in charge.items() for i, v in enumerate(values)]
    draw.shuffle(rows)
    expected = []
    for device, values in charge.items():
        full, half = counted_by_rule(values, draw)
        expected += [(device, depth, full[depth], half[depth]) for depth in full | half]
    got = battery_cycles(spark.createDataFrame(rows, "device_id long, poll_ms long, charge int"))
    assert found(got) == sorted(expected, key=str)
    assert full_cycles(charge[1]) == ([10], [50, 80, 40])


def test_array_performance(spark):
    """Day 3 was dark for all. Device 2 has no yield on day 5, so days 4 and 6 are not complete either."""
    yields = {1: [9, 4, 4, 2, 4, 6, 9], 2: [9, 8, 10, 2, 8, None, 8], 3: [0, 0, 0, 0]}
    rows = [(d, date(2024, 2, 27) + timedelta(i), None if v is None else float(v)) for d, values in yields.items()
            for i, v in enumerate(values)]
    got = {(r.device_id, (r.day - date(2024, 2, 27)).days): (r.usual_kwh, r.ratio, r.fleet_ratio, r.performance)
           for r in array_performance(spark.createDataFrame(rows, "device_id long, day date, energy_in_kwh double")).collect()}
    assert got == {
        (1, 1): (4, 1, 1, 1), (1, 2): (4, 1, 1.125, pytest.approx(1 / 1.125)), (1, 3): (4, 0.5, 0.375, pytest.approx(4 / 3)),
        (1, 4): (4, 1, 1, 1), (1, 5): (4, 1.5, 1.5, 1),
        (2, 1): (8, 1, 1, 1), (2, 2): (8, 1.25, 1.125, pytest.approx(1.25 / 1.125)), (2, 3): (8, 0.25, 0.375, pytest.approx(2 / 3)),
        (3, 1): (0, None, 1, None), (3, 2): (0, None, 1.125, None)}


def test_causes_of_settings_changes(spark):
    regs = spark.createDataFrame([("m", "volts", "holding", False, "short"), ("m", "lamp", "coil", False, "short"),
                                  ("n", "volts", "holding", False, "short"), ("m", "clock", "holding", False, "date_sm_hd_MY")],
                                 "model string, name string, kind string, write_only boolean, dtype string")
    reads = spark.createDataFrame([
        (7, "m", "volts", 100, 101, [12]), (7, "m", "volts", 200, 201, [13]), (7, "m", "volts", 300, 301, [13]),
        (7, "m", "volts", 3 * DAY, 3 * DAY, [12]), (7, "n", "volts", 4 * DAY, 4 * DAY, [1]),
        (7, "m", "lamp", 100, 101, [0]), (7, "m", "lamp", 200, 201, [1]), (7, "m", "clock", 100, 101, [1]), (7, "m", "clock", 200, 201, [2]),
    ], "device_id long, model string, name string, poll_ms long, read_ms long, raw array<int>")
    writes = spark.createDataFrame([
        ("request", 1, 1, 7, "volts", 90, [13], 101), ("request", 2, 1, 7, "volts", 95, [13], 150),
        ("profile", 3, 2, 7, "volts", 150, [13], None), ("request", 4, 1, 7, "volts", 160, [14], 161),
        ("request", 5, 1, 7, "volts", 190, [13], 202), ("request", 6, 1, 7, "lamp", 190, [65280], 201),
    ], "source string, request_id long, seq int, device_id long, name string, write_ms long, raw array<int>, ack_ms long")
    assert found(S.change_causes(reads, writes, regs)) == [
        (7, "lamp", 200, 101, 201, [0], [1], "request", 6, 1, 190),
        (7, "volts", 200, 101, 201, [12], [13], "profile", 3, 2, 150),
        (7, "volts", 3 * DAY, 301, 3 * DAY, [13], [12], None, None, None, None)]
