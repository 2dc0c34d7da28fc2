"""Only what a report needs of its rows is shuffled, and the results stay whole."""

import pyarrow as pa
from regfleet.operators import polls as P
from regfleet.operators import state as ST
from regfleet.operators.asof import last_at_or_before
from regfleet.operators.hourly import hourly_statistics, summed_readings
from regfleet.operators.vectors import Plan, Readings, packed_polls
from regfleet.plans import jobs as J
from regfleet.plans import queries as Q
from regfleet.plans.context import Inputs
from regfleet.sources import schemas


def _block(kind, start, count, words=None, bits=None, read_ms=5, error=False):
    return {"kind": kind, "start": start, "count": count, "read_ms": read_ms, "error": error, "words": words, "bits": bits}


def _polls(spark, *blocks):
    rows = [{"device_id": 1, "model": "sc20", "poll_ms": 5, "blocks": list(b)} for b in blocks]
    return spark.createDataFrame(rows, schemas.POLLS)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_answers_are_counted_once_per_poll(spark):
    blocks = [_block("input", 0, 2, [1]), _block("input", 2, 1, [1]), _block("coil", 0, 1, error=True),
              _block("holding", 0, 1, read_ms=None, error=True), _block("coil", 3, 2, bits=[True])]
    got = P.answer_counts(_polls(spark, blocks, blocks))
    assert [tuple(r) for r in got.collect()] == [(1, 5, 5, 1, 1, 2)]
    assert "SortAggregate" not in _plan(got)


def test_liveness_drops_repeated_polls_by_times_only(spark):
    blocks = [_block("input", 0, 1, [1], read_ms=7), _block("coil", 0, 1, read_ms=9, error=True)]
    got = ST.device_liveness(_polls(spark, blocks, blocks), 10)
    assert [tuple(r) for r in got.collect()] == [(1, 5, 9, 7, 1, 0)]
    assert "SortAggregate" not in _plan(got)


def test_blocks_apart_from_the_registers_are_left_out(spark, small):
    registers = Inputs(spark, small).registers.where("kind = 'holding'")
    low, high = registers.selectExpr("min(address)", "max(address + width)").first()
    blocks = [_block("input", low, 1, [1]), _block("holding", low - 1, 2, [1, 2]), _block("holding", high, 1, [1]),
              _block("holding", high - 1, 1, [3]), _block("holding", None, 1, [1])]
    (kept,) = _polls(spark, blocks).select(Plan(registers).needed_blocks().alias("b")).first()
    assert [b["start"] for b in kept] == [low - 1, high - 1]


def test_polls_are_dealt_out_before_they_are_compared(spark, small):
    plan = _plan(P.explode_polls(Inputs(spark, small).polls))
    assert plan.count("Exchange") == 1 and "REPARTITION_BY_NUM" in plan


def test_problems_are_found_before_polls_are_shuffled(spark):
    blocks = [_block("input", 0, 2, [1]), _block("input", 2, 0), _block("camera", 4, 1), _block("coil", 0, 1, bits=[True])]
    polls = _polls(spark, blocks, blocks).union(_polls(spark, []).selectExpr("device_id", "'none'", "9L", "blocks"))
    got = P.poll_rejects(polls, spark.createDataFrame([("sc20",)], "model string"))
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 5, "bad_block", "camera", 4, 1), (1, 5, "bad_block", "input", 2, 1), (1, 5, "repeated_poll", "", -1, 1),
        (1, 5, "short_answer", "input", 0, 1), (1, 9, "empty_poll", "", -1, 1), (1, 9, "unknown_model", "", -1, 1)]
    assert "SortAggregate" not in _plan(got) and "first(blocks" not in _plan(got)


def test_packed_polls_are_small_and_whole(spark):
    """Two bytes a word and five a register; answers long after their poll keep their times."""
    registers = spark.createDataFrame(
        [("sc20", "volts", "input", 0, 1, "short", 0.1, False), ("sc20", "energy", "input", 1, 2, "long", 0.1, False)],
        "model string, name string, kind string, address int, width int, dtype string, scale double, signed boolean")
    plan, late = Plan(registers), 5 + (1 << 40)
    for read_ms, size in ((7, 2 * 3 + 5 * 2), (late, 2 * 3 + 9 * 2)):
        polls = _polls(spark, [_block("input", 0, 3, [1, 2, 3], read_ms=read_ms), _block("input", 0, 1, [9])])
        packed = packed_polls(polls, plan).toArrow().combine_chunks().to_batches()[0]
        assert len(packed["read"][0].as_py()) == size
        whole, found = Readings(pa.Table.to_batches(polls.toArrow())[0], plan), Readings(packed, plan)
        assert found.code.tolist() == whole.code.tolist() and (found.code > 0).all()
        assert found.read_ms.tolist() == [[read_ms] * 2] and found.faults.tolist() == [[1, 1]]


def test_hours_are_added_up_before_readings_are_shuffled(spark, small):
    inp = Inputs(spark, small)
    registers = inp.registers.where("logged and dbtable = 'stats'")
    plain = P.readings_table(inp.polls, registers).where("not error and value_num is not null").cache()
    summed = summed_readings(inp.polls.union(inp.polls), registers, 3_000_000).cache()
    assert summed.count() < plain.count()
    by_row, by_hour = (sorted(map(tuple, hourly_statistics(rows, 3_000_000).collect())) for rows in (plain, summed))
    assert by_hour == by_row and by_row


def test_facts_of_other_days_are_left_out_before_the_shuffle(spark):
    facts = spark.range(40).selectExpr("id % 2 device_id", "id * 30000000L poll_ms", "id")
    probes = spark.createDataFrame([(0, 100_000_000), (1, 50_000_000)], "device_id long, started_ms long")
    got = last_at_or_before(facts, probes, ["device_id"], "poll_ms", "started_ms", "id")
    assert sorted(map(tuple, got.collect())) == [(0, 100_000_000, 2), (1, 50_000_000, 1)]
    assert "BroadcastHashJoin [_h" in _plan(got)


def test_answer_times_are_read_once(spark):
    seen = spark.sparkContext.accumulator(0)
    rows = spark.sparkContext.parallelize([(5,), (86_400_007,), (None,)], 1).map(lambda r: seen.add(1) or r)
    stored = spark.createDataFrame([(1, 4), (1, 5), (2, 86_400_007), (2, 86_400_008)], "device_id long, t long")
    keys = J.stored_keys(spark, [stored], spark.createDataFrame(rows, "t long"))
    assert sorted(map(tuple, keys.collect())) == [(1, 5), (2, 86_400_007)] and seen.value == 3


def test_readings_for_the_write_history_are_kept_by_column(spark, small):
    assert "FileScan parquet" in _plan(Q._profile_readings(Inputs(spark, small)).select("name"))
