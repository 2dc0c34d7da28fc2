"""State carried from poll to poll, and the feeds that follow from it.

One pass walks the polls of each device in time order, all registers at once
(see ``vectors``). It holds the last good value of every register, whether its
last reading failed, and the cursor of the feed: what was sent last, and when.
A register is sent when it is first known, when its raw words changed, and
when the interval since it was last sent has passed.

The polls of a very busy device are cut into time slices that run in different
tasks. What a slice starts with is found in two steps. First the last readings
of each slice are carried on. Then each slice becomes a map from the cursor it
is given to the one that it leaves: as long as a value stays, that depends on
when it was last sent, in steps; a change makes it a constant. A short pass
joins the maps.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from regfleet.functions.codec import TEXT_LAYOUTS
from regfleet.operators import vectors as V
from regfleet.operators.util import small_broadcast
from regfleet.session import materialize

#: A device with more polls than this is cut into slices of about so many.
SLICE_POLLS = 200_000

REASONS = ("first", "changed", "due")
FIRST, CHANGED, DUE = 1, 2, 3

#: A device's vector as a column: per register, its last good reading (``code``, by the named format) and
#: what was sent last (0: nothing yet).
VECTOR = ("array<struct<name:string,code:bigint,dtype:string,scale:double,signed:boolean,read_ms:bigint,error:boolean,"
          "sent:bigint,sent_ms:bigint>>")


@dataclass
class State:
    """One row per device (or slice), one column per register."""

    code: np.ndarray
    read_ms: np.ndarray
    error: np.ndarray
    sent: np.ndarray
    sent_ms: np.ndarray

    @classmethod
    def unknown(cls, n: int, columns: int) -> State:
        zeros = [np.zeros((n, columns), np.int64) for _ in range(4)]
        return cls(zeros[0], zeros[1], np.ones((n, columns), bool), zeros[2], zeros[3])

    def put(self, at: int, other: State, row: int) -> None:
        for field in fields(self):
            getattr(self, field.name)[at] = getattr(other, field.name)[row]

    def load(self, at: int, vector: list[dict], plan: V.Plan) -> None:
        """Set a row from a ``VECTOR``."""
        column = {name: i for i, name in enumerate(plan.names)}
        for r in vector:
            i = column.get(r["name"])
            if i is not None:
                form = plan.format(V.Format(r["dtype"], r["scale"], r["signed"])) << V.FORMAT_AT if r["code"] else 0
                self.code[at, i], self.read_ms[at, i], self.error[at, i] = r["code"] | form, r["read_ms"], r["error"]
                self.sent[at, i], self.sent_ms[at, i] = r["sent"], r["sent_ms"]

    def vector(self, row: int, plan: V.Plan) -> list[dict]:
        known = np.flatnonzero((self.code[row] != 0) | ~self.error[row] | (self.sent[row] != 0))
        return [{"name": plan.names[i], **self.reading(row, i, plan), "error": self.error[row, i],
                 "sent": self.sent[row, i], "sent_ms": self.sent_ms[row, i]} for i in known]

    def reading(self, row: int, i: int, plan: V.Plan) -> dict:
        """A register's last good reading; its ``code`` is 0 if there is none."""
        code = int(self.code[row, i])
        form = plan.formats[code >> V.FORMAT_AT]
        return {"code": code & V.RAW, "dtype": form.dtype, "scale": form.scale, "signed": form.signed,
                "read_ms": self.read_ms[row, i]}


class Carried:
    """The carried state at every poll of a batch, from the polls' readings and the states they start from.

    ``begins`` are the first rows of the devices, ``start`` has one row for
    each. With ``fresh_only``, only good readings can be sent, not carried
    values. ``reason`` is 0 where nothing is sent.
    """

    def __init__(self, found: V.Readings, plan: V.Plan, begins: np.ndarray, start: State, interval_ms: int | None,
                 fresh_only: bool) -> None:
        n, columns = found.code.shape
        self.begins, self.ends = begins, np.append(begins[1:], n)
        self.device = np.repeat(np.arange(len(begins)), self.ends - begins)
        self.row, self.column = np.arange(n)[:, None], np.arange(columns)
        self.poll_ms, of = found.poll_ms, self.device
        good = found.code != 0
        at = self.last(good)
        self.code = np.where(at >= 0, found.code[at, self.column], start.code[of])
        self.read_ms = np.where(at >= 0, found.read_ms[at, self.column], start.read_ms[of])
        self.fresh = found.faults > 0
        at = self.last(self.fresh)
        self.error = np.where(at >= 0, ~good[at, self.column], start.error[of])
        self.shown = plan.shown[found.model]
        self.able = self.shown & (good if fresh_only else ~self.error & (self.code != 0))
        value = self.code & V.RAW
        last_able = self.last(self.able)
        before = np.vstack([np.full((min(n, 1), columns), -1), last_able[:-1]])
        before[begins] = -1
        held = np.where(before >= 0, value[before, self.column], start.sent[of])
        self.reason = np.where(self.able & (held != value), np.where(held == 0, FIRST, CHANGED), 0).astype(np.int8)
        if interval_ms is not None:
            self.add_due(start, interval_ms)
        self.start, self.value, self.last_able, self.last_sent = start, value, last_able, self.last(self.reason > 0)
        self.end = self.state(self.ends - 1)

    def state(self, rows: np.ndarray) -> State:
        """What devices carry on after the given rows."""
        of, at, sent = self.device[rows], self.last_able[rows], self.last_sent[rows]
        return State(
            self.code[rows], self.read_ms[rows], self.error[rows],
            np.where(at >= 0, self.value[at, self.column], self.start.sent[of]),
            np.where(sent >= 0, self.poll_ms[sent], self.start.sent_ms[of]))

    def last(self, these: np.ndarray) -> np.ndarray:
        """The last of ``these`` rows at or before each row of the same device, or -1."""
        at = np.maximum.accumulate(np.where(these, self.row, -1), axis=0)
        return np.where(at >= self.begins[self.device][:, None], at, -1)

    def following(self, these: np.ndarray) -> np.ndarray:
        """The first of ``these`` rows at or after each row and the end of the batch, or the end."""
        n = len(these)
        at = np.vstack([np.where(these, self.row, n), np.full((1, these.shape[1]), n)])
        return np.minimum.accumulate(at[::-1], axis=0)[::-1]

    def add_due(self, start: State, interval_ms: int) -> None:
        """Mark what is sent because the interval has passed: a chain from every first and changed value, and
        from the cursors at the start, up to the next change. All chains move on together."""
        next_able, next_sent = self.following(self.able), self.following(self.reason > 0)
        later = np.empty(len(self.poll_ms), np.int64)  # the device's first poll an interval later
        chains = []
        for k, (begin, end) in enumerate(zip(self.begins, self.ends, strict=True)):
            ms = self.poll_ms[begin:end]
            later[begin:end] = begin + np.searchsorted(ms, ms + interval_ms)
            known = np.flatnonzero(start.sent[k])
            if len(known):
                chains.append((begin + np.searchsorted(ms, start.sent_ms[k, known] + interval_ms), known,
                               np.minimum(next_sent[begin, known], end)))
        at, column = np.nonzero(self.reason)
        chains.append((later[at], column, np.minimum(next_sent[at + 1, column], self.ends[self.device[at]])))
        at, column, limit = (np.concatenate(part) for part in zip(*chains, strict=True))
        while len(at):
            at = next_able[at, column]
            going = at < limit
            at, column, limit = at[going], column[going], limit[going]
            self.reason[at, column] = DUE
            at = later[at]


Shape = Callable[[pa.RecordBatch, V.Readings, Carried], pa.RecordBatch]


def walk(polls: DataFrame, plan: V.Plan, interval_ms: int | None, fresh_only: bool, shape: Shape, schema: str | StructType,
         whole_cursor: bool = True) -> DataFrame:
    """Pass over the packed polls of every device (or slice) in time order and give what ``shape`` makes of each batch.

    Repeated polls count once. A row with a ``start`` (see ``VECTOR``) and no
    time comes before the polls of its slice and sets their state. Without
    ``whole_cursor``, every batch starts as if nothing had been sent.
    """
    key = ["device_id", "slice"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in V.parts(batches):
            if last is not None or len(batch):
                device, part = V.numbers(batch["device_id"]), V.numbers(batch["slice"])
                repeated = V.repeats(device, V.numbers(batch["poll_ms"], V.NEVER), last and (last[0], last[2]))
                if repeated.any():
                    keep = pa.array(~repeated)
                    batch, device, part = batch.filter(keep), device[~repeated], part[~repeated]
            if not len(batch):
                continue
            found = V.Readings(batch, plan)
            found.poll_ms = V.numbers(batch["poll_ms"], V.NEVER)
            begins = np.flatnonzero(np.r_[True, (device[1:] != device[:-1]) | (part[1:] != part[:-1])])
            start = State.unknown(len(begins), len(plan.names))
            if last is not None and last[:2] == (device[0], part[0]):
                start.put(0, state, -1)
            given = V.known(batch["start"])
            for k in np.flatnonzero(given[begins]):
                start.load(k, json.loads(batch["start"][int(begins[k])].as_py()), plan)
            if not whole_cursor:
                start.sent[:], start.sent_ms[:] = 0, 0
            carried = Carried(found, plan, begins, start, interval_ms, fresh_only)
            last, state = (device[-1], part[-1], found.poll_ms[-1]), carried.end
            yield shape(batch, found, carried)

    n = int(polls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    flat = polls.withColumn("start", F.to_json("start"))  # flat columns are much cheaper to pass to Python
    return flat.repartition(n, *key).sortWithinPartitions(*key, "poll_ms").mapInArrow(run, schema)


def nothing_read(plan: V.Plan) -> Column:
    """``read`` of a row that only sets a state."""
    return F.lit(bytearray(plan.packed))


def carry(polls: DataFrame, plan: V.Plan, interval_ms: int | None, shape: Shape, schema: str, fresh_only: bool = False,
          slice_polls: int = SLICE_POLLS) -> DataFrame:
    """``walk`` over whole devices, with very busy ones cut into slices."""
    packed = V.packed_polls(polls, plan)
    busy = polls.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("poll_ms").alias("low"), F.max("poll_ms").alias("high")).where(
        F.col("n") > slice_polls)
    none = F.lit(None).cast(VECTOR)
    if busy.isEmpty():
        return walk(packed.select(F.lit(0).alias("slice"), "*", none.alias("start")), plan, interval_ms, fresh_only, shape, schema)
    many = F.ceil(F.col("n") / slice_polls)
    cut = F.floor((F.col("poll_ms") - F.col("low")) * many / (F.col("high") - F.col("low") + 1)).cast("int")
    busy = small_broadcast(materialize(busy))

    def cuts(packed: DataFrame, how: str) -> DataFrame:
        return packed.join(busy, "device_id", how).select(
            F.coalesce(cut, F.lit(0)).alias("slice"), *packed.columns, none.alias("start"))

    of_busy = materialize(cuts(V.packed_polls(polls.join(busy, "device_id", "left_semi"), plan), "inner"))
    starts = slice_starts(of_busy, plan, interval_ms, fresh_only)
    return walk(cuts(packed, "left").unionByName(starts), plan, interval_ms, fresh_only, shape, schema)


# ---- slices of busy devices -----------------------------------------------------

LONGS = pa.list_(pa.int64())
RUN = [("device_id", pa.int64()), ("slice", pa.int32()), ("poll_ms", pa.int64()), ("name", pa.string())]
ENDS = pa.schema([*RUN, ("code", pa.int64()), ("dtype", pa.string()), ("scale", pa.float64()), ("signed", pa.bool_()),
                  ("read_ms", pa.int64()), ("error", pa.bool_())])
MAPS = pa.schema([*RUN, ("value", pa.int64()), ("sent_ms", pa.int64()), ("upto", LONGS), ("then", LONGS)])


def slice_starts(polls: DataFrame, plan: V.Plan, interval_ms: int | None, fresh_only: bool) -> DataFrame:
    """A row with the ``start`` of every slice."""
    def runs(batch: pa.RecordBatch, found: V.Readings, carried: Carried, these: np.ndarray) -> Iterator[tuple]:
        """Each device's run of polls in a batch with each register that has any of ``these``."""
        for k, (begin, end) in enumerate(zip(carried.begins, carried.ends, strict=True)):
            run = {"device_id": found.device[begin], "slice": batch["slice"][int(begin)].as_py(), "poll_ms": found.poll_ms[end - 1]}
            for i in np.flatnonzero(these[begin:end].any(axis=0)):
                yield k, i, run | {"name": plan.names[i]}

    def ends(batch: pa.RecordBatch, found: V.Readings, carried: Carried) -> pa.RecordBatch:
        """The last reading and the last good one of every register that a run read."""
        return pa.RecordBatch.from_pylist([
            run | {"error": carried.end.error[k, i], **carried.end.reading(k, i, plan)}
            for k, i, run in runs(batch, found, carried, carried.fresh)], ENDS)

    def maps(batch: pa.RecordBatch, found: V.Readings, carried: Carried) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([
            run | cursor_map(carried, carried.begins[k], carried.ends[k], i, interval_ms)
            for k, i, run in runs(batch, found, carried, carried.able)], MAPS)

    time = Window.partitionBy("device_id", "name").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = polls.select("device_id", "slice").distinct()
    names = small_broadcast(polls.sparkSession.createDataFrame([(name,) for name in plan.names], "name string"))
    last = walk(polls, plan, None, True, ends, from_arrow_schema(ENDS)).groupBy("device_id", "slice", "name").agg(
        F.max_by(F.struct("code", "dtype", "scale", "signed", "read_ms"), F.when(F.col("code") != 0, F.col("poll_ms"))).alias("good"),
        F.max_by("error", "poll_ms").alias("error"))
    held = slices.join(names).join(last, ["device_id", "slice", "name"], "left").select(
        "device_id", "slice", "name", F.last("good", True).over(time).alias("good"),
        F.coalesce(F.last("error", True).over(time), F.lit(True)).alias("error"))
    held = materialize(held)

    def vectors(rows: DataFrame) -> DataFrame:
        one = F.struct("name", F.coalesce("good.code", F.lit(0)).alias("code"), "good.dtype", "good.scale", "good.signed",
                       F.coalesce("good.read_ms", F.lit(0)).alias("read_ms"), "error",
                       F.coalesce("sent", F.lit(0)).alias("sent"), F.coalesce("sent_ms", F.lit(0)).alias("sent_ms"))
        return rows.groupBy("device_id", "slice").agg(F.collect_list(one).cast(VECTOR).alias("start")).select(
            "slice", "device_id", F.lit(None).cast("string").alias("model"), F.lit(None).cast("long").alias("poll_ms"),
            nothing_read(plan).alias("read"), "start")

    none = F.lit(0).cast("long")
    begun = vectors(held.withColumns({"sent": none, "sent_ms": none}))
    steps = walk(polls.unionByName(begun), plan, interval_ms, fresh_only, maps, from_arrow_schema(MAPS), whole_cursor=False)
    n = int(polls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = ["device_id", "name"]
    cursors = steps.repartition(n, *key).sortWithinPartitions(*key, "poll_ms").mapInPandas(
        join_maps(interval_ms), "device_id long, slice int, name string, sent long, sent_ms long")
    sent = slices.join(names).join(cursors.groupBy("device_id", "slice", "name").agg(
        F.max_by(F.struct("sent", "sent_ms"), "sent_ms").alias("s")), ["device_id", "slice", "name"], "left").select(
        "device_id", "slice", "name", F.last("s", True).over(time).alias("s"))
    return vectors(held.join(sent, ["device_id", "slice", "name"]).select("*", "s.sent", "s.sent_ms"))


def cursor_map(carried: Carried, begin: int, end: int, column: int, interval_ms: int | None) -> dict:
    """How a run of polls moves a register's cursor.

    It leaves ``value``, sent at ``sent_ms`` if the cursor came with another
    value. If it came with the same one, last sent at t, then ``then[i]`` for
    the first i with t plus the interval at most ``upto[i]``, else still t.
    After a change within the run, how the cursor came makes no difference.
    """
    able = begin + np.flatnonzero(carried.able[begin:end, column])
    sent_at = begin + np.flatnonzero(carried.reason[begin:end, column])[-1]
    out = {"value": int(carried.code[able[-1], column] & V.RAW), "sent_ms": int(carried.poll_ms[sent_at])}
    if (carried.reason[able, column] == CHANGED).any():
        return out | {"upto": None, "then": None}
    if interval_ms is None:
        return out | {"upto": [], "then": []}
    ms = carried.poll_ms[able]
    following = np.searchsorted(ms, ms + interval_ms)
    final = np.where(following < len(ms), following, np.arange(len(ms)))
    while (final[final] != final).any():  # from each poll to the last one of its chain
        final = final[final]
    runs = np.flatnonzero(np.diff(final, append=-1))
    return out | {"upto": ms[runs].tolist(), "then": ms[final[runs]].tolist()}


def join_maps(interval_ms: int | None) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The cursor after every run, from the maps of each register in time order."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, value, sent_ms = None, 0, 0
        for rows in batches:
            out = []
            for r in rows.itertuples(index=False):
                if key != (r.device_id, r.name):
                    key, value, sent_ms = (r.device_id, r.name), 0, 0
                if r.upto is None or r.value != value:
                    sent_ms = r.sent_ms
                elif len(r.upto):
                    i = int(np.searchsorted(r.upto, sent_ms + interval_ms))
                    sent_ms = sent_ms if i == len(r.upto) else int(r.then[i])
                value = r.value
                out.append((r.device_id, r.slice, r.name, value, sent_ms))
            yield pd.DataFrame(out, columns=["device_id", "slice", "name", "sent", "sent_ms"])

    return run


# ---- results --------------------------------------------------------------------

CARRIED_TYPES = {
    "device_id": "long", "model": "string", "poll_ms": "long", "name": "string", "raw_hex": "string", "value_num": "double",
    "value_text": "string", "read_ms": "long", "fresh": "boolean", "error": "boolean", "reason": "string",
}


def row_shape(plan: V.Plan, columns: list[str], sent_only: bool) -> tuple[Shape, str]:
    """One row per poll and shown register, or only those that are sent, with the given columns."""

    def shape(batch: pa.RecordBatch, found: V.Readings, carried: Carried) -> pa.RecordBatch:
        at, column = np.nonzero(carried.reason if sent_only else carried.shown)
        code = carried.code[at, column]
        code = np.where(code == 0, plan.unread[found.model[at], column], code)
        values = {
            "name": lambda: pa.array(plan.names, pa.string()).take(pa.array(column)),
            "raw_hex": lambda: V.raw_hex(code),
            "value_num": lambda: V.value_num(code, plan.formats),
            "value_text": lambda: V.value_text(code, plan.formats),
            "read_ms": lambda: pa.array(carried.read_ms[at, column]),
            "fresh": lambda: pa.array(carried.fresh[at, column]),
            "error": lambda: pa.array(carried.error[at, column]),
            "reason": lambda: pa.array([None, *REASONS]).take(pa.array(carried.reason[at, column])),
        }
        return pa.RecordBatch.from_arrays(
            [values[c]() if c in values else batch[c].take(pa.array(at)) for c in columns], names=columns)

    return shape, ", ".join(f"{c} {CARRIED_TYPES[c]}" for c in columns)


def snapshot_shape(plan: V.Plan, columns: list[tuple[str, str]]) -> tuple[Shape, str]:
    """One row per poll at which any register is sent, with a column for each (``columns``: name and layout)."""
    place = {name: i for i, name in enumerate(plan.names)}

    def shape(batch: pa.RecordBatch, found: V.Readings, carried: Carried) -> pa.RecordBatch:
        rows = np.flatnonzero(carried.reason.any(axis=1))
        shown = carried.shown[rows]
        out = [batch["device_id"].take(pa.array(rows)), batch["poll_ms"].take(pa.array(rows)),
               pa.array(np.where(shown, carried.read_ms[rows], 0).max(axis=1, initial=0))]
        for name, dtype in columns:
            code = np.where(shown[:, place[name]], carried.code[rows, place[name]], 0)
            values, unread = (V.value_text, "0") if dtype in TEXT_LAYOUTS else (V.value_num, 0.0)
            out.append(pc.if_else(pa.array(code != 0), values(code, plan.formats), unread).fill_null(unread))
        return pa.RecordBatch.from_arrays(out, names=["device_id", "poll_ms", "t", *[name for name, _ in columns]])

    kinds = [f"{name} {'string' if dtype in TEXT_LAYOUTS else 'double'}" for name, dtype in columns]
    return shape, ", ".join(["device_id long, poll_ms long, t long", *kinds])


def carried_rows(polls: DataFrame, wanted: DataFrame, registers: DataFrame, interval_ms: int | None, columns: list[str],
                 sent_only: bool = False, fresh_only: bool = False, slice_polls: int = SLICE_POLLS) -> DataFrame:
    """The state of every wanted register of a poll's model at every distinct poll, or only what is sent."""
    plan = V.Plan(wanted, registers)
    return carry(polls, plan, interval_ms, *row_shape(plan, columns, sent_only), fresh_only, slice_polls)


def snapshots(polls: DataFrame, wanted: DataFrame, registers: DataFrame, interval_ms: int | None,
              columns: list[tuple[str, str]], slice_polls: int = SLICE_POLLS) -> DataFrame:
    """One row per poll at which any wanted register is sent, with a column for each."""
    plan = V.Plan(wanted, registers)
    return carry(polls, plan, interval_ms, *snapshot_shape(plan, columns), slice_polls=slice_polls)


def latest_readings(polls: DataFrame, wanted: DataFrame, registers: DataFrame) -> DataFrame:
    """Each device's last reading and last good reading of every register of a wanted name.

    ``good_ms`` and ``last_ms`` are the times of their polls. The good reading
    keeps the words (``raw``) and the format of the model that it was read
    with. Every batch of polls gives one row a device and register, so the
    polls themselves are neither shuffled nor sorted.
    """
    plan = V.Plan(wanted, registers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in V.parts(batches):
            order = np.lexsort((V.numbers(batch["poll_ms"]), V.numbers(batch["device_id"])))
            found = V.Readings(batch.take(pa.array(order)), plan)
            begins = np.flatnonzero(np.diff(found.device, prepend=found.device[:1] - 1))
            carried = Carried(found, plan, begins, State.unknown(len(begins), len(plan.names)), None, True)
            final = carried.ends - 1
            good, last = carried.last(found.code != 0)[final], carried.last(carried.fresh)[final]
            at, column = np.nonzero(last >= 0)
            good, last = good[at, column], last[at, column]
            yield pa.RecordBatch.from_arrays([
                pa.array(found.device[final[at]]), pa.array(plan.names, pa.string()).take(pa.array(column)),
                pa.array(found.poll_ms[good], mask=good < 0), pa.array(found.code[good, column]),
                pa.array(found.read_ms[good, column]), pa.array(found.poll_ms[last]), pa.array(found.code[last, column] == 0),
            ], names=["device_id", "name", "good_ms", "code", "read_ms", "last_ms", "error"])

    found = polls.select("device_id", "model", "poll_ms", "blocks").mapInArrow(
        run, "device_id long, name string, good_ms long, code long, read_ms long, last_ms long, error boolean")
    latest = found.groupBy("device_id", "name").agg(
        F.max("good_ms").alias("good_ms"), F.max_by("code", "good_ms").alias("code"),
        F.max_by("read_ms", "good_ms").alias("read_ms"), F.max("last_ms").alias("last_ms"), F.max_by("error", "last_ms").alias("error"))
    formats = F.array(*[F.struct(F.lit(f.dtype).alias("dtype"), F.lit(f.scale).alias("scale"), F.lit(f.signed).alias("signed"))
                        for f in plan.formats])
    words = F.array(*[F.shiftright("code", 16 * i).bitwiseAND(F.lit(0xFFFF)).cast("int") for i in range(3)])
    return latest.withColumn("format", F.get(formats, F.shiftright("code", V.FORMAT_AT).cast("int"))).select(
        "device_id", "name", "good_ms", "read_ms", "last_ms", "error", "format.dtype", "format.scale", "format.signed",
        F.when(F.col("good_ms").isNotNull(), F.slice(words, 1, F.shiftright("code", V.COUNT_AT).bitwiseAND(F.lit(3)).cast("int")))
        .alias("raw"))
