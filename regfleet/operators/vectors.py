"""Polls as arrays: all registers of a batch of polls at once.

A batch of polls becomes a few matrices with one row a poll and one column a
register. Words are picked out of the answers by their place in Arrow's flat
lists, so nothing is exploded. What a device carries from one poll to the next
is one vector over its registers; a pass over polls in order holds no more
than that. All functions here run inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from functools import cache, cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regfleet.functions.codec import TEXT_LAYOUTS

KINDS = ("input", "holding", "coil", "discrete")
NEVER = -(2**63)  # in place of a time that is not known

#: What a poll says about a register: whether it asked for it, and what went wrong.
PRESENT, PARTIAL, FAILED, TORN = 1, 2, 4, 8

# A reading is one number: three words of 16 bits, then their count, then the place of its
# format in the plan. Equal words (and counts) mean the same raw text.
COUNT_AT, FORMAT_AT = 48, 50
RAW = (1 << FORMAT_AT) - 1

# While words are picked out, these bits above a word say that its address was asked for, and that a word came.
ASKED, GOT = 1 << 16, 1 << 17

#: Addresses of different models and kinds are so far apart on one line.
APART = 1 << 34

#: A plan with fewer registers than this needs few blocks; the others are left out before they reach Python.
FEW = 8

#: So many polls become matrices at a time, which bounds the memory of a task.
POLLS = 4096


@dataclass(frozen=True)
class Format:
    """How words become a value."""

    dtype: str
    scale: float
    signed: bool

    @cached_property
    def ratio(self) -> Fraction:
        return Fraction(round(Decimal(repr(self.scale)), 7))


@dataclass(frozen=True)
class Entry:
    """Where a model keeps a register."""

    column: int
    kind: int
    address: int
    width: int


def place(model: int | np.ndarray, kind: int | np.ndarray, address: int | np.ndarray) -> int | np.ndarray:
    """Where an address lies on the one line of all models and kinds."""
    return (model * len(KINDS) + kind) * APART + address


class Plan:
    """The registers that a pass covers, by column; ``entries`` and ``shown`` are by model.

    Words are looked up in every model that has a register of a wanted name.
    So a device that changes its model keeps its values; ``shown`` says which
    registers each model is asked about.
    """

    def __init__(self, wanted: DataFrame, registers: DataFrame | None = None) -> None:
        # the catalog has a few hundred rows
        asked = {(r["model"], r["name"]) for r in wanted.select("model", "name").collect()}
        rows = (wanted if registers is None else registers).select(
            "model", "name", "kind", "address", "width", "dtype", "scale", "signed").collect()
        self.names = sorted({name for _, name in asked})
        column = {name: i for i, name in enumerate(self.names)}
        self.models = sorted({r["model"] for r in rows})
        self.formats: list[Format] = []
        self.entries: list[list[Entry]] = [[] for _ in self.models]
        shape = len(self.models) + 1, len(self.names)  # the last row: unknown models
        self.shown = np.zeros(shape, bool)
        self.unread, self.heads, self.widths = (np.zeros(shape, np.int64) for _ in range(3))
        for r in rows:
            if r["name"] not in column or r["kind"] not in KINDS:
                continue
            model, at = self.models.index(r["model"]), column[r["name"]]
            form = self.format(Format(r["dtype"], r["scale"], r["signed"]))
            self.entries[model].append(Entry(at, KINDS.index(r["kind"]), r["address"], r["width"]))
            self.shown[model, at] = (r["model"], r["name"]) in asked
            self.unread[model, at] = form << FORMAT_AT
            self.heads[model, at] = form << FORMAT_AT | r["width"] << COUNT_AT
            self.widths[model, at] = r["width"]
        self.lay_out()

    def lay_out(self) -> None:
        """Give every word of a register a cell, and list the addresses of all models with the cells they fill."""
        most = np.maximum(self.widths.max(axis=0, initial=0), 1)  # words of each column
        self.cells, self.first = int(most.sum()), np.cumsum(most) - most
        self.column_of = np.repeat(np.arange(len(most)), most)
        self.part_of = np.arange(self.cells) - self.first[self.column_of]
        places = sorted((place(model, e.kind, e.address + i), e.address + i, int(self.first[e.column]) + i)
                        for model, entries in enumerate(self.entries) for e in entries for i in range(e.width))
        self.places, self.addresses, self.cell_at = np.array(places, np.int64).reshape(-1, 3).T.copy()

    @property
    def packed(self) -> int:
        """Bytes of a packed poll: its words, times and faults."""
        return 2 * self.cells + 5 * len(self.names)

    def format(self, form: Format) -> int:
        if form not in self.formats:
            self.formats.append(form)
        return self.formats.index(form)

    def needed_blocks(self) -> Column:
        """A poll's blocks without those that lie apart from all registers of the plan, so that they are not converted."""
        spans: dict[int, tuple[int, int]] = {}
        for entry in chain(*self.entries):
            low, end = spans.get(entry.kind, (entry.address, 0))
            spans[entry.kind] = min(low, entry.address), max(end, entry.address + entry.width)

        def needed(b: Column) -> Column:
            found = F.lit(False)
            for kind, (low, end) in sorted(spans.items()):
                found |= (b["kind"] == KINDS[kind]) & (b["start"] < end) & (b["start"].cast("long") + b["count"] > low)
            return found

        return F.filter("blocks", needed)


def numbers(values: pa.Array, null: int | bool = 0) -> np.ndarray:
    return values.fill_null(null).to_numpy(zero_copy_only=False)


def known(values: pa.Array) -> np.ndarray:
    return values.is_valid().to_numpy(zero_copy_only=False)


class Answers:
    """The answers of a batch of polls, one after the other."""

    def __init__(self, blocks: pa.ListArray) -> None:
        flat = blocks.flatten()
        field = dict(zip([f.name for f in flat.type], flat.flatten(), strict=True))
        self.poll = np.repeat(np.arange(len(blocks)), numbers(pc.list_value_length(blocks)))
        self.kind = numbers(pc.index_in(field["kind"], pa.array(KINDS)), -1)
        self.start = numbers(field["start"]).astype(np.int64)
        self.end = self.start + numbers(field["count"]) * known(field["start"])
        self.read_ms = numbers(field["read_ms"], NEVER)
        self.good = ~numbers(field["error"], False) & (self.read_ms != NEVER)
        words, bits = field["words"], field["bits"]
        sizes = [numbers(pc.list_value_length(values)).astype(np.int64) for values in (words, bits)]
        flags = self.kind >= 2
        begins = [np.cumsum(n) - n for n in sizes]
        self.size = np.where(flags, sizes[1], sizes[0])
        self.begin = np.where(flags, begins[1] + sizes[0].sum(), begins[0])
        values = pa.concat_arrays([words.flatten().cast(pa.int32()), bits.flatten().cast(pa.int32()), pa.array([None], pa.int32())])
        self.known, self.values = known(values), numbers(values).astype(np.int64) & 0xFFFF

    def cells(self, plan: Plan, model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The word (with ``ASKED`` and ``GOT``) and its time for every poll and cell of the plan; ``model`` is by poll.

        Each answer is matched with the run of listed addresses that it covers.
        """
        of, shape = model[self.poll], (len(model), plan.cells)
        known = (of >= 0) & (self.kind >= 0)
        of, kind = np.where(known, of, -1).astype(np.int64), np.where(known, self.kind, 0)
        low, high = (np.searchsorted(plan.places, place(of, kind, address)) for address in (self.start, self.end))
        n = np.maximum(high - low, 0)
        answer = np.repeat(np.arange(len(n)), n)
        at = np.arange(len(answer)) + np.repeat(low - np.cumsum(n) + n, n)
        offset = plan.addresses[at] - self.start[answer]
        value = np.where(offset < self.size[answer], self.begin[answer] + offset, len(self.values) - 1)
        word = self.values[value] | ASKED | np.where(self.good[answer] & self.known[value], GOT, 0)
        cell = (self.poll[answer] * plan.cells + plan.cell_at[at])[::-1]  # of several answers in a poll, the first is put last and stays
        words, times = np.zeros(shape, np.int64), np.full(shape, NEVER)
        words.reshape(-1)[cell], times.reshape(-1)[cell] = word[::-1], self.read_ms[answer][::-1]
        return words, times


class Readings:
    """What the polls of a batch read: ``code`` (0 if nothing good), ``faults`` and ``read_ms``, by poll and column.

    A batch has the polls' ``blocks``, or what ``packed_polls`` made of them.
    """

    def __init__(self, batch: pa.RecordBatch, plan: Plan) -> None:
        self.device, self.poll_ms = numbers(batch["device_id"]), numbers(batch["poll_ms"])
        self.model = numbers(pc.index_in(batch["model"], pa.array(plan.models, pa.string())), -1)
        if "read" in batch.schema.names:
            self.unpack(batch["read"], plan)
        else:
            self.read(*Answers(batch["blocks"]).cells(plan, self.model), plan)

    def read(self, words: np.ndarray, times: np.ndarray, plan: Plan) -> None:
        """Put words together to registers: all as if they had one word, then those of several words again."""
        first, heads = words.take(plan.first, axis=1), plan.heads[self.model]
        good = first & GOT > 0
        self.code = np.where(good, first & 0xFFFF | heads, 0)
        self.faults = np.where(first & ASKED > 0, np.where(good, PRESENT, PRESENT | FAILED), 0).astype(np.uint8)
        self.read_ms = times.take(plan.first, axis=1)
        for column in np.flatnonzero(plan.widths.max(axis=0, initial=0) > 1):
            cells = np.flatnonzero(plan.column_of == column)
            parts, width = words[:, cells], plan.widths[self.model, column]
            present = parts & ASKED > 0
            asked, got = present.sum(axis=1), (parts & GOT > 0).sum(axis=1)
            torn = (present & (times[:, cells] != times[:, cells[:1]])).any(axis=1)
            faults = np.where(asked < width, PARTIAL, 0) | np.where(got < asked, FAILED, 0)
            faults |= np.where((faults == 0) & torn, TORN, 0)
            code = ((parts & 0xFFFF) << 16 * plan.part_of[cells]).sum(axis=1) | heads[:, column]
            self.code[:, column] = np.where((asked > 0) & (faults == 0), code, 0)
            self.faults[:, column] = np.where(asked > 0, faults | PRESENT, 0)

    def pack(self, plan: Plan) -> pa.Array:
        """One binary value a poll. Alike bytes lie side by side, so it compresses well.

        The words' format follows from the model. Times are counted from the
        poll's; if any is too far from it, the batch has them in full.
        """
        n, columns = self.code.shape
        since = np.where(self.faults > 0, self.read_ms - self.poll_ms[:, None], 0)
        near = (np.abs(since) < 1 << 31).all()
        words = self.code.view(np.uint16).reshape(n, 4 * columns).take(4 * plan.column_of + plan.part_of, axis=1)
        rows = np.concatenate([part.view(np.uint8).reshape(n, -1) for part in (
            words, since.astype(np.int32) if near else self.read_ms, self.faults)], axis=1) if n * columns else np.empty((n, 0), np.uint8)
        ends = np.arange(n + 1, dtype=np.int32) * np.int32(rows.shape[1])
        return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends), pa.py_buffer(rows)])

    def unpack(self, packed: pa.Array, plan: Plan) -> None:
        shape = n, columns = len(packed), len(plan.names)
        self.code, self.faults, self.read_ms = np.zeros(shape, np.int64), np.zeros(shape, np.uint8), np.full(shape, NEVER)
        if not n * columns:
            return
        packed = packed.cast(pa.binary())
        ends = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset:packed.offset + n + 1]
        data = np.frombuffer(packed.buffers()[2], np.uint8)
        sizes, heads = np.diff(ends), plan.heads[self.model]
        for size in np.unique(sizes):
            these = np.flatnonzero(sizes == size)
            rows = data[ends[0]:ends[-1]].reshape(n, size) if len(these) == n else data[ends[these][:, None] + np.arange(size)]
            times, faults = 2 * plan.cells, size - columns
            self.faults[these] = rows[:, faults:]
            good = rows[:, faults:] == PRESENT
            words = np.ascontiguousarray(rows[:, :times]).view(np.uint16).astype(np.int64)
            code = words.take(plan.first, axis=1) | heads[these]
            for cell in np.flatnonzero(plan.part_of):
                code[:, plan.column_of[cell]] |= words[:, cell] << 16 * plan.part_of[cell]
            self.code[these] = np.where(good, code, 0)
            if size == plan.packed:
                self.read_ms[these] = np.ascontiguousarray(rows[:, times:faults]).view(np.int32) + self.poll_ms[these][:, None]
            else:
                self.read_ms[these] = np.ascontiguousarray(rows[:, times:faults]).view(np.int64)


def packed_polls(polls: DataFrame, plan: Plan) -> DataFrame:
    """Polls with what they read (``read``) in place of their blocks: small, flat rows to shuffle and sort."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            yield pa.RecordBatch.from_arrays([batch["device_id"], batch["model"], batch["poll_ms"], Readings(batch, plan).pack(plan)],
                                             names=["device_id", "model", "poll_ms", "read"])

    blocks = plan.needed_blocks() if len(plan.names) < FEW else F.col("blocks")
    return polls.select("device_id", "model", "poll_ms", blocks.alias("blocks")).mapInArrow(
        run, "device_id long, model string, poll_ms long, read binary")


# ---- columns of the result ----------------------------------------------------

@cache
def hex_words() -> pa.Array:
    """Every word in lower-case hex, padded with spaces to width 4; last, the text of no word."""
    return pa.array([f"{word:4x}" for word in range(1 << 16)] + [""])


@cache
def decimal_words() -> pa.Array:
    """Every word in decimal, with two digits at least."""
    return pa.array([f"{word:02d}" for word in range(1 << 16)])


def word(code: np.ndarray, i: int) -> np.ndarray:
    return code >> 16 * i & 0xFFFF


def raw_hex(code: np.ndarray) -> pa.Array:
    count = code >> COUNT_AT & 3
    texts = [hex_words().take(pa.array(np.where(count > 0, word(code, 0), 1 << 16)))]
    place, end = np.arange(len(code)), len(code)
    for width in (2, 3):
        wide = np.flatnonzero(count == width)
        texts.append(pc.binary_join_element_wise(*[hex_words().take(pa.array(word(code[wide], i))) for i in range(width)], " "))
        place[wide] = end + np.arange(len(wide))
        end += len(wide)
    return pa.concat_arrays(texts).take(pa.array(place))


def raw_words(code: np.ndarray) -> pa.Array:
    """The words as lists; null where there are none."""
    count = code >> COUNT_AT & 3
    words = np.stack([word(code, i) for i in range(3)], axis=1)[np.arange(3) < count[:, None]].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(count)]).astype(np.int32)), pa.array(words),
                                    mask=pa.array(count == 0))


def is_text(code: np.ndarray, formats: list[Format]) -> np.ndarray:
    return np.array([f.dtype in TEXT_LAYOUTS for f in formats] or [False])[code >> FORMAT_AT]


def whole_number(code: np.ndarray, formats: list[Format]) -> np.ndarray:
    """The words as a whole number, not scaled yet."""
    form, low = code >> FORMAT_AT, word(code, 0)
    wide = np.array([f.dtype == "long" for f in formats] or [False])[form]
    signed = np.array([f.signed and f.dtype != "long" for f in formats] or [False])[form]
    return np.where(wide, (word(code, 1) << 16 | low).astype(np.int32), np.where(signed & (low >= 1 << 15), low - (1 << 16), low))


def value_num(code: np.ndarray, formats: list[Format]) -> pa.Array:
    """Numbers, 0 for registers never read; null for clocks and timers."""
    form = code >> FORMAT_AT
    above, below = (np.array([getattr(f.ratio, part) for f in formats] or [1]) for part in ("numerator", "denominator"))
    return pa.array(whole_number(code, formats) * above[form] / below[form], mask=is_text(code, formats))


def value_text(code: np.ndarray, formats: list[Format]) -> pa.Array:
    """Clocks and timers, '0' for those never read; null for numbers."""
    def text(dtype: str, code: np.ndarray) -> pa.Array:
        a, b, c = (word(code, i) for i in range(3))
        if dtype == "delay_hm":
            shown = [a >> 8, ":", a & 255]
        elif dtype == "delay_smh":
            shown = [c, ":", b, ":", a]
        else:
            shown = [2000 + (c >> 8), "-", c & 255, "-", b >> 8, "T", b & 255, ":", a >> 8, ":", a & 255]
        return pc.binary_join_element_wise(*[s if isinstance(s, str) else decimal_words().take(pa.array(s)) for s in shown], "")

    texts, place = [pa.array([None, "0"], pa.string())], is_text(code, formats).astype(np.int64)
    read, end = (code >> COUNT_AT & 3) > 0, 2
    for dtype in sorted({f.dtype for f in formats} & set(TEXT_LAYOUTS)):
        these = np.flatnonzero(read & np.array([f.dtype == dtype for f in formats])[code >> FORMAT_AT])
        texts.append(text(dtype, code[these]))
        place[these] = end + np.arange(len(these))
        end += len(these)
    return pa.concat_arrays(texts).take(pa.array(place))


def times(values: np.ndarray) -> pa.Array:
    return pa.array(values, mask=values == NEVER)


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces that fit the memory of a task as matrices."""
    for batch in batches:
        for begin in range(0, len(batch), POLLS):
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([c]) for c in batch.slice(begin, POLLS).columns], schema=batch.schema)


# ---- readings -----------------------------------------------------------------

READING_TYPES = {
    "device_id": "long", "model": "string", "poll_ms": "long", "name": "string", "dtype": "string", "raw": "array<int>",
    "raw_hex": "string", "value_num": "double", "value_text": "string", "read_ms": "long", "error": "boolean",
    "partial": "boolean", "failed": "boolean", "torn": "boolean",
}


def read_polls(polls: DataFrame, registers: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct poll and register of its model that it asked for, with the given ``columns``.

    Polls are shuffled once, by device and time, which brings repeated ones
    together and spreads a busy device over all tasks.
    """
    plan = Plan(registers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in parts(batches):
            found = Readings(batch, plan)
            found.faults[repeats(found.device, found.poll_ms, last)] = 0
            last = found.device[-1], found.poll_ms[-1]
            at, column = np.nonzero(found.faults)
            code, faults = found.code[at, column], found.faults[at, column]
            read = np.where(code == 0, plan.unread[found.model[at], column], code)
            good = code != 0

            def values(name: str) -> pa.Array:
                if name in ("device_id", "model", "poll_ms"):
                    return batch[name].take(pa.array(at))
                if name in ("partial", "failed", "torn"):
                    return pa.array(faults & {"partial": PARTIAL, "failed": FAILED, "torn": TORN}[name] > 0)
                return {
                    "name": lambda: pa.array(plan.names, pa.string()).take(pa.array(column)),
                    "dtype": lambda: pa.array([f.dtype for f in plan.formats], pa.string()).take(pa.array(read >> FORMAT_AT)),
                    "raw": lambda: raw_words(code),
                    "raw_hex": lambda: only(raw_hex(code), good),
                    "value_num": lambda: only(value_num(read, plan.formats), good),
                    "value_text": lambda: only(value_text(read, plan.formats), good),
                    "read_ms": lambda: times(found.read_ms[at, column]),
                    "error": lambda: pa.array(~good),
                }[name]()

            yield pa.RecordBatch.from_arrays([values(name) for name in columns], names=columns)

    n = int(polls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = ["device_id", "poll_ms"]
    ordered = packed_polls(polls, plan).repartition(n, *key).sortWithinPartitions(*key)
    return ordered.mapInArrow(run, ", ".join(f"{name} {READING_TYPES[name]}" for name in columns))


def only(values: pa.Array, these: np.ndarray) -> pa.Array:
    """The values with nulls elsewhere."""
    return pc.if_else(pa.array(these), values, pa.scalar(None, values.type))


def repeats(device: np.ndarray, poll_ms: np.ndarray, last: tuple | None) -> np.ndarray:
    """Which polls are copies of the one before; ``last`` is the last one of the batch before."""
    same = np.zeros(len(device), bool)
    same[1:] = (device[1:] == device[:-1]) & (poll_ms[1:] == poll_ms[:-1])
    same[:1] = last is not None and len(device) > 0 and last == (device[0], poll_ms[0])
    return same
