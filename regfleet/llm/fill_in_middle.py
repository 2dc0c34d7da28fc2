"""Rearranging of texts so that a model learns to fill in a missing middle."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regfleet.llm.common import add_column, packed, unpacked

#: What a character is to the units of a text: a unit of its own, or the first or a later letter of a word.
SINGLE, FIRST, LATER = 0, 1, 2

#: Texts are cut together up to so many characters, which bounds the memory of their matrix.
TOGETHER = 1 << 20

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")

CUT = "n long, form string, prefix_chars long, middle_chars long, output string"


class RankedBits:
    """A vector of bits that tells how many ones stand before a place."""

    def __init__(self, bits: np.ndarray) -> None:
        octets = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[:len(octets)] = octets
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, rest = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << rest) - np.uint64(1)))


class WaveletMatrix:
    """A sequence of small numbers that tells how often each occurs before a place.

    Each level holds one bit of every number, the highest first, and puts the
    numbers with a zero before those with a one for the next level.
    """

    def __init__(self, numbers: np.ndarray, bits: int) -> None:
        self.levels = []
        for shift in reversed(range(bits)):
            ones = (numbers >> shift & 1).astype(bool)
            self.levels.append((shift, RankedBits(ones), len(ones) - np.count_nonzero(ones)))
            numbers = np.concatenate([numbers[~ones], numbers[ones]])

    def rank(self, number: int, at: np.ndarray) -> np.ndarray:
        begin = np.zeros_like(at)
        for shift, bits, zeros in self.levels:
            if number >> shift & 1:
                begin, at = zeros + bits.ones(begin), zeros + bits.ones(at)
            else:
                begin, at = begin - bits.ones(begin), at - bits.ones(at)
        return at - begin


def classes(text: str) -> np.ndarray:
    """The class of every character."""
    low = np.frombuffer(text.encode("ascii", "replace"), np.uint8) | 32  # one byte a character
    letter = (low >= ord("a")) & (low <= ord("z"))
    later = letter.copy()
    later[1:] &= letter[:-1]
    later[:1] = False
    return np.where(later, LATER, np.where(letter, FIRST, SINGLE)).astype(np.uint8)


class Units:
    """Where the units (words of ASCII letters, and all other characters) of some texts begin and end."""

    def __init__(self, texts: list[str]) -> None:
        self.ends = np.cumsum([len(text) for text in texts])
        self.begins = np.concatenate([[0], self.ends[:-1]])
        self.matrix = WaveletMatrix(np.concatenate([classes(text) for text in texts]), 2)

    def begun(self, at: np.ndarray) -> np.ndarray:
        """How many units begin before each place."""
        return self.matrix.rank(SINGLE, at) + self.matrix.rank(FIRST, at)

    def counts(self) -> np.ndarray:
        return self.begun(self.ends) - self.begun(self.begins)

    def end_of(self, units: np.ndarray) -> np.ndarray:
        """How many characters the first ``units`` of every text take: the last place before which no more begin."""
        most = self.begun(self.begins) + units
        low, high = self.begins, self.ends
        while (low < high).any():
            middle = (low + high + 1) >> 1
            within = self.begun(middle) <= most
            low, high = np.where(within, middle, low), np.where(within, high, middle - 1)
        return low - self.begins


def together(rows: Iterator[tuple], most: int) -> Iterator[list[tuple]]:
    """Runs of rows whose texts (the last item) have about ``most`` characters in all."""
    run, size = [], 0
    for row in rows:
        run.append(row)
        size += len(row[-1])
        if size >= most:
            yield run
            run, size = [], 0
    if run:
        yield run


def rearrange(docs: DataFrame, plain: int = 10, suffix_first: int = 20, seed: int = 1,
              marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Cut every text into prefix, middle and suffix, and put the middle last.

    Cuts fall between units: words of ASCII letters, and single characters
    of all other kinds. Both are drawn evenly from all places, the start and
    the end included. ``plain`` per cent of the texts stay as they are; of
    the others, ``suffix_first`` per cent have the suffix before the prefix.
    All draws follow from ``seed`` and ``doc_id`` alone.

    Adds ``n`` (units), ``form`` (``psm``, ``spm`` or ``plain``),
    ``prefix_chars`` and ``middle_chars`` (null if plain) and ``output``,
    which replace columns of the same name. Null texts count as empty; these,
    and texts that hold one of the ``marks``, stay plain. Repeated rows and
    rows with the same id have the same draws; null ids are one id.
    """

    def values(rows: pa.StructArray) -> list[dict]:
        pairs = ((doc_id.as_py(), text.as_py() or "") for doc_id, text in
                 zip(rows.field("doc_id"), rows.field("text"), strict=True))
        return [cut for run in together(pairs, TOGETHER) for cut in cut_texts(run)]

    def cut_texts(run: list[tuple]) -> Iterator[dict]:
        digests = [hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest() for doc_id, _ in run]
        draws = np.array([np.frombuffer(digest[:16], ">u4") for digest in digests]).astype(np.int64)
        units = Units([text for _, text in run])
        n = units.counts()
        first, second = draws[:, 0] % (n + 1), draws[:, 1] % (n + 1)
        ends = zip(units.end_of(np.minimum(first, second)), units.end_of(np.maximum(first, second)), strict=True)
        for (_, text), count, (begin, end), draw in zip(run, n, ends, draws, strict=True):
            if not text or draw[2] % 100 >= 100 - plain or any(mark in text for mark in marks):
                yield {"n": count, "form": "plain", "output": text}
                continue
            prefix, suffix = marks[0] + text[:begin], marks[1] + text[end:]
            form = "spm" if draw[3] % 100 < suffix_first else "psm"
            yield {"n": count, "form": form, "prefix_chars": begin, "middle_chars": end - begin, "output":
                   (prefix + suffix if form == "psm" else suffix + prefix) + marks[2] + text[begin:end]}

    cut = StructType.fromDDL(CUT)
    done = add_column(packed(docs), StructType().add("cut", cut)["cut"], values)
    return unpacked(done, **{name: F.col(f"cut.{name}") for name in cut.names})


def restored(form: Column, output: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text from which ``rearrange`` made ``output``."""
    parts = F.split(output, "|".join(rf"\Q{mark}\E" for mark in marks))
    return (F.when(form == "psm", F.concat(F.get(parts, 1), F.get(parts, 3), F.get(parts, 2)))
            .when(form == "spm", F.concat(F.get(parts, 2), F.get(parts, 3), F.get(parts, 1))).otherwise(output))
