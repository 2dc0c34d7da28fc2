"""Document fingerprints by consistent weighted sampling, and a test of them against edited texts."""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from regfleet.llm.common import add_column, packed, texts, unpacked

#: Samples in a fingerprint; likeness is measured with a standard error of 0.063 at most.
SAMPLES = 64

#: Odd multipliers that turn a term's hash into five uniform numbers for each sample.
MULTIPLIERS = np.random.default_rng(7).integers(1, 2**32, (5, SAMPLES), np.uint32) | np.uint32(1)


class Sampler:
    """Fingerprints texts; remembers the samples of frequent terms."""

    def __init__(self, most: int = 200_000, chunk: int = 4096) -> None:
        self.most, self.chunk, self.places = most, chunk, {}
        self.scores = np.empty((most, SAMPLES), np.float32)
        self.codes = np.empty((most, SAMPLES), np.uint16)

    def draw(self, terms: list[tuple[str, int]]) -> None:
        """For each term, its count and each sample: how early it comes, and what stands for it if it comes first.

        The step and the rate are gamma-distributed, so the score is least with a chance in proportion to the weight.
        """
        hashes = np.fromiter((xxhash.xxh32_intdigest(term) for term, _ in terms), np.uint32, len(terms))
        weight = np.log(np.array([count * len(term) for term, count in terms], np.float32))[:, None]
        u = [((hashes[:, None] * row >> np.uint32(8)).astype(np.float32) + np.float32(0.5)) * np.float32(2**-24)
             for row in MULTIPLIERS]
        step = -np.log(u[0] * u[1])
        level = np.floor(weight / step + u[4])
        first = len(self.places)
        here = slice(first, first + len(terms))
        self.scores[here] = np.log(-np.log(u[2] * u[3])) - step * (level - u[4] + 1)
        self.codes[here] = (hashes[:, None] + level.astype(np.int32).view(np.uint32) * MULTIPLIERS[0, 0]
                            ) * MULTIPLIERS[1, 0] >> np.uint32(16)
        self.places.update(zip(terms, range(first, first + len(terms)), strict=True))

    def sign(self, text: str) -> str:
        """Four hexadecimal digits a sample. A term is a word, and its weight the bytes it fills in the text."""
        terms = list(Counter(text.split()).items())
        least, signature = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint16)
        for begin in range(0, len(terms), self.chunk):
            some = terms[begin:begin + self.chunk]
            new = [term for term in some if term not in self.places]
            if len(self.places) + len(new) > self.most:
                self.places.clear()
                new = some
            if new:
                self.draw(new)
            rows = np.fromiter(map(self.places.__getitem__, some), np.int64, len(some))
            scores = self.scores[rows]
            best, sample = scores.argmin(0), np.arange(SAMPLES)
            better = scores[best, sample] < least
            least = np.where(better, scores[best, sample], least)
            signature = np.where(better, self.codes[rows[best], sample], signature)
        return signature.astype(">u2").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """The share of samples that agree: an estimate of the generalised Jaccard similarity of the texts' terms."""
    a, b = (np.frombuffer(bytes.fromhex(x), ">u2") for x in (a, b))
    return float((a == b).mean())


def fingerprint(docs: DataFrame) -> DataFrame:
    """Add ``fingerprint`` for each whole ``text``; it replaces a column of that name.

    Two fingerprints agree in a sample with a chance equal to the generalised
    Jaccard similarity of the texts: the bytes that their words share over
    the bytes of both. Equal texts have equal fingerprints. Null and empty
    texts, and those of white space, share the fingerprint of zeros.
    """
    sampler: list[Sampler] = []

    def sign(rows: pa.StructArray) -> list[str]:
        if not sampler:
            sampler.append(Sampler())
        return [sampler[0].sign(text) for text in texts(rows)]

    return unpacked(add_column(packed(docs), StructField("fingerprint", StringType()), sign),
                    fingerprint=F.col("fingerprint"))


def compare_with_edits(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """How the fingerprint of each document takes to an edit, and to the next document.

    The edit replaces the last half of the text (rounded down) by as many
    characters from the beginning of the next document in the order of
    ``doc_id``; after the last comes the first. Rows that repeat an id follow
    each other in the order of their text's hash; null ids come first.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``.

    Texts travel once, compressed: to the part of the id range they belong
    to, and the first one of each part also to the end of the part before.
    """
    spark = docs.sparkSession
    parts = parts or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    lowest = -(2**63)
    keyed = fingerprint(docs.select("doc_id", "text")).withColumn("id", F.coalesce("doc_id", F.lit(lowest)).cast("long"))
    ids = docs.select(F.coalesce("doc_id", F.lit(lowest)).cast("long").alias("id"))
    cuts = sorted(set(ids.approxQuantile("id", [k / parts for k in range(1, parts)], 0.1 / parts) if parts > 1 else []))
    of = F.size(F.filter(F.array(*[F.lit(int(cut)) for cut in cuts]), lambda cut: cut <= F.col("id"))) if cuts else F.lit(0)
    firsts = sorted(row["first"] for row in ids.groupBy(of.alias("part")).agg(F.min("id").alias("first")).collect())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, guests = zstandard.ZstdCompressor(level=1).compress, {}
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                text = (row.pop("text") or "").encode()
                part = bisect_right(firsts, row["id"]) - 1
                row |= {"part": part, "guest": False, "hash": hashlib.md5(text).digest(), "packed": pack(text)}
                out.append(row)
                if row["id"] == firsts[part] and (part not in guests or row["hash"] < guests[part]["hash"]):
                    guests[part] = row | {"part": (part - 1) % len(firsts), "guest": True}
            yield pa.RecordBatch.from_pylist(out, schema=kind)
        if guests:
            yield pa.RecordBatch.from_pylist(list(guests.values()), schema=kind)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, sampler, last = zstandard.ZstdDecompressor().decompress, Sampler(), None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                row["text"] = unpack(row.pop("packed")).decode()
                if last and last["part"] == row["part"] and not last["guest"]:
                    out.append(edited(last, row, sampler))
                last = row
            yield pa.RecordBatch.from_pylist(out, schema=result)

    kind = pa.schema([("part", pa.int32()), ("guest", pa.bool_()), ("id", pa.int64()), ("hash", pa.binary()),
                      ("doc_id", pa.int64()), ("fingerprint", pa.string()), ("packed", pa.binary())])
    result = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                        ("near_edited", pa.float64()), ("near_next", pa.float64())])
    dealt = keyed.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
        deal, "part int, guest boolean, id long, hash binary, doc_id long, fingerprint string, packed binary")
    return dealt.repartition("part").sortWithinPartitions("part", "guest", "id", "hash").mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def edited(row: dict, following: dict, sampler: Sampler) -> dict:
    """Compare a document with its edited text and with the document that follows."""
    text, n = row["text"], len(row["text"])
    edit = text[:n - n // 2] + following["text"][:n // 2]
    sign = sampler.sign(edit)
    return {"doc_id": row["doc_id"], "n_chars": n, "edited_sha256": hashlib.sha256(edit.encode()).hexdigest(),
            "fingerprint": row["fingerprint"], "edited_fingerprint": sign,
            "near_edited": likeness(row["fingerprint"], sign),
            "near_next": likeness(row["fingerprint"], following["fingerprint"])}
