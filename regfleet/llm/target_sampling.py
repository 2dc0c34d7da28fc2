"""Drawing of documents in proportion to how much their words are like those of a target text."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from regfleet.llm.common import add_column, packed, staged, texts, unpacked

#: Runs of digits, letters and all characters beyond ASCII, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

#: Rows whose places are worked out together in one pass of the sort.
BLOCK = 1 << 18

FIRST = -(2**63)


class Buckets(dict):
    """The bucket of every feature, remembered for short ones; ``clear`` keeps the memory bounded."""

    def __init__(self, n: int, most: int = 500_000) -> None:
        super().__init__()
        self.n, self.most = n, most

    def __missing__(self, feature: bytes) -> int:
        bucket = zlib.crc32(feature) % self.n
        if len(feature) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[feature] = bucket
        return bucket

    def of(self, words: list[bytes], longest: int) -> np.ndarray:
        """The buckets of all runs of 1 to ``longest`` consecutive words."""
        found = list(map(self.__getitem__, words))
        for length in range(2, longest + 1):
            found += [self[b" ".join(words[i:i + length])] for i in range(len(words) - length + 1)]
        return np.array(found, np.int64)


def words_of(text: str) -> list[bytes]:
    return WORD.findall(text.encode().lower())


def count_buckets(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, found = Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                found += np.bincount(memory.of(words_of(text.as_py() or ""), longest), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(found)], names=["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target text to that in all text."""
    more = (target + 1.0) * float(raw.sum() + len(raw))
    less = (raw + 1.0) * float(target.sum() + len(target))
    return np.floor(1000 * np.log(more / less)).astype(np.int64)


def resample(docs: DataFrame, targets: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words`` words or more, without return.

    A document's weight is the mean log ratio of its features' shares in the
    texts of ``targets`` and in all of ``docs``, in thousandths and rounded
    down; its score adds Gumbel noise that follows from ``seed`` and
    ``doc_id``. The highest scores are drawn, and among equal ones the
    smallest ids. Features are runs of 1 to ``longest`` words, hashed into
    ``buckets``; both tables are counted whole.

    Adds ``n_features``, ``weight``, ``score`` and ``rank`` (from 1; null if
    not drawn), which replace columns of the same name. Null and empty texts
    have weight 0 and are never drawn if ``least_words`` is above 0. A null
    id counts as the smallest; repeated rows have ranks of their own, in any
    order. An empty table stays empty; with no target text, rare words gain.
    """
    gains = bucket_gains(count_buckets(targets, longest, buckets), count_buckets(docs, longest, buckets))
    memory = Buckets(buckets)

    def measure(text: str) -> dict:
        words = words_of(text)
        found = memory.of(words, longest)
        return {"words": len(words), "features": len(found),
                "weight": int(gains[found].sum()) // len(found) if len(found) else 0}

    found = StructType([StructField(name, LongType()) for name in ("words", "features", "weight")])
    weighed = add_column(packed(docs), StructField("found", found), lambda rows: list(map(measure, texts(rows))))
    scored = staged(weighed.select(
        "row", "found", (F.col("found.weight") + gumbel_noise(seed, F.col("row.doc_id"))).alias("score"),
        F.monotonically_increasing_id().alias("id")), "scored")
    able = scored.where(F.col("found.words") >= least_words)
    ranks = radix_ranks(able.select("id", "score", F.col("row.doc_id").cast("long").alias("doc_id")), "id",
                        [-F.col("score"), F.coalesce("doc_id", F.lit(FIRST))])
    drawn = ranks.where(F.col("rank") <= able.count() * percent // 100).withColumnRenamed("id", "of")
    return unpacked(scored.join(drawn, F.col("id") == F.col("of"), "left"), n_features=F.col("found.features"),
                    weight=F.col("found.weight"), score=F.col("score"), rank=F.col("rank"))


def gumbel_noise(seed: int, doc_id: Column) -> Column:
    """Thousandths of a Gumbel draw that follows from the seed and the document's id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0))).cast("long")


def radix_ranks(rows: DataFrame, row_id: str, keys: list[Column], bits: int = 11) -> DataFrame:
    """The place of every row, from 1, in the order of its 64-bit ``keys``: columns ``row_id, rank``.

    A radix sort from the last digit of the last key to the first digit of
    the first. Each pass counts the rows of every block by digit. A row goes
    behind all rows with smaller digits, those with the same digit in earlier
    blocks, and those before it in its own block; so equal digits stay in the
    order of the pass before. Only the digits in which a key's smallest and
    largest value differ need a pass. ``row_id`` holds ids made by
    ``monotonically_increasing_id``; rows with equal keys keep their order.
    """
    names = [f"key{i}" for i in range(len(keys))]
    unsigned = [key.cast("long").bitwiseXOR(F.lit(FIRST)).alias(name) for key, name in zip(keys, names, strict=True)]
    placed = staged(rows.select(F.col(row_id).alias("id"), F.col(row_id).alias("place"),
                                F.shiftright(row_id, 33).alias("block"), *unsigned), "radix-keys")
    # bounds compare as signed numbers, so the sign bit is flipped back for them
    bounds = placed.agg(*[f(F.col(n).bitwiseXOR(F.lit(FIRST))) for n in names for f in (F.min, F.max)]).first()
    digits = []
    for i, name in reversed(list(enumerate(names))):
        low, high = bounds[2 * i] or 0, bounds[2 * i + 1] or 0
        digits += [(name, shift) for shift in range(0, ((low - FIRST) ^ (high - FIRST)).bit_length(), bits)]
    for name, shift in digits or [(names[0], 0)]:
        digit = F.shiftrightunsigned(name, shift).bitwiseAND(F.lit((1 << bits) - 1))
        placed = staged(counting_pass(placed.withColumn("digit", digit)).select(
            "id", "place", F.floor(F.col("place") / BLOCK).alias("block"), *names), "radix-pass")
    return placed.select(F.col("id").alias(row_id), (F.col("place") + 1).alias("rank"))


def counting_pass(rows: DataFrame) -> DataFrame:
    """Rows with their new ``place`` (gapless from 0) in the order of ``digit``, then of their old place."""
    counts = rows.groupBy("digit", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    smaller = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)  # one row a digit
    starts = counts.groupBy("digit").agg(F.sum("n").alias("n")).select(
        "digit", F.coalesce(F.sum("n").over(smaller), F.lit(0)).alias("start"))
    offsets = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n").join(
        F.broadcast(starts), "digit")
    inside = Window.partitionBy("digit", "block").orderBy("place")
    return rows.withColumn("inside", F.row_number().over(inside) - 1).join(offsets, ["digit", "block"]).withColumn(
        "place", F.col("start") + F.col("before") + F.col("inside"))
