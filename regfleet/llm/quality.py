"""Quality selection by importance resampling against a target text."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from regfleet.llm.common import TokenHashes, add_column, packed, staged, texts, unpacked
from regfleet.operators.util import small_broadcast

#: Words and runs of signs are tokens of their own, so that odd punctuation counts too.
TOKEN = re.compile(r"\w+|[^\w\s]+")

BUCKETS = 1 << 16

#: Weights are those of a text of so many features, whatever its length; else long texts would decide the draw.
LENGTH = 500


#: The feature of any word that stands four times in a row.
REPEATED = np.uint64(0)


def features(text: str, hashes: TokenHashes) -> np.ndarray:
    """The buckets of a text's tokens, its pairs of neighbouring tokens and its fourfold words."""
    words = hashes.of(TOKEN.findall(text.lower()))
    pairs = (words[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ words[1:]
    same = words[:-1] == words[1:]
    runs = np.full(np.count_nonzero(same[:-2] & same[1:-1] & same[2:]), REPEATED)
    return np.concatenate([words, pairs + (pairs >> np.uint64(32)), runs]).astype(np.int64) & (BUCKETS - 1)


def count_features(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each bucket occurs in the target documents and in all, from columns ``text, is_target``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, found = TokenHashes(), np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, is_target in zip(batch["text"], batch["is_target"], strict=True):
                seen = np.bincount(features(text.as_py() or "", hashes), minlength=BUCKETS)
                found[1] += seen
                if is_target.as_py():
                    found[0] += seen
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), *map(pa.array, found)],
                                         names=["bucket", "target", "raw"])

    counts = docs.select("text", "is_target").mapInArrow(count, "bucket long, target long, raw long")
    rows = counts.groupBy("bucket").agg(F.sum("target"), F.sum("raw")).collect()
    target, raw = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, in_target, in_raw in rows:
        target[bucket], raw[bucket] = in_target, in_raw
    return target, raw


def log_ratios(target: np.ndarray, raw: np.ndarray, few: float = 30, chance: float = 1.5) -> np.ndarray:
    """Log of each bucket's frequency in the target text over that in the raw text.

    ``few`` added counts draw rare buckets towards equality. Ratios within the
    factor ``chance`` are taken as equality: the mix of languages or topics
    varies that much between samples, which would add up over a long text.
    """
    expected = raw * target.sum() / max(raw.sum(), 1)
    ratios = np.log((target + few) / (expected + few))
    return np.sign(ratios) * np.maximum(np.abs(ratios) - np.log(chance), 0)


def weight(ratios: np.ndarray, found: np.ndarray) -> float:
    return LENGTH * float(ratios[found].mean()) if len(found) else 0.0


def resample(docs: DataFrame, targets: DataFrame, keep: int | None = None, least_ratio: float = 0.86,
             most_targets: int = 20_000) -> DataFrame:
    """Draw the documents that read most like the target text.

    Two generative models of hashed words and word pairs are counted: one on
    the target documents, one on all. A document's weight is the ratio of its
    likelihoods under them, taken to the length of ``LENGTH`` features.
    ``keep`` documents are drawn without return, with chances in proportion to
    their weights: the ``keep`` largest sums of log weight and Gumbel noise.
    By default ``keep`` is the number of documents whose features are, on
    geometric average, at least ``least_ratio`` times as frequent in the
    target text as in all text.

    ``targets`` holds the ``doc_id`` of documents known to be good. At most
    ``most_targets`` of them, picked by hash, train the target model; the raw
    model and the draw cover every document.

    Adds ``log_weight``, ``draw_key`` and ``kept``. Null and empty texts have
    weight one. Repeated rows share their noise, and ties at the last place
    all stay. Without targets every weight is one, and so all are kept.
    """
    chosen = (targets.select(F.col("doc_id").alias("id")).where("id is not null").distinct()
              .orderBy(F.xxhash64("id"), "id").limit(most_targets))
    flagged = docs.select("doc_id", "text").join(
        small_broadcast(chosen), F.col("doc_id") == F.col("id"), "left").withColumn(
        "is_target", F.col("id").isNotNull())
    target, raw = count_features(flagged)
    ratios = log_ratios(target, raw) if target.any() else np.zeros(BUCKETS)

    hashes = TokenHashes()
    noise = -F.log(-F.log((F.xxhash64("row.doc_id", "row.text") / F.lit(2.0**64) + 0.5) * (1 - 1e-12) + 1e-13))
    weighed = add_column(packed(docs), StructField("log_weight", DoubleType()), lambda rows: [
        weight(ratios, features(text, hashes)) for text in texts(rows)]).withColumn(
        "draw_key", F.col("log_weight") + noise)
    keys = staged(weighed.select("log_weight", "draw_key"), "draw-keys")
    if keep is None:
        keep = keys.where(F.col("log_weight") >= LENGTH * float(np.log(least_ratio))).count()
    least = kth_largest(keys, "draw_key", keep)
    return unpacked(weighed, log_weight=F.col("log_weight"), draw_key=F.col("draw_key"),
                    kept=F.col("draw_key") >= F.lit(least))


def kth_largest(df: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The ``k``-th largest value of a column of doubles, by histograms that narrow down on it.

    Each pass brings one count a bin to the driver. Below the smallest value
    if there are fewer than ``k``; infinity if ``k`` is 0.
    """
    if k <= 0:
        return float("inf")
    n, low, high = df.agg(F.count(column), F.min(column), F.max(column)).first()
    if n <= k:
        return float("-inf")
    while low < high:
        width = (high - low) / bins
        inside = df.where(F.col(column).between(low, high))
        counts = inside.groupBy(F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1)).alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for found in sorted(counts.collect(), key=lambda x: -x["bin"]):
            if k <= found["n"]:
                low, high = found["low"], found["high"]
                break
            k -= found["n"]
    return low
