"""Near duplicates: documents whose word-shingle fingerprints differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from regfleet.llm.common import add_column, packed, staged, texts, unpacked
from regfleet.llm.components import components

BITS = 64
CHUNK = 1 << 16


def simhash(text: str, shingle: int) -> int:
    """Each bit is the majority among the hashes of all shingles of ``shingle`` lower-case words, repeats included.

    A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    hashes = map(partial(xxhash.xxh64_intdigest, seed=42),
                 map(b" ".join, zip(*(islice(words, k, None) for k in range(size)), strict=False)))
    votes, n = np.zeros(BITS, np.int64), len(words) - size + 1
    for begin in range(0, n, CHUNK):
        some = np.fromiter(islice(hashes, CHUNK), "<u8", min(CHUNK, n - begin))
        votes += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


class Split(NamedTuple):
    """Fingerprints at most ``radius`` bits from ``vantage`` go to ``near``, others to ``far``; both are nodes or shards."""

    vantage: np.uint64
    radius: int
    near: Split | int
    far: Split | int


def distance(values: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(values ^ vantage)


def plant(sample: np.ndarray, depth: int, bits: int, shards: Iterator[int], tries: int = 16) -> Split | int:
    """A vantage-point tree of at most ``depth`` levels whose leaves are shard numbers.

    Of some vantage points and all radii it takes those that leave the fewest
    pairs to compare, counting fingerprints near the border on both sides. The
    sample only shapes the tree: searches are exact for any fingerprints.
    """
    best = len(sample) ** 2, None, 0
    for vantage in sample[:: max(1, len(sample) // tries)] if depth else ():
        within = np.bincount(distance(sample, vantage), minlength=BITS + 1).cumsum()
        surely_near = np.concatenate([np.zeros(bits, np.int64), within[:-bits]])
        pairs = within**2 + (len(sample) - surely_near) ** 2
        best = min(best, (int(pairs.min()), vantage, int(pairs.argmin())), key=lambda x: x[0])
    _, vantage, radius = best
    if vantage is None:
        return next(shards)
    away = distance(sample, vantage)
    return Split(vantage, radius, plant(sample[away <= radius], depth - 1, bits, shards, tries),
                 plant(sample[away > radius - bits], depth - 1, bits, shards, tries))


def route(node: Split | int, values: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """The shards that a fingerprint belongs to.

    If two fingerprints differ in ``bits`` bits at most, so do their distances
    from any vantage point (triangle inequality). So those within ``bits`` of
    the border also go to the far side, and every close pair shares a shard.
    """
    if not len(values):
        return
    if isinstance(node, int):
        yield node, values
        return
    away = distance(values, node.vantage)
    yield from route(node.near, values[away <= node.radius], bits)
    yield from route(node.far, values[away.astype(int) > node.radius - bits], bits)


def link(values: np.ndarray, bits: int) -> np.ndarray:
    """For each of the sorted, different fingerprints the place of the first one that links of at most ``bits`` reach.

    Two fingerprints that differ in ``bits`` places agree on one of
    ``bits + 1`` blocks of bits at least, so only those that share a block are compared.
    """
    parent = np.arange(len(values))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    top = parent.copy()
    edges = np.linspace(0, BITS, bits + 2).astype(int)
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        block = (values >> np.uint64(low)) & np.uint64((1 << int(high - low)) - 1)
        order = np.argsort(block, kind="stable")
        block, step, at = block[order], 0, np.arange(len(values))
        while True:
            step += 1
            at = at[at < len(values) - step]
            at = at[block[at] == block[at + step]]
            if not len(at):
                break
            a, b = order[at], order[at + step]
            close = (np.bitwise_count(values[a] ^ values[b]) <= bits) & (top[a] != top[b])
            for x, y in zip(a[close], b[close], strict=True):
                x, y = root(x), root(y)
                parent[max(x, y)] = min(x, y)
            if close.any():
                while (parent[parent] != parent).any():
                    parent = parent[parent]
                top = parent
    return top


def close_links(fingerprints: DataFrame, bits: int, most_sampled: int = 20_000, shard_size: int = 1 << 18) -> DataFrame:
    """Links ``a, b`` between different ``fingerprint`` values that join all pairs at most ``bits`` apart.

    A vantage-point tree deals the fingerprints out to shards, see ``route``;
    each shard returns a star for each of its groups instead of all pairs.
    """
    sample = fingerprints.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(most_sampled).collect()
    values = np.array([row[0] for row in sample], np.int64).view(np.uint64)
    depth = max(6, int(np.ceil(np.log2(max(fingerprints.count(), 1) / shard_size))))
    tree = plant(values, depth, bits, iter(range(1 << depth)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, found in route(tree, batch["fingerprint"].to_numpy().view(np.uint64), bits):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), shard)), pa.array(found.view(np.int64))], names=["shard", "a"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in shards(batches):
            top = link(values, bits)
            linked = top != np.arange(len(top))
            yield pa.RecordBatch.from_arrays([pa.array(values[linked].view(np.int64)),
                                              pa.array(values[top[linked]].view(np.int64))], names=["a", "b"])

    dealt = fingerprints.select("fingerprint").mapInArrow(deal, "shard long, a long")
    return dealt.repartition("shard").sortWithinPartitions("shard", "a").mapInArrow(search, "a long, b long")


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The fingerprints of one shard after the other, from rows in that order."""
    number, parts = None, []
    for batch in batches:
        shard, values = batch["shard"].to_numpy(), batch["a"].to_numpy().view(np.uint64)
        starts = [0, *(np.flatnonzero(np.diff(shard)) + 1), len(shard)]
        for begin, end in zip(starts[:-1], starts[1:], strict=True):
            if begin == end:
                continue
            if parts and shard[begin] != number:
                yield np.concatenate(parts)
                parts = []
            number = shard[begin]
            parts.append(values[begin:end].copy())
    if parts:
        yield np.concatenate(parts)


def near_groups(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """Every document's ``doc_id, text_hash, fingerprint`` (long) and its group: ``component_id, first_text``.

    Documents are linked if their fingerprints differ in ``bits`` bits at most;
    a group is all that links can reach, and its id the smallest ``doc_id`` in
    it. ``first_text`` tells documents of that id apart. Null and empty texts
    have fingerprint 0 and are linked like others; null ids come last.
    """
    hashed = staged(unpacked(add_column(
        packed(docs.select("doc_id", "text")), StructField("fingerprint", LongType()),
        lambda rows: [simhash(text, shingle) for text in texts(rows)]),
        fingerprint=F.col("fingerprint"), text=F.xxhash64("row.text")).withColumnRenamed("text", "text_hash"),
        "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    classes = staged(hashed.groupBy("fingerprint").agg(first), "fingerprint-classes")
    groups = components(close_links(classes, bits))
    rooted = classes.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("first"))
    of = rooted.select("fingerprint", "root").join(smallest, "root").drop("root")
    return hashed.join(of, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", F.col("first.doc_id").alias("component_id"),
        F.col("first.text_hash").alias("first_text"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of ``near_groups``; the same columns.

    Rows that repeat both the id and the text of a document stay or go with it.
    """
    first = near_groups(docs, shingle, bits).select(
        F.col("component_id").alias("id"), F.col("first_text").alias("hash")).distinct()
    rows = packed(docs)
    return unpacked(rows.join(first, F.col("row.doc_id").eqNullSafe(F.col("id"))
                              & (F.xxhash64("row.text") == F.col("hash")), "left_semi"))
