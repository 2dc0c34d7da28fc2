"""Exact duplicates, found by comparing whole texts in compressed tries."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from regfleet.llm.common import WHITESPACE, packed, staged, unpacked

#: A trie that holds more bytes than this hands its finished subtrees on.
MOST_BYTES = 64 << 20


class Node:
    """An edge label, the branches after it by their first byte, and the owner of the text that ends here."""

    __slots__ = ("label", "branches", "owner")

    def __init__(self, label: bytes, owner: list | None = None) -> None:
        self.label, self.branches, self.owner = label, {}, owner


def insert(root: Node, key: bytes, owner: list) -> Node:
    """Walk or grow the path of ``key`` and return the node where it ends; a new one gets ``owner``."""
    node = root
    while key:
        branch = node.branches.get(key[0])
        if branch is None:
            node.branches[key[0]] = end = Node(key, owner)
            return end
        label = branch.label
        if not key.startswith(label):
            common = shared_prefix(key, label)
            upper = Node(label[:common])
            branch.label = label[common:]
            upper.branches[branch.label[0]] = branch
            node.branches[key[0]] = branch = upper
        key = key[len(branch.label):]
        node = branch
    if node.owner is None:
        node.owner = owner
    return node


def shared_prefix(a: bytes, b: bytes) -> int:
    """The length of the common prefix of two byte strings, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each different text among those that are in the trie together, and how many rows it stands for.

    Each text gets a number, ``owner``. Besides the rows of the texts, which
    have it, every ``member`` that came in goes out with the number of its text.

    Keys begin with the length and hash of the text, so the trie's upper
    branches are the groups that can hold equal texts. When the trie grows
    beyond ``MOST_BYTES``, all subtrees but that of the latest key are handed
    on. Rows that come in the order of their keys have no equals left then.
    """
    root, held, size, latest = Node(b""), {}, 0, b""
    free = TaskContext.get().partitionId() << 33

    def hand_on(but: bytes | None) -> Iterator[pa.RecordBatch]:
        """Yield the owners and forget them, except those whose key begins with ``but``."""
        nonlocal root, held, size
        rest, left, size, by_batch = Node(b""), {}, 0, {}
        for key, owner in owners(root):
            if but is not None and key.startswith(but):
                insert(rest, key, owner)
                left[owner[0]] = held[owner[0]]
                size += len(key)
            else:
                by_batch.setdefault(owner[0], []).append(owner)
        for at, found in by_batch.items():
            rows = held[at].take(pa.array([owner[1] for owner in found]))
            yield pa.RecordBatch.from_arrays(
                [rows["row"], *(pa.array([owner[i] for owner in found], pa.int64()) for i in (3, 4)),
                 pa.nulls(len(found), pa.int64())], names=["row", "n", "owner", "member"])
        root, held = rest, left

    for number, batch in enumerate(batches):
        held[number] = batch.select(["row"])
        columns = (batch[name].to_pylist() for name in ("key", "rank", "n"))
        numbers = []
        for at, (key, rank, n) in enumerate(zip(*columns, strict=True)):
            new = [number, at, rank, 0, free]
            owner = insert(root, key, new).owner
            if owner is new:
                size += len(key)
                free += 1
            elif tuple(rank.values()) < tuple(owner[2].values()):
                owner[:3] = number, at, rank
            owner[3] += n
            numbers.append(owner[4])
            latest = key[:16]
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(batch), batch["row"].type), pa.nulls(len(batch), pa.int64()), pa.array(numbers, pa.int64()),
             batch["member"]], names=["row", "n", "owner", "member"])
        size += batch.nbytes
        if size > MOST_BYTES:
            yield from hand_on(latest)
    yield from hand_on(None)


def owners(root: Node) -> Iterator[tuple[bytes, list]]:
    """Every text in the trie with its owner."""
    open_nodes = [(b"", root)]
    while open_nodes:
        before, node = open_nodes.pop()
        key = before + node.label
        if node.owner is not None:
            yield key, node.owner
        open_nodes += [(key, branch) for branch in node.branches.values()]


def normalised(text: Column) -> Column:
    """The text without white space; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITESPACE, "")


def owned(df: DataFrame) -> DataFrame:
    """Put the rows ``row, n, member, group`` of each partition into a trie, see ``own``."""
    rank = F.struct((-F.coalesce(F.char_length("row.text"), F.lit(0))).alias("chars"),
                    F.col("row.doc_id").isNull().alias("no_id"), F.coalesce("row.doc_id", F.lit(0)).alias("id"))
    key = F.concat("group", normalised(F.col("row.text")).cast("binary"))
    schema = StructType([StructField("row", df.schema["row"].dataType),
                         *(StructField(name, LongType()) for name in ("n", "owner", "member"))])
    return df.select("row", "n", "member", rank.alias("rank"), key.alias("key")).mapInArrow(own, schema)


def with_group(df: DataFrame) -> DataFrame:
    """Add ``group``: the length and hash of the text, 16 bytes in all."""
    text = normalised(F.col("row.text"))
    return df.withColumn("group", F.concat(*[
        F.unhex(F.lpad(F.hex(number), 16, "0")) for number in (F.octet_length(text), F.xxhash64(text))]))


def own_locally(docs: DataFrame) -> DataFrame:
    """The texts of each partition of ``docs``, and each document's text by number: ``row, n, owner, member``."""
    return owned(with_group(packed(docs).select("row", F.lit(1).cast("long").alias("n"),
                                                F.col("row.doc_id").cast("long").alias("member"))))


def own_all(local: DataFrame) -> DataFrame:
    """The texts of all partitions together; the members are the numbers of the local texts."""
    rows = with_group(local.where("row is not null").select("row", "n", F.col("owner").alias("member")))
    return owned(rows.repartition("group").sortWithinPartitions("group"))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """One row for each different text: ``row``, the document that stays, and ``n``, the documents that share it.

    Texts are equal if they are the same without white space; null is empty.
    Of equal ones the document with the most code points stays, then the one
    with the smallest ``doc_id``; a null id comes last.

    Each partition first drops its own copies, so a text that a third of all
    documents share crosses the network once a partition. The rest is dealt
    out by length and hash, and whole texts are compared.
    """
    return own_all(own_locally(docs)).where("row is not null").select("row", "n")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, see ``distinct_texts``; the same columns."""
    return unpacked(distinct_texts(docs))


def copy_groups(docs: DataFrame) -> DataFrame:
    """Every document of ``docs (doc_id, text)`` with the one that stays for it, see ``distinct_texts``.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, the hash being
    that of the text without white space. Of rows that repeat the id and text
    of the document that stays, one is kept.

    The tries say which text each document has: first by the number of the
    text in its partition, then by that of the text among all. Local numbers
    are written down first, so that a repeated task cannot change them.
    """
    local = staged(own_locally(docs.select("doc_id", "text")), "local-texts")
    digest = F.sha2(normalised(F.col("row.text")).cast("binary"), 256)
    texts = staged(own_all(local).select(
        "owner", "member", F.col("row").isNotNull().alias("is_text"), F.col("row.doc_id").alias("keep_id"),
        F.col("n").alias("group_size"), F.when(F.col("row").isNotNull(), digest).alias("text_sha256")), "texts")
    groups = texts.where("is_text").select("owner", "keep_id", "group_size", "text_sha256")
    of_local = texts.where("not is_text").select("owner", F.col("member").alias("local")).join(groups, "owner")
    rows = local.where("row is null").select(F.col("member").alias("doc_id"), F.col("owner").alias("local"))
    members = rows.join(of_local, "local").groupBy("doc_id", "owner").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in ("keep_id", "group_size", "text_sha256")])
    return members.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256")
