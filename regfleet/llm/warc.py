"""Web archives as seekable bundles of Zstandard frames."""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regfleet.llm.common import staged
from regfleet.operators.util import small_broadcast
from regfleet.session import fresh_path

#: Records are gathered into frames of about this many bytes before compression.
FRAME_BYTES = 1 << 20

#: The seek table stands in a frame that decoders skip; it ends with a number of its own.
SKIPPED, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = ("page_id long, bundle string, frame_at long, frame_bytes long, record_at long, record_bytes long")


def record(page: dict, date: str) -> bytes:
    """One WARC record; a revisit holds the payload's headers only."""
    revisit = page["refers_to"] is not None
    payload = (page["html"] or "").encode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if page["url"] is None else quote(page["url"], safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": "sha1:" + page["digest"],
        "WARC-Refers-To": f"<urn:page:{page['refers_to']}>" if revisit else None,
        "WARC-Profile": REVISIT if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block) + (0 if revisit else len(payload)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + (b"" if revisit else payload) + b"\r\n\r\n"


def parse(data: bytes) -> Iterator[dict]:
    """The records in a run of them: the page's id, what kind it is, and length and digest of the whole payload."""
    at = 0
    while at < len(data):
        head, start = headers(data, at)
        end = start + int(head["Content-Length"])
        http, body = headers(data, start)
        revisit = head["WARC-Type"] == "revisit"
        payload = data[body:end]
        yield {
            "page_id": page_of(head["WARC-Record-ID"]),
            "payload_bytes": int(http["Content-Length"]) if revisit else len(payload),
            "payload_digest": head["WARC-Payload-Digest"][5:] if revisit else hashlib.sha1(payload).hexdigest(),
            "record_type": head["WARC-Type"],
            "refers_to": page_of(head["WARC-Refers-To"]) if revisit else None,
        }
        at = end + 4


def headers(data: bytes, at: int) -> tuple[dict[str, str], int]:
    """The named lines of a head that begins at ``at``, and where its body begins."""
    end = data.index(b"\r\n\r\n", at)
    lines = data[at:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + 4


def page_of(uri: str) -> int | None:
    number = uri[len("<urn:page:"):-1]
    return int(number) if number else None


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer of a seekable file: sizes of each frame, compressed and not."""
    table = b"".join(struct.pack("<II", *sizes) for sizes in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPED, len(table)) + table


def read_seek_table(bundle: pa.NativeFile) -> list[tuple[int, int]]:
    """Where each frame of a bundle begins and how many bytes it has, from the footer alone."""
    size = bundle.size()
    bundle.seek(size - 9)
    n, _, magic = struct.unpack("<IBI", bundle.read(9))
    if magic != SEEKABLE:
        raise ValueError("this file has no seek table")
    bundle.seek(size - 9 - 8 * n)
    sizes = [packed for packed, _ in struct.iter_unpack("<II", bundle.read(8 * n))]
    return [(sum_, packed) for sum_, packed in zip(running(sizes), sizes, strict=True)]


def running(sizes: list[int]) -> Iterator[int]:
    at = 0
    for size in sizes:
        yield at
        at += size


def write_bundles(pages: DataFrame, folder: str | None = None, least_bytes: int = 1000) -> DataFrame:
    """Write ``pages (page_id, url, html)`` as WARC bundles and return where each record is.

    Of pages with the same payload of at least ``least_bytes`` bytes, that
    with the largest id keeps it; the others are revisits that refer to it.
    Rows that repeat this id are responses all. Null payloads are empty; a
    page without an id has an empty one in its record, and never keeps a
    payload for others.

    Each task writes one bundle of independent frames with a seek table at
    its end. The index (``page_id, bundle, frame_at, frame_bytes, record_at,
    record_bytes``) is written last and names only bundles of tasks that
    ended well, so repeated tasks do no harm. ``folder``, a new one in the
    shared folder by default, must be one that all executors can write to.
    """
    folder = folder or fresh_path(pages.sparkSession, "bundles")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"))
    shared = pages.where(F.octet_length("html") >= least_bytes).groupBy(F.sha1(payload).alias("same")).agg(
        F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    shared = staged(shared, "shared-payloads")
    linked = hashed.join(small_broadcast(shared), F.col("digest") == F.col("same"), "left").select(
        "page_id", "url", "html", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name = f"part-{TaskContext.get().partitionId():05}-{TaskContext.get().taskAttemptId()}.warc.zst"
        pack, frames, at = zstandard.ZstdCompressor(level=3).compress, [], 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for pages_, records in framed(batches, date):
                frame = pack(b"".join(records))
                out.write(frame)
                sizes = [len(x) for x in records]
                frames.append((len(frame), sum(sizes)))
                yield pa.RecordBatch.from_pydict({
                    "page_id": pa.array(pages_, pa.int64()), "bundle": [f"{folder}/{name}"] * len(sizes),
                    "frame_at": [at] * len(sizes), "frame_bytes": [len(frame)] * len(sizes),
                    "record_at": list(running(sizes)), "record_bytes": sizes})
                at += len(frame)
            out.write(seek_table(frames))

    return staged(linked.mapInArrow(write, INDEX), "bundle-index")


def framed(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[tuple[list, list[bytes]]]:
    """The ids and records of one frame after the other."""
    ids, records, size = [], [], 0
    for batch in batches:
        for row in range(len(batch)):
            page = {name: batch[name][row].as_py() for name in batch.schema.names}
            ids.append(page["page_id"])
            records.append(record(page, date))
            size += len(records[-1])
            if size >= FRAME_BYTES:
                yield ids, records
                ids, records, size = [], [], 0
    if records:
        yield ids, records


def read_bundles(index: DataFrame) -> DataFrame:
    """Read the records that ``write_bundles`` indexed back from their files, frame by frame.

    Returns ``page_id, payload_bytes, payload_digest, record_type,
    refers_to``. Digests of responses are those of the bytes that were read.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for frame in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    list(parse(unpack(fetch(frame["bundle"], frame["frame_at"], frame["frame_bytes"])))), schema=kind)

    kind = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                      ("record_type", pa.string()), ("refers_to", pa.int64())])
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frames = index.select("bundle", "frame_at", "frame_bytes").distinct().repartition(tasks, "bundle", "frame_at")
    return frames.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                   "refers_to long")


def fetch(bundle: str, at: int, size: int) -> bytes:
    """Some bytes of a file in any store that Arrow can open."""
    store, path = fs.FileSystem.from_uri(bundle)
    with store.open_input_file(path) as file:
        return file.read_at(size, at)


def read_record(place: dict) -> bytes:
    """One record, from its row in the index; only its frame is read."""
    frame = zstandard.ZstdDecompressor().decompress(fetch(place["bundle"], place["frame_at"], place["frame_bytes"]))
    return frame[place["record_at"]:place["record_at"] + place["record_bytes"]]
