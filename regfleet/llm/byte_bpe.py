"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file."""

from __future__ import annotations

import base64
import re
import struct
from functools import cache

import numpy as np
import regex
import sentencepiece
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField

from regfleet.llm.common import add_column, packed, texts, unpacked

#: Where a text is split before its parts are encoded; the pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer parts of texts are rare and are not remembered, which bounds the memory that the others take.
LONGEST = 64

#: Each byte is written as the character with this much added to its number, none of which means anything to the model.
SHIFT = 0x100
AS_CHARACTERS = str.maketrans({byte: byte + SHIFT for byte in range(256)})


def ranked_tokens(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 and rank a line), in the order of their ranks, which start at 0."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[rank] for rank in range(len(ranks))]


def as_characters(part: bytes) -> str:
    return part.decode("latin-1").translate(AS_CHARACTERS)


def field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol-buffer message."""
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def varint(n: int) -> bytes:
    return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)


def model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model whose piece ids are the ranks.

    BPE joins the neighbours whose joint piece scores highest, so a score of
    minus the rank joins the lowest rank first. Nothing is normalised. The
    piece for unknown characters comes last and is never needed.
    """
    pieces = [field(1, as_characters(token).encode()) + field(2, -float(rank)) for rank, token in enumerate(tokens)]
    pieces.append(field(1, b"<unk>") + field(3, 2))
    trainer = field(3, 2) + field(4, len(pieces)) + field(40, len(tokens))
    normaliser = field(1, b"identity") + field(3, 0) + field(4, 0) + field(5, 0)
    return b"".join(field(1, piece) for piece in pieces) + field(2, trainer) + field(3, normaliser)


def late_letters() -> str:
    """Ranges of the characters that ``regex`` takes for letters or digits, but the splitter that the ranks belong to does not.

    Their tables are of different Unicode versions.
    """
    letter, single = r"[\p{L}\p{N}]", {bytes([byte]): byte for byte in range(256)}
    everything = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    splitter = tiktoken.Encoding("letters", pat_str=letter, mergeable_ranks=single, special_tokens={})
    known = set(bytes(splitter.encode_ordinary(everything)).decode())
    late = np.array([ord(c) for c in regex.findall(letter, everything) if c not in known], np.int64)
    runs = np.split(late, np.flatnonzero(np.diff(late) > 1) + 1)
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs if len(run))


class Codec:
    """Encodes texts to ids and back; remembers the ids of frequent parts."""

    def __init__(self, path: str, most: int = 200_000) -> None:
        self.tokens = ranked_tokens(path)
        self.ids = {token: [rank] for rank, token in enumerate(self.tokens)}
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model(self.tokens))
        self.split, self.known, self.most = regex.compile(SPLIT), {}, most
        late = late_letters()
        self.late = re.compile(f"[{late}]" if late else r"(?!)")

    def parts(self, text: str) -> list[str]:
        """The matches of the split pattern; late letters are split as signs are."""
        if text.isascii() or not self.late.search(text):
            return self.split.findall(text)
        as_signs = self.late.sub("\N{REPLACEMENT CHARACTER}", text)
        return [text[match.start():match.end()] for match in self.split.finditer(as_signs)]

    def encode(self, text: str) -> np.ndarray:
        parts = self.parts(text)
        new = list(set(parts).difference(self.known))
        if len(self.known) + len(new) > self.most:
            self.known.clear()
            new = list(set(parts))
        if new:
            raw = [part.encode() for part in new]
            ids = self.processor.encode([as_characters(part) for part in raw], num_threads=1)
            self.known.update((part, np.array(self.ids.get(whole, pieces), np.int32).tobytes())
                              for part, whole, pieces in zip(new, raw, ids, strict=True))
        ids = np.frombuffer(b"".join(map(self.known.__getitem__, parts)), np.int32)
        for part in new:
            if len(part) > LONGEST:
                del self.known[part]
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@cache
def codec(name: str) -> Codec:
    """One codec a Python worker, from a file that Spark sent to the executors."""
    return Codec(SparkFiles.get(name))


def shipped(docs: DataFrame, ranks: str) -> str:
    """Send the rank file to every executor, so that only this process has to reach its path."""
    docs.sparkSession.sparkContext.addFile(ranks)
    return ranks.rstrip("/").rpartition("/")[2]


def encode(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """Add ``token_ids``: the ids of each whole text, without special tokens; it replaces a column of that name.

    Each match of the split pattern is encoded by itself. Null is encoded as
    the empty text, which has no ids.
    """
    name = shipped(docs, ranks)
    return unpacked(add_column(packed(docs), StructField("token_ids", ArrayType(IntegerType())), lambda rows: [
        codec(name).encode(t) for t in texts(rows, text)]), token_ids=F.col("token_ids"))


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add ``decoded``: the bytes that ``token_ids`` stand for; it replaces a column of that name. Null has none."""
    name = shipped(encoded, ranks)
    return unpacked(add_column(packed(encoded), StructField("decoded", BinaryType()), lambda rows: [
        codec(name).decode(ids.values.to_numpy()) if ids.is_valid else b"" for ids in rows.field("token_ids")]), decoded=F.col("decoded"))
