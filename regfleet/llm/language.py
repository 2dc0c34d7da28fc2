"""Language identification: the family first, then the language within it."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StringType, StructField, StructType

from regfleet.llm.common import add_column, packed, texts, unpacked

#: Families of the languages that are common on the web; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk"),
    "indo-aryan": ("hi", "bn", "ur", "mr"),
}

UNKNOWN = "und"
BUCKETS = 1 << 12
CHUNK = 1 << 22

#: Bytes as they count: ASCII letters in lower case, bytes of other letters as they are, all else as a space.
LETTERS = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalpha() else 32 for b in range(128)]
                   + list(range(128, 256)), np.uint32)


def profile(text: str) -> np.ndarray:
    """The square roots of the shares of hashed runs of three bytes; the vector has length one."""
    data = np.frombuffer(f" {text} ".encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(BUCKETS)
    for begin in range(0, len(data), CHUNK):
        x = LETTERS[data[begin:begin + CHUNK + 2]]
        grams = (x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(2654435761)
        counts += np.bincount(grams >> 20, minlength=BUCKETS)
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights (the last one is the offset) of a linear support vector machine with squared hinge loss.

    Accelerated gradient descent; both classes weigh the same in total.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        following = ahead - (penalty * ahead - 2 * ((share * y * slack) @ x)) / (penalty + 4)
        ahead, w = following + step / (step + 3) * (following - w), following
    return w


class Model:
    """One machine for each family against the rest, and one for each pair of languages within a family."""

    def __init__(self, x: np.ndarray, languages: np.ndarray, families: dict[str, tuple[str, ...]]) -> None:
        family_of = {language: family for family, members in families.items() for language in members}
        self.members: dict[str, list[str]] = {}
        for language in sorted(set(languages)):
            self.members.setdefault(family_of.get(language, language), []).append(language)
        family = np.array([family_of.get(language, language) for language in languages])
        self.family = {name: fit_svm(x, family == name) for name in self.members} if len(self.members) > 1 else {}
        self.pairs = {}
        for members in self.members.values():
            for a, b in combinations(members, 2):
                among = (languages == a) | (languages == b)
                self.pairs[a, b] = fit_svm(x[among], languages[among] == a)

    def predict(self, text: str) -> tuple[str, float]:
        if not self.members or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        x = np.append(profile(text), np.float32(1))
        margins = {name: float(x @ w) for name, w in self.family.items()}
        family = max(margins, key=margins.get) if margins else next(iter(self.members))
        score = sure(margins[family]) if margins else 1.0
        wins = {language: [] for language in self.members[family]}
        for a, b in combinations(self.members[family], 2):
            margin = float(x @ self.pairs[a, b])
            wins[a].append(margin)
            wins[b].append(-margin)
        best = max(wins, key=lambda language: (sum(m > 0 for m in wins[language]), sum(wins[language])))
        return best, score * min(map(sure, wins[best]), default=1.0)


def sure(margin: float) -> float:
    """A margin as a number from 0 to 1."""
    return float(1 / (1 + np.exp(-4 * np.clip(margin, -20, 20))))


def train(labelled: DataFrame, families: dict[str, tuple[str, ...]] | None = None, most_rows: int = 4000,
          seed: int = 7) -> Model:
    """Fit a model to rows ``doc_id, text, lang`` whose language is known.

    About ``most_rows`` texts, as many of each language as there are, picked
    by hash, come to the driver as vectors of fixed length.
    """
    known = labelled.where("lang is not null and text is not null")
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return Model(np.zeros((0, BUCKETS), np.float32), np.array([], str), {})
    chance = F.xxhash64(F.lit(seed), "doc_id", "text") / F.lit(2.0**64) + 0.5
    share = F.element_at(F.create_map(*[F.lit(v) for lang, n in counts.items()
                                        for v in (lang, most_rows / len(counts) / n)]), F.col("lang"))
    picked = add_column(packed(known.where(chance < share)), StructField("x", ArrayType(FloatType())),
                        lambda rows: [profile(text) for text in texts(rows)])
    table = picked.select("row.lang", "x").toArrow().combine_chunks()
    x = np.concatenate([chunk.flatten().to_numpy() for chunk in table["x"].chunks]).reshape(-1, BUCKETS)
    return Model(x, np.array(table["lang"].to_pylist()), FAMILIES if families is None else families)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for each whole ``text``; they replace columns of those names.

    The language is ``und``, with score 0, where the text is null or has no
    letter, or where the model was fitted to no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])
    named = add_column(packed(docs), StructField("found", kind), lambda rows: [
        dict(zip(("lang", "score"), shared.value.predict(text), strict=True)) for text in texts(rows)])
    return unpacked(named, lang_pred=F.col("found.lang"), score=F.col("found.score"))


def held_out(doc_id: str) -> Column:
    """A quarter of the documents, by id, that training leaves out so that accuracy can be measured."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 4 == 2
