"""From raw documents to token ids: select, deduplicate, mix and encode a training corpus.

``run(spark, folder)`` applies ``STAGES`` to the table ``documents`` one after
the other. What each stage keeps is written to the shared folder and read
again by the next, so a failure costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regfleet.llm import byte_bpe, exact_dedup, mixing, near_duplicates, quality
from regfleet.llm.common import read, staged


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that are drawn as text like that of the documents labelled good."""
    good = read(spark, folder, "labels").where("quality = 1")
    # resampling adds columns; other names for the documents' own ones keep these as they are
    own = docs.toDF(*[c if c in ("doc_id", "text") else f"own{i}" for i, c in enumerate(docs.columns)])
    return quality.resample(own, good).where("kept").select(own.columns).toDF(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of the documents with the same text but for white space."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are at most three bits apart."""
    return near_duplicates.drop_near_duplicates(docs, shingle=3, bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in the order of the mix, by ``turn`` and ``place``: every part file holds a run of it."""
    return mixing.mix_sources(docs).orderBy("turn", "place")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, by the ranks in the folder that TOKENIZER_DIR names.

    Files are not read in the order of their names, so the documents are put
    in the order of the mix again, and keep their ``turn`` and ``place``.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.encode(docs.orderBy("turn", "place"), ranks).select(
        "doc_id", "lang", "source", "turn", "place", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality", select_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
