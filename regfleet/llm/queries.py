"""The corpus operators as jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regfleet.llm import (
    byte_bpe,
    exact_dedup,
    fill_in_middle,
    fingerprints,
    language,
    mixing,
    near_duplicates,
    privacy,
    quality,
    sharding,
    target_sampling,
    url_filter,
    warc,
)
from regfleet.llm.common import read


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, uniformly shuffled."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shard_rows(read(spark, folder, "documents"), 16).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        "shard", "slot", F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard"))


def select_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are drawn as text like that of the documents labelled good."""
    good = read(spark, folder, "labels").where("quality = 1")
    drawn = quality.resample(read(spark, folder, "documents").select("doc_id", "text"), good)
    return drawn.drop("text")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of those with the same text but for white space."""
    return exact_dedup.copy_groups(read(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    groups = near_duplicates.near_groups(read(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their turns in a mix of all sources, large ones held back."""
    return mixing.mix_sources(read(spark, folder, "documents"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    both = byte_bpe.decode(byte_bpe.encode(read(spark, folder, "documents").select("doc_id", "text"), ranks), ranks)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return both.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


#: Sections of the crawl that are wanted and unwanted.
URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and the rule that says so."""
    return url_filter.judge_urls(read(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by a model that has not seen a quarter of the documents."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(~language.held_out("doc_id")))
    named = language.identify(docs.select("doc_id", "text"), model)
    return named.select("doc_id", language.held_out("doc_id").alias("held_out"), "lang_pred", "score")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and its likeness to a half-edited text and to the next document."""
    return fingerprints.compare_with_edits(read(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC bundles, and what is read back from these."""
    return warc.read_bundles(warc.write_bundles(read(spark, folder, "pages")))


def rearrange_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut and rearranged for filling in the middle, with digests of the result and of the text got back."""
    cut = fill_in_middle.rearrange(read(spark, folder, "documents").select("doc_id", "text"))
    text = fill_in_middle.restored(F.col("form"), F.col("output"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                      F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                      F.sha2(text.cast("binary"), 256).alias("restored_sha256"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data or terms that disclose it, and a digest of the text without these."""
    found = privacy.sanitize(read(spark, folder, "documents").select("doc_id", "text"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, privacy.PATTERNS),
                        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != privacy.TERM)), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"), F.sha2("clean_text", 256).alias("clean_sha256"))


def draw_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn in proportion to how much their words are like those of the benchmark."""
    drawn = target_sampling.resample(read(spark, folder, "documents").select("doc_id", "text"),
                                     read(spark, folder, "benchmark"))
    return drawn.drop("text")
