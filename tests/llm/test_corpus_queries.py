"""The corpus jobs over a folder of tables."""

import zlib

from regfleet.llm import queries, sharding


def test_whole_documents_are_sharded(spark, small, monkeypatch):
    moved = []
    shard_rows = sharding.shard_rows
    monkeypatch.setattr(sharding, "shard_rows", lambda rows, n: moved.append(shard_rows(rows, n)) or moved[0])
    digests = {r.doc_id: (r.shard, r.slot, r.size, r.text_crc32) for r in queries.shard_documents(spark, small).collect()}
    docs = spark.read.parquet(f"{small}/documents.parquet")
    assert set(docs.columns) < set(moved[0].columns)
    assert digests == {r.doc_id: (r.shard, r.slot, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode()))
                       for r in moved[0].collect()}
    assert len(digests) == docs.count()


def test_mixed_documents_keep_their_text(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    mixed = queries.mix_documents(spark, small)
    assert mixed.columns == [*docs.columns, "turn", "place"]
    assert sorted(mixed.select("doc_id", "text").collect()) == sorted(docs.select("doc_id", "text").collect())
