"""The stages of the corpus pipeline, on small made-up documents."""

import glob

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from regfleet.llm import mixing


@pytest.fixture
def many_files(spark):
    """Small tables are written as several part files, as large ones are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_encoded_documents_keep_the_order_of_the_mix(spark, many_files, tmp_path):
    docs = spark.range(400).select(
        F.col("id").alias("doc_id"), F.expr("repeat(concat('word ', id, ' '), cast(1 + id % 37 as int))").alias("text"),
        F.lit("en").alias("lang"), F.when(F.col("id") % 5 == 0, "small").otherwise("large").alias("source"))
    order = [r.doc_id for r in mixing.mix_sources(docs).orderBy("turn", "place").collect()]
    stages = dict(corpus_pipeline.STAGES)
    for stage in ("mix", "encode"):
        stages[stage](spark, docs, "").write.parquet(str(tmp_path / stage))
        docs = spark.read.parquet(str(tmp_path / stage))
    files = sorted(glob.glob(str(tmp_path / "encode" / "part-*")))
    assert len(files) > 1
    assert [r.doc_id for f in files for r in spark.read.parquet(f).collect()] == order
    assert [r.doc_id for r in docs.orderBy("turn", "place").collect()] == order


COLUMNS = "doc_id long, text string, lang string, source string, kept string, component_id string"


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Made-up documents: prose, a null, blanks, an exact and a near copy, a repeated row, and columns of clashing names."""
    words = "the of and to in is that it was for on are with as his they at be this from".split()
    prose = [" ".join(words[(i * 7 + j * (i + 3)) % 20] for j in range(200)) for i in range(12)]
    texts = [*prose, None, "", " \n", prose[0].replace(" ", "  "), prose[1] + " indeed", "x" * 100_000]
    rows = [(i, text, "en", None if i == 3 else "a", "k", "c") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], COLUMNS).cache()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("labels"))
    spark.createDataFrame([(i, 1, 0) for i in range(10)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("stage, ids", [
    ("quality", None),
    # of texts that differ in white space only, the longest stays
    ("exact copies", [*range(1, 12), 14, 15, 16, 17]),
    # rows with the same id stay together
    ("near copies", [0, 1, 2, 3, 4, 5, 5, 6, 7, 8, 9, 10, 11, 12, 17]),
])
def test_selecting_stages_keep_whole_rows(spark, odd_documents, folder, stage, ids):
    select = dict(corpus_pipeline.STAGES)[stage]
    kept = select(spark, odd_documents, folder)
    assert kept.dtypes == odd_documents.dtypes
    assert kept.exceptAll(odd_documents).count() == 0
    assert ids is None or sorted(r.doc_id for r in kept.collect()) == ids
    assert select(spark, odd_documents.limit(0), folder).count() == 0
