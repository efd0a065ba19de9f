"""The corpus pipeline keeps every column that came in, whatever its name."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Names that the stages use inside.
EXTRA = ["n", "score", "predicted", "round", "words", "others", "size", "component"]


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    docs.select(*[F.concat(F.lit(c), "doc_id").alias(c) for c in EXTRA], *docs.columns).write.parquet(f"{folder}/documents.parquet")
    os.symlink(f"{tables}/labels.parquet", f"{folder}/labels.parquet")
    return str(folder)


def test_stages_keep_columns_of_any_name(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    count = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == docs.columns, name
        assert kept.where(" or ".join(f"{c} <> concat('{c}', doc_id)" for c in EXTRA)).isEmpty(), name
        assert kept.select("doc_id").distinct().count() <= count and not kept.isEmpty()
        docs = kept


def test_pipeline_encodes_what_the_stages_keep(spark, folder):
    ids = corpus_pipeline.run(spark, folder)
    assert ids.where("not agrees or not restored").isEmpty() and not ids.isEmpty()
