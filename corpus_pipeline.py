"""From raw documents to token ids for training.

The stages run in order, each on everything the one before it kept: toxic documents go, then
documents of poor quality, then all but one of each group of near duplicates; what is left is
mixed to the target weights of its sources and encoded. Every stage's result is written as
Parquet and read again, so a lost executor or a failed stage never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm.mixing import mix_sources
from strata.llm.near_duplicates import keep_one_of_each
from strata.llm.quality import keep_good
from strata.llm.sentence_pieces import encode_documents
from strata.llm.toxicity import keep_harmless
from strata.sources.workspace import new_run_dir

# Name and function of each stage; a function takes (spark, docs, tables_dir).
STAGES = [
    ("toxicity", keep_harmless),
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("source mix", mix_sources),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the table ``documents`` of a folder; returns the encoded documents."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
