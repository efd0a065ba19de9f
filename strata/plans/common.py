"""Small helpers shared by the jobs: write-then-read-back of reports and layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources.files import CSV_OPTIONS, csv_sink, parquet_sink


def write_csv_report(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the CSV report at ``path`` with ``df`` and return the rows unchanged.

    CSV cannot tell an empty text from a missing one, and a line break in a label splits its
    line for simple readers. So the rows are kept and returned as Parquet in the folder
    ``<path>-rows`` beside the report.
    """
    stored = write_parquet_table(spark, df, f"{path}-rows")
    csv_sink(stored, path)
    return stored


def read_csv_report(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV report written by ``csv_sink`` under its schema."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def write_parquet_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return it as stored."""
    parquet_sink(df, path)
    return spark.read.schema(df.schema).parquet(path)
