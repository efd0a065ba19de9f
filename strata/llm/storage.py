"""Cutting a plan at a table in the shared folder, so that lost executors cost no rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.combine import maybe_broadcast
from strata.sources.workspace import shared_root


def settle(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Use it for narrow tables that several later steps read. Files go when Spark's own
    checkpoint cleaning removes them.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def one_row_per_id(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with a single row, the one of smallest text, for each id that repeats.

    Rows with a null id all stay. Where no id repeats, which one narrow aggregate tells,
    the table is returned as it is.
    """
    repeated = settle(docs.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key))
    if repeated.isEmpty():
        return docs
    repeated = maybe_broadcast(repeated)
    whole = F.struct(*docs.columns)
    first = docs.join(repeated, key, "left_semi").groupBy(key).agg(F.min_by(whole, F.coalesce("text", F.lit(""))).alias("row"))
    return docs.join(repeated, key, "left_anti").select(*docs.columns).unionByName(first.select("row.*"))


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used`` of ``docs`` and one with all others, so that names added to the table
    clash with none of them. ``brought_back`` undoes it."""
    others = [c for c in docs.columns if c not in used]
    return docs.select(*[c for c in used if c in docs.columns], F.struct(F.lit(True).alias("_"), *others).alias("others"))


def brought_back(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The table ``columns`` from what ``set_aside`` made, in their order."""
    others = docs.schema["others"].dataType.names[1:]
    return docs.select(*[F.col("others").getField(c).alias(c) if c in others else F.col(c) for c in columns])
