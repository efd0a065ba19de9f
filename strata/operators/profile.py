"""Table profiles as result tables: per-column types and missing counts, date ranges and
per-file header summaries. Each profile is one aggregate pass over the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: ``column_no`` (from 1), ``column_name``, ``column_type`` (Spark
    SQL type name), ``null_count`` (nulls, plus NaN in float columns), ``row_count`` and
    ``column_count``.

    All missing-value counts come from one aggregate; the one-row result is reshaped
    into rows with ``inline``.
    """
    fields = df.schema.fields
    counts = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        miss = (c.isNull() | F.isnan(c)) if isinstance(f.dataType, (DoubleType, FloatType)) else c.isNull()
        counts.append(F.count_if(miss).alias(f"m{i}"))
    agg = df.agg(F.count(F.lit(1)).alias("rows"), *counts)
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("column_no"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("column_type"),
                F.col(f"m{i}").alias("null_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return agg.select(F.inline(entries), F.col("rows").alias("row_count")).withColumn(
        "column_count", F.lit(len(fields))
    )


def profile_date_range(df: DataFrame, column: str) -> DataFrame:
    """One row: row count, column count, earliest and latest ``column`` (nulls when empty)."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(column).alias("earliest"),
        F.max(column).alias("latest"),
    ).withColumn("column_count", F.lit(len(df.columns)))
