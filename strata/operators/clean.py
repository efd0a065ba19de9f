"""Deduplication and missing-value handling.

Statistics used for imputation (mean, median) stay inside the plan as scalar
subqueries: Spark computes them once with a partial aggregation and injects the one
value into the projection, so no row ever travels to the driver and no join is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, NumericType, ShortType

from strata.operators.quantiles import exact_median

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Drop rows equal in every column, keeping one; nulls compare equal.

    A hash aggregate with map-side combine: a group of copies collapses inside each
    task before the shuffle, so even a very hot group of copies moves one row per task.
    """
    return df.distinct()


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the first row per key in ascending ``order_by`` order (nulls first).

    Remaining columns break ties, so the kept row is fully determined. Expressed as a
    ``min`` over a struct so Spark combines partial results before the shuffle: a key
    holding a third of the table never has to fit into one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    ordered = F.struct(*[F.col(c) for c in list(order_by) + rest])
    first = df.groupBy(*keys).agg(F.min(ordered).alias("_first"))
    return first.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in list(order_by) + rest]).select(
        *df.columns
    )


def latest_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the last row per key in ascending ``order_by`` order (the latest snapshot)."""
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    ordered = F.struct(*[F.col(c) for c in list(order_by) + rest])
    last = df.groupBy(*keys).agg(F.max(ordered).alias("_last"))
    return last.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in list(order_by) + rest]).select(
        *df.columns
    )


def _fill_value(df: DataFrame, column: str, value) -> Column:
    """``coalesce(column, value)``; an integral column widens to double for a fractional fill."""
    dtype = df.schema[column].dataType
    if isinstance(value, Column):
        return F.coalesce(F.col(column), value)
    if isinstance(dtype, _INTEGRAL) and isinstance(value, float) and not value.is_integer():
        return F.coalesce(F.col(column).cast("double"), F.lit(value))
    if isinstance(dtype, NumericType):
        return F.coalesce(F.col(column), F.lit(value).cast(dtype))
    return F.coalesce(F.col(column), F.lit(value))


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls with a constant per column, in one projection.

    Every named column must exist. A fractional fill widens an integral column to double
    instead of truncating the fill value.
    """
    missing = [c for c in values if c not in df.columns]
    if missing:
        raise KeyError(f"no such columns: {missing}")
    return df.withColumns({c: _fill_value(df, c, v) for c, v in values.items()})


def fill_if_present(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Like ``fill_constants`` but only for columns that exist; absent ones are not added."""
    return fill_constants(df, {c: v for c, v in values.items() if c in df.columns})


def impute_mean(df: DataFrame, column: str) -> DataFrame:
    """Fill nulls with the table-wide mean of present values, keeping its fraction.

    An all-null column stays null. The mean is a scalar subquery of the same input.
    """
    mean = df.agg(F.avg(column)).scalar()
    return df.withColumn(column, F.coalesce(F.col(column).cast("double"), mean))


def impute_mean_typed(df: DataFrame, column: str) -> DataFrame:
    """Mean fill that keeps the column's type: an integral column gets the truncated mean."""
    dtype = df.schema[column].dataType
    mean = df.agg(F.avg(column).cast(dtype)).scalar()
    return df.withColumn(column, F.coalesce(F.col(column), mean))


def impute_median(df: DataFrame, column: str, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Fill nulls with the median of present values.

    Exact by default (the middle pair of an even count is averaged), spread over value
    ranges by ``exact_median``. With ``approximate=True`` a percentile sketch of bounded
    size is used instead, whose rank error is at most ``1/accuracy``.
    """
    if approximate:
        median = df.agg(F.percentile_approx(column, 0.5, accuracy).cast("double")).scalar()
    else:
        median = exact_median(df, [], column, "m", "n").select("m").scalar()
    return df.withColumn(column, F.coalesce(F.col(column).cast("double"), median))


def impute(df: DataFrame, column: str, strategy: str = "mean") -> DataFrame:
    """Fill nulls in ``column`` by 'mean' or 'median'."""
    if strategy == "mean":
        return impute_mean(df, column)
    if strategy == "median":
        return impute_median(df, column)
    raise ValueError(f"unknown imputation strategy {strategy!r}")


def split_repeats(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into one representative per group of equal rows and the extra copies.

    Returns ``(firsts, repeats)``: ``firsts`` has one row per distinct row, ``repeats``
    one row per copy beyond the first. Copies are first counted per input task, so a
    group of copies holding a third of the table is spread over as many buckets as
    there are input tasks; the bucket that keeps the representative is chosen among
    those few rows per group, and each bucket re-emits at most its own task's copies.
    """
    cols = df.columns
    counted = df.groupBy(*cols, F.spark_partition_id().alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    first_part = F.min("_part").over(Window.partitionBy(*cols))
    buckets = counted.withColumn("_first_part", first_part)
    keeps_first = F.col("_part") == F.col("_first_part")
    firsts = buckets.filter(keeps_first).select(*cols)
    extra = F.col("_n") - F.when(keeps_first, 1).otherwise(0)
    repeats = (
        buckets.withColumn("_extra", extra)
        .filter(F.col("_extra") > 0)
        .select(*cols, F.explode(F.sequence(F.lit(1), F.col("_extra").cast("int"))).alias("_copy"))
        .drop("_copy")
    )
    return firsts, repeats
