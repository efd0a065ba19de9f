"""Grouped and whole-table aggregates.

All of them are single ``groupBy().agg()`` passes, so Spark combines partial results in
each task before shuffling: a key holding a third of the rows still ships one partial
row per task. SQL null semantics apply by default; ``drop_null_keys`` and
``empty_sum`` reproduce the behaviour of frame libraries that drop null group keys and
sum an all-missing group to 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.quantiles import exact_median


def _keys_filtered(df: DataFrame, keys: Sequence[str], drop_null_keys: bool) -> DataFrame:
    if not drop_null_keys:
        return df
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df.filter(cond) if cond is not None else df


def group_sum(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    out: str | None = None,
    drop_null_keys: bool = False,
    empty_sum: float | int | None = None,
) -> DataFrame:
    """Sum of ``column`` per key; ``empty_sum`` replaces the null sum of an all-null group."""
    total = F.sum(column)
    if empty_sum is not None:
        total = F.coalesce(total, F.lit(empty_sum).cast(df.schema[column].dataType))
    return _keys_filtered(df, keys, drop_null_keys).groupBy(*keys).agg(total.alias(out or column))


def group_count(
    df: DataFrame, keys: Sequence[str], column: str, out: str, drop_null_keys: bool = False
) -> DataFrame:
    """Count of non-null ``column`` values per key; repeated values count each time."""
    return _keys_filtered(df, keys, drop_null_keys).groupBy(*keys).agg(F.count(column).alias(out))


def group_mean(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], drop_null_keys: bool = False,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Mean of one or more measures per key (nulls ignored)."""
    names = list(names) if names is not None else list(columns)
    return _keys_filtered(df, keys, drop_null_keys).groupBy(*keys).agg(
        *[F.avg(c).alias(n) for c, n in zip(columns, names)]
    )


def group_metrics(
    df: DataFrame, keys: Sequence[str], metrics: Mapping[str, Column], drop_null_keys: bool = False
) -> DataFrame:
    """Several named aggregates per key in one pass; empty input keeps the output columns."""
    return _keys_filtered(df, keys, drop_null_keys).groupBy(*keys).agg(
        *[m.alias(name) for name, m in metrics.items()]
    )


def group_count_if(df: DataFrame, keys: Sequence[str], cond: Column, out: str) -> DataFrame:
    """Number of rows per key for which ``cond`` holds (0 when none do)."""
    return df.groupBy(*keys).agg(F.count_if(F.coalesce(cond, F.lit(False))).alias(out))


def global_stats(df: DataFrame, column: str, prefix: str = "") -> DataFrame:
    """One row: count of all rows and of present values, mean, exact median, min and max.

    The median comes from ``exact_median`` (spread over value ranges) as a scalar subquery
    of the same input; it is null when no value is present.
    """
    c = F.col(column)
    median = exact_median(df, [], column, "m", "n").select("m").scalar()
    return df.agg(
        F.count(F.lit(1)).alias(f"{prefix}rows"),
        F.count(c).alias(f"{prefix}present"),
        F.avg(c).alias(f"{prefix}mean"),
        F.min(c).alias(f"{prefix}min"),
        F.max(c).alias(f"{prefix}max"),
    ).select(
        f"{prefix}rows", f"{prefix}present", f"{prefix}mean", median.alias(f"{prefix}median"),
        f"{prefix}min", f"{prefix}max",
    )


def group_median(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    out: str,
    count_out: str,
    approximate: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """Median of present values per key, and how many values were used.

    Exact by default (the middle pair averaged), computed by ``exact_median`` so that no
    group's values have to fit into one task. ``approximate=True`` uses a fixed-size
    quantile sketch with rank error at most ``1/accuracy``: one pass, constant memory per
    group. Groups without any present value are left out.
    """
    if not approximate:
        return exact_median(df, keys, column, out, count_out)
    stat = F.percentile_approx(column, 0.5, accuracy)
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(*keys)
        .agg(stat.cast("double").alias(out), F.count(column).alias(count_out))
    )


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank_no") -> DataFrame:
    """The first ``n`` rows in ``order`` (which must be total), numbered 1..n in ``rank_col``.

    Spark keeps a top-``n`` heap per task and merges them, so only ``n`` rows per task
    move; the numbering window runs over those ``n`` rows only.
    """
    best = df.orderBy(*order).limit(n)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), "*")
