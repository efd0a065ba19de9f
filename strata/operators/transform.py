"""Row filters, derived columns, flags and ordered rule classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_positive(df: DataFrame, column: str, flag: str | None = None) -> DataFrame:
    """Keep rows whose value is strictly above 0; nulls drop.

    With ``flag`` all rows stay, and that boolean column tells which ones pass.
    """
    positive = F.col(column) > 0
    return df.withColumn(flag, F.coalesce(positive, F.lit(False))) if flag else df.filter(positive)


def derive_product(df: DataFrame, a: str, b: str, out: str) -> DataFrame:
    """Add ``out = a * b``."""
    return df.withColumn(out, F.col(a) * F.col(b))


def flag_threshold(df: DataFrame, column: str, threshold: float, out: str) -> DataFrame:
    """Add a boolean that is true when the value is strictly above ``threshold``.

    A missing value gives false, never null.
    """
    return df.withColumn(out, F.coalesce(F.col(column) > F.lit(threshold), F.lit(False)))


def classify_rules(
    df: DataFrame, rules: Sequence[tuple[Column, str]], default: str, out: str
) -> DataFrame:
    """Label each row with the first rule whose condition holds, else ``default``.

    A rule whose condition is null (a null input) does not match.
    """
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(out, expr)
