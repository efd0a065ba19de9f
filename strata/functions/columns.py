"""Null, NaN and label helpers shared by the operators.

Raw measures arrive as doubles where NaN means "missing". Spark treats NaN as a
value (``NaN > 5`` is true and ``coalesce`` keeps it), so every job first turns
NaN into null and from then on only has to reason about null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Characters that count as surrounding white space when a label is normalised.
_EDGE_SPACE = r"^\s+|\s+$"


def nan_to_null(c: Column | str) -> Column:
    """The column with NaN replaced by null (null stays null)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def is_missing(c: Column | str, floating: bool = True) -> Column:
    """True where the value is null, or NaN for floating columns."""
    col = F.col(c) if isinstance(c, str) else c
    return (col.isNull() | F.isnan(col)) if floating else col.isNull()


def float_columns(df: DataFrame) -> list[str]:
    """Names of the float and double columns of ``df``, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]


def without_nan(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN by null in the given (default: all floating) columns, in one projection."""
    names = float_columns(df) if columns is None else columns
    if not names:
        return df
    return df.withColumns({n: nan_to_null(n).cast(df.schema[n].dataType) for n in names})


def normalized_label(c: Column | str) -> Column:
    """Label text trimmed of surrounding white space and lower-cased (' DEBIT' -> 'debit')."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, _EDGE_SPACE, ""))
