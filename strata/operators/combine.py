"""Joins to dimensions and unions.

A dimension is broadcast only after its size has been measured: one small aggregate
job sums its row count and string bytes, and the broadcast hint is given only when
that stays under the limit. Beyond the limit the join is left to Spark, which plans a
shuffle join and, with adaptive execution, still switches to a broadcast at run time
when the shuffled side turns out small, and splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    FloatType,
    IntegerType,
    MapType,
    ShortType,
    StringType,
    StructType,
)

from strata.sources.files import union_schemas

# Default ceiling for an explicit broadcast: well under executor memory, per copy.
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def _fixed_width(dtype) -> int:
    if isinstance(dtype, (BooleanType, ByteType)):
        return 1
    if isinstance(dtype, ShortType):
        return 2
    if isinstance(dtype, (IntegerType, FloatType, DateType)):
        return 4
    return 8


def _value_bytes(value: Column, dtype: DataType) -> Column:
    """Bytes that one value takes; text, arrays and maps by their real length."""
    if isinstance(dtype, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 8
    if isinstance(dtype, MapType):
        keys = _value_bytes(F.map_keys(value), ArrayType(dtype.keyType))
        return keys + _value_bytes(F.map_values(value), ArrayType(dtype.valueType))
    if isinstance(dtype, ArrayType):
        if isinstance(dtype.elementType, (StringType, BinaryType, ArrayType, MapType, StructType)):
            sizes = F.transform(value, lambda v: _value_bytes(v, dtype.elementType).cast("long"))
            return F.coalesce(F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0)) + 16
        return F.coalesce(F.size(value), F.lit(0)) * _fixed_width(dtype.elementType) + 16
    if isinstance(dtype, StructType):
        return sum((_value_bytes(value.getField(f.name), f.dataType) for f in dtype.fields), F.lit(16))
    return F.lit(_fixed_width(dtype) + 8)


def estimated_bytes(df: DataFrame) -> int:
    """Measured in-memory size of ``df``, the real length of text and arrays included."""
    row_bytes = sum((_value_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields), F.lit(16))
    return int(df.agg(F.sum(row_bytes.cast("long"))).first()[0] or 0)


def maybe_broadcast(dim: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """``broadcast(dim)`` if its measured size is within ``limit``, else ``dim`` unchanged."""
    return F.broadcast(dim) if estimated_bytes(dim) <= limit else dim


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    use_broadcast: bool = True,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Equi-join a fact table to a dimension, keeping one copy of the key.

    Unmatched and null keys drop for ``inner``; ``left`` keeps every fact with null
    attributes. A dimension key listed twice yields two joined rows. With
    ``use_broadcast`` the dimension is broadcast when its measured size allows; the rows
    are the same either way.
    """
    side = maybe_broadcast(dim, broadcast_limit) if use_broadcast else dim
    return fact.join(side, on, how)


def enrich_left(
    fact: DataFrame, dim: DataFrame, on: str | Sequence[str], broadcast_limit: int = DEFAULT_BROADCAST_LIMIT
) -> DataFrame:
    """Keep every fact row and add the dimension's attributes (null when unmatched)."""
    return join_dimension(fact, dim, on, "left", True, broadcast_limit)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Append tables by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def union_evolving(dfs: Sequence[DataFrame]) -> DataFrame:
    """Append tables under the union of their columns, with nulls where a table lacks one.

    Columns come out in first-seen order; numeric types widen and any other type
    conflict raises before a job runs.
    """
    target = union_schemas([d.schema for d in dfs])
    out = None
    for df in dfs:
        aligned = df.select(
            *[
                (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in target.fields
            ]
        )
        out = aligned if out is None else out.unionByName(aligned)
    return out
