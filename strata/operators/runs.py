"""Successive rows with the same state, joined into runs.

Rows are first joined within chunks of a key (days, say), so a key with very many rows is spread
over as many tasks as it has chunks. Only the first and the last run of a chunk can go on in a
neighbouring one; a second pass over these few rows joins them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def successive_runs(
    rows: DataFrame, keys: Sequence[str], at: str, state: str, chunk: Column, flags: Sequence[str] = ()
) -> DataFrame:
    """The longest runs of rows of one key that follow each other in ``at`` with equal ``state``.

    Returns ``keys``, ``state``, ``started_at``, ``ended_at``, ``rows`` and ``flags``, each true if
    it is so in any row. ``at`` must be unique per key and never null, ``state`` never null, and
    ``chunk`` must grow with ``at``.
    """
    within = Window.partitionBy(*keys, "_chunk").orderBy(at)
    changed = F.coalesce(F.col(state) != F.lag(state).over(within), F.lit(True)).cast("int")
    numbered = rows.withColumn("_chunk", chunk).withColumn("_new", changed).withColumn("_run", F.sum("_new").over(within))
    any_of = [F.max(f).alias(f) for f in flags]
    runs = numbered.groupBy(*keys, "_chunk", "_run").agg(
        F.first(state).alias(state), F.min(at).alias("started_at"), F.max(at).alias("ended_at"),
        F.count(F.lit(1)).alias("rows"), *any_of,
    )
    last = F.max("_run").over(Window.partitionBy(*keys, "_chunk"))
    runs = runs.withColumn("_open", (F.col("_run") == 1) | (F.col("_run") == last))
    columns = [*keys, state, "started_at", "ended_at", "rows", *flags]

    across = Window.partitionBy(*keys).orderBy("started_at")
    apart = (F.col(state) != F.lag(state).over(across)) | (F.col("_chunk") == F.lag("_chunk").over(across))
    joined = runs.where("_open").withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
    joined = joined.withColumn("_group", F.sum("_new").over(across)).groupBy(*keys, "_group").agg(
        F.first(state).alias(state), F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("rows").alias("rows"), *any_of,
    )
    return runs.where("not _open").select(*columns).unionByName(joined.select(*columns))
