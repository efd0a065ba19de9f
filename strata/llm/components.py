"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from strata.llm.storage import settle

# Edges are kept in parts of about this many rows, but in no fewer than LEAST_PARTS where the
# shuffle gives that many: every part costs a task, and driver memory, in each later step.
PART_EDGES = 100_000
LEAST_PARTS = 16


def _pairs(*pairs: tuple[str, str], names: tuple[str, str] = ("high", "low")) -> Column:
    """Rows of two columns, one for each of ``pairs``, from a single pass over a table."""
    return F.inline(F.array(*[F.struct(F.col(a).alias(names[0]), F.col(b).alias(names[1])) for a, b in pairs]))


def _from_both_ends(edges: DataFrame) -> DataFrame:
    return edges.select(_pairs(("high", "low"), ("low", "high"), names=("node", "other")))


def _shape(edges: DataFrame) -> Row:
    """``edges``, their number, and ``deep``: whether a node hangs under several others or under
    one that is not the smallest of its component."""
    nodes = _from_both_ends(edges).groupBy("node").agg(
        F.count_if(F.col("other") < F.col("node")).alias("above"), F.count_if(F.col("other") > F.col("node")).alias("below")
    )
    deep = (F.col("above") > 1) | ((F.col("above") == 1) & (F.col("below") > 0))
    return nodes.agg(F.coalesce(F.sum("above"), F.lit(0)).alias("edges"), F.coalesce(F.bool_or(deep), F.lit(False)).alias("deep")).first()


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Edges ``(high, low)`` re-hung under smaller neighbours, without changing components.

    Every node first passes its smallest neighbour to its larger neighbours, then hangs
    its smaller neighbours and itself under the smallest of them.
    """
    smallest = _from_both_ends(edges).groupBy(F.col("node").alias("low")).agg(F.least(F.min("other"), F.col("node")).alias("root"))
    large = edges.join(smallest, "low").select("high", F.col("root").alias("low")).distinct()
    lowest = large.groupBy("high").agg(F.min("low").alias("root"))
    return large.join(lowest, "high").select(_pairs(("low", "root"), ("high", "root"))).where("high <> low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in the two columns of ``links``.

    A component is named after its smallest id. The number of passes grows with the
    logarithm of the longest chain; each pass is a few joins and aggregates that combine
    per task first, and is settled in the shared folder. Nulls and self-links are ignored,
    so an id that only links to itself gets no row.
    """
    a, b = links.columns
    edges = settle(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(
            F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
        ).distinct()
    )
    while True:
        shape = _shape(edges)
        parts = max(LEAST_PARTS, shape["edges"] // PART_EDGES)
        if not shape["deep"]:
            break
        edges = settle(_towards_smallest(edges.coalesce(parts)).coalesce(parts))
    return edges.coalesce(parts).select(_pairs(("high", "low"), ("low", "low"), names=("id", "component"))).distinct().coalesce(parts)
