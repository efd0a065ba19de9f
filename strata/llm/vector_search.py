"""Exact top-k search by inner product over Voronoi cells.

A few vectors serve as pivots; every row joins the cell of its nearest pivot. Per cell, the
largest distance to the pivot bounds the score that any of its rows can reach with a query:
``q.p + |q| * radius``. Each query is first solved in its own cell. Its k-th best score there
then rules out all cells whose bound is lower, and the query is sent only to the rest. Large
cells and large query sets are cut into blocks, so no task holds more than one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import read_table, settle

BLOCK_ROWS = 8192
QUERY_ROWS = 4096
MOST_PIVOTS = 256
FOUND = "query_id long, vec_id long, score long"


def scaled_vectors(rows: DataFrame, vec_id: str, embedding: str, scale: float) -> DataFrame:
    """``vec_id, size, vector``: the components ``floor(scale * x)`` as packed doubles.

    A vector that is null, empty or holds a null, NaN or infinite component is left out, as
    is a null id. Of rows that repeat an id the smallest vector stays.
    """

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, found = [], [], []
            for i, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                if i is None or value.as_py() is None or value.values.null_count:
                    continue
                x = value.values.to_numpy(zero_copy_only=False).astype(np.float64)
                if len(x) and np.isfinite(x).all():
                    ids.append(i), sizes.append(len(x)), found.append(np.floor(scale * x).tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(found, pa.binary())], names=["vec_id", "size", "vector"]
            )

    packed = rows.select(F.col(vec_id).cast("long"), F.col(embedding).cast("array<double>")).mapInArrow(scaled, "vec_id long, size long, vector binary")
    one = packed.groupBy("vec_id").agg(F.min(F.struct("size", "vector")).alias("row"))
    return one.select("vec_id", "row.*")


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.float64).reshape(-1, size)


def _cells(vectors: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """``vectors`` with ``cell``, its number among the pivots of its size, and the distance."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                x, p = _matrix(part.column(2), size), pivots[int(size)]
                square = (x**2).sum(1)[:, None] - 2 * x @ p.T + (p**2).sum(1)
                cell = square.argmin(axis=1)
                distance = np.sqrt(((x - p[cell]) ** 2).sum(1))
                columns = [*part.columns, pa.array(cell), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "size", "vector", "cell", "distance"])

    return vectors.mapInArrow(place, "vec_id long, size long, vector binary, cell long, distance double")


def _solve(k: int):
    """Best ``k`` rows of one block for each query of the block, at or above its floor."""

    def solve(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = ([], [], [])
        if queries.num_rows and rows.num_rows:
            rows = rows.sort_by("vec_id")
            size = rows["size"][0].as_py()
            x, ids = _matrix(rows["vector"], size), rows["vec_id"].to_numpy()
            q, asked = _matrix(queries["vector"], size), queries["vec_id"].to_numpy()
            floors = queries["floor"].to_numpy()
            for i in range(0, len(q), 256):
                scores = q[i : i + 256] @ x.T
                scores[asked[i : i + 256, None] == ids] = -np.inf
                if scores.shape[1] > k:
                    # The k-th best score; of equal ones the smaller ids come first in a row.
                    least = np.partition(scores, -k, axis=1)[:, -k]
                    above = scores > least[:, None]
                    ties = scores == least[:, None]
                    free = k - above.sum(axis=1)
                    above |= ties & (np.cumsum(ties, axis=1) <= free[:, None])
                else:
                    above = np.ones(scores.shape, dtype=bool)
                above &= (scores >= floors[i : i + 256, None]) & np.isfinite(scores)
                a, b = np.nonzero(above)
                for column, part in zip(found, (asked[i : i + 256][a], ids[b], scores[a, b].astype(np.int64))):
                    column.append(part)
        columns = [pa.array(np.concatenate([np.zeros(0, np.int64), *c])) for c in found]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    return solve


def nearest_by_score(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other rows for each query row.

    ``vectors`` comes from ``scaled_vectors``; ``is_query`` picks the queries among them.
    Equal scores go to the smaller id. A query only meets vectors of its own length. Scores
    are exact while they stay below 2**53.
    """
    vectors = settle(vectors)
    sizes = {r["size"]: r["count"] for r in vectors.groupBy("size").count().collect()}
    pivots = {}
    for size, count in sizes.items():
        wanted = int(np.clip(count // BLOCK_ROWS * 2, 4, MOST_PIVOTS))
        drawn = vectors.where(F.col("size") == size).orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).toArrow()
        pivots[size] = _matrix(drawn["vector"], size)
    placed = settle(_cells(vectors, pivots))
    summary = {(r["size"], r["cell"]): (r["n"], r["radius"]) for r in placed.groupBy("size", "cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect()}
    queries = placed.where(is_query).select("vec_id", "size", "vector", "cell")
    query_blocks = max(1, -(-queries.count() // QUERY_ROWS))
    blocks = {key: -(-n // BLOCK_ROWS) for key, (n, _) in summary.items()}

    if not blocks:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.col("size").alias("score")).limit(0)
    counts = F.create_map(*[F.lit(x) for (size, cell), n in blocks.items() for x in (f"{size}/{cell}", n)])
    count = counts[F.concat_ws("/", "size", "cell")]

    def spread(queries: DataFrame) -> DataFrame:
        """Queries with the cells they go to, one row per block of a cell."""
        part = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks))
        return queries.withColumn("block", F.explode(F.sequence(F.lit(0), count - 1))).withColumn("part", part)

    dealt = placed.select("vec_id", "size", "vector", "cell").withColumn(
        "block", F.pmod(F.xxhash64("vec_id", F.lit(1)), count).cast("int")
    ).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))))
    key = ["size", "cell", "block", "part"]

    def search(queries: DataFrame) -> DataFrame:
        return spread(queries).groupBy(*key).cogroup(dealt.groupBy(*key)).applyInArrow(_solve(k), FOUND)

    own = settle(search(queries.withColumn("floor", F.lit(-np.inf))))
    reached = own.groupBy("query_id").agg(F.sort_array(F.collect_list("score"), asc=False).alias("scores"))
    floor = F.coalesce(F.get("scores", F.lit(k - 1)).cast("double"), F.lit(-np.inf))
    asked = queries.join(reached.select(F.col("query_id").alias("vec_id"), floor.alias("floor")), "vec_id", "left")

    def other_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            out = []
            for r in rows:
                q, low = np.frombuffer(r["vector"], dtype=np.float64), -np.inf if r["floor"] is None else r["floor"]
                centre, length = pivots[r["size"]] @ q, np.sqrt(q @ q)
                for cell, score in enumerate(centre):
                    _, radius = summary.get((r["size"], cell), (0, None))
                    if cell != r["cell"] and radius is not None and score + length * radius * (1 + 1e-9) + 1e-6 >= low:
                        out.append((r["vec_id"], r["size"], r["vector"], cell, low))
            columns = list(zip(*out)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["vec_id", "size", "vector", "cell", "floor"])

    rest = search(asked.mapInArrow(other_cells, "vec_id long, size long, vector binary, cell long, floor double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = own.union(rest).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector id among all embeddings."""
    vectors = scaled_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", 64.0)
    return nearest_by_score(vectors, F.col("vec_id") % 20 == 0)
