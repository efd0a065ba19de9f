"""Token ids in files that give any single token without decoding a block.

Ids are stored as directly addressable codes. Level 0 holds the lowest byte of every id; a
bitmap marks the ids that go on, and only those have a byte on level 1, and so forth. A
rank directory counts the marks before every 512th position, so the place of an id on the
next level is one lookup and a short bit count away.

A file set is a Parquet table of segments. Each segment holds whole documents in ascending
order of ``doc_id``: their ids, their token counts, and the levels. Parquet is only the
container, so a segment is found by its statistics and any store that Spark reaches will do.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import read_table, settle
from strata.llm.word_tokens import word_ids
from strata.operators.combine import maybe_broadcast
from strata.sources.workspace import new_run_dir

SEGMENT_TOKENS = 1 << 20
RANK_STEP = 512
SEGMENT = (
    "first_doc long, n_tokens long, docs array<long>, lengths array<long>, "
    "levels array<binary>, marks array<binary>, ranks array<binary>"
)


def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Levels, continuation bitmaps and rank directories of unsigned 32-bit ids."""
    levels, marks, ranks = [], [], []
    rest = ids.astype(np.uint32)
    while True:
        levels.append((rest & 255).astype(np.uint8).tobytes())
        rest = rest >> 8
        more = rest > 0
        if not more.any():
            return levels, marks, ranks
        counts = np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype=np.uint32)
        marks.append(np.packbits(more, bitorder="little").tobytes())
        ranks.append(np.concatenate(([0], np.cumsum(counts))).astype("<u4").tobytes())
        rest = rest[more]


def _rank(marks: bytes, ranks: bytes, position: int) -> int:
    """Marked positions before ``position``."""
    block = position // RANK_STEP
    before = int(np.frombuffer(ranks, dtype="<u4", count=1, offset=4 * block)[0])
    start = block * RANK_STEP // 8
    bits = np.unpackbits(np.frombuffer(marks, dtype=np.uint8)[start : position // 8 + 1], bitorder="little")
    return before + int(bits[: position - block * RANK_STEP].sum())


def tokens_between(levels: list[bytes], marks: list[bytes], ranks: list[bytes], start: int, stop: int) -> np.ndarray:
    """The ids at positions ``start`` to ``stop`` of a segment, read without the others."""
    out = np.zeros(max(0, stop - start), dtype=np.uint32)
    places = np.arange(len(out))
    for depth, level in enumerate(levels):
        if start >= stop:
            break
        out[places] |= np.frombuffer(level, dtype=np.uint8)[start:stop].astype(np.uint32) << np.uint32(8 * depth)
        if depth < len(marks):
            bits = np.frombuffer(marks[depth], dtype=np.uint8)[start // 8 : (stop + 7) // 8]
            more = np.unpackbits(bits, bitorder="little")[start % 8 : start % 8 + stop - start].astype(bool)
            places = places[more]
            start = _rank(marks[depth], ranks[depth], start)
            stop = start + len(places)
    return out


def _segment(docs: list[int | None], found: list[np.ndarray]) -> pa.RecordBatch:
    ids = np.concatenate(found)
    columns = [[docs[0]], [len(ids)], [docs], [[len(x) for x in found]], *([part] for part in pack(ids))]
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.list_(pa.binary())] * 3]
    names = ["first_doc", "n_tokens", "docs", "lengths", "levels", "marks", "ranks"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Encode every whole ``text`` and write the segments below ``path``.

    ``tokenizer`` is the path of a tokenizer file whose tokens never reach across white
    space. ``end_id`` follows each document. Strings of special tokens in a text are
    ordinary text. A null text is empty; null ids come first; rows of one id are ordered by
    their text.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("RAYON_NUM_THREADS", "1")
        known = word_ids(definition)
        end = np.array([end_id], dtype=np.uint32)
        names, found, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                names.append(doc_id.as_py())
                found.append(np.concatenate([known.of_text(text.as_py() or ""), end]))
                size += len(found[-1])
                if size >= SEGMENT_TOKENS:
                    yield _segment(names, found)
                    names, found, size = [], [], 0
        if names:
            yield _segment(names, found)

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(encode, SEGMENT).write.parquet(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments below ``path`` with ``start``, the number of tokens in all segments before."""
    segments = spark.read.schema(SEGMENT).parquet(path)
    order = [F.col("first_doc").asc_nulls_first(), F.col("last_doc").asc_nulls_first(), F.col("file")]
    sizes = segments.select("first_doc", F.element_at("docs", -1).alias("last_doc"), "n_tokens", F.input_file_name().alias("file"))
    # One total per file is summed up in one place, single segments only within their file.
    files = sizes.groupBy("file").agg(F.min(F.struct("first_doc", "last_doc")).alias("first"), F.sum("n_tokens").alias("total"))
    over = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    base = files.select("file", F.coalesce(F.sum("total").over(over), F.lit(0)).alias("base"))
    inside = Window.partitionBy("file").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("inner", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(F.broadcast(base), "file")
    keys = ["file", "first_doc", "last_doc"]
    start = (F.col("base") + F.col("inner")).alias("start")
    starts = settle(starts.select(*[F.col(c).alias(f"its_{c}") for c in keys], start))
    keyed = segments.withColumn("file", F.input_file_name()).withColumn("last_doc", F.element_at("docs", -1))
    same = [F.col(c).eqNullSafe(F.col(f"its_{c}")) for c in keys]
    return keyed.join(maybe_broadcast(starts), same).select(*segments.columns, "start")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: the tokens before it, its token count, and the CRC-32 of its ids."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum([0, *row["lengths"]])
                sums = [
                    zlib.crc32(tokens_between(row["levels"], row["marks"], row["ranks"], int(a), int(b)).astype("<u4").tobytes())
                    for a, b in zip(ends[:-1], ends[1:])
                ]
                columns = [row["docs"], (ends[:-1] + row["start"]).tolist(), row["lengths"], sums]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    return read_segments(spark, path).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the tokens of all documents and report each document as read back.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = new_run_dir(spark, "tokens")
    write_token_files(read_table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"), path, end_id=2)
    return read_documents(spark, path)
