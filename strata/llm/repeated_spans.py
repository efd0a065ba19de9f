"""Passages that stand earlier in the corpus already, found by sorting suffixes.

A span is a run of ``SPAN`` bytes of a text. Every byte of a span that also starts earlier (in a
document of smaller id, or further up in the same one) goes. A sorted array of all suffixes would
show equal spans side by side but take many times the size of the texts, so only some suffixes
stand for their neighbourhood:

1. Each span is led by one of its own bytes: the place whose next ``GRAM`` bytes have the smallest
   number of all in the span. Equal spans have the same leader, and about one byte in thirty leads
   any, so the suffixes that start at leaders cover all spans.
2. The suffixes are range-partitioned by their leading bytes at sampled splitters. Each bucket is
   sorted by multikey quicksort: first by the leading bytes, then, among equals, by everything
   that the leader's spans cover. Equal neighbours are copies, and all but the earliest go.
3. Where suffixes agree in their leading bytes but not in all, the copied passage begins or ends
   nearby. There each single span takes part in a second sort of the same kind.

Copies within a task are folded into their earliest before they move, and splitters may cut between
suffixes of the same lead, so a passage that a third of all documents share does not fill one task.
Numbers of 64 bits stand for the bytes compared; two of them have to agree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.packing import pack, unpack
from strata.llm.storage import one_row_per_id, read_table, settle
from strata.llm.texts import mix, utf8_values

SPAN = 100
GRAM = 32
# Span starts looked at in one go; places in a block fit into PLACE_BITS.
BLOCK = 1 << 18
PLACE_BITS = np.uint64(20)
# Suffixes whose copies a task folds before they move, and suffixes that make up one bucket.
FOLD_ROWS = 1 << 20
BUCKET_ROWS = 1 << 20
# Splitters come from this share of the documents and every so many of their suffixes. They
# decide where suffixes are compared, never which.
SPLITTER_SHARE = 0.02
SPLITTER_STEP = 100

BUCKETS = "bucket int, settled boolean, rows binary, size int"
FOUND = "doc_id long, start int, stop int, lead long, copied boolean"

# Odd factors that give the parts of a longer run of bytes different weights.
_PARTS = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)]
_WHOLE = [np.uint64(c) for c in (0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x1D8E4E27C47D124F, 0xEB44ACCAB455D165)]

# Suffixes as columns: lead, rest, doc_id, first and last start of the spans they stand for.
Rows = tuple[np.ndarray, ...]


def gram_numbers(data: np.ndarray) -> np.ndarray:
    """One number for each run of ``GRAM`` bytes."""
    words = mix(np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)).copy())
    count = len(data) - GRAM + 1
    return sum(words[8 * k : 8 * k + count] * c for k, c in enumerate(_PARTS))


def span_numbers(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One number for each span, made from grams that cover it."""
    offsets = (0, GRAM, 2 * GRAM, SPAN - GRAM)
    return mix(sum(grams[starts + k] * c for k, c in zip(offsets, _WHOLE)))


def leaders(grams: np.ndarray) -> np.ndarray:
    """The leader of every span: the first place of the smallest number in it."""
    places = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    lowest = (grams & ~places) | np.arange(len(grams), dtype=np.uint64)
    width, reach = SPAN - GRAM + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    return (lowest & places).astype(np.int64)


def leading_suffixes(ids: np.ndarray, texts: list[np.ndarray]) -> Iterator[Rows]:
    """The suffixes at the leaders of all spans of some texts."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    data = np.concatenate(texts)
    for offset in range(0, len(data) - SPAN + 1, BLOCK):
        block = data[offset : offset + BLOCK + SPAN - 1]
        grams = gram_numbers(block)
        led = leaders(grams)
        place = np.arange(offset, offset + len(led))
        owner = np.searchsorted(ends, place, "right")
        inside = np.flatnonzero(place + SPAN <= ends[owner])
        if not len(inside):
            continue
        first = np.flatnonzero(np.diff(led[inside], prepend=-1))
        start, stop = inside[first], inside[np.append(first[1:], len(inside)) - 1]
        rest = mix(span_numbers(grams, start) * _PARTS[0] + span_numbers(grams, stop) * _PARTS[1] + (stop - start).astype(np.uint64))
        doc = owner[start]
        shift = offset - (ends - sizes)[doc]
        yield grams[led[start]], rest, ids[doc], start + shift, stop + shift


def multikey_order(*keys: np.ndarray) -> np.ndarray:
    """Order of rows by several keys: each next key only sorts what is still tied."""
    order = np.arange(len(keys[0]))
    tied, run = order.copy(), np.zeros(len(order), dtype=np.int64)
    for key in keys:
        values = key[order[tied]]
        inner = np.lexsort((values, run)) if run.any() else np.argsort(values)
        order[tied], values, run = order[tied][inner], values[inner], run[inner]
        new = _changes(run, values)
        alone = new & np.append(new[1:], True)
        tied, run = tied[~alone], np.cumsum(new)[~alone]
        if not len(tied):
            break
    return order


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Which rows of sorted columns differ from the row before."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _sorted(rows: list[Rows]) -> tuple[list[np.ndarray], np.ndarray]:
    """Suffixes in order, and which of them is the earliest of its copies."""
    columns = [np.concatenate(c) for c in zip(*rows)]
    order = multikey_order(*columns[:4])
    columns = [c[order] for c in columns]
    return columns, _changes(*columns[:2])


def _joined(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> Rows:
    """Runs of successive span starts of one document as one row each."""
    order = np.lexsort((start, doc))
    doc, start, stop = doc[order], start[order], stop[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > stop[:-1] + 1)
    first = np.flatnonzero(new)
    return doc[first], start[first], stop[np.append(first[1:], len(doc)) - 1] if len(doc) else stop


def _bounds(rows: list[np.ndarray], cuts: list[tuple[int, int]]) -> list[int]:
    """Where the splitters cut sorted suffixes."""
    lead, rest = rows[:2]
    low = np.searchsorted(lead, np.array([c[0] for c in cuts], dtype=np.uint64))
    high = np.searchsorted(lead, np.array([c[0] for c in cuts], dtype=np.uint64), "right")
    inner = [int(a + np.searchsorted(rest[a:b], np.uint64(c[1]))) for a, b, c in zip(low, high, cuts)]
    return [0, *inner, len(lead)]


Finder = Callable[[pa.RecordBatch], Iterator[Rows]]


def suffixes_of_texts(batch: pa.RecordBatch) -> Iterator[Rows]:
    """The leading suffixes of ``doc_id, text`` rows."""
    ids, held, size, begin = batch.column(0).to_numpy(), [], 0, 0
    for number, data in enumerate(utf8_values(batch.column(1)), 1):
        held.append(data)
        size += len(data)
        if size >= BLOCK or number == batch.num_rows:
            yield from leading_suffixes(ids[begin:number], held)
            held, size, begin = [], 0, number


def spans_near_edges(batch: pa.RecordBatch) -> Iterator[Rows]:
    """Every single span of ``doc_id, text, edges`` rows that lies within an edge."""
    lists = batch.column(2)
    edges = lists.flatten()
    start, stop, lead = (edges.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3))
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    begin = 0
    for doc, data, end in zip(batch.column(0).to_pylist(), utf8_values(batch.column(1)), ends):
        a, sizes = start[begin:end], (stop - start)[begin:end] + 1
        place = np.arange(sizes.sum()) + np.repeat(a - np.cumsum(sizes) + sizes, sizes)
        numbers = span_numbers(gram_numbers(data), place)
        yield np.repeat(lead[begin:end], sizes).view(np.uint64), numbers, np.full(len(place), doc), place, place
        begin = end


def find_copies(docs: DataFrame, find: Finder, cuts: list[tuple[int, int]]) -> DataFrame:
    """Compare the suffixes that ``find`` gives, in one bucket between each two splitters.

    Returns runs of span starts: those of later copies (``copied``), and those of suffixes that
    agree with others in the lead only.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = 0

        def fold(held: list[Rows]) -> pa.RecordBatch:
            rows, first = _sorted(held)
            later = _joined(*(c[~first] for c in rows[2:]))
            rows = [c[first] for c in rows]
            places = _bounds(rows, cuts)
            out = [(k, False, pack(*(c[a:b] for c in rows)), b - a) for k, (a, b) in enumerate(zip(places, places[1:])) if a < b]
            if len(later[0]):
                out.append((turn % (len(cuts) + 1), True, pack(*later), len(later[0])))
            types = (pa.int32(), pa.bool_(), pa.binary(), pa.int32())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=["bucket", "settled", "rows", "size"])

        held, size = [], 0
        for batch in batches:
            for rows in find(batch):
                held.append(rows)
                size += len(rows[0])
                if size >= FOLD_ROWS:
                    yield fold(held)
                    held, size, turn = [], 0, turn + 1
        if held:
            yield fold(held)

    def compare(table: pa.Table) -> pa.Table:
        rows, found = [], []
        for settled, data, size in zip(*(table[c].to_pylist() for c in ("settled", "rows", "size"))):
            columns = unpack(data, 3 if settled else 5, size)
            if settled:
                found.append((*columns.astype(np.int64), np.zeros(size, np.int64), np.ones(size, bool)))
            else:
                rows.append((*columns[:2], *columns[2:].astype(np.int64)))
        if rows:
            (lead, _, doc, start, stop), first = _sorted(rows)
            group = np.cumsum(_changes(lead)) - 1
            # The neighbouring buckets may go on with the first and the last lead.
            unlike = np.bincount(group, weights=first) > 1
            unlike[[0, -1]] = True
            edge = first & unlike[group]
            copies = _joined(doc[~first], start[~first], stop[~first])
            found.append((*copies, np.zeros(len(copies[0]), np.int64), np.ones(len(copies[0]), bool)))
            found.append((doc[edge], start[edge], stop[edge], lead[edge].view(np.int64), np.zeros(int(edge.sum()), bool)))
        doc, start, stop, lead, copied = (np.concatenate(c) for c in zip(*found))
        return pa.table([doc, start.astype(np.int32), stop.astype(np.int32), lead, copied], names=["doc_id", "start", "stop", "lead", "copied"])

    return docs.mapInArrow(spread, BUCKETS).groupBy("bucket").applyInArrow(compare, FOUND)


def _quantiles(sample: list[tuple[int, int]], parts: int) -> list[tuple[int, int]]:
    sample.sort()
    return sorted({sample[len(sample) * k // parts] for k in range(1, parts)}) if sample else []


def text_splitters(docs: DataFrame) -> list[tuple[int, int]]:
    """Splitters for the suffixes of all texts."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // (GRAM * BUCKET_ROWS) + 1

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lead, rest, *_ in suffixes_of_texts(batch):
                pair = [pa.array(c[::SPLITTER_STEP].view(np.int64)) for c in (lead, rest)]
                yield pa.RecordBatch.from_arrays(pair, names=["lead", "rest"])

    if parts == 1:
        return []
    rows = docs.sample(SPLITTER_SHARE, seed=1).mapInArrow(sample, "lead long, rest long").collect()
    return _quantiles([(r.lead % 2**64, r.rest % 2**64) for r in rows], parts)


def edge_splitters(edges: DataFrame) -> list[tuple[int, int]]:
    """Splitters for the single spans near edges, whose numbers are spread evenly within a lead."""
    spans, rows = edges.agg(F.sum(F.col("stop") - F.col("start") + 1), F.count(F.lit(1))).first()
    parts = (spans or 0) // BUCKET_ROWS + 1
    if parts == 1:
        return []
    picked = edges.sample(min(1.0, 200 * parts / rows), seed=1).select("lead", F.xxhash64("doc_id", "start").alias("rest"))
    return _quantiles([(r.lead % 2**64, r.rest % 2**64) for r in picked.collect()], parts)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """The spans that start earlier too, as runs of successive starts per document.

    ``docs`` needs ``doc_id`` (whole numbers, none twice) and ``text``. Returns ``doc_id`` and
    ``runs``, an array of ``start, stop``: the bytes from ``start`` to ``stop + SPAN`` are copies.
    Documents without any have no row, and rows with a null id or text take no part.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null and text is not null")
    docs = docs.where(F.octet_length("text") >= SPAN)
    found = settle(find_copies(docs, suffixes_of_texts, text_splitters(docs)))
    edges = found.where("not copied")
    near = edges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop", "lead")).alias("edges"))
    closer = docs.join(near, "doc_id").select("doc_id", "text", "edges")
    more = find_copies(closer, spans_near_edges, edge_splitters(edges))
    copied = found.union(more).where("copied")
    return settle(copied.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("runs")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every text without the bytes that earlier texts, or the text itself further up, hold.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept``, the bytes left in their order. A null text is empty, a null id is
    compared with nothing, and of rows that repeat an id the one of smallest text stands for all.
    """
    docs = one_row_per_id(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, kept = np.zeros((3, batch.num_rows), dtype=np.int64), []
            for i, (data, runs) in enumerate(zip(utf8_values(batch.column(1)), batch.column(2))):
                numbers[0, i] = len(data)
                if not runs.is_valid:
                    kept.append(data.tobytes())
                    continue
                change = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(change, runs.values.field(0).to_numpy(), 1)
                np.add.at(change, runs.values.field(1).to_numpy() + SPAN, -1)
                gone = np.cumsum(change) > 0
                numbers[1:, i] = gone.sum(), np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0]
                kept.append(data[~gone[:-1]].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, numbers), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    marked = docs.join(repeated_spans(docs), "doc_id", "left").select("doc_id", "text", "runs")
    return marked.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the bytes that stand earlier in the corpus and a digest of the others."""
    left = without_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
