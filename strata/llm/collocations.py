"""Phrases of two and three words that occur together more often than their parts suggest.

Counts come from sorted streams, in the layout that external language-model estimation uses:

1. Every word starts one gram: itself and the two words after it, or a mark for the end of
   its piece. Each task counts the grams of a few megabytes of text, sorts them word by word
   (prefix order) and cuts the sorted stream at sampled splitters. A slice travels as one row
   that holds its words once and the grams as small numbers.
2. One task per slice merges the streams it gets. In prefix order the grams that start with a
   word, or with a pair of words, lie side by side, so one pass gives the counts of all phrases
   of one to three words. A group may go on in the next slice; such sums are added up after.
3. Phrases that occur often enough stay. They are merge-joined in prefix order to find their
   left parts and right extensions, and in suffix order for right parts and left extensions.

Equal grams of a task are counted before they move and splitters cut between any two grams, so
neither a frequent word nor a frequent pair fills one task.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.packing import pack, unpack
from strata.llm.storage import read_table, settle
from strata.llm.texts import utf8_values

# Text counted in one go by a task, and text whose grams make up one slice.
GROUP_BYTES = 4 << 20
SLICE_BYTES = 12 << 20
# Splitters come from this share of the documents and every so many words of them. They
# decide where a gram is counted, never what is counted.
SPLITTER_SHARE = 0.02
SPLITTER_STEP = 500

# Parts in which the phrases of a language are ranked before the best of all are.
RANKED_PARTS = 64

SPACES = b" \t"
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
STREAM = "lang string, slice int, words string, grams binary, size int"
COUNTS = "lang string, first string, second string, third string, n long"


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Per byte value: its kind (0 in a word, 1 space, 2 end of a piece) and itself with A-Z as a-z."""
    kind, lower = np.zeros(256, dtype=np.uint8), np.arange(256, dtype=np.uint8)
    kind[list(SPACES)], kind[list(PIECE_ENDS)] = 1, 2
    lower[65:91] += 32
    return kind, lower


_KIND, _LOWER = _tables()


def split_words(data: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased words of a text's bytes and the number of the piece each lies in."""
    kind = _KIND[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = kind == 0
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[0::2], edges[1::2]
    offsets = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(ends - starts, out=offsets[1:])
    letters = _LOWER[data[inside[1:-1]]]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(letters)]
    words = pa.Array.from_buffers(pa.large_string(), len(starts), buffers)
    return words, np.cumsum(kind == 2)[starts]


def _ranked(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words in byte order and, for every word, its place among them from 1 on."""
    coded = words.dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    rank = np.empty(len(order), dtype=np.int32)
    rank[order] = np.arange(1, len(order) + 1)
    return coded.dictionary.take(pa.array(order)), rank[coded.indices.to_numpy()]


def _grams(ranks: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """For every word its rank and those of the two words after it; 0 past the end of the piece."""
    grams = np.zeros((3, len(ranks)), dtype=np.int32)
    grams[0] = ranks
    for k in (1, 2):
        same = pieces[k:] == pieces[:-k]
        grams[k, :-k] = np.where(same, ranks[k:], 0)
    return grams


def _firsts(*keys: np.ndarray) -> np.ndarray:
    """Where a new value begins in sorted columns."""
    new = np.ones(len(keys[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def merge_streams(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The grams in prefix order, equal ones as one with their counts added up."""
    pair = grams[0].astype(np.int64) << 32 | grams[1]
    order = np.lexsort((grams[2], pair))
    grams, pair = grams[:, order], pair[order]
    begin = _firsts(pair, grams[2])
    return grams[:, begin], np.add.reduceat(counts[order], begin)


def _cut(grams: np.ndarray, words: pa.Array, splitter: tuple[str, ...]) -> int:
    """The first place in a sorted stream whose gram is not below the splitter."""
    low, high = 0, grams.shape[1]
    for column, word in zip(grams, splitter):
        place = bisect_left(words, word.encode(), key=lambda w: w.as_py().encode()) + 1 if word else 0
        known = not word or (place <= len(words) and words[place - 1].as_py() == word)
        begin = low + int(np.searchsorted(column[low:high], place))
        if not known:
            return begin
        low, high = begin, low + int(np.searchsorted(column[low:high], place, "right"))
    return low


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
    """Texts of one language joined by line ends, a few megabytes at a time."""
    held: dict[str, list[np.ndarray]] = {}
    sizes: dict[str, int] = {}
    end = np.frombuffer(b"\n", dtype=np.uint8)
    for batch in batches:
        for lang, data in zip(batch.column(0).to_pylist(), utf8_values(batch.column(1))):
            held.setdefault(lang, []).extend((data, end))
            sizes[lang] = sizes.get(lang, 0) + len(data) + 1
            if sizes[lang] >= GROUP_BYTES:
                yield lang, np.concatenate(held.pop(lang))
                del sizes[lang]
        for lang in list(held):
            yield lang, np.concatenate(held.pop(lang))
        sizes.clear()


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, data in _groups(batches):
        words, pieces = split_words(data)
        known, ranks = _ranked(words)
        grams = _grams(ranks, pieces)[:, SPLITTER_STEP // 2 :: SPLITTER_STEP]
        texts = pa.concat_arrays([pa.array([""], known.type), known])
        columns = [texts.take(pa.array(g)).cast(pa.string()) for g in grams]
        yield pa.RecordBatch.from_arrays([pa.array([lang] * grams.shape[1], pa.string()), *columns], names=["lang", "first", "second", "third"])


def splitters(docs: DataFrame) -> dict[str, list[tuple[str, str, str]]]:
    """Per language the grams at which the sorted streams are cut into slices of like size."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size <= SLICE_BYTES:
        return {}
    rows = docs.sample(SPLITTER_SHARE, seed=1).mapInArrow(_sampled, "lang string, first string, second string, third string")
    found: dict[str, list[tuple[str, str, str]]] = {}
    for lang, *gram in rows.collect():
        found.setdefault(lang, []).append(tuple(gram))
    total = sum(map(len, found.values()))
    cuts = {}
    for lang, grams in found.items():
        grams.sort(key=lambda g: tuple(w.encode() for w in g))
        parts = max(1, round(size / SLICE_BYTES * len(grams) / total))
        cuts[lang] = list(dict.fromkeys(grams[len(grams) * k // parts] for k in range(1, parts)))
    return cuts


def gram_streams(docs: DataFrame) -> DataFrame:
    """The sorted gram streams of all texts, cut into slices."""
    cuts = splitters(docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, data in _groups(batches):
            words, pieces = split_words(data)
            if not len(words):
                continue
            known, ranks = _ranked(words)
            grams, counts = merge_streams(_grams(ranks, pieces), np.ones(len(ranks), dtype=np.int64))
            places = [0, *(_cut(grams, known, s) for s in cuts.get(lang, ())), grams.shape[1]]
            rows = []
            for number, (a, b) in enumerate(zip(places, places[1:])):
                if a == b:
                    continue
                used = np.zeros(len(known) + 1, dtype=np.int64)
                used[grams[:, a:b]] = 1
                used[0] = 0
                texts = known.take(pa.array(np.flatnonzero(used) - 1))
                first, *others = (np.cumsum(used) * used)[grams[:, a:b]]
                packed = pack(np.diff(first, prepend=0), *others, counts[a:b], dtype="<u4")
                rows.append((lang, number, "\n".join(texts.to_pylist()), packed, b - a))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int32(), pa.string(), pa.binary(), pa.int32()))],
                names=["lang", "slice", "words", "grams", "size"],
            )

    return docs.mapInArrow(count, STREAM)


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """Occurrences of all phrases of one to three words that occur ``least`` times or more.

    ``second`` and ``third`` are null for shorter phrases; the row without any word holds the
    number of words of the language.
    """

    def count(table: pa.Table) -> pa.Table:
        lists = pc.split_pattern(table["words"].combine_chunks(), "\n")
        known, ranks = _ranked(lists.flatten())
        ranks, ends = np.concatenate((np.zeros(1, np.int32), ranks)), lists.offsets.to_numpy()
        parts = []
        for data, size, begin in zip(table["grams"].to_pylist(), table["size"].to_pylist(), ends):
            *grams, counts = unpack(data, 4, size, "<u4").astype(np.int64)
            grams = np.vstack([np.cumsum(grams[0]), *grams[1:]])
            parts.append((np.where(grams > 0, ranks[grams + begin], 0), counts))
        grams, counts = merge_streams(np.hstack([g for g, _ in parts]), np.concatenate([c for _, c in parts]))

        found = [(np.zeros((3, 1), dtype=np.int64), np.array([counts.sum()]))]
        for length in (1, 2, 3):
            begin = _firsts(*grams[:length])
            sums = np.add.reduceat(counts, begin)
            keep = sums >= least
            keep[[0, -1]] = True  # the neighbouring slices may hold more of these
            keep &= grams[length - 1, begin] > 0
            phrases = np.zeros((3, int(keep.sum())), dtype=np.int64)
            phrases[:length] = grams[:length, begin[keep]]
            found.append((phrases, sums[keep]))
        phrases, sums = np.hstack([p for p, _ in found]), np.concatenate([s for _, s in found])
        columns = [known.take(pa.array(p - 1, mask=p == 0)) for p in phrases]
        lang = pa.array([table["lang"][0].as_py()] * len(sums), pa.string())
        return pa.table([lang, *columns, pa.array(sums)], names=["lang", "first", "second", "third", "n"])

    streams = gram_streams(docs).groupBy("lang", "slice").applyInArrow(count, COUNTS)
    sums = streams.groupBy("lang", "first", "second", "third").agg(F.sum("n").alias("n"))
    return settle(sums.where((F.col("n") >= least) | F.col("first").isNull()))


def _score(a: str, left: str, right: str):
    """floor(1000000 * a * a / (left * right)) without rounding or overflow up to 10**14 each."""
    a, left, right = (f"cast({c} as decimal(14, 0))" for c in (a, left, right))
    return F.expr(f"({a} * {a} * cast(1000000 as decimal(7, 0))) div ({left} * {right})")


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, absorbed_share: int = 50) -> DataFrame:
    """The ``top`` phrases of two and three words of each language by how firmly they hold together.

    ``docs`` needs ``text`` and ``lang`` (null: ``und``); other columns are ignored and a null
    text is empty. Letters A-Z count as a-z, and no phrase crosses a punctuation mark or line
    end. A phrase needs ``least`` occurrences. It scores floor(1000000 * a * a / (l * r)) at its
    weakest cut, ``a`` being its own count and ``l`` and ``r`` those of the parts. It goes when a
    longer phrase that holds it has ``absorbed_share`` percent of its occurrences or more.

    Returns ``lang, rank, phrase, a, l, r, n, score``, ``n`` being all words of the language.
    Equal scores rank by count, then by phrase. No words give no rows.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    counts = phrase_counts(docs.where("text is not null"), least)
    one = counts.where("first is not null and second is null").select("lang", "first", "n").hint("merge")
    two = counts.where("second is not null and third is null")
    three = counts.where("third is not null")

    pairs = settle(
        two.select("lang", "first", "second", F.col("n").alias("a"))
        .join(one.toDF("lang", "first", "l"), ["lang", "first"])
        .join(one.toDF("lang", "second", "r"), ["lang", "second"])
    )
    in_prefix_order = pairs.select("lang", "first", "second", F.col("a").alias("l2"), F.col("l").alias("l1")).hint("merge")
    in_suffix_order = pairs.select("lang", F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("r1"), F.col("r").alias("r2")).hint("merge")
    triples = three.select("lang", "first", "second", "third", F.col("n").alias("a")).join(in_prefix_order, ["lang", "first", "second"]).join(in_suffix_order, ["lang", "second", "third"])
    cuts = [F.struct(_score("a", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)]
    triples = triples.withColumn("cut", F.least(*cuts)).select("lang", F.concat_ws(" ", "first", "second", "third").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")

    right = three.groupBy("lang", "first", "second").agg(F.max("n").alias("right_extension"))
    left = three.groupBy("lang", F.col("second").alias("first"), F.col("third").alias("second")).agg(F.max("n").alias("left_extension"))
    held = F.greatest(F.coalesce("right_extension", F.lit(0)), F.coalesce("left_extension", F.lit(0)))
    free = (
        pairs.join(right.hint("merge"), ["lang", "first", "second"], "left")
        .join(left.hint("merge"), ["lang", "first", "second"], "left")
        .where(100 * held < absorbed_share * F.col("a"))
        .select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), "a", "l", "r", _score("a", "l", "r").alias("score"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    # What can't be among the first of a part of its language can't be among the first of all.
    part = F.pmod(F.hash("phrase"), F.lit(RANKED_PARTS))
    in_part = Window.partitionBy("lang", part).orderBy(F.desc("score"), F.desc("a"), "phrase")
    first = free.unionByName(triples).withColumn("rank", F.row_number().over(in_part)).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = counts.where("first is null").select("lang", F.col("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of each language over all documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
