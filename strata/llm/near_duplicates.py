"""Near-duplicate groups of whole documents by MinHash bands checked with odd sketches.

Two documents are linked when the Jaccard similarity of their distinct word shingles
reaches a threshold. The steps:

1. Each text gives its shingle set, 120 MinHash samples, band keys over them, and an odd
   sketch: every sample flips one bit of a 256-bit map. The number of bits in which two
   maps differ tells how many samples differ, so unlike pairs fall out before any text is
   compared. A second map of 1024 bits does the same with all shingles; it never differs
   in more bits than the sets do in shingles, so it drops no link, and up to a few thousand
   shingles it tells pairs just under the threshold from pairs just above.
2. Documents with one and the same shingle set are folded into their smallest id.
3. Documents that share a band key are compared with one randomly drawn member of the band
   each; most members of a large group of near copies join it here. What is still apart is
   compared with everything else in its bands. So no link between components is lost, and
   the pairs inside a group are never all listed.
4. Candidates that pass the odd sketch are confirmed on the full shingle sets of the texts.

A pair right at the threshold shares no band with a probability below one in a million.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.storage import one_row_per_id, read_table, settle
from strata.llm.texts import mix, shingle_set, utf8_values
from strata.operators.combine import maybe_broadcast

SAMPLES = 120
SKETCH_WORDS = 4
SKETCH_BITS = 64 * SKETCH_WORDS
MISS_PROBABILITY = 1e-6

SET_WORDS = 16
SAMPLE_MAP = [f"s{k}" for k in range(SKETCH_WORDS)]
SET_MAP = [f"p{k}" for k in range(SET_WORDS)]
SIGNATURE = "doc_id long, n_shingles long, set_low long, set_high long, bands array<long>, " + ", ".join(
    f"{c} long" for c in SAMPLE_MAP + SET_MAP
)


def rows_per_band(similarity: float) -> int:
    """Samples per band: the most that still find pairs at ``similarity`` almost surely."""
    fit = [r for r in (2, 3, 4, 5, 6, 8, 10) if (1 - similarity**r) ** (SAMPLES // r) <= MISS_PROBABILITY]
    return max(fit, default=1)


def sketch_limit(similarity: float) -> int:
    """Differing sketch bits that a pair at ``similarity`` exceeds less than once in a million."""
    apart = SAMPLES * (1 - similarity)
    worst = min(SAMPLES, apart + 5 * np.sqrt(apart * similarity) + 1)
    flips = 2 * worst
    expected = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** flips)
    return int(np.ceil(expected + 2 * np.sqrt(SKETCH_BITS) / 4))


def _sampler() -> tuple[np.ndarray, np.ndarray]:
    factors = np.random.default_rng(7).integers(1, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return factors[:, None], mix(np.arange(1, SAMPLES + 1, dtype=np.uint64))


def minhash(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest scrambled hash per sample; long texts go through in pieces."""
    lowest = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), 1024):
        np.minimum(lowest, (shingles[None, i : i + 1024] * factors).min(axis=1), out=lowest)
    return lowest


def odd_sketch(values: np.ndarray, words: int) -> np.ndarray:
    """Parity map of scrambled values as 64-bit words: each value flips one bit."""
    bits = np.bincount((values >> np.uint64(32)).astype(np.int64) % (64 * words), minlength=64 * words)
    return np.packbits((bits & 1).astype(np.uint8)).view(np.int64)


def signatures(docs: DataFrame, similarity: float, shingle_words: int = 5) -> DataFrame:
    """Set size, set identity, band keys and odd sketch of every text."""
    rows = rows_per_band(similarity)
    count = SAMPLES // rows

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors, salts = _sampler()
        places = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019)
        for batch in batches:
            size = batch.num_rows
            numbers = np.zeros((3, size), dtype=np.int64)
            bands = np.zeros((size, count), dtype=np.int64)
            sketches = np.zeros((size, SKETCH_WORDS + SET_WORDS), dtype=np.int64)
            filled = np.zeros(size, dtype=bool)
            for i, data in enumerate(utf8_values(batch.column(1))):
                shingles = shingle_set(data, shingle_words)
                if not len(shingles):
                    continue
                filled[i] = True
                total = (shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                numbers[:, i] = len(shingles), *np.array(total, dtype=np.uint64).view(np.int64)
                lowest = minhash(shingles, factors)
                key = places.copy()
                for k in range(rows):
                    key = mix(key ^ lowest[k : count * rows : rows])
                bands[i] = key.view(np.int64)
                sketches[i, :SKETCH_WORDS] = odd_sketch(mix(lowest ^ salts), SKETCH_WORDS)
                sketches[i, SKETCH_WORDS:] = odd_sketch(shingles, SET_WORDS)
            ends = np.concatenate(([0], np.cumsum(filled) * count)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(bands[filled].ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, numbers), lists, *(pa.array(s) for s in sketches.T.copy())],
                names=["doc_id", "n_shingles", "set_low", "set_high", "bands", *SAMPLE_MAP, *SET_MAP],
            )

    return docs.select("doc_id", "text").mapInArrow(sign, SIGNATURE)


def _apart(a: str, b: str, words: list[str]) -> Column:
    """The number of bits in which two maps differ."""
    return sum((F.bit_count(F.col(f"{a}.{w}").bitwiseXOR(F.col(f"{b}.{w}"))) for w in words), F.lit(0))


def _alike(a: str, b: str, similarity: float) -> Column:
    """Whether set sizes and odd sketches still allow the similarity."""
    low, high = F.least(f"{a}.n_shingles", f"{b}.n_shingles"), F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
    unshared = (low + high) * F.lit((1 - similarity) / (1 + similarity)) + 1e-6
    return (
        (low >= high * F.lit(similarity - 1e-9))
        & (_apart(a, b, SAMPLE_MAP) <= sketch_limit(similarity))
        & (_apart(a, b, SET_MAP) <= unshared)
    )


def confirm(pairs: DataFrame, docs: DataFrame, hundredths: int, shingle_words: int = 5) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets reach the similarity ``hundredths``/100."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = docs.select("doc_id", "text").join(maybe_broadcast(ids), "doc_id", "left_semi")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: OrderedDict[int, np.ndarray] = OrderedDict()

        def of(doc_id: int, data: np.ndarray) -> np.ndarray:
            if doc_id not in sets:
                sets[doc_id] = shingle_set(data, shingle_words)
                if len(sets) > 64:
                    sets.popitem(last=False)
            return sets[doc_id]

        for batch in batches:
            a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            keep = []
            for x, y, left, right in zip(a, b, utf8_values(batch.column(2)), utf8_values(batch.column(3))):
                one, two = of(x, left), of(y, right)
                shared = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * shared >= hundredths * (len(one) + len(two) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.join(texts.toDF("a", "text_a"), "a")
        .join(texts.toDF("b", "text_b"), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(check, "a long, b long")
    )


def near_duplicates(docs: DataFrame, hundredths: int = 80, shingle_words: int = 5) -> DataFrame:
    """Component of every document under links of similarity ``hundredths``/100 or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    document: ``doc_id, n_shingles, component_id, kept``. The component is named after its
    smallest id, and ``kept`` marks the document of that id. Texts that are null or have no
    words have 0 shingles and stay alone; a null id is kept and linked with nothing. Rows
    that repeat a ``doc_id`` count as one document with the smallest of their texts.
    """
    similarity = hundredths / 100
    docs = one_row_per_id(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    signed = settle(signatures(docs, similarity, shingle_words))
    known = signed.where("n_shingles > 0 and doc_id is not null")
    sketch = SAMPLE_MAP + SET_MAP

    same = ["n_shingles", "set_low", "set_high"]
    sets = settle(
        known.groupBy(*same).agg(
            F.min("doc_id").alias("id"), F.max("doc_id").alias("last"), *(F.first(c).alias(c) for c in ("bands", *sketch))
        )
    )
    copied = sets.where("id <> last").select(*same, "id")
    copies = known.select("doc_id", *same).join(copied, same).select("doc_id", "id").where("doc_id <> id")

    keys = sets.select("id", F.explode("bands").alias("band"))
    crowded = keys.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    members = settle(keys.join(crowded, "band").join(sets.select("id", "n_shingles", *sketch), "id"))

    links, component = None, None
    for turn in ("drawn", "all"):
        rows = members.withColumn("component", F.col("id"))
        if component is not None:
            rows = members.join(component, "id", "left").withColumn("component", F.coalesce("component", "id"))
        if turn == "all":
            others = rows.alias("y")
            pick = F.col("x.id") < F.col("y.id")
        else:
            whole = F.struct("id", "n_shingles", *sketch, "component")
            drawn = rows.groupBy("band").agg(F.min_by(whole, F.xxhash64("id", "band")).alias("drawn"))
            others = drawn.select("band", "drawn.*").alias("y")
            pick = F.col("x.id") != F.col("y.id")
        met = rows.alias("x").join(
            others,
            (F.col("x.band") == F.col("y.band")) & pick
            & (F.col("x.component") != F.col("y.component")) & _alike("x", "y", similarity),
        )
        pairs = met.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
        found = confirm(settle(pairs), docs, hundredths, shingle_words)
        links = found if component is None else found.union(component.select("id", "component"))
        component = settle(connected_components(links))

    return _labelled(signed, copies, component)


def _labelled(signed: DataFrame, copies: DataFrame, component: DataFrame) -> DataFrame:
    """Attach to every document the component of the set it holds."""
    moved = copies.groupBy("doc_id").agg(F.min("id").alias("id")).join(component, "id", "left")
    moved = moved.select("doc_id", F.coalesce("component", "id").alias("component_id"))
    own = component.toDF("doc_id", "component_id")
    named = own.join(moved, "doc_id", "left_anti").union(moved)
    return (
        signed.select("doc_id", "n_shingles")
        .join(named, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents at a similarity of 0.85."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), hundredths=85)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that came in, with one of each group at a similarity of 0.8 or more."""
    docs = one_row_per_id(docs)
    surplus = settle(near_duplicates(docs, hundredths=80).where(~F.col("kept")).select("doc_id"))
    return docs.join(maybe_broadcast(surplus), "doc_id", "left_anti").select(*docs.columns)
