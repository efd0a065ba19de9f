"""Document fingerprints that keep every shingle hash below a fixed fraction of the range.

A text's words, in lower case, give the hashes of all runs of five words. The fingerprint
keeps the hashes in the lowest quarter of the hash range, and the smallest hash of all, so
that a short text has one too. Because the threshold is the same for every text, the
fingerprint of several texts together is the union of theirs, and two fingerprints tell the
likeness of texts of very unequal length. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import one_row_per_id, read_table, settle
from strata.operators.combine import maybe_broadcast

SHINGLE_WORDS = 5
# Hashes are whole numbers below 2^32; those in the lowest quarter stay.
THRESHOLD = 1 << 30
ROWS_PER_BUCKET = 2000
SEGMENTS = 256


def with_hashes(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with the sorted kept hashes of the whole column ``text`` as ``name``."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    held = docs.withColumn("_words", words)
    last = F.greatest(F.size("_words") - SHINGLE_WORDS, F.lit(0))
    shingle = lambda i: F.xxhash64(*[F.get(F.col("_words"), i + k) for k in range(SHINGLE_WORDS)])
    held = held.withColumn("_all", F.when(F.size("_words") > 0, F.transform(F.sequence(F.lit(0), last), shingle)).otherwise(F.array().cast("array<long>")))
    # The upper half of a hash still tells on which side of the threshold it lies.
    short = F.transform("_all", lambda h: F.shiftrightunsigned(h, 32))
    return held.withColumn("_all", short).withColumn(name, _kept("_all")).drop("_words", "_all")


def _kept(hashes: str | Column) -> Column:
    """The hashes below the threshold, sorted, or the smallest one where none is."""
    low = F.filter(hashes, lambda h: h < THRESHOLD)
    return F.when(F.size(low) > 0, F.sort_array(F.array_distinct(low))).otherwise(F.array_compact(F.array(F.array_min(hashes))))


def merged(a: str, b: str) -> Column:
    """The fingerprint of the shingles of both texts together."""
    return _kept(F.array_union(a, b))


def as_text(hashes: str | Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each kept hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def likeness(a: str, b: str) -> Column:
    """Estimated share of common shingles, 0 to 1; two empty texts are alike."""
    shared = F.size(F.array_intersect(a, b))
    together = F.size(a) + F.size(b) - shared
    return F.when(together == 0, 1.0).otherwise(shared / together)


def containment(a: str, b: str) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` holds, 0 to 1; 1 for an empty ``a``."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def _bucket_of(docs: DataFrame, key: str) -> Column:
    """A bucket number that never falls as the id grows, with a few thousand rows each."""
    steps = [i / SEGMENTS for i in range(SEGMENTS + 1)]
    row = docs.agg(F.percentile_approx(key, steps, 10000).alias("bounds"), F.count(key).alias("n"), F.min(key).alias("low"), F.max(key).alias("high")).first()
    bounds = sorted({row["low"], *(row["bounds"] or []), row["high"]} - {None}) or [0]
    inner = max(1, -(-row["n"] // (SEGMENTS * ROWS_PER_BUCKET)))
    starts = F.array(*[F.lit(int(b)).cast("long") for b in bounds])
    segment = F.greatest(F.size(F.filter(starts, lambda b: b <= F.col(key))), F.lit(1))
    if inner == 1:
        return segment.cast("long")
    low, high = F.get(starts, segment - 1), F.coalesce(F.get(starts, segment), F.lit(int(bounds[-1]) + 1))
    return segment.cast("long") * inner + F.least(F.floor((F.col(key) - low) / (high - low) * inner), F.lit(inner - 1))


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>``: the columns of the row with the next higher ``key``.

    The row after the last is the first. Rows with a null key have no next row. Rows move
    once, to buckets of neighbouring keys; the first row of each bucket is sent to the
    bucket before it as well.
    """
    ids = docs.select(key).where(F.col(key).isNotNull())
    bucket = _bucket_of(ids, key)
    firsts = ids.groupBy(bucket.alias("bucket")).agg(F.min(key).alias(key))
    firsts = settle(firsts.withColumn("stretch", F.floor(F.col("bucket") / 4096)))
    ends = firsts.groupBy("stretch").agg(F.max("bucket").alias("last"))
    before = F.lag("bucket").over(Window.partitionBy("stretch").orderBy("bucket"))
    carried = F.coalesce(F.lag("last").over(Window.orderBy("stretch")), F.max("last").over(Window.partitionBy()))
    carried = ends.select("stretch", carried.alias("carried"))
    guests = firsts.withColumn("before", before).join(carried, "stretch").select(key, F.coalesce("before", "carried").alias("bucket"))
    # Rows travel as one column, so none of theirs clashes with the helpers. Rows without a key
    # are spread over buckets of their own.
    spread = F.when(F.col(key).isNull(), F.floor(F.rand(7) * -4096) - 1).otherwise(bucket)
    own = docs.select(F.struct(*docs.columns).alias("row"), spread.alias("bucket"), F.lit(False).alias("guest"))
    guests = maybe_broadcast(settle(guests.select(F.col(key).alias("key"), "bucket")))
    sent = docs.select(F.struct(*docs.columns).alias("row")).join(guests, F.col(f"row.{key}") == F.col("key"))
    both = own.unionByName(sent.select("row", "bucket", F.lit(True).alias("guest")))
    ahead = Window.partitionBy("bucket").orderBy("guest", f"row.{key}")
    following = F.lead(F.struct(*[F.col(f"row.{c}") for c in columns])).over(ahead)
    found = both.withColumn("following", following).where(~F.col("guest"))
    is_set = F.col(f"row.{key}").isNotNull()
    return found.select("row.*", *[F.when(is_set, F.col("following")[c]).alias(f"next_{c}") for c in columns])


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edited text of each.

    The edit replaces the last quarter of a text by the start of the next document's, so the
    result shows how likeness answers to a known change.
    """
    docs = one_row_per_id(read_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))
    pairs = with_next(with_hashes(docs, "text", "hashes"), "doc_id", ["text", "hashes"])
    pairs = pairs.withColumn("n_chars", F.char_length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    start = F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), cut)
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut), start)
    pairs = with_hashes(pairs.withColumn("edited", edited), "edited", "edited_hashes")
    return pairs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text("hashes").alias("fingerprint"),
        as_text("edited_hashes").alias("edited_fingerprint"),
        likeness("hashes", "edited_hashes").alias("near_edited"),
        F.coalesce(likeness("hashes", "next_hashes"), F.lit(0.0)).alias("near_next"),
    )
