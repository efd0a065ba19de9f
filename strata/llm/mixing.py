"""A training mix of several sources, drawn to target weights.

The words of each source are packed, document after document, into blocks of one length.
The mix is a row of slots, cut into output shards. For every shard the number of slots per
source is drawn from a multinomial distribution over the targets; the draw is stratified,
so the counts stay close to their means. The slots of a source are numbered through, each
number is mapped to a block by a pseudorandom permutation of the source's blocks, and the
blocks are joined by that index. A source with a target above its size starts over with
another permutation, so no block is taken twice before all were taken once.

Everything is built from DataFrame functions. Running word counts come from a range
partitioning over (source, id), so a source that holds most of the rows is spread over
many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import brought_back, one_row_per_id, read_table, set_aside, settle
from strata.operators.combine import maybe_broadcast

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
BLOCK_WORDS = 64
SHARD_SLOTS = 4096
# A prime far above any block count, so that stepping by it visits every block once.
STRIDE = 2_870_177_450_012_600_261
WORD = r"[^\x20\x09-\x0D]+"


def running_start(rows: DataFrame, order: Sequence[Column], size: str) -> DataFrame:
    """``rows`` with ``start``: the sum of ``size`` over all rows before, in the given order.

    Rows are range partitioned; only one total per partition is summed up in one place.
    """
    parts = settle(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    total = parts.groupBy("part").agg(F.sum(size).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = total.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    found = parts.withColumn("start", F.coalesce(F.sum(size).over(inside), F.lit(0)))
    return found.join(F.broadcast(base), "part").withColumn("start", F.col("start") + F.col("base")).drop("part", "base")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``sources`` (``source, source_size, ...``) with ``target``, the words the mix should take.

    Weights go round over the sources in the order of their names, null last. Targets share
    the sum of all sizes by weight; none exceeds ``most`` times its source's size, and the
    others share what that leaves.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights)) + 1)
    limit = F.col("source_size") * most
    ranked = sources.withColumn("weight", weight).withColumn("level", limit / F.col("weight"))
    upto = Window.orderBy("level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    filled = (
        ranked.withColumn("capped", F.sum(limit).over(upto))
        .withColumn("left", F.sum("weight").over(everything) - F.sum("weight").over(upto) + F.col("weight"))
        .withColumn("share", (F.sum("source_size").over(everything) - F.col("capped") + limit) / F.col("left"))
    )
    # The first source, by level, whose share stays under its limit fixes the share of the rest.
    common = F.min(F.when(F.col("share") <= F.col("level"), F.struct("level", "share"))).over(everything)["share"]
    return filled.withColumn("common", common).select(
        *sources.columns,
        F.least(limit.cast("double"), F.coalesce(F.col("common") * F.col("weight"), limit.cast("double"))).alias("target"),
    )


def with_unnamed_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with ``unnamed_row``, which tells the rows without an id apart (with an id: 0)."""
    unnamed = docs.where("doc_id is null")
    if unnamed.isEmpty():
        return docs.withColumn("unnamed_row", F.lit(0).cast("long"))
    numbered = settle(unnamed.withColumn("unnamed_row", F.monotonically_increasing_id()))
    return docs.where("doc_id is not null").withColumn("unnamed_row", F.lit(0).cast("long")).unionByName(numbered)


def _with_taken(rows: DataFrame, taken: DataFrame, how: str) -> DataFrame:
    """``rows`` joined to what the mix takes of each, rows without an id included."""
    taken = taken.withColumnsRenamed({"doc_id": "taken_id", "unnamed_row": "taken_row"})
    same = rows["doc_id"].eqNullSafe(taken["taken_id"]) & (rows["unnamed_row"] == taken["taken_row"])
    return rows.join(taken, same, how).drop("taken_id", "taken_row")


def sized_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, unnamed_row, source, size`` with the number of words of every whole text (null: 0)."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(F.col("doc_id").cast("long"), "unnamed_row", F.col("source").cast("string"), size.alias("size"))


def _drawn_slots(spark: SparkSession, sources: DataFrame) -> DataFrame:
    """``shard, source_number, slot``: the source of every slot, its slots numbered through."""
    ends = sources.agg(F.sort_array(F.collect_list(F.struct("source_number", "slots"))).alias("list")).first()["list"]
    total = sum(r["slots"] for r in ends)
    shards = int(-(-total // SHARD_SLOTS))
    upto, bounds = 0.0, []
    for r in ends:
        upto += r["slots"] / total if total else 0.0
        bounds.append(upto)
    width = F.least(F.lit(SHARD_SLOTS), F.lit(int(-(-total // 1))) - F.col("id") * SHARD_SLOTS)
    jitter = F.pmod(F.xxhash64("id", "place"), F.lit(1 << 30)) / float(1 << 30)
    place = (F.col("place") + jitter) / F.col("width")
    number = F.size(F.filter(F.array(*map(F.lit, bounds[:-1])), lambda b: b <= place)) if len(bounds) > 1 else F.lit(0)
    counts = (
        spark.range(shards).withColumn("width", width)
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.col("width") - 1)))
        .groupBy(F.col("id").alias("shard"), number.alias("source_number")).agg(F.count(F.lit(1)).alias("n"))
    )
    before = Window.partitionBy("source_number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("n").over(before), F.lit(0))
    # One count stands for many slots, so the counts are dealt out again before they unfold.
    tasks = max(1, min(shards, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return counts.withColumn("first", first).repartition(tasks, "shard", "source_number").select(
        "shard", "source_number", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n") - 1)).alias("slot")
    )


def taken_spans(docs: DataFrame, weights: Sequence[float] = WEIGHTS, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The mix as spans of documents, and the documents with their sizes and targets.

    ``docs`` needs ``doc_id, text, source``, one row per id; rows without an id are told apart
    by ``unnamed_row``, which is added where it is missing. A span row has ``shard``, ``round``
    (how often the source was gone through before), ``doc_id``, ``unnamed_row``, ``first_word``
    and ``n_words``. Documents without words take no part. Weights follow ``source_targets``.
    """
    spark = docs.sparkSession
    if "unnamed_row" not in docs.columns:
        docs = with_unnamed_rows(docs)
    order = [F.col("source").asc_nulls_last(), F.col("doc_id").asc_nulls_last(), F.col("unnamed_row")]
    placed = running_start(settle(sized_documents(docs)), order, "size")
    totals = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("start").alias("source_start"))
    blocks = F.ceil(F.col("source_size") / block_words)
    slots = F.when(F.col("source_size") > 0, F.col("target") * F.col("blocks") / F.col("source_size")).otherwise(0.0)
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = settle(
        source_targets(totals, weights).withColumn("blocks", blocks).withColumn("slots", slots).withColumn("source_number", number)
    )
    documents = settle(
        placed.alias("d").join(maybe_broadcast(sources).alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
        .select("doc_id", "unnamed_row", "size", "source_size", "target", "source_number", (F.col("start") - F.col("source_start")).alias("start"))
    )
    whole = "decimal(38,0)"
    turn = F.floor(F.col("slot") / F.col("blocks"))
    shift = F.pmod(F.xxhash64("source_number", "round"), F.col("blocks"))
    block = (F.pmod(F.col("slot"), F.col("blocks")).cast("decimal(19,0)") * F.lit(STRIDE).cast("decimal(19,0)") + shift).cast(whole) % F.col("blocks")
    chosen = (
        _drawn_slots(spark, sources).join(maybe_broadcast(sources.select("source_number", "blocks")), "source_number")
        .withColumn("round", turn).where(F.col("round") < MOST_REPEATS)
        .select("shard", "round", "source_number", block.cast("long").alias("block"))
    )
    end = F.col("start") + F.col("size")
    parts = documents.where("size > 0").withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words)))
    )
    low, high = F.greatest("start", F.col("block") * block_words), F.least(end, (F.col("block") + 1) * block_words)
    parts = parts.select("source_number", "block", "doc_id", "unnamed_row", (low - F.col("start")).alias("first_word"), (high - low).alias("n_words"))
    spans = chosen.join(parts, ["source_number", "block"]).select("shard", "round", "doc_id", "unnamed_row", "first_word", "n_words")
    return spans, documents


def mix_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words the mix of all documents takes, repeats counted."""
    docs = one_row_per_id(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    spans, documents = taken_spans(docs)
    taken = spans.groupBy("doc_id", "unnamed_row").agg(F.sum("n_words").alias("taken"))
    return _with_taken(documents, taken, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_texts(docs: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """``docs`` as the mix takes them: per round, one row with the words taken from a document.

    A document taken whole keeps its text as it is. One cut by block borders keeps the taken
    words with the white space before them. ``n_chars`` is counted anew; a document that the
    mix does not take is gone.
    """
    columns, counted = docs.columns, dict(docs.dtypes).get("n_chars")
    docs = with_unnamed_rows(set_aside(one_row_per_id(docs), "doc_id", "text", "source", "n_chars"))
    spans, _ = taken_spans(docs, weights)
    pieces = spans.groupBy("doc_id", "unnamed_row", "round").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("pieces"), F.sum("n_words").alias("n")
    )
    words = F.regexp_extract_all("text", F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"), F.lit(1))
    cut = F.array_join(
        F.flatten(F.transform("pieces", lambda p: F.slice(F.col("words"), (p["first_word"] + 1).cast("int"), p["n_words"].cast("int")))), ""
    )
    joined = _with_taken(docs, pieces, "inner").withColumn("words", words)
    text = F.when(F.size("words") == F.col("n"), F.col("text")).otherwise(cut)
    mixed = joined.withColumn("text", text)
    if counted:
        mixed = mixed.withColumn("n_chars", F.char_length("text").cast(counted))
    return brought_back(mixed, columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that came in, mixed to the default weights of their sources."""
    return mixed_texts(docs)
