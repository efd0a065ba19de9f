"""Variants of one word by a single letter, grouped under the most frequent spelling.

The search is a sorted permuterm index. Every word gets an end mark and is rotated; a rotation
without its last letter starts at the place of an edit and leaves the edited letter out:

* two words that differ in one letter have such a rotation in common;
* a word with a letter more shares one with a whole rotation of the shorter word.

Sorted, equal rotations lie side by side, so one scan finds all words near each other. Such a group
holds at most one word for each letter of the alphabet and the shorter word, however many words
there are.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import settle

LETTERS = "[A-Za-zÀ-ÿ]+"
END = "$"


def words_of(docs: DataFrame) -> DataFrame:
    """One row ``doc_id, word`` for every run of Latin letters in ``text``, A-Z as a-z."""
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"({LETTERS})"), F.lit(1))
    lower = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", lower.alias("word"))


def frequent_words(words: DataFrame, shortest: int, least: int) -> DataFrame:
    """The distinct words of ``shortest`` letters or more that occur ``least`` times or more, with their count."""
    long_enough = words.where(F.length("word") >= shortest)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def rotations(words: DataFrame) -> DataFrame:
    """Every rotation of the end-marked words, whole and without its last letter.

    ``whole`` tells the two kinds apart. ``counts`` is false where the letter left out equals the
    one before it: leaving out either gives the same word, which is to count once.
    """
    at = F.col("at")
    head = F.substring("word", F.lit(1), at)
    letter = F.substring("word", at + 1, F.lit(1))
    rotated = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    whole = rotated.select("word", "n", F.concat(F.substring("word", at + 1, F.length("word")), F.lit(END), head).alias("rotation"), F.lit(True).alias("whole"), F.lit(True).alias("counts"))
    skipped = rotated.where(at < F.length("word")).select(
        "word", "n", F.concat(F.substring("word", at + 2, F.length("word")), F.lit(END), head).alias("rotation"),
        F.lit(False).alias("whole"), ((at == 0) | (letter != F.substring("word", at, F.lit(1)))).alias("counts"),
    )
    return whole.union(skipped)


def near_words(words: DataFrame) -> DataFrame:
    """Per word with any near word: how many there are, and the most frequent with its count."""
    group = Window.partitionBy("rotation")
    by_count = group.orderBy(F.desc("n"), "word")
    this = F.struct((-F.col("n")).alias("minus_n"), "word")
    scanned = rotations(words).select(
        "word", "whole", "counts",
        F.count_if(~F.col("whole")).over(group).alias("edited"),
        F.count_if(F.col("whole")).over(group).alias("shorter"),
        F.count_if(~F.col("whole") & F.col("counts")).over(group).alias("longer"),
        F.row_number().over(by_count).alias("place"),
        F.first(this).over(by_count).alias("top"),
        F.lead(this).over(by_count).alias("next"),
    )
    near = F.when(F.col("whole"), F.col("longer")).otherwise(F.col("edited") - 1 + F.when(F.col("counts"), F.col("shorter")).otherwise(0))
    best = F.when(F.col("place") == 1, F.col("next")).otherwise(F.col("top"))
    found = scanned.select("word", near.alias("near"), best.alias("best")).where("best is not null")
    sums = found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    return sums.select("word", "n_near", F.col("best.word").alias("best"), (-F.col("best.minus_n")).alias("best_n"))


def roots(forms: DataFrame) -> DataFrame:
    """The last word that each ``word`` leads to by following ``form``.

    Counts grow along the way, so it has an end. Each turn doubles the steps taken.
    """
    led = settle(forms.select("word", F.col("form").alias("root")))
    while True:
        on = led.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if led.join(on, "root", "left_semi").isEmpty():
            return led
        led = settle(led.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root")))


def spelling_variants(words: DataFrame, shortest: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """Lead the spelling variants among ``words`` to their usual form.

    ``words`` has one row per occurrence in ``word``, made of letters; other columns and nulls are
    ignored. Words count from ``shortest`` letters and ``least`` occurrences on. Two are near if one
    letter more, less or changed makes them equal. A word's ``form`` is its most frequent near word
    (ties: the first in code-point order) if that occurs at least ``times`` times as often, and
    ``root`` is the last word reached by following forms.

    Returns ``word, form, root, n, n_near, form_n``, one row per word; no words give no rows.
    """
    counted = settle(frequent_words(words, shortest, least))
    near = counted.join(near_words(counted), "word", "left")
    usual = F.col("best_n") >= times * F.col("n")
    formed = settle(
        near.select(
            "word", F.when(usual, F.col("best")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best_n")).alias("form_n"),
        )
    )
    last = roots(formed.where("form is not null"))
    return formed.join(last, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
