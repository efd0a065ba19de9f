"""Text quality by a linear classifier on naive-Bayes-scaled n-gram indicators.

A word is reduced to its shape: runs of small letters, capitals and digits become one sign
each, other signs stay, and a word equal to the one before it is marked as a repeat. The
features are the shape runs of one to three words that a text contains. Each indicator is
scaled by the log ratio of its frequency in good and bad texts, and a linear model with
hinge loss is fitted to the scaled rows by dual coordinate descent. A logistic curve turns
its margin into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.learning import Sample, fold, labelled_sample, platt_scale, prior_shift, sigmoid
from strata.llm.storage import brought_back, read_table, set_aside
from strata.llm.texts import mix, utf8_values, word_hashes

FEATURE_BITS = 18
KEEP_FROM = 0.3


def _shapes() -> np.ndarray:
    """Byte values with letters and digits as one sign per kind and white space as a space."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] = ord("A")
    table[97:123] = ord("a")
    table[128:] = ord("a")
    table[48:58] = ord("0")
    table[[*range(0x09, 0x0E)]] = 0x20
    return table


_SHAPE = _shapes()


def shape_runs(data: np.ndarray, longest: int = 3) -> np.ndarray:
    """Feature numbers of all runs of one to ``longest`` word shapes, repeats included."""
    words = word_hashes(data)
    if not len(words):
        return np.zeros(0, dtype=np.int64)
    signs = _SHAPE[data]
    first = np.ones(len(signs), dtype=bool)
    first[1:] = signs[1:] != signs[:-1]
    shapes = word_hashes(np.where(signs == ord("A"), ord("^"), signs)[first].astype(np.uint8))
    shapes[1:] ^= np.where(words[1:] == words[:-1], np.uint64(0x5BD1E9955BD1E995), np.uint64(0))
    found = []
    for size in range(1, min(longest, len(shapes)) + 1):
        run = np.full(len(shapes) - size + 1, size, dtype=np.uint64)
        for k in range(size):
            run = mix(run ^ shapes[k : len(shapes) - size + 1 + k])
        found.append(run >> np.uint64(64 - FEATURE_BITS))
    return np.concatenate(found).astype(np.int64)


@dataclass
class QualityModel:
    """Weights of the scaled indicators, their scales, and the logistic curve of the margin."""

    weights: np.ndarray
    scales: np.ndarray
    bias: float
    slope: float
    offset: float

    def log_odds(self, features: np.ndarray) -> float:
        """Log odds of a good text from its features, each counted once."""
        known = np.unique(features[self.scales[features] != 0])
        length = np.sqrt(1 + (self.scales[known].astype(np.float64) ** 2).sum())
        return float(self.slope * (self.weights[known].sum(dtype=np.float64) + self.bias) / length + self.offset)


def train(sample: Sample, cost: float = 1.0, passes: int = 20, smoothing: float = 1.0) -> QualityModel:
    """Fit the model; every fifth row of the sample is left out and sets the logistic curve.

    With a single label in the sample all texts get that label's smoothed frequency.
    """
    size, labels = 1 << FEATURE_BITS, sample.labels.astype(np.int64)
    good, bad = int((labels == 1).sum()), int((labels == 0).sum())
    if not good or not bad:
        none = np.zeros(size, np.float32)
        return QualityModel(none, none, 0.0, 1.0, float(np.log((good + 1) / (bad + 1))))
    held = np.arange(len(labels)) % 5 == 4
    entry_rows = sample.rows
    use = ~held[entry_rows]
    in_good = np.bincount(sample.features[use & (labels[entry_rows] == 1)], minlength=size) + smoothing
    in_bad = np.bincount(sample.features[use & (labels[entry_rows] == 0)], minlength=size) + smoothing
    ratio = np.log(in_good / (good + 2 * smoothing)) - np.log(in_bad / (bad + 2 * smoothing))
    seen = in_good + in_bad > 2 * smoothing + 2
    ratio = np.where(seen, ratio, 0.0)

    sign = np.where(labels == 1, 1.0, -1.0)
    rows = [sample.row(i) for i in range(len(labels))]
    scales = [np.append(ratio[r], 1.0) / np.sqrt(1 + (ratio[r] ** 2).sum()) for r in rows]
    rows = [np.append(r, size) for r in rows]
    weights, alpha = np.zeros(size + 1), np.zeros(len(labels))
    limit = np.where(labels == 1, cost * min(1.0, bad / good), cost * min(1.0, good / bad))
    random = np.random.default_rng(5)
    for _ in range(passes):
        moved = 0.0
        for i in random.permutation(np.flatnonzero(~held)):
            slope = sign[i] * (weights[rows[i]] @ scales[i]) - 1
            now = min(max(alpha[i] - slope, 0.0), limit[i])
            if now != alpha[i]:
                weights[rows[i]] += (now - alpha[i]) * sign[i] * scales[i]
                moved, alpha[i] = max(moved, abs(now - alpha[i])), now
        if moved < 1e-3:
            break
    margins = np.array([weights[r] @ x for r, x in zip(rows, scales)])
    slope, offset = platt_scale(margins[held], labels[held])
    return QualityModel(
        (ratio * weights[:-1]).astype(np.float32), ratio.astype(np.float32), float(weights[-1]), slope, offset + prior_shift(sample)
    )


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that the whole ``text`` is good, and ``predicted``.

    A null text counts as empty and gets the score of a text without words.
    """

    @F.arrow_udf("double")
    def rate(text: pa.Array) -> pa.Array:
        return pa.array(sigmoid(np.array([model.log_odds(shape_runs(data)) for data in utf8_values(text)], dtype=float)))

    rated = docs.withColumn("score", rate(F.col("text").cast("string")))
    return rated.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def learn(docs: DataFrame, labels: DataFrame, per_label: int = 6000) -> QualityModel:
    """A model from about ``per_label`` texts of each ``quality`` label."""
    return train(labelled_sample(docs, labels.select("doc_id", F.col("quality").alias("label")), shape_runs, per_label))


def _labelled_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four of five folds of the ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = learn(docs, _labelled_part(spark, tables_dir))
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    return score(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the quality classifier does not reject."""
    model = learn(read_table(spark, tables_dir, "documents"), _labelled_part(spark, tables_dir))
    return brought_back(score(set_aside(docs, "text"), model).where("predicted = 1"), docs.columns)
