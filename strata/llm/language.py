"""Language identification from averaged subword embeddings.

A text is the average of the embeddings of its subwords: runs of three and four bytes
within a word, its boundaries included, hashed into a fixed table. A linear softmax over
that average gives the language. Table and softmax are trained together by stochastic
gradient descent on a bounded sample of each language; a held-back part of the sample sets
the temperature of the probabilities and the level under which a prediction counts as
unsure.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.learning import Sample, fold, labelled_sample
from strata.llm.storage import read_table
from strata.llm.texts import utf8_values

BUCKET_BITS = 16
PIECE_BYTES = 1 << 20
UNKNOWN = "und"


def _plain() -> np.ndarray:
    """Byte values with A-Z as a-z and everything but letters and non-ASCII bytes as a space."""
    table = np.full(256, 0x20, dtype=np.uint64)
    table[97:123] = table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


_PLAIN = _plain()


def subwords(data: np.ndarray) -> np.ndarray:
    """Table rows of all subwords of a text, repeats included."""
    text = np.full(len(data) + 2, 0x20, dtype=np.uint64)
    text[1:-1] = _PLAIN[data]
    gap = text == 0x20
    found = []
    for size in (3, 4):
        if len(text) < size:
            continue
        last = len(text) - size + 1
        code, inner = np.full(last, size, dtype=np.uint64), np.zeros(last, dtype=bool)
        for k in range(size):
            code = (code << np.uint64(8)) | text[k : last + k]
            if 0 < k < size - 1:
                inner |= gap[k : last + k]
        found.append(((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS))[~inner])
    return np.concatenate(found).astype(np.int64) if found else np.zeros(0, dtype=np.int64)


def pieces(data: np.ndarray, size: int = PIECE_BYTES) -> Iterator[np.ndarray]:
    """A text in pieces of about ``size`` bytes that end where a word ends."""
    start = 0
    while start < len(data):
        stop = start + size
        while stop < len(data):
            gaps = np.flatnonzero(_PLAIN[data[stop : stop + size]] == 0x20)
            if len(gaps):
                stop += int(gaps[0])
                break
            stop += size
        yield data[start:stop]
        start = stop


@dataclass
class LanguageModel:
    """Summed class scores per table row, ready to average over a text."""

    languages: list[str]
    table: np.ndarray
    offset: np.ndarray
    temperature: float
    unsure_below: float

    def scores(self, data: np.ndarray) -> np.ndarray:
        """Probability per language of one text."""
        total, count = np.zeros(len(self.languages)), 0
        for piece in pieces(data):
            rows = subwords(piece)
            total += self.table[rows].sum(axis=0, dtype=np.float64)
            count += len(rows)
        return _softmax((total / max(1, count) + self.offset) / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(sample: Sample, dimensions: int = 16, passes: int = 6, rate: float = 0.5, kept_accuracy: float = 0.99) -> LanguageModel:
    """Fit embeddings and softmax on the sample; every tenth row only calibrates.

    ``kept_accuracy`` is the accuracy that predictions above ``unsure_below`` reach on the
    calibration rows.
    """
    languages = sorted(set(sample.labels.tolist()))
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((1 << BUCKET_BITS, 1), np.float32), np.zeros(1), 1.0, 0.0)
    truth = np.searchsorted(languages, sample.labels)
    random = np.random.default_rng(11)
    vectors = random.normal(0, 0.1, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    weights = np.zeros((dimensions, len(languages)), dtype=np.float32)
    offset = np.zeros(len(languages), dtype=np.float32)
    usable = np.flatnonzero(np.diff(sample.starts) > 0)
    held = usable[usable % 10 == 9]
    used = usable[usable % 10 != 9]
    shares = [sample.counts[sample.starts[i] : sample.starts[i + 1]] for i in range(len(truth))]
    shares = [s / max(s.sum(), 1) for s in shares]
    for turn in range(passes):
        step = rate * (1 - turn / passes)
        for i in random.permutation(used):
            rows, share = sample.row(i), shares[i]
            average = share @ vectors[rows]
            error = _softmax(average @ weights + offset)
            error[truth[i]] -= 1
            pull = weights @ error
            weights -= step * np.outer(average, error)
            offset -= step * 0.1 * error
            vectors[rows] -= (step * 10 * share)[:, None] * pull
    table = (vectors @ weights).astype(np.float32)
    check = held if len(held) else usable
    if not len(check):
        return LanguageModel(languages, table, offset, 1.0, 0.0)
    raw = np.array([shares[i] @ table[sample.row(i)] + offset for i in check])
    losses = {t: -np.log(_softmax(raw / t)[np.arange(len(check)), truth[check]] + 1e-12).mean() for t in np.geomspace(0.05, 5, 40)}
    temperature = float(min(losses, key=losses.get))
    best = _softmax(raw / temperature)
    order = np.argsort(-best.max(axis=1))
    right = np.cumsum((best.argmax(axis=1) == truth[check])[order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(right >= kept_accuracy)
    level = float(best.max(axis=1)[order[enough[-1]]]) if len(enough) else 1.0
    return LanguageModel(languages, table, offset, temperature, level)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``sure`` for each whole ``text``.

    A null text or one without letters gives ``und`` with score 0. ``sure`` is false where
    the score lies under the calibrated level.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double, sure: boolean>")
    def guess(text: pa.Array) -> pa.Array:
        names, scores, sure = [], [], []
        for data in utf8_values(text):
            start = _PLAIN[data[:4096]]
            letters = bool(((start >= 97) & (start < 123)).any())
            if not letters and not any(map(str.isalpha, data.tobytes().decode("utf-8", "replace"))):
                names.append(UNKNOWN), scores.append(0.0), sure.append(False)
                continue
            chances = model.scores(data)
            best = int(chances.argmax())
            names.append(model.languages[best])
            scores.append(float(chances[best]))
            sure.append(bool(chances[best] >= model.unsure_below))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(sure, pa.bool_())],
            names=["lang_pred", "score", "sure"],
        )

    return docs.withColumn("_guess", guess(F.col("text").cast("string"))).select(*docs.columns, "_guess.*")


def learn(docs: DataFrame, per_language: int = 1500) -> LanguageModel:
    """A model from about ``per_language`` texts of every language named in ``lang``."""
    return train(labelled_sample(docs, docs.select("doc_id", F.col("lang").alias("label")), subwords, per_language))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds of the ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = learn(docs.where(~held_out))
    found = predict(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.drop("text")
