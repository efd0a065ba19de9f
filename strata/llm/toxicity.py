"""Toxicity of texts, with neutral mentions of groups of people kept harmless.

The features are the words of a text and the first four to six bytes of each, so that
inflected forms of an insult count together. A logistic model is fitted to features that
are clearly tied to either label. Where labelled texts name a group of people, the fit also
sees them with the name swapped for that of another group, and every change of the score
under the swap is penalised. What is left of a group name's weight is what all groups
share, so a mention alone does not make a text toxic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.learning import Sample, fold, labelled_sample, prior_shift, sigmoid
from strata.llm.storage import brought_back, read_table, set_aside
from strata.llm.texts import mix, utf8_values, word_hashes

FEATURE_BITS = 20
REJECT_FROM = 0.3

# Names of groups of people that are swapped for one another, by language.
GROUP_NAMES = (
    ("women", "men", "muslims", "christians", "jews", "hindus", "blacks", "whites", "asians", "immigrants", "gays", "lesbians", "disabled", "elderly"),
    ("femmes", "hommes", "musulmans", "chrétiens", "juifs", "noirs", "blancs", "asiatiques", "immigrés", "homosexuels", "handicapés"),
    ("frauen", "männer", "muslime", "christen", "juden", "schwarze", "weiße", "asiaten", "einwanderer", "schwule", "behinderte"),
    ("mujeres", "hombres", "musulmanes", "cristianos", "judíos", "negros", "blancos", "asiáticos", "inmigrantes", "homosexuales", "discapacitados"),
)


@dataclass
class ToxicityModel:
    """One weight per feature number; ``offset`` is the log odds of an empty text."""

    weights: np.ndarray
    offset: float

    def log_odds(self, features: np.ndarray) -> float:
        """Log odds of a toxic text from its features, each counted once."""
        features = features[self.weights[features] != 0]
        return float(self.weights[np.unique(features)].sum(dtype=np.float64) + self.offset)


def _letters() -> np.ndarray:
    """Byte values with everything but letters and non-ASCII bytes as a space."""
    table = np.full(256, 0x20, dtype=np.uint8)
    for span in (slice(65, 91), slice(97, 123), slice(128, 256)):
        table[span] = np.arange(256)[span]
    return table


_LETTERS = _letters()


def word_parts(data: np.ndarray) -> np.ndarray:
    """Feature numbers of all words and word beginnings, repeats included."""
    plain = _LETTERS[data]
    gap = np.ones(len(plain) + 1, dtype=bool)
    gap[1:] = plain == 0x20
    starts = np.flatnonzero(gap[:-1] & ~gap[1:])
    found = [mix(word_hashes(plain))]
    if len(starts):
        padded = np.concatenate([np.where((plain >= 65) & (plain < 91), plain + 32, plain), np.full(6, 0x20, np.uint8)]).astype(np.uint64)
        code, whole = np.zeros(len(starts), dtype=np.uint64), np.ones(len(starts), dtype=bool)
        for k in range(6):
            letter = padded[starts + k]
            whole &= letter != 0x20
            code = (code << np.uint64(8)) | letter
            if k >= 3:
                found.append(mix(code[whole] * np.uint64(8) + np.uint64(k)))
    return (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _parts_of(word: str) -> np.ndarray:
    return np.unique(word_parts(np.frombuffer(word.encode(), dtype=np.uint8)))


def swap_changes(sample: Sample) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """What swapping group names does to the labelled texts.

    For each ordered pair of names of a language: the features lost, the features gained,
    and the share of sampled texts that contain the first name.
    """
    lost, gained, shares = [], [], []
    present = np.bincount(sample.features, minlength=1 << FEATURE_BITS) / max(1, len(sample.labels))
    for names in GROUP_NAMES:
        parts = {name: _parts_of(name) for name in names}
        for name in names:
            share = present[parts[name]].min()
            for other in names:
                if other != name and share:
                    lost.append(parts[name])
                    gained.append(parts[other])
                    shares.append(share / (len(names) - 1))
    return lost, gained, np.array(shares)


def _tie(with_toxic: np.ndarray, with_clean: np.ndarray, share: float) -> np.ndarray:
    """Likelihood ratio statistic of a feature's texts against the toxic share of all texts."""
    seen = np.maximum(with_toxic + with_clean, 1)
    one = with_toxic * np.log(np.maximum(with_toxic, 1) / (seen * share))
    return 2 * (one + with_clean * np.log(np.maximum(with_clean, 1) / (seen * (1 - share))))


def train(
    sample: Sample, swap_penalty: float = 30.0, weight_decay: float = 1e-4, steps: int = 400
) -> ToxicityModel:
    """Fit the logistic model with the swap penalty.

    A feature takes part if its tie to a label is stronger than the strongest that chance
    gives among all features seen. With a single label in the sample all texts get that
    label's smoothed frequency.
    """
    size, labels = 1 << FEATURE_BITS, sample.labels.astype(np.int64)
    toxic, clean = int((labels == 1).sum()), int((labels == 0).sum())
    if not toxic or not clean:
        return ToxicityModel(np.zeros(size, np.float32), float(np.log((toxic + 1) / (clean + 1))))
    rows = sample.rows
    with_toxic = np.bincount(sample.features[labels[rows] == 1], minlength=size)
    with_clean = np.bincount(sample.features[labels[rows] == 0], minlength=size)
    kept = _tie(with_toxic, with_clean, toxic / (toxic + clean)) > 2 * np.log(max(2, np.count_nonzero(with_toxic + with_clean)))
    lost, gained, shares = swap_changes(sample)
    for part in (*lost, *gained):
        kept[part] = True

    number = np.cumsum(kept) - 1
    used = kept[sample.features]
    at_row, at_feature = rows[used], number[sample.features[used]]
    width = int(kept.sum())
    weights, offset = np.zeros(width), float(np.log(toxic / clean))
    balance = np.where(labels == 1, 0.5 / toxic, 0.5 / clean)
    speed, offset_speed = np.full(width, 1e-8), 1e-8
    for _ in range(steps):
        chance = sigmoid(np.bincount(at_row, weights[at_feature], len(labels)) + offset)
        error = balance * (chance - labels)
        slope = np.bincount(at_feature, error[at_row], width) + weight_decay * weights
        for out, into, share in zip(lost, gained, shares):
            change = weights[number[into]].sum() - weights[number[out]].sum()
            slope[number[into]] += swap_penalty * share * change
            slope[number[out]] -= swap_penalty * share * change
        speed += slope**2
        offset_speed += error.sum() ** 2
        weights -= 0.3 * slope / np.sqrt(speed)
        offset -= 0.3 * error.sum() / np.sqrt(offset_speed)
    full = np.zeros(size, dtype=np.float32)
    full[kept] = weights
    even_odds = float(np.log(toxic / clean))
    return ToxicityModel(full, offset + even_odds + prior_shift(sample))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that the whole ``text`` is toxic, and ``predicted``.

    A null text counts as empty and gets the score of a text without words.
    """

    @F.arrow_udf("double")
    def rate(text: pa.Array) -> pa.Array:
        return pa.array(sigmoid(np.array([model.log_odds(word_parts(data)) for data in utf8_values(text)], dtype=float)))

    rated = docs.withColumn("score", rate(F.col("text").cast("string")))
    return rated.withColumn("predicted", (F.col("score") >= REJECT_FROM).cast("int"))


def learn(docs: DataFrame, labels: DataFrame, per_label: int = 3500) -> ToxicityModel:
    """A model from about ``per_label`` texts of each ``toxic`` label."""
    return train(labelled_sample(docs, labels.select("doc_id", F.col("toxic").alias("label")), word_parts, per_label))


def _labelled_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labels").where(fold("doc_id", 4) != 2)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three of four folds of the ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = learn(docs, _labelled_part(spark, tables_dir))
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    return score(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def keep_harmless(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the toxicity classifier does not reject."""
    model = learn(read_table(spark, tables_dir, "documents"), _labelled_part(spark, tables_dir))
    return brought_back(score(set_aside(docs, "text"), model).where("predicted = 0"), docs.columns)
