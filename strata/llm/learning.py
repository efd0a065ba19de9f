"""Shared parts of the text classifiers: a bounded labelled sample, folds, sparse rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import utf8_values


def fold(doc_id: str | Column, folds: int) -> Column:
    """A fold number that depends on the id alone."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")), F.lit(folds))


@dataclass
class Sample:
    """Feature rows of labelled texts: ``features[starts[i]:starts[i + 1]]`` belong to row i."""

    labels: np.ndarray
    features: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    totals: dict

    def row(self, i: int) -> np.ndarray:
        return self.features[self.starts[i] : self.starts[i + 1]]

    @property
    def rows(self) -> np.ndarray:
        """The row number of every feature entry."""
        return np.repeat(np.arange(len(self.labels)), np.diff(self.starts))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, extract: Callable[[np.ndarray], np.ndarray], per_label: int
) -> Sample:
    """Features of about ``per_label`` texts of each label, picked by a hash of the id.

    ``labels`` holds ``doc_id, label``; nulls do not count, and an id that repeats has its
    largest label. All labels are counted (``totals``); only the picked texts are read into
    features, inside the tasks, as distinct feature numbers with their counts.
    """
    labels = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    totals = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    if not totals:
        empty = np.zeros(0, dtype=np.int64)
        return Sample(empty, empty, empty.astype(np.float32), np.zeros(1, dtype=np.int64), {})
    share = F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, min(1.0, per_label / n))])
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_003)) / 1_000_003.0
    picked = F.broadcast(labels.where(drawn < share[F.col("label")]))

    def features(batches):
        for batch in batches:
            found = [np.unique(extract(data), return_counts=True) for data in utf8_values(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([f.astype(np.uint32).tobytes() for f, _ in found], pa.binary()),
                    pa.array([n.astype(np.float32).tobytes() for _, n in found], pa.binary()),
                ],
                names=["label", "features", "counts"],
            )

    kind = dict(labels.dtypes)["label"]
    rows = (
        docs.select("doc_id", "text").join(picked, "doc_id").select("label", F.col("text").cast("string"))
        .mapInArrow(features, f"label {kind}, features binary, counts binary").toArrow()
    )
    order = sorted(range(rows.num_rows), key=lambda i: (str(rows["label"][i]), rows["features"][i].as_py()))
    found = [np.frombuffer(rows["features"][i].as_py(), dtype=np.uint32) for i in order]
    counts = [np.frombuffer(rows["counts"][i].as_py(), dtype=np.float32) for i in order]
    values = np.array([rows["label"][i].as_py() for i in order])
    starts = np.concatenate(([0], np.cumsum([len(f) for f in found]))).astype(np.int64)
    joined = (lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, dtype=kind))
    return Sample(values, joined(found, np.uint32).astype(np.int64), joined(counts, np.float32), starts, totals)


def prior_shift(sample: Sample) -> float:
    """Log odds to add to a score learned on the sample, so that it fits all labelled rows."""
    drawn = [max(1, int((sample.labels == k).sum())) for k in (0, 1)]
    total = [max(1, sample.totals.get(k, 0)) for k in (0, 1)]
    return float(np.log(total[1] / total[0]) - np.log(drawn[1] / drawn[0]))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def platt_scale(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into log odds, by Newton steps on smoothed targets."""
    ones, zeros = float((labels == 1).sum()), float((labels == 0).sum())
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    x = np.column_stack([margins, np.ones_like(margins)])
    w = np.array([1.0, np.log((ones + 1) / (zeros + 1))])
    for _ in range(50):
        p = sigmoid(x @ w)
        slope = x.T @ (p - target) + 1e-3 * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return max(float(w[0]), 1e-3), float(w[1])
