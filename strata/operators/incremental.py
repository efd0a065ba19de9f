"""Batch high-water marks: slicing by a stored mark and committing the next one.

A mark is a date. Rows strictly after it form the slice of a run. The mark lives in a
small Parquet state table of ``(job, run_id, mark, committed_at)`` rows; the highest
``run_id`` of a job wins, so committing is an append and a crash before the commit
simply replays the same slice into the same overwrite. One writer per job is assumed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from strata.sources.workspace import path_exists

EPOCH = dt.date(1970, 1, 1)

STATE_SCHEMA = "job string, run_id bigint, mark date, committed_at timestamp"


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def after_mark(df: DataFrame, column: str, mark: dt.date | str) -> Column:
    """Condition "the day of ``column`` is strictly after ``mark``"; null days are false.

    For a timestamp column the condition is stated on the raw value (at or after the next
    midnight), so Parquet statistics and partition filters can use it.
    """
    day = as_date(mark)
    dtype = df.schema[column].dataType
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        # Text cast in Spark: the boundary is midnight in the session time zone, as to_date sees it.
        start = (day + dt.timedelta(days=1)).isoformat() + " 00:00:00"
        return F.col(column) >= F.lit(start).cast(dtype)
    if isinstance(dtype, DateType):
        return F.col(column) > F.lit(day)
    raise TypeError(f"column {column!r} is not a date or timestamp")


def filter_after_mark(df: DataFrame, column: str, mark: dt.date | str) -> DataFrame:
    """Rows whose ``column`` day is strictly after ``mark``; rows on the mark or null drop."""
    return df.filter(after_mark(df, column, mark))


def lookback_mark(as_of: dt.date | str, days: int) -> dt.date:
    """The mark of a late-data run: ``as_of`` minus ``days`` (``days`` > 0)."""
    if days <= 0:
        raise ValueError("lookback days must be positive")
    return as_date(as_of) - dt.timedelta(days=days)


def day_of(column: str, df: DataFrame) -> Column:
    dtype = df.schema[column].dataType
    return F.to_date(F.col(column)) if not isinstance(dtype, DateType) else F.col(column)


class MarkStore:
    """The stored marks of incremental jobs, as an append-only Parquet table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _history(self) -> DataFrame | None:
        if not path_exists(self.spark, self.path):
            return None
        return self.spark.read.schema(STATE_SCHEMA).parquet(self.path)

    def latest(self, job: str):
        """The newest state row of ``job`` (one row, read through a top-1 aggregate) or None."""
        hist = self._history()
        if hist is None:
            return None
        return (
            hist.filter(F.col("job") == job)
            .agg(F.max_by(F.struct("run_id", "mark"), "run_id").alias("s"))
            .select("s.*")
            .first()
        )

    def read(self, job: str, initial: dt.date | str = EPOCH) -> dt.date:
        """The stored mark of ``job``, or ``initial`` when it has none."""
        row = self.latest(job)
        return row.mark if row is not None and row.run_id is not None else as_date(initial)

    def commit(self, job: str, mark: dt.date) -> None:
        """Append the next state row of ``job``; call only after the run's outputs are written."""
        row = self.latest(job)
        run_id = (row.run_id + 1) if row is not None and row.run_id is not None else 1
        state = self.spark.createDataFrame(
            [(job, run_id, mark, dt.datetime.now())], STATE_SCHEMA
        )
        state.coalesce(1).write.mode("append").parquet(self.path)


def write_observed_max(
    df: DataFrame, column: str, write: Callable[[DataFrame], None], name: str = "slice"
) -> tuple[int, dt.date | None]:
    """Run ``write(df)`` and observe the row count and the latest day of ``column`` on the way.

    The statistics are collected by the write job itself (``observe``), so the slice is
    computed once.
    """
    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"), F.max(day_of(column, df)).alias("latest"))
    write(observed)
    metrics = obs.get
    return int(metrics.get("rows", 0) or 0), metrics.get("latest")


def incremental_run(
    slice_df: DataFrame,
    process: Callable[[DataFrame], dt.date | None],
    store: MarkStore,
    job: str,
    previous: dt.date,
) -> tuple[bool, dt.date]:
    """One incremental run over a pending slice.

    An empty slice leaves outputs and mark alone and returns ``(False, previous)``.
    Otherwise ``process(slice)`` writes the outputs (each replacing the previous one, so
    an output covers this slice only) and returns the latest day it saw; only then is
    that day committed as the new mark. A crash before the commit replays the same slice
    into the same overwrite on the next run.
    """
    if slice_df.isEmpty():
        return False, previous
    latest = process(slice_df)
    new_mark = latest if latest is not None else previous
    store.commit(job, new_mark)
    return True, new_mark
