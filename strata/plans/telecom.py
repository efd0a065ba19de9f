"""Telecom jobs over call detail records delivered as daily files.

The incremental job keeps a high-water mark (a call date) in a state table. Each run
slices the calls dated strictly after the mark, replaces the caller summary with that
slice's summary, and only then commits the slice's latest call date as the new mark;
an empty slice changes nothing. Strategies: ``incremental`` (stored mark),
``lookback`` (the mark becomes ``as_of`` minus ``lookback_days``) and ``full_reload``
(the epoch; takes priority). Rows that arrive dated on or before the mark are never
processed by the incremental job; the replay report shows how many, and the streaming
pickup in ``strata.streaming`` keeps them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.incremental import (
    EPOCH,
    MarkStore,
    filter_after_mark,
    incremental_run,
    lookback_mark,
    write_observed_max,
)
from strata.operators.combine import maybe_broadcast, union_all
from strata.operators.metrics import group_metrics
from strata.operators.profile import profile_date_range
from strata.plans.common import read_csv_report, write_csv_report, write_parquet_table
from strata.sources.files import csv_sink, csv_tolerant_scan, require_some_loaded
from strata.sources.tables import read_table
from strata.sources.workspace import new_run_dir
from strata.streaming.summaries import AdditiveSummary, maintain_summary

JOB = "telecom_caller_summary"
CALL_FILE_SCHEMA = "call_id bigint, caller bigint, callee bigint, duration bigint, call_date date"
SUMMARY_SCHEMA = "caller bigint, total_duration bigint, call_count bigint"


def caller_summary(calls: DataFrame) -> DataFrame:
    """Per caller: total of non-null durations (0 if none) and number of calls."""
    return group_metrics(
        calls,
        ["caller"],
        {
            "total_duration": F.coalesce(F.sum("duration"), F.lit(0)).cast("bigint"),
            "call_count": F.count("call_id"),
        },
    ).orderBy("caller")


@dataclass(frozen=True)
class RunReport:
    """What one incremental run did."""

    previous_mark: dt.date
    slice_rows: int
    new_mark: dt.date
    wrote_output: bool


def effective_mark(
    stored: dt.date, strategy: str = "incremental", lookback_days: int = 0, as_of: dt.date | str | None = None
) -> dt.date:
    """The mark a run slices after: full reload beats lookback, which beats the stored mark."""
    if strategy == "full_reload":
        return EPOCH
    if strategy == "lookback" or lookback_days > 0:
        if as_of is None:
            raise ValueError("a lookback run needs an explicit as_of day")
        return lookback_mark(as_of, lookback_days)
    if strategy != "incremental":
        raise ValueError(f"unknown strategy {strategy!r}")
    return stored


def run_incremental(
    spark: SparkSession,
    calls: DataFrame,
    work_dir: str,
    strategy: str = "incremental",
    lookback_days: int = 0,
    as_of: dt.date | str | None = None,
    initial_mark: dt.date | str = EPOCH,
    skipped_floor: dt.date | None = None,
) -> RunReport:
    """One run of the incremental caller summary with state under ``work_dir``.

    ``skipped_floor`` is the earliest call date found in files that could not be loaded;
    the new mark then stays before it, so those rows are picked up once the files are
    repaired instead of being passed silently.
    """
    store = MarkStore(spark, f"{work_dir}/state")
    stored = store.read(JOB, initial_mark)
    mark = effective_mark(stored, strategy, lookback_days, as_of)
    pending = filter_after_mark(calls, "call_date", mark)
    seen: dict[str, int] = {"rows": 0}

    def process(slice_df: DataFrame) -> dt.date | None:
        def write(observed: DataFrame) -> None:
            csv_sink(caller_summary(observed), f"{work_dir}/caller_summary")

        rows, latest = write_observed_max(slice_df, "call_date", write, name=f"{JOB}-{id(seen)}")
        seen["rows"] = rows
        if skipped_floor is not None and latest is not None:
            latest = max(mark, min(latest, skipped_floor - dt.timedelta(days=1)))
        return latest

    wrote, new_mark = incremental_run(pending, process, store, JOB, mark)
    return RunReport(mark, seen["rows"], new_mark, wrote)


def read_summary(spark: SparkSession, work_dir: str) -> DataFrame:
    """The stored caller summary of a run, in caller order."""
    return read_csv_report(spark, f"{work_dir}/caller_summary", SUMMARY_SCHEMA).orderBy("caller")


def load_call_files(spark: SparkSession, paths: str | Sequence[str]) -> tuple[DataFrame, DataFrame, dt.date | None]:
    """Tolerant load of daily call files: good rows, the per-file audit, and the earliest
    call date in skipped files. That date is None when no file was skipped and the epoch when
    a skipped file has a line without a readable date. Fails if all files are bad."""
    rows, audit = csv_tolerant_scan(spark, paths, CALL_FILE_SCHEMA, track_min="call_date")
    try:
        require_some_loaded(audit)
        earliest = F.when(F.col("has_unread"), F.lit(EPOCH)).otherwise(F.col("min_call_date"))
        floor = audit.filter(F.col("status") == "skipped").agg(F.min(earliest)).first()[0]
        report = spark.createDataFrame(
            [tuple(r) for r in audit.select("file_name", "rows_loaded", "status").collect()],
            "file_name string, rows_loaded bigint, status string",
        )
    finally:
        audit.unpersist()
    return rows, report, floor


def run_incremental_files(
    spark: SparkSession, paths: str | Sequence[str], work_dir: str, **params
) -> tuple[RunReport, DataFrame]:
    """The incremental job over daily call files: tolerant load, per-file audit written
    beside the output, then one incremental run whose mark stays before the rows of any
    skipped file. Returns the run report and the audit as stored."""
    rows, audit, floor = load_call_files(spark, paths)
    stored_audit = write_csv_report(spark, audit, f"{work_dir}/load_audit")
    report = run_incremental(spark, rows.drop("file_name"), work_dir, skipped_floor=floor, **params)
    return report, stored_audit


LANDED_CALL_SCHEMA = CALL_FILE_SCHEMA + ", file_name string"


def caller_summary_from_stream(spark: SparkSession, bronze_folders: Sequence[str], work_dir: str) -> DataFrame:
    """Bring the caller summary up to date with every call file landed since the last call.

    A stream over each landed folder adds every micro-batch's per-caller totals to the
    stored summary (see ``strata.streaming.AdditiveSummary``); late rows count because no
    date mark is applied. Returns the whole summary.
    """
    summary = AdditiveSummary(
        spark,
        f"{work_dir}/caller_summary",
        ["caller"],
        {
            "total_duration": F.coalesce(F.col("duration"), F.lit(0)).cast("bigint"),
            "call_count": F.when(F.col("call_id").isNotNull(), 1).otherwise(0).cast("bigint"),
        },
    )
    maintain_summary(summary, bronze_folders, LANDED_CALL_SCHEMA, f"{work_dir}/checkpoints/caller_summary")
    stored = summary.read()
    if stored is None:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return stored.select("caller", "total_duration", "call_count")


MONTHLY_USAGE_SCHEMA = "caller bigint, month date, calls bigint, seconds bigint, active_days bigint"


def monthly_usage_from_stream(spark: SparkSession, bronze_folders: Sequence[str], work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the monthly usage per caller up to date with every call landed since the last call.

    The store keeps sums per caller and day, so days are counted once however many files bring
    their calls. A late call counts in its own month; calls without a date have a null month.
    """
    summary = AdditiveSummary(
        spark, f"{work_dir}/monthly_usage", ["caller", "call_date"],
        {"calls": F.lit(1).cast("bigint"), "seconds": F.coalesce(F.col("duration"), F.lit(0)).cast("bigint")}, ring=4,
    )
    maintain_summary(
        summary, bronze_folders, LANDED_CALL_SCHEMA, f"{work_dir}/checkpoints/monthly_usage", max_files_per_trigger=max_files_per_trigger
    )
    stored = summary.read()
    if stored is None:
        return spark.createDataFrame([], MONTHLY_USAGE_SCHEMA)
    return stored.groupBy("caller", F.trunc("call_date", "month").alias("month")).agg(
        F.sum("calls").alias("calls"), F.sum("seconds").alias("seconds"), F.count("call_date").alias("active_days")
    )


def delivery_marks(dates: DataFrame, start: dt.date = EPOCH) -> DataFrame:
    """The mark before and after the incremental run of each delivery day.

    Each run slices the rows delivered so far that are dated after the current mark and moves the
    mark to the slice's latest date. Rows delivered on earlier days can never be after the mark
    again, so the mark after a day is the running maximum of the latest call date per day.
    ``dates`` has ``file_date`` and ``call_date``.
    """
    per_day = dates.groupBy("file_date").agg(F.max("call_date").alias("day_max"))
    in_order = Window.orderBy("file_date")
    latest = F.greatest(F.lit(start), F.max("day_max").over(in_order))
    marks = per_day.select("file_date", latest.alias("mark_after"))
    return marks.withColumn("mark_before", F.lag("mark_after", 1, start).over(in_order))


def replay_daily_deliveries(calls: DataFrame, start: dt.date = EPOCH) -> DataFrame:
    """Replay the incremental job once per delivery day, in day order, in one pass.

    Each day's slice is its own rows dated after the previous mark (see ``delivery_marks``). The
    calls are first added up per delivery day and call date; everything after that works on this
    small table.
    """
    dates = calls.groupBy("file_date", "call_date").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("duration").alias("duration")
    )
    joined = dates.join(delivery_marks(dates, start), "file_date")
    in_slice = F.col("call_date") > F.col("mark_before")
    late = F.col("call_date") <= F.col("mark_before")
    return joined.groupBy("file_date").agg(
        F.sum(F.when(in_slice, F.col("calls")).otherwise(0)).alias("slice_rows"),
        F.coalesce(F.sum(F.when(in_slice, F.col("duration"))), F.lit(0)).cast("bigint").alias("slice_duration"),
        F.sum(F.when(late, F.col("calls")).otherwise(0)).alias("late_rows"),
        F.first("mark_after").alias("mark_after"),
    ).orderBy("file_date")


def missed_calls(calls: DataFrame, start: dt.date = EPOCH) -> DataFrame:
    """The calls that no daily run processes: dated on or before the mark that holds when their
    file is delivered. Calls without a date or on or before ``start`` are never due."""
    marks = delivery_marks(calls.select("file_date", "call_date"), start).select("file_date", "mark_before")
    due = filter_after_mark(calls, "call_date", start)
    # A few rows, one for each delivery day.
    return due.join(maybe_broadcast(marks), "file_date").where("call_date <= mark_before").select(*calls.columns)


def run_missed_calls_backfill(spark: SparkSession, calls: DataFrame, out_dir: str) -> DataFrame:
    """Store the missed calls for a later run as ``<out_dir>/backfill`` and total them per caller."""
    stored = write_parquet_table(spark, missed_calls(calls), f"{out_dir}/backfill")
    return stored.groupBy("caller").agg(
        F.count(F.lit(1)).alias("missed_calls"), F.coalesce(F.sum("duration"), F.lit(0)).alias("missed_duration"),
        F.min("call_date").alias("first_missed"), F.max("call_date").alias("last_missed"),
    )


def slices_after_marks(calls: DataFrame, marks: DataFrame) -> DataFrame:
    """Size, distinct callers, duration and latest date of the calls after each ``start_mark``.

    All marks are answered from one summary of the calls by date. A caller belongs to a slice
    exactly if their last call does, so callers are counted once, on that date.
    """
    by_caller = calls.where("call_date is not null").groupBy("caller", "call_date").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("duration").alias("duration")
    )
    last_calls = by_caller.groupBy("caller").agg(F.max("call_date").alias("call_date")).where("caller is not null")
    per_day = by_caller.select("call_date", "calls", "duration", F.lit(0).alias("callers")).union(
        last_calls.select("call_date", F.lit(0), F.lit(0), F.lit(1))
    )
    sums = ("calls", "callers", "duration")
    days = per_day.groupBy("call_date").agg(*[F.sum(c).alias(c) for c in sums])
    asked = marks.select("start_mark").distinct()
    both = days.withColumn("start_mark", F.lit(None).cast("date")).unionByName(
        asked.withColumn("call_date", F.col("start_mark")), allowMissingColumns=True
    )
    # From the latest day on; a mark comes before the calls of its own day, which it excludes.
    later = Window.orderBy(F.desc("call_date"), F.desc_nulls_last("start_mark")).rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max(F.when(F.col("start_mark").isNull(), F.col("call_date"))).over(later)
    totals = both.select("start_mark", *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(c) for c in sums], latest.alias("latest"))
    return totals.where("start_mark is not null")


def runs_of_replies(calls: DataFrame, params: DataFrame, current_mark: dt.date, as_of: dt.date) -> DataFrame:
    """The incremental run that each reply's settings lead to, every one from ``current_mark``.

    ``params`` has ``reply_id, processing_strategy, lookback_days``. A full reload starts at the
    epoch; otherwise days to look back count from ``as_of``.
    """
    lookback = F.when(F.col("lookback_days") > 0, F.date_sub(F.lit(as_of), F.col("lookback_days")))
    start = F.when(F.col("processing_strategy") == "full_reload", F.lit(EPOCH)).otherwise(F.coalesce(lookback, F.lit(current_mark)))
    started = params.select("reply_id", start.alias("start_mark"))
    return started.join(slices_after_marks(calls, started), "start_mark").select(
        "reply_id", "start_mark", F.col("calls").alias("slice_rows"), "callers",
        F.col("duration").alias("total_duration"), F.coalesce("latest", F.lit(current_mark)).alias("new_mark"),
    )


def number_activity(calls: DataFrame) -> DataFrame:
    """Calls and seconds per phone number, as caller and as callee. Both sides are added up on
    their own before they meet, so a busy number is never gathered."""
    sides = []
    for number, own, other in (("caller", "made", "received"), ("callee", "received", "made")):
        side = calls.where(F.col(number).isNotNull()).groupBy(F.col(number).alias("phone_number")).agg(
            F.count(F.lit(1)).alias(f"calls_{own}"), F.coalesce(F.sum("duration"), F.lit(0)).alias(f"seconds_{own}")
        )
        sides.append(side.withColumns({f"calls_{other}": F.lit(0).cast("long"), f"seconds_{other}": F.lit(0).cast("long")}))
    names = ["calls_made", "seconds_made", "calls_received", "seconds_received"]
    return union_all(sides).groupBy("phone_number").agg(*[F.sum(n).alias(n) for n in names])


def tower_traffic(calls: DataFrame) -> DataFrame:
    """Calls and seconds per tower and day; a missing tower and a missing day are rows of their own."""
    return calls.groupBy("tower", "call_date").agg(
        F.count(F.lit(1)).alias("calls"), F.coalesce(F.sum("duration"), F.lit(0)).alias("seconds")
    )


def daily_call_volume(calls: DataFrame) -> DataFrame:
    """Calls, total and mean duration per call day over all delivered records."""
    return calls.filter(F.col("call_date").isNotNull()).groupBy("call_date").agg(
        F.count(F.lit(1)).alias("calls"),
        F.coalesce(F.sum("duration"), F.lit(0)).cast("bigint").alias("total_duration"),
        F.avg("duration").alias("avg_duration"),
    )


def repeated_records_audit(calls: DataFrame) -> DataFrame:
    """Per file: rows, copies beyond the first of each group of equal rows, distinct rows.

    Equal rows are counted with one partial aggregate over all columns, then folded
    per file; no group of copies is ever materialised.
    """
    groups = calls.groupBy(*calls.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.groupBy("file_name").agg(
        F.sum("n").alias("row_total"),
        F.sum(F.col("n") - 1).alias("repeated"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )


def pending_slice_profile(calls: DataFrame, mark: dt.date | str) -> DataFrame:
    """Size, column count and date range of the calls waiting after ``mark``."""
    prof = profile_date_range(filter_after_mark(calls, "call_date", mark), "call_date")
    return prof.select(
        F.col("rows").alias("pending_rows"), F.col("column_count").cast("int"), "earliest", "latest"
    )


# ---------------------------------------------------------------- queries over the raw tables

TEST_MARK = dt.date(2024, 3, 15)
LOOKBACK_AS_OF = dt.date(2024, 4, 5)
LOOKBACK_DAYS = 10


def _calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "call_records")


def telecom_incremental_caller_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The caller summary one incremental run writes, starting from the test mark."""
    work = new_run_dir(spark, "telecom")
    report = run_incremental(spark, _calls(spark, tables_dir), work, initial_mark=TEST_MARK)
    if not report.wrote_output:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return read_summary(spark, work)


def telecom_watermark_after_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The previous mark, the slice size and the mark one incremental run commits."""
    work = new_run_dir(spark, "telecom")
    report = run_incremental(spark, _calls(spark, tables_dir), work, initial_mark=TEST_MARK)
    stored = MarkStore(spark, f"{work}/state").read(JOB, report.previous_mark)
    return spark.createDataFrame(
        [(report.previous_mark, report.slice_rows, stored)], "previous_mark date, slice_rows bigint, new_mark date"
    )


def telecom_incremental_rerun_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two runs of the incremental job on the same input: the second finds an empty slice
    and leaves the mark where the first put it."""
    work = new_run_dir(spark, "telecom")
    calls = _calls(spark, tables_dir)
    runs = [run_incremental(spark, calls, work, initial_mark=TEST_MARK) for _ in range(2)]
    return spark.createDataFrame(
        [(i + 1, r.previous_mark, r.slice_rows, r.new_mark, r.wrote_output) for i, r in enumerate(runs)],
        "run_no int, previous_mark date, slice_rows bigint, new_mark date, wrote_output boolean",
    )


def telecom_full_reload_caller_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The caller summary of a full reload over all call history."""
    work = new_run_dir(spark, "telecom")
    report = run_incremental(spark, _calls(spark, tables_dir), work, strategy="full_reload", initial_mark=TEST_MARK)
    return read_summary(spark, work) if report.wrote_output else spark.createDataFrame([], SUMMARY_SCHEMA)


def telecom_lookback_caller_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The caller summary of a look-back run ending at a given day."""
    work = new_run_dir(spark, "telecom")
    report = run_incremental(
        spark, _calls(spark, tables_dir), work, strategy="lookback", lookback_days=LOOKBACK_DAYS,
        as_of=LOOKBACK_AS_OF, initial_mark=TEST_MARK,
    )
    return read_summary(spark, work) if report.wrote_output else spark.createDataFrame([], SUMMARY_SCHEMA)


def telecom_daily_file_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery day: the slice the incremental job would take, rows lost as late, mark after."""
    return replay_daily_deliveries(_calls(spark, tables_dir))


def telecom_pending_slice_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the calls pending after the test mark."""
    return pending_slice_profile(_calls(spark, tables_dir), TEST_MARK)


def telecom_missed_calls_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missed calls per caller, after storing them for a backfill."""
    return run_missed_calls_backfill(spark, _calls(spark, tables_dir), new_run_dir(spark, "telecom-backfill"))


def telecom_daily_call_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls and minutes per call day."""
    return daily_call_volume(_calls(spark, tables_dir))


def telecom_repeated_records_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily file: rows, exact repeats and distinct rows."""
    return repeated_records_audit(_calls(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests


def _caller_summary_sql(after: str) -> str:
    return f"""
SELECT caller, CAST(COALESCE(SUM(duration), 0) AS BIGINT) AS total_duration, COUNT(call_id) AS call_count
FROM call_records WHERE call_date > DATE '{after}' GROUP BY caller
"""


INCREMENTAL_CALLER_SUMMARY_SQL = _caller_summary_sql("2024-03-15")
FULL_RELOAD_CALLER_SUMMARY_SQL = _caller_summary_sql("1970-01-01")
LOOKBACK_CALLER_SUMMARY_SQL = _caller_summary_sql("2024-03-26")

WATERMARK_AFTER_RUN_SQL = """
SELECT DATE '2024-03-15' AS previous_mark, COUNT(*) AS slice_rows,
       COALESCE(MAX(call_date), DATE '2024-03-15') AS new_mark
FROM call_records WHERE call_date > DATE '2024-03-15'
"""

# A literal day-by-day replay: each run slices everything delivered so far after the mark.
DAILY_FILE_REPLAY_SQL = """
WITH RECURSIVE days AS (
  SELECT file_date, ROW_NUMBER() OVER (ORDER BY file_date) AS k
  FROM (SELECT DISTINCT file_date FROM call_records)),
runs(k, file_date, mark_before, mark_after) AS (
  SELECT 0, CAST(NULL AS DATE), DATE '1970-01-01', DATE '1970-01-01'
  UNION ALL
  SELECT d.k, d.file_date, r.mark_after,
         COALESCE((SELECT MAX(c.call_date) FROM call_records c
                   WHERE c.file_date <= d.file_date AND c.call_date > r.mark_after), r.mark_after)
  FROM runs r JOIN days d ON d.k = r.k + 1)
SELECT r.file_date,
       (SELECT COUNT(*) FROM call_records c WHERE c.file_date <= r.file_date AND c.call_date > r.mark_before)
         AS slice_rows,
       (SELECT CAST(COALESCE(SUM(c.duration), 0) AS BIGINT) FROM call_records c
         WHERE c.file_date <= r.file_date AND c.call_date > r.mark_before) AS slice_duration,
       (SELECT COUNT(*) FROM call_records c WHERE c.file_date = r.file_date AND c.call_date <= r.mark_before)
         AS late_rows,
       r.mark_after
FROM runs r WHERE r.k > 0 ORDER BY r.file_date
"""

PENDING_SLICE_PROFILE_SQL = """
SELECT COUNT(*) AS pending_rows, 7 AS column_count, MIN(call_date) AS earliest, MAX(call_date) AS latest
FROM call_records WHERE call_date > DATE '2024-03-15'
"""

MISSED_CALLS_SQL = DAILY_FILE_REPLAY_SQL.split("SELECT r.file_date,")[0] + """
SELECT caller, COUNT(*) AS missed_calls, CAST(COALESCE(SUM(duration), 0) AS BIGINT) AS missed_duration,
       MIN(call_date) AS first_missed, MAX(call_date) AS last_missed
FROM call_records c JOIN runs r USING (file_date)
WHERE call_date > DATE '1970-01-01' AND call_date <= mark_before GROUP BY caller
"""

DAILY_CALL_VOLUME_SQL = """
SELECT call_date, COUNT(*) AS calls, CAST(COALESCE(SUM(duration), 0) AS BIGINT) AS total_duration,
       AVG(duration) AS avg_duration
FROM call_records WHERE call_date IS NOT NULL GROUP BY call_date
"""

REPEATED_RECORDS_AUDIT_SQL = """
SELECT file_name, SUM(n) AS row_total, SUM(n - 1) AS repeated, COUNT(*) AS distinct_rows
FROM (SELECT file_name, COUNT(*) AS n FROM call_records
      GROUP BY call_id, caller, callee, duration, call_date, file_date, file_name)
GROUP BY file_name
"""

ALL_CALLS_CALLER_SUMMARY_SQL = """
SELECT caller, CAST(COALESCE(SUM(duration), 0) AS BIGINT) AS total_duration, COUNT(*) AS call_count
FROM call_records GROUP BY caller
"""

INCREMENTAL_RERUN_MARKS_SQL = """
WITH first AS (
  SELECT COUNT(*) AS n, MAX(call_date) AS m FROM call_records WHERE call_date > DATE '2024-03-15')
SELECT 1 AS run_no, DATE '2024-03-15' AS previous_mark, n AS slice_rows,
       COALESCE(m, DATE '2024-03-15') AS new_mark, n > 0 AS wrote_output FROM first
UNION ALL
SELECT 2, COALESCE(m, DATE '2024-03-15'), 0, COALESCE(m, DATE '2024-03-15'), false FROM first
"""
