"""Incremental telecom job: marks, slices, reruns, crashes, lookback, tolerant loads, replay."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.incremental import MarkStore, incremental_run
from strata.plans import telecom
from strata.sources.files import csv_scan
from tests.conftest import write_csv

D = dt.date
HEADER = ["call_id", "caller", "callee", "duration", "call_date"]
DAY1 = [(1, 1001, 2001, 120, "2024-01-01"), (2, 1002, 2002, 60, "2024-01-01"), (3, 1001, 2003, 180, "2024-01-02")]
DAY2 = [(4, 1003, 2004, 90, "2024-01-02"), (5, 1001, 2005, 240, "2024-01-03"), (6, 1004, 2006, 150, "2024-01-03")]


@pytest.fixture
def call_files(tmp_path):
    d = tmp_path / "calls"
    return [write_csv(str(d / "cdr_day1.csv"), HEADER, DAY1), write_csv(str(d / "cdr_day2.csv"), HEADER, DAY2)]


def _summary(spark, work):
    return sorted(tuple(r) for r in telecom.read_summary(spark, work).collect())


def test_incremental_from_mark_then_rerun(spark, call_files, tmp_path):
    calls = csv_scan(spark, call_files, telecom.CALL_FILE_SCHEMA)
    work = str(tmp_path / "work")
    report = telecom.run_incremental(spark, calls, work, initial_mark="2024-01-01")
    assert _summary(spark, work) == [(1001, 420, 2), (1003, 90, 1), (1004, 150, 1)]
    assert report.new_mark == D(2024, 1, 3) and report.slice_rows == 4
    again = telecom.run_incremental(spark, calls, work, initial_mark="2024-01-01")
    assert not again.wrote_output and again.new_mark == D(2024, 1, 3)
    assert _summary(spark, work) == [(1001, 420, 2), (1003, 90, 1), (1004, 150, 1)]


def test_full_reload_and_lookback(spark, call_files, tmp_path):
    calls = csv_scan(spark, call_files, telecom.CALL_FILE_SCHEMA)
    work = str(tmp_path / "full")
    report = telecom.run_incremental(spark, calls, work, strategy="full_reload", lookback_days=5, as_of="2024-01-03")
    assert _summary(spark, work) == [(1001, 540, 3), (1002, 60, 1), (1003, 90, 1), (1004, 150, 1)]
    assert report.new_mark == D(2024, 1, 3)
    look = str(tmp_path / "look")
    telecom.run_incremental(spark, calls, look, strategy="lookback", lookback_days=1, as_of="2024-01-03")
    assert _summary(spark, look) == [(1001, 240, 1), (1004, 150, 1)]
    with pytest.raises(ValueError):
        telecom.effective_mark(D(2024, 1, 1), "lookback", 3, None)


def test_consecutive_slices_add_up_to_full_load(spark, call_files, tmp_path):
    calls = csv_scan(spark, call_files, telecom.CALL_FILE_SCHEMA)
    first = calls.filter(F.col("call_date") <= F.lit("2024-01-02").cast("date"))
    work = str(tmp_path / "w")
    telecom.run_incremental(spark, first, work)
    a = dict((r[0], r[1:]) for r in _summary(spark, work))
    telecom.run_incremental(spark, calls, work)
    b = dict((r[0], r[1:]) for r in _summary(spark, work))
    total = {k: (a.get(k, (0, 0))[0] + b.get(k, (0, 0))[0], a.get(k, (0, 0))[1] + b.get(k, (0, 0))[1]) for k in set(a) | set(b)}
    assert total == {1001: (540, 3), 1002: (60, 1), 1003: (90, 1), 1004: (150, 1)}


def test_crash_before_commit_replays_same_slice(spark, call_files, tmp_path):
    calls = csv_scan(spark, call_files, telecom.CALL_FILE_SCHEMA)
    store = MarkStore(spark, str(tmp_path / "state"))

    def crashing(slice_df):
        slice_df.write.mode("overwrite").parquet(str(tmp_path / "out"))
        raise RuntimeError("simulated crash before the mark is committed")

    with pytest.raises(RuntimeError):
        incremental_run(calls, crashing, store, "job", D(1970, 1, 1))
    assert store.read("job") == D(1970, 1, 1)
    first = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect())

    def good(slice_df):
        slice_df.write.mode("overwrite").parquet(str(tmp_path / "out"))
        return slice_df.agg(F.max("call_date")).first()[0]

    ran, mark = incremental_run(calls, good, store, "job", store.read("job"))
    assert ran and mark == D(2024, 1, 3) and store.read("job") == mark
    assert sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect()) == first


def test_state_table_keeps_latest_run(spark, tmp_path):
    store = MarkStore(spark, str(tmp_path / "state"))
    assert store.read("a", "2023-12-31") == D(2023, 12, 31)
    store.commit("a", D(2024, 1, 5))
    store.commit("b", D(2024, 2, 1))
    store.commit("a", D(2024, 1, 7))
    assert store.read("a") == D(2024, 1, 7) and store.read("b") == D(2024, 2, 1)


def test_tolerant_load_skips_bad_files(spark, tmp_path):
    d = tmp_path / "calls"
    good = write_csv(str(d / "cdr_2024-01-01.csv"), HEADER, DAY1)
    # Made up for the test: a delivery with an unreadable duration on one line.
    bad = write_csv(str(d / "cdr_2024-01-02.csv"), HEADER, [(4, 1003, 2004, "n/a-x", "2024-01-02"), DAY2[1]])
    rows, audit, floor = telecom.load_call_files(spark, [good, bad])
    status = {r.file_name: (r.rows_loaded, r.status) for r in audit.collect()}
    assert status == {"cdr_2024-01-01.csv": (3, "loaded"), "cdr_2024-01-02.csv": (0, "skipped")}
    assert sorted(r.call_id for r in rows.collect()) == [1, 2, 3]
    assert floor == D(2024, 1, 2)
    report = telecom.run_incremental(spark, rows, str(tmp_path / "w"), skipped_floor=floor)
    assert report.new_mark == D(2024, 1, 1)  # the mark stays before the skipped file's rows
    with pytest.raises(ValueError):
        telecom.load_call_files(spark, [bad])


def _replay_by_loop(rows):
    """Brute force: run the incremental rule once per delivery day over everything delivered so far."""
    mark = D(1970, 1, 1)
    out = []
    for day in sorted({r["file_date"] for r in rows}):
        delivered = [r for r in rows if r["file_date"] <= day]
        sl = [r for r in delivered if r["call_date"] is not None and r["call_date"] > mark]
        late = [r for r in rows if r["file_date"] == day and r["call_date"] is not None and r["call_date"] <= mark]
        new_mark = max([r["call_date"] for r in sl], default=mark)
        out.append((day, len(sl), sum(r["duration"] or 0 for r in sl), len(late), new_mark))
        mark = new_mark
    return out


def test_replay_matches_day_by_day_loop(spark, data_root):
    calls = spark.read.parquet(f"{data_root}/odd/call_records.parquet")
    got = [tuple(r) for r in telecom.replay_daily_deliveries(calls).collect()]
    want = _replay_by_loop([r.asDict() for r in calls.collect()])
    assert got == want


def test_file_job_holds_mark_before_skipped_rows(spark, tmp_path):
    d = tmp_path / "calls"
    good = write_csv(str(d / "cdr_2024-01-01.csv"), HEADER, DAY1)
    # Made up for the test: a delivery with an unreadable duration on one line.
    bad = write_csv(str(d / "cdr_2024-01-02.csv"), HEADER, [(4, 1003, 2004, "n/a-x", "2024-01-02"), DAY2[1]])
    report, audit = telecom.run_incremental_files(spark, [good, bad], str(tmp_path / "job"))
    assert sorted((r.file_name, r.status) for r in audit.collect()) == [
        ("cdr_2024-01-01.csv", "loaded"), ("cdr_2024-01-02.csv", "skipped")]
    assert report.new_mark == D(2024, 1, 1)
    assert _summary(spark, str(tmp_path / "job")) == [(1001, 300, 2), (1002, 60, 1)]
