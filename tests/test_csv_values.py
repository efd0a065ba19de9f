"""CSV reads keep every value: by column name, and never a null for what cannot be read."""

import datetime as dt

import pytest

from strata.plans import telecom
from strata.sources.files import csv_series_scan

HEADER = "call_id,caller,callee,duration,call_date"


def write(folder, name, *lines):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("\n".join(lines) + "\n")
    return str(folder / name)


def test_call_files_align_by_name(spark, tmp_path):
    first = write(tmp_path / "in", "a.csv", HEADER, "1,10,20,60,2024-01-01")
    second = write(tmp_path / "in", "b.csv", '"call_id",callee,caller,call_date', "2,21,11,2024-01-02")
    rows, audit, floor = telecom.load_call_files(spark, [first, second])
    got = sorted((r.call_id, r.caller, r.callee, r.duration, r.file_name) for r in rows.collect())
    assert got == [(1, 10, 20, 60, "a.csv"), (2, 11, 21, None, "b.csv")]
    assert audit.count() == 2 and floor is None


def test_unreadable_date_in_a_skipped_file_holds_the_mark(spark, tmp_path):
    good = write(tmp_path / "in", "a.csv", HEADER, "1,10,20,60,2024-01-05")
    # Made up for the test: a date that nobody can read.
    bad = write(tmp_path / "in", "b.csv", HEADER, "2,11,21,5,yesterday", "3,11,21,5,2024-01-04")
    report, _ = telecom.run_incremental_files(spark, [good, bad], str(tmp_path / "job"), initial_mark=dt.date(2024, 1, 1))
    assert report.new_mark == dt.date(2024, 1, 1)


def test_unreadable_price_raises(spark, tmp_path):
    # Made up for the test: a price with its currency.
    path = write(tmp_path / "in", "a.csv", "product_id,price", "1,2.5", "2,EUR 20")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE|EUR 20"):
        csv_series_scan(spark, path, "product_id long, price double").collect()


def test_replay_joins_daily_totals_only(spark):
    calls = spark.range(10).selectExpr("date_from_unix_date(id) file_date", "date_from_unix_date(id) call_date", "id duration")
    plan = telecom.replay_daily_deliveries(calls)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [file_date" in plan[plan.index("Join ") :].splitlines()[1]
