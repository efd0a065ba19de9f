"""Catalogue files with unreadable lines, late snapshots and columns that come later.

The damaged values are made up for the tests.
"""

import datetime as dt
import itertools

import pytest

from strata.operators.combine import estimated_bytes
from strata.plans import catalog
from strata.plans.common import write_csv_report
from strata.sources.files import csv_quarantine_scan, csv_tolerant_scan
from tests.conftest import write_csv


@pytest.fixture
def snapshot_files(tmp_path):
    january = write_csv(
        f"{tmp_path}/in/products_2024-01-31.csv", ["product_id", "name", "category", "price"],
        [(1, "ball", "toys", 2.5), (2, "kite", "toys", "EUR 20"), (3, '"cup, red"', "", ""), ("x4", "jar", "home", "n/a")],
    )
    february = write_csv(
        f"{tmp_path}/in/products_2024-02-29.csv", ["product_id", "brand", "name", "category", "price"],
        [(1, "", "ball", "toys", 3), (2, "N/A", "kite", "toys", " 4 euros "), (5, "Acme", "pan", "home", 1e3)],
    )
    return [january, february]


def test_unreadable_lines_are_kept_as_written(spark, snapshot_files):
    rows, quarantine = csv_quarantine_scan(spark, snapshot_files, catalog.SNAPSHOT_COLUMN_TYPES)
    assert rows.columns == ["product_id", "name", "category", "price", "brand"]
    assert sorted(map(tuple, rows.collect())) == [
        (1, "ball", "toys", 2.5, None), (1, "ball", "toys", 3.0, None), (3, "cup, red", None, None, None), (5, "pan", "home", 1000.0, "Acme"),
    ]
    got = {(r.product_id, r.column_name, r.bad_value, r.file_name[9:16]) for r in quarantine.collect()}
    assert got == {("2", "price", "EUR 20", "2024-01"), ("2", "price", " 4 euros ", "2024-02"), ("x4", "product_id", "x4", "2024-01")}


def test_lines_with_a_field_too_many_are_kept_whole(spark, tmp_path):
    path = write_csv(f"{tmp_path}/in/a.csv", ["product_id", "price"], [(1, 2), (3, 4, 5)])
    rows, quarantine = csv_quarantine_scan(spark, path, "product_id bigint, price double")
    assert rows.collect() == [(1, 2.0)]
    assert [(r.column_name, r.bad_value) for r in quarantine.collect()] == [(None, "3,4,5")]


def test_load_writes_products_and_quarantine(spark, tmp_path, snapshot_files):
    products, quarantine = catalog.run_catalog_load(spark, snapshot_files, f"{tmp_path}/out", brand="None given")
    assert {(r.product_id, r.brand) for r in products.collect()} == {(1, "None given"), (3, "None given"), (5, "Acme")}
    assert {(r.product_id, r.snapshot_day) for r in quarantine.collect()} == {
        (2, dt.date(2024, 1, 31)), (2, dt.date(2024, 2, 29)), (None, dt.date(2024, 1, 31)),
    }


def test_monthly_runs_follow_the_columns(spark, tmp_path):
    base = ["product_id", "name", "category", "price"]
    files = [
        write_csv(f"{tmp_path}/in/products_2024-01-05.csv", base, [(1, "ball", "toys", 2)]),
        write_csv(f"{tmp_path}/in/products_2024-03-01.csv", ["discount", *base], [(5, 1, "ball", "toys", 2), ("NaN", 2, "kite", "toys", "")]),
        write_csv(f"{tmp_path}/in/products_2024-03-02.csv", [*base, "brand"], [(1, "ball", "toys", 2, "N/A"), (3, "cup", "home", 1, "")]),
    ]
    runs = catalog.run_catalog_monthly(spark, files, f"{tmp_path}/out").collect()
    assert [tuple(r) for r in runs] == [
        (dt.date(2024, 1, 1), 1, base, None, None),
        (dt.date(2024, 3, 1), 5, [*base, "discount", "brand"], 4, 4),
    ]
    assert spark.read.parquet(f"{tmp_path}/out/2024-01").columns == base


def history_of(spark, folder, batches):
    for version, batch in enumerate(batches, 1):
        rows = [(1, "ball", "toys", price, None, None, dt.date(2024, 1, day)) for day, price in batch]
        rows.append((2, "kite", "toys", None if version > 1 else 7.0, None, None, dt.date(2024, 1, version)))
        table = spark.createDataFrame(rows, catalog.CURRENT_SCHEMA)
        stored = catalog.run_price_history(spark, table, str(folder), version)
    return sorted((r.product_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.price, r.snapshots) for r in catalog.price_history(stored).collect())


@pytest.mark.parametrize("order", list(itertools.permutations(range(3))))
def test_price_history_is_the_same_in_any_order_of_arrival(spark, tmp_path, order):
    """The second batch splits a period, and its last day joins two others."""
    batches = [[(1, 5.0), (4, 5.0), (9, 6.0)], [(2, 8.0), (7, 6.0)], [(3, None), (5, float("nan")), (8, 6.0), (10, 5.0)]]
    got = history_of(spark, tmp_path, [batches[i] for i in order])
    assert got == [(1, 1, 2, 5.0, 1), (1, 2, 4, 8.0, 1), (1, 4, 7, 5.0, 1), (1, 7, 10, 6.0, 3), (1, 10, None, 5.0, 1), (2, 1, None, 7.0, 1)]


def test_tolerant_scan_takes_extra_columns_and_empty_files(spark, tmp_path):
    paths = [
        write_csv(f"{tmp_path}/in/1.csv", ["a", "tower", "b"], [(1, "T1", 2), (3, "", 4)]),
        write_csv(f"{tmp_path}/in/2.csv", ["b", "a"], []),
        write_csv(f"{tmp_path}/in/3 x.csv", ["b", "a"], [("?", 1)]),
    ]
    rows, audit = csv_tolerant_scan(spark, paths, "a bigint, b bigint", track_min="a")
    assert sorted(map(tuple, rows.collect())) == [(1, 2, "1.csv"), (3, 4, "1.csv")]
    got = {r.file_name: (r.rows_loaded, r.status, r.min_a, r.has_unread) for r in audit.collect()}
    assert got["1.csv"] == (2, "loaded", 1, False) and got["2.csv"] == (0, "loaded", None, False)
    assert len(got) == 3 and [v[:2] for k, v in got.items() if k.startswith("3")] == [(0, "skipped")]


def test_tolerant_scan_judges_files_once(spark, tmp_path):
    """The rows come straight from the good files: no second parse of all files, no join."""
    paths = [
        write_csv(f"{tmp_path}/in/{name}.csv", ["a", "b"], rows)
        for name, rows in (("1 x", [(1, 2), (1, 2), (None, None)]), ("2 x", [("?", 1), (5, 6)]), ("old/3", [(7, 8)]), ("new/3", [(9, "?")]))
    ]
    rows, audit = csv_tolerant_scan(spark, paths, "a bigint, b bigint")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan csv") == 1 and "Join" not in plan and "Exchange" not in plan
    assert sorted(map(tuple, rows.select("a", "b").collect()), key=str) == [(1, 2), (1, 2), (None, None)]
    # Files of one name are judged together.
    assert sorted(r.rows_loaded for r in audit.collect()) == [0, 0, 0, 3]


def test_reports_give_back_odd_text(spark, tmp_path):
    rows = [("two\nlines", 1), ("", 2), (None, 3), (' "quoted", ', 4), ("back\\slash", 5)]
    stored = write_csv_report(spark, spark.createDataFrame(rows, "label string, n int"), f"{tmp_path}/report")
    assert sorted(map(tuple, stored.collect()), key=lambda r: r[1]) == rows


def test_estimated_size_counts_array_lengths(spark):
    table = spark.range(10).selectExpr("id", "sequence(1L, 100000L) AS numbers", "array('abc', null) AS labels")
    assert 8_000_000 < estimated_bytes(table) < 9_000_000
