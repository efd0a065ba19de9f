"""Report jobs on the small example inputs with their known results."""

import datetime as dt

import pytest

from strata.plans import banking, catalog, logistics, retail, rides
from strata.sources.files import csv_scan
from strata.sources.tables import RAW_SCHEMAS
from tests.conftest import write_csv

D = dt.date


@pytest.fixture
def visits(spark, tmp_path):
    path = write_csv(
        str(tmp_path / "patients.csv"),
        ["patient_id", "name", "age", "diagnosis", "visit_date", "billing_amount"],
        [
            (1, "Alice", 30, "Diabetes", "2024-01-01", 200),
            (2, "Bob", 45, "Cardiac", "2024-01-01", 500),
            (3, "Charlie", None, "Diabetes", "2024-01-02", 300),
            (3, "Charlie", None, "Diabetes", "2024-01-02", 300),
            (4, "David", 50, "Cardiac", "2024-01-03", None),
        ],
    )
    return csv_scan(spark, path, RAW_SCHEMAS["patient_visits"])


def test_median_fill_and_bill_fill(spark):
    df = spark.createDataFrame(
        [(1, 30.0, 200.0), (2, None, 300.0), (3, 50.0, None)], "id long, age double, bill double"
    )
    from strata.operators.clean import fill_constants, impute_median

    out = fill_constants(impute_median(df, "age"), {"bill": 100.0})
    rows = {r.id: (r.age, r.bill) for r in out.collect()}
    assert rows[2][0] == 40.0 and rows[3][1] == 100.0


@pytest.fixture
def orders(spark, tmp_path):
    path = write_csv(
        str(tmp_path / "orders.csv"),
        ["order_id", "customer_id", "product", "category", "price", "quantity", "order_date"],
        [
            (1, 101, "Laptop", "Electronics", 800, 1, "2024-01-01"),
            (2, 102, "Phone", "Electronics", 500, 2, "2024-01-01"),
            (3, 103, "Shoes", "Fashion", 100, 1, "2024-01-02"),
            (4, 104, "T-Shirt", "Fashion", 50, None, "2024-01-03"),
            (4, 104, "T-Shirt", "Fashion", 50, None, "2024-01-03"),
        ],
    )
    return csv_scan(spark, path, RAW_SCHEMAS["shop_orders"])


def test_retail_reports(spark, orders, tmp_path):
    out = retail.run_retail_reports(spark, orders, str(tmp_path / "out"))
    assert {r.category: r.total for r in out["revenue"].collect()} == {"Electronics": 1800.0, "Fashion": 150.0}
    assert sorted(r.order_count for r in out["daily_sales"].collect()) == [1, 1, 2]
    rejected = out["rejected"].collect()
    assert [(r.order_id, r.reason) for r in rejected] == [(4, "duplicate")]
    assert orders.count() == retail.clean_orders(orders).count() + len(rejected)


def test_retail_filter_keeps_both_distinct_rows(spark):
    df = spark.createDataFrame(
        [(1, 100.0, 1.0), (2, 50.0, None), (2, 50.0, 2.0), (3, None, 3.0)], "order_id long, price double, quantity double"
    )
    from strata.operators.clean import dedup_rows, fill_constants
    from strata.operators.transform import filter_positive

    kept = filter_positive(fill_constants(dedup_rows(df), {"quantity": 1.0, "price": 0.0}), "price")
    assert sorted(r.order_id for r in kept.collect()) == [1, 2, 2]


@pytest.fixture
def txns(spark, tmp_path):
    path = write_csv(
        str(tmp_path / "transactions.csv"),
        ["transaction_id", "account_id", "amount", "transaction_type", "transaction_date"],
        [
            (1, 1001, 500, "credit", "2024-01-01"),
            (2, 1002, 200, "debit", "2024-01-01"),
            (3, 1001, None, "credit", "2024-01-02"),
            (4, 1003, 1000, "debit", "2024-01-02"),
            (4, 1003, 1000, "debit", "2024-01-02"),
        ],
    )
    return csv_scan(spark, path, RAW_SCHEMAS["bank_txns"])


def test_banking_job(spark, txns, tmp_path):
    out = banking.run_banking_job(spark, txns, str(tmp_path / "out"))
    totals = {r.account_id: r.amount for r in out["totals"].collect()}
    assert totals == {1001: 500.0, 1002: 200.0, 1003: 1000.0}
    flagged = out["flagged"].collect()
    assert len(flagged) == 4
    assert [r.transaction_id for r in flagged if r.is_fraud] == [4]


def test_flag_threshold_is_strict(spark):
    from strata.operators.transform import flag_threshold

    df = spark.createDataFrame([(500.0,), (1000.0,), (200.0,), (800.0,), (None,)], "amount double")
    flags = [r.f for r in flag_threshold(df, "amount", 800, "f").collect()]
    assert flags == [False, True, False, False, False]


def test_catalog_evolution(spark, tmp_path):
    d = tmp_path / "snapshots"
    files = [
        write_csv(str(d / "products_2024-01-01.csv"), ["product_id", "name", "category", "price"],
                  [(1, "Laptop", "Electronics", 800), (2, "Shoes", "Fashion", 100), (3, "Phone", "Electronics", 500)]),
        write_csv(str(d / "products_2024-01-02.csv"), ["product_id", "name", "category", "price", "brand"],
                  [(4, "Tablet", "Electronics", 300, "Samsung"), (5, "Watch", "Fashion", 150, "Fossil")]),
        write_csv(str(d / "products_2024-01-03.csv"), ["product_id", "name", "category", "price", "brand", "discount"],
                  [(6, "TV", "Electronics", 1000, "Sony", 10)]),
    ]
    out = catalog.run_catalog_evolution(spark, files, str(tmp_path / "out"))
    rows = {r.product_id: r for r in out.collect()}
    assert out.columns == ["product_id", "name", "category", "price", "brand", "discount"]
    assert len(rows) == 6
    assert all(rows[i].brand == "Unknown" and rows[i].discount == 0.0 for i in (1, 2, 3))
    assert rows[6].brand == "Sony" and rows[6].discount == 10.0
    prof = {r.snapshot_day.day: r for r in catalog.snapshot_profile(spark, files).collect()}
    assert prof[1].first_new_column == "product_id" and prof[2].first_new_column == "brand"
    assert prof[3].first_new_column == "discount" and prof[3].line_count == 1


@pytest.fixture
def rides_drivers(spark, tmp_path):
    r = write_csv(str(tmp_path / "rides.csv"), ["ride_id", "driver_id", "city", "fare", "ride_date"],
                  [(1, 101, "Bangalore", 200, "2024-01-01"), (2, 102, "Delhi", 300, "2024-01-01"),
                   (3, 101, "Bangalore", 150, "2024-01-02"), (4, 103, "Mumbai", 400, "2024-01-02")])
    d = write_csv(str(tmp_path / "drivers.csv"), ["driver_id", "driver_name", "vehicle_type"],
                  [(101, "Raj", "Sedan"), (102, "Amit", "Hatchback"), (103, "John", "SUV")])
    return csv_scan(spark, r, RAW_SCHEMAS["rides"]), csv_scan(spark, d, RAW_SCHEMAS["drivers"])


@pytest.mark.parametrize("city,expected", [("Bangalore", 350.0), ("Delhi", 300.0), ("Mumbai", 400.0)])
def test_ride_revenue_variants_agree(spark, rides_drivers, tmp_path, city, expected):
    r, d = rides_drivers
    for tuned, bc, parts in [(True, True, 4), (True, False, None), (False, True, None)]:
        out = rides.run_city_revenue(spark, r, d, str(tmp_path / f"out-{tuned}-{bc}"), city, bc, parts, tuned)
        assert [(x.city, x.total_revenue) for x in out.collect()] == [(city, expected)]


def test_ride_duplicate_driver_counts_twice(spark, rides_drivers):
    r, d = rides_drivers
    doubled = d.unionByName(spark.createDataFrame([(101, "Raj K", "Sedan")], d.schema))
    got = rides.city_revenue(r, doubled, "Bangalore").first().total_revenue
    assert got == 700.0
    board = {x.driver_id: x for x in rides.driver_leaderboard(r, doubled).collect()}
    assert board[101].revenue == 350.0 and board[101].rides == 2 and board[101].driver_name == "Raj"
    assert [board[k].rank_no for k in (103, 101, 102)] == [1, 2, 3]


def test_unknown_and_null_drivers_quarantined(spark, rides_drivers):
    r, d = rides_drivers
    extra = spark.createDataFrame([(5, None, "Delhi", 10.0, D(2024, 1, 3)), (6, 999, "Delhi", 20.0, D(2024, 1, 3))], r.schema)
    out = {x.ride_id: x.reason for x in rides.unmatched_driver_rides(r.unionByName(extra), d).collect()}
    assert out == {5: "null_driver", 6: "unknown_driver"}


def test_logistics_delivery(spark, tmp_path):
    p = write_csv(str(tmp_path / "shipments.csv"), ["shipment_id", "origin", "destination", "status", "delivery_time"],
                  [(1, "Delhi", "Mumbai", "Delivered", 2), (2, "Bangalore", "Chennai", "Delivered", 1),
                   (3, "Delhi", "Kolkata", "Pending", None), (4, "Mumbai", "Pune", "Delivered", 1)])
    df = csv_scan(spark, p, RAW_SCHEMAS["shipments"])
    got = {r.destination: r.delivery_time for r in logistics.delivery_by_destination(df).collect()}
    assert got == {"Chennai": 1.0, "Kolkata": 0.0, "Mumbai": 2.0, "Pune": 1.0}


def test_group_mean_of_two(spark):
    from strata.operators.metrics import group_mean

    df = spark.createDataFrame([("X", 2.0), ("X", 4.0)], "d string, t double")
    assert group_mean(df, ["d"], ["t"]).first().t == 3.0


def test_nan_is_missing_everywhere(spark):
    df = spark.createDataFrame(
        [(1, 1, "a", float("nan"), "credit", D(2024, 1, 1)), (2, 1, "a", 900.0, "credit", D(2024, 1, 1))],
        "transaction_id long, account_id long, x string, amount double, transaction_type string, transaction_date date",
    ).drop("x")
    flagged = {r.transaction_id: (r.amount, r.is_fraud) for r in banking.flag_transactions(df).collect()}
    assert flagged == {1: (0.0, False), 2: (900.0, True)}
    stats = banking.amount_stats(df).first()
    assert stats.row_total == 2 and stats.present == 1 and stats.median_amount == 900.0


def test_snapshot_merge_is_an_upsert(spark):
    schema = catalog.CURRENT_SCHEMA

    def day(d):
        return D(2024, 1, d)

    rows = [(1, "a", "c", 1.0, "", None, day(1)), (2, "b", "c", 2.0, "N/A", 5.0, day(1)),
            (1, "a", "c", 1.5, "X", None, day(2)), (3, "z", "c", 3.0, None, None, day(3)),
            (1, "a", "c", 1.7, "Y", 1.0, day(3))]
    snaps = spark.createDataFrame(rows, schema)
    first = catalog.merge_snapshots(None, catalog.clean_snapshot_rows(snaps.filter("snapshot_day <= '2024-01-01'")))
    merged = catalog.merge_snapshots(first, catalog.clean_snapshot_rows(snaps.filter("snapshot_day > '2024-01-01'")))
    got = {r.product_id: (r.price, r.brand, r.discount, r.snapshot_day) for r in merged.collect()}
    assert got == {1: (1.7, "Y", 1.0, day(3)), 2: (2.0, "N/A", 5.0, day(1)), 3: (3.0, "Unknown", 0.0, day(3))}
