"""The catalogue keeps late snapshot files and works before optional columns exist."""

import datetime as dt

from strata.plans import catalog
from tests.conftest import write_csv


def snapshots(spark, rows):
    return spark.createDataFrame(
        [(i, "n", "c", p, None, None, dt.date(2024, 1, d)) for i, p, d in rows], catalog.CURRENT_SCHEMA
    )


def test_late_and_second_files_are_merged(spark, tmp_path):
    # Made-up prices: product 2 arrives late, product 1 again for a stored day, product 3 too old.
    first = snapshots(spark, [(1, 1.0, 5), (3, 3.0, 9)])
    late = snapshots(spark, [(1, 1.5, 5), (2, 2.0, 4), (3, 2.5, 8)])
    catalog.run_catalog_current(spark, first, str(tmp_path), 1)
    got = catalog.run_catalog_current(spark, late, str(tmp_path), 2)
    assert {(r.product_id, r.price) for r in got.collect()} == {(1, 1.5), (2, 2.0), (3, 3.0)}


def test_files_without_brand_and_discount(spark, tmp_path):
    path = write_csv(str(tmp_path / "in" / "products_2024-01-01.csv"), ["product_id", "name", "category", "price"], [(1, "n", "c", 2.5)])
    got = catalog.evolution_products(spark, path)
    assert got.columns == ["product_id", "name", "category", "price"] and got.first().price == 2.5
