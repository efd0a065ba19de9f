"""Catalogue jobs over daily product snapshot files whose headers gain columns.

Snapshot files are read one scan per distinct header and unioned by name, so a column
that appears later is null for earlier files; missing brand and discount then take
defaults ('Unknown' and 0; only empty fields are missing, 'N/A' stays). The current
catalogue keeps the latest snapshot row per product and is maintained by merging each
new batch of snapshots into the stored table by product id.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import without_nan
from strata.operators.clean import fill_if_present, latest_by_key
from strata.operators.combine import maybe_broadcast
from strata.plans.common import write_csv_report, write_parquet_table
from strata.sources.files import csv_headers, csv_quarantine_scan, csv_series_scan, parquet_sink
from strata.sources.tables import read_table
from strata.sources.workspace import new_run_dir, path_exists

# Types of every column a snapshot file may carry.
SNAPSHOT_COLUMN_TYPES = (
    "product_id bigint, name string, category string, price double, brand string, discount double"
)
PRODUCT_COLUMNS = ["product_id", "name", "category", "price", "brand", "discount"]
CURRENT_SCHEMA = SNAPSHOT_COLUMN_TYPES + ", snapshot_day date"
DAY_IN_NAME = r"(\d{4}-\d{2}-\d{2})"


def fill_product_defaults(products: DataFrame, brand: str = "Unknown", discount: float = 0.0) -> DataFrame:
    """Fill missing brand and discount where those columns exist."""
    return fill_if_present(products, {"brand": brand, "discount": float(discount)})


def read_snapshot_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """All snapshot files aligned by column name (first-seen column order)."""
    return csv_series_scan(spark, paths, SNAPSHOT_COLUMN_TYPES)


def evolution_products(
    spark: SparkSession, paths: str | Sequence[str], brand: str = "Unknown", discount: float = 0.0
) -> DataFrame:
    """Every row of every snapshot file under the union of their columns, defaults filled."""
    products = fill_product_defaults(read_snapshot_files(spark, paths), brand, discount)
    return products.select(*[c for c in PRODUCT_COLUMNS if c in products.columns])


def run_catalog_evolution(spark: SparkSession, paths: str | Sequence[str], out_dir: str, **defaults) -> DataFrame:
    """Write the final products CSV under ``out_dir`` and return it as stored."""
    return write_csv_report(spark, evolution_products(spark, paths, **defaults), f"{out_dir}/final_products")


def run_catalog_load(
    spark: SparkSession, paths: str | Sequence[str], out_dir: str, **defaults
) -> tuple[DataFrame, DataFrame]:
    """Load every readable line of the snapshot files and keep the others for repair.

    Writes the final products as a report and the unreadable lines as a table, and returns both
    as stored. The quarantine names, per line, the first column whose text does not fit, that
    text as written, and the day of the file.
    """
    products, unread = csv_quarantine_scan(spark, paths, SNAPSHOT_COLUMN_TYPES)
    quarantine = unread.select(
        F.col("product_id").try_cast("bigint").alias("product_id"), "name", "category", "column_name", "bad_value",
        F.to_date(F.regexp_extract("file_name", DAY_IN_NAME, 1)).alias("snapshot_day"),
    )
    stored = write_parquet_table(spark, quarantine, f"{out_dir}/quarantine")
    final = fill_product_defaults(without_nan(products), **defaults)
    return write_csv_report(spark, final, f"{out_dir}/final_products"), stored


MONTHLY_RUN_SCHEMA = (
    "month date, product_rows bigint, output_columns array<string>, default_brands bigint, default_discounts bigint"
)


def run_catalog_monthly(spark: SparkSession, paths: Sequence[str], out_dir: str, **defaults) -> DataFrame:
    """Run the catalogue job at the end of each month that has a file, over all files so far.

    Each run writes its final products to ``<out_dir>/<month>``. A column that no file has yet is
    absent from the output. Returns one row per run: rows, output columns in first-seen order, and
    how many brands and discounts took their default (null while the column is absent). The
    counts are observed on the write.
    """
    months = sorted({re.search(DAY_IN_NAME, path.rsplit("/", 1)[-1])[1][:7] for path in paths})
    runs = []
    for month in months:
        so_far = [p for p in paths if re.search(DAY_IN_NAME, p.rsplit("/", 1)[-1])[1][:7] <= month]
        products = without_nan(read_snapshot_files(spark, so_far))
        seen = Observation()
        optional = [c for c in ("brand", "discount") if c in products.columns]
        missing = [F.count_if(F.col(c).isNull()).alias(c) for c in optional]
        observed = products.observe(seen, F.count(F.lit(1)).alias("rows"), *missing)
        parquet_sink(fill_product_defaults(observed, **defaults), f"{out_dir}/{month}")
        counts = seen.get
        first_day = dt.date.fromisoformat(f"{month}-01")
        runs.append((first_day, counts["rows"], products.columns, counts.get("brand"), counts.get("discount")))
    return spark.createDataFrame(runs, MONTHLY_RUN_SCHEMA)


def snapshot_profile(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Per snapshot file: its day (from the file name), data line count, header, and the
    first header column no earlier file had."""
    heads = csv_headers(spark, paths).withColumn(
        "snapshot_day", F.to_date(F.regexp_extract("file_path", DAY_IN_NAME, 1))
    )
    lines = (
        spark.read.text(paths if isinstance(paths, str) else list(paths))
        .groupBy(F.col("_metadata.file_path").alias("file_path"))
        .agg((F.count(F.lit(1)) - 1).alias("line_count"))
    )
    names = heads.select("snapshot_day", F.posexplode("header").alias("pos", "name"))
    first_seen = names.groupBy("name").agg(F.min("snapshot_day").alias("first_day"))
    new_cols = (
        names.join(first_seen, "name")
        .filter(F.col("first_day") == F.col("snapshot_day"))
        .groupBy("snapshot_day")
        .agg(F.min_by("name", "pos").alias("new_name"))
    )
    profile = heads.join(lines, "file_path").join(new_cols, "snapshot_day", "left")
    return profile.select(
        "snapshot_day", F.col("line_count").cast("bigint"), "header", F.col("new_name").alias("first_new_column")
    )


def clean_snapshot_rows(snapshots: DataFrame, brand: str = "Unknown", discount: float = 0.0) -> DataFrame:
    """Snapshot rows with empty or null brand set to ``brand`` and null discount to ``discount``."""
    cleaned = snapshots.withColumn("brand", F.when(F.col("brand") != "", F.col("brand")))
    return fill_product_defaults(cleaned, brand, discount)


def merge_snapshots(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Keep the latest snapshot row per product of the current table and a batch.

    A late row never replaces a newer one, and of two rows for the same day the batch's
    stays. The batch is reduced to its latest row per product (an aggregate combined map-side);
    the current table keeps every product the batch does not touch. When the batch's keys
    are small enough they are broadcast, so the large current table is filtered in place
    and never shuffled.
    """
    latest = latest_by_key(batch, ["product_id"], ["snapshot_day"])
    if current is None:
        return latest
    keys = maybe_broadcast(latest.select("product_id"))
    touched = current.join(keys, "product_id", "left_semi").withColumn("in_batch", F.lit(0))
    both = touched.unionByName(latest.withColumn("in_batch", F.lit(1)))
    newest = latest_by_key(both, ["product_id"], ["snapshot_day", "in_batch"]).drop("in_batch")
    return current.join(keys, "product_id", "left_anti").unionByName(newest)


def run_catalog_current(spark: SparkSession, snapshots: DataFrame, table_dir: str, version: int) -> DataFrame:
    """Merge snapshots into the stored current table, late files and second files included.

    Each merge writes a new version folder (``v=<n>``) and reads the previous one, so a
    failed merge never damages the stored table. Returns the new version as stored.
    """
    prev_path = f"{table_dir}/v={version - 1}"
    current = None
    if version > 1 and path_exists(spark, prev_path):
        current = spark.read.schema(CURRENT_SCHEMA).parquet(prev_path)
    batch = clean_snapshot_rows(snapshots).select(*PRODUCT_COLUMNS, "snapshot_day")
    path = f"{table_dir}/v={version}"
    parquet_sink(merge_snapshots(current, batch), path)
    return spark.read.schema(CURRENT_SCHEMA).parquet(path)


PERIOD_SCHEMA = "product_id bigint, valid_from date, price double, days array<date>"


def price_periods(points: DataFrame) -> DataFrame:
    """Longest runs of successive days with one price, per product, from ``product_id,
    snapshot_day, price`` rows. Each keeps its days, so a later file can still split it."""
    by_day = Window.partitionBy("product_id").orderBy("snapshot_day")
    changed = F.coalesce(F.col("price") != F.lag("price").over(by_day), F.lit(True))
    numbered = points.withColumn("_new", changed.cast("int")).withColumn("_period", F.sum("_new").over(by_day))
    return numbered.groupBy("product_id", "_period").agg(
        F.min("snapshot_day").alias("valid_from"), F.first("price").alias("price"),
        F.array_sort(F.collect_list("snapshot_day")).alias("days"),
    ).drop("_period")


def merge_price_history(history: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The price periods after a batch of snapshots, in whatever order the batches arrive.

    Only products of the batch are taken apart into days and put together again; the periods of
    all others stay as they are. Rows without a price are ignored; a day that comes again takes
    the batch's price.
    """
    points = without_nan(batch.select("product_id", "snapshot_day", "price")).where("price is not null")
    if history is None:
        return price_periods(points)
    touched = maybe_broadcast(points.select("product_id").distinct())
    known = history.join(touched, "product_id", "left_semi").select("product_id", F.explode("days").alias("snapshot_day"), "price")
    both = known.withColumn("_batch", F.lit(0)).unionByName(points.withColumn("_batch", F.lit(1)))
    newest = latest_by_key(both, ["product_id", "snapshot_day"], ["_batch"]).drop("_batch")
    rest = history.join(touched, "product_id", "left_anti")
    return rest.unionByName(price_periods(newest))


def run_price_history(spark: SparkSession, snapshots: DataFrame, table_dir: str, version: int) -> DataFrame:
    """Merge snapshots into the stored history as its next version and return that as stored."""
    previous = f"{table_dir}/v={version - 1}"
    history = spark.read.schema(PERIOD_SCHEMA).parquet(previous) if version > 1 else None
    return write_parquet_table(spark, merge_price_history(history, snapshots), f"{table_dir}/v={version}")


def price_history(periods: DataFrame) -> DataFrame:
    """Stored periods with the day on which the product's next price took over."""
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return periods.select(
        "product_id", "valid_from", following.alias("valid_to"), "price", F.size("days").cast("bigint").alias("snapshots")
    )


MERGE_SPLIT_DAY = "2024-03-01"
LATE_MONTH = 2


def catalog_current_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current catalogue built by two merges: snapshots before March, then the rest."""
    snapshots = read_table(spark, tables_dir, "product_snapshots")
    table = new_run_dir(spark, "catalog-current")
    early = F.col("snapshot_day") < F.lit(MERGE_SPLIT_DAY).cast("date")
    run_catalog_current(spark, snapshots.filter(early), table, 1)
    return run_catalog_current(spark, snapshots.filter(~early), table, 2)


def catalog_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price periods of every product; the snapshots of February arrive after all others."""
    snapshots = read_table(spark, tables_dir, "product_snapshots")
    table = new_run_dir(spark, "price-history")
    late = F.month("snapshot_day") == LATE_MONTH
    run_price_history(spark, snapshots.filter(~late), table, 1)
    return price_history(run_price_history(spark, snapshots.filter(late), table, 2))


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

CURRENT_PRODUCTS_SQL = """
SELECT product_id, name, category, price, COALESCE(NULLIF(brand, ''), 'Unknown') AS brand,
       COALESCE(discount, 0) AS discount, snapshot_day
FROM product_snapshots
QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY snapshot_day DESC) = 1
"""

PRICE_HISTORY_SQL = """
WITH p AS (
  SELECT product_id, snapshot_day, price, LAG(price) OVER (PARTITION BY product_id ORDER BY snapshot_day) AS before
  FROM product_snapshots WHERE price IS NOT NULL AND NOT isnan(price)),
g AS (
  SELECT *, SUM(CASE WHEN before = price THEN 0 ELSE 1 END)
            OVER (PARTITION BY product_id ORDER BY snapshot_day ROWS UNBOUNDED PRECEDING) AS period
  FROM p),
r AS (
  SELECT product_id, MIN(snapshot_day) AS valid_from, ANY_VALUE(price) AS price, COUNT(*) AS snapshots
  FROM g GROUP BY product_id, period)
SELECT product_id, valid_from, LEAD(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
       price, snapshots
FROM r
"""
