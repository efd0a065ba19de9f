"""Retail jobs over shop orders.

Cleaning drops exact repeated rows (NaN is missing), fills missing quantity (1) and
price (0) and, by default, keeps only rows with a price strictly above 0, so filled
zero prices and returns go too. Reports: revenue per category and valid orders per
day (ascending), revenue per day and category, the top customers, and a quarantine
table of every removed row with its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import is_missing, normalized_label, without_nan
from strata.operators.clean import dedup_rows, fill_constants, split_repeats
from strata.operators.metrics import group_count, group_sum, top_n
from strata.operators.transform import derive_product, filter_positive
from strata.plans.common import write_csv_report
from strata.sources.tables import read_table
from strata.sources.workspace import new_run_dir

ORDER_COLUMNS = ["order_id", "customer_id", "product", "category", "price", "quantity", "order_date"]


def clean_orders(
    orders: DataFrame,
    quantity_fill: float | Column = 1.0,
    price_fill: float | Column = 0.0,
    drop_non_positive: bool | Column = True,
) -> DataFrame:
    """Dedup, fill, price filter; adds ``total = price * quantity``.

    Parameters may also be columns (for example scalar subqueries of validated model
    replies), so the values can come from data without passing through the driver.
    """
    df = dedup_rows(without_nan(orders))

    def number(v):
        return v if isinstance(v, Column) else float(v)

    df = fill_constants(df, {"quantity": number(quantity_fill), "price": number(price_fill)})
    if isinstance(drop_non_positive, Column):
        df = df.filter(~drop_non_positive | (F.col("price") > 0))
    elif drop_non_positive:
        df = filter_positive(df, "price")
    return derive_product(df, "price", "quantity", "total")


def revenue_by_category(clean: DataFrame) -> DataFrame:
    """Total revenue per category as stored (case and spaces matter), ascending."""
    return group_sum(clean, ["category"], "total", drop_null_keys=True, empty_sum=0.0).orderBy("category")


def daily_order_counts(clean: DataFrame) -> DataFrame:
    """Kept orders with an order id per day, ascending."""
    return group_count(clean, ["order_date"], "order_id", "order_count", drop_null_keys=True).orderBy("order_date")


def revenue_by_normalized_category(clean: DataFrame) -> DataFrame:
    """Revenue and orders per category label trimmed and lower-cased, so spelling variants
    of one category add up."""
    return (
        clean.filter(F.col("category").isNotNull())
        .groupBy(normalized_label("category").alias("category"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue"))
    )


def daily_revenue(clean: DataFrame) -> DataFrame:
    """Orders and revenue per day and category over cleaned orders."""
    return (
        clean.filter(F.col("category").isNotNull())
        .groupBy("order_date", "category")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue"))
    )


def top_customers(clean: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the highest revenue (ties: smaller id), numbered from 1."""
    per_customer = clean.groupBy("customer_id").agg(
        F.sum("total").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    return top_n(per_customer, n, [F.col("revenue").desc_nulls_last(), F.col("customer_id").asc()])


def rejected_orders(orders: DataFrame) -> DataFrame:
    """Every row the cleaning removes, with ``reason``: 'duplicate' for copies beyond the
    first (NaN counts as missing), then 'missing_price' or 'non_positive_price' for the remaining rows."""
    firsts, repeats = split_repeats(without_nan(orders))
    dup = repeats.withColumn("reason", F.lit("duplicate"))
    price = F.col("price")
    bad = firsts.withColumn(
        "reason", F.when(is_missing(price), "missing_price").when(price <= 0, "non_positive_price")
    ).filter(F.col("reason").isNotNull())
    return dup.unionByName(bad)


def customer_cohorts(clean: DataFrame) -> DataFrame:
    """Customers, orders and revenue per month of first order and month of order.

    Orders are first added up per customer and month; the first month is found among those few
    rows, so a customer with very many orders is never gathered.
    """
    month = F.trunc("order_date", "month").alias("order_month")
    months = clean.groupBy("customer_id", month).agg(F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue"))
    first = F.min("order_month").over(Window.partitionBy("customer_id"))
    return months.withColumn("cohort_month", first).groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )


def run_retail_reports(spark: SparkSession, orders: DataFrame, out_dir: str, **params) -> dict[str, DataFrame]:
    """Write revenue, daily sales and the quarantine table under ``out_dir`` as CSV."""
    clean = clean_orders(orders, **params)
    return {
        "revenue": write_csv_report(spark, revenue_by_category(clean), f"{out_dir}/revenue"),
        "daily_sales": write_csv_report(spark, daily_order_counts(clean), f"{out_dir}/daily_sales"),
        "rejected": write_csv_report(spark, rejected_orders(orders), f"{out_dir}/rejected"),
    }


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_orders")


def retail_revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per category written as a CSV report, ascending."""
    clean = clean_orders(_orders(spark, tables_dir))
    out = new_run_dir(spark, "retail-reports")
    return write_csv_report(spark, revenue_by_category(clean), f"{out}/revenue").orderBy("category")


def retail_daily_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid orders per day written as a CSV report, ascending."""
    clean = clean_orders(_orders(spark, tables_dir))
    out = new_run_dir(spark, "retail-reports")
    return write_csv_report(spark, daily_order_counts(clean), f"{out}/daily_sales").orderBy("order_date")


def retail_rejected_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table: every removed order row with its reason, written as CSV."""
    out = new_run_dir(spark, "retail-reports")
    return write_csv_report(spark, rejected_orders(_orders(spark, tables_dir)), f"{out}/rejected")


def retail_revenue_by_normalized_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per normalised category label."""
    return revenue_by_normalized_category(clean_orders(_orders(spark, tables_dir)))


def retail_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per day and category."""
    return daily_revenue(clean_orders(_orders(spark, tables_dir)))


def retail_top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty customers with the highest cleaned revenue."""
    return top_customers(clean_orders(_orders(spark, tables_dir)))


def retail_customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers come back, and what they spend, month by month."""
    return customer_cohorts(clean_orders(_orders(spark, tables_dir)))


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

# Orders with NaN as missing, exact repeats dropped, filled and price-filtered.
_CLEAN_ORDERS = """
WITH o AS (
  SELECT DISTINCT order_id, customer_id, product, category,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS quantity, order_date
  FROM shop_orders),
c AS (
  SELECT order_id, customer_id, product, category, COALESCE(price, 0) AS price,
         COALESCE(quantity, 1) AS quantity, order_date
  FROM o WHERE COALESCE(price, 0) > 0)
"""

REVENUE_BY_CATEGORY_SQL = _CLEAN_ORDERS + """
SELECT category, SUM(price * quantity) AS total FROM c WHERE category IS NOT NULL
GROUP BY category ORDER BY category
"""

DAILY_ORDER_COUNTS_SQL = _CLEAN_ORDERS + """
SELECT order_date, COUNT(order_id) AS order_count FROM c GROUP BY order_date ORDER BY order_date
"""

DAILY_REVENUE_SQL = _CLEAN_ORDERS + """
SELECT order_date, category, COUNT(*) AS orders, SUM(price * quantity) AS revenue
FROM c WHERE category IS NOT NULL GROUP BY 1, 2
"""

TOP_CUSTOMERS_SQL = _CLEAN_ORDERS + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank_no,
       customer_id, revenue, orders
FROM (SELECT customer_id, SUM(price * quantity) AS revenue, COUNT(*) AS orders FROM c GROUP BY customer_id)
QUALIFY rank_no <= 20
"""

REJECTED_ORDERS_SQL = """
WITH g AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id, customer_id, product, category, price,
                                            quantity, order_date) AS rn
  FROM shop_orders)
SELECT order_id, customer_id, product, category, price, quantity, order_date,
       CASE WHEN rn > 1 THEN 'duplicate'
            WHEN price IS NULL OR isnan(price) THEN 'missing_price'
            ELSE 'non_positive_price' END AS reason
FROM g WHERE rn > 1 OR price IS NULL OR isnan(price) OR price <= 0
"""

REVENUE_BY_NORMALIZED_CATEGORY_SQL = _CLEAN_ORDERS + """
SELECT lower(trim(category)) AS category, COUNT(*) AS orders, SUM(price * quantity) AS revenue
FROM c WHERE category IS NOT NULL GROUP BY 1
"""


def retail_custom_fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per category with missing quantities as 2, missing prices as 9.99, and returns
    and free items counted."""
    orders = clean_orders(_orders(spark, tables_dir), quantity_fill=2, price_fill=9.99, drop_non_positive=False)
    return revenue_by_category(orders)


# Revenue per category over distinct orders with chosen fills and no price filter.
REVENUE_WITH_CUSTOM_FILLS_SQL = """
SELECT category, sum(coalesce(price, 9.99) * coalesce(quantity, 2)) AS total
FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY category
"""

CUSTOMER_COHORTS_SQL = """
WITH d AS (
  SELECT DISTINCT order_id, customer_id, product, category, CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS quantity, order_date
  FROM shop_orders),
k AS (
  SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month, price * COALESCE(quantity, 1) AS total,
         CAST(date_trunc('month', MIN(order_date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
  FROM d WHERE price > 0)
SELECT cohort_month, order_month, COUNT(DISTINCT customer_id) AS customers, COUNT(*) AS orders, SUM(total) AS revenue
FROM k GROUP BY 1, 2
"""
