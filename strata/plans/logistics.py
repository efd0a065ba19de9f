"""Logistics jobs over shipments.

The delivery report fills missing delivery times with the fill value (0 by default),
so pending, in-transit and cancelled shipments lower the mean per destination. Other
reports use recorded times only: per route, per normalised status, and exact or
approximate medians per destination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import is_missing, normalized_label, without_nan
from strata.operators.clean import fill_constants
from strata.operators.metrics import group_median, group_mean
from strata.plans.common import write_csv_report
from strata.sources.tables import read_table
from strata.sources.workspace import new_run_dir


def delivery_by_destination(shipments: DataFrame, fill: float = 0.0) -> DataFrame:
    """Mean delivery time per destination with missing times counted as ``fill``, ascending."""
    filled = fill_constants(without_nan(shipments, ["delivery_time"]), {"delivery_time": float(fill)})
    return group_mean(filled, ["destination"], ["delivery_time"], drop_null_keys=True).orderBy("destination")


def route_delivery(shipments: DataFrame) -> DataFrame:
    """Per origin and destination: shipments, delivered ones and mean recorded time."""
    df = without_nan(shipments, ["delivery_time"]).filter(F.col("destination").isNotNull())
    return df.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(normalized_label("status") == "delivered").alias("delivered"),
        F.avg("delivery_time").alias("avg_time"),
    )


def status_counts(shipments: DataFrame) -> DataFrame:
    """Shipments and missing delivery times per normalised status."""
    return shipments.groupBy(normalized_label("status").alias("status")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(is_missing("delivery_time")).alias("missing_time"),
    )


def median_delivery(shipments: DataFrame, approximate: bool = False) -> DataFrame:
    """Exact (or approximate) median of recorded delivery times per destination."""
    df = without_nan(shipments, ["delivery_time"]).filter(F.col("destination").isNotNull())
    return group_median(df, ["destination"], "delivery_time", "median_time", "present", approximate=approximate)


def run_logistics_report(spark: SparkSession, shipments: DataFrame, out_dir: str, fill: float = 0.0) -> DataFrame:
    """Write the mean delivery time per destination as CSV under ``out_dir``; return it as stored."""
    return write_csv_report(spark, delivery_by_destination(shipments, fill), f"{out_dir}/delivery_by_destination")


def _shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shipments")


def logistics_delivery_by_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean delivery time per destination written as a CSV report, ascending."""
    out = new_run_dir(spark, "logistics")
    return run_logistics_report(spark, _shipments(spark, tables_dir), out).orderBy("destination")


def logistics_route_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipment and delivery counts and mean recorded time per route."""
    return route_delivery(_shipments(spark, tables_dir))


def logistics_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments per normalised status with their missing delivery times."""
    return status_counts(_shipments(spark, tables_dir))


def logistics_median_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median recorded delivery time per destination."""
    return median_delivery(_shipments(spark, tables_dir))


def logistics_approx_median_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median delivery time per destination, constant memory per group."""
    return median_delivery(_shipments(spark, tables_dir), approximate=True)


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

_TIMES = """
WITH s AS (
  SELECT shipment_id, origin, destination, status,
         CASE WHEN isnan(delivery_time) THEN NULL ELSE delivery_time END AS t
  FROM shipments)
"""

DELIVERY_BY_DESTINATION_SQL = _TIMES + """
SELECT destination, AVG(COALESCE(t, 0)) AS delivery_time FROM s WHERE destination IS NOT NULL
GROUP BY destination ORDER BY destination
"""

ROUTE_DELIVERY_SQL = _TIMES + """
SELECT origin, destination, COUNT(*) AS shipments,
       COUNT(*) FILTER (WHERE lower(trim(status)) = 'delivered') AS delivered, AVG(t) AS avg_time
FROM s WHERE destination IS NOT NULL GROUP BY 1, 2
"""

STATUS_COUNTS_SQL = _TIMES + """
SELECT lower(trim(status)) AS status, COUNT(*) AS shipments, COUNT(*) FILTER (WHERE t IS NULL) AS missing_time
FROM s GROUP BY 1
"""

MEDIAN_DELIVERY_SQL = _TIMES + """
SELECT destination, MEDIAN(t) AS median_time, COUNT(t) AS present
FROM s WHERE destination IS NOT NULL AND t IS NOT NULL GROUP BY destination
"""
