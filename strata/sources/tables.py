"""Declared schemas of the raw input tables and a reader that applies them.

Jobs never infer types: inference costs an extra pass over CSV and can change from one
file to the next. Every raw table has one declared schema here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared column types of each raw input table, in table order.
RAW_SCHEMAS: dict[str, str] = {
    "patient_visits": (
        "patient_id bigint, name string, age double, diagnosis string, "
        "visit_date date, billing_amount double"
    ),
    "shop_orders": (
        "order_id bigint, customer_id bigint, product string, category string, "
        "price double, quantity double, order_date date"
    ),
    "bank_txns": (
        "transaction_id bigint, account_id bigint, amount double, "
        "transaction_type string, transaction_date date"
    ),
    "call_records": (
        "call_id bigint, caller bigint, callee bigint, duration bigint, "
        "call_date date, file_date date, file_name string"
    ),
    "product_snapshots": (
        "product_id bigint, name string, category string, price double, "
        "brand string, discount double, snapshot_day date"
    ),
    "drivers": "driver_id bigint, driver_name string, vehicle_type string",
    "rides": "ride_id bigint, driver_id bigint, city string, fare double, ride_date date",
    "shipments": (
        "shipment_id bigint, origin string, destination string, status string, "
        "delivery_time double"
    ),
    "field_sites": "field_id string, farm_name string, region string",
    "sensor_readings": (
        "sensor_id bigint, field_id string, temperature double, moisture double, "
        "humidity double, reading_ts timestamp, file_day date"
    ),
    "param_replies": "reply_id bigint, job string, received_at timestamp, text string",
}


def schema_of(name: str) -> StructType:
    """The declared schema of raw table ``name`` as a StructType."""
    return StructType.fromDDL(RAW_SCHEMAS[name])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``tables_dir`` under its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(tables_dir, name))
