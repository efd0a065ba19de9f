"""Profiles of the raw input tables: per column its type and missing values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.profile import profile_columns
from strata.sources.tables import RAW_SCHEMAS, read_table

RAW_TABLES = [
    "patient_visits",
    "shop_orders",
    "bank_txns",
    "call_records",
    "product_snapshots",
    "drivers",
    "rides",
    "shipments",
    "field_sites",
    "sensor_readings",
    "param_replies",
]


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column, from one aggregate pass per table."""
    parts = [
        profile_columns(df).select(
            F.lit(name).alias("table_name"), "column_no", "column_name", "column_type", "null_count", "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def raw_tables_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw table and column: type, missing values and the table's row count."""
    return profile_tables({name: read_table(spark, tables_dir, name) for name in RAW_TABLES if name in RAW_SCHEMAS})


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests


def profile_sql(table: str, ddl: str) -> str:
    """Reference SQL of a column profile of ``table`` with declared columns ``ddl``."""
    cols = [c.strip().split(" ", 1) for c in ddl.split(",")]
    parts = []
    for i, (name, typ) in enumerate(cols, start=1):
        missing = f"{name} IS NULL" + (f" OR isnan({name})" if typ.strip() in ("double", "float") else "")
        parts.append(
            f"SELECT {i} AS column_no, '{name}' AS column_name, '{typ.strip()}' AS column_type, "
            f"COUNT(*) FILTER (WHERE {missing}) AS null_count, COUNT(*) AS row_count, "
            f"{len(cols)} AS column_count FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


RAW_TABLES_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, column_no, column_name, column_type, null_count, row_count "
    f"FROM ({profile_sql(name, RAW_SCHEMAS[name])})"
    for name in RAW_TABLES
)
