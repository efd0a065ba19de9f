"""Ride-sharing jobs over rides and the drivers dimension.

City revenue counts rides of one city (exact text match) whose driver is known; a
driver listed twice in the dimension makes its rides count twice, as an equi-join
does. The tuned variant filters first, joins to a size-checked broadcast of the
drivers and writes the result laid out by city; the untuned variant joins first,
filters after and writes unpartitioned. Both give the same rows. Further reports:
revenue per city and per vehicle type, a driver leaderboard, fare statistics, a
quarantine of rides with a missing or unknown driver, and a console preview.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import normalized_label
from strata.operators.combine import join_dimension, maybe_broadcast
from strata.operators.metrics import global_stats, top_n
from strata.sources.files import parquet_sink, partitioned_sink
from strata.sources.tables import read_table
from strata.sources.workspace import new_run_dir

CITY_REVENUE_SCHEMA = "city string, total_revenue double"


def city_revenue(
    rides: DataFrame,
    drivers: DataFrame,
    city: str,
    use_broadcast: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Tuned form: optional repartition, filter on the city, join, sum of fares."""
    if partitions:
        rides = rides.repartition(partitions)
    kept = rides.filter(F.col("city") == F.lit(city))
    joined = join_dimension(kept, drivers.select("driver_id"), "driver_id", "inner", use_broadcast)
    return joined.groupBy("city").agg(F.sum("fare").alias("total_revenue"))


def city_revenue_baseline(rides: DataFrame, drivers: DataFrame, city: str) -> DataFrame:
    """Untuned form: join every ride to its drivers rows first, then keep the city."""
    joined = rides.join(drivers, "driver_id", "inner")
    return joined.filter(F.col("city") == F.lit(city)).groupBy("city").agg(F.sum("fare").alias("total_revenue"))


def run_city_revenue(
    spark: SparkSession,
    rides: DataFrame,
    drivers: DataFrame,
    out_path: str,
    city: str,
    use_broadcast: bool = True,
    partitions: int | None = None,
    tuned: bool = True,
) -> DataFrame:
    """Write the city revenue (by city folders when tuned) and return it as stored."""
    if tuned:
        partitioned_sink(city_revenue(rides, drivers, city, use_broadcast, partitions), out_path, ["city"])
    else:
        parquet_sink(city_revenue_baseline(rides, drivers, city), out_path)
    return spark.read.schema(CITY_REVENUE_SCHEMA).parquet(out_path).select("city", "total_revenue")


def revenue_all_cities(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Rides and revenue per city as stored over rides joined to the drivers dimension."""
    joined = join_dimension(rides, drivers.select("driver_id"), "driver_id")
    return joined.groupBy("city").agg(F.count(F.lit(1)).alias("rides"), F.sum("fare").alias("total_revenue"))


def revenue_by_normalized_city(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Revenue per city label trimmed and lower-cased over rides with a known driver."""
    joined = join_dimension(rides, drivers.select("driver_id"), "driver_id")
    return joined.groupBy(normalized_label("city").alias("city")).agg(
        F.count(F.lit(1)).alias("rides"), F.sum("fare").alias("total_revenue")
    )


def unmatched_driver_rides(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Rides whose driver is null ('null_driver') or absent from the dimension ('unknown_driver')."""
    known = maybe_broadcast(drivers.select("driver_id").distinct())
    missing = rides.join(known, "driver_id", "left_anti")
    reason = F.when(F.col("driver_id").isNull(), "null_driver").otherwise("unknown_driver")
    return missing.select("ride_id", "driver_id", "city", "fare", "ride_date", reason.alias("reason"))


def driver_leaderboard(rides: DataFrame, drivers: DataFrame, n: int = 20) -> DataFrame:
    """Known drivers by fare revenue: rides are aggregated per driver before the join,
    and each driver's smallest name is taken, so a repeated driver counts once."""
    per_driver = rides.filter(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("rides"), F.sum("fare").alias("revenue")
    )
    names = drivers.groupBy("driver_id").agg(F.min("driver_name").alias("driver_name"))
    ranked = per_driver.join(names, "driver_id", "inner")
    best = top_n(ranked, n, [F.col("revenue").desc_nulls_last(), F.col("driver_id").asc()])
    return best.select("rank_no", "driver_id", "driver_name", "rides", "revenue")


def vehicle_type_revenue(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Rides, revenue and mean fare per vehicle type over joined rides."""
    joined = join_dimension(rides, drivers.select("driver_id", "vehicle_type"), "driver_id")
    return joined.groupBy("vehicle_type").agg(
        F.count(F.lit(1)).alias("rides"), F.sum("fare").alias("revenue"), F.avg("fare").alias("avg_fare")
    )


def fare_stats(rides: DataFrame) -> DataFrame:
    """Whole-table ride count, priced count and fare statistics (exact median)."""
    s = global_stats(rides, "fare")
    return s.select(
        F.col("rows").alias("rides"),
        F.col("present").alias("priced"),
        F.col("mean").alias("mean_fare"),
        F.col("median").alias("median_fare"),
        F.col("min").alias("min_fare"),
        F.col("max").alias("max_fare"),
    )


def city_preview(rides: DataFrame, city: str, n: int = 20) -> DataFrame:
    """The first ``n`` rides of a city by ride date and id, as a console preview."""
    return rides.filter(F.col("city") == F.lit(city)).orderBy("ride_date", "ride_id").limit(n)


PREVIEW_CITY = "Velmora"


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "rides"), read_table(spark, tables_dir, "drivers")


def ride_city_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tuned city revenue (filter first, size-checked broadcast), written by city and read back."""
    rides, drivers = _inputs(spark, tables_dir)
    out = new_run_dir(spark, "ride-revenue")
    return run_city_revenue(spark, rides, drivers, f"{out}/city_revenue", PREVIEW_CITY)


def ride_city_revenue_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Untuned city revenue (join first, filter after), written unpartitioned and read back."""
    rides, drivers = _inputs(spark, tables_dir)
    out = new_run_dir(spark, "ride-revenue")
    return run_city_revenue(spark, rides, drivers, f"{out}/city_revenue", PREVIEW_CITY, tuned=False)


def ride_revenue_all_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per city over rides with a known driver."""
    return revenue_all_cities(*_inputs(spark, tables_dir))


def ride_revenue_by_normalized_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per normalised city label over rides with a known driver."""
    return revenue_by_normalized_city(*_inputs(spark, tables_dir))


def ride_unmatched_driver_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of rides whose driver is missing or unknown."""
    return unmatched_driver_rides(*_inputs(spark, tables_dir))


def ride_driver_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty known drivers with the highest fare revenue."""
    return driver_leaderboard(*_inputs(spark, tables_dir))


def ride_vehicle_type_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare revenue per vehicle type."""
    return vehicle_type_revenue(*_inputs(spark, tables_dir))


def ride_fare_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-table ride and fare statistics."""
    return fare_stats(read_table(spark, tables_dir, "rides"))


def ride_city_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty rides of the preview city in date and id order."""
    return city_preview(read_table(spark, tables_dir, "rides"), PREVIEW_CITY)


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

CITY_REVENUE_SQL = """
SELECT r.city, SUM(r.fare) AS total_revenue
FROM rides r JOIN drivers d ON r.driver_id = d.driver_id
WHERE r.city = 'Velmora' GROUP BY r.city
"""

REVENUE_ALL_CITIES_SQL = """
SELECT r.city, COUNT(*) AS rides, SUM(r.fare) AS total_revenue
FROM rides r JOIN drivers d ON r.driver_id = d.driver_id GROUP BY r.city
"""

UNMATCHED_DRIVER_RIDES_SQL = """
SELECT ride_id, driver_id, city, fare, ride_date,
       CASE WHEN driver_id IS NULL THEN 'null_driver' ELSE 'unknown_driver' END AS reason
FROM rides WHERE driver_id IS NULL OR driver_id NOT IN (SELECT driver_id FROM drivers)
"""

DRIVER_LEADERBOARD_SQL = """
WITH p AS (
  SELECT driver_id, COUNT(*) AS rides, SUM(fare) AS revenue FROM rides
  WHERE driver_id IN (SELECT driver_id FROM drivers) GROUP BY driver_id),
n AS (SELECT driver_id, MIN(driver_name) AS driver_name FROM drivers GROUP BY driver_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, p.driver_id) AS INTEGER) AS rank_no,
       p.driver_id, n.driver_name, p.rides, p.revenue
FROM p JOIN n ON p.driver_id = n.driver_id
QUALIFY rank_no <= 20
"""

VEHICLE_TYPE_REVENUE_SQL = """
SELECT d.vehicle_type, COUNT(*) AS rides, SUM(r.fare) AS revenue, AVG(r.fare) AS avg_fare
FROM rides r JOIN drivers d ON r.driver_id = d.driver_id GROUP BY d.vehicle_type
"""

FARE_STATS_SQL = """
SELECT COUNT(*) AS rides, COUNT(fare) AS priced, AVG(fare) AS mean_fare, MEDIAN(fare) AS median_fare,
       MIN(fare) AS min_fare, MAX(fare) AS max_fare
FROM rides
"""

CITY_PREVIEW_SQL = """
SELECT ride_id, driver_id, city, fare, ride_date FROM rides WHERE city = 'Velmora'
ORDER BY ride_date, ride_id LIMIT 20
"""

REVENUE_BY_NORMALIZED_CITY_SQL = """
SELECT lower(trim(r.city)) AS city, COUNT(*) AS rides, SUM(r.fare) AS total_revenue
FROM rides r JOIN drivers d ON r.driver_id = d.driver_id GROUP BY 1
"""
