"""Agriculture sensor jobs: layered bronze / silver / gold with a stored mark and alerts.

* Bronze: daily reading files (whose header gains ``humidity`` mid-period) are read one
  scan per header and unioned by name; readings whose day is strictly after the mark
  are landed unchanged. An empty slice stops the run without touching any layer.
* Silver: NaN is missing; missing temperature, moisture and humidity become 0 and only
  readings with a temperature strictly above 0 stay. The layer is partitioned by
  field id and always read back with a declared schema, so 'F00007' stays text.
* Gold: readings are enriched with farm and region (left join to the size-checked,
  broadcast field dimension; a site listed twice doubles its readings) and labelled by
  ordered rules: 'High Temp' above ``high_temp``, else 'Low Moisture' below
  ``low_moisture``, else 'Normal'. Alerts and the per-field summary are written, and
  only then is the latest reading day of the alert rows committed as the new mark.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import without_nan
from strata.operators.clean import fill_constants
from strata.operators.combine import enrich_left
from strata.operators.incremental import MarkStore, filter_after_mark, write_observed_max
from strata.operators.runs import successive_runs
from strata.operators.transform import classify_rules, filter_positive
from strata.sources.files import csv_series_scan, parquet_merge_scan, parquet_sink, partitioned_sink
from strata.sources.tables import read_table
from strata.sources.workspace import new_run_dir, shared_root
from strata.streaming.summaries import AdditiveSummary, maintain_summary

JOB = "sensor_alerts"
READING_COLUMNS = ["sensor_id", "field_id", "temperature", "moisture", "humidity", "reading_ts"]
READING_SCHEMA = (
    "sensor_id bigint, field_id string, temperature double, moisture double, humidity double, "
    "reading_ts timestamp"
)
FIELD_SCHEMA = "field_id string, farm_name string, region string"
ALERT_SCHEMA = READING_SCHEMA + ", farm_name string, region string, alert string"
SUMMARY_SCHEMA = (
    "field_id string, avg_temperature double, avg_moisture double, avg_humidity double, alert_events bigint"
)
INITIAL_MARK = dt.date(2023, 12, 31)
HIGH_TEMP = 35.0
LOW_MOISTURE = 40.0
STAGES = ("bronze", "silver", "gold")


def read_reading_files(spark: SparkSession, paths: str | Sequence[str], with_file_day: bool = False) -> DataFrame:
    """Daily reading files aligned by column name; files without humidity give null.
    ``with_file_day`` adds the day in the name of each file."""
    readings = csv_series_scan(spark, paths, READING_SCHEMA, lineage_column="file_name")
    file_day = F.to_date(F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})", 1)).alias("file_day")
    return readings.select(*READING_COLUMNS, *([file_day] if with_file_day else []))


def clean_readings(bronze: DataFrame, *also: str, flag: str | None = None) -> DataFrame:
    """Zero-fill the measures (NaN is missing) and keep readings with a positive temperature.
    ``also`` names further columns to keep. With ``flag`` all readings stay, and that boolean
    column tells the clean ones."""
    df = fill_constants(
        without_nan(bronze, ["temperature", "moisture", "humidity"]),
        {"temperature": 0.0, "moisture": 0.0, "humidity": 0.0},
    )
    return filter_positive(df, "temperature", flag).select(*READING_COLUMNS, *also, *([flag] if flag else []))


def label_alerts(readings: DataFrame, high_temp: float = HIGH_TEMP, low_moisture: float = LOW_MOISTURE) -> DataFrame:
    """Add ``alert``: 'High Temp' above ``high_temp``, else 'Low Moisture' below ``low_moisture``, else 'Normal'."""
    return classify_rules(
        readings,
        [
            (F.col("temperature") > F.lit(high_temp), "High Temp"),
            (F.col("moisture") < F.lit(low_moisture), "Low Moisture"),
        ],
        "Normal",
        "alert",
    )


def alerts(
    silver: DataFrame, fields: DataFrame, high_temp: float = HIGH_TEMP, low_moisture: float = LOW_MOISTURE
) -> DataFrame:
    """Clean readings enriched with farm and region (left join) and labelled by the alert rules."""
    enriched = enrich_left(silver, fields.select("field_id", "farm_name", "region"), "field_id")
    return label_alerts(enriched, high_temp, low_moisture).select(*READING_COLUMNS, "farm_name", "region", "alert")


def field_summary(alert_rows: DataFrame) -> DataFrame:
    """Per field: mean temperature, moisture and humidity and the number of alert readings."""
    return alert_rows.groupBy("field_id").agg(
        F.avg("temperature").alias("avg_temperature"),
        F.avg("moisture").alias("avg_moisture"),
        F.avg("humidity").alias("avg_humidity"),
        F.count_if(F.col("alert") != "Normal").alias("alert_events"),
    )


def region_alerts(alert_rows: DataFrame) -> DataFrame:
    """Per region: readings and their 'High Temp' and 'Low Moisture' counts."""
    return alert_rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("alert") == "High Temp").alias("high_temp"),
        F.count_if(F.col("alert") == "Low Moisture").alias("low_moisture"),
    )


def alert_incidents(readings: DataFrame, high_temp: float = HIGH_TEMP, low_moisture: float = LOW_MOISTURE) -> DataFrame:
    """Successive alert moments of each sensor as one incident.

    A moment is a distinct time of a sensor; it is an alert if any clean reading at it is one.
    Any other moment of the sensor ends an incident, a gap in time does not. ``high_temp`` tells
    whether any of its readings was 'High Temp'.
    """
    alert = F.col("alert")
    moments = label_alerts(clean_readings(readings), high_temp, low_moisture).groupBy("sensor_id", "reading_ts").agg(
        F.max(alert != "Normal").alias("in_alert"), F.max(alert == "High Temp").alias("high_temp")
    )
    runs = successive_runs(moments, ["sensor_id"], "reading_ts", "in_alert", F.to_date("reading_ts"), ["high_temp"])
    return runs.where("in_alert").select("sensor_id", "started_at", "ended_at", F.col("rows").alias("moments"), "high_temp")


def replay_daily_runs(
    readings: DataFrame, fields: DataFrame, start: dt.date = INITIAL_MARK,
    high_temp: float = HIGH_TEMP, low_moisture: float = LOW_MOISTURE,
) -> DataFrame:
    """What a run of the layered job after each ``file_day`` lands, cleans, flags and stores.

    Each run takes all readings delivered so far whose day is after the mark, and moves the mark
    to the latest day among its clean readings. So the mark after a file day is the latest clean
    reading day delivered until then. A reading that cleaning drops moves no mark: it is landed
    again by every run until the mark has reached its day. All this is worked out on totals per
    file day and reading day; the readings are only counted, in one pass that runs in this call.
    """
    reading_day = F.to_date("reading_ts").alias("reading_day")
    enriched = enrich_left(clean_readings(readings, "file_day", flag="clean"), _site_counts(fields), "field_id")
    sites = F.when(F.col("clean"), F.coalesce("_sites", F.lit(1))).otherwise(0)
    flagged = F.when(F.col("alert") != "Normal", sites).otherwise(0)
    totals = label_alerts(enriched, high_temp, low_moisture).groupBy("file_day", reading_day).agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.count_if("clean").alias("clean_rows"),
        F.sum(sites).alias("alert_rows"), F.sum(flagged).alias("alert_events"),
    )
    shared_root(readings.sparkSession)
    totals = totals.checkpoint()  # a few rows for each file day, which many steps below read

    in_order = Window.orderBy("file_day")
    # Readings of an unknown file day belong to no run and move no mark.
    moving = F.col("file_day").isNotNull() & (F.col("clean_rows") > 0)
    latest = totals.groupBy("file_day").agg(F.max(F.when(moving, F.col("reading_day"))).alias("latest"))
    marks = latest.select("file_day", F.greatest(F.lit(start), F.max("latest").over(in_order)).alias("mark_after"))
    marks = marks.withColumn("mark_before", F.lag("mark_after", 1, start).over(in_order))

    taken = totals.join(marks, "file_day").where(F.col("reading_day") > F.col("mark_before"))
    own = taken.groupBy("file_day").agg(*[F.sum(c).alias(c) for c in ("clean_rows", "alert_rows", "alert_events")])
    # Rows join the slices on their file day and leave them after the first run whose mark reaches
    # their day, so running sums of what joins and leaves give the size of every slice.
    stops = marks.select(F.col("mark_after").alias("day"), F.col("file_day").alias("run_day"))
    asked = taken.select(F.col("reading_day").alias("day"), F.lit(None).cast("date").alias("run_day")).distinct()
    from_latest = Window.orderBy(F.desc("day"))
    last_runs = stops.union(asked).withColumn("last_run", F.min("run_day").over(from_latest)).where("run_day is null")
    left = taken.join(last_runs.select(F.col("day").alias("reading_day"), "last_run"), "reading_day")
    moves = taken.select("file_day", F.col("bronze_rows").alias("joins"), F.lit(0).alias("leaves")).union(
        left.where("last_run is not null").select("last_run", F.lit(0), "bronze_rows")
    )
    moves = moves.groupBy("file_day").agg(F.sum("joins").alias("joins"), F.sum("leaves").alias("leaves"))
    runs = marks.join(moves, "file_day", "left").join(own, "file_day", "left").fillna(0)
    size = F.sum(F.col("joins") - F.col("leaves")).over(in_order) + F.col("leaves")
    return runs.select(
        "file_day", size.alias("bronze_rows"), "clean_rows", "alert_rows", "alert_events", "mark_after"
    ).orderBy("file_day")


def _site_counts(fields: DataFrame) -> DataFrame:
    """How many alert rows one reading of a field becomes: one for each time its site is listed."""
    return fields.groupBy("field_id").agg(F.count(F.lit(1)).alias("_sites"))


def field_summary_from_stream(
    spark: SparkSession, bronze_folders: Sequence[str], fields: DataFrame, work_dir: str,
    high_temp: float = HIGH_TEMP, low_moisture: float = LOW_MOISTURE,
) -> DataFrame:
    """Bring the field summary up to date with every reading landed since the last call.

    A stream over each landed folder cleans, enriches (stream-static left join to the field
    dimension) and labels each micro-batch, then adds its per-field sums and counts to the
    stored summary; means are derived when reading. No mark is applied, so late readings
    count. A folder may be added later. Returns the whole summary.
    """
    summary = AdditiveSummary(
        spark,
        f"{work_dir}/field_summary",
        ["field_id"],
        {
            "readings": F.lit(1).cast("bigint"),
            "sum_temperature": F.col("temperature"),
            "sum_moisture": F.col("moisture"),
            "sum_humidity": F.col("humidity"),
            "alert_events": F.when(F.col("alert") != "Normal", 1).otherwise(0).cast("bigint"),
        },
    )
    maintain_summary(
        summary,
        bronze_folders,
        READING_SCHEMA,
        f"{work_dir}/checkpoints/field_summary",
        lambda readings: alerts(clean_readings(readings), fields, high_temp, low_moisture),
    )
    stored = summary.read()
    if stored is None:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    n = F.col("readings")
    return stored.select(
        "field_id",
        (F.col("sum_temperature") / n).alias("avg_temperature"),
        (F.col("sum_moisture") / n).alias("avg_moisture"),
        (F.col("sum_humidity") / n).alias("avg_humidity"),
        "alert_events",
    )


@dataclass(frozen=True)
class SensorRun:
    previous_mark: dt.date
    new_mark: dt.date
    enriched_rows: int
    wrote: bool
    paths: dict


def layer_paths(work_dir: str) -> dict[str, str]:
    """The folders of the bronze, silver, gold and state tables of one sensor job."""
    return {
        "bronze": f"{work_dir}/bronze",
        "silver": f"{work_dir}/silver",
        "alerts": f"{work_dir}/gold/alerts",
        "summary": f"{work_dir}/gold/field_summary",
        "state": f"{work_dir}/state",
    }


def run_sensor_job(
    spark: SparkSession,
    readings: DataFrame | None,
    fields: DataFrame | None,
    work_dir: str,
    initial_mark: dt.date | str = INITIAL_MARK,
    high_temp: float = HIGH_TEMP,
    low_moisture: float = LOW_MOISTURE,
    stages: Sequence[str] = STAGES,
) -> SensorRun:
    """Run the requested stages under ``work_dir``; each reads the stored layer before it.

    The mark is read from the state table (``initial_mark`` when there is none) and
    advanced only by a gold run, after both gold outputs are written.
    """
    paths = layer_paths(work_dir)
    store = MarkStore(spark, paths["state"])
    previous = store.read(JOB, initial_mark)
    if "bronze" in stages:
        if readings is None:
            raise ValueError("the bronze stage needs readings")
        slice_df = filter_after_mark(readings.select(*READING_COLUMNS), "reading_ts", previous)
        if slice_df.isEmpty():
            return SensorRun(previous, previous, 0, False, paths)
        parquet_sink(slice_df, paths["bronze"])
    if "silver" in stages:
        bronze = parquet_merge_scan(spark, paths["bronze"])
        partitioned_sink(clean_readings(bronze), paths["silver"], ["field_id"])
    if "gold" not in stages:
        return SensorRun(previous, previous, 0, True, paths)
    if fields is None:
        raise ValueError("the gold stage needs the field dimension")
    silver = read_silver(spark, paths["silver"])
    gold = alerts(silver, fields, high_temp, low_moisture)
    rows, latest = write_observed_max(
        gold, "reading_ts", lambda df: parquet_sink(df, paths["alerts"]), name=f"{JOB}-{work_dir}"
    )
    stored_alerts = spark.read.schema(ALERT_SCHEMA).parquet(paths["alerts"])
    parquet_sink(field_summary(stored_alerts), paths["summary"])
    new_mark = latest if latest is not None else previous
    store.commit(JOB, new_mark)
    return SensorRun(previous, new_mark, rows, True, paths)


def read_silver(spark: SparkSession, path: str, field: str | None = None) -> DataFrame:
    """Silver readings with a declared schema; with ``field`` only that partition is read."""
    df = spark.read.schema(READING_SCHEMA).parquet(path)
    if field is not None:
        df = df.filter(F.col("field_id") == F.lit(field))
    return df.select(*READING_COLUMNS)


def read_alerts(spark: SparkSession, run: SensorRun) -> DataFrame:
    """The stored gold alerts of a run under their declared schema."""
    return spark.read.schema(ALERT_SCHEMA).parquet(run.paths["alerts"])


# ---------------------------------------------------------------- queries over the raw tables

TEST_MARK = dt.date(2024, 3, 20)
LOOKUP_FIELD = "F00007"
SPARSE_LOOKUP_FIELD = "F00010"
CUSTOM_HIGH_TEMP = 30.0
CUSTOM_LOW_MOISTURE = 15.0


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings").select(*READING_COLUMNS)


def _fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "field_sites")


def _run(spark: SparkSession, tables_dir: str, mark: dt.date, stages: Sequence[str] = STAGES) -> SensorRun:
    work = new_run_dir(spark, "sensors")
    return run_sensor_job(spark, _readings(spark, tables_dir), _fields(spark, tables_dir), work, mark, stages=stages)


def sensor_silver_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver readings of a run from the test mark, read back from the field-partitioned layer."""
    run = _run(spark, tables_dir, TEST_MARK, ("bronze", "silver"))
    if not run.wrote:
        return spark.createDataFrame([], READING_SCHEMA)
    return read_silver(spark, run.paths["silver"])


def sensor_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold alerts of a full run from the test mark."""
    run = _run(spark, tables_dir, TEST_MARK)
    return read_alerts(spark, run) if run.wrote else spark.createDataFrame([], ALERT_SCHEMA)


def sensor_field_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold field summary of a full run from the test mark."""
    run = _run(spark, tables_dir, TEST_MARK)
    if not run.wrote:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(run.paths["summary"])


def sensor_watermark_after_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The previous mark, the enriched rows and the mark the run committed."""
    run = _run(spark, tables_dir, TEST_MARK)
    stored = MarkStore(spark, run.paths["state"]).read(JOB, run.previous_mark)
    return spark.createDataFrame(
        [(run.previous_mark, run.enriched_rows, stored)], "previous_mark date, enriched_rows bigint, new_mark date"
    )


def sensor_region_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert counts per region over a full run from the initial mark (all readings)."""
    run = _run(spark, tables_dir, INITIAL_MARK)
    return region_alerts(read_alerts(spark, run) if run.wrote else spark.createDataFrame([], ALERT_SCHEMA))


def sensor_silver_field_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One field's silver readings, read from its partition only."""
    run = _run(spark, tables_dir, INITIAL_MARK, ("bronze", "silver"))
    return read_silver(spark, run.paths["silver"], LOOKUP_FIELD) if run.wrote else spark.createDataFrame([], READING_SCHEMA)


def sensor_silver_field_lookup_f00010(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver lookup for a second, sparsely reported field."""
    run = _run(spark, tables_dir, INITIAL_MARK, ("bronze", "silver"))
    return read_silver(spark, run.paths["silver"], SPARSE_LOOKUP_FIELD) if run.wrote else spark.createDataFrame([], READING_SCHEMA)


def sensor_alert_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents of every sensor over all readings."""
    return alert_incidents(_readings(spark, tables_dir))


def sensor_daily_field_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily readings and mean measures per field over all clean readings."""
    clean = clean_readings(_readings(spark, tables_dir))
    return clean.groupBy("field_id", F.to_date("reading_ts").alias("reading_day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature").alias("avg_temperature"),
        F.avg("moisture").alias("avg_moisture"),
    )


def sensor_custom_threshold_alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert counts per field under caller-chosen thresholds, without enrichment."""
    labelled = label_alerts(clean_readings(_readings(spark, tables_dir)), CUSTOM_HIGH_TEMP, CUSTOM_LOW_MOISTURE)
    return labelled.groupBy("field_id", "alert").agg(F.count(F.lit(1)).alias("readings"))


def unmatched_fields(readings: DataFrame, fields: DataFrame) -> DataFrame:
    """Field ids reported by sensors but absent from the field dimension, with their activity."""
    known = fields.select("field_id").distinct()
    unknown = readings.filter(F.col("field_id").isNotNull()).join(known, "field_id", "left_anti")
    return unknown.groupBy("field_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("sensor_id").alias("sensors"),
        F.min("reading_ts").alias("first_seen"),
        F.max("reading_ts").alias("last_seen"),
    )


def sensor_unmatched_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field ids the field dimension does not know, with readings, sensors and first/last seen."""
    return unmatched_fields(_readings(spark, tables_dir), _fields(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests


def _clean_sql(after: str) -> str:
    """Readings after the mark, NaN as missing, measures zero-filled, positive temperature only."""
    return f"""
WITH r AS (
  SELECT sensor_id, field_id,
         COALESCE(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END, 0) AS temperature,
         COALESCE(CASE WHEN isnan(moisture) THEN NULL ELSE moisture END, 0) AS moisture,
         COALESCE(CASE WHEN isnan(humidity) THEN NULL ELSE humidity END, 0) AS humidity,
         reading_ts
  FROM sensor_readings WHERE CAST(reading_ts AS DATE) > DATE '{after}'),
s AS (SELECT * FROM r WHERE temperature > 0)
"""


def _alerts_sql(after: str, high: float = 35, low: float = 40) -> str:
    return _clean_sql(after) + f""",
a AS (
  SELECT s.*, f.farm_name, f.region,
         CASE WHEN s.temperature > {high} THEN 'High Temp' WHEN s.moisture < {low} THEN 'Low Moisture'
              ELSE 'Normal' END AS alert
  FROM s LEFT JOIN field_sites f ON s.field_id = f.field_id)
"""


SILVER_READINGS_SQL = _clean_sql("2024-03-20") + "SELECT * FROM s"
ALERTS_SQL = _alerts_sql("2024-03-20") + "SELECT * FROM a"
_SUMMARY = """
SELECT field_id, AVG(temperature) AS avg_temperature, AVG(moisture) AS avg_moisture,
       AVG(humidity) AS avg_humidity, COUNT(*) FILTER (WHERE alert <> 'Normal') AS alert_events
FROM a GROUP BY field_id
"""
FIELD_SUMMARY_SQL = _alerts_sql("2024-03-20") + _SUMMARY
ALL_READINGS_FIELD_SUMMARY_SQL = _alerts_sql("1970-01-01") + _SUMMARY
WATERMARK_AFTER_RUN_SQL = _alerts_sql("2024-03-20") + """
SELECT DATE '2024-03-20' AS previous_mark, COUNT(*) AS enriched_rows,
       COALESCE(MAX(CAST(reading_ts AS DATE)), DATE '2024-03-20') AS new_mark
FROM a
"""
REGION_ALERTS_SQL = _alerts_sql("2023-12-31") + """
SELECT region, COUNT(*) AS readings, COUNT(*) FILTER (WHERE alert = 'High Temp') AS high_temp,
       COUNT(*) FILTER (WHERE alert = 'Low Moisture') AS low_moisture
FROM a GROUP BY region
"""
SILVER_FIELD_LOOKUP_SQL = _clean_sql("2023-12-31") + "SELECT * FROM s WHERE field_id = 'F00007'"
DAILY_FIELD_MEANS_SQL = _clean_sql("1970-01-01") + """
SELECT field_id, CAST(reading_ts AS DATE) AS reading_day, COUNT(*) AS readings,
       AVG(temperature) AS avg_temperature, AVG(moisture) AS avg_moisture
FROM s GROUP BY 1, 2
"""
CUSTOM_THRESHOLD_ALERT_COUNTS_SQL = _clean_sql("1970-01-01") + """
SELECT field_id, CASE WHEN temperature > 30 THEN 'High Temp' WHEN moisture < 15 THEN 'Low Moisture'
                      ELSE 'Normal' END AS alert, COUNT(*) AS readings
FROM s GROUP BY 1, 2
"""
UNMATCHED_FIELDS_SQL = """
SELECT field_id, COUNT(*) AS readings, COUNT(DISTINCT sensor_id) AS sensors,
       MIN(reading_ts) AS first_seen, MAX(reading_ts) AS last_seen
FROM sensor_readings
WHERE field_id IS NOT NULL AND field_id NOT IN (SELECT field_id FROM field_sites)
GROUP BY field_id
"""
SILVER_SPARSE_FIELD_LOOKUP_SQL = _clean_sql("2023-12-31") + "SELECT * FROM s WHERE field_id = 'F00010'"

ALERT_INCIDENTS_SQL = _alerts_sql("1970-01-01").replace("LEFT JOIN field_sites f ON", "LEFT JOIN (SELECT '' AS field_id, '' AS farm_name, '' AS region) f ON") + """,
m AS (
  SELECT sensor_id, reading_ts, bool_or(alert <> 'Normal') AS in_alert, bool_or(alert = 'High Temp') AS high_temp
  FROM a GROUP BY 1, 2),
g AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY sensor_id ORDER BY reading_ts)
            - ROW_NUMBER() OVER (PARTITION BY sensor_id, in_alert ORDER BY reading_ts) AS k
  FROM m)
SELECT sensor_id, MIN(reading_ts) AS started_at, MAX(reading_ts) AS ended_at, COUNT(*) AS moments,
       bool_or(high_temp) AS high_temp
FROM g WHERE in_alert GROUP BY sensor_id, k
"""
