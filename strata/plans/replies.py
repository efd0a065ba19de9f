"""Parameter extraction from model replies, one row per reply.

Each job may ask a language model for a few JSON parameters. The replies table holds
the free-text answers; these queries extract the JSON object, validate each field's
type and fall back to defaults, exactly as every job would before using the values,
and count extraction outcomes per job to watch reply quality.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import json as J
from strata.operators.semistructured import (
    Param,
    extract_json_fenced,
    extract_json_outer,
    parsed_object,
    validate_fields,
    validate_record,
)
from strata.plans import retail, sensors, telecom
from strata.sources.tables import read_table

LAYERS_DEFAULT_MARK = dt.date(2023, 12, 31)
TELECOM_CURRENT_MARK = dt.date(2024, 3, 15)
TELECOM_AS_OF = dt.date(2024, 4, 2)
RIDES_DEFAULT_CITY = "Velmora"



def _one_of(*choices: str):
    """Converter accepting only a JSON string equal to one of ``choices`` (case matters)."""

    def convert(v: Column) -> Column:
        return F.when(J.as_string(v).isin(*choices), J.as_string(v))

    return convert


# Parameters of each job with their defaults; the healthcare, retail and banking fields
# fall back one by one, the others reset together when a number fails.
HEALTHCARE_PARAMS = [
    Param("age_missing_strategy", "mean", _one_of("mean", "median"), "string"),
    Param("billing_missing_fill", 0.0, J.as_number, "double"),
]
RETAIL_PARAMS = [
    Param("quantity_missing_fill", 1.0, J.as_number, "double"),
    Param("price_missing_fill", 0.0, J.as_number, "double"),
    Param("filter_non_positive_price", True, J.as_boolean, "boolean"),
]
BANKING_PARAMS = [
    Param("fraud_threshold", 800.0, J.as_number, "double"),
    Param("missing_fill", 0.0, J.as_number, "double"),
]


def _telecom_params(current_mark: dt.date) -> list[Param]:
    return [
        Param("watermark_date", current_mark, J.as_date, "date"),
        Param("processing_strategy", "incremental", J.as_string, "string"),
        Param("lookback_days", 0, J.as_padded_integer, "int", numeric=True),
    ]


CATALOG_PARAMS = [
    Param("default_brand", "Unknown", J.as_string, "string"),
    Param("default_discount", 0.0, J.as_number, "double", numeric=True),
]


def _rides_params(default_city: str) -> list[Param]:
    return [
        Param("target_city", default_city, J.as_string, "string"),
        Param("use_broadcast", True, J.as_boolean, "boolean"),
        Param("repartition_count", 4, J.as_integer, "int", numeric=True),
    ]


LOGISTICS_PARAMS = [
    Param("null_fill", 0.0, J.as_number, "double", numeric=True),
    Param("ingest_retries", 3, J.as_integer, "int", numeric=True),
    Param("clean_retries", 2, J.as_integer, "int", numeric=True),
]
SENSOR_PARAMS = [
    Param("high_temp_threshold", 35.0, J.as_number, "double", numeric=True),
    Param("low_moisture_threshold", 40.0, J.as_number, "double", numeric=True),
]


def outer_objects(replies: DataFrame, job: str | None = None) -> DataFrame:
    """Replies (optionally of one job) with ``status``, ``object_text`` and the parsed ``obj``."""
    if job is not None:
        replies = replies.filter(F.col("job") == F.lit(job))
    return extract_json_outer(replies).withColumn("obj", parsed_object(F.col("object_text")))


def field_params(replies: DataFrame, job: str, params: list[Param]) -> DataFrame:
    """Per reply: each parameter validated on its own, plus the ``defaulted`` field list."""
    df = outer_objects(replies, job)
    values, defaulted = validate_fields(F.col("obj"), params, F.col("status") == "ok")
    return df.select("reply_id", *[values[p.name].alias(p.name) for p in params], defaulted.alias("defaulted"))


def record_params(replies: DataFrame, job: str, params: list[Param]) -> DataFrame:
    """Per reply: parameters that reset together when a number fails, plus ``was_reset``."""
    df = outer_objects(replies, job)
    values, reset = validate_record(F.col("obj"), params, F.col("status") == "ok")
    return df.select("reply_id", *[values[p.name].alias(p.name) for p in params], reset.alias("was_reset"))


def sensor_thresholds(replies: DataFrame) -> DataFrame:
    """Both thresholds from the fenced-block rule, or both defaults (``was_reset``)."""
    df = extract_json_fenced(replies.filter(F.col("job") == "sensors"))
    is_obj = (F.col("status") == "ok") & (F.col("value_type") == "object")
    df = df.withColumn("obj", F.when(is_obj, F.try_parse_json("candidate_text")))
    values, failed = validate_record(F.col("obj"), SENSOR_PARAMS, is_obj, required=[p.name for p in SENSOR_PARAMS])
    used_defaults = ~is_obj | failed
    return df.select(
        "reply_id",
        *[values[p.name].alias(p.name) for p in SENSOR_PARAMS],
        used_defaults.alias("was_reset"),
    )


def layers_params(replies: DataFrame, current_mark: dt.date = LAYERS_DEFAULT_MARK) -> DataFrame:
    """Per reply: the validated last-run date of the layered healthcare job and whether it fell back."""
    df = outer_objects(replies, "healthcare_layers")
    parsed = F.when(F.col("status") == "ok", J.as_date(J.field(F.col("obj"), "last_run_date")))
    return df.select(
        "reply_id",
        F.coalesce(parsed, F.lit(current_mark)).alias("last_run_date"),
        parsed.isNull().alias("defaulted"),
    )


def latest_params(params: DataFrame, replies: DataFrame) -> DataFrame:
    """The parameter row of the most recently received reply (ties: higher reply id).

    One partial aggregate; the result has at most one row and feeds a job as scalar
    subqueries, so the parameters never travel through the driver.
    """
    stamped = params.join(replies.select("reply_id", "received_at"), "reply_id")
    fields = [c for c in params.columns if c != "reply_id"]
    newest = stamped.agg(
        F.max_by(F.struct(*fields), F.struct("received_at", "reply_id")).alias("p")
    )
    return newest.select("p.*")


def status_counts(replies: DataFrame) -> DataFrame:
    """Replies per job and extraction status with their first and last arrival."""
    return extract_json_outer(replies).groupBy("job", "status").agg(
        F.count(F.lit(1)).alias("replies"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


# ---------------------------------------------------------------- queries over the raw tables


def _replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "param_replies")


def replies_extract_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reply with its outer-brace extraction status, object text and key count."""
    extracted = extract_json_outer(_replies(spark, tables_dir))
    return extracted.select("reply_id", "job", "status", "object_text", "key_count")


def replies_extract_fenced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reply with its fenced-block extraction status, candidate text and value kind."""
    return extract_json_fenced(_replies(spark, tables_dir)).select(
        "reply_id", "job", "status", "candidate_text", "value_type"
    )


def replies_healthcare_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated healthcare cleaning parameters per reply, each falling back alone."""
    return field_params(_replies(spark, tables_dir), "healthcare", HEALTHCARE_PARAMS)


def replies_layers_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated last-run dates per reply of the layered healthcare job."""
    return layers_params(_replies(spark, tables_dir))


def replies_retail_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated retail fill and filter parameters per reply, each falling back alone."""
    return field_params(_replies(spark, tables_dir), "retail", RETAIL_PARAMS)


def replies_banking_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated banking threshold and fill per reply, each falling back alone."""
    return field_params(_replies(spark, tables_dir), "banking", BANKING_PARAMS)


def replies_telecom_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated incremental-load parameters per reply, reset together when the number fails."""
    return record_params(_replies(spark, tables_dir), "telecom", _telecom_params(TELECOM_CURRENT_MARK))


def replies_catalog_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated catalogue defaults per reply, reset together when the discount fails."""
    return record_params(_replies(spark, tables_dir), "catalog", CATALOG_PARAMS)


def replies_rides_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated ride job settings per reply, reset together when the partition count fails."""
    return record_params(_replies(spark, tables_dir), "rides", _rides_params(RIDES_DEFAULT_CITY))


def replies_logistics_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated logistics fill and retry settings per reply, reset together on any failed number."""
    return record_params(_replies(spark, tables_dir), "logistics", LOGISTICS_PARAMS)


def replies_sensor_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated alert thresholds per sensor reply; both keys are required."""
    return sensor_thresholds(_replies(spark, tables_dir))


def sensor_reply_threshold_alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert counts per field under the thresholds of the latest sensor-job reply (the
    defaults when it fails validation or no reply exists)."""
    replies_df = _replies(spark, tables_dir)
    chosen = latest_params(sensor_thresholds(replies_df), replies_df)
    high = F.coalesce(chosen.select("high_temp_threshold").scalar(), F.lit(sensors.HIGH_TEMP))
    low = F.coalesce(chosen.select("low_moisture_threshold").scalar(), F.lit(sensors.LOW_MOISTURE))
    readings = sensors.clean_readings(read_table(spark, tables_dir, "sensor_readings").select(*sensors.READING_COLUMNS))
    labelled = sensors.label_alerts(readings, high, low)
    return labelled.groupBy("field_id", "alert").agg(F.count(F.lit(1)).alias("readings"))


def telecom_reply_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incremental run that the settings of every telecom reply lead to."""
    return telecom.runs_of_replies(
        read_table(spark, tables_dir, "call_records"), replies_telecom_params(spark, tables_dir), TELECOM_CURRENT_MARK, TELECOM_AS_OF
    )


def alerts_per_thresholds(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Alert counts per field under every distinct pair of ``thresholds``, first rule first.

    The readings are summarised once: per field, how many lie between which thresholds. Every pair
    is then counted from these few cells, so no reading meets a pair. ``replies`` tells how many
    rows gave the pair; without any, the default thresholds are used with 0.
    """
    pairs = thresholds.groupBy(F.col("high_temp_threshold").alias("high"), F.col("low_moisture_threshold").alias("low")).agg(
        F.count(F.lit(1)).alias("replies")
    )
    default = F.array(F.struct(F.lit(sensors.HIGH_TEMP).alias("high"), F.lit(sensors.LOW_MOISTURE).alias("low"), F.lit(0).cast("long").alias("replies")))
    asked = pairs.agg(F.sort_array(F.collect_list(F.struct("high", "low", "replies"))).alias("pairs"))
    asked = asked.select(F.when(F.size("pairs") > 0, F.col("pairs")).otherwise(default).alias("pairs"))
    highs, lows = (
        asked.select(F.array_sort(F.array_distinct(F.col("pairs").getField(c)))).scalar().alias(f"{c}s") for c in ("high", "low")
    )

    # Cell of a reading: how many thresholds lie below its temperature, and how many its moisture reaches.
    measured = sensors.clean_readings(readings).groupBy("field_id", "temperature", "moisture").agg(F.count(F.lit(1)).alias("n"))
    below = F.size(F.filter("highs", lambda high: high < F.col("temperature"))).alias("below")
    reached = F.size(F.filter("lows", lambda low: low <= F.col("moisture"))).alias("reached")
    cells = measured.select("*", highs, lows).groupBy("field_id", below, reached).agg(F.sum("n").alias("n"))
    fields = cells.groupBy("field_id").agg(F.sum("n").alias("readings"), F.collect_list(F.struct("below", "reached", "n")).alias("cells"))

    places = [F.array_position(f"{c}s", F.col(f"pair.{c}")).alias(f"{c}_place") for c in ("high", "low")]
    counted = fields.select("*", highs, lows, F.explode(asked.select("pairs").scalar()).alias("pair")).select("*", *places)

    def total(condition) -> Column:
        kept = F.filter("cells", condition)
        return F.aggregate(kept, F.lit(0).cast("long"), lambda so_far, cell: so_far + cell.getField("n"))

    hot = total(lambda cell: cell.below >= F.col("high_place"))
    dry = total(lambda cell: (cell.below < F.col("high_place")) & (cell.reached < F.col("low_place")))
    return counted.select(
        F.col("pair.high").alias("high_temp_threshold"), F.col("pair.low").alias("low_moisture_threshold"), "field_id",
        F.col("pair.replies").alias("replies"), "readings", hot.alias("high_temp"), dry.alias("low_moisture"),
    )


def sensor_alerts_from_reply_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert counts per field under the thresholds of all sensor-job replies."""
    return alerts_per_thresholds(read_table(spark, tables_dir, "sensor_readings"), replies_sensor_thresholds(spark, tables_dir))


def retail_revenue_with_reply_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per category with the fills and price filter of the latest retail-job reply."""
    replies_df = _replies(spark, tables_dir)
    chosen = latest_params(field_params(replies_df, "retail", RETAIL_PARAMS), replies_df)

    def pick(name: str, default) -> Column:
        return F.coalesce(chosen.select(name).scalar(), F.lit(default))

    clean = retail.clean_orders(
        read_table(spark, tables_dir, "shop_orders"),
        pick("quantity_missing_fill", 1.0),
        pick("price_missing_fill", 0.0),
        pick("filter_non_positive_price", True),
    )
    return retail.revenue_by_category(clean)


def replies_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extraction outcome counts per asking job, to watch reply quality."""
    return status_counts(_replies(spark, tables_dir))
