"""Layered jobs: healthcare bronze/silver/gold and the sensor job with its stored mark."""

import datetime as dt

import pytest

from strata.plans import sensors
from strata.sources.files import csv_scan
from tests.conftest import write_csv

D = dt.date
INT_AGE = "patient_id bigint, name string, age bigint, diagnosis string, visit_date date, billing_amount double"


@pytest.fixture
def visits(spark, tmp_path):
    path = write_csv(
        str(tmp_path / "patients.csv"),
        ["patient_id", "name", "age", "diagnosis", "visit_date", "billing_amount"],
        [
            (1, "Alice", 30, "Diabetes", "2024-01-01", 200),
            (2, "Bob", 45, "Cardiac", "2024-01-01", 500),
            (3, "Charlie", None, "Diabetes", "2024-01-02", 300),
            (4, "David", 50, "Cardiac", "2024-01-03", 400),
        ],
    )
    return csv_scan(spark, path, INT_AGE)


def _gold(spark, paths):
    return {r.diagnosis: r.total_billing for r in spark.read.parquet(paths["gold"]).collect()}


def _sensor_files(tmp_path):
    d = tmp_path / "incoming"
    return [
        write_csv(str(d / "sensor_2024-01-01.csv"), ["sensor_id", "field_id", "temperature", "moisture", "reading_ts"],
                  [(1, "F1", 30, 60, "2024-01-01 00:00:00"), (2, "F2", 28, 55, "2024-01-01 00:00:00")]),
        write_csv(str(d / "sensor_2024-01-02.csv"),
                  ["sensor_id", "field_id", "temperature", "moisture", "humidity", "reading_ts"],
                  [(1, "F1", 32, 50, 40, "2024-01-02 00:00:00"), (3, "F3", 36, 45, 30, "2024-01-02 00:00:00")]),
    ]


def test_sensor_job_on_drifting_files(spark, tmp_path):
    files = _sensor_files(tmp_path)
    readings = sensors.read_reading_files(spark, files)
    assert readings.columns == sensors.READING_COLUMNS
    fields = spark.createDataFrame(
        [("F1", "North Plot", "North"), ("F2", "East Plot", "East"), ("F3", "South Plot", "South")], sensors.FIELD_SCHEMA
    )
    run = sensors.run_sensor_job(spark, readings, fields, str(tmp_path / "work"))
    summary = {
        r.field_id: (r.avg_temperature, r.avg_moisture, r.avg_humidity, r.alert_events)
        for r in spark.read.parquet(run.paths["summary"]).collect()
    }
    assert summary == {"F1": (31.0, 55.0, 20.0, 0), "F2": (28.0, 55.0, 0.0, 0), "F3": (36.0, 45.0, 30.0, 1)}
    alerts = [r.alert for r in sensors.read_alerts(spark, run).collect() if r.alert != "Normal"]
    assert alerts == ["High Temp"] and run.new_mark == D(2024, 1, 2)
    # A second run finds nothing after the stored mark and changes nothing.
    again = sensors.run_sensor_job(spark, readings, fields, str(tmp_path / "work"))
    assert not again.wrote and again.new_mark == D(2024, 1, 2)


def test_field_ids_stay_text_in_partitioned_silver(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, "007", 20.0, 50.0, 1.0, dt.datetime(2024, 1, 5)), (2, None, 21.0, 51.0, 1.0, dt.datetime(2024, 1, 5))],
        sensors.READING_SCHEMA,
    )
    run = sensors.run_sensor_job(spark, df, None, str(tmp_path / "w"), stages=("bronze", "silver"))
    back = sensors.read_silver(spark, run.paths["silver"])
    assert sorted(r.field_id or "" for r in back.collect()) == ["", "007"]
    assert sensors.read_silver(spark, run.paths["silver"], "007").count() == 1


def test_alert_rules_priority(spark):
    df = spark.createDataFrame([(36.0, 10.0), (30.0, 10.0), (30.0, 50.0)], "temperature double, moisture double")
    assert [r.alert for r in sensors.label_alerts(df).collect()] == ["High Temp", "Low Moisture", "Normal"]
    df2 = spark.createDataFrame([(32.0, 10.0), (28.0, 12.0), (28.0, 20.0)], "temperature double, moisture double")
    assert [r.alert for r in sensors.label_alerts(df2, 30, 15).collect()] == ["High Temp", "Low Moisture", "Normal"]
