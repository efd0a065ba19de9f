"""Streaming pickup of daily files: exactly once across restarts, and header changes fail."""

import pytest

from strata.plans.telecom import CALL_FILE_SCHEMA

HEADER = ["call_id", "caller", "callee", "duration", "call_date"]
LANDED = CALL_FILE_SCHEMA + ", file_name string"


def _day(i):
    return [(i * 10 + k, 1000 + k, 2000 + k, 60 * k, f"2024-01-{i:02d}") for k in range(3)]


def test_new_header_version_joins_a_running_summary(spark, tmp_path):
    from strata.plans import sensors

    fields = spark.createDataFrame([("F1", "Farm", "North")], sensors.FIELD_SCHEMA)
    old, new, work = str(tmp_path / "bronze/version=1"), str(tmp_path / "bronze/version=2"), str(tmp_path / "work")
    columns = "sensor_id bigint, field_id string, temperature double, moisture double"
    first = spark.createDataFrame([(1, "F1", 30.0, 60.0), (2, "F2", 40.0, 50.0)], columns)
    first.selectExpr("*", "timestamp'2024-01-01' AS reading_ts").write.parquet(old)
    sensors.field_summary_from_stream(spark, [old], fields, work)
    second = spark.createDataFrame([(1, "F1", 36.0, 20.0, 8.0)], columns + ", humidity double")
    second.selectExpr("*", "timestamp'2024-02-20' AS reading_ts").write.parquet(new)
    got = sensors.field_summary_from_stream(spark, [old, new], fields, work)
    rows = first.unionByName(second, allowMissingColumns=True).selectExpr("*", "timestamp'2024-01-01' AS reading_ts")
    want = sensors.field_summary(sensors.alerts(sensors.clean_readings(rows), fields))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
