"""Physical plans: filters reach the scans, dimensions broadcast only when small, aggregates
combine map-side, partitioned layers prune, and no row-at-a-time Python runs."""

import contextlib
import io

import pytest
from strata.operators.combine import join_dimension, maybe_broadcast
from strata.plans import replies, retail, rides, sensors, telecom


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_city_filter_pushed_and_dimension_broadcast(spark, tables):
    r, d = rides._inputs(spark, tables)
    plan = plan_of(rides.city_revenue(r, d, "Velmora"))
    assert "EqualTo(city,Velmora)" in plan
    assert "BroadcastHashJoin" in plan
    assert "partial_sum" in plan
    assert "ride_date" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_no_broadcast_hint_over_the_limit(spark, tables):
    r, d = rides._inputs(spark, tables)
    joined = join_dimension(r, d.select("driver_id"), "driver_id", broadcast_limit=0)
    assert "broadcast" not in str(joined._jdf.queryExecution().logical()).lower()
    assert maybe_broadcast(d, limit=10**9) is not d


def test_mark_filter_reaches_parquet(spark, tables):
    sliced = telecom.filter_after_mark(telecom._calls(spark, tables), "call_date", "2024-03-15")
    assert "GreaterThan(call_date,2024-03-15)" in plan_of(telecom.caller_summary(sliced))
    ts = sensors._readings(spark, tables)
    assert "GreaterThanOrEqual(reading_ts" in plan_of(telecom.filter_after_mark(ts, "reading_ts", "2024-03-20"))


def test_field_lookup_prunes_partitions(spark, tables, tmp_path):
    run = sensors.run_sensor_job(spark, sensors._readings(spark, tables), None, str(tmp_path / "w"), stages=("bronze", "silver"))
    plan = plan_of(sensors.read_silver(spark, run.paths["silver"], "F00007"))
    assert "PartitionFilters: [isnotnull(field_id" in plan and "F00007" in plan


@pytest.mark.parametrize("build", [
    lambda s, t: retail.rejected_orders(retail._orders(s, t)),
    lambda s, t: replies.replies_extract_outer(s, t),
    lambda s, t: replies.replies_logistics_params(s, t),
    lambda s, t: telecom.telecom_daily_file_replay(s, t),
    lambda s, t: sensors.sensor_custom_threshold_alert_counts(s, t),
])
def test_no_python_row_evaluation(spark, tables, build):
    plan = plan_of(build(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert node not in plan


def test_size_estimate_counts_rows_and_text(spark):
    from strata.operators.combine import estimated_bytes

    short = spark.createDataFrame([(i, "x") for i in range(100)], "id long, s string")
    long = spark.createDataFrame([(i, "x" * 1000) for i in range(100)], "id long, s string")
    assert 0 < estimated_bytes(short) < estimated_bytes(long)
    assert estimated_bytes(long) >= 100 * 1000
