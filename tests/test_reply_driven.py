"""Jobs driven by the newest validated model reply, on small tables with known answers.

The replies are made up for the tests.
"""

import datetime as dt

import pytest

from strata.plans import replies
from strata.sources.tables import RAW_SCHEMAS

NOON = dt.datetime(2024, 3, 1, 12)


def reply(reply_id, job, hour, text):
    return reply_id, job, dt.datetime(2024, 3, 1, hour), text


def tables(spark, folder, **rows):
    for name, values in rows.items():
        spark.createDataFrame(values, RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "newest, expected",
    [
        ('```json\n{"high_temp_threshold": 30, "low_moisture_threshold": "15"}\n```', {"High Temp": 2, "Low Moisture": 1, "Normal": 1}),
        ('{"high_temp_threshold": 30}', {"High Temp": 1, "Low Moisture": 2, "Normal": 1}),
        ("no thresholds today", {"High Temp": 1, "Low Moisture": 2, "Normal": 1}),
    ],
)
def test_sensor_alerts_use_thresholds_of_newest_reply(spark, tmp_path, newest, expected):
    """A reply that lacks a threshold, or holds no object, gives both defaults: 35 and 40."""
    measures = [(31.0, 50.0), (36.0, 10.0), (20.0, 14.0), (20.0, 39.0), (-3.0, 50.0), (None, 1.0)]
    folder = tables(
        spark, tmp_path,
        sensor_readings=[(1, "F1", t, m, None, NOON, NOON.date()) for t, m in measures],
        param_replies=[
            reply(1, "sensors", 9, '{"high_temp_threshold": 1, "low_moisture_threshold": 1}'),
            reply(2, "sensors", 11, newest),
            reply(3, "retail", 12, '{"high_temp_threshold": 2, "low_moisture_threshold": 2}'),
        ],
    )
    got = replies.sensor_reply_threshold_alert_counts(spark, folder).collect()
    assert {r.alert: r.readings for r in got} == expected


@pytest.mark.parametrize(
    "newest, expected",
    [
        ('{"quantity_missing_fill": 2, "price_missing_fill": 5, "filter_non_positive_price": false}', {"toys": 10.0 * 2 + 5.0 * 3 - 4.0}),
        ('Use {"quantity_missing_fill": 3} please', {"toys": 10.0 * 3}),
        ('{"quantity_missing_fill": "many", "filter_non_positive_price": false}', {"toys": 10.0 * 1 + 0.0 * 3 - 4.0}),
    ],
)
def test_retail_revenue_uses_params_of_newest_reply(spark, tmp_path, newest, expected):
    """A field that is missing or unreadable takes its own default: 1, 0 and true."""
    day = NOON.date()
    folder = tables(
        spark, tmp_path,
        shop_orders=[
            (1, 1, "ball", "toys", 10.0, None, day), (1, 1, "ball", "toys", 10.0, None, day),
            (2, 1, "kite", "toys", None, 3.0, day), (3, 2, "kite", "toys", -4.0, 1.0, day),
        ],
        param_replies=[reply(5, "retail", 8, '{"quantity_missing_fill": 100}'), reply(4, "retail", 10, newest)],
    )
    got = replies.retail_revenue_with_reply_params(spark, folder).collect()
    assert {r[0]: r[1] for r in got} == expected
