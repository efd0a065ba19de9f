"""JSON extraction and parameter validation on written-out cases."""

import datetime as dt
import json

import pytest

from strata.operators.semistructured import extract_json_fenced, extract_json_outer
from strata.plans import replies


def _no_dups(pairs):
    if len({k for k, _ in pairs}) != len(pairs):
        raise ValueError("duplicate key")
    return dict(pairs)


def _no_const(_):
    raise ValueError("non-finite constant")


def strict(text):
    return json.loads(text, object_pairs_hook=_no_dups, parse_constant=_no_const)


# Made-up model replies, each with the expected (status, object text, key count) of the
# outer-brace rule and (status, candidate text, value type) of the fenced-block rule.
BAD = ("malformed", None, None)
CASES = [
    ('prose {"a":1} more', ("ok", '{"a":1}', 1), ("ok", '{"a":1}', "object")),
    ('{"a":1}', ("ok", '{"a":1}', 1), ("ok", '{"a":1}', "object")),
    ('```json\n{"a":{"b":1}}\n```', ("ok", '{"a":{"b":1}}', 1), ("ok", '{"a":{"b":1}}', "object")),
    ('{"a":{"b":1}}', ("ok", '{"a":{"b":1}}', 1), BAD),
    ('{"a":1} {"a":2}', BAD, ("ok", '{"a":1}', "object")),
    ('[{"a":1}]', ("not_object", None, None), ("ok", '{"a":1}', "object")),
    ("[1,2]", ("not_object", None, None), ("ok", "[1,2]", "array")),
    ("no braces here", ("no_object", None, None), BAD),
    ("{'a': 1}", BAD, BAD),
    ('{"a": 1,}', BAD, BAD),
    ('{"a": NaN}', BAD, BAD),
    ('{"a": 1, "a": 2}', BAD, BAD),
    ('"just a string"', ("not_object", None, None), ("ok", '"just a string"', "string")),
    ("", ("no_object", None, None), BAD),
    ('{"a":1}] tail', ("ok", '{"a":1}', 1), ("ok", '{"a":1}', "object")),
    ('["x"]] {"b":2}', ("ok", '{"b":2}', 1), ("ok", '{"b":2}', "object")),
    ('["x"]] tail', ("no_object", None, None), BAD),
]


@pytest.fixture
def texts(spark):
    return spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "reply_id long, text string")


def test_outer_braces(texts):
    got = {r.reply_id: (r.status, r.object_text, r.key_count) for r in extract_json_outer(texts).collect()}
    assert got == {i: c[1] for i, c in enumerate(CASES)}


def test_fenced_block(texts):
    got = {r.reply_id: (r.status, r.candidate_text, r.value_type) for r in extract_json_fenced(texts).collect()}
    assert got == {i: c[2] for i, c in enumerate(CASES)}


def _params(spark, rows, fn):
    df = spark.createDataFrame(
        [(i, job, dt.datetime(2024, 1, 1), t) for i, (job, t) in enumerate(rows)],
        "reply_id long, job string, received_at timestamp, text string",
    )
    return {r.reply_id: r for r in fn(df).collect()}


def test_each_field_falls_back_alone(spark):
    rows = [
        ("healthcare", '{"age_missing_strategy": "median", "billing_missing_fill": " 12.5 "}'),
        ("healthcare", '{"age_missing_strategy": "Median", "billing_missing_fill": true}'),
        ("healthcare", '{"billing_missing_fill": 3}'),
        ("healthcare", "no json"),
    ]
    got = _params(spark, rows, lambda df: replies.field_params(df, "healthcare", replies.HEALTHCARE_PARAMS))
    assert (got[0].age_missing_strategy, got[0].billing_missing_fill, got[0].defaulted) == ("median", 12.5, [])
    assert (got[1].age_missing_strategy, got[1].billing_missing_fill) == ("mean", 0.0)
    assert got[1].defaulted == ["age_missing_strategy", "billing_missing_fill"]
    assert got[2].defaulted == ["age_missing_strategy"] and got[2].billing_missing_fill == 3.0
    assert got[3].defaulted == ["age_missing_strategy", "billing_missing_fill"]


def test_retail_boolean_is_strict(spark):
    rows = [("retail", '{"filter_non_positive_price": "false"}'), ("retail", '{"filter_non_positive_price": false}'),
            ("retail", '{"filter_non_positive_price": 0}')]
    got = _params(spark, rows, lambda df: replies.field_params(df, "retail", replies.RETAIL_PARAMS))
    assert [got[i].filter_non_positive_price for i in range(3)] == [True, False, True]


def test_failed_number_resets_record(spark):
    rows = [
        ("logistics", '{"null_fill": "2", "ingest_retries": "x"}'),
        ("logistics", '{"null_fill": 1.5, "clean_retries": 4.9}'),
        ("logistics", '{"ingest_retries": "-3"}'),
        ("logistics", '{"ingest_retries": null}'),
    ]
    got = _params(spark, rows, lambda df: replies.record_params(df, "logistics", replies.LOGISTICS_PARAMS))
    assert (got[0].null_fill, got[0].ingest_retries, got[0].clean_retries, got[0].was_reset) == (0.0, 3, 2, True)
    assert (got[1].null_fill, got[1].ingest_retries, got[1].clean_retries, got[1].was_reset) == (1.5, 3, 4, False)
    assert (got[2].ingest_retries, got[2].was_reset) == (-3, False)
    assert got[3].was_reset


def test_dates_must_be_real(spark):
    rows = [("healthcare_layers", '{"last_run_date": "%s"}' % d) for d in
            ("2024-01-15", "2024/01/15", "2024-1-5", "2024-13-45", "2024-02-30")]
    got = _params(spark, rows, replies.layers_params)
    assert got[0].last_run_date == dt.date(2024, 1, 15) and not got[0].defaulted
    assert all(got[i].defaulted and got[i].last_run_date == dt.date(2023, 12, 31) for i in range(1, 5))


def test_sensor_thresholds_need_both_keys(spark):
    rows = [
        ("sensors", 'ok ```json\n{"high_temp_threshold": 30, "low_moisture_threshold": "15"}\n```'),
        ("sensors", '{"high_temp_threshold": 30}'),
        ("sensors", '{"settings": {"high_temp_threshold": 30, "low_moisture_threshold": 15}}'),
    ]
    got = _params(spark, rows, replies.sensor_thresholds)
    assert (got[0].high_temp_threshold, got[0].low_moisture_threshold, got[0].was_reset) == (30.0, 15.0, False)
    assert all((got[i].high_temp_threshold, got[i].low_moisture_threshold, got[i].was_reset) == (35.0, 40.0, True)
               for i in (1, 2))
