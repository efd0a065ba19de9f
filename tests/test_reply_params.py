"""Reply-parameter queries against a plain-Python rendering of their validation rules,
over every reply of the dirty table set."""

import datetime as dt
import math
import re

import pandas as pd
import pytest

from strata.plans import replies
from tests.test_semistructured import strict

MISSING = object()


def num(v):
    if isinstance(v, bool) or v is MISSING or v is None:
        return None
    if isinstance(v, (int, float)):
        f = float(v)
    elif isinstance(v, str) and re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", v):
        f = float(v)
    else:
        return None
    return f if math.isfinite(f) else None


def padded_integer(v):
    return integer(v.strip() if isinstance(v, str) else v)


def integer(v):
    if isinstance(v, bool) or v is MISSING or v is None:
        return None
    if isinstance(v, int):
        out = v
    elif isinstance(v, float):
        if not math.isfinite(v):
            return None
        out = int(v)
    elif isinstance(v, str) and re.fullmatch(r"[+-]?\d+", v):
        out = int(v)
    else:
        return None
    return out if -(2**31) <= out < 2**31 else None


def text(v):
    return v if isinstance(v, str) else None


def boolean(v):
    return v if isinstance(v, bool) else None


def day(v):
    if isinstance(v, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
        try:
            return dt.date.fromisoformat(v)
        except ValueError:
            return None
    return None


def per_field(o, spec):
    vals, defaulted = [], []
    for name, conv, default in spec:
        got = conv(o.get(name, MISSING)) if o is not None else None
        if got is None:
            defaulted.append(name)
        vals.append(default if got is None else got)
    return (*vals, defaulted)


def per_record(o, spec, numeric):
    if o is None:
        return (*[d for _, _, d in spec], False)
    vals, failed = [], False
    for name, conv, default in spec:
        raw = o.get(name, MISSING)
        got = conv(raw)
        if name in numeric and raw is not MISSING and got is None:
            failed = True
        vals.append(default if got is None else got)
    if failed:
        return (*[d for _, _, d in spec], True)
    return (*vals, False)


def strategy(v):
    return v if v in ("mean", "median") else None


EXPECTED = {
    "healthcare": lambda o: per_field(o, [("age_missing_strategy", strategy, "mean"), ("billing_missing_fill", num, 0.0)]),
    "retail": lambda o: per_field(o, [("quantity_missing_fill", num, 1.0), ("price_missing_fill", num, 0.0),
                                      ("filter_non_positive_price", boolean, True)]),
    "banking": lambda o: per_field(o, [("fraud_threshold", num, 800.0), ("missing_fill", num, 0.0)]),
    "healthcare_layers": lambda o: (
        (day(o.get("last_run_date", MISSING)) if o is not None else None) or dt.date(2023, 12, 31),
        (day(o.get("last_run_date", MISSING)) if o is not None else None) is None,
    ),
    "telecom": lambda o: per_record(o, [("watermark_date", day, dt.date(2024, 3, 15)),
                                        ("processing_strategy", text, "incremental"), ("lookback_days", padded_integer, 0)],
                                    {"lookback_days"}),
    "catalog": lambda o: per_record(o, [("default_brand", text, "Unknown"), ("default_discount", num, 0.0)],
                                    {"default_discount"}),
    "rides": lambda o: per_record(o, [("target_city", text, "Velmora"), ("use_broadcast", boolean, True),
                                      ("repartition_count", integer, 4)], {"repartition_count"}),
    "logistics": lambda o: per_record(o, [("null_fill", num, 0.0), ("ingest_retries", integer, 3),
                                          ("clean_retries", integer, 2)],
                                      {"null_fill", "ingest_retries", "clean_retries"}),
}

QUERIES = {
    "healthcare": replies.replies_healthcare_params,
    "retail": replies.replies_retail_params,
    "banking": replies.replies_banking_params,
    "healthcare_layers": replies.replies_layers_params,
    "telecom": replies.replies_telecom_params,
    "catalog": replies.replies_catalog_params,
    "rides": replies.replies_rides_params,
    "logistics": replies.replies_logistics_params,
}


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
@pytest.mark.parametrize("job", list(QUERIES))
def test_reply_params_match_rules(spark, data_root, job, table_set):
    tables = f"{data_root}/{table_set}"
    pdf = pd.read_parquet(f"{tables}/param_replies.parquet")
    pdf = pdf[pdf.job == job]
    got = {r[0]: tuple(r[1:]) for r in QUERIES[job](spark, tables).collect()}
    assert set(got) == set(pdf.reply_id)
    objects = {r.reply_id: r.object_text for r in replies.replies_extract_outer(spark, tables).collect()}
    for rid, t in zip(pdf.reply_id, pdf.text):
        want = EXPECTED[job](strict(objects[rid]) if objects[rid] else None)
        assert got[rid] == tuple(want), t


def sensor_rule(status, cand, kind):
    if status == "ok" and kind == "object":
        o = strict(cand)
        hi, lo = num(o.get("high_temp_threshold", MISSING)), num(o.get("low_moisture_threshold", MISSING))
        if hi is not None and lo is not None:
            return (hi, lo, False)
    return (35.0, 40.0, True)


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_sensor_thresholds_match_rules(spark, data_root, table_set):
    tables = f"{data_root}/{table_set}"
    pdf = pd.read_parquet(f"{tables}/param_replies.parquet")
    pdf = pdf[pdf.job == "sensors"]
    got = {r[0]: tuple(r[1:]) for r in replies.replies_sensor_thresholds(spark, tables).collect()}
    found = {r.reply_id: (r.status, r.candidate_text, r.value_type) for r in replies.replies_extract_fenced(spark, tables).collect()}
    assert {rid: sensor_rule(*found[rid]) for rid in pdf.reply_id} == got
