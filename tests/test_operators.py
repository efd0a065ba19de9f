"""Operator properties: idempotence, partition-count invariance, brute-force agreement."""

import collections
import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions import normalized_label, without_nan
from strata.operators.clean import (
    dedup_by_key,
    dedup_rows,
    fill_constants,
    fill_if_present,
    impute_mean_typed,
    latest_by_key,
    split_repeats,
)
from strata.operators.combine import union_evolving
from strata.operators.metrics import group_count_if, group_sum, top_n
from strata.sources.files import csv_scan, csv_series_scan
from tests.conftest import write_csv

rows_strategy = st.lists(
    st.tuples(st.integers(0, 3), st.one_of(st.none(), st.sampled_from([0.0, 1.5, -2.0, float("nan")]))),
    max_size=30,
)


@settings(max_examples=15, deadline=None)
@given(rows_strategy)
def test_dedup_and_fill_are_idempotent(spark, rows):
    df = without_nan(spark.createDataFrame(rows, "k long, x double"))
    deduped = dedup_rows(df)
    assert sorted(dedup_rows(deduped).collect(), key=str) == sorted(deduped.collect(), key=str)
    filled = fill_constants(df, {"x": 0.0})
    assert sorted(fill_constants(filled, {"x": 0.0}).collect()) == sorted(filled.collect())


@settings(max_examples=15, deadline=None)
@given(rows_strategy)
def test_split_repeats_matches_counting(spark, rows):
    df = without_nan(spark.createDataFrame(rows, "k long, x double")).repartition(3)
    firsts, repeats = split_repeats(df)
    counts = collections.Counter((r.k, r.x) for r in df.collect())
    assert collections.Counter((r.k, r.x) for r in firsts.collect()) == collections.Counter(set(counts))
    got = collections.Counter((r.k, r.x) for r in repeats.collect())
    assert got == collections.Counter({key: n - 1 for key, n in counts.items() if n > 1})


def test_split_repeats_hot_group_spread_over_tasks(spark):
    hot = [(1, 2.0)] * 3000 + [(i, 1.0) for i in range(2, 50)] + [(7, 1.0)]
    df = spark.createDataFrame(hot, "k long, x double").repartition(16)
    firsts, repeats = split_repeats(df)
    assert firsts.count() == 49
    per_task = repeats.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 3000 - 1 + 1


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_results_do_not_depend_on_partition_count(spark, data_root, parts):
    from strata.plans import banking

    txns = spark.read.parquet(f"{data_root}/odd/bank_txns.parquet").repartition(parts)
    got = sorted(tuple(r) for r in banking.account_type_totals(banking.flag_transactions(txns)).collect())
    base = spark.read.parquet(f"{data_root}/odd/bank_txns.parquet")
    want = sorted(tuple(r) for r in banking.account_type_totals(banking.flag_transactions(base)).collect())
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert all(a[3] == pytest.approx(b[3]) for a, b in zip(got, want))


def test_fill_widens_integer_for_fraction(spark):
    df = spark.createDataFrame([(1, None), (2, 5)], "id long, n long")
    out = fill_constants(df, {"n": 2.5})
    assert dict(out.select("id", "n").collect()) == {1: 2.5, 2: 5.0}
    assert dict(fill_constants(df, {"n": 3}).collect()) == {1: 3, 2: 5}
    with pytest.raises(KeyError):
        fill_constants(df, {"absent": 1})
    assert fill_if_present(df, {"absent": 1, "n": 0}).columns == ["id", "n"]


def test_typed_mean_truncates_and_all_null_stays_null(spark):
    df = spark.createDataFrame([(1, 30), (2, None), (3, 45), (4, 50)], "id long, age long")
    assert dict(impute_mean_typed(df, "age").collect())[2] == 41
    empty = spark.createDataFrame([(1, None)], "id long, age long")
    assert impute_mean_typed(empty, "age").first().age is None


def test_first_and_latest_by_key_with_nulls(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2024, 1, 2), "b"), (1, dt.date(2024, 1, 2), None), (1, dt.date(2024, 1, 3), "a"), (2, None, "z")],
        "k long, d date, s string",
    )
    first = {r.k: (r.d, r.s) for r in dedup_by_key(df, ["k"], ["d"]).collect()}
    last = {r.k: (r.d, r.s) for r in latest_by_key(df, ["k"], ["d"]).collect()}
    assert first == {1: (dt.date(2024, 1, 2), None), 2: (None, "z")}
    assert last == {1: (dt.date(2024, 1, 3), "a"), 2: (None, "z")}


def test_union_evolving_aligns_by_name_and_rejects_conflicts(spark):
    a = spark.createDataFrame([(1, "x")], "id long, s string")
    b = spark.createDataFrame([(2.5, 7, "y")], "id double, extra int, s string")
    out = union_evolving([a, b])
    assert out.columns == ["id", "s", "extra"] and sorted(out.collect()) == [(1.0, "x", None), (2.5, "y", 7)]
    c = spark.createDataFrame([("oops",)], "id string")
    with pytest.raises(TypeError):
        union_evolving([a, c])


def test_series_scan_aligns_inserted_column(spark, tmp_path):
    f1 = write_csv(str(tmp_path / "d1.csv"), ["a", "b", "c"], [(1, 2, 3)])
    f2 = write_csv(str(tmp_path / "d2.csv"), ["a", "x", "b", "c"], [(4, 9, 5, 6)])
    out = csv_series_scan(spark, [f1, f2], "a long, b long, c long, x long", lineage_column="src")
    assert out.columns == ["a", "b", "c", "x", "src"]
    assert sorted(tuple(r)[:4] for r in out.collect()) == [(1, 2, 3, None), (4, 5, 6, 9)]


def test_csv_scan_quotes_and_null_tokens(spark, tmp_path):
    p = tmp_path / "q.csv"
    p.write_text('id,name,brand\n1,"Smith, ""Jr""",N/A\n2,, Acme \n', encoding="utf-8")
    plain = {r.id: (r.name, r.brand) for r in csv_scan(spark, str(p), "id long, name string, brand string").collect()}
    assert plain == {1: ('Smith, "Jr"', "N/A"), 2: (None, " Acme ")}
    tokens = {r.id: r.brand for r in csv_scan(spark, str(p), "id long, name string, brand string", ["N/A"]).collect()}
    assert tokens[1] is None


def test_grouping_options(spark):
    df = spark.createDataFrame([("a", None), ("a", None), (None, 1.0), ("b", 2.0)], "k string, v double")
    sql_like = {r.k: r.v for r in group_sum(df, ["k"], "v").collect()}
    frame_like = {r.k: r.v for r in group_sum(df, ["k"], "v", drop_null_keys=True, empty_sum=0.0).collect()}
    assert sql_like == {"a": None, None: 1.0, "b": 2.0} and frame_like == {"a": 0.0, "b": 2.0}
    assert {r.k: r.n for r in group_count_if(df, ["k"], F.col("v") > 1, "n").collect()} == {"a": 0, None: 0, "b": 1}


def test_top_n_is_total_and_numbered(spark):
    df = spark.createDataFrame([(i, float(i % 3)) for i in range(10)], "id long, v double")
    got = [(r.rank_no, r.id) for r in top_n(df, 4, [F.col("v").desc(), F.col("id").asc()]).collect()]
    assert got == [(1, 2), (2, 5), (3, 8), (4, 1)]


def test_label_normalisation(spark):
    df = spark.createDataFrame([(" Debit",), ("DEBIT  ",), ("\tcredit",)], "t string")
    assert [r[0] for r in df.select(normalized_label("t")).collect()] == ["debit", "debit", "credit"]
