"""Jobs that answer many runs, marks or thresholds in one pass, on rows with known answers."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from strata.operators.runs import successive_runs
from strata.plans import banking, replies, retail, sensors, telecom
from strata.sources.tables import RAW_SCHEMAS


def day(n):
    return dt.date(2024, 1, n)


def at(n, hour=12):
    return dt.datetime(2024, 1, n, hour)


def test_runs_cross_chunks_but_not_other_rows(spark):
    pick = random.Random(2)
    rows = [(k, i, pick.random() < 0.8, pick.random() < 0.1) for k in "ab" for i in range(200)]
    want = []
    for key, place, state, flag in rows:
        if want and want[-1][:2] == [key, state]:
            want[-1][3:] = [place, want[-1][4] + 1, want[-1][5] or flag]
        else:
            want.append([key, state, place, place, 1, flag])
    table = spark.createDataFrame(rows, "key string, place int, state boolean, flag boolean")
    for width in (1, 7, 1000):
        got = successive_runs(table, ["key"], "place", "state", F.floor(F.col("place") / width), ["flag"])
        assert sorted(map(list, got.collect())) == sorted(want)


def test_incidents_end_only_at_normal_moments(spark):
    moments = [
        (1, "F1", 36.0, 50.0, at(1)), (1, "F2", 20.0, 50.0, at(1)),  # any alert makes an alert moment
        (1, "F1", 20.0, 10.0, at(9)), (1, "F1", -5.0, 90.0, at(10)),  # a dropped reading ends nothing
        (1, "F1", 20.0, 10.0, at(11)), (1, "F1", 20.0, 10.0, at(11)), (1, "F1", 20.0, 50.0, at(12)), (1, "F1", 20.0, None, at(13)),
        (2, None, 20.0, 50.0, at(1)),
    ]
    readings = spark.createDataFrame([(s, f, t, m, None, ts) for s, f, t, m, ts in moments], sensors.READING_SCHEMA)
    got = sorted(map(tuple, sensors.alert_incidents(readings).collect()))
    assert got == [(1, at(1), at(11), 3, True), (1, at(13), at(13), 1, False)]


def test_daily_runs_land_dropped_readings_again(spark):
    """The reading of 5 January has no temperature, so it moves no mark and stays due until
    one of the 6th does; the one of the 2nd comes too late."""
    rows = [(1, 3, 20.0), (2, 5, None), (3, 4, 40.0), (4, 2, 20.0), (5, 6, 20.0), (6, 6, 20.0)]
    readings = spark.createDataFrame([(1, "F1", t, 50.0, None, at(r), day(f)) for f, r, t in rows], RAW_SCHEMAS["sensor_readings"])
    fields = spark.createDataFrame([("F1", "north", "x"), ("F1", "south", "x")], sensors.FIELD_SCHEMA)
    got = [tuple(r) for r in sensors.replay_daily_runs(readings, fields).collect()]
    assert got == [
        (day(1), 1, 1, 2, 0, day(3)), (day(2), 1, 0, 0, 0, day(3)), (day(3), 2, 1, 2, 2, day(4)),
        (day(4), 1, 0, 0, 0, day(4)), (day(5), 2, 1, 2, 0, day(6)), (day(6), 0, 0, 0, 0, day(6)),
    ]


def test_daily_runs_with_missing_values(spark):
    """Readings without a file day or a reading time join no run; each reading is read once."""
    nan = float("nan")
    rows = [
        (None, at(9), "F1", 20.0, 50.0), (day(1), None, "F1", 20.0, 50.0), (day(1), at(2), None, 36.0, None), (day(1), at(2), None, 36.0, None),
        (day(1), at(3), "F9", nan, 10.0), (day(2), at(3), "F1", 20.0, nan), (day(3), None, "F1", None, None), (day(4), at(8), "F1", 0.0, 50.0),
    ]
    read = spark.sparkContext.accumulator(0)

    def reading(row):
        read.add(1)
        file_day, reading_ts, field, temperature, moisture = row
        return 1, field, temperature, moisture, None, reading_ts, file_day

    readings = spark.createDataFrame(spark.sparkContext.parallelize(rows).map(reading), RAW_SCHEMAS["sensor_readings"])
    fields = spark.createDataFrame([("F1", "north", "x"), ("F1", "south", "x"), (None, "east", "x"), (None, "west", "x")], sensors.FIELD_SCHEMA)
    start = sensors.INITIAL_MARK
    got = [tuple(r) for r in sensors.replay_daily_runs(readings, fields).collect()]
    assert got == [
        (None, 0, 0, 0, 0, start), (day(1), 3, 2, 2, 2, day(2)), (day(2), 2, 1, 2, 2, day(3)),
        (day(3), 0, 0, 0, 0, day(3)), (day(4), 1, 0, 0, 0, day(3)),
    ]
    assert read.value == len(rows)
    assert sensors.replay_daily_runs(readings.where("false"), fields).collect() == []


def test_alerts_of_many_threshold_pairs(spark):
    pick = random.Random(5)
    rows = [(pick.choice(["F1", "F2", None]), pick.choice([None, -1.0, 30.0, 32.0, 35.0, 36.5]), pick.choice([None, 10.0, 25.0, 40.0, 55.0])) for _ in range(300)]
    readings = spark.createDataFrame([(1, f, t, m, None, at(1)) for f, t, m in rows], sensors.READING_SCHEMA)
    pairs = [(35.0, 40.0), (32.0, 25.0), (32.0, 25.0), (30.0, 40.0), (-5.0, 0.0)]
    thresholds = spark.createDataFrame(pairs, "high_temp_threshold double, low_moisture_threshold double")
    for given, table in ((pairs, thresholds), ([], thresholds.where("false"))):
        want = set()
        for high, low in set(given) or {(35.0, 40.0)}:
            for field in ("F1", "F2", None):
                clean = [(t, m or 0.0) for f, t, m in rows if f == field and t and t > 0]
                hot = sum(t > high for t, _ in clean)
                dry = sum(t <= high and m < low for t, m in clean)
                want.add((high, low, field, given.count((high, low)), len(clean), hot, dry))
        assert set(map(tuple, replies.alerts_per_thresholds(readings, table).collect())) == want


CALLS = [  # caller, duration, call day, file day
    (1, 10, 5, 5), (1, None, 3, 6), (2, 20, 7, 7), (2, 30, 7, 7), (3, 5, 6, 8), (1, 40, 9, 9), (3, 1, None, 9), (4, 2, 9, 10),
]


def calls(spark):
    rows = [(i, c, 9, d, day(n) if n else None, day(f), f"{f}.csv") for i, (c, d, n, f) in enumerate(CALLS)]
    return spark.createDataFrame(rows, RAW_SCHEMAS["call_records"])


def test_runs_of_replies_equal_one_run_each(spark):
    settings = [(1, "incremental", 0), (2, "full_reload", 3), (3, "lookback", 4), (4, "other", 1), (5, "lookback", 0), (6, "incremental", 200)]
    params = spark.createDataFrame(settings, "reply_id int, processing_strategy string, lookback_days int")
    current, as_of = day(6), day(10)
    got = {r.reply_id: tuple(r)[1:] for r in telecom.runs_of_replies(calls(spark), params, current, as_of).collect()}
    for reply, strategy, back in settings:
        mark = dt.date(1970, 1, 1) if strategy == "full_reload" else as_of - dt.timedelta(back) if back else current
        taken = [(c, d or 0, day(n)) for c, d, n, _ in CALLS if n and day(n) > mark]
        assert got[reply] == (mark, len(taken), len({c for c, *_ in taken}), sum(d for _, d, _ in taken), max((n for *_, n in taken), default=current))


def test_missed_and_processed_calls_are_all_calls(spark, tmp_path):
    table = calls(spark)
    missed = telecom.run_missed_calls_backfill(spark, table, str(tmp_path)).collect()
    assert sorted(map(tuple, missed)) == [(1, 1, 0, day(3), day(3)), (3, 1, 5, day(6), day(6)), (4, 1, 2, day(9), day(9))]
    assert spark.read.parquet(f"{tmp_path}/backfill").count() == 3
    replay = telecom.replay_daily_deliveries(table).collect()
    assert sum(r.slice_rows for r in replay) + 3 == table.where("call_date is not null").count()


def test_balances_add_credits_and_subtract_debits(spark):
    rows = [(1, 7, 0.1, " Credit", 1), (2, 7, 0.2, "credit", 1), (2, 7, 0.2, "credit", 1), (3, 7, 1.0, "DEBIT ", 3), (4, 7, None, "debit", 4), (5, 7, 9.0, "fee", 5), (6, 8, float("nan"), "credit", 1)]
    txns = spark.createDataFrame([(i, a, m, k, day(d)) for i, a, m, k, d in rows], RAW_SCHEMAS["bank_txns"])
    got = banking.daily_balances(banking.flag_transactions(txns)).collect()
    assert sorted((r.account_id, r.transaction_date.day, *map(str, tuple(r)[2:])) for r in got) == [
        (7, 1, "0.30", "0.00", "0.30"), (7, 3, "0.00", "1.00", "-0.70"), (7, 4, "0.00", "0.00", "-0.70"), (8, 1, "0.00", "0.00", "0.00"),
    ]


def test_unusual_means_strictly_above_the_factor(spark):
    rows = [(i, 1, 0.1, 1) for i in range(5)] + [(10, 1, 0.5, 2), (11, 1, 0.51, 2), (12, 1, 9.0, 1), (13, 2, 99.0, 5)]
    txns = spark.createDataFrame([(i, a, m, "debit", day(d)) for i, a, m, d in rows if i != 12], RAW_SCHEMAS["bank_txns"])
    got = banking.unusual_transactions(txns).collect()
    assert [(r.transaction_id, r.history_count, round(r.history_mean, 9)) for r in got] == [(11, 5, 0.1)]


def test_cohorts_start_with_the_first_kept_order(spark):
    rows = [(1, 1, 5.0, 2.0, dt.date(2024, 2, 9)), (2, 1, -1.0, 1.0, day(3)), (3, 2, 1.0, None, day(4)), (4, 2, 2.0, 1.0, dt.date(2024, 2, 1)), (5, 2, 2.0, 1.0, dt.date(2024, 2, 2))]
    orders = spark.createDataFrame([(i, c, "p", "k", m, q, d) for i, c, m, q, d in rows], RAW_SCHEMAS["shop_orders"])
    got = sorted(tuple(r) for r in retail.customer_cohorts(retail.clean_orders(orders)).collect())
    february = dt.date(2024, 2, 1)
    assert got == [(day(1), day(1), 1, 1, 1.0), (day(1), february, 1, 2, 4.0), (february, february, 1, 1, 10.0)]


def test_number_and_tower_totals(spark):
    table = spark.createDataFrame([(1, 5, 5, 10, None, "T1"), (2, 5, 6, None, day(1), None)], telecom.CALL_FILE_SCHEMA + ", tower string")
    assert sorted(map(tuple, telecom.number_activity(table).collect())) == [(5, 2, 10, 1, 10), (6, 0, 0, 1, 0)]
    assert set(map(tuple, telecom.tower_traffic(table).collect())) == {("T1", None, 1, 10), (None, day(1), 1, 0)}
