"""Banking jobs over transactions.

Cleaning drops exact repeated rows (NaN is missing) and fills missing amounts (0); a
transaction is flagged when its filled amount is strictly above the threshold (800 by
default; exactly 800 is not flagged). Reports: flagged rows, totals per account
(debits and credits added alike, flagged rows included), per-day flag counts, totals
per account and normalised type, per account and day, and whole-table amount statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import normalized_label, without_nan
from strata.operators.clean import dedup_rows, fill_constants
from strata.operators.metrics import global_stats, group_sum
from strata.operators.transform import flag_threshold
from strata.plans.common import write_csv_report
from strata.sources.tables import read_table
from strata.sources.workspace import new_run_dir

DEFAULT_THRESHOLD = 800.0


def flag_transactions(txns: DataFrame, threshold: float = DEFAULT_THRESHOLD, fill: float = 0.0) -> DataFrame:
    """Deduplicated transactions, amount filled, plus ``is_fraud``."""
    df = dedup_rows(without_nan(txns))
    df = fill_constants(df, {"amount": float(fill)})
    return flag_threshold(df, "amount", threshold, "is_fraud")


def account_totals(flagged: DataFrame) -> DataFrame:
    """Total filled amount per account (flagged rows included), ascending by account."""
    return group_sum(flagged, ["account_id"], "amount", drop_null_keys=True, empty_sum=0.0).orderBy("account_id")


def daily_flag_counts(flagged: DataFrame) -> DataFrame:
    """Per booking day: transactions, flagged transactions and their amount (0 when none)."""
    fraud = F.col("is_fraud")
    return flagged.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(fraud).alias("flagged"),
        F.coalesce(F.sum(F.when(fraud, F.col("amount"))), F.lit(0.0)).alias("flagged_amount"),
    )


def account_type_totals(flagged: DataFrame) -> DataFrame:
    """Transactions and amount per account and normalised type ('DEBIT', ' debit' -> 'debit')."""
    return flagged.groupBy("account_id", normalized_label("transaction_type").alias("transaction_type")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("amount")
    )


def account_daily_totals(flagged: DataFrame) -> DataFrame:
    """Per account and day: transactions, amount, largest amount and flagged count, for monitoring."""
    return flagged.groupBy("account_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("amount"),
        F.max("amount").alias("max_amount"),
        F.count_if(F.col("is_fraud")).alias("flagged"),
    )


CENTS = "decimal(28,2)"


def daily_balances(flagged: DataFrame) -> DataFrame:
    """Running balance per account and day with a credit or debit, from 0 on; sums are exact.

    Each account is first reduced to one row a day, so the running sum of a busy account is short.
    Transactions of any other type are left out.
    """
    kind, cents = normalized_label("transaction_type"), F.col("amount").cast(CENTS)
    days = flagged.where(kind.isin("credit", "debit")).groupBy("account_id", "transaction_date").agg(
        *[F.coalesce(F.sum(F.when(kind == k, cents)), F.lit(0)).cast(CENTS).alias(f"{k}s") for k in ("credit", "debit")]
    )
    so_far = Window.partitionBy("account_id").orderBy("transaction_date")
    balance = F.sum(F.col("credits") - F.col("debits")).over(so_far).cast(CENTS)
    return days.withColumn("closing_balance", balance)


def unusual_transactions(txns: DataFrame, factor: int = 5, min_history: int = 5) -> DataFrame:
    """Transactions above ``factor`` times the mean amount of their account on all earlier days.

    The history is kept as one running count and sum per account and day, so no transaction is
    compared with others. An account needs ``min_history`` earlier transactions. Exact repeats
    count once, missing amounts not at all; amounts are taken to the cent and compared exactly.
    """
    known = dedup_rows(without_nan(txns)).where("amount is not null").withColumn("amount", F.col("amount").cast(CENTS))
    day = ["account_id", "transaction_date"]
    before = Window.partitionBy("account_id").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, -1)
    days = known.groupBy(*day).agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_sum"))
    history = days.select(*day, F.sum("_n").over(before).alias("history_count"), F.sum("_sum").over(before).alias("_total"))
    judged = known.join(history.where(F.col("history_count") >= min_history), day)
    unusual = judged.where(F.col("amount") * F.col("history_count") > factor * F.col("_total"))
    mean = F.col("_total").cast("double") / F.col("history_count")
    return unusual.select("transaction_id", *day, "amount", "history_count", mean.alias("history_mean"))


def amount_stats(txns: DataFrame) -> DataFrame:
    """Whole-table amount statistics over all raw rows; NaN counts as missing."""
    s = global_stats(without_nan(txns, ["amount"]), "amount")
    return s.select(
        F.col("rows").alias("row_total"),
        "present",
        F.col("mean").alias("mean_amount"),
        F.col("median").alias("median_amount"),
        F.col("min").alias("min_amount"),
        F.col("max").alias("max_amount"),
    )


def run_banking_job(
    spark: SparkSession, txns: DataFrame, out_dir: str, threshold: float = DEFAULT_THRESHOLD, fill: float = 0.0
) -> dict[str, DataFrame]:
    """Write flagged rows and account totals as CSV under ``out_dir`` and return them as stored."""
    flagged = flag_transactions(txns, threshold, fill)
    return {
        "flagged": write_csv_report(spark, flagged, f"{out_dir}/flagged"),
        "totals": write_csv_report(spark, account_totals(flagged), f"{out_dir}/account_totals"),
    }


def _txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bank_txns")


def banking_flagged_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated, filled and flagged transactions, written as a CSV report and read back."""
    out = new_run_dir(spark, "banking")
    return write_csv_report(spark, flag_transactions(_txns(spark, tables_dir)), f"{out}/flagged")


def banking_account_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account totals written as a CSV report, returned in account order."""
    out = new_run_dir(spark, "banking")
    report = account_totals(flag_transactions(_txns(spark, tables_dir)))
    return write_csv_report(spark, report, f"{out}/account_totals").orderBy("account_id")


def banking_daily_flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily transaction and large-amount flag counts over the flagged transactions."""
    return daily_flag_counts(flag_transactions(_txns(spark, tables_dir)))


def banking_account_type_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per account and normalised transaction type."""
    return account_type_totals(flag_transactions(_txns(spark, tables_dir)))


def banking_account_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and day totals and flag counts."""
    return account_daily_totals(flag_transactions(_txns(spark, tables_dir)))


def banking_amount_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, present count, mean, exact median, min and max of raw transaction amounts."""
    return amount_stats(_txns(spark, tables_dir))


def banking_daily_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running balance per account and day over all transactions."""
    return daily_balances(flag_transactions(_txns(spark, tables_dir)))


def banking_unusual_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions far above what their account moved before."""
    return unusual_transactions(_txns(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

# Transactions with NaN as missing, exact repeats dropped, amount filled and flagged.
_FLAGGED = """
WITH t AS (
  SELECT DISTINCT transaction_id, account_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
         transaction_type, transaction_date
  FROM bank_txns),
f AS (
  SELECT transaction_id, account_id, COALESCE(amount, 0) AS amount, transaction_type, transaction_date,
         COALESCE(amount, 0) > 800 AS is_fraud
  FROM t)
"""

FLAGGED_TRANSACTIONS_SQL = _FLAGGED + "SELECT * FROM f"

ACCOUNT_TOTALS_SQL = _FLAGGED + """
SELECT account_id, SUM(amount) AS amount FROM f GROUP BY account_id ORDER BY account_id
"""

DAILY_FLAG_COUNTS_SQL = _FLAGGED + """
SELECT transaction_date, COUNT(*) AS transactions, COUNT(*) FILTER (WHERE is_fraud) AS flagged,
       COALESCE(SUM(amount) FILTER (WHERE is_fraud), 0) AS flagged_amount
FROM f GROUP BY transaction_date
"""

ACCOUNT_TYPE_TOTALS_SQL = _FLAGGED + """
SELECT account_id, lower(trim(transaction_type)) AS transaction_type, COUNT(*) AS transactions,
       SUM(amount) AS amount
FROM f GROUP BY 1, 2
"""

ACCOUNT_DAILY_TOTALS_SQL = _FLAGGED + """
SELECT account_id, transaction_date, COUNT(*) AS transactions, SUM(amount) AS amount,
       MAX(amount) AS max_amount, COUNT(*) FILTER (WHERE is_fraud) AS flagged
FROM f GROUP BY 1, 2
"""

AMOUNT_STATS_SQL = """
SELECT COUNT(*) AS row_total, COUNT(a) AS present, AVG(a) AS mean_amount, MEDIAN(a) AS median_amount,
       MIN(a) AS min_amount, MAX(a) AS max_amount
FROM (SELECT CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a FROM bank_txns)
"""

DAILY_BALANCES_SQL = """
WITH d AS (
  SELECT DISTINCT transaction_id, account_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
         transaction_type, transaction_date
  FROM bank_txns),
t AS (
  SELECT account_id, transaction_date, CAST(COALESCE(amount, 0) AS DECIMAL(28, 2)) AS amount,
         lower(regexp_replace(transaction_type, '^\\s+|\\s+$', '', 'g')) AS kind
  FROM d),
s AS (
  SELECT account_id, transaction_date, COALESCE(SUM(amount) FILTER (kind = 'credit'), 0) AS credits,
         COALESCE(SUM(amount) FILTER (kind = 'debit'), 0) AS debits
  FROM t WHERE kind IN ('credit', 'debit') GROUP BY 1, 2)
SELECT *, SUM(credits - debits) OVER (PARTITION BY account_id ORDER BY transaction_date) AS closing_balance FROM s
"""

UNUSUAL_TRANSACTIONS_SQL = """
WITH t AS (
  SELECT DISTINCT transaction_id, account_id, transaction_date, transaction_type, CAST(amount AS DECIMAL(18, 2)) AS amount
  FROM bank_txns WHERE amount IS NOT NULL AND NOT isnan(amount)),
h AS (
  SELECT *, COUNT(*) OVER w AS history_count, SUM(amount) OVER w AS total
  FROM t WINDOW w AS (PARTITION BY account_id ORDER BY transaction_date
                      RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT transaction_id, account_id, transaction_date, amount, history_count,
       CAST(total AS DOUBLE) / history_count AS history_mean
FROM h WHERE history_count >= 5 AND amount * history_count > 5 * total
"""
