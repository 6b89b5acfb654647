"""Jobs over the risk features as they were known at earlier dates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.jobs.common import _TX_ORDER, raw, sql_date, sql_money, sql_number
from ledgerlake.operators.drift import feature_drift
from ledgerlake.operators.point_in_time import risk_features_as_known

# The ends of the months from July 2023 to December 2024.
MONTH_ENDS = tuple(date(2023 + m // 12, m % 12 + 1, 1) - timedelta(days=1) for m in range(7, 25))
BASELINE, CURRENT = date(2024, 6, 30), date(2024, 12, 31)


def customer_features_point_in_time(
    spark: SparkSession, source_dir: str, dates: Sequence[date] = MONTH_ENDS
) -> DataFrame:
    """Risk features at every month end, without anything that was learned later."""
    tables = ("account_month_ends", "transactions", "risk_flags", "monthly_summaries")
    return risk_features_as_known(*(raw(spark, source_dir, name) for name in tables), dates)


def risk_feature_drift(
    spark: SparkSession, source_dir: str, baseline: date = BASELINE, current: date = CURRENT
) -> DataFrame:
    """Stability index of every risk feature between two dates."""
    scored = customer_features_point_in_time(spark, source_dir, sorted({baseline, current})).checkpoint(eager=True)
    features = [c for c in scored.columns if c not in ("customer_id", "scoring_date")]
    numbers = scored.withColumn("has_unresolved_flag", F.col("has_unresolved_flag").cast("int"))
    at = F.col("scoring_date")
    return feature_drift(numbers.where(at == str(baseline)), numbers.where(at == str(current)), features)


# Reference SQL (DuckDB): the whole state of every table is looked up at each date.
CUSTOMER_FEATURES_POINT_IN_TIME_SQL = f"""
WITH days AS (
  SELECT last_day(CAST(m AS DATE)) AS d FROM generate_series(TIMESTAMP '2023-07-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(m)
), acc AS (
  SELECT d, account_id, coalesce(customer_id, 'unknown') AS customer_id,
    {sql_number('credit_limit')} AS credit_limit, {sql_number('balance')} AS balance
  FROM (SELECT d, m.*, row_number() OVER (PARTITION BY d, account_id ORDER BY extracted_at DESC,
      customer_id DESC NULLS LAST, status DESC NULLS LAST, credit_limit DESC NULLS LAST, balance DESC NULLS LAST) AS rn
    FROM days JOIN account_month_ends m ON extracted_at < d + INTERVAL 1 DAY)
  WHERE rn = 1
), tx AS (
  SELECT d, coalesce(account_id, 'unknown') AS account_id, {sql_date('transaction_date')} AS booked,
    {sql_number('amount')} AS amount
  FROM (SELECT d, t.*, row_number() OVER (PARTITION BY d, transaction_id ORDER BY extracted_at DESC, {_TX_ORDER}) AS rn
    FROM days JOIN transactions t ON extracted_at < d + INTERVAL 1 DAY)
  WHERE rn = 1
), activity AS (
  SELECT a.d, a.customer_id, max(booked) AS last, count(*) FILTER (WHERE booked >= a.d - 90) AS recent,
    sum({sql_money('-amount')}) FILTER (WHERE booked >= a.d - 90 AND amount < 0) AS spend
  FROM acc a JOIN tx t ON t.d = a.d AND t.account_id = a.account_id GROUP BY 1, 2
), flags AS (
  SELECT d, coalesce(customer_id, 'unknown') AS customer_id, count(*) AS n,
    bool_or(NOT coalesce(resolved = 1 AND {sql_date('resolved_date')} <= d, false)) AS unresolved,
    max(CASE severity WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 WHEN 'critical' THEN 4 ELSE 0 END) AS severity
  FROM days JOIN risk_flags ON {sql_date('flag_date')} <= d GROUP BY 1, 2
), debits AS (
  SELECT a.d, a.customer_id, CAST(sum({sql_money(sql_number('total_debits'))}) AS DOUBLE) / count(*) AS mean
  FROM acc a JOIN monthly_summaries s ON coalesce(s.account_id, 'unknown') = a.account_id
    AND regexp_full_match(month_year, '\\d{{4}}-(0[1-9]|1[0-2])') AND month_year <= strftime(a.d, '%Y-%m')
  GROUP BY 1, 2
), owned AS (
  SELECT d, customer_id, CAST(sum({sql_money('balance')}) AS DOUBLE) AS balance,
    CAST(sum({sql_money('credit_limit')}) AS DOUBLE) AS credit_limit, count(*) AS accounts
  FROM acc GROUP BY 1, 2
)
SELECT customer_id, o.balance AS total_balance, accounts AS num_accounts,
  CAST(coalesce(o.d - last, 99999) AS BIGINT) AS days_since_last_transaction,
  coalesce(recent, 0) AS transaction_count_90d, CAST(coalesce(spend, 0) AS DOUBLE) AS total_spend_90d,
  coalesce(n, 0) AS num_risk_flags, coalesce(unresolved, false) AS has_unresolved_flag,
  CAST(coalesce(severity, 0) AS BIGINT) AS max_flag_severity, coalesce(mean, 0) AS avg_monthly_debits,
  CASE WHEN o.credit_limit = 0 THEN 0 ELSE o.balance / o.credit_limit END AS credit_utilisation_ratio,
  strftime(o.d, '%Y-%m-%d') AS scoring_date
FROM owned o LEFT JOIN activity USING (d, customer_id) LEFT JOIN flags USING (d, customer_id)
LEFT JOIN debits USING (d, customer_id)
"""

RISK_FEATURE_DRIFT_SQL = f"""
WITH scored AS ({CUSTOMER_FEATURES_POINT_IN_TIME_SQL}),
numbers AS (SELECT * EXCLUDE (customer_id, has_unresolved_flag), CAST(has_unresolved_flag AS DOUBLE) AS has_unresolved_flag
  FROM scored WHERE scoring_date IN ('2024-06-30', '2024-12-31')),
long AS (
  UNPIVOT (SELECT scoring_date, CAST(COLUMNS(* EXCLUDE scoring_date) AS DOUBLE) FROM numbers)
  ON COLUMNS(* EXCLUDE scoring_date) INTO NAME feature VALUE raw
), valued AS (SELECT feature, scoring_date = '2024-06-30' AS old, round(raw, 4) AS value FROM long),
ranked AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS place,
    count(*) OVER (PARTITION BY feature) AS n FROM valued WHERE old),
edges AS (SELECT DISTINCT feature, value AS edge FROM ranked, range(1, 10) t(k) WHERE place = (k * n + 9) // 10),
binned AS (SELECT v.feature, old, (SELECT count(*) FROM edges e WHERE e.feature = v.feature AND e.edge < v.value) AS bin
  FROM valued v),
counted AS (SELECT feature, bin, count(*) FILTER (WHERE old) AS b, count(*) FILTER (WHERE NOT old) AS c FROM binned GROUP BY 1, 2),
shares AS (SELECT *, sum(b) OVER (PARTITION BY feature) AS nb, sum(c) OVER (PARTITION BY feature) AS nc FROM counted)
SELECT feature, CAST(nb AS BIGINT) AS baseline_customers, CAST(nc AS BIGINT) AS current_customers,
  (SELECT count(*) + 1 FROM edges e WHERE e.feature = s.feature) AS bins,
  sum((greatest(c / nc, 0.0001) - greatest(b / nb, 0.0001)) * ln(greatest(c / nc, 0.0001) / greatest(b / nb, 0.0001))) AS stability_index
FROM shares s GROUP BY 1, 2, 3
"""
