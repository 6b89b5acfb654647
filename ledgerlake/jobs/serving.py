"""Jobs of the serving layer (gold), its checks and the customer and monthly rollups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.jobs.common import CLEAN_TABLES_SQL as _CLEAN
from ledgerlake.jobs.common import clean_source, clean_sources, sql_month
from ledgerlake.operators import checks, monthly, risk
from ledgerlake.plans.refresh import DEFAULT_AS_OF, MONTHLY_TABLE, RISK_TABLE
from ledgerlake.sources.layers import LayerStore


def _write_and_check(spark, table: DataFrame, name: str, check) -> tuple[LayerStore, DataFrame]:
    store = LayerStore.fresh(spark, "serving")
    store.write(table, "gold", name, mode="replace")
    stored = store.scan("gold", name)
    result = check(stored)
    store.write(result, "checks", name, mode="append")
    return store, stored


def gold_risk_features(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Customer risk feature table, replaced in the serving layer and checked after the write."""
    accounts, transactions, flags, summaries = clean_sources(spark, source_dir)
    table = risk.risk_features(accounts, transactions, flags, summaries, as_of)
    _, stored = _write_and_check(spark, table, RISK_TABLE, checks.required_fields_not_null)
    return stored


def gold_analytics_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly portfolio analytics, replaced in the serving layer and checked after the write."""
    accounts, transactions, flags, summaries = clean_sources(spark, source_dir)
    table = monthly.analytics_monthly(accounts, transactions, flags, summaries)
    _, stored = _write_and_check(spark, table, MONTHLY_TABLE, checks.monthly_rows_valid)
    return stored.orderBy("month_year")


def check_risk_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The not-null check on a freshly built risk feature table."""
    return checks.required_fields_not_null(gold_risk_features(spark, source_dir))


def check_analytics_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """The month-shape check on a freshly built monthly analytics table."""
    return checks.monthly_rows_valid(gold_analytics_monthly(spark, source_dir))


def customer_account_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: balances, accounts, limits and utilisation over all their accounts."""
    return risk.customer_account_rollup(clean_source(spark, source_dir, "customer_accounts"))


def customer_transaction_activity(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Per customer with an account: last transaction, recency, 90-day count and spend."""
    accounts = clean_source(spark, source_dir, "customer_accounts")
    transactions = clean_source(spark, source_dir, "transactions")
    return risk.customer_transaction_activity(accounts, transactions, as_of)


def customer_flag_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per flagged customer: flags, open flags, any unresolved, highest severity."""
    return risk.customer_flag_rollup(clean_source(spark, source_dir, "risk_flags"))


def monthly_transaction_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per booking month: count, volume, mean value, most frequent category."""
    return monthly.monthly_transaction_volume(clean_source(spark, source_dir, "transactions"))


def monthly_portfolio_utilisation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per summary month: credits, debits and portfolio utilisation."""
    return monthly.monthly_portfolio_utilisation(
        clean_source(spark, source_dir, "monthly_summaries"),
        clean_source(spark, source_dir, "customer_accounts"),
    )


def monthly_flagged_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per flag month: distinct flagged customers, flags raised, open flags."""
    return monthly.monthly_flagged_customers(clean_source(spark, source_dir, "risk_flags"))


def month_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every month label of the clean tables and which sources yield it."""
    accounts, transactions, flags, summaries = clean_sources(spark, source_dir)
    return monthly.month_spine(accounts, transactions, flags, summaries)


# Reference SQL (DuckDB) for the serving jobs; see jobs.common for the clean-table expressions.


def risk_features_sql(as_of: str = "2024-12-31") -> str:
    """Risk features at `as_of` in SQL, over the clean-table expressions."""
    return _CLEAN + f"""
, acc AS (
  SELECT customer_id, CAST(sum(CAST(balance AS DECIMAL(20,2))) AS DOUBLE) AS total_balance,
    count(DISTINCT account_id) AS num_accounts,
    CAST(sum(CAST(credit_limit AS DECIMAL(20,2))) AS DOUBLE) AS total_credit_limit
  FROM clean_accounts GROUP BY customer_id
), txc AS (
  SELECT a.customer_id, max(t.transaction_date) AS last_date,
    count(*) FILTER (WHERE t.transaction_date >= DATE '{as_of}' - 90) AS cnt,
    CAST(sum(CASE WHEN t.transaction_date >= DATE '{as_of}' - 90 AND t.amount < 0
      THEN CAST(-t.amount AS DECIMAL(20,2)) END) AS DOUBLE) AS spend
  FROM clean_transactions t JOIN clean_accounts a ON t.account_id = a.account_id
  GROUP BY a.customer_id
), fl AS (
  SELECT customer_id, count(*) AS n, bool_or(NOT resolved) AS unresolved,
    max(CASE severity WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3
      WHEN 'critical' THEN 4 ELSE 0 END) AS sev
  FROM clean_flags GROUP BY customer_id
), deb AS (
  SELECT a.customer_id,
    CAST(sum(CAST(s.total_debits AS DECIMAL(20,2))) AS DOUBLE) / count(*) AS avg_debits
  FROM clean_summaries s JOIN clean_accounts a ON s.account_id = a.account_id
  GROUP BY a.customer_id
)
SELECT acc.customer_id, coalesce(acc.total_balance, 0.0) AS total_balance,
  CAST(acc.num_accounts AS BIGINT) AS num_accounts,
  CAST(coalesce(DATE '{as_of}' - txc.last_date, 99999) AS BIGINT) AS days_since_last_transaction,
  CAST(coalesce(txc.cnt, 0) AS BIGINT) AS transaction_count_90d,
  coalesce(txc.spend, 0.0) AS total_spend_90d,
  CAST(coalesce(fl.n, 0) AS BIGINT) AS num_risk_flags,
  coalesce(fl.unresolved, false) AS has_unresolved_flag,
  CAST(coalesce(fl.sev, 0) AS BIGINT) AS max_flag_severity,
  coalesce(deb.avg_debits, 0.0) AS avg_monthly_debits,
  CASE WHEN coalesce(acc.total_credit_limit, 0.0) = 0 THEN 0.0
    ELSE coalesce(acc.total_balance, 0.0) / acc.total_credit_limit END AS credit_utilisation_ratio,
  '{as_of}' AS scoring_date
FROM acc LEFT JOIN txc ON acc.customer_id = txc.customer_id
  LEFT JOIN fl ON acc.customer_id = fl.customer_id
  LEFT JOIN deb ON acc.customer_id = deb.customer_id
"""


GOLD_RISK_FEATURES_SQL = risk_features_sql()

GOLD_ANALYTICS_MONTHLY_SQL = _CLEAN + f"""
, vol AS (
  SELECT {sql_month('transaction_date')} AS month_year,
    CAST(sum(CAST(abs(amount) AS DECIMAL(20,2))) AS DOUBLE) AS volume, count(*) AS n
  FROM clean_transactions GROUP BY 1
), cat AS (
  SELECT month_year, merchant_category FROM (
    SELECT {sql_month('transaction_date')} AS month_year, merchant_category,
      row_number() OVER (PARTITION BY {sql_month('transaction_date')}
        ORDER BY count(*) DESC, merchant_category ASC) AS rn
    FROM clean_transactions GROUP BY 1, 2) WHERE rn = 1
), opened AS (
  SELECT {sql_month('open_date')} AS month_year, count(DISTINCT account_id) AS opened
  FROM clean_accounts GROUP BY 1
), sums AS (
  SELECT s.month_year, CAST(sum(CAST(s.total_credits AS DECIMAL(20,2))) AS DOUBLE) AS credits,
    CAST(sum(CAST(s.total_debits AS DECIMAL(20,2))) AS DOUBLE) AS debits,
    CAST(sum(CAST(s.avg_balance AS DECIMAL(20,2))) AS DOUBLE) AS bal,
    CAST(sum(CAST(coalesce(a.credit_limit, 0.0) AS DECIMAL(20,2))) AS DOUBLE) AS lim
  FROM clean_summaries s LEFT JOIN clean_accounts a ON s.account_id = a.account_id
  GROUP BY 1
), flagged AS (
  SELECT {sql_month('flag_date')} AS month_year, count(DISTINCT customer_id) AS n
  FROM clean_flags GROUP BY 1
), spine AS (
  SELECT month_year FROM vol UNION SELECT month_year FROM opened
  UNION SELECT month_year FROM sums UNION SELECT month_year FROM flagged
)
SELECT spine.month_year,
  (SELECT CAST(count(*) FILTER (WHERE status = 'active') AS BIGINT) FROM clean_accounts)
    AS total_active_accounts,
  CAST(coalesce(opened.opened, 0) AS BIGINT) AS new_accounts_opened,
  coalesce(vol.volume, 0.0) AS total_transaction_volume,
  coalesce(vol.volume / vol.n, 0.0) AS avg_transaction_value,
  coalesce(cat.merchant_category, 'unknown') AS top_merchant_category,
  coalesce(sums.credits, 0.0) AS total_credits, coalesce(sums.debits, 0.0) AS total_debits,
  CASE WHEN coalesce(sums.lim, 0) = 0 THEN 0.0 ELSE sums.bal / sums.lim END AS avg_credit_utilisation,
  CAST(coalesce(flagged.n, 0) AS BIGINT) AS flagged_customers_count
FROM spine LEFT JOIN vol USING (month_year) LEFT JOIN cat USING (month_year)
  LEFT JOIN opened USING (month_year) LEFT JOIN sums USING (month_year)
  LEFT JOIN flagged USING (month_year)
ORDER BY month_year
"""

CUSTOMER_ACCOUNT_ROLLUP_SQL = _CLEAN + """
SELECT customer_id, CAST(sum(CAST(balance AS DECIMAL(20,2))) AS DOUBLE) AS total_balance,
  CAST(count(DISTINCT account_id) AS BIGINT) AS num_accounts,
  CAST(sum(CAST(credit_limit AS DECIMAL(20,2))) AS DOUBLE) AS total_credit_limit,
  CASE WHEN sum(CAST(credit_limit AS DECIMAL(20,2))) = 0 THEN 0.0
    ELSE CAST(sum(CAST(balance AS DECIMAL(20,2))) AS DOUBLE)
      / CAST(sum(CAST(credit_limit AS DECIMAL(20,2))) AS DOUBLE) END AS credit_utilisation_ratio
FROM clean_accounts GROUP BY customer_id
"""

CUSTOMER_TRANSACTION_ACTIVITY_SQL = _CLEAN + """
, txc AS (
  SELECT a.customer_id, max(t.transaction_date) AS last_date,
    count(*) FILTER (WHERE t.transaction_date >= DATE '2024-12-31' - 90) AS cnt,
    CAST(sum(CASE WHEN t.transaction_date >= DATE '2024-12-31' - 90 AND t.amount < 0
      THEN CAST(-t.amount AS DECIMAL(20,2)) END) AS DOUBLE) AS spend
  FROM clean_transactions t JOIN clean_accounts a ON t.account_id = a.account_id
  GROUP BY a.customer_id
)
SELECT c.customer_id, txc.last_date AS last_transaction_date,
  CAST(coalesce(DATE '2024-12-31' - txc.last_date, 99999) AS BIGINT) AS days_since_last_transaction,
  CAST(coalesce(txc.cnt, 0) AS BIGINT) AS transaction_count_90d,
  coalesce(txc.spend, 0.0) AS total_spend_90d
FROM (SELECT DISTINCT customer_id FROM clean_accounts) c LEFT JOIN txc USING (customer_id)
"""

CUSTOMER_FLAG_ROLLUP_SQL = _CLEAN + """
SELECT customer_id, CAST(count(*) AS BIGINT) AS num_risk_flags,
  CAST(count(*) FILTER (WHERE NOT resolved) AS BIGINT) AS open_flags,
  count(*) FILTER (WHERE NOT resolved) > 0 AS has_unresolved_flag,
  CAST(max(CASE severity WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3
    WHEN 'critical' THEN 4 ELSE 0 END) AS BIGINT) AS max_flag_severity
FROM clean_flags GROUP BY customer_id
"""

MONTHLY_TRANSACTION_VOLUME_SQL = _CLEAN + f"""
, vol AS (
  SELECT {sql_month('transaction_date')} AS month_year, count(*) AS n,
    CAST(sum(CAST(abs(amount) AS DECIMAL(20,2))) AS DOUBLE) AS volume
  FROM clean_transactions GROUP BY 1
), cat AS (
  SELECT month_year, merchant_category FROM (
    SELECT {sql_month('transaction_date')} AS month_year, merchant_category,
      row_number() OVER (PARTITION BY {sql_month('transaction_date')}
        ORDER BY count(*) DESC, merchant_category ASC) AS rn
    FROM clean_transactions GROUP BY 1, 2) WHERE rn = 1
)
SELECT month_year, CAST(n AS BIGINT) AS transaction_count, volume AS total_transaction_volume,
  volume / n AS avg_transaction_value, merchant_category AS top_merchant_category
FROM vol JOIN cat USING (month_year)
"""

MONTHLY_PORTFOLIO_UTILISATION_SQL = _CLEAN + """
SELECT s.month_year, CAST(count(*) AS BIGINT) AS summary_rows,
  CAST(sum(CAST(s.total_credits AS DECIMAL(20,2))) AS DOUBLE) AS total_credits,
  CAST(sum(CAST(s.total_debits AS DECIMAL(20,2))) AS DOUBLE) AS total_debits,
  CASE WHEN sum(CAST(coalesce(a.credit_limit, 0.0) AS DECIMAL(20,2))) = 0 THEN 0.0
    ELSE CAST(sum(CAST(s.avg_balance AS DECIMAL(20,2))) AS DOUBLE)
      / CAST(sum(CAST(coalesce(a.credit_limit, 0.0) AS DECIMAL(20,2))) AS DOUBLE)
  END AS avg_credit_utilisation
FROM clean_summaries s LEFT JOIN clean_accounts a ON s.account_id = a.account_id
GROUP BY s.month_year
"""

MONTHLY_FLAGGED_CUSTOMERS_SQL = _CLEAN + f"""
SELECT {sql_month('flag_date')} AS month_year,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS flagged_customers_count,
  CAST(count(*) AS BIGINT) AS flags_raised,
  CAST(count(*) FILTER (WHERE NOT resolved) AS BIGINT) AS open_flags
FROM clean_flags GROUP BY 1
"""

MONTH_SPINE_SQL = _CLEAN + f"""
, labels AS (
  SELECT month_year, 1 AS src FROM clean_summaries
  UNION ALL SELECT {sql_month('transaction_date')}, 2 FROM clean_transactions
  UNION ALL SELECT {sql_month('open_date')}, 3 FROM clean_accounts
  UNION ALL SELECT {sql_month('flag_date')}, 4 FROM clean_flags
)
SELECT month_year, bool_or(src = 1) AS in_summaries, bool_or(src = 2) AS in_transactions,
  bool_or(src = 3) AS in_openings, bool_or(src = 4) AS in_flags
FROM labels GROUP BY month_year
"""
