"""Jobs for data-quality views, analytical reports and approximate aggregates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.jobs.common import CLEAN_TABLES_SQL as _CLEAN
from ledgerlake.jobs.common import _TX_ORDER, clean_source, clean_sources, raw, sql_date, sql_money, sql_month
from ledgerlake.operators import approx, quality, reports, revisions
from ledgerlake.plans.refresh import DEFAULT_AS_OF
from ledgerlake.sources.layers import LayerStore
from ledgerlake.specs import ACCOUNT_SNAPSHOTS, RAW_TABLES, SOURCES


def data_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, nulls, NaNs and distinct values of every column of the five raw tables."""
    result = None
    for name in RAW_TABLES:
        part = quality.profile_columns(raw(spark, source_dir, name), name)
        result = part if result is None else result.unionByName(part)
    return result


def raw_validation_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw values that cannot be read as their declared type, stored as a quarantine table."""
    result = None
    for name, spec in SOURCES.items():
        part = quality.quarantine(raw(spark, source_dir, name), spec)
        result = part if result is None else result.unionByName(part)
    store = LayerStore.fresh(spark, "quarantine")
    store.write(result, "quarantine", "raw_values", mode="replace")
    return store.scan("quarantine", "raw_values")


def exact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Re-sent rows of the transaction feed, with how many copies arrived."""
    return quality.exact_duplicates(raw(spark, source_dir, "transactions"))


def duplicate_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts delivered more than once, with differing content, within one extract."""
    return quality.duplicate_key_conflicts(
        raw(spark, source_dir, "account_snapshots"),
        "ACCOUNT_ID",
        "EXTRACTED_AT",
        ACCOUNT_SNAPSHOTS.content_columns,
        "BALANCE",
    )


def customer_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose accounts spell the owner's name differently."""
    return quality.customer_name_conflicts(raw(spark, source_dir, "customer_accounts"))


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """References to accounts and customers that do not exist."""
    accounts, transactions, flags, summaries = clean_sources(spark, source_dir)
    return reports.orphan_references(accounts, transactions, flags, summaries)


def summary_transaction_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly summaries reconciled against transactions per account and month."""
    return reports.summary_transaction_reconciliation(
        clean_source(spark, source_dir, "monthly_summaries"),
        clean_source(spark, source_dir, "transactions"),
    )


def account_daily_net_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily money in, out and net per account."""
    return reports.account_daily_net_flow(clean_source(spark, source_dir, "transactions"))


def running_account_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running net flow of every account, transaction by transaction."""
    return reports.running_account_flow(clean_source(spark, source_dir, "transactions"))


def monthly_currency_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly volume split by the booked account's currency."""
    return reports.monthly_currency_volume(
        clean_source(spark, source_dir, "transactions"),
        clean_source(spark, source_dir, "customer_accounts"),
    )


def late_arrivals_report(spark: SparkSession, source_dir: str, late_after_days: int = 7) -> DataFrame:
    """Per extraction day: late rows and lateness."""
    return reports.late_arrivals(raw(spark, source_dir, "transactions"), late_after_days)


def future_dated_transactions(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Current transactions booked after the scoring date."""
    return reports.future_dated(clean_source(spark, source_dir, "transactions"), as_of)


def dormant_active_accounts(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Active accounts without a transaction in the trailing 90 days."""
    return reports.dormant_active_accounts(
        clean_source(spark, source_dir, "customer_accounts"),
        clean_source(spark, source_dir, "transactions"),
        as_of,
    )


def flag_resolution_time_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolution time of resolved flags per flag type."""
    return reports.flag_resolution_time(clean_source(spark, source_dir, "risk_flags"))


def open_flag_aging(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Open flags by severity and age bucket."""
    return reports.open_flag_aging(clean_source(spark, source_dir, "risk_flags"), as_of)


def branch_portfolio_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per branch: accounts, customers, balances, limits and utilisation."""
    return reports.branch_portfolio(clean_source(spark, source_dir, "customer_accounts"))


def account_type_monthly_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume by account type and month, with subtotals and a grand total."""
    return reports.account_type_monthly_rollup(
        clean_source(spark, source_dir, "transactions"),
        clean_source(spark, source_dir, "customer_accounts"),
    )


def customer_monthly_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spending and income per customer and month."""
    return reports.customer_monthly_spend(
        clean_source(spark, source_dir, "transactions"),
        clean_source(spark, source_dir, "customer_accounts"),
    )


def approx_monthly_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct transacting and flagged customers per month."""
    accounts, transactions, flags, _ = clean_sources(spark, source_dir)
    return approx.approx_monthly_distinct_customers(transactions, accounts, flags)


def approx_amount_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 of transaction size per month and category."""
    return approx.approx_amount_quantiles(clean_source(spark, source_dir, "transactions"))


def approx_heavy_hitter_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts carrying an outsized share of the transaction feed."""
    return approx.heavy_hitter_accounts(raw(spark, source_dir, "transactions"))


def published_volume_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each booking month's volume was revised after it was first published."""
    return revisions.published_volume_revisions(raw(spark, source_dir, "transactions"))


# Reference SQL (DuckDB) for the report jobs, over the raw tables registered as views.

def _money(expr: str) -> str:
    return f"CAST(sum(CAST({expr} AS DECIMAL(20,2))) AS DOUBLE)"


EXACT_DUPLICATE_ROWS_SQL = """
SELECT transaction_id, account_id, transaction_date, amount, transaction_type, merchant_category,
  status, reference_code, extracted_at, CAST(count(*) AS BIGINT) AS copies
FROM transactions GROUP BY ALL HAVING count(*) > 1
"""

DUPLICATE_KEY_CONFLICTS_SQL = """
SELECT ACCOUNT_ID, EXTRACTED_AT, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT struct_pack(CUSTOMER_ID, CUSTOMER_NAME, ACCOUNT_TYPE, OPEN_DATE, STATUS,
    CREDIT_LIMIT, BALANCE, CURRENCY, BRANCH_CODE)) AS BIGINT) AS distinct_contents,
  min(BALANCE) AS min_balance, max(BALANCE) AS max_balance
FROM account_snapshots GROUP BY ACCOUNT_ID, EXTRACTED_AT
HAVING count(DISTINCT struct_pack(CUSTOMER_ID, CUSTOMER_NAME, ACCOUNT_TYPE, OPEN_DATE, STATUS,
    CREDIT_LIMIT, BALANCE, CURRENCY, BRANCH_CODE)) >= 2
"""

CUSTOMER_NAME_CONFLICTS_SQL = r"""
SELECT customer_id, CAST(count(*) AS BIGINT) AS accounts,
  CAST(count(DISTINCT customer_name) AS BIGINT) AS raw_names,
  CAST(count(DISTINCT lower(trim(regexp_replace(customer_name, '\s+', ' ', 'g')))) AS BIGINT)
    AS folded_names,
  count(DISTINCT lower(trim(regexp_replace(customer_name, '\s+', ' ', 'g')))) > 1 AS conflict
FROM customer_accounts WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(DISTINCT customer_name) >= 2
"""

ORPHAN_REFERENCES_SQL = _CLEAN + f"""
SELECT 'transactions' AS table_name, CAST(count(*) AS BIGINT) AS orphan_rows,
  CAST(count(DISTINCT account_id) AS BIGINT) AS orphan_keys, {_money('abs(amount)')} AS orphan_amount
FROM clean_transactions WHERE account_id NOT IN (SELECT account_id FROM clean_accounts)
UNION ALL
SELECT 'monthly_summaries', CAST(count(*) AS BIGINT), CAST(count(DISTINCT account_id) AS BIGINT),
  {_money('total_debits')}
FROM clean_summaries WHERE account_id NOT IN (SELECT account_id FROM clean_accounts)
UNION ALL
SELECT 'risk_flags', CAST(count(*) AS BIGINT), CAST(count(DISTINCT customer_id) AS BIGINT),
  CAST(NULL AS DOUBLE)
FROM clean_flags WHERE customer_id NOT IN (SELECT customer_id FROM clean_accounts)
"""

SUMMARY_TRANSACTION_RECONCILIATION_SQL = _CLEAN + f"""
, s AS (
  SELECT account_id, month_year, count(*) AS summary_rows,
    sum(CAST(total_credits AS DECIMAL(20,2))) AS sc, sum(CAST(total_debits AS DECIMAL(20,2))) AS sd
  FROM clean_summaries GROUP BY 1, 2
), t AS (
  SELECT account_id, {sql_month('transaction_date')} AS month_year, count(*) AS tx_count,
    coalesce(sum(CAST(CASE WHEN amount > 0 THEN amount END AS DECIMAL(20,2))), 0) AS tc,
    coalesce(sum(CAST(CASE WHEN amount < 0 THEN -amount END AS DECIMAL(20,2))), 0) AS td
  FROM clean_transactions GROUP BY 1, 2
)
SELECT account_id, month_year, CAST(coalesce(summary_rows, 0) AS BIGINT) AS summary_rows,
  CAST(coalesce(sc, 0) AS DOUBLE) AS summary_credits, CAST(coalesce(sd, 0) AS DOUBLE) AS summary_debits,
  CAST(coalesce(tx_count, 0) AS BIGINT) AS tx_count,
  CAST(coalesce(tc, 0) AS DOUBLE) AS tx_credits, CAST(coalesce(td, 0) AS DOUBLE) AS tx_debits,
  CAST(coalesce(sc, 0) - coalesce(tc, 0) AS DOUBLE) AS credit_gap,
  CAST(coalesce(sd, 0) - coalesce(td, 0) AS DOUBLE) AS debit_gap
FROM s FULL OUTER JOIN t USING (account_id, month_year)
"""

ACCOUNT_DAILY_NET_FLOW_SQL = _CLEAN + f"""
SELECT account_id, transaction_date, CAST(count(*) AS BIGINT) AS tx_count,
  coalesce({_money('CASE WHEN amount > 0 THEN amount END')}, 0.0) AS credits,
  coalesce({_money('CASE WHEN amount < 0 THEN -amount END')}, 0.0) AS debits,
  coalesce({_money('amount')}, 0.0) AS net
FROM clean_transactions WHERE transaction_date IS NOT NULL GROUP BY 1, 2
"""

RUNNING_ACCOUNT_FLOW_SQL = _CLEAN + """
SELECT transaction_id, account_id, transaction_date, amount,
  CAST(row_number() OVER w AS BIGINT) AS seq,
  CAST(sum(CAST(amount AS DECIMAL(20,2))) OVER w AS DOUBLE) AS running_net
FROM clean_transactions WHERE transaction_date IS NOT NULL
WINDOW w AS (PARTITION BY account_id ORDER BY transaction_date, transaction_id
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

MONTHLY_CURRENCY_VOLUME_SQL = _CLEAN + f"""
SELECT {sql_month('t.transaction_date')} AS month_year, a.currency,
  CAST(count(*) AS BIGINT) AS tx_count, coalesce({_money('abs(t.amount)')}, 0.0) AS total_volume,
  coalesce({_money('t.amount')}, 0.0) AS net_amount
FROM clean_transactions t LEFT JOIN clean_accounts a ON t.account_id = a.account_id
GROUP BY 1, 2
"""

LATE_ARRIVALS_REPORT_SQL = f"""
WITH r AS (
  SELECT CAST(extracted_at AS DATE) AS extraction_date,
    CAST(extracted_at AS DATE) - {sql_date('transaction_date')} AS late
  FROM transactions
)
SELECT extraction_date, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE late IS NULL) AS BIGINT) AS undated_rows,
  CAST(count(*) FILTER (WHERE late > 7) AS BIGINT) AS late_rows,
  CAST(max(late) AS INTEGER) AS max_lateness_days, avg(late) AS mean_lateness_days
FROM r GROUP BY extraction_date
"""

FUTURE_DATED_TRANSACTIONS_SQL = _CLEAN + """
SELECT transaction_id, account_id, transaction_date, amount, status,
  CAST(transaction_date - DATE '2024-12-31' AS INTEGER) AS days_ahead
FROM clean_transactions WHERE transaction_date > DATE '2024-12-31'
"""

DORMANT_ACTIVE_ACCOUNTS_SQL = _CLEAN + """
, act AS (
  SELECT account_id, max(transaction_date) AS last_date,
    count(*) FILTER (WHERE transaction_date >= DATE '2024-12-31' - 90) AS recent
  FROM clean_transactions GROUP BY account_id
)
SELECT a.account_id, a.customer_id, a.balance, act.last_date AS last_transaction_date,
  CAST(coalesce(DATE '2024-12-31' - act.last_date, 99999) AS BIGINT) AS days_since_last_transaction
FROM clean_accounts a LEFT JOIN act ON a.account_id = act.account_id
WHERE a.status = 'active' AND coalesce(act.recent, 0) = 0
"""

FLAG_RESOLUTION_TIME_BY_TYPE_SQL = _CLEAN + """
, f AS (
  SELECT *, resolved AND flag_date IS NOT NULL AND resolved_date IS NOT NULL AS timed
  FROM clean_flags
)
SELECT flag_type, CAST(count(*) AS BIGINT) AS flags,
  CAST(count(*) FILTER (WHERE resolved) AS BIGINT) AS resolved_flags,
  CAST(count(*) FILTER (WHERE timed) AS BIGINT) AS timed_flags,
  avg(resolved_date - flag_date) FILTER (WHERE timed) AS mean_days,
  CAST(min(resolved_date - flag_date) FILTER (WHERE timed) AS INTEGER) AS min_days,
  CAST(max(resolved_date - flag_date) FILTER (WHERE timed) AS INTEGER) AS max_days
FROM f GROUP BY flag_type
"""

OPEN_FLAG_AGING_SQL = _CLEAN + """
SELECT severity,
  CASE WHEN flag_date IS NULL THEN 'undated'
    WHEN DATE '2024-12-31' - flag_date <= 30 THEN '0-30'
    WHEN DATE '2024-12-31' - flag_date <= 90 THEN '31-90'
    WHEN DATE '2024-12-31' - flag_date <= 180 THEN '91-180' ELSE '181+' END AS age_bucket,
  CAST(count(*) AS BIGINT) AS open_flags, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM clean_flags WHERE NOT resolved GROUP BY 1, 2
"""

BRANCH_PORTFOLIO_SUMMARY_SQL = _CLEAN + f"""
SELECT branch_code, CAST(count(*) AS BIGINT) AS accounts,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
  CAST(count(*) FILTER (WHERE status = 'active') AS BIGINT) AS active_accounts,
  {_money('balance')} AS total_balance, {_money('credit_limit')} AS total_credit_limit,
  CASE WHEN {_money('credit_limit')} = 0 THEN 0.0
    ELSE {_money('balance')} / {_money('credit_limit')} END AS utilisation
FROM clean_accounts GROUP BY branch_code
"""

ACCOUNT_TYPE_MONTHLY_ROLLUP_SQL = _CLEAN + f"""
, typed AS (
  SELECT coalesce(a.account_type, 'unmatched') AS account_type,
    {sql_month('t.transaction_date')} AS month_year, t.amount
  FROM clean_transactions t LEFT JOIN clean_accounts a ON t.account_id = a.account_id
)
SELECT CASE grouping(account_type, month_year) WHEN 0 THEN 'type_month' WHEN 1 THEN 'type'
    ELSE 'total' END AS level,
  account_type, month_year, CAST(count(*) AS BIGINT) AS tx_count,
  coalesce({_money('abs(amount)')}, 0.0) AS volume
FROM typed GROUP BY ROLLUP (account_type, month_year)
"""

CUSTOMER_MONTHLY_SPEND_SQL = _CLEAN + f"""
SELECT a.customer_id, {sql_month('t.transaction_date')} AS month_year,
  CAST(count(*) AS BIGINT) AS tx_count,
  coalesce({_money('CASE WHEN t.amount < 0 THEN -t.amount END')}, 0.0) AS spend,
  coalesce({_money('CASE WHEN t.amount > 0 THEN t.amount END')}, 0.0) AS income
FROM clean_transactions t JOIN clean_accounts a ON t.account_id = a.account_id
GROUP BY 1, 2
"""

APPROX_HEAVY_HITTER_ACCOUNTS_SQL = """
SELECT account_id, CAST(count(*) AS BIGINT) AS est_rows
FROM transactions WHERE account_id IS NOT NULL GROUP BY account_id
HAVING count(*) >= 0.001 * (SELECT count(*) FROM transactions WHERE account_id IS NOT NULL)
"""

# Every publication is worked out on its own, from all rows known by then.
PUBLISHED_VOLUME_REVISIONS_SQL = f"""
WITH publications AS (
  SELECT p, lag(p) OVER (ORDER BY p) AS earlier
  FROM (SELECT DISTINCT strftime(extracted_at, '%Y-%m') AS p FROM transactions)
),
ranked AS (
  SELECT p, t.*, row_number() OVER (PARTITION BY p, transaction_id ORDER BY extracted_at DESC, {_TX_ORDER}) AS rn
  FROM publications JOIN transactions t ON strftime(extracted_at, '%Y-%m') <= p
),
known AS (
  SELECT p, transaction_id, {sql_month(sql_date('transaction_date'))} AS month_year,
    coalesce({sql_money('abs(amount)')}, 0) AS amount
  FROM ranked WHERE rn = 1
),
published AS (
  SELECT k.p, k.month_year, count(*) AS n, sum(k.amount) AS volume,
    coalesce(sum(k.amount) FILTER (WHERE o.transaction_id IS NULL), 0) AS new_volume
  FROM known k JOIN publications USING (p)
  LEFT JOIN known o ON o.p = earlier AND o.transaction_id = k.transaction_id
  GROUP BY 1, 2
),
before AS (SELECT publications.p, month_year, volume FROM published b JOIN publications ON b.p = earlier)
SELECT p, month_year, coalesce(n, 0), CAST(coalesce(c.volume, 0) AS DOUBLE), CAST(coalesce(b.volume, 0) AS DOUBLE),
  CAST(coalesce(new_volume, 0) AS DOUBLE),
  CAST(coalesce(c.volume, 0) - coalesce(b.volume, 0) - coalesce(new_volume, 0) AS DOUBLE)
FROM published c FULL JOIN before b USING (p, month_year)
"""
