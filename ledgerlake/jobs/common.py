"""Shared steps of the jobs: reading sources and building clean tables in memory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.clean import clean_table
from ledgerlake.operators.history import build_history, current_versions, new_versions, stamp_extract
from ledgerlake.plans.refresh import DEFAULT_RUN_AT
from ledgerlake.sources.extracts import read_raw
from ledgerlake.specs import ACCOUNT_SNAPSHOTS, CLEAN_SPECS, SOURCES


def raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_raw(spark, source_dir, name)


def snapshot_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The versioned account history built from every extract of the account feed."""
    return build_history(raw(spark, source_dir, "account_snapshots"), ACCOUNT_SNAPSHOTS)


def current_after_ingest(
    spark: SparkSession, source_dir: str, name: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Current history rows of a source after ingesting it into an empty history."""
    spec = SOURCES[name]
    versions = new_versions(stamp_extract(raw(spark, source_dir, name), spec, run_at), spec)
    return current_versions(versions, spec.key).withColumn("_is_current", _true())


def clean_source(
    spark: SparkSession, source_dir: str, name: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """The clean (silver) table of a source, computed without storing anything."""
    return clean_table(current_after_ingest(spark, source_dir, name, run_at), CLEAN_SPECS[name], run_at)


def clean_sources(spark: SparkSession, source_dir: str, run_at: datetime = DEFAULT_RUN_AT):
    """accounts, transactions, flags, summaries: the four clean tables."""
    return tuple(
        clean_source(spark, source_dir, n, run_at)
        for n in ("customer_accounts", "transactions", "risk_flags", "monthly_summaries")
    )


def _true():
    from pyspark.sql import functions as F

    return F.lit(True)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables registered as views under their own names.
# The tests run these statements in DuckDB and compare them with the Spark jobs.
# ---------------------------------------------------------------------------------------------

ISO_DATE_PATTERN = r"^(\d{4}-\d{2}-\d{2})([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"


def sql_date(column: str) -> str:
    """The date rule in SQL."""
    return (
        f"(CASE WHEN regexp_full_match(trim({column}), '{ISO_DATE_PATTERN}') "
        f"THEN TRY_CAST(substr(trim({column}), 1, 10) AS DATE) END)"
    )


def sql_month(column: str) -> str:
    return f"coalesce(strftime({column}, '%Y-%m'), 'NaT')"


def sql_number(column: str) -> str:
    return f"(CASE WHEN {column} IS NULL OR isnan({column}) THEN 0.0 ELSE {column} END)"


def sql_money(expr: str) -> str:
    return f"CAST(CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END AS DECIMAL(20,2))"


_TX_ORDER = (
    "account_id DESC NULLS LAST, transaction_date DESC NULLS LAST, amount DESC NULLS LAST, "
    "transaction_type DESC NULLS LAST, merchant_category DESC NULLS LAST, "
    "status DESC NULLS LAST, reference_code DESC NULLS LAST"
)

# The four clean tables, as common table expressions.
CLEAN_TABLES_SQL = f"""
WITH clean_accounts AS (
  SELECT account_id, coalesce(customer_id, 'unknown') AS customer_id,
    coalesce(customer_name, 'unknown') AS customer_name,
    coalesce(account_type, 'unknown') AS account_type, {sql_date('open_date')} AS open_date,
    coalesce(status, 'unknown') AS status, {sql_number('credit_limit')} AS credit_limit,
    {sql_number('balance')} AS balance, coalesce(currency, 'unknown') AS currency,
    coalesce(branch_code, 'unknown') AS branch_code
  FROM customer_accounts
),
latest_transactions AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
      ORDER BY extracted_at DESC, {_TX_ORDER}) AS rn
    FROM transactions) WHERE rn = 1
),
clean_transactions AS (
  SELECT transaction_id, coalesce(account_id, 'unknown') AS account_id,
    {sql_date('transaction_date')} AS transaction_date, {sql_number('amount')} AS amount,
    coalesce(transaction_type, 'unknown') AS transaction_type,
    coalesce(merchant_category, 'unknown') AS merchant_category,
    coalesce(status, 'unknown') AS status, coalesce(reference_code, 'unknown') AS reference_code
  FROM latest_transactions
),
clean_flags AS (
  SELECT flag_id, coalesce(customer_id, 'unknown') AS customer_id,
    coalesce(flag_type, 'unknown') AS flag_type, {sql_date('flag_date')} AS flag_date,
    coalesce(severity, 'unknown') AS severity, coalesce(resolved = 1, false) AS resolved,
    {sql_date('resolved_date')} AS resolved_date, coalesce(notes, 'unknown') AS notes
  FROM risk_flags
),
clean_summaries AS (
  SELECT summary_id, coalesce(account_id, 'unknown') AS account_id,
    coalesce(month_year, 'unknown') AS month_year,
    {sql_number('total_credits')} AS total_credits, {sql_number('total_debits')} AS total_debits,
    {sql_number('avg_balance')} AS avg_balance,
    coalesce(transaction_count, 0) AS transaction_count, coalesce(flagged_count, 0) AS flagged_count
  FROM monthly_summaries
)
"""

_SNAPSHOT_COLS = (
    "ACCOUNT_ID, CUSTOMER_ID, CUSTOMER_NAME, ACCOUNT_TYPE, OPEN_DATE, STATUS, CREDIT_LIMIT, "
    "BALANCE, CURRENCY, BRANCH_CODE"
)
_SNAPSHOT_ORDER = (
    "CUSTOMER_ID DESC NULLS LAST, CUSTOMER_NAME DESC NULLS LAST, ACCOUNT_TYPE DESC NULLS LAST, "
    "OPEN_DATE DESC NULLS LAST, STATUS DESC NULLS LAST, CREDIT_LIMIT DESC NULLS LAST, "
    "BALANCE DESC NULLS LAST, CURRENCY DESC NULLS LAST, BRANCH_CODE DESC NULLS LAST"
)

# Versions of the account history built from every extract of the account feed.
ACCOUNT_VERSIONS_SQL = f"""
WITH reduced AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ACCOUNT_ID, EXTRACTED_AT ORDER BY {_SNAPSHOT_ORDER}) AS rn
    FROM account_snapshots) WHERE rn = 1
),
sequenced AS (
  SELECT *, lag(struct_pack(CUSTOMER_ID, CUSTOMER_NAME, ACCOUNT_TYPE, OPEN_DATE, STATUS,
      CREDIT_LIMIT, BALANCE, CURRENCY, BRANCH_CODE))
      OVER (PARTITION BY ACCOUNT_ID ORDER BY EXTRACTED_AT) AS prev,
    row_number() OVER (PARTITION BY ACCOUNT_ID ORDER BY EXTRACTED_AT) AS seen
  FROM reduced
),
versions AS (
  SELECT {_SNAPSHOT_COLS}, EXTRACTED_AT AS _ingested_at
  FROM sequenced
  WHERE seen = 1 OR prev IS DISTINCT FROM struct_pack(CUSTOMER_ID, CUSTOMER_NAME, ACCOUNT_TYPE,
      OPEN_DATE, STATUS, CREDIT_LIMIT, BALANCE, CURRENCY, BRANCH_CODE)
),
history AS (
  SELECT *, _ingested_at = max(_ingested_at) OVER (PARTITION BY ACCOUNT_ID) AS _is_current
  FROM versions
)
"""
