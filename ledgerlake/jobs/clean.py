"""Jobs of the clean layer (silver) and of raw-row hygiene."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.names import normalise_columns
from ledgerlake.functions.ordering import greatest_row
from ledgerlake.jobs.common import raw
from ledgerlake.plans.refresh import DEFAULT_RUN_AT, Platform
from ledgerlake.sources.layers import LayerStore
from ledgerlake.specs import TRANSACTIONS


def _stored_clean(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Ingest a source into a fresh history, replace its clean table and read it back."""
    platform = Platform(LayerStore.fresh(spark, "clean"))
    platform.ingest(name, raw(spark, source_dir, name), DEFAULT_RUN_AT)
    platform.clean(name, processed_at=DEFAULT_RUN_AT)
    return platform.silver(name)


def silver_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean account table: one typed row per account with defaults and a processing stamp."""
    return _stored_clean(spark, source_dir, "customer_accounts")


def silver_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean transaction table: the latest content of every transaction, typed and defaulted."""
    return _stored_clean(spark, source_dir, "transactions")


def silver_risk_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean risk flags: boolean resolved flag, parsed dates, defaults for missing text."""
    return _stored_clean(spark, source_dir, "risk_flags")


def silver_monthly_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean monthly summaries: zero for missing amounts and counts."""
    return _stored_clean(spark, source_dir, "monthly_summaries")


def normalise_column_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """The account feed with lower snake-case column names."""
    return normalise_columns(raw(spark, source_dir, "account_snapshots"))


def dedup_latest_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest extracted row of each transaction (ties: the greatest row)."""
    feed = raw(spark, source_dir, "transactions")
    return latest_row_per_key(feed, TRANSACTIONS.key, TRANSACTIONS.extract_col)


def latest_row_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per key: greatest `order_col`, then the greatest row in column order.

    An aggregate (not a sort): Spark combines it map-side, so a key with very many rows is
    reduced before the shuffle.
    """
    others = [c for c in df.columns if c not in (key, order_col)]
    return (
        df.groupBy(key)
        .agg(greatest_row([order_col, *others]).alias("__r"))
        .select(key, "__r.*")
        .select(*df.columns)
    )


# Reference SQL (DuckDB) for the raw-row jobs.
NORMALISE_COLUMN_NAMES_SQL = """
SELECT ACCOUNT_ID AS account_id, CUSTOMER_ID AS customer_id, CUSTOMER_NAME AS customer_name,
  ACCOUNT_TYPE AS account_type, OPEN_DATE AS open_date, STATUS AS status,
  CREDIT_LIMIT AS credit_limit, BALANCE AS balance, CURRENCY AS currency,
  BRANCH_CODE AS branch_code, EXTRACTED_AT AS extracted_at
FROM account_snapshots
"""

DEDUP_LATEST_BY_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY extracted_at DESC,
    account_id DESC NULLS LAST, transaction_date DESC NULLS LAST, amount DESC NULLS LAST,
    transaction_type DESC NULLS LAST, merchant_category DESC NULLS LAST,
    status DESC NULLS LAST, reference_code DESC NULLS LAST) AS rn
  FROM transactions) WHERE rn = 1
"""
