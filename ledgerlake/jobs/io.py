"""Jobs that read sources and layer tables and write layer tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.jobs.common import CLEAN_TABLES_SQL as _CLEAN
from ledgerlake.jobs.common import raw, sql_date
from ledgerlake.plans.refresh import DEFAULT_RUN_AT, Platform
from ledgerlake.sources.extracts import declared_schema_read as _declared_read
from ledgerlake.sources.extracts import parameterised_read, read_named_source, validate_sources
from ledgerlake.sources.layers import LayerStore
from ledgerlake.specs import RAW_TABLES


def source_extract_by_name(spark: SparkSession, source_dir: str, name: str = "risk_flags") -> DataFrame:
    """Full snapshot of a registered source, looked up by its exact name."""
    return read_named_source(spark, source_dir, name)


def parameterised_transaction_read(
    spark: SparkSession,
    source_dir: str,
    account: str = "ACC000000000000",
    date_from: date = date(2024, 12, 1),
    date_to: date = date(2024, 12, 31),
) -> DataFrame:
    """Feed rows of one account booked within a date range, parameters bound as values."""
    return parameterised_read(spark, raw(spark, source_dir, "transactions"), account, date_from, date_to)


def layer_table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pending transactions from the stored clean table, with a column list and a filter."""
    platform = Platform(LayerStore.fresh(spark, "scan"))
    platform.ingest("transactions", raw(spark, source_dir, "transactions"))
    platform.clean("transactions", processed_at=DEFAULT_RUN_AT)
    return platform.store.scan(
        "silver",
        "transactions",
        columns=["transaction_id", "account_id", "amount", "status"],
        where="status = 'pending'",
    )


def layer_table_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the risk flags to a new layer table by replacing, then by appending."""
    store = LayerStore.fresh(spark, "write")
    flags = raw(spark, source_dir, "risk_flags")
    rows = []
    for write_no, mode in ((1, "replace"), (2, "append")):
        written = store.write(flags, "staging", "risk_flags", mode=mode)
        rows.append((write_no, mode, written, store.count("staging", "risk_flags")))
    return spark.createDataFrame(
        rows, "write_no int, mode string, rows_written bigint, table_rows_after bigint"
    )


def declared_schema_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate every raw table against its declared schema, then read the risk flags."""
    validate_sources(spark, source_dir, list(RAW_TABLES))
    return _declared_read(spark, source_dir, "risk_flags")


# Reference SQL (DuckDB) for the read and write jobs.
SOURCE_EXTRACT_BY_NAME_SQL = "SELECT * FROM risk_flags"
DECLARED_SCHEMA_READ_SQL = "SELECT * FROM risk_flags"

PARAMETERISED_TRANSACTION_READ_SQL = f"""
SELECT * FROM transactions WHERE account_id = 'ACC000000000000'
  AND {sql_date('transaction_date')} BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
"""

LAYER_TABLE_SCAN_SQL = _CLEAN + """
SELECT transaction_id, account_id, amount, status FROM clean_transactions WHERE status = 'pending'
"""

LAYER_TABLE_WRITE_SQL = """
SELECT CAST(1 AS INTEGER) AS write_no, 'replace' AS mode, CAST(count(*) AS BIGINT) AS rows_written,
  CAST(count(*) AS BIGINT) AS table_rows_after FROM risk_flags
UNION ALL
SELECT 2, 'append', CAST(count(*) AS BIGINT), CAST(2 * count(*) AS BIGINT) FROM risk_flags
"""
