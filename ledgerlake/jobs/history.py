"""Jobs on the versioned history of the sources (the bronze layer)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.hashing import content_hash, row_hash_columns
from ledgerlake.jobs.common import ACCOUNT_VERSIONS_SQL as _VERSIONS
from ledgerlake.jobs.common import raw, snapshot_history
from ledgerlake.operators import versions as V
from ledgerlake.operators.history import history_output
from ledgerlake.plans.refresh import DEFAULT_RUN_AT, Platform
from ledgerlake.sources.layers import LayerStore
from ledgerlake.specs import ACCOUNT_SNAPSHOTS, SOURCES


def _stored_history(spark, source_dir, name, spec=None, run_at=None):
    """Ingest a raw table into a fresh stored history; returns (platform, result)."""
    platform = Platform(LayerStore.fresh(spark, "history"))
    extracts = raw(spark, source_dir, name)
    source = (spec or SOURCES[name]).query_name
    result = platform.ingest(source, extracts, run_at, spec=spec)
    return platform, result, source


def bronze_accounts_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versioned account history from every extract of the account feed, stored and read back."""
    platform, _, source = _stored_history(spark, source_dir, "account_snapshots", ACCOUNT_SNAPSHOTS)
    return history_output(platform.history(source, ACCOUNT_SNAPSHOTS).read(), ACCOUNT_SNAPSHOTS)


def history_load_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read and versions inserted per extract of the account feed."""
    _, result, _ = _stored_history(spark, source_dir, "account_snapshots", ACCOUNT_SNAPSHOTS)
    return result.metrics.select(
        F.lit("customer_accounts").alias("table_name"), "extracted_at", "source_rows", "inserted_rows"
    )


def bronze_transactions_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versioned transaction history, one extract per extraction time, stored and read back."""
    platform, _, source = _stored_history(spark, source_dir, "transactions")
    return history_output(platform.history(source).read(), SOURCES["transactions"])


def _first_ingest(spark, source_dir, name, run_at: datetime = DEFAULT_RUN_AT) -> DataFrame:
    platform, _, source = _stored_history(spark, source_dir, name, run_at=run_at)
    return history_output(platform.history(source).read(), SOURCES[name])


def bronze_risk_flags_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """First ingest of the risk-flag extract into an empty history at the run time."""
    return _first_ingest(spark, source_dir, "risk_flags")


def bronze_monthly_summaries_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """First ingest of the monthly-summary extract into an empty history at the run time."""
    return _first_ingest(spark, source_dir, "monthly_summaries")


def row_content_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    """Content fingerprint of every account row."""
    accounts = raw(spark, source_dir, "customer_accounts")
    return accounts.select("account_id", content_hash(row_hash_columns(accounts.columns)).alias("row_hash"))


def _split_last_extract(spark, source_dir):
    feed = raw(spark, source_dir, "account_snapshots")
    last = V.latest_extract_time(feed, "EXTRACTED_AT")
    earlier = feed.where(F.col("EXTRACTED_AT") < last)
    newest = feed.where(F.col("EXTRACTED_AT") == last)
    return feed, earlier, newest


def changed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change feed of the newest account extract against the history of the earlier ones."""
    from ledgerlake.operators.history import build_history

    _, earlier, newest = _split_last_extract(spark, source_dir)
    history = build_history(earlier, ACCOUNT_SNAPSHOTS)
    return V.changed_rows(history, newest, ACCOUNT_SNAPSHOTS)


def deleted_source_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts current in the history but missing from the newest extract."""
    feed = raw(spark, source_dir, "account_snapshots")
    return V.deleted_source_keys(feed, snapshot_history(spark, source_dir), "ACCOUNT_ID", "EXTRACTED_AT")


HISTORY_AS_OF_DEFAULT = datetime(2024, 12, 29, 12, 0, 0)


def history_as_of(spark: SparkSession, source_dir: str, at: datetime = HISTORY_AS_OF_DEFAULT) -> DataFrame:
    """Each account's state as the history held it at `at`."""
    return V.history_as_of(snapshot_history(spark, source_dir), ACCOUNT_SNAPSHOTS, at)


def scd2_validity_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity range of every account version."""
    return V.validity_ranges(snapshot_history(spark, source_dir), "ACCOUNT_ID", ["BALANCE", "STATUS"])


def account_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changed columns and balance movement of every account version after the first."""
    return V.change_log(snapshot_history(spark, source_dir), ACCOUNT_SNAPSHOTS)


def version_churn_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account: versions, first and last change, extracts carrying it, reverted or not."""
    feed = raw(spark, source_dir, "account_snapshots")
    return V.version_churn(snapshot_history(spark, source_dir), feed, "ACCOUNT_ID", "EXTRACTED_AT")


def account_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status changes between consecutive account versions, by old and new status."""
    return V.status_transitions(snapshot_history(spark, source_dir), "ACCOUNT_ID")


# Reference SQL (DuckDB) for the history jobs; `history` is the versioned account history.
_COLS = (
    "ACCOUNT_ID, CUSTOMER_ID, CUSTOMER_NAME, ACCOUNT_TYPE, OPEN_DATE, STATUS, CREDIT_LIMIT, "
    "BALANCE, CURRENCY, BRANCH_CODE"
)

HISTORY_LOAD_METRICS_SQL = _VERSIONS + """
SELECT 'customer_accounts' AS table_name, s.EXTRACTED_AT AS extracted_at,
  CAST(s.n AS BIGINT) AS source_rows, CAST(coalesce(v.n, 0) AS BIGINT) AS inserted_rows
FROM (SELECT EXTRACTED_AT, count(*) AS n FROM account_snapshots GROUP BY 1) s
LEFT JOIN (SELECT _ingested_at, count(*) AS n FROM history GROUP BY 1) v
  ON s.EXTRACTED_AT = v._ingested_at
"""

CHANGED_ROWS_SQL = _VERSIONS + f"""
SELECT {_COLS}, _ingested_at AS EXTRACTED_AT,
  CASE WHEN count(*) OVER (PARTITION BY ACCOUNT_ID) = 1 THEN 'new' ELSE 'changed' END AS change_kind
FROM (SELECT *, _ingested_at = (SELECT max(EXTRACTED_AT) FROM account_snapshots) AS is_last FROM history)
QUALIFY is_last
"""

DELETED_SOURCE_KEYS_SQL = _VERSIONS + """
, seen AS (SELECT ACCOUNT_ID, max(EXTRACTED_AT) AS last_seen_at FROM account_snapshots GROUP BY 1),
stamps AS (SELECT DISTINCT EXTRACTED_AT FROM account_snapshots)
SELECT s.ACCOUNT_ID, s.last_seen_at,
  CAST((SELECT count(*) FROM stamps WHERE EXTRACTED_AT > s.last_seen_at) AS BIGINT) AS missing_extracts,
  h.BALANCE AS current_balance
FROM seen s LEFT JOIN history h ON s.ACCOUNT_ID = h.ACCOUNT_ID AND h._is_current
WHERE s.last_seen_at < (SELECT max(EXTRACTED_AT) FROM account_snapshots)
"""

HISTORY_AS_OF_SQL = _VERSIONS + f"""
SELECT {_COLS}, _ingested_at AS valid_since FROM history
WHERE _ingested_at <= TIMESTAMP '2024-12-29 12:00:00'
QUALIFY row_number() OVER (PARTITION BY ACCOUNT_ID ORDER BY _ingested_at DESC) = 1
"""

SCD2_VALIDITY_RANGES_SQL = _VERSIONS + """
SELECT ACCOUNT_ID, CAST(row_number() OVER w AS INTEGER) AS version_no, _ingested_at AS valid_from,
  lead(_ingested_at) OVER w AS valid_to, lead(_ingested_at) OVER w IS NULL AS is_current,
  BALANCE, STATUS
FROM history WINDOW w AS (PARTITION BY ACCOUNT_ID ORDER BY _ingested_at)
"""

VERSION_CHURN_BY_KEY_SQL = _VERSIONS + """
, v AS (
  SELECT ACCOUNT_ID, CAST(count(*) AS BIGINT) AS versions, min(_ingested_at) AS first_ingested_at,
    max(_ingested_at) AS last_ingested_at,
    count(*) > count(DISTINCT struct_pack(CUSTOMER_ID, CUSTOMER_NAME, ACCOUNT_TYPE, OPEN_DATE,
      STATUS, CREDIT_LIMIT, BALANCE, CURRENCY, BRANCH_CODE)) AS reverted
  FROM history GROUP BY 1
), p AS (
  SELECT ACCOUNT_ID, CAST(count(DISTINCT EXTRACTED_AT) AS BIGINT) AS extracts_present
  FROM account_snapshots GROUP BY 1
)
SELECT ACCOUNT_ID, versions, first_ingested_at, last_ingested_at, extracts_present, reverted
FROM v JOIN p USING (ACCOUNT_ID)
"""

ACCOUNT_STATUS_TRANSITIONS_SQL = _VERSIONS + """
, pairs AS (
  SELECT ACCOUNT_ID, lag(STATUS) OVER w AS from_status, STATUS AS to_status,
    row_number() OVER w AS v
  FROM history WINDOW w AS (PARTITION BY ACCOUNT_ID ORDER BY _ingested_at)
)
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions,
  CAST(count(DISTINCT ACCOUNT_ID) AS BIGINT) AS accounts
FROM pairs WHERE v > 1 AND from_status IS DISTINCT FROM to_status GROUP BY 1, 2
"""
