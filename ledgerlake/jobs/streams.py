"""Streaming jobs: each reads a source table as a stream of arriving files, runs to the end of
the available input (`availableNow`) with its checkpoint in a fresh run folder, and returns what
the stream produced."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.jobs.common import sql_date as _sql_date
from ledgerlake.jobs.common import sql_money, sql_number
from ledgerlake.jobs.serving import GOLD_ANALYTICS_MONTHLY_SQL
from ledgerlake.plans.refresh import DEFAULT_AS_OF, DEFAULT_RUN_AT, MONTHLY_TABLE, Platform
from ledgerlake.sources.extracts import validate_sources
from ledgerlake.sources.layers import LayerStore
from ledgerlake.specs import ACCOUNT_SNAPSHOTS, SOURCES, TRANSACTIONS
from ledgerlake.operators.history import history_output
from ledgerlake.streaming import balances, ingest, windows


# From here on the transactions say how balances move.
BALANCES_START = datetime(2023, 7, 1)


def stream_path(source_dir: str, name: str) -> str:
    """A glob naming one table's file (or folder of files) for the file stream source."""
    return f"{source_dir.rstrip('/')}/{{{name}.parquet}}"


def stream_snapshot_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account extracts versioned into history as they arrive; returns the history."""
    platform = Platform(LayerStore.fresh(spark, "snapshot-stream"))
    stream = ingest.extract_stream(spark, stream_path(source_dir, "account_snapshots"), ACCOUNT_SNAPSHOTS)
    ingest.ingest_snapshots_stream(
        platform, stream, platform.store.root + "/_checkpoints/snapshots", DEFAULT_RUN_AT, DEFAULT_AS_OF
    )
    history = platform.history("customer_accounts", ACCOUNT_SNAPSHOTS).read()
    return history_output(history, ACCOUNT_SNAPSHOTS)


def stream_transaction_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transaction feed versioned as a stream; returns the clean current state."""
    platform = Platform(LayerStore.fresh(spark, "transaction-stream"))
    stream = ingest.extract_stream(spark, stream_path(source_dir, "transactions"), TRANSACTIONS)
    ingest.ingest_transactions_stream(
        platform, stream, platform.store.root + "/_checkpoints/transactions", DEFAULT_RUN_AT
    )
    return platform.silver("transactions")


def arrival_driven_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole refresh driven by arriving rows of all four sources; returns the monthly table."""
    # A missing or retyped column in any source fails before anything is written.
    sources = validate_sources(spark, source_dir, SOURCES)
    platform = Platform(LayerStore.fresh(spark, "arrival-stream"))
    streams = {name: ingest.extract_stream(spark, stream_path(source_dir, name), SOURCES[name]) for name in sources}
    ingest.refresh_on_arrival(
        platform, streams, platform.store.root + "/_checkpoints/sources", DEFAULT_RUN_AT, DEFAULT_AS_OF
    )
    return platform.gold(MONTHLY_TABLE)


def _run(spark: SparkSession, source_dir: str, table) -> DataFrame:
    """Stream the transaction feed into `table`; returns its rows."""
    feed = ingest.extract_stream(spark, stream_path(source_dir, "transactions"), TRANSACTIONS)
    ingest.run_batches(feed, table.tables.store.root + "/_checkpoints/feed", table.apply)
    return table.read()


def stream_dedup_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each transaction emitted once from the feed stream within the horizon."""
    return _run(spark, source_dir, windows.DeduplicatedFeed(LayerStore.fresh(spark, "dedup-stream")))


def _daily(spark: SparkSession, source_dir: str) -> DataFrame:
    feed = windows.DeduplicatedFeed(LayerStore.fresh(spark, "window-stream"))
    return _run(spark, source_dir, windows.DailyWindows(feed))


def stream_daily_spend_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily spend per account and booking day from the de-duplicated stream."""
    return _daily(spark, source_dir)


def stream_sliding_weekly_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-day spend per account, sliding by one day."""
    return windows.sliding_weekly(_daily(spark, source_dir))


def stream_activity_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity sessions per account: booking runs split by gaps of more than three days."""
    return windows.activity_sessions(_daily(spark, source_dir))


def stream_balance_alerts(spark: SparkSession, source_dir: str, start: datetime = BALANCES_START) -> DataFrame:
    """Transactions that take an account over its credit limit, from the de-duplicated stream."""
    feed = windows.DeduplicatedFeed(LayerStore.fresh(spark, "balance-stream"))
    extracts = spark.read.parquet(f"{source_dir.rstrip('/')}/account_month_ends.parquet")
    return _run(spark, source_dir, balances.BalanceAlerts(feed, extracts, start))


# Reference SQL (DuckDB) of the streams' final results over the raw feed.

ARRIVAL_DRIVEN_REFRESH_SQL = GOLD_ANALYTICS_MONTHLY_SQL

_DEDUP_CTE = """
WITH reduced AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id, extracted_at ORDER BY
      account_id DESC NULLS LAST, transaction_date DESC NULLS LAST, amount DESC NULLS LAST,
      transaction_type DESC NULLS LAST, merchant_category DESC NULLS LAST,
      status DESC NULLS LAST, reference_code DESC NULLS LAST) AS rn
    FROM transactions) WHERE rn = 1
), dedup AS (
  SELECT * EXCLUDE (prev) FROM (
    SELECT *, lag(extracted_at) OVER (PARTITION BY transaction_id ORDER BY extracted_at) AS prev
    FROM reduced)
  WHERE prev IS NULL OR extracted_at - prev > INTERVAL 60 DAY
)
"""

STREAM_DEDUP_TRANSACTIONS_SQL = _DEDUP_CTE + "SELECT * FROM dedup"

_DAILY_CTE = _DEDUP_CTE + f"""
, counted AS (
  SELECT account_id, {_sql_date('transaction_date')} AS day,
    CASE WHEN amount IS NULL OR isnan(amount) THEN 0.0 ELSE amount END AS amount
  FROM dedup
  WHERE {_sql_date('transaction_date')} IS NOT NULL
    AND extracted_at < CAST({_sql_date('transaction_date')} AS TIMESTAMP) + INTERVAL 6 DAY
), daily AS (
  SELECT account_id, day AS window_start, CAST(count(*) AS BIGINT) AS tx_count,
    CAST(sum(CASE WHEN amount < 0 THEN CAST(-amount AS DECIMAL(20,2)) ELSE 0 END) AS DOUBLE) AS spend,
    CAST(sum(CAST(amount AS DECIMAL(20,2))) AS DOUBLE) AS net
  FROM counted GROUP BY 1, 2
)
"""

STREAM_DAILY_SPEND_WINDOWS_SQL = _DAILY_CTE + "SELECT * FROM daily"

STREAM_SLIDING_WEEKLY_SPEND_SQL = _DAILY_CTE + """
SELECT account_id, CAST(s AS DATE) AS window_start, CAST(s AS DATE) + 7 AS window_end,
  CAST(sum(tx_count) AS BIGINT) AS tx_count, sum(spend) AS spend
FROM (SELECT *, unnest(generate_series(CAST(window_start AS TIMESTAMP) - INTERVAL 6 DAY,
  CAST(window_start AS TIMESTAMP), INTERVAL 1 DAY)) AS s FROM daily)
GROUP BY account_id, s
"""

STREAM_ACTIVITY_SESSIONS_SQL = _DAILY_CTE + """
, marked AS (
  SELECT *, CASE WHEN window_start - lag(window_start) OVER (PARTITION BY account_id
    ORDER BY window_start) <= 3 THEN 0 ELSE 1 END AS new_session
  FROM daily
), numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY account_id ORDER BY window_start) AS session
  FROM marked
)
SELECT account_id, min(window_start) AS session_start, max(window_start) AS session_last,
  CAST(count(*) AS BIGINT) AS active_days, CAST(sum(tx_count) AS BIGINT) AS tx_count,
  sum(spend) AS spend
FROM numbered GROUP BY account_id, session
"""

STREAM_BALANCE_ALERTS_SQL = _DEDUP_CTE + f"""
, states AS (
  SELECT account_id, extracted_at AS taken_at, {sql_money(sql_number('credit_limit'))} AS credit_limit,
    {sql_money(sql_number('balance'))} AS balance
  FROM (SELECT *, row_number() OVER (PARTITION BY account_id, extracted_at ORDER BY customer_id DESC NULLS LAST,
      status DESC NULLS LAST, credit_limit DESC NULLS LAST, balance DESC NULLS LAST) AS rn FROM account_month_ends)
  WHERE rn = 1
), opening AS (
  SELECT account_id, arg_max(balance, taken_at) AS opening FROM states WHERE taken_at < TIMESTAMP '2023-07-01' GROUP BY 1
), running AS (
  SELECT transaction_id, account_id, extracted_at, coalesce(opening, 0) - sum({sql_money(sql_number('amount'))})
      OVER (PARTITION BY account_id ORDER BY extracted_at, transaction_id) AS balance
  FROM dedup LEFT JOIN opening USING (account_id)
), limited AS (
  SELECT r.*, s.credit_limit, coalesce(r.balance > s.credit_limit, false) AS is_over
  FROM running r ASOF LEFT JOIN states s ON r.account_id = s.account_id AND r.extracted_at > s.taken_at
), marked AS (
  SELECT *, lag(is_over, 1, false) OVER (PARTITION BY account_id ORDER BY extracted_at, transaction_id) AS was_over
  FROM limited
)
SELECT transaction_id, account_id, extracted_at, CAST(balance AS DOUBLE) AS balance,
  CAST(credit_limit AS DOUBLE) AS credit_limit
FROM marked WHERE is_over AND NOT was_over
"""
