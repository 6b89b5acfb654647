"""Jobs that run whole plans: the full refresh, the change-gated refresh, incremental serving
updates, multi-date scoring and the merged current-state table."""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.jobs.common import ACCOUNT_VERSIONS_SQL as _VERSIONS
from ledgerlake.jobs.common import CLEAN_TABLES_SQL, clean_sources, raw
from ledgerlake.jobs.serving import GOLD_ANALYTICS_MONTHLY_SQL, risk_features_sql
from ledgerlake.operators import fingerprint as FP
from ledgerlake.operators.erasure import closed_customers
from ledgerlake.operators.upsert import CurrentStateTable
from ledgerlake.plans import incremental
from ledgerlake.plans.erasure import erase_customers
from ledgerlake.plans.gate import ChangeGate
from ledgerlake.plans.refresh import (
    DEFAULT_AS_OF,
    DEFAULT_RUN_AT,
    RISK_TABLE,
    Platform,
    steps_frame,
)
from ledgerlake.sources.extracts import declared_schema_read, validate_sources
from ledgerlake.sources.layers import LayerStore
from ledgerlake.specs import ACCOUNT_SNAPSHOTS, SOURCES


def _sources(spark, source_dir):
    """The sources by name; a missing or retyped column in any fails before anything is written."""
    return validate_sources(spark, source_dir, SOURCES)


def _available_sources(spark, source_dir):
    """The sources by name, checked like `_sources`, but None for those without data at their path."""
    found = {}
    for name in SOURCES:
        try:
            found[name] = declared_schema_read(spark, source_dir, name)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            found[name] = None
    return found


def daily_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole scheduled job from empty layers; one row per step."""
    platform = Platform(LayerStore.fresh(spark, "refresh"))
    steps = platform.full_refresh(_sources(spark, source_dir), DEFAULT_RUN_AT, DEFAULT_AS_OF)
    return steps_frame(spark, steps)


def change_gated_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint the sources, compare with the saved state, and refresh when they changed.

    With a source missing there is nothing to compare: no rows are returned and nothing runs.
    """
    store = LayerStore.fresh(spark, "gated")
    gate = ChangeGate(Platform(store))
    sources = _available_sources(spark, source_dir)
    decision = gate.evaluate(sources)
    gate.run_if_changed(sources, decision, DEFAULT_RUN_AT, DEFAULT_AS_OF)
    return decision


def table_fingerprint(spark: SparkSession, source_dir: str, n: int = FP.DEFAULT_DEPTH) -> DataFrame:
    """Row count and top-key checksum of each source table."""
    return FP.fingerprints(_sources(spark, source_dir), n)


def _without_last_extract(transactions: DataFrame) -> DataFrame:
    last = transactions.agg(F.max("extracted_at")).scalar()
    return transactions.where(F.col("extracted_at") < last)


def _last_extract(transactions: DataFrame) -> DataFrame:
    last = transactions.agg(F.max("extracted_at")).scalar()
    return transactions.where(F.col("extracted_at") == last)


def source_change_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which sources changed since the state before the last transaction extract."""
    now = _sources(spark, source_dir)
    before = dict(now, transactions=_without_last_extract(now["transactions"]))
    return FP.compare_state(FP.fingerprints(now), FP.fingerprints(before)).select(
        "table_name", "previous_row_count", "row_count", "changed", "state_key"
    )


def incremental_gold_refresh(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Refresh without the last transaction extract, then apply it incrementally."""
    platform = Platform(LayerStore.fresh(spark, "incremental"))
    sources = _sources(spark, source_dir)
    earlier = dict(sources, transactions=_without_last_extract(sources["transactions"]))
    platform.full_refresh(earlier, DEFAULT_RUN_AT, as_of)
    incremental.apply_transaction_extract(
        platform, _last_extract(sources["transactions"]), as_of, DEFAULT_RUN_AT
    )
    return platform.gold(RISK_TABLE)


PREVIOUS_AS_OF = date(2024, 11, 30)


def risk_features_change_feed(
    spark: SparkSession, source_dir: str, previous_as_of: date = PREVIOUS_AS_OF,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Customers new, changed or removed in the risk features between two scoring dates."""
    accounts, transactions, flags, summaries = clean_sources(spark, source_dir)
    both = incremental.risk_features_at_dates(
        accounts, transactions, flags, summaries, [previous_as_of, as_of]
    )
    return incremental.risk_features_change_feed(both, previous_as_of, as_of)


BACKFILL_DATES = [
    date(2024, 7, 31), date(2024, 8, 31), date(2024, 9, 30),
    date(2024, 10, 31), date(2024, 11, 30), date(2024, 12, 31),
]


def risk_features_monthly_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk features at every month end of 2024's second half, one partition per date."""
    accounts, transactions, flags, summaries = clean_sources(spark, source_dir)
    scored = incremental.risk_features_at_dates(
        accounts, transactions, flags, summaries, BACKFILL_DATES
    )
    store = LayerStore.fresh(spark, "backfill")
    store.replace_partitions(scored, "gold", "risk_features_history", ["scoring_date"])
    # With the schema given, the partition column stays the text that it was.
    stored = store.scan("gold", "risk_features_history", schema=scored.schema)
    return stored.select(*scored.columns)


def current_state_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all account extracts into a stored current-state table."""
    table = CurrentStateTable(LayerStore.fresh(spark, "upsert"), ACCOUNT_SNAPSHOTS)
    table.merge(raw(spark, source_dir, "account_snapshots"))
    return table.read()


def customer_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erase all former customers from the layers of a full refresh; rows erased per table."""
    platform = Platform(LayerStore.fresh(spark, "erasure"))
    platform.full_refresh(_sources(spark, source_dir), DEFAULT_RUN_AT, DEFAULT_AS_OF)
    former = closed_customers(platform.silver("customer_accounts"))
    return erase_customers(platform, former, DEFAULT_AS_OF)


# Reference SQL (DuckDB) for the plan jobs.
_TX_VERSION_COUNT = """
(SELECT count(*) FROM (
  SELECT transaction_id, extracted_at, lag(c) OVER (PARTITION BY transaction_id ORDER BY extracted_at) AS p, c
  FROM (SELECT transaction_id, extracted_at, max(struct_pack(account_id, transaction_date, amount,
      transaction_type, merchant_category, status, reference_code)) AS c
    FROM transactions GROUP BY 1, 2))
 WHERE p IS NULL OR p IS DISTINCT FROM c)
"""

DAILY_FULL_REFRESH_SQL = f"""
SELECT 'bronze' AS layer, 'customer_accounts' AS table_name, CAST(count(*) AS BIGINT) AS source_rows,
  CAST(count(DISTINCT account_id) AS BIGINT) AS rows_written, CAST(NULL AS BOOLEAN) AS passed
FROM customer_accounts
UNION ALL SELECT 'bronze', 'risk_flags', count(*), count(DISTINCT flag_id), NULL FROM risk_flags
UNION ALL SELECT 'bronze', 'monthly_summaries', count(*), count(DISTINCT summary_id), NULL
FROM monthly_summaries
UNION ALL SELECT 'bronze', 'transactions', count(*), {_TX_VERSION_COUNT}, NULL FROM transactions
UNION ALL SELECT 'silver', 'customer_accounts', count(DISTINCT account_id), count(DISTINCT account_id), NULL
FROM customer_accounts
UNION ALL SELECT 'silver', 'transactions', count(DISTINCT transaction_id), count(DISTINCT transaction_id), NULL
FROM transactions
UNION ALL SELECT 'silver', 'risk_flags', count(DISTINCT flag_id), count(DISTINCT flag_id), NULL FROM risk_flags
UNION ALL SELECT 'silver', 'monthly_summaries', count(DISTINCT summary_id), count(DISTINCT summary_id), NULL
FROM monthly_summaries
UNION ALL SELECT 'gold', 'risk_features', NULL, (SELECT count(*) FROM ({risk_features_sql()})), NULL
UNION ALL SELECT 'gold', 'analytics_monthly', NULL, (SELECT count(*) FROM ({GOLD_ANALYTICS_MONTHLY_SQL})), NULL
UNION ALL SELECT 'check', 'required_fields_not_null', NULL, NULL,
  (SELECT count(*) > 0 FROM ({risk_features_sql()}))
UNION ALL SELECT 'check', 'monthly_rows_valid', NULL, NULL,
  (SELECT count(*) > 0 AND bool_and(regexp_full_match(month_year, '\\d{{4}}-\\d{{2}}'))
   FROM ({GOLD_ANALYTICS_MONTHLY_SQL}))
"""

INCREMENTAL_GOLD_REFRESH_SQL = risk_features_sql()

RISK_FEATURES_MONTHLY_BACKFILL_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({risk_features_sql(d.isoformat())})" for d in BACKFILL_DATES
)

RISK_FEATURES_CHANGE_FEED_SQL = f"""
SELECT coalesce(n.customer_id, o.customer_id) AS customer_id,
  CASE WHEN o.customer_id IS NULL THEN 'new' WHEN n.customer_id IS NULL THEN 'removed'
    ELSE 'changed' END AS change_kind,
  n.days_since_last_transaction, n.transaction_count_90d, n.total_spend_90d
FROM ({risk_features_sql('2024-11-30')}) o
FULL OUTER JOIN ({risk_features_sql('2024-12-31')}) n ON o.customer_id = n.customer_id
WHERE o.customer_id IS NULL OR n.customer_id IS NULL
  OR struct_pack(o.total_balance, o.num_accounts, o.days_since_last_transaction,
      o.transaction_count_90d, o.total_spend_90d, o.num_risk_flags, o.has_unresolved_flag,
      o.max_flag_severity, o.avg_monthly_debits, o.credit_utilisation_ratio)
    IS DISTINCT FROM struct_pack(n.total_balance, n.num_accounts, n.days_since_last_transaction,
      n.transaction_count_90d, n.total_spend_90d, n.num_risk_flags, n.has_unresolved_flag,
      n.max_flag_severity, n.avg_monthly_debits, n.credit_utilisation_ratio)
"""

CURRENT_STATE_UPSERT_SQL = _VERSIONS + """
SELECT ACCOUNT_ID AS account_id, CUSTOMER_ID AS customer_id, CUSTOMER_NAME AS customer_name,
  ACCOUNT_TYPE AS account_type, OPEN_DATE AS open_date, STATUS AS status,
  CREDIT_LIMIT AS credit_limit, BALANCE AS balance, CURRENCY AS currency,
  BRANCH_CODE AS branch_code, _ingested_at AS updated_at
FROM history WHERE _is_current
"""

CUSTOMER_ERASURE_SQL = CLEAN_TABLES_SQL + """
, former AS (
  SELECT customer_id FROM clean_accounts WHERE customer_id <> 'unknown' GROUP BY 1 HAVING bool_and(status = 'closed')
), theirs AS (
  SELECT account_id FROM clean_accounts WHERE customer_id IN (FROM former)
), sightings AS (
  SELECT transaction_id, extracted_at, max(struct_pack(account_id, transaction_date, amount,
    transaction_type, merchant_category, status, reference_code)) AS c
  FROM transactions GROUP BY 1, 2
), versions AS (
  SELECT transaction_id, c.account_id AS account_id, lag(c) OVER w IS DISTINCT FROM c AS is_new
  FROM sightings WINDOW w AS (PARTITION BY transaction_id ORDER BY extracted_at)
), keys AS (
  SELECT 'customer_accounts' AS table_name, 1 AS versions, account_id IN (FROM theirs) AS gone FROM clean_accounts
  UNION ALL SELECT 'risk_flags', 1, customer_id IN (FROM former) FROM clean_flags
  UNION ALL SELECT 'monthly_summaries', 1, account_id IN (FROM theirs) FROM clean_summaries
  UNION ALL SELECT 'transactions', count(*) FILTER (WHERE is_new), bool_or(coalesce(account_id IN (FROM theirs), false))
  FROM versions GROUP BY transaction_id
)
SELECT layer, table_name, CAST(sum(n) AS BIGINT) AS rows_before,
  CAST(sum(CASE WHEN gone THEN n ELSE 0 END) AS BIGINT) AS rows_erased,
  CAST(sum(CASE WHEN gone THEN 0 ELSE n END) AS BIGINT) AS rows_left
FROM (SELECT 'bronze' AS layer, table_name, versions AS n, gone FROM keys
  UNION ALL SELECT 'silver', table_name, 1, gone FROM keys)
GROUP BY 1, 2
"""
