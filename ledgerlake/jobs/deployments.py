"""Jobs on whole deployments: an audit of the serving tables, and several clients in one run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.jobs.serving import GOLD_ANALYTICS_MONTHLY_SQL, GOLD_RISK_FEATURES_SQL
from ledgerlake.plans.audit import audit_serving_tables
from ledgerlake.plans.clients import Client, refresh_clients, risk_features_of_clients
from ledgerlake.plans.refresh import DEFAULT_AS_OF, DEFAULT_RUN_AT, RISK_TABLE, Platform
from ledgerlake.sources.extracts import declared_schema_read, validate_sources
from ledgerlake.sources.layers import LayerStore
from ledgerlake.specs import SOURCES


def serving_tables_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh everything, then count the rows of both serving tables that break each rule."""
    platform = Platform(LayerStore.fresh(spark, "audit"))
    platform.full_refresh(validate_sources(spark, source_dir, SOURCES), DEFAULT_RUN_AT, DEFAULT_AS_OF)
    return audit_serving_tables(platform)


# One client with everything, and one with accounts and transactions for its risk features only.
CLIENTS = (
    Client("client_a"),
    Client("client_b", sources=("customer_accounts", "transactions"), serving_tables=(RISK_TABLE,)),
)


def multi_client_refresh(spark: SparkSession, source_dir: str, clients: Sequence[Client] = CLIENTS) -> DataFrame:
    """Refresh all clients from the same folder of sources; returns their risk features."""
    store = LayerStore.fresh(spark, "clients")
    refresh_clients(
        store, clients, lambda client, name: declared_schema_read(spark, source_dir, name), DEFAULT_RUN_AT, DEFAULT_AS_OF
    )
    return risk_features_of_clients(store, clients)


# Reference SQL (DuckDB). A rule is a column, the rule's name and the condition that breaks it.
_RISK_RULES = [
    ("customer_id", "unique", "count(*) OVER (PARTITION BY customer_id) > 1"),
    ("customer_id", "valid", "customer_id IS NULL OR customer_id = 'unknown'"),
    ("total_balance", "range", "total_balance IS NULL OR isnan(total_balance)"),
    ("num_accounts", "range", "coalesce(num_accounts < 1, true)"),
    ("days_since_last_transaction", "range", "coalesce(days_since_last_transaction < 0, true)"),
    ("transaction_count_90d", "range", "coalesce(transaction_count_90d < 0, true)"),
    ("total_spend_90d", "range", "coalesce(total_spend_90d < 0 OR isnan(total_spend_90d), true)"),
    ("num_risk_flags", "range", "coalesce(num_risk_flags < 0, true)"),
    ("max_flag_severity", "range", "coalesce(max_flag_severity NOT BETWEEN 0 AND 4, true)"),
    ("avg_monthly_debits", "range", "coalesce(avg_monthly_debits < 0 OR isnan(avg_monthly_debits), true)"),
    ("credit_utilisation_ratio", "range", "coalesce(credit_utilisation_ratio NOT BETWEEN 0 AND 1, true)"),
]
_MONTHLY_RULES = [
    ("month_year", "unique", "count(*) OVER (PARTITION BY month_year) > 1"),
    ("month_year", "valid", r"coalesce(NOT regexp_full_match(month_year, '\d{4}-(0[1-9]|1[0-2])'), true)"),
    *[
        (column, "range", f"coalesce({column} < 0 OR isnan(CAST({column} AS DOUBLE)), true)")
        for column in (
            "total_active_accounts", "new_accounts_opened", "total_transaction_volume", "avg_transaction_value",
            "total_credits", "total_debits", "flagged_customers_count",
        )
    ],
    ("avg_credit_utilisation", "range", "coalesce(avg_credit_utilisation NOT BETWEEN 0 AND 1, true)"),
]


def _audit_sql(name: str, table: str, rules: list[tuple[str, str, str]]) -> str:
    tried = ", ".join(f"{{'c': '{c}', 'r': '{r}', 'broken': {broken}}}" for c, r, broken in rules)
    return f"""
SELECT '{name}' AS table_name, x.c AS column_name, x.r AS rule, count(*) AS rows_checked,
  count(*) FILTER (WHERE x.broken) AS failing_rows, count(*) FILTER (WHERE x.broken) = 0 AS passed
FROM (SELECT unnest([{tried}]) AS x FROM ({table})) GROUP BY ALL
"""


SERVING_TABLES_AUDIT_SQL = f"""
{_audit_sql('risk_features', GOLD_RISK_FEATURES_SQL, _RISK_RULES)}
UNION ALL {_audit_sql('analytics_monthly', GOLD_ANALYTICS_MONTHLY_SQL, _MONTHLY_RULES)}
"""

_WITHOUT_FLAGS_AND_SUMMARIES = GOLD_RISK_FEATURES_SQL.replace(
    "FROM risk_flags", "FROM (SELECT * FROM risk_flags WHERE false)"
).replace("FROM monthly_summaries", "FROM (SELECT * FROM monthly_summaries WHERE false)")

MULTI_CLIENT_REFRESH_SQL = f"""
SELECT 'client_a' AS client_id, * FROM ({GOLD_RISK_FEATURES_SQL})
UNION ALL SELECT 'client_b', * FROM ({_WITHOUT_FLAGS_AND_SUMMARIES})
"""
