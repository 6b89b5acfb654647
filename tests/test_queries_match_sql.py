"""Every job with reference SQL returns the same rows as DuckDB running that SQL over the same
raw tables."""

import duckdb
import pytest

from ledgerlake.jobs import clean, customers, deployments, history, io, plans, point_in_time, portfolio, reports, serving, streams
from tests.compare import assert_same_rows

RAW = ["customer_accounts", "transactions", "risk_flags", "monthly_summaries", "account_snapshots", "account_month_ends"]

CASES = {
    "history_load_metrics": (history.history_load_metrics, history.HISTORY_LOAD_METRICS_SQL),
    "changed_rows": (history.changed_rows, history.CHANGED_ROWS_SQL),
    "deleted_source_keys": (history.deleted_source_keys, history.DELETED_SOURCE_KEYS_SQL),
    "history_as_of": (history.history_as_of, history.HISTORY_AS_OF_SQL),
    "scd2_validity_ranges": (history.scd2_validity_ranges, history.SCD2_VALIDITY_RANGES_SQL),
    "version_churn_by_key": (history.version_churn_by_key, history.VERSION_CHURN_BY_KEY_SQL),
    "account_status_transitions": (history.account_status_transitions, history.ACCOUNT_STATUS_TRANSITIONS_SQL),
    "normalise_column_names": (clean.normalise_column_names, clean.NORMALISE_COLUMN_NAMES_SQL),
    "dedup_latest_by_key": (clean.dedup_latest_by_key, clean.DEDUP_LATEST_BY_KEY_SQL),
    "exact_duplicate_rows": (reports.exact_duplicate_rows, reports.EXACT_DUPLICATE_ROWS_SQL),
    "duplicate_key_conflicts": (reports.duplicate_key_conflicts, reports.DUPLICATE_KEY_CONFLICTS_SQL),
    "customer_name_conflicts": (reports.customer_name_conflicts, reports.CUSTOMER_NAME_CONFLICTS_SQL),
    "gold_risk_features": (serving.gold_risk_features, serving.GOLD_RISK_FEATURES_SQL),
    "gold_analytics_monthly": (serving.gold_analytics_monthly, serving.GOLD_ANALYTICS_MONTHLY_SQL),
    "customer_account_rollup": (serving.customer_account_rollup, serving.CUSTOMER_ACCOUNT_ROLLUP_SQL),
    "customer_transaction_activity": (serving.customer_transaction_activity, serving.CUSTOMER_TRANSACTION_ACTIVITY_SQL),
    "customer_flag_rollup": (serving.customer_flag_rollup, serving.CUSTOMER_FLAG_ROLLUP_SQL),
    "monthly_transaction_volume": (serving.monthly_transaction_volume, serving.MONTHLY_TRANSACTION_VOLUME_SQL),
    "monthly_portfolio_utilisation": (serving.monthly_portfolio_utilisation, serving.MONTHLY_PORTFOLIO_UTILISATION_SQL),
    "monthly_flagged_customers": (serving.monthly_flagged_customers, serving.MONTHLY_FLAGGED_CUSTOMERS_SQL),
    "month_spine": (serving.month_spine, serving.MONTH_SPINE_SQL),
    "orphan_references": (reports.orphan_references, reports.ORPHAN_REFERENCES_SQL),
    "summary_transaction_reconciliation": (reports.summary_transaction_reconciliation, reports.SUMMARY_TRANSACTION_RECONCILIATION_SQL),
    "account_daily_net_flow": (reports.account_daily_net_flow, reports.ACCOUNT_DAILY_NET_FLOW_SQL),
    "running_account_flow": (reports.running_account_flow, reports.RUNNING_ACCOUNT_FLOW_SQL),
    "monthly_currency_volume": (reports.monthly_currency_volume, reports.MONTHLY_CURRENCY_VOLUME_SQL),
    "late_arrivals_report": (reports.late_arrivals_report, reports.LATE_ARRIVALS_REPORT_SQL),
    "future_dated_transactions": (reports.future_dated_transactions, reports.FUTURE_DATED_TRANSACTIONS_SQL),
    "dormant_active_accounts": (reports.dormant_active_accounts, reports.DORMANT_ACTIVE_ACCOUNTS_SQL),
    "flag_resolution_time_by_type": (reports.flag_resolution_time_by_type, reports.FLAG_RESOLUTION_TIME_BY_TYPE_SQL),
    "open_flag_aging": (reports.open_flag_aging, reports.OPEN_FLAG_AGING_SQL),
    "branch_portfolio_summary": (reports.branch_portfolio_summary, reports.BRANCH_PORTFOLIO_SUMMARY_SQL),
    "account_type_monthly_rollup": (reports.account_type_monthly_rollup, reports.ACCOUNT_TYPE_MONTHLY_ROLLUP_SQL),
    "customer_monthly_spend": (reports.customer_monthly_spend, reports.CUSTOMER_MONTHLY_SPEND_SQL),
    "approx_heavy_hitter_accounts": (reports.approx_heavy_hitter_accounts, reports.APPROX_HEAVY_HITTER_ACCOUNTS_SQL),
    "published_volume_revisions": (reports.published_volume_revisions, reports.PUBLISHED_VOLUME_REVISIONS_SQL),
    "customer_profiles": (customers.customer_profiles, customers.CUSTOMER_PROFILES_SQL),
    "linked_customer_exposure": (customers.linked_customer_exposure, customers.LINKED_CUSTOMER_EXPOSURE_SQL),
    "source_extract_by_name": (io.source_extract_by_name, io.SOURCE_EXTRACT_BY_NAME_SQL),
    "parameterised_transaction_read": (io.parameterised_transaction_read, io.PARAMETERISED_TRANSACTION_READ_SQL),
    "layer_table_scan": (io.layer_table_scan, io.LAYER_TABLE_SCAN_SQL),
    "layer_table_write": (io.layer_table_write, io.LAYER_TABLE_WRITE_SQL),
    "declared_schema_read": (io.declared_schema_read, io.DECLARED_SCHEMA_READ_SQL),
    "daily_full_refresh": (plans.daily_full_refresh, plans.DAILY_FULL_REFRESH_SQL),
    "incremental_gold_refresh": (plans.incremental_gold_refresh, plans.INCREMENTAL_GOLD_REFRESH_SQL),
    "risk_features_monthly_backfill": (plans.risk_features_monthly_backfill, plans.RISK_FEATURES_MONTHLY_BACKFILL_SQL),
    "risk_features_change_feed": (plans.risk_features_change_feed, plans.RISK_FEATURES_CHANGE_FEED_SQL),
    "current_state_upsert": (plans.current_state_upsert, plans.CURRENT_STATE_UPSERT_SQL),
    "portfolio_balance_bridge": (portfolio.portfolio_balance_bridge, portfolio.PORTFOLIO_BALANCE_BRIDGE_SQL),
    "customer_features_point_in_time": (point_in_time.customer_features_point_in_time, point_in_time.CUSTOMER_FEATURES_POINT_IN_TIME_SQL),
    "risk_feature_drift": (point_in_time.risk_feature_drift, point_in_time.RISK_FEATURE_DRIFT_SQL),
    "stream_balance_alerts": (streams.stream_balance_alerts, streams.STREAM_BALANCE_ALERTS_SQL),
    "serving_tables_audit": (deployments.serving_tables_audit, deployments.SERVING_TABLES_AUDIT_SQL),
    "multi_client_refresh": (deployments.multi_client_refresh, deployments.MULTI_CLIENT_REFRESH_SQL),
    "customer_erasure": (plans.customer_erasure, plans.CUSTOMER_ERASURE_SQL),
    "arrival_driven_refresh": (streams.arrival_driven_refresh, streams.ARRIVAL_DRIVEN_REFRESH_SQL),
    "stream_daily_spend_windows": (streams.stream_daily_spend_windows, streams.STREAM_DAILY_SPEND_WINDOWS_SQL),
}


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for name in RAW:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, duck, data_dir, name):
    job, sql = CASES[name]
    expected = duck.execute(sql).fetchall()
    actual = [tuple(r) for r in job(spark, data_dir).collect()]
    assert_same_rows(actual, expected)
