"""Jobs over the month-end extracts of the account source."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.jobs.common import clean_source, raw, sql_money
from ledgerlake.operators import portfolio

FIRST_MONTH, LAST_MONTH = date(2023, 7, 1), date(2024, 12, 1)


def portfolio_balance_bridge(
    spark: SparkSession, source_dir: str, first: date = FIRST_MONTH, last: date = LAST_MONTH
) -> DataFrame:
    """What moved the portfolio balance in each month, by currency."""
    return portfolio.portfolio_balance_bridge(
        raw(spark, source_dir, "account_month_ends"),
        clean_source(spark, source_dir, "customer_accounts"),
        first,
        last,
    )


# Reference SQL (DuckDB): every account's state is looked up at every month end.
PORTFOLIO_BALANCE_BRIDGE_SQL = f"""
WITH months AS (
  SELECT CAST(m AS DATE) AS month
  FROM generate_series(TIMESTAMP '2023-06-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(m)
),
ranked AS (
  SELECT month, account_id, balance, row_number() OVER (PARTITION BY month, account_id
    ORDER BY extracted_at DESC, customer_id DESC NULLS LAST, status DESC NULLS LAST,
      credit_limit DESC NULLS LAST, balance DESC NULLS LAST) AS rn
  FROM months JOIN account_month_ends ON extracted_at < month + INTERVAL 1 MONTH
),
states AS (
  SELECT month, account_id, coalesce({sql_money('balance')}, 0) AS balance FROM ranked WHERE rn = 1
),
moves AS (
  SELECT n.month, coalesce(c.currency, 'unknown') AS currency, n.balance, o.balance AS opening
  FROM states n
  LEFT JOIN states o ON o.account_id = n.account_id AND o.month = n.month - INTERVAL 1 MONTH
  LEFT JOIN customer_accounts c ON c.account_id = n.account_id
  WHERE n.month >= DATE '2023-07-01'
)
SELECT strftime(month, '%Y-%m') AS month_year, currency,
  CAST(coalesce(sum(opening), 0) AS DOUBLE) AS opening_balance,
  count(*) FILTER (WHERE opening IS NULL) AS new_accounts,
  CAST(coalesce(sum(balance) FILTER (WHERE opening IS NULL), 0) AS DOUBLE) AS new_account_balance,
  CAST(coalesce(sum(balance - opening), 0) AS DOUBLE) AS existing_change,
  CAST(sum(balance) AS DOUBLE) AS closing_balance, count(*) AS closing_accounts
FROM moves GROUP BY 1, 2
"""
