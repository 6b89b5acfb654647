"""Jobs that show customers as a whole: profiles for look-ups, and groups linked by their accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.jobs.common import CLEAN_TABLES_SQL, clean_source, raw, sql_money
from ledgerlake.operators.linked_customers import account_owners_ever, linked_customers, linked_exposure
from ledgerlake.operators.profiles import customer_profiles as profiles
from ledgerlake.sources.layers import LayerStore


def customer_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the stored profiles table and return it."""
    tables = (clean_source(spark, source_dir, name) for name in ("customer_accounts", "transactions", "risk_flags"))
    store = LayerStore.fresh(spark, "profiles")
    built = profiles(*tables)
    store.write(built, "gold", "customer_profiles", mode="replace")
    return store.scan("gold", "customer_profiles", schema=built.schema)


def linked_customer_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store who belongs to which group of linked customers, and return each group's exposure."""
    owners = account_owners_ever(
        raw(spark, source_dir, "account_month_ends"), raw(spark, source_dir, "customer_accounts")
    )
    found = linked_customers(owners)
    store = LayerStore.fresh(spark, "linked-customers")
    store.write(found, "gold", "linked_customers", mode="replace")
    return linked_exposure(
        store.scan("gold", "linked_customers", schema=found.schema),
        clean_source(spark, source_dir, "customer_accounts"),
        clean_source(spark, source_dir, "risk_flags"),
    )


# Reference SQL (DuckDB).
CUSTOMER_PROFILES_SQL = f"""
{CLEAN_TABLES_SQL},
owned AS (SELECT * FROM clean_accounts WHERE customer_id <> 'unknown'),
ranked AS (
  SELECT o.customer_id, t.*, row_number() OVER (PARTITION BY o.customer_id
    ORDER BY t.transaction_date DESC NULLS LAST, t.transaction_id) AS rn
  FROM clean_transactions t JOIN owned o ON o.account_id = t.account_id
)
SELECT customer_id,
  list(row(account_id, customer_name, account_type, open_date, status, credit_limit, balance, currency,
    branch_code) ORDER BY account_id),
  coalesce((SELECT list(row(transaction_id, account_id, transaction_date, amount, transaction_type,
    merchant_category, status) ORDER BY rn) FROM ranked r WHERE r.customer_id = o.customer_id AND rn <= 10), []),
  coalesce((SELECT list(row(flag_id, flag_type, flag_date, severity) ORDER BY flag_date DESC NULLS LAST, flag_id)
    FROM clean_flags f WHERE f.customer_id = o.customer_id AND NOT resolved), [])
FROM owned o GROUP BY customer_id
"""

LINKED_CUSTOMER_EXPOSURE_SQL = f"""
WITH RECURSIVE {CLEAN_TABLES_SQL.strip().removeprefix('WITH')},
owners AS (
  SELECT account_id, customer_id FROM account_month_ends WHERE customer_id <> 'unknown'
  UNION SELECT account_id, customer_id FROM customer_accounts WHERE customer_id <> 'unknown'
),
links AS (
  SELECT DISTINCT a.customer_id AS a, b.customer_id AS b
  FROM owners a JOIN owners b ON a.account_id = b.account_id AND a.customer_id <> b.customer_id
),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
members AS (SELECT a AS customer_id, least(a, min(b)) AS group_id FROM reached GROUP BY a),
held AS (
  SELECT group_id, count(*) AS n, sum({sql_money('balance')}) AS balance, sum({sql_money('credit_limit')}) AS credit
  FROM members JOIN clean_accounts USING (customer_id) GROUP BY 1
),
flagged AS (
  SELECT group_id, count(*) AS n, bool_or(NOT resolved) AS unresolved,
    max(CASE severity WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 WHEN 'critical' THEN 4 ELSE 0 END) AS worst
  FROM members JOIN clean_flags USING (customer_id) GROUP BY 1
)
SELECT m.group_id, m.customers, coalesce(h.n, 0), coalesce(CAST(h.balance AS DOUBLE), 0), coalesce(CAST(h.credit AS DOUBLE), 0),
  CASE WHEN coalesce(h.credit, 0) = 0 THEN 0 ELSE CAST(h.balance AS DOUBLE) / CAST(h.credit AS DOUBLE) END,
  coalesce(f.n, 0), coalesce(f.unresolved, false), coalesce(f.worst, 0)
FROM (SELECT group_id, count(*) AS customers FROM members GROUP BY 1) m
LEFT JOIN held h USING (group_id) LEFT JOIN flagged f USING (group_id)
"""
