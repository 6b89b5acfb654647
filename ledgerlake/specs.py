"""Declared schemas and table specs of the banking sources.

A spec names a table's key, its declared schema, which columns the cleaning rules treat as
numbers, dates or booleans, and (for feeds) which column stamps the extract a row came from.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """What the jobs need to know about one source table."""

    name: str
    ddl: str
    key: str
    numeric: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    booleans: tuple[str, ...] = ()
    extract_col: str | None = None
    source_query: str | None = None
    money: tuple[str, ...] = field(default=())

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def content_columns(self) -> list[str]:
        """Columns that make up a row's content: all but the extract stamp."""
        return [c for c in self.columns if c != self.extract_col]

    @property
    def query_name(self) -> str:
        """Name recorded as `_source_query` in the history."""
        return self.source_query or self.name


CUSTOMER_ACCOUNTS = TableSpec(
    name="customer_accounts",
    ddl=(
        "account_id string, customer_id string, customer_name string, account_type string, "
        "open_date string, status string, credit_limit double, balance double, "
        "currency string, branch_code string"
    ),
    key="account_id",
    numeric=("credit_limit", "balance"),
    dates=("open_date",),
)

TRANSACTIONS = TableSpec(
    name="transactions",
    ddl=(
        "transaction_id string, account_id string, transaction_date string, amount double, "
        "transaction_type string, merchant_category string, status string, "
        "reference_code string, extracted_at timestamp_ntz"
    ),
    key="transaction_id",
    numeric=("amount",),
    dates=("transaction_date",),
    extract_col="extracted_at",
)

RISK_FLAGS = TableSpec(
    name="risk_flags",
    ddl=(
        "flag_id string, customer_id string, flag_type string, flag_date string, "
        "severity string, resolved int, resolved_date string, notes string"
    ),
    key="flag_id",
    dates=("flag_date", "resolved_date"),
    booleans=("resolved",),
)

MONTHLY_SUMMARIES = TableSpec(
    name="monthly_summaries",
    ddl=(
        "summary_id string, account_id string, month_year string, total_credits double, "
        "total_debits double, avg_balance double, transaction_count bigint, flagged_count bigint"
    ),
    key="summary_id",
    numeric=("total_credits", "total_debits", "avg_balance", "transaction_count", "flagged_count"),
)

ACCOUNT_SNAPSHOTS = TableSpec(
    name="account_snapshots",
    ddl=(
        "ACCOUNT_ID string, CUSTOMER_ID string, CUSTOMER_NAME string, ACCOUNT_TYPE string, "
        "OPEN_DATE string, STATUS string, CREDIT_LIMIT double, BALANCE double, "
        "CURRENCY string, BRANCH_CODE string, EXTRACTED_AT timestamp_ntz"
    ),
    key="ACCOUNT_ID",
    extract_col="EXTRACTED_AT",
    source_query="customer_accounts",
)

ACCOUNT_MONTH_ENDS = TableSpec(
    name="account_month_ends",
    ddl=(
        "account_id string, customer_id string, status string, credit_limit double, "
        "balance double, extracted_at timestamp_ntz"
    ),
    key="account_id",
    numeric=("credit_limit", "balance"),
    extract_col="extracted_at",
)

# The four registered sources of the full refresh, in the order the refresh ingests them.
SOURCES: dict[str, TableSpec] = {
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "transactions": TRANSACTIONS,
    "risk_flags": RISK_FLAGS,
    "monthly_summaries": MONTHLY_SUMMARIES,
}

# Every raw table the jobs read, including the multi-extract account feed.
RAW_TABLES: dict[str, TableSpec] = {**SOURCES, "account_snapshots": ACCOUNT_SNAPSHOTS}

# Cleaning specs by the name a history records as its source query.
CLEAN_SPECS: dict[str, TableSpec] = dict(SOURCES)
