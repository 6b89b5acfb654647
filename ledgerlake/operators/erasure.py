"""Which rows belong to erased customers.

An erased customer leaves a list of hashed identifiers: of the customer, of their accounts, and of every
transaction, flag and summary that was theirs. It holds nothing else, and lets later extracts of the same
sources be read without bringing the customer back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.layers import LayerStore
from ledgerlake.specs import SOURCES

LAYER, TABLE = "erasure", "erased_ids"
CUSTOMER = "customer"
# Columns of each source, besides its key, that lead to an erased customer or account.
OWNERS = {
    "customer_accounts": ("customer_id", CUSTOMER),
    "risk_flags": ("customer_id", CUSTOMER),
    "transactions": ("account_id", "customer_accounts"),
    "monthly_summaries": ("account_id", "customer_accounts"),
}


def hashed(identifier: str | Column) -> Column:
    return F.sha2(identifier, 256)


def erased_ids(store: LayerStore, kind: str) -> DataFrame:
    """The hashed identifiers of one kind: a source's name for its keys, or `customer`."""
    return store.scan(LAYER, TABLE).where(F.col("kind") == kind).select("id_hash")


def without_erased(store: LayerStore, source: str, rows: DataFrame) -> DataFrame:
    """The rows of an extract that neither are nor belong to anything erased."""
    if source not in OWNERS or not store.exists(LAYER, TABLE):
        return rows
    columns = {c.lower(): c for c in rows.columns}
    owner, kind = OWNERS[source]
    for column, of_kind in ((SOURCES[source].key, source), (owner, kind)):
        gone = erased_ids(store, of_kind)
        rows = rows.join(gone, hashed(columns[column]) == gone["id_hash"], "left_anti")
    return rows


def closed_customers(accounts: DataFrame) -> DataFrame:
    """Customers of the clean accounts table whose accounts all have the status `closed`."""
    closed = F.bool_and(F.col("status") == "closed")
    known = accounts.where("customer_id <> 'unknown'")
    return known.groupBy("customer_id").agg(closed.alias("closed")).where("closed").select("customer_id")
