"""Erasure of customers from every layer, all stored versions included.

The identifiers to erase are stored first, hashed. Every later step works from that list, so a run that
was stopped anywhere is completed by the next one, and a run with nothing left to erase writes nothing
but the serving tables. Histories and clean tables are rewritten without the erased keys, the serving
tables are rebuilt, and the replaced folders that still hold erased rows are removed.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.erasure import CUSTOMER, LAYER, TABLE, erased_ids, hashed
from ledgerlake.operators.history import BATCH
from ledgerlake.plans.refresh import MONTHLY_TABLE, RISK_TABLE, Platform
from ledgerlake.specs import SOURCES

ERASURE_COLUMNS = "layer string, table_name string, rows_before bigint, rows_erased bigint, rows_left bigint"


class RowsLeftBehind(RuntimeError):
    """Folders that other runs wrote still hold rows of erased customers."""


def _list_ids(platform: Platform, customers: DataFrame) -> None:
    """Store the hashed identifiers of the customers and of all that is theirs in any version."""
    accounts = platform.silver("customer_accounts").join(customers, "customer_id", "left_semi").select("account_id")
    ids = [customers.select(F.lit(CUSTOMER).alias("kind"), hashed("customer_id").alias("id_hash"))]
    ids.append(accounts.select(F.lit("customer_accounts"), hashed("account_id")))
    for source, owners in (("risk_flags", customers), ("transactions", accounts), ("monthly_summaries", accounts)):
        versions = platform.history(source).stored()
        if versions is not None:
            theirs = versions.join(owners, owners.columns[0], "left_semi")
            ids.append(theirs.select(F.lit(source), hashed(SOURCES[source].key)).distinct())
    platform.store.write(reduce(DataFrame.unionAll, ids), LAYER, TABLE)


def _erase(platform: Platform, layer: str, source: str) -> tuple[str, str, int, int, int]:
    """Rewrite a table without erased keys; it is left alone if it holds none.

    Only keys are moved to be matched with the hashed list. The few found are then brought to the rows, which
    stay in their buckets.
    """
    store, gone = platform.store, erased_ids(platform.store, source)
    if not store.exists(layer, source):
        return layer, source, 0, 0, 0
    rows = store.scan(layer, source)
    if BATCH in rows.columns:
        raise ValueError(f"{layer}.{source} is written by a stream, whose log of arrivals keeps all rows")
    key = SOURCES[source].key
    found = rows.select(key).join(gone, hashed(key) == gone["id_hash"], "left_semi").distinct().persist()
    before, erased = rows.count(), rows.join(found, key, "left_semi").count()
    if erased:
        buckets = key if store.in_buckets(layer, source) else None
        store.write(rows.join(found, key, "left_anti"), layer, source, mode="replace", bucket_by=buckets)
    found.unpersist()
    return layer, source, before, erased, before - erased


def erase_customers(platform: Platform, customers: DataFrame, as_of: date) -> DataFrame:
    """Erase `customers` (customer_id) from all layers; one row per history and clean table.

    If replaced tables of earlier runs are still stored, everything is erased but those, and
    `RowsLeftBehind` names their folders: this library removes no files that another run wrote.
    """
    _list_ids(platform, customers)
    counts = [_erase(platform, layer, source) for layer in ("bronze", "silver") for source in SOURCES]
    platform.build_risk_features(as_of)
    platform.build_analytics_monthly()
    stored = [(layer, source) for layer in ("bronze", "silver") for source in SOURCES]
    stored += [("gold", RISK_TABLE), ("gold", MONTHLY_TABLE)]
    left = [folder for layer, table in stored for folder in platform.store.remove_replaced(layer, table)]
    if left:
        raise RowsLeftBehind(f"clear these folders to complete the erasure: {', '.join(left)}")
    return platform.spark.createDataFrame(counts, ERASURE_COLUMNS)
