"""Large tables are stored in buckets by key, so that grouping and joining them by key moves no row."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest

from ledgerlake.operators import history
from ledgerlake.plans.erasure import erase_customers
from ledgerlake.plans.refresh import Platform
from ledgerlake.sources.layers import LayerStore
from ledgerlake.specs import CUSTOMER_ACCOUNTS, TRANSACTIONS

FIRST, SECOND = datetime(2025, 1, 1), datetime(2025, 1, 2)


@pytest.fixture
def platform(spark, monkeypatch):
    """An empty platform to which every table is large."""
    monkeypatch.setattr(history, "MANY_ROWS", 1)
    for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"):
        spark.conf.set(name, "-1")
    yield Platform(LayerStore.fresh(spark, "test-buckets"))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def _accounts(spark, balances):
    rows = [(a, f"C{a[1]}", "n", "t", "2024-01-01", "active", 1.0, b, "EUR", "B") for a, b in balances.items()]
    return spark.createDataFrame(rows, CUSTOMER_ACCOUNTS.schema)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_versions_are_found_without_moving_rows(spark, platform):
    platform.ingest("customer_accounts", _accounts(spark, {"A1": 1.0, "A2": 2.0, "A3": 3.0}), FIRST)
    platform.ingest("customer_accounts", _accounts(spark, {"A1": 1.0, "A2": 5.0, "A4": 4.0}), SECOND)
    accounts = platform.history("customer_accounts")
    assert "Exchange" not in _plan(accounts.current())
    assert platform.clean("customer_accounts", SECOND).rows_written == 4
    clean = platform.silver("customer_accounts")
    assert "Exchange" not in _plan(clean.groupBy("account_id").count())
    assert {r.account_id: r.balance for r in clean.collect()} == {"A1": 1.0, "A2": 5.0, "A3": 3.0, "A4": 4.0}
    assert accounts.stored().count() == 5


def test_rows_appended_without_buckets_are_read_with_the_others(spark, platform):
    platform.ingest("customer_accounts", _accounts(spark, {"A1": 1.0}), FIRST)
    stored = platform.store.scan("bronze", "customer_accounts")
    more = spark.createDataFrame(stored.collect(), stored.schema)
    platform.store.write(more, "bronze", "customer_accounts")
    assert not platform.store.in_buckets("bronze", "customer_accounts")
    assert platform.store.count("bronze", "customer_accounts") == 2


def test_erasure_leaves_remaining_rows_in_their_buckets(spark, platform, monkeypatch):
    platform.ingest("customer_accounts", _accounts(spark, {"A1": 1.0, "A2": 2.0}), FIRST)
    feed = [
        ("T1", "A1", FIRST), ("T1", "A2", SECOND),  # moved from an erased customer's account
        ("T2", "A2", FIRST), ("T3", "A1", FIRST), ("T4", None, FIRST),
    ]
    rows = [(t, a, "2024-12-01", -1.0, "payment", "fuel", "posted", "R", at) for t, a, at in feed]
    platform.ingest("transactions", spark.createDataFrame(rows, TRANSACTIONS.schema))
    for source in ("customer_accounts", "transactions"):
        platform.clean(source, SECOND)

    plans, write = {}, LayerStore.write

    def noted(store, df, layer, table, *args, **kwargs):
        plans[layer, table] = _plan(df)
        return write(store, df, layer, table, *args, **kwargs)

    monkeypatch.setattr(LayerStore, "write", noted)
    counts = erase_customers(platform, spark.createDataFrame([("C1",)], "customer_id string"), date(2024, 12, 31))
    erased = {(r.layer, r.table_name): (r.rows_before, r.rows_erased, r.rows_left) for r in counts.collect()}
    assert erased["bronze", "transactions"] == (5, 3, 2)
    assert erased["silver", "transactions"] == (4, 2, 2)
    assert erased["silver", "customer_accounts"] == (2, 1, 1)
    for layer in ("bronze", "silver"):
        remaining = platform.store.scan(layer, "transactions")
        assert {r.transaction_id for r in remaining.collect()} == {"T2", "T4"}
        assert platform.store.in_buckets(layer, "transactions")
        # The first branch of the join holds the whole rows, the second the keys found.
        join = plans[layer, "transactions"].partition("InMemoryTableScan")[0]
        whole_rows = re.findall(r"^ *:.*$", join, re.M)
        assert any("Bucketed: true" in line for line in whole_rows)
        assert not any("Exchange" in line for line in whole_rows)
