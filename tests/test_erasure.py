"""Erased customers leave no row in any stored file and do not come back."""

from __future__ import annotations

import glob

import pytest

from ledgerlake.operators.erasure import closed_customers
from ledgerlake.plans import erasure
from ledgerlake.plans.refresh import DEFAULT_AS_OF, DEFAULT_RUN_AT, RISK_TABLE, Platform
from ledgerlake.sources.layers import LayerStore
from ledgerlake.specs import SOURCES


def test_a_stopped_erasure_is_completed_and_later_extracts_bring_nobody_back(spark, data_dir, monkeypatch):
    platform = Platform(LayerStore.fresh(spark, "test-erasure"))
    sources = {name: spark.read.parquet(f"{data_dir}/{name}.parquet") for name in SOURCES}
    platform.full_refresh(sources, DEFAULT_RUN_AT, DEFAULT_AS_OF)
    accounts = platform.silver("customer_accounts")
    former = closed_customers(accounts)
    names = {r.customer_id for r in former.collect()}
    theirs = {r.account_id for r in accounts.join(former, "customer_id", "left_semi").collect()}
    flagged = platform.silver("risk_flags").where("customer_id <> 'unknown'").join(former, "customer_id", "left_semi")
    assert len(theirs) >= len(names) > 0 and flagged.count() > 0

    erase, done = erasure._erase, []

    def stops_after_two(*args):
        if len(done) == 2:
            raise RuntimeError("stopped")
        done.append(args)
        return erase(*args)

    with monkeypatch.context() as patched:
        patched.setattr(erasure, "_erase", stops_after_two)
        with pytest.raises(RuntimeError, match="stopped"):
            erasure.erase_customers(platform, former, DEFAULT_AS_OF)
    erasure.erase_customers(platform, closed_customers(platform.silver("customer_accounts")), DEFAULT_AS_OF)

    for folder in glob.glob(f"{platform.store.root}/*/*/[0-9]*"):
        stored = spark.read.parquet(folder)
        for column, gone in (("customer_id", names), ("account_id", theirs)):
            if column in stored.columns:
                assert stored.where(stored[column].isin(sorted(gone))).isEmpty(), folder

    again = erasure.erase_customers(platform, closed_customers(platform.silver("customer_accounts")), DEFAULT_AS_OF)
    assert {r.rows_erased for r in again.collect()} == {0}
    scored = platform.gold(RISK_TABLE).count()
    platform.full_refresh(sources, DEFAULT_RUN_AT, DEFAULT_AS_OF)
    assert platform.gold(RISK_TABLE).count() == scored
    assert closed_customers(platform.silver("customer_accounts")).isEmpty()


def test_folders_of_other_runs_are_named_and_not_removed(spark):
    store = LayerStore.fresh(spark, "test-removal")
    for rows in (3, 4, 5):
        store.write(spark.range(rows), "gold", "t", mode="replace")
    other = LayerStore(spark, store.root)
    other.write(spark.range(6), "gold", "t", mode="replace")
    other.write(spark.range(7), "gold", "t", mode="replace")
    assert [folder[-2:] for folder in other.remove_replaced("gold", "t")] == ["/1", "/2", "/3"]
    assert store.remove_replaced("gold", "t") == [] and other.count("gold", "t") == 7
    assert len(glob.glob(f"{store.root}/gold/t/*")) == 1
