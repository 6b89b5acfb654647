"""The refresh driven by arriving rows: any order, split, stop and replay gives the same tables."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans.refresh import DEFAULT_AS_OF, DEFAULT_RUN_AT, MONTHLY_TABLE, RISK_TABLE, Platform
from ledgerlake.sources.layers import LayerStore
from ledgerlake.specs import SOURCES, TRANSACTIONS
from ledgerlake.streaming import ingest
from tests.compare import normalise_rows


def rows(df):
    return normalise_rows(tuple(r) for r in df.collect())


def tables(platform):
    silver = {name: rows(platform.silver(name).drop("_processed_at")) for name in SOURCES}
    return silver | {name: rows(platform.gold(name)) for name in (RISK_TABLE, MONTHLY_TABLE)}


def test_order_split_stop_and_replay_do_not_change_the_tables(spark, data_dir, tmp_path, monkeypatch):
    sources = {name: spark.read.parquet(f"{data_dir}/{name}.parquet") for name in SOURCES}
    expected = Platform(LayerStore.fresh(spark, "test-batch"))
    expected.full_refresh(sources, DEFAULT_RUN_AT, DEFAULT_AS_OF)

    platform = Platform(LayerStore.fresh(spark, "test-arrivals"))
    for name in SOURCES:
        (tmp_path / name).mkdir()

    def arrive(name, part, number):
        part.coalesce(1).write.parquet(str(tmp_path / name / f"part={number}"))

    def run():
        streams = {name: ingest.extract_stream(spark, f"{tmp_path}/{name}/*", SOURCES[name]) for name in SOURCES}
        checkpoint = platform.store.root + "/_checkpoints/sources"
        ingest.refresh_on_arrival(platform, streams, checkpoint, DEFAULT_RUN_AT, DEFAULT_AS_OF)

    # Flags come first, the latest transactions before the earliest, and accounts in two halves.
    feed, accounts = sources["transactions"], sources["customer_accounts"]
    late = F.col("extracted_at") < "2024-05-01"
    half = F.pmod(F.hash("account_id"), F.lit(2)) == 0
    arrive("risk_flags", sources["risk_flags"], 0)
    arrive("transactions", feed.where(~late), 0)
    run()
    assert platform.silver("customer_accounts").count() == 0 and platform.silver("risk_flags").count() > 0
    arrive("customer_accounts", accounts.where(half), 0)
    arrive("transactions", feed.where(late & half), 1)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(platform, "build_analytics_monthly", stop)
        with pytest.raises(Exception, match="stopped"):
            run()
    arrive("customer_accounts", accounts.where(~half), 1)
    arrive("monthly_summaries", sources["monthly_summaries"], 0)
    arrive("transactions", feed.where(late & ~half), 2)
    run()
    assert tables(platform) == tables(expected)

    history = platform.history("transactions")
    before = platform.store.scan("bronze", "transactions").count()
    # A file sent again brings no version, and a run without new files does nothing.
    arrive("transactions", feed.where(late), 3)
    run()
    run()
    assert platform.store.scan("bronze", "transactions").count() == before
    assert history.stored().count() == expected.history("transactions").stored().count()


def test_a_late_row_rewrites_only_its_own_key(spark):
    platform = Platform(LayerStore.fresh(spark, "test-late"))
    apply = ingest.versioned_batches(platform, {"transactions": TRANSACTIONS}, lambda changed: None)

    def send(number, *sent):
        made = [(k, "A", "2024-01-01", amount, "p", "fuel", "posted", "r", datetime(2024, 1, day)) for k, amount, day in sent]
        batch = ingest.as_one_stream({"transactions": spark.createDataFrame(made, TRANSACTIONS.schema)})
        apply(batch, number)
        apply(batch, number)  # as after a restart

    send(0, ("t1", 1.0, 1), ("t2", 1.0, 1))
    send(1, ("t1", 1.0, 5), ("t2", 2.0, 5))
    # Between two equal versions a differing one turns up late: three versions where there was one.
    send(2, ("t1", 9.0, 3))
    stored = platform.store.scan("bronze", "transactions")
    assert {r.transaction_id for r in stored.where("_batch_id = 2").collect()} == {"t1"}
    versions = platform.history("transactions").stored()
    assert {(r.transaction_id, r.amount, r._ingested_at.day) for r in versions.collect()} == {
        ("t1", 1.0, 1), ("t1", 9.0, 3), ("t1", 1.0, 5), ("t2", 1.0, 1), ("t2", 2.0, 5),
    }
