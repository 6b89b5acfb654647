from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.history import VersionedHistory, build_history, current_versions
from ledgerlake.sources.extracts import SchemaMismatch
from ledgerlake.sources.layers import LayerStore
from ledgerlake.specs import ACCOUNT_SNAPSHOTS, CUSTOMER_ACCOUNTS

ACCOUNTS = CUSTOMER_ACCOUNTS.ddl


def _accounts(spark, rows):
    full = [(a, c, "n", "current", "2024-01-01", "active", lim, bal, "GBP", "BR001") for a, c, lim, bal in rows]
    return spark.createDataFrame(full, ACCOUNTS)


def test_history_keeps_vanished_keys_and_ignores_replayed_extracts(spark):
    history = VersionedHistory(LayerStore.fresh(spark, "test-history"), CUSTOMER_ACCOUNTS)
    monday, tuesday, friday = datetime(2024, 6, 3), datetime(2024, 6, 4), datetime(2024, 6, 7)
    both = [("K7", "C1", 50.0, 0.0), ("K8", "C1", 60.0, None)]
    added = [
        history.ingest(_accounts(spark, rows), at).inserted_rows
        for rows, at in [(both, monday), (both[1:], tuesday), ([("K8", "C2", 60.0, None)], friday), (both, tuesday)]
    ]
    assert added == [2, 0, 1, 0]
    versions = {(r["account_id"], r["_ingested_at"]): r["_is_current"] for r in history.read().collect()}
    assert versions == {("K7", monday): True, ("K8", monday): False, ("K8", friday): True}


def test_rejects_extract_with_other_columns(spark):
    store = LayerStore.fresh(spark, "test-history")
    history = VersionedHistory(store, CUSTOMER_ACCOUNTS)
    history.ingest(_accounts(spark, [("A1", "C1", 1.0, 1.0)]), datetime(2024, 1, 1))
    extra = _accounts(spark, [("A1", "C1", 1.0, 1.0)]).withColumn("extra", F.lit(1))
    with pytest.raises(SchemaMismatch):
        history.ingest(extra, datetime(2024, 1, 2))


def _snapshot_rows(spark, rows):
    data = [
        (a, "C", "n", "loan", "2020-01-01", status, 10.0, bal, "GBP", "BR001", at)
        for a, status, bal, at in rows
    ]
    return spark.createDataFrame(data, ACCOUNT_SNAPSHOTS.ddl)


def test_a_b_a_gives_three_versions_and_copies_count_once(spark):
    t1, t2, t3 = datetime(2024, 12, 27, 5), datetime(2024, 12, 28, 5), datetime(2024, 12, 29, 5)
    feed = _snapshot_rows(
        spark,
        [
            ("A", "active", 1.0, t1),
            ("A", "active", 1.0, t1),  # exact copy
            ("A", "closed", 1.0, t2),
            ("A", "active", 1.0, t3),
            ("B", "active", 5.0, t1),
            ("B", "active", 7.0, t1),  # same key twice with differing balance: greatest wins
            ("B", "active", 7.0, t3),
            ("N", None, None, t1),  # nulls are values of their own
            ("N", None, None, t2),
        ],
    )
    history = build_history(feed, ACCOUNT_SNAPSHOTS).collect()
    by_key = {}
    for r in history:
        by_key.setdefault(r["ACCOUNT_ID"], []).append(r)
    assert len(by_key["A"]) == 3
    assert len(by_key["B"]) == 1 and by_key["B"][0]["BALANCE"] == 7.0
    assert len(by_key["N"]) == 1
    for versions in by_key.values():
        assert sum(v["_is_current"] for v in versions) == 1


def test_batch_split_does_not_change_the_history(spark):
    t = [datetime(2024, 12, d, 5) for d in (27, 28, 29, 30)]
    rows = [("A", s, b, at) for (s, b), at in zip([("active", 1.0), ("active", 2.0), ("active", 2.0), ("active", 1.0)], t)]
    feed = _snapshot_rows(spark, rows + [("B", "closed", 3.0, t[1])])
    whole = sorted((r["ACCOUNT_ID"], r["_ingested_at"]) for r in build_history(feed, ACCOUNT_SNAPSHOTS).collect())
    store = LayerStore.fresh(spark, "test-history")
    history = VersionedHistory(store, ACCOUNT_SNAPSHOTS, table="customer_accounts")
    for stamp in t:
        history.ingest(feed.where(F.col("EXTRACTED_AT") == stamp))
    history.ingest(feed)  # replaying everything adds nothing
    split = sorted((r["ACCOUNT_ID"], r["_ingested_at"]) for r in history.read().collect())
    assert whole == split


def test_stored_versions_are_compressed(spark):
    history = VersionedHistory(LayerStore.fresh(spark, "test"), CUSTOMER_ACCOUNTS)
    history.ingest(_accounts(spark, [("K1", "C1", 5.0, 1.0)]), datetime(2025, 1, 1))
    files = history.stored().inputFiles()
    assert files and all(".zstd." in name for name in files)


def test_partial_results_hold_the_hash_once(spark, capsys):
    first, second = datetime(2025, 1, 1), datetime(2025, 1, 2)
    rows = [("K1", 1.0, "b", first), ("K1", 2.0, "a", second), ("K2", 3.0, "a", first), ("K2", 4.0, "b", first)]
    history = spark.createDataFrame(rows, "k string, x double, _row_hash string, _ingested_at timestamp_ntz")
    latest = current_versions(history, "k")
    assert {tuple(r) for r in latest.collect()} == {rows[1], rows[3]}
    latest.explain("formatted")
    plan = capsys.readouterr().out
    partial = next(line for line in plan.splitlines() if "partial_max" in line)
    assert partial.count("_row_hash#") == 1
