"""Change logs, wider histories, audits and clients, on small rows written for each case."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.audit import failing_rows, serving_rules
from ledgerlake.operators.change_log import validity_ranges
from ledgerlake.operators.history import VersionedHistory
from ledgerlake.plans.clients import Client, InvalidClient, client_platform, refresh_clients
from ledgerlake.sources.extracts import SchemaMismatch
from ledgerlake.sources.layers import LayerStore
from ledgerlake.specs import SOURCES, TableSpec

DAYS = [datetime(2024, 1, d) for d in range(1, 8)]


def test_change_log_in_any_order_and_repeated(spark):
    events = [
        ("a", 1.0, "insert", DAYS[0]), ("a", 2.0, "update", DAYS[1]), ("a", None, "delete", DAYS[3]),
        ("a", None, "insert", DAYS[5]), ("b", 5.0, "insert", DAYS[2]), ("c", None, "delete", DAYS[2]),
    ]
    expected = {
        ("a", 1.0, DAYS[0], DAYS[1]), ("a", 2.0, DAYS[1], DAYS[3]), ("a", None, DAYS[5], None), ("b", 5.0, DAYS[2], None),
    }
    for log in (events, events[::-1] + events):
        rows = spark.createDataFrame(log, "id string, v double, op string, at timestamp_ntz")
        found = [tuple(r) for r in validity_ranges(rows, "id", ["id", "v"], "op", "at").collect()]
        assert len(found) == len(expected) and set(found) == expected


def test_wider_history_keeps_versions_and_hashes(spark):
    narrow = TableSpec("t", "id string, v int, at timestamp_ntz", "id", extract_col="at")
    wide = replace(narrow, ddl="id string, v int, note string, at timestamp_ntz")
    store = LayerStore.fresh(spark, "wider")
    old = spark.createDataFrame([("a", 1, DAYS[0]), ("b", 1, DAYS[0])], narrow.schema)
    VersionedHistory(store, narrow).ingest(old)
    history = VersionedHistory(store, wide)
    assert history.widen() and not history.widen()
    with pytest.raises(SchemaMismatch):
        history.ingest(old)
    new = [("a", 1, None, DAYS[1]), ("b", 1, "x", DAYS[1]), ("b", 1, None, DAYS[2])]
    assert history.ingest(spark.createDataFrame(new, wide.schema)).inserted_rows == 2
    rows = history.read().orderBy("id", "_ingested_at").collect()
    assert [(r["id"], r["note"], r["_is_current"]) for r in rows] == [
        ("a", None, True), ("b", None, False), ("b", "x", False), ("b", None, True),
    ]
    assert rows[1]["_row_hash"] == rows[3]["_row_hash"] != rows[2]["_row_hash"]
    with pytest.raises(SchemaMismatch):
        VersionedHistory(store, narrow).widen()


def test_audit_finds_each_broken_rule(spark):
    rows = [
        ("a", 1, 0.5), ("a", 1, 1.5), (None, 1, float("nan")), ("unknown", 0, None), ("b", None, 1.0),
    ]
    table = spark.createDataFrame(rows, "k string, num_accounts bigint, credit_utilisation_ratio double")
    rules = serving_rules(table, "k", F.col("k") != "unknown")
    found = failing_rows(table, "k", rules).groupBy("column_name", "rule").count().collect()
    assert {tuple(r) for r in found} == {
        ("k", "unique", 2), ("k", "valid", 2), ("num_accounts", "range", 2), ("credit_utilisation_ratio", "range", 3),
    }


def test_faulty_client_stops_the_run_before_any_write(spark):
    store = LayerStore.fresh(spark, "clients")
    good = Client("good")
    for faulty in (Client("GOOD"), Client("../up"), Client("x", sources=("nothing",)), Client("x", serving_tables=("y",))):
        with pytest.raises(InvalidClient):
            refresh_clients(store, [good, faulty], lambda *_: pytest.fail("read"), DAYS[0], date(2024, 1, 1))
    assert not any(client_platform(store, good).store.exists("bronze", name) for name in SOURCES)
