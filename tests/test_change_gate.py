"""Fingerprints of tables, and the refresh that runs only after a change."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.fingerprint import compare_state, table_fingerprint
from ledgerlake.plans.gate import ChangeGate
from ledgerlake.plans.refresh import DEFAULT_AS_OF, DEFAULT_RUN_AT, Platform
from ledgerlake.sources.extracts import read_raw
from ledgerlake.sources.layers import LayerStore
from ledgerlake.specs import SOURCES


def _fingerprint(df, **options):
    return tuple(table_fingerprint(df, "t", **options).first())


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(5000).select(F.format_string("k%05d", "id").alias("key"), (F.col("id") % 7).alias("value"))


def test_only_edits_of_the_top_rows_change_the_checksum(rows):
    def edited(key):
        return rows.withColumn("value", F.when(F.col("key") == key, -1).otherwise(F.col("value")))

    before = _fingerprint(rows)
    assert before[1] == 5000 and len(before[2]) == 32
    assert _fingerprint(rows.repartition(13)) == before
    assert _fingerprint(edited("k04900"))[2] != before[2]
    assert _fingerprint(edited("k04899")) == before
    assert _fingerprint(rows.where("key <> 'k00001'")) == ("t", 4999, before[2])
    assert _fingerprint(rows.where("key <> 'k04950'"))[2] != before[2]


def test_small_repeated_and_missing_keys(rows):
    few = rows.limit(3)
    assert _fingerprint(few)[1] == 3 and _fingerprint(few.unionByName(few))[1] == 6
    assert _fingerprint(few)[2] != _fingerprint(few.unionByName(few))[2]
    # One key on all rows: the greatest other columns decide which of them count.
    same = rows.withColumn("key", F.lit("k"))
    assert _fingerprint(same, n=2) == _fingerprint(same.repartition(5), n=2)
    assert _fingerprint(same.where("value < 6"), n=2)[2] != _fingerprint(same, n=2)[2]
    nulls = few.withColumn("key", F.lit(None).cast("string"))
    assert _fingerprint(nulls)[1] == 3 and _fingerprint(rows.limit(0))[1] == 0


def test_a_table_without_saved_state_counts_as_changed(rows):
    current = table_fingerprint(rows, "t").unionByName(table_fingerprint(rows, "new"))
    found = compare_state(current, table_fingerprint(rows, "t")).collect()
    assert {r.table_name: r.changed for r in found} == {"t": False, "new": True}


def test_the_gate_runs_after_a_change_and_again_after_a_failure(spark, data_dir, monkeypatch):
    platform = Platform(LayerStore.fresh(spark, "gate-test"))
    gate = ChangeGate(platform)
    runs = []
    monkeypatch.setattr(platform, "full_refresh", lambda *given: runs.append(given))
    sources = {name: read_raw(spark, data_dir, name) for name in SOURCES}

    def run(tables):
        decision = gate.evaluate(tables)
        changed = {r.table_name for r in decision.collect() if r.changed}
        return changed, gate.run_if_changed(tables, decision, DEFAULT_RUN_AT, DEFAULT_AS_OF)

    assert run(sources) == (set(SOURCES), True)
    assert run(sources) == (set(), False)
    later = dict(sources, risk_flags=sources["risk_flags"].limit(5))

    def fail(*given):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(platform, "full_refresh", fail)
        with pytest.raises(RuntimeError):
            run(later)
    assert run(later) == ({"risk_flags"}, True)
    assert run(later) == (set(), False)
    assert len(runs) == 2
