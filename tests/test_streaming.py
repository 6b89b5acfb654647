import os
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ledgerlake.jobs import plans
from ledgerlake.jobs.common import snapshot_history
from ledgerlake.operators.history import history_output
from ledgerlake.plans.refresh import DEFAULT_AS_OF, DEFAULT_RUN_AT, Platform
from ledgerlake.sources.layers import LayerStore
from ledgerlake.specs import ACCOUNT_SNAPSHOTS, TRANSACTIONS
from ledgerlake.streaming import ingest
from ledgerlake.streaming.windows import PARTIALS, DailyWindows, DeduplicatedFeed, sliding_weekly
from tests.compare import normalise_rows


def test_snapshot_stream_equals_batch_history_and_restart_adds_nothing(spark, data_dir):
    feed = spark.read.parquet(f"{data_dir}/account_snapshots.parquet")
    # The feed arrives as one folder of files, several files per extract.
    arrivals = tempfile.mkdtemp(prefix="ledgerlake-arrivals-")
    stamps = [r[0] for r in feed.select("EXTRACTED_AT").distinct().orderBy("EXTRACTED_AT").collect()]
    for i, stamp in enumerate(stamps):
        feed.where(F.col("EXTRACTED_AT") == stamp).repartition(2).write.parquet(
            os.path.join(arrivals, f"extract={i}")
        )
    platform = Platform(LayerStore.fresh(spark, "test-stream"))
    checkpoint = platform.store.root + "/_checkpoints/s"
    stream = ingest.extract_stream(spark, arrivals + "/*", ACCOUNT_SNAPSHOTS, files_per_batch=3)
    ingest.ingest_snapshots_stream(platform, stream, checkpoint, DEFAULT_RUN_AT, DEFAULT_AS_OF)

    def stored():
        h = platform.history("customer_accounts", ACCOUNT_SNAPSHOTS).read()
        return normalise_rows(tuple(r) for r in history_output(h, ACCOUNT_SNAPSHOTS).collect())

    first = stored()
    batch = normalise_rows(tuple(r) for r in history_output(snapshot_history(spark, data_dir), ACCOUNT_SNAPSHOTS).collect())
    assert first == batch
    # Restart with no new files: nothing is processed and the history is unchanged.
    again = ingest.extract_stream(spark, arrivals + "/*", ACCOUNT_SNAPSHOTS, files_per_batch=3)
    ingest.ingest_snapshots_stream(platform, again, checkpoint, DEFAULT_RUN_AT, DEFAULT_AS_OF)
    assert stored() == first
    assert platform.store.exists("silver", "customer_accounts")


def test_history_is_the_same_however_the_feed_is_split(spark, data_dir):
    feed = spark.read.parquet(f"{data_dir}/account_snapshots.parquet")
    arrivals = tempfile.mkdtemp(prefix="ledgerlake-split-")
    platform = Platform(LayerStore.fresh(spark, "test-split"))
    # Every part holds rows of all extracts; the first file is empty. Each part is a run of its own.
    parts = [feed.limit(0), *(feed.where(F.pmod(F.hash("ACCOUNT_ID", "BALANCE"), F.lit(3)) == k) for k in range(3))]
    for k, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(arrivals, f"part={k}"))
        stream = ingest.extract_stream(spark, arrivals + "/*", ACCOUNT_SNAPSHOTS)
        ingest.ingest_snapshots_stream(
            platform, stream, platform.store.root + "/_checkpoints/s", DEFAULT_RUN_AT, DEFAULT_AS_OF
        )
    stored = history_output(platform.history("customer_accounts", ACCOUNT_SNAPSHOTS).read(), ACCOUNT_SNAPSHOTS)
    expected = history_output(snapshot_history(spark, data_dir), ACCOUNT_SNAPSHOTS)
    assert normalise_rows(tuple(r) for r in stored.collect()) == normalise_rows(tuple(r) for r in expected.collect())
    assert platform.gold("risk_features").count() > 0


def test_clean_transactions_are_completed_after_a_stopped_run(spark, data_dir):
    feed = spark.read.parquet(f"{data_dir}/transactions.parquet")
    platform = Platform(LayerStore.fresh(spark, "test-stopped"))
    # The history has everything, as after a run that stopped before it updated the clean table.
    platform.ingest("transactions", feed.where("extracted_at < '2024-06-01'"))
    platform.clean("transactions", DEFAULT_RUN_AT)
    platform.ingest("transactions", feed)
    _, fresh, updated = platform.stale_clean_rows("transactions", DEFAULT_RUN_AT)
    assert fresh.count() > 0
    # The rows to write are kept as compressed columns.
    assert updated.inputFiles() and all(".zstd." in name for name in updated.inputFiles())
    platform.clean("transactions", DEFAULT_RUN_AT)
    assert updated.exceptAll(platform.silver("transactions")).isEmpty()
    assert updated.count() == platform.silver("transactions").count()


def test_missing_source_skips_the_gated_refresh(spark, tmp_path):
    assert plans.change_gated_refresh(spark, str(tmp_path)).count() == 0


def _tx(transaction, amount, day, seen):
    return (transaction, "A", day, amount, "debit", "food", "posted", "r", datetime.fromisoformat(seen))


def test_feed_split_within_an_extract_gives_the_greatest_rows_and_closed_windows(spark):
    rows = [
        [_tx("t1", -5.0, "2024-01-01", "2024-01-02"), _tx("t2", -1.0, "2024-01-01", "2024-01-02")],
        [],
        # The rest of the first extract, with a greater row of t1.
        [_tx("t1", -3.0, "2024-01-01", "2024-01-02")],
        [_tx("t1", -9.0, "2024-01-01", "2024-01-09"), _tx("t3", 4.0, "2024-01-08", "2024-01-09")],
        # Beyond the horizon t1 is new again, but too late for its window.
        [_tx("t1", -7.0, "2024-01-01", "2024-03-20")],
    ]
    table = DailyWindows(DeduplicatedFeed(LayerStore.fresh(spark, "test-windows")))
    for number, batch in enumerate(rows):
        for _ in range(2):  # every batch is run again, as after a restart
            table.apply(spark.createDataFrame(batch, TRANSACTIONS.schema), number)
        if number == 3:
            closed = table.tables.get("daily_windows", PARTIALS).collect()
            assert [(str(r.window_start), r.tx_count, float(r.spend)) for r in closed] == [("2024-01-01", 2, 4.0)]
    emitted = {(r.transaction_id, r.amount) for r in table.feed.read().collect()}
    assert emitted == {("t1", -3.0), ("t2", -1.0), ("t3", 4.0), ("t1", -7.0)}
    windows = {(str(r.window_start), r.tx_count, r.spend, r.net) for r in table.read().collect()}
    assert windows == {("2024-01-01", 2, 4.0, -4.0), ("2024-01-08", 1, 0.0, 4.0)}


def test_failed_replacement_keeps_the_table(spark):
    store = LayerStore.fresh(spark, "test-replace")
    failing = spark.range(5).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store.write(failing, "gold", "t")
    assert not store.exists("gold", "t")
    assert store.write(spark.range(3), "gold", "t") == 3
    with pytest.raises(Exception, match="stopped"):
        store.write(failing, "gold", "t", mode="replace")
    assert store.count("gold", "t") == 3
    assert store.write(spark.range(4), "gold", "t", mode="replace") == 4
    assert store.count("gold", "t") == 4
    store.write(spark.range(0).withColumn("p", F.lit(1)), "gold", "empty", partition_by=["p"])
    assert store.scan("gold", "empty", columns=["id"], where="p = 1").count() == 0


def test_days_move_to_their_account_before_they_are_repeated(spark, capsys):
    # Made up for the test.
    rows = [("a", date(2024, 1, 1), 2, 3.0), ("a", date(2024, 1, 7), 1, 4.0)]
    days = spark.createDataFrame(rows, "account_id string, window_start date, tx_count long, spend double")
    weekly = sliding_weekly(days)
    weekly.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")
    found = {r.window_start: (r.tx_count, r.spend) for r in weekly.collect()}
    assert len(found) == 13 and found[date(2024, 1, 1)] == (3, 7.0)


def test_weekly_spend_is_exact_in_any_order(spark):
    # Made up for the test: in doubles, the order of these sums decides on the last digit.
    spend = [0.1, 0.2, 0.3, 1e9, 0.7, 0.6]
    rows = [("a", date(2024, 1, 1 + n), 1, money) for n, money in enumerate(spend)]
    days = spark.createDataFrame(rows, "account_id string, window_start date, tx_count long, spend double")
    found = {r.window_start: r.spend for r in sliding_weekly(days).collect()}
    assert found[date(2023, 12, 28)] == 0.6 and found[date(2024, 1, 1)] == 1000000001.9
