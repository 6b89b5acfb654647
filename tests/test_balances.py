"""Balance alerts of a stream in batches. All rows are made up for the test."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from ledgerlake.sources.layers import LayerStore
from ledgerlake.specs import ACCOUNT_MONTH_ENDS, TRANSACTIONS
from ledgerlake.streaming.balances import BalanceAlerts
from ledgerlake.streaming.windows import DEFAULT_HORIZON, DeduplicatedFeed, first_sightings


def test_alerts_are_the_same_for_any_split_and_after_restarts(spark):
    states = [
        ("A", "c", "active", 100.0, 90.0, datetime(2023, 6, 30, 23)),
        ("A", "c", "active", 300.0, 0.0, datetime(2024, 1, 31, 23)),
        ("B", "c", "active", None, float("nan"), datetime(2024, 1, 1)),
    ]
    # (id, account, amount, day of 2024 in January and, beyond 31, February)
    feed = [
        ("t1", "A", -10.0, 1),  # 100: at the limit
        ("t2", "A", -0.01, 1),  # over: alert
        ("t3", "A", -5.0, 2),  # still over
        ("t4", "A", 50.0, 3),  # back under
        ("t5", "A", -60.0, 3),  # over: alert
        ("t5", "A", -60.0, 4),  # seen before, counts once
        ("t6", "A", -1.0, 33),  # the limit was raised, so under
        ("t7", "A", -400.0, 34),  # over: alert
        ("b1", "B", -1.0, 1),  # the state of that moment is not known yet: no limit
        ("b2", "B", -1.0, 2),  # a limit of 0: alert
        ("x1", "X", -9.0, 2),  # no such account
        ("n1", None, -9.0, 2),
    ]
    expected = {("t2", 100.01, 100.0), ("t5", 115.01, 100.0), ("t7", 516.01, 300.0), ("b2", 2.0, 0.0)}
    extracts = spark.createDataFrame(states, ACCOUNT_MONTH_ENDS.schema)

    def day(n):
        return datetime(2024, 1 + (n > 31), n - 31 * (n > 31))

    rows = [(k, a, "2024-01-01", x, "p", "f", "posted", "r", day(n)) for k, a, x, n in sorted(feed, key=lambda r: r[3])]
    for size in (3, len(rows)):
        alerts = BalanceAlerts(DeduplicatedFeed(LayerStore.fresh(spark, "test-balances")), extracts, datetime(2023, 7, 1))
        for number, at in enumerate(range(0, len(rows), size)):
            batch = spark.createDataFrame(rows[at : at + size], TRANSACTIONS.schema)
            for _ in range(2 if number == 1 else 1):  # the second batch is run again, as after a restart
                alerts.apply(batch, number)
        found = [(r.transaction_id, r.balance, r.credit_limit) for r in alerts.read().collect()]
        assert len(found) == len(expected) and set(found) == expected


def test_rows_of_the_feed_move_once_to_be_deduplicated(spark, capsys):
    # Made up for the test: one transaction sent twice at once, again soon after and again much later.
    sent = [(datetime(2024, 1, 1), 5.0), (datetime(2024, 1, 1), 7.0), (datetime(2024, 1, 9), 8.0), (datetime(2024, 6, 1), 9.0)]
    rows = [("t1", at, amount) for at, amount in sent]
    feed = spark.createDataFrame(rows, "transaction_id string, extracted_at timestamp_ntz, amount double")
    others = {f.name: F.lit(None).cast(f.dataType) for f in TRANSACTIONS.schema if f.name not in feed.columns}
    feed = feed.withColumns(others)
    seen = feed.where("false").select("transaction_id", "extracted_at")
    found = first_sightings(feed, seen, DEFAULT_HORIZON)
    found.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert sorted(r.amount for r in found.collect()) == [7.0, 9.0]
