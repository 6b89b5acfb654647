"""Features as known at earlier dates, and their drift. All rows are made up for the tests."""

from __future__ import annotations

import math
import re
from datetime import date, datetime

from pyspark.sql import functions as F

from ledgerlake.operators.drift import decile_edges, feature_drift, value_counts
from ledgerlake.operators.point_in_time import risk_features_as_known
from ledgerlake.specs import ACCOUNT_MONTH_ENDS, MONTHLY_SUMMARIES, RISK_FLAGS, TRANSACTIONS

JAN, FEB, MAR = date(2024, 1, 31), date(2024, 2, 29), date(2024, 3, 31)


def test_what_is_learned_later_changes_nothing_before(spark):
    def features(*, later: bool):
        accounts = [("a1", "c1", "active", 100.0, 50.0, datetime(2024, 1, 31, 23))]
        bookings = [("t1", "a1", "2024-01-10", -5.0, None, None, None, None, datetime(2024, 1, 11))]
        flags = [("f1", "c1", "x", "2024-01-05", "low", 1, "2024-02-10", None)]
        summaries = [("s1", "a1", "2024-01", 0.0, 10.0, 0.0, 1, 0), ("s0", "a1", "2024-13", 0.0, 99.0, 0.0, 1, 0)]
        if later:
            # The account changes hands, the booking is corrected, and more is raised and summarised.
            accounts += [("a1", "c2", "active", 200.0, 80.0, datetime(2024, 3, 1))]
            bookings += [("t1", "a1", "2024-01-10", -7.0, None, None, None, None, datetime(2024, 3, 1))]
            flags += [("f2", "c1", "x", "2024-03-02", "critical", 0, None, None)]
            summaries += [("s2", "a1", "2024-03", 0.0, 30.0, 0.0, 1, 0)]
        given = [(accounts, ACCOUNT_MONTH_ENDS), (bookings, TRANSACTIONS), (flags, RISK_FLAGS), (summaries, MONTHLY_SUMMARIES)]
        frames = [spark.createDataFrame(rows, spec.schema) for rows, spec in given]
        found = risk_features_as_known(*frames, [JAN, FEB, MAR])
        return {(r.scoring_date, r.customer_id): tuple(r)[1:-1] for r in found.collect()}

    before, after = features(later=False), features(later=True)
    assert before["2024-01-31", "c1"] == (50.0, 1, 21, 1, 5.0, 1, True, 1, 10.0, 0.5)
    assert before["2024-02-29", "c1"] == (50.0, 1, 50, 1, 5.0, 1, False, 1, 10.0, 0.5)
    assert {k: v for k, v in after.items() if k[0] < "2024-03"} == {k: v for k, v in before.items() if k[0] < "2024-03"}
    # Debits of both months follow the account to its new owner; the flags stay with the old one.
    assert {k: v for k, v in after.items() if k[0] > "2024-03"} == {
        ("2024-03-31", "c2"): (80.0, 1, 81, 1, 7.0, 0, False, 0, 20.0, 0.4)
    }


def test_facts_move_between_tasks_before_they_are_spread_over_dates(spark, capsys):
    specs = (ACCOUNT_MONTH_ENDS, TRANSACTIONS, RISK_FLAGS, MONTHLY_SUMMARIES)
    risk_features_as_known(*[spark.createDataFrame([], spec.schema) for spec in specs], [JAN, FEB, MAR]).explain("formatted")
    plan = capsys.readouterr().out
    assert "hashpartitioning(account_id" in plan
    assert not re.search(r"hashpartitioning\(account_id#\d+, date_at", plan)


def test_drift_is_zero_for_equal_sets_and_follows_shares(spark):
    rows = spark.range(1000).select((F.col("id") % 200).cast("double").alias("x"), F.lit(1.5).alias("same"))
    edges = {r.feature: r.edges for r in decile_edges(value_counts(rows, rows, ["x", "same"])).collect()}
    assert edges == {"x": [20.0 * k - 1 for k in range(1, 10)], "same": [1.5]}
    assert {(r.feature, r.bins, r.stability_index) for r in feature_drift(rows, rows, ["x", "same"]).collect()} == {
        ("x", 10, 0.0), ("same", 2, 0.0),
    }
    moved = feature_drift(rows, rows.where("x >= 100"), ["x"]).first()
    expected = 5 * (0.0001 - 0.1) * math.log(0.0001 / 0.1) + 5 * 0.1 * math.log(2)
    assert math.isclose(moved.stability_index, expected) and moved.current_customers == 500
    assert feature_drift(rows, rows.limit(0), ["x"]).count() == 0
    assert feature_drift(rows.limit(0), rows, ["x"]).count() == 0
