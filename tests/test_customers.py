"""Customer profiles, linked customers and revisions of published volumes. All rows are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

from ledgerlake.operators.linked_customers import account_owners_ever, linked_customers, linked_exposure
from ledgerlake.operators.profiles import ACCOUNT, FLAG, TRANSACTION, customer_profiles
from ledgerlake.operators.revisions import published_volume_revisions
from ledgerlake.specs import TRANSACTIONS

ACCOUNTS = (
    "account_id string, customer_id string, customer_name string, account_type string, open_date date, "
    "status string, credit_limit double, balance double, currency string, branch_code string"
)
BOOKINGS = (
    "transaction_id string, account_id string, transaction_date date, amount double, "
    "transaction_type string, merchant_category string, status string"
)
FLAGS = "flag_id string, customer_id string, flag_type string, flag_date date, severity string, resolved boolean"


def _account(account, customer, balance=0.0, limit=0.0):
    return (account, customer, "n", "current", None, "active", limit, balance, "GBP", "BR001")


def _booking(key, account, day):
    return (key, account, day, -1.0, "purchase", "fuel", "posted")


def test_profile_lists_the_latest_ten_over_all_accounts(spark):
    accounts = [_account("b", "c1"), _account("a", "c1"), _account("c", "c2"), _account("d", "unknown")]
    days = [_booking(f"t{n:02}", "a", date(2024, 1, n)) for n in range(1, 13)]
    others = [_booking("u", "b", None), _booking("x", "b", date(2024, 1, 12)), _booking("lost", "none", date(2024, 2, 1))]
    flags = [
        ("f1", "c1", "x", None, "low", False),
        ("f3", "c1", "x", date(2024, 1, 1), "low", False),
        ("f2", "c1", "x", date(2024, 1, 1), "high", False),
        ("f4", "c1", "x", date(2024, 5, 1), "high", True),
    ]
    found = customer_profiles(
        spark.createDataFrame(accounts, ACCOUNTS),
        spark.createDataFrame(days + others, BOOKINGS),
        spark.createDataFrame(flags, FLAGS),
    )
    one, two = found.orderBy("customer_id").collect()
    assert [a.account_id for a in one.accounts] == ["a", "b"]
    expected = ["t12", "x", *(f"t{n:02}" for n in range(11, 3, -1))]
    assert [t.transaction_id for t in one.latest_transactions] == expected
    assert [f.flag_id for f in one.open_flags] == ["f2", "f3", "f1"]
    assert (two.customer_id, two.latest_transactions, two.open_flags) == ("c2", [], [])
    fields = {name: tuple(found.schema[name].dataType.elementType.names) for name in found.columns[1:]}
    assert fields == {"accounts": ACCOUNT, "latest_transactions": TRANSACTION, "open_flags": FLAG}


def test_chains_of_any_length_are_one_group(spark):
    # Customers of one chain in mixed order, so that small ids lie far apart; and one pair.
    order = [(n * 37) % 101 for n in range(101)]
    pairs = [(f"a{n:03}", f"c{c:03}") for n in range(100) for c in order[n : n + 2]]
    alone = [("z1", "p1"), ("z1", "p2"), ("z2", "single"), ("z3", None), ("z3", "unknown"), ("z3", "single")]
    owners = account_owners_ever(
        spark.createDataFrame(pairs, "account_id string, customer_id string"),
        spark.createDataFrame(alone + pairs[:5], "account_id string, customer_id string"),
    )
    groups = {r.customer_id: r.group_id for r in linked_customers(owners).collect()}
    assert groups == {**{f"c{n:03}": "c000" for n in range(101)}, "p1": "p1", "p2": "p1"}
    assert linked_customers(owners.limit(0)).count() == 0


def test_group_exposure_counts_flags_of_members_without_accounts(spark):
    members = spark.createDataFrame([("p1", "p1"), ("p2", "p1"), ("q1", "q1"), ("q2", "q1")], "customer_id string, group_id string")
    accounts = [_account("a", "p1", 0.1, 1.0), _account("b", "p1", 0.2, 1.0), _account("c", "other", 9.0, 9.0)]
    flags = [("f1", "p2", "x", None, "critical", False), ("f2", "p1", "x", None, "low", True)]
    found = linked_exposure(members, spark.createDataFrame(accounts, ACCOUNTS), spark.createDataFrame(flags, FLAGS))
    assert sorted(map(tuple, found.collect())) == [
        ("p1", 2, 2, 0.3, 2.0, 0.15, 2, True, 4),
        ("q1", 2, 0, 0.0, 0.0, 0.0, 0, False, 0),
    ]


def test_revisions_separate_late_arrivals_from_corrections(spark):
    def row(key, day, amount, at, status="posted"):
        return (key, "a", day, amount, None, None, status, None, at)

    jan, feb, mar = datetime(2024, 1, 20), datetime(2024, 2, 20), datetime(2024, 3, 20)
    rows = [
        row("t1", "2024-01-05", -10.0, jan),
        row("t1", "2024-01-05", -10.0, feb, "reversed"),  # a change of status revises nothing
        row("t2", "2024-01-06", 5.0, jan),
        row("t2", "2024-01-06", 7.5, feb),
        row("t3", "2024-01-07", 1.0, feb),
        row("t3", "2024-02-07", 1.0, mar),
    ]
    feed = spark.createDataFrame(rows + rows[:2], TRANSACTIONS.schema)
    assert sorted(map(tuple, published_volume_revisions(feed).collect())) == [
        ("2024-01", "2024-01", 2, 15.0, 0.0, 15.0, 0.0),
        ("2024-02", "2024-01", 3, 18.5, 15.0, 1.0, 2.5),
        ("2024-03", "2024-01", 2, 17.5, 18.5, 0.0, -1.0),
        ("2024-03", "2024-02", 1, 1.0, 0.0, 0.0, 1.0),
    ]
    assert published_volume_revisions(feed.limit(0)).count() == 0
