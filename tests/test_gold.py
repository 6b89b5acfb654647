"""Serving tables on a small hand-built case whose expected rows were derived by hand.

as_of is 2024-06-30 (90-day cutoff 2024-04-01). The case covers both sides of the cutoff, a
future-dated transaction, a reversed transaction on a closed account, orphan transactions,
flags and summaries, a zero credit limit, a customer with no activity, a severity in other
case, a three-way category tie and gaps between months.
"""

from datetime import date

import pytest

from ledgerlake.operators import checks
from ledgerlake.operators.monthly import analytics_monthly
from ledgerlake.operators.risk import risk_features
from tests.compare import assert_same_rows

AS_OF = date(2024, 6, 30)
D = date.fromisoformat


@pytest.fixture(scope="module")
def inputs(spark):
    accounts = spark.createDataFrame(
        [
            ("A1", "K1", D("2024-01-15"), "active", 1000.0, 100.0),
            ("A2", "K1", D("2024-03-10"), "closed", 3000.0, 500.0),
            ("A3", "K2", D("2024-03-20"), "active", 0.0, 50.0),
            ("A4", "K3", D("2024-04-05"), "suspended", 2000.0, -200.0),
        ],
        "account_id string, customer_id string, open_date date, status string, credit_limit double, balance double",
    )
    transactions = spark.createDataFrame(
        [
            ("X1", "A1", D("2024-03-31"), -10.0, "fuel", "posted"),
            ("X2", "A1", D("2024-04-01"), -20.0, "travel", "posted"),
            ("X3", "A2", D("2024-04-15"), 40.0, "groceries", "reversed"),
            ("X4", "A3", D("2024-07-02"), -5.0, "retail", "pending"),
            ("X5", "A9", D("2024-04-20"), -60.0, "utilities", "posted"),
        ],
        "transaction_id string, account_id string, transaction_date date, amount double, merchant_category string, status string",
    )
    flags = spark.createDataFrame(
        [
            ("L1", "K1", D("2024-04-02"), "high", True),
            ("L2", "K1", D("2024-04-09"), "low", False),
            ("L3", "K2", D("2024-05-01"), "HIGH", True),
            ("L4", "K9", D("2024-04-11"), "critical", False),
        ],
        "flag_id string, customer_id string, flag_date date, severity string, resolved boolean",
    )
    summaries = spark.createDataFrame(
        [
            ("U1", "A1", "2024-04", 100.0, 200.0, 300.0),
            ("U2", "A2", "2024-04", 50.0, 400.0, 500.0),
            ("U3", "A3", "2024-05", 10.0, 30.0, 70.0),
            ("U4", "A9", "2024-04", 5.0, 7.0, 200.0),
        ],
        "summary_id string, account_id string, month_year string, total_credits double, total_debits double, avg_balance double",
    )
    return accounts, transactions, flags, summaries


def test_risk_features_golden(inputs):
    result = risk_features(*inputs, AS_OF)
    expected = [
        ("K1", 600.0, 2, 76, 2, 20.0, 2, True, 3, 300.0, 0.15, "2024-06-30"),
        ("K2", 50.0, 1, -2, 1, 5.0, 1, False, 0, 30.0, 0.0, "2024-06-30"),
        ("K3", -200.0, 1, 99999, 0, 0.0, 0, False, 0, 0.0, -0.1, "2024-06-30"),
    ]
    assert_same_rows([tuple(r) for r in result.collect()], expected)


def test_analytics_monthly_golden(inputs):
    result = analytics_monthly(*inputs)
    expected = [
        ("2024-01", 2, 1, 0.0, 0.0, "unknown", 0.0, 0.0, 0.0, 0),
        ("2024-03", 2, 2, 10.0, 10.0, "fuel", 0.0, 0.0, 0.0, 0),
        ("2024-04", 2, 1, 120.0, 40.0, "groceries", 155.0, 607.0, 0.25, 2),
        ("2024-05", 2, 0, 0.0, 0.0, "unknown", 10.0, 30.0, 0.0, 1),
        ("2024-07", 2, 0, 5.0, 5.0, "retail", 0.0, 0.0, 0.0, 0),
    ]
    rows = [tuple(r) for r in result.collect()]
    assert [r[0] for r in rows] == sorted(r[0] for r in rows)
    assert_same_rows(rows, expected)
    assert checks.monthly_rows_valid(result).first()["passed"] is True


def test_undated_transaction_adds_nat_month_and_fails_check(spark, inputs):
    accounts, transactions, flags, summaries = inputs
    undated = spark.createDataFrame(
        [("X6", "A1", None, -1.0, "fuel", "posted")], transactions.schema
    )
    result = analytics_monthly(accounts, transactions.unionByName(undated), flags, summaries)
    assert "NaT" in [r[0] for r in result.collect()]
    check = checks.monthly_rows_valid(result).first()
    assert check["passed"] is False and check["failing_rows"] == 1


def test_empty_accounts_give_empty_risk_table_with_schema(spark, inputs):
    accounts, transactions, flags, summaries = inputs
    result = risk_features(accounts.limit(0), transactions, flags, summaries, AS_OF)
    assert result.count() == 0
    assert result.columns[0] == "customer_id" and result.columns[-1] == "scoring_date"
    check = checks.required_fields_not_null(result).first()
    assert check["passed"] is False and check["rows"] == 0
