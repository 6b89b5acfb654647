"""Customer risk features (serving table `risk_features`).

One row per distinct `customer_id` of the clean accounts ('unknown' included). Facts reach a
customer through `account_id`; transactions and summaries of accounts that do not exist drop
out, and so do flags of customers without an account. Closed accounts, pending and reversed
transactions all count, and GBP, USD and EUR amounts are added without conversion.

Every fact table is aggregated per account (or per customer) before it is joined, so the joins
carry one row per account rather than one per transaction, and the aggregation is combined
map-side, which also absorbs very busy accounts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import money_sum, money_total, safe_ratio

NO_TRANSACTION_DAYS = 99999
WINDOW_DAYS = 90

# Severity words and their scores; any other text (other case, spaces, 'unknown') scores 0.
SEVERITY_SCORES = {"low": 1, "medium": 2, "high": 3, "critical": 4}

RISK_FEATURE_COLUMNS = (
    "customer_id string, total_balance double, num_accounts bigint, "
    "days_since_last_transaction bigint, transaction_count_90d bigint, total_spend_90d double, "
    "num_risk_flags bigint, has_unresolved_flag boolean, max_flag_severity bigint, "
    "avg_monthly_debits double, credit_utilisation_ratio double, scoring_date string"
)


def severity_score(c: Column) -> Column:
    """Score of a severity word, case-sensitive; 0 for anything else."""
    expr = F.lit(0)
    for word, score in SEVERITY_SCORES.items():
        expr = F.when(c == F.lit(word), F.lit(score)).otherwise(expr)
    return expr.cast("bigint")


def account_owners(accounts: DataFrame) -> DataFrame:
    """account_id → customer_id of the clean accounts (one row per account)."""
    return accounts.select("account_id", "customer_id")


def customer_account_rollup(accounts: DataFrame) -> DataFrame:
    """Per customer: total balance, accounts, total credit limit and utilisation."""
    return (
        accounts.groupBy("customer_id")
        .agg(
            money_sum("balance").alias("total_balance"),
            F.count_distinct("account_id").alias("num_accounts"),
            money_sum("credit_limit").alias("total_credit_limit"),
        )
        .select(
            "customer_id",
            F.coalesce("total_balance", F.lit(0.0)).alias("total_balance"),
            F.col("num_accounts").cast("bigint"),
            F.coalesce("total_credit_limit", F.lit(0.0)).alias("total_credit_limit"),
        )
        .withColumn(
            "credit_utilisation_ratio",
            safe_ratio(F.col("total_balance"), F.col("total_credit_limit")),
        )
    )


def _window_start(as_of: date) -> Column:
    return F.date_sub(F.lit(as_of), WINDOW_DAYS)


def account_transaction_activity(transactions: DataFrame, as_of: date) -> DataFrame:
    """Per account: last transaction date, 90-day count and spend (window has no upper bound)."""
    recent = F.col("transaction_date") >= _window_start(as_of)
    return transactions.groupBy("account_id").agg(
        F.max("transaction_date").alias("last_transaction_date"),
        F.count_if(recent).alias("transaction_count_90d"),
        money_total(F.when(recent & (F.col("amount") < 0), -F.col("amount"))).alias(
            "total_spend_90d"
        ),
    )


def _activity_by_customer(
    accounts: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Per customer with at least one transaction on an existing account."""
    per_account = account_transaction_activity(transactions, as_of)
    return (
        per_account.join(account_owners(accounts), "account_id", "inner")
        .groupBy("customer_id")
        .agg(
            F.max("last_transaction_date").alias("last_transaction_date"),
            F.sum("transaction_count_90d").alias("transaction_count_90d"),
            F.sum("total_spend_90d").cast("double").alias("total_spend_90d"),
        )
        .withColumn(
            "days_since_last_transaction",
            F.datediff(F.lit(as_of), F.col("last_transaction_date")).cast("bigint"),
        )
    )


def customer_transaction_activity(
    accounts: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Per customer with an account: last transaction, recency and 90-day activity."""
    customers = accounts.select("customer_id").distinct()
    return customers.join(
        _activity_by_customer(accounts, transactions, as_of), "customer_id", "left"
    ).select(
        "customer_id",
        F.col("last_transaction_date"),
        F.coalesce("days_since_last_transaction", F.lit(NO_TRANSACTION_DAYS))
        .cast("bigint")
        .alias("days_since_last_transaction"),
        F.coalesce("transaction_count_90d", F.lit(0)).cast("bigint").alias(
            "transaction_count_90d"
        ),
        F.coalesce("total_spend_90d", F.lit(0.0)).alias("total_spend_90d"),
    )


def customer_flag_rollup(flags: DataFrame) -> DataFrame:
    """Per flagged customer: flags, open flags, any unresolved, highest severity score."""
    open_flag = ~F.col("resolved")
    return (
        flags.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("num_risk_flags"),
            F.count_if(open_flag).alias("open_flags"),
            F.max(severity_score(F.col("severity"))).alias("max_flag_severity"),
        )
        .select(
            "customer_id",
            F.col("num_risk_flags").cast("bigint"),
            F.col("open_flags").cast("bigint"),
            (F.col("open_flags") > 0).alias("has_unresolved_flag"),
            F.col("max_flag_severity").cast("bigint"),
        )
    )


def customer_average_debits(accounts: DataFrame, summaries: DataFrame) -> DataFrame:
    """Per customer: mean `total_debits` over the customer's summary rows."""
    per_account = summaries.groupBy("account_id").agg(
        F.sum(F.col("total_debits").cast("decimal(20,2)")).alias("debits"),
        F.count(F.lit(1)).alias("summaries"),
    )
    return (
        per_account.join(account_owners(accounts), "account_id", "inner")
        .groupBy("customer_id")
        .agg(F.sum("debits").alias("debits"), F.sum("summaries").alias("summaries"))
        .select(
            "customer_id",
            (F.col("debits").cast("double") / F.col("summaries")).alias("avg_monthly_debits"),
        )
    )


def risk_features(
    accounts: DataFrame,
    transactions: DataFrame,
    flags: DataFrame,
    summaries: DataFrame,
    as_of: date,
) -> DataFrame:
    """The risk feature table as of `as_of`, from the four clean tables."""
    rollup = customer_account_rollup(accounts)
    activity = _activity_by_customer(accounts, transactions, as_of).drop(
        "last_transaction_date"
    )
    flag_rollup = customer_flag_rollup(flags).drop("open_flags")
    debits = customer_average_debits(accounts, summaries)
    joined = (
        rollup.join(activity, "customer_id", "left")
        .join(flag_rollup, "customer_id", "left")
        .join(debits, "customer_id", "left")
    )
    return joined.select(
        "customer_id",
        "total_balance",
        "num_accounts",
        F.coalesce("days_since_last_transaction", F.lit(NO_TRANSACTION_DAYS))
        .cast("bigint")
        .alias("days_since_last_transaction"),
        F.coalesce("transaction_count_90d", F.lit(0)).cast("bigint").alias(
            "transaction_count_90d"
        ),
        F.coalesce("total_spend_90d", F.lit(0.0)).alias("total_spend_90d"),
        F.coalesce("num_risk_flags", F.lit(0)).cast("bigint").alias("num_risk_flags"),
        F.coalesce("has_unresolved_flag", F.lit(False)).alias("has_unresolved_flag"),
        F.coalesce("max_flag_severity", F.lit(0)).cast("bigint").alias("max_flag_severity"),
        F.coalesce("avg_monthly_debits", F.lit(0.0)).alias("avg_monthly_debits"),
        "credit_utilisation_ratio",
        F.lit(as_of.isoformat()).alias("scoring_date"),
    )
