"""Monthly portfolio analytics (serving table `analytics_monthly`) and its building blocks.

A month is `YYYY-MM` text. The months of the table are the distinct union of the summaries'
`month_year` as stored ('unknown' and malformed labels included) and the months of transaction,
opening and flag dates, a null date giving 'NaT'. Gaps are not filled.

Each source is aggregated by month on its own (a few rows per month, combined map-side), and the
small per-month results are then assembled; no fact table is joined to another fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_label
from ledgerlake.functions.money import money_sum, money_total, safe_ratio

ANALYTICS_COLUMNS = (
    "month_year string, total_active_accounts bigint, new_accounts_opened bigint, "
    "total_transaction_volume double, avg_transaction_value double, "
    "top_merchant_category string, total_credits double, total_debits double, "
    "avg_credit_utilisation double, flagged_customers_count bigint"
)
UNKNOWN_CATEGORY = "unknown"


def top_category(c: str = "merchant_category"):
    """Most frequent value, ties to the smallest text by code point."""
    return F.mode(F.col(c), deterministic=True)


def monthly_transaction_volume(transactions: DataFrame) -> DataFrame:
    """Per booking month: count, absolute volume, mean value and most frequent category."""
    return (
        transactions.groupBy(month_label("transaction_date").alias("month_year"))
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            money_total(F.abs(F.col("amount"))).alias("__volume"),
            top_category().alias("top_merchant_category"),
        )
        .select(
            "month_year",
            F.col("transaction_count").cast("bigint"),
            F.coalesce(F.col("__volume").cast("double"), F.lit(0.0)).alias(
                "total_transaction_volume"
            ),
            F.coalesce(
                (F.col("__volume") / F.col("transaction_count")).cast("double"), F.lit(0.0)
            ).alias("avg_transaction_value"),
            F.coalesce("top_merchant_category", F.lit(UNKNOWN_CATEGORY)).alias(
                "top_merchant_category"
            ),
        )
    )


def monthly_portfolio_utilisation(summaries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per summary month: credits, debits and Σ avg_balance ÷ Σ current credit limit.

    The limit of a summary is that of its account (0 when the account does not exist); two
    summaries of one account and month both count. It is a ratio of sums, not a mean of ratios.
    """
    limits = accounts.select("account_id", F.col("credit_limit").alias("__limit"))
    with_limit = summaries.join(limits, "account_id", "left")
    return (
        with_limit.groupBy("month_year")
        .agg(
            F.count(F.lit(1)).alias("summary_rows"),
            money_sum("total_credits").alias("total_credits"),
            money_sum("total_debits").alias("total_debits"),
            money_total("avg_balance").alias("__balance"),
            money_total(F.coalesce(F.col("__limit"), F.lit(0.0))).alias("__limits"),
        )
        .select(
            "month_year",
            F.col("summary_rows").cast("bigint"),
            F.coalesce("total_credits", F.lit(0.0)).alias("total_credits"),
            F.coalesce("total_debits", F.lit(0.0)).alias("total_debits"),
            safe_ratio(F.col("__balance").cast("double"), F.col("__limits").cast("double")).alias(
                "avg_credit_utilisation"
            ),
        )
    )


def monthly_flagged_customers(flags: DataFrame) -> DataFrame:
    """Per month a flag was raised: distinct flagged customers, flags raised, open flags."""
    return (
        flags.groupBy(month_label("flag_date").alias("month_year"))
        .agg(
            F.count_distinct("customer_id").alias("flagged_customers_count"),
            F.count(F.lit(1)).alias("flags_raised"),
            F.count_if(~F.col("resolved")).alias("open_flags"),
        )
        .select(
            "month_year",
            F.col("flagged_customers_count").cast("bigint"),
            F.col("flags_raised").cast("bigint"),
            F.col("open_flags").cast("bigint"),
        )
    )


def monthly_openings(accounts: DataFrame) -> DataFrame:
    """Distinct accounts by month of `open_date`, any status."""
    return accounts.groupBy(month_label("open_date").alias("month_year")).agg(
        F.count_distinct("account_id").cast("bigint").alias("new_accounts_opened")
    )


def active_accounts(accounts: DataFrame) -> DataFrame:
    """One row: accounts whose status is exactly 'active' (today's count)."""
    return accounts.agg(
        F.count_if(F.col("status") == F.lit("active")).cast("bigint").alias(
            "total_active_accounts"
        )
    )


def month_spine(
    accounts: DataFrame, transactions: DataFrame, flags: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Every month label the four clean tables produce, with the sources that produce it."""
    sources = [
        ("in_summaries", summaries.select(F.col("month_year"))),
        ("in_transactions", transactions.select(month_label("transaction_date").alias("month_year"))),
        ("in_openings", accounts.select(month_label("open_date").alias("month_year"))),
        ("in_flags", flags.select(month_label("flag_date").alias("month_year"))),
    ]
    tagged = None
    for i, (_, months) in enumerate(sources):
        part = months.select("month_year", F.lit(i).alias("__source"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy("month_year").agg(
        *[F.bool_or(F.col("__source") == i).alias(name) for i, (name, _) in enumerate(sources)]
    )


def analytics_monthly(
    accounts: DataFrame, transactions: DataFrame, flags: DataFrame, summaries: DataFrame
) -> DataFrame:
    """The monthly analytics table, in ascending month order."""
    volume = monthly_transaction_volume(transactions).drop("transaction_count")
    utilisation = monthly_portfolio_utilisation(summaries, accounts).drop("summary_rows")
    flagged = monthly_flagged_customers(flags).select("month_year", "flagged_customers_count")
    openings = monthly_openings(accounts)
    # Every per-month result already holds one row per month it knows, so the union of their
    # keys is the month spine; outer joins of these small results assemble the table.
    assembled = (
        openings.join(volume, "month_year", "full_outer")
        .join(utilisation, "month_year", "full_outer")
        .join(flagged, "month_year", "full_outer")
    )
    # Today's count of active accounts, the same on every month: a scalar subquery that Spark
    # evaluates once and inlines as a constant.
    active = active_accounts(accounts).scalar()
    return (
        assembled.select(
            "month_year",
            F.coalesce(active, F.lit(0)).cast("bigint").alias("total_active_accounts"),
            F.coalesce("new_accounts_opened", F.lit(0)).cast("bigint").alias(
                "new_accounts_opened"
            ),
            F.coalesce("total_transaction_volume", F.lit(0.0)).alias("total_transaction_volume"),
            F.coalesce("avg_transaction_value", F.lit(0.0)).alias("avg_transaction_value"),
            F.coalesce("top_merchant_category", F.lit(UNKNOWN_CATEGORY)).alias(
                "top_merchant_category"
            ),
            F.coalesce("total_credits", F.lit(0.0)).alias("total_credits"),
            F.coalesce("total_debits", F.lit(0.0)).alias("total_debits"),
            F.coalesce("avg_credit_utilisation", F.lit(0.0)).alias("avg_credit_utilisation"),
            F.coalesce("flagged_customers_count", F.lit(0)).cast("bigint").alias(
                "flagged_customers_count"
            ),
        )
        .orderBy("month_year")
    )
