"""Approximate aggregates: distinct customers, amount quantiles and heavy-hitter accounts.

They rely on Spark's mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind `percentile_approx`), so each group's state has a fixed size
and combines map-side whatever the group's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_label

# Relative standard deviation of the distinct-count sketch (well inside a 5% error bound).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_monthly_distinct_customers(
    transactions: DataFrame, accounts: DataFrame, flags: DataFrame
) -> DataFrame:
    """Estimated distinct transacting and flagged customers per month."""
    per_account = transactions.groupBy(
        "account_id", month_label("transaction_date").alias("month_year")
    ).agg(F.count(F.lit(1)).alias("__n"))
    transacting = (
        per_account.join(accounts.select("account_id", "customer_id"), "account_id", "inner")
        .groupBy("month_year")
        .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("transacting_customers_est"))
    )
    flagged = flags.groupBy(month_label("flag_date").alias("month_year")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("flagged_customers_est")
    )
    return (
        transacting.join(flagged, "month_year", "full_outer")
        .select(
            "month_year",
            F.coalesce("transacting_customers_est", F.lit(0)).cast("bigint").alias(
                "transacting_customers_est"
            ),
            F.coalesce("flagged_customers_est", F.lit(0)).cast("bigint").alias(
                "flagged_customers_est"
            ),
        )
        .where((F.col("transacting_customers_est") > 0) | (F.col("flagged_customers_est") > 0))
    )


def approx_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Per month and merchant category: exact count, approximate p50, p90 and p99 of |amount|."""
    size = F.abs(F.col("amount"))
    return (
        transactions.groupBy(
            month_label("transaction_date").alias("month_year"), "merchant_category"
        )
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("tx_count"),
            F.percentile_approx(size, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("__q"),
        )
        .select(
            "month_year",
            "merchant_category",
            "tx_count",
            F.col("__q")[0].alias("p50"),
            F.col("__q")[1].alias("p90"),
            F.col("__q")[2].alias("p99"),
        )
    )


def heavy_hitter_accounts(raw_transactions: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Accounts carrying at least `min_share` of the feed's rows (null accounts ignored).

    Row counts per account are an aggregate combined map-side, so the busiest account costs no
    more than any other; the threshold compares against the total as a scalar subquery.
    """
    booked = raw_transactions.where(F.col("account_id").isNotNull())
    total = booked.agg(F.count(F.lit(1))).scalar()
    return (
        booked.groupBy("account_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("est_rows"))
        .where(F.col("est_rows") >= total * F.lit(min_share))
    )
