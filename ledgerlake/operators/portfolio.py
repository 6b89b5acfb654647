"""Movement of the portfolio balance from month end to month end."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import as_money
from ledgerlake.functions.ordering import greatest_row

# An account's state at a month end is its latest row; of rows with the same time, the greatest.
STATE = ("extracted_at", "customer_id", "status", "credit_limit", "balance")


def _total(c: Column) -> Column:
    return F.coalesce(F.sum(c).cast("double"), F.lit(0.0))


def portfolio_balance_bridge(
    month_ends: DataFrame, accounts: DataFrame, first: date, last: date
) -> DataFrame:
    """Opening balance, new accounts, change on existing ones and closing balance per month.

    One row per currency and month from `first` to `last`, both given by their first day. An
    account that misses an extract keeps its earlier state. Accounts are partitioned once; each has
    one state per month at most, so the window over its states stays short.
    """
    month = F.trunc(F.col("extracted_at").cast("date"), "month")
    states = (
        month_ends.where(month <= F.lit(last))
        .repartition("account_id")
        .groupBy("account_id", month.alias("month"))
        .agg(greatest_row(STATE).alias("state"))
        .select(
            "account_id",
            "month",
            F.coalesce(as_money("state.balance"), F.lit(0).cast("decimal(20,2)")).alias("balance"),
        )
    )
    by_month = Window.partitionBy("account_id").orderBy("month")
    # The month before the account's next state, up to which this one holds.
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.lit(last))
    held = states.withColumns({"before": F.lag("balance").over(by_month), "until": until}).join(
        accounts.select("account_id", "currency"), "account_id", "left"
    )
    monthly = held.withColumn("at", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))))
    monthly = monthly.where(F.col("at") >= F.lit(first)).withColumn(
        "opening", F.when(F.col("at") == F.col("month"), F.col("before")).otherwise(F.col("balance"))
    )
    is_new = F.col("opening").isNull()
    return monthly.groupBy(
        F.date_format("at", "yyyy-MM").alias("month_year"),
        F.coalesce("currency", F.lit("unknown")).alias("currency"),
    ).agg(
        _total(F.col("opening")).alias("opening_balance"),
        F.count_if(is_new).alias("new_accounts"),
        _total(F.when(is_new, F.col("balance"))).alias("new_account_balance"),
        _total(F.col("balance") - F.col("opening")).alias("existing_change"),
        _total(F.col("balance")).alias("closing_balance"),
        F.count(F.lit(1)).alias("closing_accounts"),
    )
