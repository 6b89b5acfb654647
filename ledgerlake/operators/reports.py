"""Analytical reports over the clean tables: orphans, reconciliation, daily and running flows,
currency and account-type splits, lateness, future-dated bookings, dormancy, flag resolution
and ageing, and branch summaries.

Fact tables are aggregated per account (and month or day) before they meet the accounts, so each
join carries a few rows per account; aggregates combine map-side, which absorbs the busiest
accounts before any shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_label, parse_iso_date
from ledgerlake.functions.money import as_money, money_sum, money_total, safe_ratio
from ledgerlake.operators.risk import NO_TRANSACTION_DAYS, WINDOW_DAYS



def _credits(c=None):
    c = F.col("amount") if c is None else c
    return money_sum(F.when(c > 0, c))


def _debits(c=None):
    c = F.col("amount") if c is None else c
    return money_sum(F.when(c < 0, -c))


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0.0)).alias(c)


def orphan_references(
    accounts: DataFrame, transactions: DataFrame, flags: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Rows that reference a missing account (or a customer without an account)."""
    account_ids = accounts.select("account_id").distinct()
    customer_ids = accounts.select("customer_id").distinct()

    def measure(facts, ref, known, amount, table):
        orphans = facts.join(known, ref, "left_anti")
        return orphans.agg(
            F.lit(table).alias("table_name"),
            F.count(F.lit(1)).cast("bigint").alias("orphan_rows"),
            F.count_distinct(ref).cast("bigint").alias("orphan_keys"),
            (money_sum(amount) if amount is not None else F.lit(None).cast("double")).alias(
                "orphan_amount"
            ),
        )

    return (
        measure(transactions, "account_id", account_ids, F.abs(F.col("amount")), "transactions")
        .unionByName(
            measure(summaries, "account_id", account_ids, F.col("total_debits"), "monthly_summaries")
        )
        .unionByName(measure(flags, "customer_id", customer_ids, None, "risk_flags"))
    )


def summary_transaction_reconciliation(summaries: DataFrame, transactions: DataFrame) -> DataFrame:
    """Summaries against the transactions themselves, per account and month."""
    s = summaries.groupBy("account_id", "month_year").agg(
        F.count(F.lit(1)).alias("summary_rows"),
        money_total("total_credits").alias("__sc"),
        money_total("total_debits").alias("__sd"),
    )
    t = transactions.groupBy(
        "account_id", month_label("transaction_date").alias("month_year")
    ).agg(
        F.count(F.lit(1)).alias("tx_count"),
        money_total(F.when(F.col("amount") > 0, F.col("amount"))).alias("__tc"),
        money_total(F.when(F.col("amount") < 0, -F.col("amount"))).alias("__td"),
    )
    zero = F.lit(0).cast("decimal(30,2)")
    joined = s.join(t, ["account_id", "month_year"], "full_outer").select(
        "account_id",
        "month_year",
        F.coalesce("summary_rows", F.lit(0)).cast("bigint").alias("summary_rows"),
        F.coalesce("__sc", zero).alias("__sc"),
        F.coalesce("__sd", zero).alias("__sd"),
        F.coalesce("tx_count", F.lit(0)).cast("bigint").alias("tx_count"),
        F.coalesce("__tc", zero).alias("__tc"),
        F.coalesce("__td", zero).alias("__td"),
    )
    return joined.select(
        "account_id",
        "month_year",
        "summary_rows",
        F.col("__sc").cast("double").alias("summary_credits"),
        F.col("__sd").cast("double").alias("summary_debits"),
        "tx_count",
        F.col("__tc").cast("double").alias("tx_credits"),
        F.col("__td").cast("double").alias("tx_debits"),
        (F.col("__sc") - F.col("__tc")).cast("double").alias("credit_gap"),
        (F.col("__sd") - F.col("__td")).cast("double").alias("debit_gap"),
    )


def account_daily_net_flow(transactions: DataFrame) -> DataFrame:
    """Money in, out and net per account and booking day (undated rows left out)."""
    return (
        transactions.where(F.col("transaction_date").isNotNull())
        .groupBy("account_id", "transaction_date")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("tx_count"),
            _credits().alias("credits"),
            _debits().alias("debits"),
            money_sum(F.col("amount")).alias("net"),
        )
        .select("account_id", "transaction_date", "tx_count", _zero("credits"), _zero("debits"), _zero("net"))
    )


def running_account_flow(transactions: DataFrame) -> DataFrame:
    """Running net amount of each account, transaction by transaction.

    Order: transaction_date, then transaction_id. A single busy account would put all its rows
    into one window task, so the prefix sum runs in two levels: totals per account and day
    (an aggregate, combined map-side) are prefix-summed per account over its days, which is one
    row per active day; each day's rows are then numbered and summed within (account, day)
    windows and shifted by the day's offset. No task holds more than one account-day.
    """
    dated = transactions.where(F.col("transaction_date").isNotNull()).select(
        "transaction_id", "account_id", "transaction_date", "amount"
    )
    money = F.coalesce(as_money(F.col("amount")), F.lit(0).cast("decimal(20,2)"))
    days = dated.groupBy("account_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("__n"), F.sum(money).alias("__s")
    )
    before = Window.partitionBy("account_id").orderBy("transaction_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = days.select(
        "account_id",
        "transaction_date",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__seq0"),
        F.coalesce(F.sum("__s").over(before), F.lit(0)).alias("__sum0"),
    )
    within = Window.partitionBy("account_id", "transaction_date").orderBy("transaction_id")
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        dated.join(offsets, ["account_id", "transaction_date"], "inner")
        .select(
            "transaction_id",
            "account_id",
            "transaction_date",
            "amount",
            (F.col("__seq0") + F.row_number().over(within)).cast("bigint").alias("seq"),
            (F.col("__sum0") + F.sum(money).over(upto)).cast("double").alias("running_net"),
        )
    )


def _per_account_month(transactions: DataFrame) -> DataFrame:
    """Transactions reduced to one row per account and booking month."""
    return transactions.groupBy(
        "account_id", month_label("transaction_date").alias("month_year")
    ).agg(
        F.count(F.lit(1)).alias("__n"),
        money_total(F.abs(F.col("amount"))).alias("__vol"),
        money_total(F.col("amount")).alias("__net"),
        money_total(F.when(F.col("amount") < 0, -F.col("amount"))).alias("__spend"),
        money_total(F.when(F.col("amount") > 0, F.col("amount"))).alias("__income"),
    )


def monthly_currency_volume(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Volume per month and currency of the booked account (null when the account is absent)."""
    per = _per_account_month(transactions)
    joined = per.join(accounts.select("account_id", "currency"), "account_id", "left")
    return joined.groupBy("month_year", "currency").agg(
        F.sum("__n").cast("bigint").alias("tx_count"),
        F.coalesce(F.sum("__vol").cast("double"), F.lit(0.0)).alias("total_volume"),
        F.coalesce(F.sum("__net").cast("double"), F.lit(0.0)).alias("net_amount"),
    )


def account_type_monthly_rollup(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Volume by account type and month, with per-type subtotals and a grand total."""
    per = _per_account_month(transactions)
    typed = per.join(accounts.select("account_id", "account_type"), "account_id", "left").select(
        F.coalesce("account_type", F.lit("unmatched")).alias("account_type"),
        "month_year",
        "__n",
        "__vol",
    )
    rolled = typed.rollup("account_type", "month_year").agg(
        F.grouping_id().alias("__g"),
        F.sum("__n").cast("bigint").alias("tx_count"),
        F.coalesce(F.sum("__vol").cast("double"), F.lit(0.0)).alias("volume"),
    )
    level = (
        F.when(F.col("__g") == 0, F.lit("type_month"))
        .when(F.col("__g") == 1, F.lit("type"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(level.alias("level"), "account_type", "month_year", "tx_count", "volume")


def customer_monthly_spend(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Spending and income per customer and month over all of the customer's accounts."""
    per = _per_account_month(transactions)
    owned = per.join(accounts.select("account_id", "customer_id"), "account_id", "inner")
    return owned.groupBy("customer_id", "month_year").agg(
        F.sum("__n").cast("bigint").alias("tx_count"),
        F.coalesce(F.sum("__spend").cast("double"), F.lit(0.0)).alias("spend"),
        F.coalesce(F.sum("__income").cast("double"), F.lit(0.0)).alias("income"),
    )


def late_arrivals(raw_transactions: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per extraction day: rows, undated rows, late rows and lateness statistics."""
    lateness = F.datediff(
        F.to_date(F.col("extracted_at")), parse_iso_date(F.col("transaction_date"))
    )
    return (
        raw_transactions.select(
            F.to_date("extracted_at").alias("extraction_date"), lateness.alias("__late")
        )
        .groupBy("extraction_date")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_if(F.col("__late").isNull()).cast("bigint").alias("undated_rows"),
            F.count_if(F.col("__late") > late_after_days).cast("bigint").alias("late_rows"),
            F.max("__late").cast("int").alias("max_lateness_days"),
            F.avg("__late").alias("mean_lateness_days"),
        )
    )


def future_dated(transactions: DataFrame, as_of: date) -> DataFrame:
    """Transactions booked after `as_of`, with how many days ahead."""
    return transactions.where(F.col("transaction_date") > F.lit(as_of)).select(
        "transaction_id",
        "account_id",
        "transaction_date",
        "amount",
        "status",
        F.datediff("transaction_date", F.lit(as_of)).cast("int").alias("days_ahead"),
    )


def dormant_active_accounts(accounts: DataFrame, transactions: DataFrame, as_of: date) -> DataFrame:
    """Accounts with status exactly 'active' and no transaction in the trailing 90-day window."""
    recent = F.col("transaction_date") >= F.date_sub(F.lit(as_of), WINDOW_DAYS)
    activity = transactions.groupBy("account_id").agg(
        F.max("transaction_date").alias("last_transaction_date"),
        F.count_if(recent).alias("__recent"),
    )
    active = accounts.where(F.col("status") == F.lit("active")).select(
        "account_id", "customer_id", "balance"
    )
    return (
        active.join(activity, "account_id", "left")
        .where(F.coalesce("__recent", F.lit(0)) == 0)
        .select(
            "account_id",
            "customer_id",
            "balance",
            "last_transaction_date",
            F.coalesce(
                F.datediff(F.lit(as_of), F.col("last_transaction_date")),
                F.lit(NO_TRANSACTION_DAYS),
            ).cast("bigint").alias("days_since_last_transaction"),
        )
    )


def flag_resolution_time(flags: DataFrame) -> DataFrame:
    """Per flag type: flags, resolved flags, timed flags and resolution days."""
    timed = F.col("resolved") & F.col("flag_date").isNotNull() & F.col("resolved_date").isNotNull()
    days = F.when(timed, F.datediff("resolved_date", "flag_date"))
    return flags.groupBy("flag_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("flags"),
        F.count_if(F.col("resolved")).cast("bigint").alias("resolved_flags"),
        F.count_if(timed).cast("bigint").alias("timed_flags"),
        F.avg(days).alias("mean_days"),
        F.min(days).cast("int").alias("min_days"),
        F.max(days).cast("int").alias("max_days"),
    )


def open_flag_aging(flags: DataFrame, as_of: date) -> DataFrame:
    """Open flags by severity (as stored) and age bucket, with distinct customers."""
    age = F.datediff(F.lit(as_of), F.col("flag_date"))
    bucket = (
        F.when(F.col("flag_date").isNull(), F.lit("undated"))
        .when(age <= 30, F.lit("0-30"))
        .when(age <= 90, F.lit("31-90"))
        .when(age <= 180, F.lit("91-180"))
        .otherwise(F.lit("181+"))
    )
    return (
        flags.where(~F.col("resolved"))
        .groupBy("severity", bucket.alias("age_bucket"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("open_flags"),
            F.count_distinct("customer_id").cast("bigint").alias("customers"),
        )
    )


def branch_portfolio(accounts: DataFrame) -> DataFrame:
    """Per branch: accounts, customers, active accounts, balances, limits and utilisation."""
    return (
        accounts.groupBy("branch_code")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("accounts"),
            F.count_distinct("customer_id").cast("bigint").alias("customers"),
            F.count_if(F.col("status") == F.lit("active")).cast("bigint").alias("active_accounts"),
            money_sum("balance").alias("total_balance"),
            money_sum("credit_limit").alias("total_credit_limit"),
        )
        .select(
            "branch_code", "accounts", "customers", "active_accounts",
            _zero("total_balance"), _zero("total_credit_limit"),
        )
        .withColumn("utilisation", safe_ratio(F.col("total_balance"), F.col("total_credit_limit")))
    )
