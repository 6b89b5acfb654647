"""Incremental serving updates, multi-date scoring and change feeds of the risk features.

After a new transaction extract only the customers and months it touches are recomputed: the
history, compared with the clean table, names the changed transactions; their old and new rows name the affected
accounts (hence customers) and booking months. Risk features are rebuilt from the facts of the
affected customers only, monthly transaction columns from the affected months only, and the
results replace those rows of the stored serving tables.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_label
from ledgerlake.operators.monthly import (
    UNKNOWN_CATEGORY,
    monthly_flagged_customers,
    monthly_openings,
    monthly_transaction_volume,
    active_accounts,
)
from ledgerlake.operators.risk import (
    NO_TRANSACTION_DAYS,
    WINDOW_DAYS,
    account_owners,
    customer_account_rollup,
    customer_average_debits,
    customer_flag_rollup,
    risk_features,
)
from ledgerlake.functions.money import as_money
from ledgerlake.plans.refresh import MONTHLY_TABLE, RISK_TABLE, Platform, Step


def apply_transaction_extract(
    platform: Platform, extract: DataFrame, as_of: date, processed_at: datetime
) -> list[Step]:
    """Version a new transaction extract and update silver and both serving tables in place."""
    spark = platform.spark
    inserted = platform.ingest("transactions", extract).inserted_rows
    # The clean table is written last: a run that stops before finds the same rows to update.
    old_rows, fresh, transactions = platform.stale_clean_rows("transactions", processed_at)

    touched = old_rows.select("account_id", "transaction_date").unionByName(
        fresh.select("account_id", "transaction_date")
    )
    accounts = platform.silver("customer_accounts")
    flags = platform.silver("risk_flags")
    summaries = platform.silver("monthly_summaries")

    # Risk features of the affected customers, recomputed from their facts only.
    customers = (
        touched.select("account_id").distinct()
        .join(account_owners(accounts), "account_id", "inner")
        .select("customer_id").distinct()
    )
    acc = accounts.join(customers, "customer_id", "left_semi")
    tx = transactions.join(acc.select("account_id"), "account_id", "left_semi")
    fl = flags.join(customers, "customer_id", "left_semi")
    su = summaries.join(acc.select("account_id"), "account_id", "left_semi")
    updated = risk_features(acc, tx, fl, su, as_of)
    old_risk = platform.gold(RISK_TABLE)
    risk = old_risk.join(customers, "customer_id", "left_anti").unionByName(updated)
    risk_rows = platform.store.write(risk, "gold", RISK_TABLE, mode="replace")

    # Monthly table: transaction columns of the affected months.
    months = touched.select(month_label("transaction_date").alias("month_year")).distinct()
    volume = monthly_transaction_volume(
        transactions.join(
            months, month_label("transaction_date") == months["month_year"], "left_semi"
        )
    ).drop("transaction_count")
    other_months = (
        monthly_openings(accounts).select("month_year")
        .unionByName(monthly_flagged_customers(flags).select("month_year"))
        .unionByName(summaries.select("month_year"))
        .join(months, "month_year", "left_semi")
        .distinct()
    )
    old_monthly = platform.gold(MONTHLY_TABLE)
    kept = old_monthly.join(months, "month_year", "left_anti")
    affected_old = old_monthly.join(months, "month_year", "left_semi").drop(
        "total_transaction_volume", "avg_transaction_value", "top_merchant_category"
    )
    present = volume.select("month_year").unionByName(other_months).distinct()
    active = active_accounts(accounts).scalar()
    rebuilt = (
        present.join(affected_old, "month_year", "left")
        .join(volume, "month_year", "left")
        .select(
            "month_year",
            F.coalesce("total_active_accounts", active).cast("bigint").alias("total_active_accounts"),
            F.coalesce("new_accounts_opened", F.lit(0)).cast("bigint").alias("new_accounts_opened"),
            F.coalesce("total_transaction_volume", F.lit(0.0)).alias("total_transaction_volume"),
            F.coalesce("avg_transaction_value", F.lit(0.0)).alias("avg_transaction_value"),
            F.coalesce("top_merchant_category", F.lit(UNKNOWN_CATEGORY)).alias("top_merchant_category"),
            F.coalesce("total_credits", F.lit(0.0)).alias("total_credits"),
            F.coalesce("total_debits", F.lit(0.0)).alias("total_debits"),
            F.coalesce("avg_credit_utilisation", F.lit(0.0)).alias("avg_credit_utilisation"),
            F.coalesce("flagged_customers_count", F.lit(0)).cast("bigint").alias("flagged_customers_count"),
        )
    )
    monthly = kept.unionByName(rebuilt).orderBy("month_year").checkpoint(eager=True)
    monthly_rows = platform.store.write(monthly, "gold", MONTHLY_TABLE, mode="replace")
    platform.store.write(transactions, "silver", "transactions", mode="replace")
    return [
        Step("bronze", "transactions", None, inserted),
        Step("gold", RISK_TABLE, None, risk_rows),
        Step("gold", MONTHLY_TABLE, None, monthly_rows),
    ]


def risk_features_at_dates(
    accounts: DataFrame,
    transactions: DataFrame,
    flags: DataFrame,
    summaries: DataFrame,
    dates: list[date],
) -> DataFrame:
    """Risk features at several scoring dates in one pass over the transactions.

    Only recency and the 90-day window depend on the date, so the account, flag and summary
    parts are computed once and the transactions are aggregated once, with one conditional
    count and sum per date. Each date's rows equal a separate run at that date.
    """
    amount = F.col("amount")
    per_account_aggs = [F.max("transaction_date").alias("last_transaction_date")]
    for i, d in enumerate(dates):
        recent = F.col("transaction_date") >= F.date_sub(F.lit(d), WINDOW_DAYS)
        per_account_aggs += [
            F.count_if(recent).alias(f"c{i}"),
            F.sum(as_money(F.when(recent & (amount < 0), -amount))).alias(f"s{i}"),
        ]
    per_account = transactions.groupBy("account_id").agg(*per_account_aggs)
    per_customer = (
        per_account.join(account_owners(accounts), "account_id", "inner")
        .groupBy("customer_id")
        .agg(
            F.max("last_transaction_date").alias("last_transaction_date"),
            *[F.sum(f"c{i}").alias(f"c{i}") for i in range(len(dates))],
            *[F.sum(f"s{i}").alias(f"s{i}") for i in range(len(dates))],
        )
    )
    per_date = per_customer.select(
        "customer_id",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(d.isoformat()).alias("scoring_date"),
                        F.datediff(F.lit(d), F.col("last_transaction_date")).cast("bigint").alias(
                            "days_since_last_transaction"
                        ),
                        F.col(f"c{i}").cast("bigint").alias("transaction_count_90d"),
                        F.col(f"s{i}").cast("double").alias("total_spend_90d"),
                    )
                    for i, d in enumerate(dates)
                ]
            )
        ),
    )
    rollup = customer_account_rollup(accounts)
    flag_rollup = customer_flag_rollup(flags).drop("open_flags")
    debits = customer_average_debits(accounts, summaries)
    base = (
        rollup.join(flag_rollup, "customer_id", "left")
        .join(debits, "customer_id", "left")
        # Every customer is scored at every requested date.
        .withColumn("scoring_date", F.explode(F.array(*[F.lit(d.isoformat()) for d in dates])))
    )
    joined = base.join(per_date, ["customer_id", "scoring_date"], "left")
    return joined.select(
        "customer_id",
        "total_balance",
        "num_accounts",
        F.coalesce("days_since_last_transaction", F.lit(NO_TRANSACTION_DAYS)).cast("bigint").alias(
            "days_since_last_transaction"
        ),
        F.coalesce("transaction_count_90d", F.lit(0)).cast("bigint").alias("transaction_count_90d"),
        F.coalesce("total_spend_90d", F.lit(0.0)).alias("total_spend_90d"),
        F.coalesce("num_risk_flags", F.lit(0)).cast("bigint").alias("num_risk_flags"),
        F.coalesce("has_unresolved_flag", F.lit(False)).alias("has_unresolved_flag"),
        F.coalesce("max_flag_severity", F.lit(0)).cast("bigint").alias("max_flag_severity"),
        F.coalesce("avg_monthly_debits", F.lit(0.0)).alias("avg_monthly_debits"),
        "credit_utilisation_ratio",
        "scoring_date",
    )


def risk_features_change_feed(scored: DataFrame, previous: date, current: date) -> DataFrame:
    """New, changed and removed customers between two scoring dates of a risk-feature table.

    Each customer's two rows meet in one aggregate, so `scored` is computed only once.
    """
    features = F.struct(*[c for c in scored.columns if c not in ("customer_id", "scoring_date")])

    def at(day: date):
        return F.max(F.when(F.col("scoring_date") == day.isoformat(), features))

    kind = (
        F.when(F.col("old").isNull(), F.lit("new"))
        .when(F.col("new").isNull(), F.lit("removed"))
        .when(~F.col("old").eqNullSafe(F.col("new")), F.lit("changed"))
    )
    return (
        scored.groupBy("customer_id")
        .agg(at(previous).alias("old"), at(current).alias("new"))
        .select(
            "customer_id",
            kind.alias("change_kind"),
            "new.days_since_last_transaction",
            "new.transaction_count_90d",
            "new.total_spend_90d",
        )
        .where(F.col("change_kind").isNotNull())
    )
