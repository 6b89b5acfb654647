"""Customer risk features at several dates, each built only from what was known at its end.

A model that is trained on features of the past must not see what was learned later: corrected
transactions, flags that were resolved since, accounts that changed hands. So every version of a row
counts for the dates between the extract that brought it and the next one of its key.

Facts are not copied to every date. They are first added up per account and range of dates for which
they hold, which Spark combines before the shuffle; only these sums are spread over the dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import as_money, safe_ratio
from ledgerlake.functions.ordering import greatest_row
from ledgerlake.operators.clean import apply_cleaning_rules
from ledgerlake.operators.risk import NO_TRANSACTION_DAYS, WINDOW_DAYS, severity_score
from ledgerlake.specs import ACCOUNT_MONTH_ENDS, MONTHLY_SUMMARIES, RISK_FLAGS, TRANSACTIONS, TableSpec

REAL_MONTH = r"^\d{4}-(0[1-9]|1[0-2])\z"
# Columns that give the range of dates for which a row holds: from the place of the first to before `until`.
FIRST, UNTIL, AT = "first_date", "until_date", "date_at"


def _dates_before(day: Column, dates: Sequence[date]) -> Column:
    """How many of the dates lie before `day`: the place of the first date that knows of it."""
    return sum((day > F.lit(d)).cast("int") for d in dates)


def known_versions(rows: DataFrame, spec: TableSpec, dates: Sequence[date]) -> DataFrame:
    """The cleaned versions of every key, each with the range of dates at whose end it was the latest."""
    others = [c for c in spec.content_columns if c != spec.key]
    extract = spec.extract_col
    following = F.lead(extract).over(Window.partitionBy(spec.key).orderBy(extract))
    versions = (
        rows.repartition(spec.key)
        .groupBy(spec.key, extract)
        .agg(greatest_row(others).alias("row"))
        .select(
            spec.key,
            "row.*",
            _dates_before(F.to_date(extract), dates).alias(FIRST),
            F.coalesce(_dates_before(F.to_date(following), dates), F.lit(len(dates))).alias(UNTIL),
        )
    )
    return apply_cleaning_rules(versions.where(F.col(FIRST) < F.col(UNTIL)), spec)


def _at_each_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn(AT, F.explode(F.sequence(FIRST, F.col(UNTIL) - 1))).drop(FIRST, UNTIL)


def _spread(ranges: DataFrame, key: str, sums: dict[str, Column]) -> DataFrame:
    """Add up per key and range of dates, then per key and date; `sums` maps columns to aggregates.

    Sums move to their key's partition as ranges, so one that holds for many dates moves once.
    """
    held = ranges.where(F.col(FIRST) < F.col(UNTIL))
    in_ranges = held.groupBy(key, FIRST, UNTIL).agg(*[c.alias(name) for name, c in sums.items()])
    return _at_each_date(in_ranges.repartition(key)).groupBy(key, AT).agg(*[c.alias(name) for name, c in sums.items()])


def _account_facts(transactions: DataFrame, summaries: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Per account and date: last booking, count and spend of the trailing window, debits and summaries."""
    booked, amount = F.col("transaction_date"), F.col("amount")
    last_recent = _dates_before(F.date_add(booked, WINDOW_DAYS + 1), dates)
    bookings = known_versions(transactions, TRANSACTIONS, dates)
    of_bookings = bookings.select(
        "account_id",
        F.inline(
            F.array(
                F.struct(
                    F.col(FIRST),
                    F.col(UNTIL),
                    booked.alias("last_booking"),
                    F.lit(0).alias("recent"),
                    F.lit(None).cast("decimal(20,2)").alias("spend"),
                ),
                F.struct(
                    F.col(FIRST),
                    F.when(booked.isNotNull(), F.least(UNTIL, last_recent)).alias(UNTIL),
                    F.lit(None).cast("date").alias("last_booking"),
                    F.lit(1).alias("recent"),
                    F.when(amount < 0, as_money(-amount)).alias("spend"),
                ),
            )
        ),
    )
    cleaned = apply_cleaning_rules(summaries.where(F.col("month_year").rlike(REAL_MONTH)), MONTHLY_SUMMARIES)
    of_summaries = cleaned.select(
        "account_id",
        _dates_before(F.try_to_date(F.concat("month_year", F.lit("-01")), "yyyy-MM-dd"), dates).alias(FIRST),
        F.lit(len(dates)).alias(UNTIL),
        as_money("total_debits").alias("debits"),
        F.lit(1).alias("summaries"),
    )
    sums = {name: F.sum(name) for name in ("recent", "spend", "debits", "summaries")}
    facts = of_bookings.unionByName(of_summaries, allowMissingColumns=True)
    return _spread(facts, "account_id", {"last_booking": F.max("last_booking"), **sums})


def _customer_flags(flags: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Per customer and date: flags raised so far, those still open then, and the highest severity."""
    cleaned = apply_cleaning_rules(flags, RISK_FLAGS).where("flag_date IS NOT NULL")
    raised, end = _dates_before(F.col("flag_date"), dates), F.lit(len(dates))
    closed = F.when(F.col("resolved"), _dates_before(F.col("resolved_date"), dates))
    ranges = cleaned.select(
        "customer_id",
        F.inline(
            F.array(
                F.struct(
                    raised.alias(FIRST),
                    end.alias(UNTIL),
                    F.lit(1).alias("flags"),
                    F.lit(0).alias("open_flags"),
                    severity_score(F.col("severity")).alias("severity"),
                ),
                F.struct(
                    raised.alias(FIRST),
                    F.coalesce(closed, end).alias(UNTIL),
                    F.lit(0).alias("flags"),
                    F.lit(1).alias("open_flags"),
                    F.lit(None).cast("bigint").alias("severity"),
                ),
            )
        ),
    )
    sums = {"flags": F.sum("flags"), "open_flags": F.sum("open_flags"), "severity": F.max("severity")}
    return _spread(ranges, "customer_id", sums)


def risk_features_as_known(
    accounts: DataFrame, transactions: DataFrame, flags: DataFrame, summaries: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """The columns of the risk feature table per customer and date, from raw tables.

    `accounts` holds successive extracts (see `ACCOUNT_MONTH_ENDS`) and `transactions` the whole feed. A
    flag counts from its date on, and as resolved from the date it was resolved; a summary counts from
    its month on. `dates` are in ascending order.
    """
    facts = _account_facts(transactions, summaries, dates)
    names = [c for c in facts.columns if c not in ("account_id", AT)]
    # An account's facts meet its states as one row, before either is spread over the dates.
    by_date = facts.groupBy("account_id").agg(
        F.map_from_entries(F.collect_list(F.struct(AT, F.struct(*names)))).alias("facts")
    )
    states = known_versions(accounts, ACCOUNT_MONTH_ENDS, dates).join(by_date, "account_id", "left")
    known = _at_each_date(states).withColumn("fact", F.col("facts")[F.col(AT)]).select("*", "fact.*")
    customers = known.groupBy("customer_id", AT).agg(
        F.sum(as_money("balance")).cast("double").alias("total_balance"),
        F.sum(as_money("credit_limit")).cast("double").alias("credit_limit"),
        F.count(F.lit(1)).alias("num_accounts"),
        F.max("last_booking").alias("last_booking"),
        *[F.sum(c).alias(c) for c in ("recent", "spend", "debits", "summaries")],
    )
    day = F.element_at(F.array(*[F.lit(d) for d in dates]), F.col(AT) + 1)

    def number(c: Column, default: int | float) -> Column:
        return F.coalesce(c, F.lit(default)).cast("double" if isinstance(default, float) else "bigint")

    return customers.join(_customer_flags(flags, dates), ["customer_id", AT], "left").select(
        "customer_id",
        number(F.col("total_balance"), 0.0).alias("total_balance"),
        "num_accounts",
        number(F.datediff(day, "last_booking"), NO_TRANSACTION_DAYS).alias("days_since_last_transaction"),
        number(F.col("recent"), 0).alias("transaction_count_90d"),
        number(F.col("spend"), 0.0).alias("total_spend_90d"),
        number(F.col("flags"), 0).alias("num_risk_flags"),
        F.coalesce(F.col("open_flags") > 0, F.lit(False)).alias("has_unresolved_flag"),
        number(F.col("severity"), 0).alias("max_flag_severity"),
        number(F.col("debits").cast("double") / F.col("summaries"), 0.0).alias("avg_monthly_debits"),
        safe_ratio(F.col("total_balance"), F.col("credit_limit")).alias("credit_utilisation_ratio"),
        day.cast("string").alias("scoring_date"),
    )
