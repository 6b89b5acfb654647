"""One document per customer, for applications that look customers up by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.clean import UNKNOWN

ACCOUNT = (
    "account_id", "customer_name", "account_type", "open_date", "status",
    "credit_limit", "balance", "currency", "branch_code",
)
TRANSACTION = (
    "transaction_id", "account_id", "transaction_date", "amount",
    "transaction_type", "merchant_category", "status",
)
FLAG = ("flag_id", "flag_type", "flag_date", "severity")
LATEST = 10


def _age(day: str) -> Column:
    """A number that falls as dates get later; missing dates have the greatest."""
    return F.coalesce(-F.unix_date(day), F.lit(2**31 - 1))


def _entries(columns: tuple[str, ...], *order: Column) -> Column:
    """Aggregate: the rows of a group as structs of `columns`, in ascending `order`."""
    sort_key = [key.alias(f"key_{n}") for n, key in enumerate(order)]
    rows = F.collect_list(F.struct(*sort_key, F.struct(*columns).alias("entry")))
    return F.transform(F.sort_array(rows), lambda row: row["entry"])


def _latest(transactions: DataFrame, key: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(key).orderBy(_age("transaction_date"), "transaction_id"))
    return transactions.withColumn("rank", rank).where(F.col("rank") <= LATEST).drop("rank")


def customer_profiles(accounts: DataFrame, transactions: DataFrame, flags: DataFrame) -> DataFrame:
    """Every known customer with all accounts, the latest transactions and the open flags.

    Takes the clean tables. Accounts without a known owner are in no document. Only an account's own latest
    transactions meet its owner: Spark cuts the others before the shuffle, so a very busy account
    costs no more than a quiet one.
    """
    owned = accounts.where(F.col("customer_id") != UNKNOWN)
    profiles = owned.groupBy("customer_id").agg(_entries(ACCOUNT, F.col("account_id")).alias("accounts"))
    of_accounts = _latest(transactions.select(*TRANSACTION), "account_id")
    of_customers = _latest(of_accounts.join(owned.select("account_id", "customer_id"), "account_id"), "customer_id")
    latest = of_customers.groupBy("customer_id").agg(
        _entries(TRANSACTION, _age("transaction_date"), F.col("transaction_id")).alias("latest_transactions")
    )
    open_flags = flags.where(~F.col("resolved")).groupBy("customer_id").agg(
        _entries(FLAG, _age("flag_date"), F.col("flag_id")).alias("open_flags")
    )
    joined = profiles.join(latest, "customer_id", "left").join(open_flags, "customer_id", "left")
    return joined.select(
        "customer_id",
        "accounts",
        F.coalesce("latest_transactions", F.array()).alias("latest_transactions"),
        F.coalesce("open_flags", F.array()).alias("open_flags"),
    )
