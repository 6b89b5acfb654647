"""Groups of customers linked by accounts that changed hands, and what each group owes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.clean import UNKNOWN
from ledgerlake.operators.risk import customer_account_rollup, customer_flag_rollup


def account_owners_ever(*tables: DataFrame) -> DataFrame:
    """(account_id, customer_id) of every owner that any of the raw tables gives an account."""
    found = None
    for table in tables:
        owners = table.select("account_id", "customer_id").where(F.col("customer_id") != UNKNOWN)
        found = owners if found is None else found.unionByName(owners)
    return found.distinct()


def linked_customers(owners: DataFrame) -> DataFrame:
    """(customer_id, group_id) of all customers who share an account with another, also over others.

    A group's id is its smallest customer_id. In each round every customer, and the customer that
    leads their group so far, takes the smallest leader found on their accounts, and then that leader's own
    leader. So chains shorten by more than one link a round. Rounds end when no leader changes.
    """
    shared = owners.groupBy("account_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("account_id")
    links = owners.join(shared, "account_id", "left_semi").checkpoint(eager=True)
    groups = links.select("customer_id", F.col("customer_id").alias("group_id")).distinct().checkpoint(eager=True)
    while True:
        placed = links.join(groups, "customer_id")
        smallest = placed.groupBy("account_id").agg(F.min("group_id").alias("smallest"))
        offers = placed.join(smallest, "account_id")
        offered = offers.select("customer_id", "smallest").unionByName(
            offers.select(F.col("group_id").alias("customer_id"), "smallest")
        )
        nearest = offered.groupBy("customer_id").agg(F.min("smallest").alias("leader")).checkpoint(eager=True)
        leaders = nearest.select(F.col("customer_id").alias("leader"), F.col("leader").alias("group_id"))
        moved = nearest.join(leaders, "leader").select("customer_id", "group_id").checkpoint(eager=True)
        if moved.join(groups, ["customer_id", "group_id"], "left_anti").isEmpty():
            return groups
        groups = moved


def linked_exposure(members: DataFrame, accounts: DataFrame, flags: DataFrame) -> DataFrame:
    """Accounts, exposure and flags of each group of `members`, from the clean tables.

    Flags count for members without an account too.
    """

    def by_group(table: DataFrame) -> DataFrame:
        grouped = table.join(members, "customer_id")
        return grouped.withColumn("customer_id", F.col("group_id")).drop("group_id")

    sizes = members.groupBy(F.col("group_id").alias("customer_id")).agg(F.count(F.lit(1)).alias("customers"))
    owned = customer_account_rollup(by_group(accounts))
    flagged = customer_flag_rollup(by_group(flags))
    joined = sizes.join(owned, "customer_id", "left").join(flagged, "customer_id", "left")
    absent = {
        "num_accounts": 0, "total_balance": 0.0, "total_credit_limit": 0.0, "credit_utilisation_ratio": 0.0,
        "num_risk_flags": 0, "has_unresolved_flag": False, "max_flag_severity": 0,
    }
    return joined.select(F.col("customer_id").alias("group_id"), "customers", *absent).fillna(absent)
