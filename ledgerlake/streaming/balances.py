"""Running balance of every account over the transaction stream, with alerts at the credit limit.

Transactions count in the order of their extract times, then of their ids. Each batch starts from the
balances that the one before it left and stores its alerts under its own number, so a batch that is run
again after a restart neither repeats an alert nor counts a transaction twice.

An account's transactions are first added up per extract. Balances, limits and whether the account was
over its limit are carried from extract to extract on these sums, and only then down to the single
transactions of an extract. So even an account with a tenth of the feed never fills one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.dates import zone_free
from ledgerlake.functions.money import as_money
from ledgerlake.functions.ordering import greatest_row
from ledgerlake.session import stored
from ledgerlake.specs import ACCOUNT_MONTH_ENDS
from ledgerlake.streaming.windows import BATCH, DeduplicatedFeed

ALERTS = (
    T.StructType()
    .add("transaction_id", T.StringType())
    .add("account_id", T.StringType())
    .add("extracted_at", T.TimestampNTZType())
    .add("balance", T.DoubleType())
    .add("credit_limit", T.DoubleType())
)
BALANCES = (
    T.StructType().add("account_id", T.StringType()).add("owed", T.DecimalType(38, 2)).add("was_over", T.BooleanType())
)


def _money(c: str) -> Column:
    return F.coalesce(as_money(c), F.lit(0).cast("decimal(20,2)"))


def account_states(extracts: DataFrame) -> DataFrame:
    """(account_id, at, credit_limit, balance): the greatest row of each account in each extract."""
    others = [c for c in ACCOUNT_MONTH_ENDS.content_columns if c != "account_id"]
    rows = extracts.groupBy("account_id", F.col("extracted_at").alias("at")).agg(greatest_row(others).alias("row"))
    return rows.select(
        "account_id", "at", _money("row.credit_limit").alias("credit_limit"), _money("row.balance").alias("balance")
    )


def follow_balances(
    transactions: DataFrame, states: DataFrame, before: DataFrame, start: datetime
) -> tuple[DataFrame, DataFrame]:
    """(alerts, balances after the transactions), given the balances `before` them.

    An account that `before` does not hold starts with its balance at `start`, or 0 if it had none.
    """
    owed = transactions.where("account_id IS NOT NULL").select(
        "account_id", F.col("extracted_at").alias("at"), "transaction_id", (-_money("amount")).alias("change")
    )
    # Per extract: the sum of changes, and the limit known just before it.
    sums = owed.groupBy("account_id", "at").agg(F.sum("change").alias("change"))
    by_time = Window.partitionBy("account_id").orderBy("at", F.col("change").isNull())
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    timeline = sums.unionByName(states.select("account_id", "at", "credit_limit"), allowMissingColumns=True)
    limited = timeline.withColumn("credit_limit", F.last("credit_limit", ignorenulls=True).over(so_far)).where(
        "change IS NOT NULL"
    )
    opening = (
        states.where(F.col("at") < zone_free(start)).groupBy("account_id").agg(F.max_by("balance", "at").alias("opening"))
    )
    known = limited.join(before, "account_id", "left").join(opening, "account_id", "left")
    first = F.coalesce("owed", "opening", F.lit(0)).cast("decimal(38,2)")
    extracts = known.withColumn("after", (first + F.sum("change").over(so_far)).cast("decimal(38,2)")).withColumn(
        "over", F.coalesce(F.col("after") > F.col("credit_limit"), F.lit(False))
    )
    extracts = extracts.select(
        "account_id",
        "at",
        "credit_limit",
        "after",
        "over",
        (F.col("after") - F.col("change")).alias("at_first"),
        F.coalesce(F.lag("over").over(by_time), "was_over", F.lit(False)).alias("over_before"),
    )
    within = Window.partitionBy("account_id", "at").orderBy("transaction_id")
    running = F.sum("change").over(within.rowsBetween(Window.unboundedPreceding, 0))
    followed = (
        owed.join(extracts, ["account_id", "at"])
        .withColumn("balance", F.col("at_first") + running)
        .withColumn("over", F.coalesce(F.col("balance") > F.col("credit_limit"), F.lit(False)))
        .withColumn("over_before", F.coalesce(F.lag("over").over(within), "over_before"))
    )
    alerts = followed.where("over AND NOT over_before").withColumn("extracted_at", F.col("at"))
    last = extracts.groupBy("account_id").agg(F.max_by(F.struct("after", "over"), "at").alias("last"))
    moved = last.select("account_id", "last.*").toDF(*BALANCES.names)
    return (
        alerts.select(*[F.col(f.name).cast(f.dataType) for f in ALERTS]),
        moved.unionAll(before.join(moved, "account_id", "left_anti")),
    )


class BalanceAlerts:
    """Alerts over a de-duplicated feed; `extracts` are those of the account source."""

    def __init__(self, feed: DeduplicatedFeed, extracts: DataFrame, start: datetime):
        self.feed, self.tables, self.start = feed, feed.tables, start
        # Every batch reads the states several times.
        self.states = stored(account_states(extracts), "account-states")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.feed.apply(batch, batch_id)
        before = self.tables.state("balances", BALANCES, batch_id - 1)
        alerts, balances = follow_balances(self.feed.emitted(batch_id), self.states, before, self.start)
        self.tables.put(alerts, "balance_alerts", batch_id)
        self.tables.put_state(balances, "balances", batch_id)

    def read(self) -> DataFrame:
        """All alerts, with those of rows still held back as if the input had ended."""
        balances = self.tables.state("balances", BALANCES)
        last, _ = follow_balances(self.feed.at_end(), self.states, balances, self.start)
        return self.tables.get("balance_alerts", ALERTS).drop(BATCH).unionAll(last)
