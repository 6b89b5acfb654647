"""How published monthly volumes change as later extracts arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_label, parse_iso_date
from ledgerlake.functions.money import as_money
from ledgerlake.functions.ordering import greatest_row


def published_volume_revisions(transactions: DataFrame) -> DataFrame:
    """Volume per publication and booking month, and what changed it since the publication before.

    There is one publication for each calendar month with extracts, over the raw feed rows up to then.
    A transaction's state in a publication is its greatest latest row. Each new state moves
    volume between booking months. These moves are summed per month first, and only the few sums are
    added up over the publications.
    """
    published = F.date_format("extracted_at", "yyyy-MM")
    content = [c for c in transactions.columns if c not in ("transaction_id", "extracted_at")]
    states = (
        transactions.groupBy("transaction_id", published.alias("published_month"))
        .agg(greatest_row(["extracted_at", *content]).alias("row"))
        .select(
            "transaction_id",
            "published_month",
            month_label(parse_iso_date(F.col("row.transaction_date"))).alias("month_year"),
            F.coalesce(F.abs(as_money("row.amount")), F.lit(0).cast("decimal(20,2)")).alias("amount"),
        )
    )
    by_time = Window.partitionBy("transaction_id").orderBy("published_month")
    before = F.lag(F.struct("month_year", "amount")).over(by_time)
    nothing = F.lit(0).cast("decimal(20,2)")
    moves = states.withColumn("before", before).select(
        "published_month",
        F.inline(
            F.array(
                F.struct(
                    "month_year",
                    F.lit(1).alias("count"),
                    F.col("amount").alias("change"),
                    F.when(F.col("before").isNull(), F.col("amount")).otherwise(nothing).alias("new"),
                ),
                F.struct(
                    F.col("before.month_year").alias("month_year"),
                    F.lit(-1).alias("count"),
                    (-F.col("before.amount")).alias("change"),
                    nothing.alias("new"),
                ),
            )
        ),
    )
    sums = (
        moves.where("month_year IS NOT NULL")
        .groupBy("published_month", "month_year")
        .agg(F.sum("count").alias("count"), F.sum("change").alias("change"), F.sum("new").alias("new"))
        .checkpoint(eager=True)
    )
    # From here on there is at most one row per pair of months.
    publications = sums.agg(F.sort_array(F.collect_set("published_month"))).scalar()
    grid = sums.select("month_year").distinct().withColumn("published_month", F.explode(publications))
    running = Window.partitionBy("month_year").orderBy("published_month").rowsBetween(Window.unboundedPreceding, 0)
    totals = grid.join(sums, ["published_month", "month_year"], "left").fillna({"count": 0}).select(
        "published_month",
        "month_year",
        F.sum("count").over(running).alias("transaction_count"),
        F.coalesce(F.sum("change").over(running), nothing).alias("volume"),
        F.coalesce("change", nothing).alias("change"),
        F.coalesce("new", nothing).alias("new"),
        "count",
    )
    return totals.where((F.col("transaction_count") > 0) | (F.col("transaction_count") > F.col("count"))).select(
        "published_month",
        "month_year",
        F.col("transaction_count").cast("bigint"),
        F.col("volume").cast("double"),
        (F.col("volume") - F.col("change")).cast("double").alias("previous_volume"),
        F.col("new").cast("double").alias("new_volume"),
        (F.col("change") - F.col("new")).cast("double").alias("correction_volume"),
    )
