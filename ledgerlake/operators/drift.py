"""How far the distribution of each feature has moved between two sets of rows.

The population stability index compares the shares of both sets in ten bins, whose edges are the exact
deciles of the first set. Ranks come from a distributed sort: rows are reduced to counts per value,
dealt out by ranges of values, and numbered within each range from the totals of the ranges before, so
no task sees a whole feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BINS = 10
# A smaller share of rows counts as this one, so that empty bins have a logarithm.
LEAST_SHARE = 0.0001


def value_counts(baseline: DataFrame, current: DataFrame, features: Sequence[str], decimals: int = 4) -> DataFrame:
    """(feature, value, baseline, current): how often each set has a value, rounded to `decimals`."""

    def of(rows: DataFrame, in_baseline: int) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("feature"), F.round(F.col(c).cast("double"), decimals).alias("value")) for c in features]
        return rows.select(F.inline(F.array(*pairs)), F.lit(in_baseline).alias("in_baseline"))

    return (
        of(baseline, 1)
        .unionAll(of(current, 0))
        # -0.0 and 0.0 are one value.
        .groupBy("feature", (F.col("value") + F.lit(0.0)).alias("value"))
        .agg(F.sum("in_baseline").alias("baseline"), F.sum(1 - F.col("in_baseline")).alias("current"))
    )


def decile_edges(counts: DataFrame) -> DataFrame:
    """(feature, edges): the distinct values at the tenths of the baseline rows, in ascending order.

    `counts` has one row per feature and value, with its number of `baseline` rows.
    """
    part = F.spark_partition_id().alias("part")
    dealt = counts.where("baseline > 0").repartitionByRange("feature", "value").select("*", part).checkpoint(eager=True)
    # One row per range of values and feature.
    totals = dealt.groupBy("feature", "part").agg(F.sum("baseline").alias("rows"))
    earlier = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        "feature",
        "part",
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"),
        F.sum("rows").over(Window.partitionBy("feature")).alias("n"),
    )
    within = Window.partitionBy("feature", "part").orderBy("value")
    last = F.col("before") + F.sum("baseline").over(within)
    ranked = dealt.join(totals, ["feature", "part"]).select("feature", "value", "baseline", "n", last.alias("last"))
    # A value is an edge if one of the positions ceil(k * n / 10) falls on its rows.
    positions = [F.ceil(F.lit(k) * F.col("n") / BINS) for k in range(1, BINS)]
    on_value = [(p > F.col("last") - F.col("baseline")) & (p <= F.col("last")) for p in positions]
    is_edge = on_value[0]
    for condition in on_value[1:]:
        is_edge |= condition
    return ranked.where(is_edge).groupBy("feature").agg(F.sort_array(F.collect_set("value")).alias("edges"))


def feature_drift(baseline: DataFrame, current: DataFrame, features: Sequence[str]) -> DataFrame:
    """(feature, baseline_customers, current_customers, bins, stability_index) of each feature.

    0 means equal shares in all bins; nothing is negative. Without rows on either side there is no result.
    """
    counts = value_counts(baseline, current, features).checkpoint(eager=True)
    below = F.size(F.filter("edges", lambda edge: edge < F.col("value")))
    binned = (
        # At most nine numbers for each feature.
        counts.join(F.broadcast(decile_edges(counts)), "feature")
        .groupBy("feature", F.size("edges").alias("n_edges"), below.alias("bin"))
        .agg(F.sum("baseline").alias("baseline"), F.sum("current").alias("current"))
    )
    whole = Window.partitionBy("feature")
    shares = binned.withColumns(
        {"baseline_customers": F.sum("baseline").over(whole), "current_customers": F.sum("current").over(whole)}
    ).where("baseline_customers > 0 AND current_customers > 0")
    b = F.greatest(F.col("baseline") / F.col("baseline_customers"), F.lit(LEAST_SHARE))
    c = F.greatest(F.col("current") / F.col("current_customers"), F.lit(LEAST_SHARE))
    return shares.groupBy("feature", "baseline_customers", "current_customers", "n_edges").agg(
        F.sum((c - b) * F.log(c / b)).alias("stability_index")
    ).select(
        "feature",
        "baseline_customers",
        "current_customers",
        (F.col("n_edges") + 1).cast("bigint").alias("bins"),
        "stability_index",
    )
