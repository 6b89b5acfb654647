"""Audit of a deployment's serving tables after they were written."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.audit import failing_rows, serving_rules
from ledgerlake.plans.refresh import MONTHLY_TABLE, RISK_TABLE, Platform

# Key of each serving table, and when its value is usable: a known customer, a month from January to December.
KEYS = {
    RISK_TABLE: ("customer_id", "customer_id <> 'unknown'"),
    MONTHLY_TABLE: ("month_year", r"month_year RLIKE r'^\d{4}-(0[1-9]|1[0-2])\z'"),
}


def failures_table(table: str) -> str:
    """Name, in the layer `checks`, of the rows of a serving table that broke a rule."""
    return f"{table}_failures"


def audit_serving_tables(platform: Platform) -> DataFrame:
    """One row per table, column and rule: rows checked, rows failing, passed or not.

    The failing rows are stored with the rule they break and replace those of the last audit. The
    serving tables are only read. A table without rows passes no rule.
    """
    store, results = platform.store, []
    for name, (key, usable) in KEYS.items():
        table = platform.gold(name)
        rules = serving_rules(table, key, F.expr(usable))
        failing = failing_rows(table, key, rules)
        store.write(failing, "checks", failures_table(name), mode="replace")
        stored = store.scan("checks", failures_table(name), schema=failing.schema)
        counts = stored.groupBy("column_name", "rule").agg(F.count(F.lit(1)).alias("failing_rows"))
        tried = platform.spark.createDataFrame([(r.column, r.name) for r in rules], "column_name string, rule string")
        checked = F.lit(table.count()).cast("bigint")
        n = F.coalesce("failing_rows", F.lit(0).cast("bigint"))
        results.append(
            tried.join(counts, ["column_name", "rule"], "left").select(
                F.lit(name).alias("table_name"),
                "column_name",
                "rule",
                checked.alias("rows_checked"),
                n.alias("failing_rows"),
                ((checked > 0) & (n == 0)).alias("passed"),
            )
        )
    return reduce(DataFrame.unionByName, results)
