"""Audit of serving tables by a list of rules.

All rules of a table are tried in one pass over its rows. A row that breaks several rules is returned
once for each. A rule whose condition is null counts as broken.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPEATED = "__repeated"

# Least and greatest value of a measure, None for no bound; the other measures have BOUNDS_OF_OTHERS.
BOUNDS: Mapping[str, tuple[int | None, int | None]] = {
    "credit_utilisation_ratio": (0, 1),
    "avg_credit_utilisation": (0, 1),
    "max_flag_severity": (0, 4),
    "num_accounts": (1, None),
    "total_balance": (None, None),
}
BOUNDS_OF_OTHERS = (0, None)


@dataclass(frozen=True)
class Rule:
    """One rule on one column; `broken` is true for the rows that break it."""

    column: str
    name: str
    broken: Column


def _outside(column: str, low: int | None, high: int | None) -> Column:
    value = F.col(column)
    outside = value.isNull() | F.isnan(value.cast("double"))
    if low is not None:
        outside |= value < low
    if high is not None:
        outside |= value > high
    return outside


def serving_rules(table: DataFrame, key: str, usable: Column) -> list[Rule]:
    """The key is unique and usable, and every bigint or double column lies within its bounds."""
    measures = [name for name, kind in table.dtypes if kind in ("bigint", "double")]
    return [
        Rule(key, "unique", F.col(REPEATED)),
        Rule(key, "valid", ~usable),
        *[Rule(c, "range", _outside(c, *BOUNDS.get(c, BOUNDS_OF_OTHERS))) for c in measures],
    ]


def failing_rows(table: DataFrame, key: str, rules: Sequence[Rule]) -> DataFrame:
    """(column_name, rule, row): each row, as JSON, with each rule that it breaks.

    Keys are counted before the join, so that only repeated ones meet the table again.
    """
    repeated = table.groupBy(F.col(key).alias("__key")).count().where("count > 1").select("__key", F.lit(True).alias("__twice"))
    marked = table.join(repeated, F.col(key).eqNullSafe(F.col("__key")), "left")
    marked = marked.withColumn(REPEATED, F.coalesce("__twice", F.lit(False)))
    broken = [
        F.when(
            F.coalesce(rule.broken, F.lit(True)),
            F.struct(F.lit(rule.column).alias("column_name"), F.lit(rule.name).alias("rule")),
        )
        for rule in rules
    ]
    row = F.to_json(F.struct(*table.columns), {"ignoreNullFields": "false"})
    return marked.select(F.inline(F.array_compact(F.array(*broken))), row.alias("row"))
