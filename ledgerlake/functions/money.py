"""Money aggregation.

Amounts are doubles with two decimals. Summing them as doubles makes the last digits depend on
the order rows are added in, which changes with partitioning. Summing as fixed-point decimals is
exact and order-independent; the result is turned back into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SCALE = 2


def as_money(c: Column | str, scale: int = MONEY_SCALE) -> Column:
    """A double money value as a fixed-point decimal; NaN (no decimal form) becomes null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double")).cast(f"decimal(20,{scale})")


def money_total(c: Column | str, scale: int = MONEY_SCALE) -> Column:
    """Exact sum of a money column as a decimal, for partial sums that are summed again."""
    return F.sum(as_money(c, scale))


def money_sum(c: Column | str, scale: int = MONEY_SCALE) -> Column:
    """Exact, partition-independent sum of a two-decimal money column, as a double."""
    return money_total(c, scale).cast("double")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, 0 when the denominator is 0 or missing."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0)).cast("double")
