"""Picking the greatest of several rows.

Spark compares structs field by field in declared order, with null below any value, NaN above
every number and strings in binary UTF-8 order (which is code point order). So the maximum of a
struct of a table's columns is the greatest row under "compare columns in table order, nulls
lowest, NaN above all numbers, text by code point". It is an ordinary aggregate, so Spark
combines it map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def greatest_row(columns: Sequence[str]) -> Column:
    """Aggregate: the greatest row over `columns`, as a struct with those fields."""
    return F.max(F.struct(*[F.col(c) for c in columns]))
