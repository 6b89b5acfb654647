"""Validity ranges from a log of inserts, updates and deletes.

The log may arrive in any order and with repeated events. Each key's events are put in order by their
change time in a single shuffle; an insert or update holds until the key's next event, a delete only
ends what was there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.ordering import greatest_row

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def validity_ranges(log: DataFrame, key: str, columns: Sequence[str], operation: str, changed_at: str) -> DataFrame:
    """(columns, valid_from, valid_to): what held when; `valid_to` is null for what still holds.

    Of differing events of one key at the same time, an update wins over an insert and an insert over a
    delete; of two alike, the greatest row. Events of an unknown kind are an error.
    """
    known = F.col(operation).isin(INSERT, UPDATE, DELETE)
    checked = log.withColumn(
        operation, F.when(known, F.col(operation)).otherwise(F.raise_error(F.concat(F.lit("unknown operation: "), F.coalesce(operation, F.lit("null")))))
    )
    # The names of the operations are in the order in which they win.
    row = greatest_row([operation, *[c for c in columns if c != key]])
    events = checked.groupBy(key, F.col(changed_at).alias("valid_from")).agg(row.alias("row"))
    following = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return (
        events.withColumn("valid_to", following)
        .where(F.col(f"row.{operation}") != DELETE)
        .select(*[F.col(c) if c == key else F.col(f"row.{c}") for c in columns], "valid_from", "valid_to")
    )
