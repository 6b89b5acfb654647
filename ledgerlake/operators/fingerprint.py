"""Cheap change fingerprints of source tables and the change gate built on them.

A fingerprint is a table's row count plus an MD5 checksum of its `n` rows with the greatest key
(keys compared as text; rows equal in key ordered by their other columns). Edits below the top
`n` keys change only the row count if they add or remove rows.

A first pass reads the keys alone and finds one that at least `n` keys reach. Only rows from that key
on are read whole, so the last task gets little more than `n` rows, however many files a table has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.hashing import _JSON_OPTIONS

# Cells for each row of the checksum. With more cells, fewer rows below the top are read whole.
CELLS_PER_ROW = 10
FINGERPRINT_COLUMNS = "table_name string, row_count bigint, recent_checksum string"
DEFAULT_DEPTH = 100


def _reached_key(keys: DataFrame, n: int) -> Column:
    """Scalar: a key that at least `n` rows reach or pass; null if too few cells have keys.

    Keys are dealt into cells by their hash. The n-th greatest of the cells' greatest keys will do.
    """
    cell = F.pmod(F.xxhash64("key"), F.lit(n * CELLS_PER_ROW))
    greatest = keys.where("key IS NOT NULL").groupBy(cell.alias("cell")).agg(F.max("key").alias("key"))
    top = greatest.select("key").orderBy(F.desc("key")).limit(n)
    return top.agg(F.when(F.count(F.lit(1)) == n, F.min("key"))).scalar()


def table_fingerprint(df: DataFrame, table_name: str, n: int = DEFAULT_DEPTH) -> DataFrame:
    """One row: table_name, row_count, recent_checksum."""
    key = df.columns[0]
    text = F.col(key).cast("string")
    ordered = [text.alias("__k"), *[F.col(c) for c in df.columns]]
    least = _reached_key(df.select(text.alias("key")), n)
    top = df.where(least.isNull() | (text >= least)).select(F.struct(*ordered).alias("__r")).orderBy(F.desc("__r")).limit(n)
    checksum = top.agg(
        F.md5(F.to_json(F.sort_array(F.collect_list("__r"), asc=False), _JSON_OPTIONS))
    ).scalar()
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "row_count", checksum.alias("recent_checksum")
    )


def fingerprints(tables: dict[str, DataFrame], n: int = DEFAULT_DEPTH) -> DataFrame:
    """Fingerprints of several tables, one row each."""
    result = None
    for name, df in tables.items():
        fp = table_fingerprint(df, name, n)
        result = fp if result is None else result.unionByName(fp)
    return result


def compare_state(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Which tables changed against a saved state (no saved row means changed)."""
    prev = previous.select(
        "table_name",
        F.col("row_count").alias("previous_row_count"),
        F.col("recent_checksum").alias("__prev_checksum"),
    )
    state_key = current.agg(
        F.md5(
            F.to_json(
                F.sort_array(F.collect_list(F.struct("table_name", "row_count", "recent_checksum")))
            )
        )
    ).scalar()
    joined = current.join(prev, "table_name", "left")
    changed = (
        F.col("previous_row_count").isNull()
        | ~F.col("row_count").eqNullSafe(F.col("previous_row_count"))
        | ~F.col("recent_checksum").eqNullSafe(F.col("__prev_checksum"))
    )
    return joined.select(
        "table_name",
        "previous_row_count",
        "row_count",
        "recent_checksum",
        changed.alias("changed"),
        state_key.alias("state_key"),
    )
