"""Content fingerprints of rows.

A row's hash is the MD5 hex digest of a JSON object holding its content columns, sorted by
name, with nulls written out (so `(a, null)` and `(null, a)` differ) and timestamps at
microsecond precision. Taking columns by name makes the hash independent of column order;
columns whose names start with `_`, and any excluded columns, are left out.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def row_hash_columns(columns: Iterable[str], exclude: Iterable[str] | None = None) -> list[str]:
    """The columns a row hash covers, in the canonical (sorted) order."""
    excluded = set(exclude or ())
    return sorted(c for c in columns if not c.startswith("_") and c not in excluded)


def content_hash(columns: Iterable[str]) -> Column:
    """MD5 hex digest over the named columns, taken in sorted name order."""
    ordered = sorted(columns)
    if not ordered:
        raise ValueError("a row hash needs at least one content column")
    return F.md5(F.to_json(F.struct(*[F.col(c) for c in ordered]), _JSON_OPTIONS))


def with_row_hash(
    df: DataFrame, name: str = "_row_hash", exclude: Iterable[str] | None = None
) -> DataFrame:
    """Add a content hash over every non-underscore, non-excluded column of `df`."""
    return df.withColumn(name, content_hash(row_hash_columns(df.columns, exclude)))
