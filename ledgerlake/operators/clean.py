"""Clean current-state tables (the silver layer).

From the current versions of a history, which `history.current_versions` reduces to one row per
key: column names in lower snake case (`_row_hash` becomes `row_hash` and so on), and the cleaning
rules:

* numeric columns: null or NaN becomes 0 (counts stay whole numbers);
* date columns: read by the date rule (see `functions.dates`), unreadable values become null;
* boolean columns: 1 is true; 0, null and anything else false;
* every other text column: null becomes `'unknown'`; all other text, including case, spaces and
  empty text, is kept exactly;
* a processing stamp: `_pipeline_version` and `_processed_at`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake import PIPELINE_VERSION
from ledgerlake.functions.dates import parse_iso_date, zone_free
from ledgerlake.functions.names import normalise_column_name, normalise_columns
from ledgerlake.specs import TableSpec

UNKNOWN = "unknown"
CLEAN_TRAILER = ("row_hash", "ingested_at", "source_query", "is_current")


def clean_number(c: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.coalesce(F.nanvl(c, F.lit(None).cast("double")), F.lit(0.0)).cast(data_type)
    return F.coalesce(c, F.lit(0)).cast(data_type)


def clean_flag(c: Column) -> Column:
    return F.coalesce(c.cast("string") == F.lit("1"), F.lit(False))


def apply_cleaning_rules(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply the numeric, date, boolean and text rules of `spec` to the columns of `df`.

    Listed columns that `df` lacks are skipped. Column names are matched after normalisation.
    """
    numeric = {normalise_column_name(c) for c in spec.numeric}
    dates = {normalise_column_name(c) for c in spec.dates}
    booleans = {normalise_column_name(c) for c in spec.booleans}
    out = []
    for field in df.schema.fields:
        name, c = field.name, F.col(field.name)
        if name in numeric:
            out.append(clean_number(c, field.dataType).alias(name))
        elif name in dates:
            out.append(parse_iso_date(c).alias(name))
        elif name in booleans:
            out.append(clean_flag(c).alias(name))
        elif isinstance(field.dataType, T.StringType):
            out.append(F.coalesce(c, F.lit(UNKNOWN)).alias(name))
        else:
            out.append(c)
    return df.select(*out)


def clean_table(
    current: DataFrame, spec: TableSpec, processed_at: datetime
) -> DataFrame:
    """Clean the current history rows of one source, one per key, into its silver table."""
    cleaned = apply_cleaning_rules(normalise_columns(current), spec)
    source_cols = [normalise_column_name(c) for c in spec.content_columns]
    return cleaned.select(
        *source_cols,
        *[c for c in CLEAN_TRAILER if c in cleaned.columns],
        F.lit(PIPELINE_VERSION).alias("_pipeline_version"),
        zone_free(processed_at).alias("_processed_at"),
    )
