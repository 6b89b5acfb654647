"""Data-quality views over raw rows: column profiles, quarantined values, duplicate rows,
duplicate-key conflicts and customer-name conflicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.dates import parse_iso_date
from ledgerlake.functions.hashing import content_hash
from ledgerlake.specs import TableSpec

# A month label: four digits, dash, month 01 to 12.
VALID_MONTH = r"^\d{4}-(0[1-9]|1[0-2])\z"

PROFILE_COLUMNS = (
    "table_name string, column_name string, row_count bigint, null_count bigint, "
    "nan_count bigint, distinct_count bigint"
)
QUARANTINE_COLUMNS = (
    "table_name string, row_key string, column_name string, raw_value string, reason string"
)


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, nulls, NaNs and exact distinct non-null values.

    One aggregate computes every column's counts in a single scan; the one-row result is then
    unpivoted into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        is_double = isinstance(field.dataType, (T.DoubleType, T.FloatType))
        aggs += [
            F.count_if(c.isNull()).alias(f"n{i}"),
            (F.count_if(F.isnan(c)) if is_double else F.lit(0)).alias(f"a{i}"),
            F.count_distinct(c).alias(f"d{i}"),
        ]
    one_row = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("null_count"),
                F.col(f"a{i}").cast("bigint").alias("nan_count"),
                F.col(f"d{i}").cast("bigint").alias("distinct_count"),
            )
            for i, field in enumerate(df.schema.fields)
        ]
    )
    return one_row.select(
        F.lit(table_name).alias("table_name"),
        F.col("__rows").cast("bigint").alias("row_count"),
        F.inline(entries),
    ).select("table_name", "column_name", "row_count", "null_count", "nan_count", "distinct_count")


def quarantine(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per raw row and failing column (multiplicity kept).

    Failures: 'unparsable_date' (a non-null date column that the date rule cannot read),
    'not_a_number' (a NaN double) and 'bad_month' (a non-null month_year that is not YYYY-MM with
    month 01 to 12). Nulls are never failures.
    """
    checks: list[Column] = []
    for field in df.schema.fields:
        name, c = field.name, F.col(field.name)
        if name in spec.dates:
            failing, reason = c.isNotNull() & parse_iso_date(c).isNull(), "unparsable_date"
        elif isinstance(field.dataType, T.DoubleType):
            failing, reason = F.isnan(c), "not_a_number"
        elif name == "month_year":
            failing, reason = c.isNotNull() & ~c.rlike(VALID_MONTH), "bad_month"
        else:
            continue
        checks.append(
            F.when(
                F.coalesce(failing, F.lit(False)),
                F.struct(
                    F.lit(name).alias("column_name"),
                    c.cast("string").alias("raw_value"),
                    F.lit(reason).alias("reason"),
                ),
            )
        )
    if not checks:
        return df.sparkSession.createDataFrame([], QUARANTINE_COLUMNS)
    failures = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return df.select(
        F.lit(spec.name).alias("table_name"),
        F.col(df.columns[0]).cast("string").alias("row_key"),
        F.explode(failures).alias("__f"),
    ).select("table_name", "row_key", "__f.column_name", "__f.raw_value", "__f.reason")


def exact_duplicates(df: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (null equals null, NaN equals NaN) seen twice or more."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") > 1)
    )


def duplicate_key_conflicts(
    df: DataFrame, key: str, extract_col: str, content: list[str], amount_col: str
) -> DataFrame:
    """Keys that one extract delivers with two or more distinct contents."""
    return (
        df.groupBy(key, extract_col)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_distinct(content_hash(content)).cast("bigint").alias("distinct_contents"),
            F.min(amount_col).alias("min_balance"),
            F.max(amount_col).alias("max_balance"),
        )
        .where(F.col("distinct_contents") >= 2)
    )


def fold_name(c: Column) -> Column:
    """Trim outer white space, collapse inner runs to one space, lower-case (Unicode-aware)."""
    collapsed = F.regexp_replace(c, r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))


def customer_name_conflicts(accounts: DataFrame) -> DataFrame:
    """Customers whose accounts spell the owner's name in two or more ways."""
    owned = accounts.where(F.col("customer_id").isNotNull())
    return (
        owned.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("accounts"),
            F.count_distinct("customer_name").cast("bigint").alias("raw_names"),
            F.count_distinct(fold_name(F.col("customer_name"))).cast("bigint").alias(
                "folded_names"
            ),
        )
        .where(F.col("raw_names") >= 2)
        .withColumn("conflict", F.col("folded_names") > 1)
    )
