"""Source extracts: named full snapshots, schema-checked reads and parameterised reads.

Sources are Parquet files `<source_dir>/<name>.parquet`. A JDBC source can be swapped in by
building the DataFrame with `spark.read.format("jdbc")` and passing it to the same operators.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.dates import parse_iso_date
from ledgerlake.specs import RAW_TABLES, SOURCES, TableSpec


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Every row of a raw table as stored, without any check."""
    return spark.read.parquet(source_path(source_dir, name))


def read_named_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Full snapshot of one of the registered sources.

    The name must match exactly; any other name raises `KeyError` naming the valid sources.
    """
    if name not in SOURCES:
        valid = ", ".join(sorted(SOURCES))
        raise KeyError(f"unknown source {name!r}; valid sources are: {valid}")
    return read_raw(spark, source_dir, name)


class SchemaMismatch(ValueError):
    """A stored table does not match its declared schema."""


def validate_schema(df: DataFrame, spec: TableSpec) -> None:
    """Fail on a missing, extra or retyped column (names compared without case)."""
    declared = {f.name.lower(): f for f in spec.schema.fields}
    stored = {f.name.lower(): f for f in df.schema.fields}
    for name, field in declared.items():
        if name not in stored:
            raise SchemaMismatch(f"table {spec.name}: declared column {field.name} is missing")
        if stored[name].dataType != field.dataType:
            raise SchemaMismatch(
                f"table {spec.name}: column {stored[name].name} is stored as "
                f"{stored[name].dataType.simpleString()}, declared "
                f"{field.dataType.simpleString()}"
            )
    for name, field in stored.items():
        if name not in declared:
            raise SchemaMismatch(f"table {spec.name}: column {field.name} is not declared")


def declared_schema_read(
    spark: SparkSession, source_dir: str, name: str, spec: TableSpec | None = None
) -> DataFrame:
    """Read a raw table after checking its stored schema against the declared one.

    The check reads only the Parquet footer, so a rejected table is never scanned.
    """
    spec = spec or RAW_TABLES[name]
    df = read_raw(spark, source_dir, name)
    validate_schema(df, spec)
    return df


def validate_sources(spark: SparkSession, source_dir: str, names) -> dict[str, DataFrame]:
    """Check every named source before a run starts; returns the checked DataFrames."""
    return {n: declared_schema_read(spark, source_dir, n) for n in names}


def parameterised_read(
    spark: SparkSession,
    transactions: DataFrame,
    account: str,
    date_from: date,
    date_to: date,
) -> DataFrame:
    """Feed rows of one account booked within [date_from, date_to], by the date rule.

    The values travel as SQL parameters, never spliced into query text, so an account value with
    quotes matches only itself. The account filter is pushed to the Parquet scan.
    """
    booked = spark.sql(
        "SELECT * FROM {feed} WHERE account_id = :account",
        args={"account": account},
        feed=transactions,
    )
    booked_on = parse_iso_date(F.col("transaction_date"))
    return booked.where(
        booked_on.between(
            F.lit(date_from).cast(T.DateType()), F.lit(date_to).cast(T.DateType())
        )
    )
