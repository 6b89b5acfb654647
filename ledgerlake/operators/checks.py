"""Data-quality checks on the serving tables.

A check reads the table once with a single aggregate and returns one row: check_name, passed,
rows, failing_rows and checked_at (UTC, ISO text). An empty or missing table fails. Checks run
after the write and never block or change the table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_COLUMNS = "check_name string, passed boolean, rows bigint, failing_rows bigint, checked_at string"

# Month label shape: four digits, dash, two digits (shape only; '2024-13' passes).
MONTH_SHAPE = r"^\d{4}-\d{2}\z"


def _now_iso() -> str:
    return datetime.now(timezone.utc).replace(tzinfo=None).isoformat()


def run_check(table: DataFrame, check_name: str, failing: Column, checked_at: str | None = None) -> DataFrame:
    """One-row result: passed when the table has rows and none of them is failing."""
    checked_at = checked_at or _now_iso()
    return table.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(failing, F.lit(True))).alias("failing_rows"),
    ).select(
        F.lit(check_name).alias("check_name"),
        ((F.col("rows") > 0) & (F.col("failing_rows") == 0)).alias("passed"),
        F.col("rows").cast("bigint"),
        F.col("failing_rows").cast("bigint"),
        F.lit(checked_at).alias("checked_at"),
    )


def required_fields_not_null(risk_features: DataFrame, checked_at: str | None = None) -> DataFrame:
    """Risk features: rows exist, and no customer_id or scoring_date is null."""
    failing = F.col("customer_id").isNull() | F.col("scoring_date").isNull()
    return run_check(risk_features, "required_fields_not_null", failing, checked_at)


def monthly_rows_valid(analytics: DataFrame, checked_at: str | None = None) -> DataFrame:
    """Monthly analytics: rows exist, and every month_year has the shape YYYY-MM."""
    failing = ~F.coalesce(F.col("month_year").rlike(MONTH_SHAPE), F.lit(False))
    return run_check(analytics, "monthly_rows_valid", failing, checked_at)
