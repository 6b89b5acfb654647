"""Views over a versioned history: change feeds, point-in-time state, validity ranges, change
logs and churn. All take the history as a DataFrame (source columns, `_row_hash`,
`_ingested_at`, `_is_current`) and work per key with windows partitioned by the key, so each
view costs one shuffle of the history by key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import zone_free
from ledgerlake.operators.history import (
    HASH,
    INGESTED_AT,
    IS_CURRENT,
    _AT,
    current_index,
    reduce_extract,
    stamp_extract,
)
from ledgerlake.functions.hashing import content_hash
from ledgerlake.specs import TableSpec


def latest_extract_time(extracts: DataFrame, extract_col: str):
    """Scalar subquery: the greatest extract stamp."""
    return extracts.agg(F.max(extract_col)).scalar()


def changed_rows(
    history: DataFrame, last_extract: DataFrame, spec: TableSpec
) -> DataFrame:
    """Rows of one extract whose key is new or whose content differs from its current version.

    `history` holds the versions built from the earlier extracts; the extract is reduced to one
    row per key first. Adds `change_kind` = 'new' or 'changed'.
    """
    stamped = stamp_extract(last_extract, spec, None)
    reduced = reduce_extract(stamped, spec).withColumn(HASH, content_hash(spec.content_columns))
    index = current_index(history, spec.key)
    joined = reduced.join(index, reduced[spec.key].eqNullSafe(index["__key"]), "left")
    return joined.where(
        F.col("__cur_hash").isNull() | (F.col("__cur_hash") != F.col(HASH))
    ).select(
        *spec.content_columns,
        F.col(_AT).alias(spec.extract_col),
        F.when(F.col("__cur_hash").isNull(), F.lit("new")).otherwise(F.lit("changed")).alias(
            "change_kind"
        ),
    )


def deleted_source_keys(
    extracts: DataFrame, history: DataFrame, key: str, extract_col: str
) -> DataFrame:
    """Keys seen in some extract but missing from the newest one, with their current balance.

    `missing_extracts` counts the distinct extracts after the key was last seen.
    """
    stamps = extracts.select(F.col(extract_col).alias("__at")).distinct()
    last = stamps.agg(F.max("__at")).scalar()
    seen = extracts.groupBy(key).agg(F.max(extract_col).alias("last_seen_at"))
    gone = seen.where(F.col("last_seen_at") < last)
    # Number of extracts later than each last-seen time: ranks over the (few) extract stamps.
    later = stamps.withColumn(
        "missing_extracts",
        (F.count(F.lit(1)).over(Window.orderBy(F.desc("__at"))) - 1).cast("bigint"),
    ).select(F.col("__at").alias("last_seen_at"), "missing_extracts")
    current = history.where(F.col(IS_CURRENT)).select(
        F.col(key).alias("__hkey"), F.col("BALANCE").alias("current_balance")
    )
    return (
        gone.join(F.broadcast(later), "last_seen_at", "left")
        .join(current, gone[key].eqNullSafe(current["__hkey"]), "left")
        .select(key, "last_seen_at", "missing_extracts", "current_balance")
    )


def history_as_of(history: DataFrame, spec: TableSpec, at: datetime) -> DataFrame:
    """Each key's latest version with `_ingested_at` at or before `at`."""
    cols = spec.content_columns
    visible = history.where(F.col(INGESTED_AT) <= zone_free(at))
    others = [c for c in cols if c != spec.key]
    return (
        visible.groupBy(spec.key)
        .agg(F.max_by(F.struct(*others, INGESTED_AT), F.col(INGESTED_AT)).alias("__v"))
        .select(spec.key, "__v.*")
        .select(*cols, F.col(INGESTED_AT).alias("valid_since"))
    )


def _by_key(key: str):
    return Window.partitionBy(key).orderBy(INGESTED_AT)


def validity_ranges(history: DataFrame, key: str, carry: Sequence[str]) -> DataFrame:
    """One row per version: version_no, valid_from, valid_to (next version's time), is_current."""
    w = _by_key(key)
    return history.select(
        key,
        F.row_number().over(w).cast("int").alias("version_no"),
        F.col(INGESTED_AT).alias("valid_from"),
        F.lead(INGESTED_AT).over(w).alias("valid_to"),
        F.lead(INGESTED_AT).over(w).isNull().alias("is_current"),
        *carry,
    )


def change_log(history: DataFrame, spec: TableSpec, amount_col: str = "BALANCE") -> DataFrame:
    """For each version after the first: which source columns changed, and the amount delta."""
    w = _by_key(spec.key)
    cols = spec.content_columns
    prev = {c: F.lag(c).over(w) for c in cols}
    changed = F.filter(
        F.array(
            *[
                F.when(~F.col(c).eqNullSafe(prev[c]), F.lit(c))
                for c in cols
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return (
        history.select(
            spec.key,
            F.row_number().over(w).cast("int").alias("version_no"),
            F.col(INGESTED_AT).alias("changed_at"),
            changed.alias("changed_columns"),
            (F.col(amount_col) - prev[amount_col]).alias("balance_delta"),
        )
        .where(F.col("version_no") >= 2)
    )


def version_churn(history: DataFrame, extracts: DataFrame, key: str, extract_col: str) -> DataFrame:
    """Per key: versions, first and last version time, extracts carrying it, ever reverted.

    A key reverted when a version repeats the content of an earlier, not immediately preceding,
    version; equal content means equal hash, so it is a repeat of a hash within the key's
    versions other than an immediate one (which cannot happen, as a version always differs from
    the one before it).
    """
    per_version = history.groupBy(key, HASH).agg(F.count(F.lit(1)).alias("__n"))
    reverted = per_version.groupBy(key).agg(F.max(F.col("__n") > 1).alias("reverted"))
    versions = history.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min(INGESTED_AT).alias("first_ingested_at"),
        F.max(INGESTED_AT).alias("last_ingested_at"),
    )
    present = extracts.groupBy(key).agg(
        F.count_distinct(extract_col).cast("bigint").alias("extracts_present")
    )
    return (
        versions.join(present, key, "full_outer")
        .join(reverted, key, "left")
        .select(
            key,
            F.coalesce("versions", F.lit(0)).cast("bigint").alias("versions"),
            "first_ingested_at",
            "last_ingested_at",
            F.coalesce("extracts_present", F.lit(0)).cast("bigint").alias("extracts_present"),
            F.coalesce("reverted", F.lit(False)).alias("reverted"),
        )
    )


def status_transitions(history: DataFrame, key: str, status_col: str = "STATUS") -> DataFrame:
    """Counts of consecutive-version status changes, by old and new status."""
    w = _by_key(key)
    pairs = history.select(
        key,
        F.lag(status_col).over(w).alias("from_status"),
        F.col(status_col).alias("to_status"),
        F.row_number().over(w).alias("__v"),
    ).where((F.col("__v") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("transitions"),
        F.count_distinct(key).cast("bigint").alias("accounts"),
    )
