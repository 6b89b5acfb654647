"""Versioned history (type-2 change capture without end dates).

A history holds every version of each key: the source columns plus `_row_hash` (content
fingerprint), `_ingested_at` (the extract that added the version) and `_source_query`. A row of an
extract becomes a new version when its key has no version yet or its content differs from the
key's latest version; unchanged rows add nothing, and keys missing from an extract are left
alone (deletions never propagate). `_is_current` marks each key's latest version; it is derived
when the history is read, so the stored table is append-only and never updated in place.

Many extracts are applied in one pass instead of one job per extract. Within a key, the latest
version before extract `e` always has the content of the key's previous appearance (either that
appearance added a version or it equalled the latest one), so "differs from the latest version"
is "differs from the previous appearance": a `lag` over the key's extracts in time order. The
stored history contributes each key's current hash as the starting point. Keys are hashed to
partitions once; reducing repeated rows, joining the current index and the window all reuse
that partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import zone_free
from ledgerlake.functions.hashing import content_hash
from ledgerlake.functions.ordering import greatest_row
from ledgerlake.sources.extracts import SchemaMismatch
from ledgerlake.sources.layers import LayerStore
from ledgerlake.specs import TableSpec

HASH = "_row_hash"
INGESTED_AT = "_ingested_at"
SOURCE_QUERY = "_source_query"
IS_CURRENT = "_is_current"
METADATA = (HASH, INGESTED_AT, SOURCE_QUERY, IS_CURRENT)
# Histories that a stream writes also tell which micro-batch wrote a version, and whether that batch
# wrote all versions of the key anew.
BATCH, REPLACES = "_batch_id", "_replaces_key"

# Rows from which a new history is stored in buckets by key. Below that, moving the rows when they are read costs
# less than a file for every bucket.
MANY_ROWS = 1_000_000

# Column holding the extract stamp while a batch is processed.
_AT = "__extract_at"


@dataclass(frozen=True)
class IngestResult:
    """Outcome of one history ingest: per-extract row counts."""

    metrics: DataFrame  # extracted_at, source_rows, inserted_rows
    inserted_rows: int
    source_rows: int


def stamp_extract(df: DataFrame, spec: TableSpec, run_at: datetime | None) -> DataFrame:
    """Give every row its extract stamp: the spec's extract column, or one run time."""
    if spec.extract_col:
        return df.withColumn(_AT, F.col(spec.extract_col)).drop(spec.extract_col)
    if run_at is None:
        raise ValueError(f"{spec.name} has no extract column; pass run_at")
    return df.withColumn(_AT, zone_free(run_at))


def reduce_extract(stamped: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per key and extract: exact copies collapse, differing rows keep the greatest.

    Greatest compares the content columns in table order, nulls lowest, NaN above all numbers,
    text by code point. The key is constant within a group, so it is the grouping column itself
    (keeping Spark aware that the output stays partitioned by key) and the rest is compared.
    """
    key = spec.key
    others = [c for c in spec.content_columns if c != key]
    return (
        stamped.groupBy(F.col(key), F.col(_AT))
        .agg(greatest_row(others).alias("__row"))
        .select(_AT, key, "__row.*")
        .select(_AT, *spec.content_columns)
    )


def current_index(history: DataFrame, key: str) -> DataFrame:
    """Key, hash and stamp of each key's latest version; empty for an empty history."""
    return history.groupBy(F.col(key).alias("__key")).agg(
        F.max_by(F.col(HASH), F.col(INGESTED_AT)).alias("__cur_hash"),
        F.max(F.col(INGESTED_AT)).alias("__cur_at"),
    )


def new_versions(
    stamped: DataFrame, spec: TableSpec, stored: DataFrame | None = None
) -> DataFrame:
    """Rows of the stamped extracts that become new versions, with history columns.

    `stored` is the existing history (source columns plus `_row_hash` and `_ingested_at`), or
    None for an empty one. Rows of extracts at or before a key's latest stored version count as
    already applied and are skipped, which makes re-running an extract, or finishing a run that
    failed half-way, add nothing twice.
    """
    key = spec.key
    # Hash-partition by key once: reducing repeated rows, the window over each key's extracts
    # and the current-row aggregate downstream all reuse this partitioning.
    reduced = reduce_extract(stamped.repartition(F.col(key)), spec).withColumn(
        HASH, content_hash(spec.content_columns)
    )
    if stored is not None:
        index = current_index(stored, key)
        reduced = reduced.join(
            index, reduced[key].eqNullSafe(index["__key"]), "left"
        ).where(F.col("__cur_at").isNull() | (F.col(_AT) > F.col("__cur_at")))
        previous_default = F.col("__cur_hash")
    else:
        previous_default = F.lit(None).cast("string")
    by_key = Window.partitionBy(key).orderBy(_AT)
    previous = F.coalesce(F.lag(HASH).over(by_key), previous_default)
    changed = reduced.withColumn("__prev", previous).where(
        F.col("__prev").isNull() | (F.col("__prev") != F.col(HASH))
    )
    return changed.select(
        *spec.content_columns,
        F.col(HASH),
        F.col(_AT).alias(INGESTED_AT),
        F.lit(spec.query_name).alias(SOURCE_QUERY),
    )


def with_current_flag(history: DataFrame, key: str) -> DataFrame:
    """Add `_is_current`: true only for each key's latest version."""
    latest = F.max(INGESTED_AT).over(Window.partitionBy(key))
    return history.withColumn(IS_CURRENT, F.col(INGESTED_AT) == latest)


def current_versions(history: DataFrame, key: str) -> DataFrame:
    """One row per key: its latest version, by time and then by the greatest hash."""
    # Time and hash lead the compared row, so partial results hold them once.
    leading = [INGESTED_AT, HASH]
    cols = leading + [c for c in history.columns if c not in (key, *leading)]
    return history.groupBy(key).agg(greatest_row(cols).alias("__v")).select(key, "__v.*").select(*history.columns)


def build_history(
    extracts: DataFrame, spec: TableSpec, run_at: datetime | None = None
) -> DataFrame:
    """Pure form: apply every extract in `extracts`, oldest first, to an empty history."""
    versions = new_versions(stamp_extract(extracts, spec, run_at), spec)
    return with_current_flag(versions, spec.key)


def without_replaced(history: DataFrame, key: str) -> DataFrame:
    """Leave out the versions of keys that a later micro-batch wrote anew."""
    anew = F.max(F.when(F.col(REPLACES), F.col(BATCH))).over(Window.partitionBy(key))
    valid = history.withColumn("__anew", anew).where(F.col("__anew").isNull() | (F.col(BATCH) >= F.col("__anew")))
    return valid.drop("__anew", BATCH, REPLACES)


class VersionedHistory:
    """A stored, append-only history table of one source in a layer store."""

    def __init__(self, store: LayerStore, spec: TableSpec, layer: str = "bronze", table=None):
        self.store = store
        self.spec = spec
        self.layer = layer
        self.table = table or spec.query_name

    def exists(self) -> bool:
        return self.store.exists(self.layer, self.table)

    def stored(self, before_batch: int | None = None) -> DataFrame | None:
        """Stored versions without the current flag, or None when there is no history yet.

        `before_batch` leaves out what that micro-batch of a stream and later ones wrote.
        """
        if not self.exists():
            return None
        history = self.store.scan(self.layer, self.table)
        if BATCH not in history.columns:
            return history if history.columns else None
        if before_batch is not None:
            history = history.where(F.col(BATCH) < before_batch)
        return without_replaced(history, self.spec.key)

    def put_batch(self, versions: DataFrame, batch_id: int, replaces: bool) -> int:
        """Store what a micro-batch adds, in place of what an earlier run of it wrote.

        With `replaces`, `versions` are all versions of their keys and earlier ones no longer count.
        """
        marked = versions.withColumns({BATCH: F.lit(batch_id), REPLACES: F.lit(replaces)})
        return self.store.replace_partitions(marked, self.layer, self.table, [BATCH])

    def read(self) -> DataFrame:
        """All versions with `_is_current`."""
        stored = self.stored()
        if stored is None:
            return self.store.spark.createDataFrame([], self.schema())
        return with_current_flag(stored, self.spec.key)

    def current(self) -> DataFrame:
        """Current versions only, with `_is_current` true."""
        stored = self.stored()
        if stored is None:
            return self.store.spark.createDataFrame([], self.schema())
        return current_versions(stored, self.spec.key).withColumn(IS_CURRENT, F.lit(True))

    def schema(self):
        from pyspark.sql import types as T

        fields = [f for f in self.spec.schema.fields if f.name != self.spec.extract_col]
        fields += [
            T.StructField(HASH, T.StringType()),
            T.StructField(INGESTED_AT, T.TimestampNTZType()),
            T.StructField(SOURCE_QUERY, T.StringType()),
            T.StructField(IS_CURRENT, T.BooleanType()),
        ]
        return T.StructType(fields)

    def _check_columns(self, extracts: DataFrame) -> None:
        stored = self.stored()
        if stored is None:
            return
        expected = {
            (f.name, f.dataType.simpleString())
            for f in stored.schema.fields
            if f.name not in METADATA
        }
        arriving = {
            (f.name, f.dataType.simpleString())
            for f in extracts.schema.fields
            if f.name != self.spec.extract_col
        }
        if expected != arriving:
            missing = sorted(n for n, _ in expected - arriving)
            extra = sorted(n for n, _ in arriving - expected)
            raise SchemaMismatch(
                f"extract of {self.table} does not match the stored history: "
                f"missing or retyped {missing}, extra or retyped {extra}"
            )

    def widen(self) -> bool:
        """Add the spec's columns that the stored history lacks, null in all versions so far.

        Hashes are taken anew over all columns, so that equal content has an equal hash whenever it was
        stored. The table is replaced in one write without a shuffle; a repeated call changes nothing.
        Stored columns that the spec lacks or types otherwise are an error. Tells whether it wrote.
        """
        stored = self.store.scan(self.layer, self.table)
        if not stored.columns:
            return False
        content = self.spec.content_columns
        types = {f.name: f.dataType for f in self.spec.schema.fields}
        others = [c for c in stored.columns if c in (*METADATA, BATCH, REPLACES)]
        unlike = [f.name for f in stored.schema.fields if f.name not in others and types.get(f.name) != f.dataType]
        if unlike:
            raise SchemaMismatch(f"the stored history of {self.table} has columns that the new one lacks or retypes: {unlike}")
        added = {c: F.lit(None).cast(types[c]) for c in content if c not in stored.columns}
        if not added:
            return False
        wide = stored.withColumns(added).withColumn(HASH, content_hash(content)).select(*content, *others)
        self.store.write(wide, self.layer, self.table, "replace", [BATCH] if BATCH in others else None)
        return True

    def ingest(self, extracts: DataFrame, run_at: datetime | None = None) -> IngestResult:
        """Append the new versions of all extracts in `extracts` and report counts per extract.

        An extract whose columns differ from the stored history is rejected before any write.
        """
        self._check_columns(extracts)
        stamped = stamp_extract(extracts, self.spec, run_at)
        read = _rows_per_extract(stamped, _AT)
        before = self._versions_per_extract()
        versions = new_versions(stamped, self.spec, self.stored())
        many = sum(read.values()) >= MANY_ROWS or self.store.in_buckets(self.layer, self.table)
        key = self.spec.key if many else None
        inserted = self.store.write(versions, self.layer, self.table, mode="append", bucket_by=key)
        after = self._versions_per_extract() if inserted else before
        rows = [(at, n, after.get(at, 0) - before.get(at, 0)) for at, n in read.items()]
        metrics = self.store.spark.createDataFrame(
            rows, "extracted_at timestamp_ntz, source_rows bigint, inserted_rows bigint"
        )
        return IngestResult(metrics=metrics, inserted_rows=inserted, source_rows=sum(read.values()))

    def _versions_per_extract(self) -> dict[datetime, int]:
        """Stored versions by the extract that added them: one column is read, one row per extract kept."""
        stored = self.stored()
        return {} if stored is None else _rows_per_extract(stored, INGESTED_AT)


def _rows_per_extract(rows: DataFrame, column: str) -> dict[datetime, int]:
    return {at: n for at, n in rows.groupBy(column).count().collect()}


def history_output(history: DataFrame, spec: TableSpec) -> DataFrame:
    """History in output column order: source columns, then the four history columns."""
    return history.select(*spec.content_columns, *METADATA)
