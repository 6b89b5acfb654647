"""Ingest extracts as they arrive, from one source or several.

All sources of a deployment form one stream, so one checkpoint covers them: after a stop, the batch
that was not finished is run again for all. Every micro-batch first logs its raw rows, in partitions
of its own number, so a batch that is run again replaces its own rows. Then each source's history gets
what the batch adds. A batch later than all before it appends the versions that are new. In any other
case rows came late, or an extract was split over batches; then the keys in the batch, and only those,
have their versions worked out again from all logged rows. Either way the history equals that of one
run over the whole input, however the rows were split and ordered.

A stream keeps one checkpoint folder for life: batch ids go on from it. Its histories are written by
streams only.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.history import HASH, INGESTED_AT, new_versions, stamp_extract
from ledgerlake.plans.refresh import Platform
from ledgerlake.sources.layers import LayerStore
from ledgerlake.specs import ACCOUNT_SNAPSHOTS, SOURCES, TRANSACTIONS, TableSpec

SOURCE, BATCH = "source", "arrival_batch"


def extract_stream(spark: SparkSession, path: str, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files under `path` (a file, folder or glob) with the declared schema."""
    reader = spark.readStream.schema(spec.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def as_one_stream(streams: dict[str, DataFrame]) -> DataFrame:
    """The rows of all sources: `source` names it, and the column of that name holds the row."""
    tagged = [rows.select(F.lit(name).alias(SOURCE), F.struct("*").alias(name)) for name, rows in streams.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


class ArrivalLog:
    """The raw rows of every micro-batch, as they arrived."""

    def __init__(self, store: LayerStore, specs: dict[str, TableSpec]):
        self.store, self.table = store, "_".join([*sorted(specs), "arrivals"])
        rows = [T.StructField(name, spec.schema) for name, spec in specs.items()]
        self.schema = T.StructType([*rows, T.StructField(SOURCE, T.StringType()), T.StructField(BATCH, T.IntegerType())])

    def put(self, batch: DataFrame, batch_id: int) -> None:
        numbered = batch.withColumn(BATCH, F.lit(batch_id))
        self.store.replace_partitions(numbered, "staging", self.table, [SOURCE, BATCH])

    def rows(self, source: str, up_to: int) -> DataFrame:
        """The rows of a source with the number of their batch."""
        logged = self.store.scan("staging", self.table, schema=self.schema)
        return logged.where((F.col(SOURCE) == source) & (F.col(BATCH) <= up_to)).select(f"{source}.*", BATCH)


def _version(
    platform: Platform, log: ArrivalLog, source: str, spec: TableSpec, batch_id: int, run_at: datetime | None
) -> int:
    """Bring a source's history up to date with a logged batch; returns the versions written."""
    logged = log.rows(source, batch_id)
    in_batch = F.col(BATCH) == batch_id
    at = F.col(spec.extract_col) if spec.extract_col else F.lit(0)
    earliest, latest = logged.agg(F.min(F.when(in_batch, at)), F.max(F.when(~in_batch, at))).first()
    if earliest is None:
        return 0
    history = platform.history(source, spec)
    stored = history.stored(before_batch=batch_id)
    if latest is None or earliest > latest:
        arrived = stamp_extract(logged.where(in_batch).drop(BATCH), spec, run_at)
        return history.put_batch(new_versions(arrived, spec, stored), batch_id, replaces=False)
    keys = logged.where(in_batch).select(spec.key).distinct()
    known = logged.drop(BATCH).join(keys, spec.key, "left_semi")
    versions = new_versions(stamp_extract(known, spec, run_at), spec)
    if stored is not None:
        # Keys whose versions stay as they are, such as those of rows sent again, are not written.
        version = [spec.key, HASH, INGESTED_AT]
        old, new = stored.join(keys, spec.key, "left_semi").select(version), versions.select(version)
        changed = new.subtract(old).unionAll(old.subtract(new)).select(spec.key).distinct()
        versions = versions.join(changed, spec.key, "left_semi")
    return history.put_batch(versions, batch_id, replaces=True)


def run_batches(stream: DataFrame, checkpoint: str, apply: Callable[[DataFrame, int], None]):
    """Call `apply(batch, batch_id)` for every micro-batch of the files available now."""
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def versioned_batches(
    platform: Platform,
    specs: dict[str, TableSpec],
    refresh: Callable[[list[str]], None],
    run_at: datetime | None = None,
) -> Callable[[DataFrame, int], None]:
    """What to do with each micro-batch of `as_one_stream`: log it, version it, and call `refresh` with
    the names of the sources that have new versions, if any has.

    Extracts of sources without an extract time were taken at `run_at`.
    """
    log = ArrivalLog(platform.store, specs)

    def apply(batch: DataFrame, batch_id: int) -> None:
        log.put(batch, batch_id)
        changed = [name for name, spec in specs.items() if _version(platform, log, name, spec, batch_id, run_at)]
        if changed:
            refresh(changed)

    return apply


def ingest_snapshots_stream(
    platform: Platform, stream: DataFrame, checkpoint: str, processed_at: datetime, as_of: date
):
    """Version account extracts as they arrive and refresh the clean and serving tables after each
    batch. Runs until the available files are processed."""

    def refresh(changed: list[str]) -> None:
        platform.clean("customer_accounts", processed_at, spec=ACCOUNT_SNAPSHOTS)
        platform.build_risk_features(as_of)
        platform.build_analytics_monthly()

    apply = versioned_batches(platform, {"customer_accounts": ACCOUNT_SNAPSHOTS}, refresh)
    return run_batches(as_one_stream({"customer_accounts": stream}), checkpoint, apply)


def ingest_transactions_stream(
    platform: Platform, stream: DataFrame, checkpoint: str, processed_at: datetime
):
    """Version the transaction feed as it arrives and keep its clean current state up to date."""

    def refresh(changed: list[str]) -> None:
        _, fresh, updated = platform.stale_clean_rows("transactions", processed_at)
        if not fresh.isEmpty():
            platform.store.write(updated, "silver", "transactions", mode="replace")

    apply = versioned_batches(platform, {"transactions": TRANSACTIONS}, refresh)
    return run_batches(as_one_stream({"transactions": stream}), checkpoint, apply)


def refresh_on_arrival(
    platform: Platform, streams: dict[str, DataFrame], checkpoint: str, run_at: datetime, as_of: date
):
    """The whole refresh, driven by arriving rows of the registered sources.

    After every batch with new versions, the clean tables of its sources and both serving tables are
    replaced and checked. A source that has not arrived yet counts as empty.
    """

    def refresh(changed: list[str]) -> None:
        for source in changed:
            platform.clean(source, run_at)
        platform.build_risk_features(as_of)
        platform.build_analytics_monthly()
        platform.run_checks()

    apply = versioned_batches(platform, {name: SOURCES[name] for name in streams}, refresh, run_at)
    return run_batches(as_one_stream(streams), checkpoint, apply)
