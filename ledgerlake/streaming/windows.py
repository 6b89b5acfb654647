"""Feed de-duplication and windowed spend per account over the transaction stream.

A row is emitted unless the same transaction was seen at most `horizon` earlier (and strictly
earlier); among rows of one transaction with the same extract time, the greatest row is emitted.

The feed arrives in the order of its extract times, but a micro-batch may end within one. So the
rows of the latest extract time are held back until a later time arrives; results count them as if
the input had ended. Every batch writes what it emits into a partition of its own number. What the next
batch needs to know, the rows held back and the sightings within the horizon, lies in one of two slots
that batches use in turn. A batch that is run again finds the state before it in the other slot and
replaces its own rows, so a restart emits nothing twice and the state does not grow with the stream.

A row counts towards a daily window when it has a booking date and arrived before the end of that
day plus `allowed_lateness`; this depends only on the row. Batches store partial sums per account
and day, and append a day's windows once no row that counts can arrive any more. Seven-day sliding
windows and activity sessions are derived from the daily windows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.dates import parse_iso_date, zone_free
from ledgerlake.functions.money import as_money
from ledgerlake.functions.ordering import greatest_row
from ledgerlake.sources.layers import LayerStore
from ledgerlake.specs import TRANSACTIONS

DEFAULT_HORIZON = timedelta(days=60)
DEFAULT_LATENESS = timedelta(days=5)
DEFAULT_SESSION_GAP_DAYS = 3

LAYER, BATCH, SLOT = "streams", "batch_id", "slot"
SIGHTING = ["transaction_id", "extracted_at"]
PARTIALS = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("window_start", T.DateType()),
        T.StructField("tx_count", T.LongType()),
        T.StructField("spend", T.DecimalType(38, 2)),
        T.StructField("net", T.DecimalType(38, 2)),
    ]
)


def first_sightings(rows: DataFrame, seen: DataFrame, horizon: timedelta) -> DataFrame:
    """The greatest of `rows` per transaction and extract time, unless seen within `horizon` before.

    `seen` holds earlier sightings (transaction_id, extracted_at).
    """
    others = [c for c in TRANSACTIONS.columns if c not in SIGHTING]
    known = seen.select(*SIGHTING, F.lit(True).alias("known"))
    both = rows.withColumn("known", F.lit(False)).unionByName(known, allowMissingColumns=True)
    # Rows move once: reducing them and looking back both reuse the partitions by transaction.
    arrived = both.repartition("transaction_id").groupBy(*SIGHTING, "known").agg(greatest_row(others).alias("row"))
    in_time = Window.partitionBy("transaction_id").orderBy("extracted_at", F.desc("known"))
    gaps = arrived.withColumn("before", F.lag("extracted_at").over(in_time))
    apart = F.col("before").isNull() | (F.col("extracted_at") - F.col("before") > F.lit(horizon))
    return gaps.where(~F.col("known") & apart).select(*SIGHTING, "row.*").select(*TRANSACTIONS.columns)


class BatchTables:
    """Tables of one stream, with a partition for every micro-batch."""

    def __init__(self, store: LayerStore):
        self.store = store

    def put(self, df: DataFrame, table: str, batch_id: int) -> None:
        self.store.replace_partitions(df.withColumn(BATCH, F.lit(batch_id)), LAYER, table, [BATCH])

    def get(self, table: str, schema: T.StructType) -> DataFrame:
        return self.store.scan(LAYER, table, schema=T.StructType([*schema.fields, T.StructField(BATCH, T.IntegerType())]))


    def put_state(self, df: DataFrame, table: str, batch_id: int) -> None:
        """Store what holds after a batch, in place of what held two batches before."""
        numbered = df.withColumns({BATCH: F.lit(batch_id), SLOT: F.lit(batch_id % 2)})
        self.store.replace_partitions(numbered, LAYER, table, [SLOT])

    def state(self, table: str, schema: T.StructType, batch_id: int | None = None) -> DataFrame:
        """What held after a batch, by default after the last one; no rows if there was none."""
        numbers = [T.StructField(BATCH, T.IntegerType()), T.StructField(SLOT, T.IntegerType())]
        stored = self.store.scan(LAYER, table, schema=T.StructType([*schema.fields, *numbers]))
        if batch_id is None:
            kept = stored.where(F.col(BATCH) == stored.agg(F.max(BATCH)).scalar())
        else:
            kept = stored.where((F.col(SLOT) == batch_id % 2) & (F.col(BATCH) == batch_id))
        return kept.drop(BATCH, SLOT)


SIGHTINGS = T.StructType().add("transaction_id", T.StringType()).add("extracted_at", T.TimestampNTZType())


class DeduplicatedFeed:
    def __init__(self, store: LayerStore, horizon: timedelta = DEFAULT_HORIZON):
        self.tables, self.horizon = BatchTables(store), horizon

    def _held(self, batch_id: int | None = None) -> DataFrame:
        """Rows held back after a batch, by default after the last one."""
        return self.tables.state("held", TRANSACTIONS.schema, batch_id)

    def decided_before(self, batch_id: int) -> datetime | None:
        """All rows with an earlier extract time than this were decided by the end of a batch."""
        return self._held(batch_id).agg(F.max("extracted_at")).first()[0]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*TRANSACTIONS.columns).unionByName(self._held(batch_id - 1))
        latest = rows.agg(F.max("extracted_at")).first()[0]
        if latest is None:
            return
        complete = rows.where(F.col("extracted_at") < zone_free(latest))
        seen = self.tables.state("seen", SIGHTINGS, batch_id - 1)
        self.tables.put(first_sightings(complete, seen, self.horizon), "emitted", batch_id)
        within = F.col("extracted_at") >= zone_free(latest - self.horizon)
        sightings = complete.select(*SIGHTING).unionAll(seen).where(within).distinct()
        self.tables.put_state(sightings, "seen", batch_id)
        self.tables.put_state(rows.where(F.col("extracted_at") == zone_free(latest)), "held", batch_id)

    def emitted(self, batch_id: int | None = None) -> DataFrame:
        """Rows that one batch emitted, or all batches."""
        rows = self.tables.get("emitted", TRANSACTIONS.schema)
        return (rows if batch_id is None else rows.where(F.col(BATCH) == batch_id)).drop(BATCH)

    def at_end(self) -> DataFrame:
        """Rows to emit from those held back, if the input ends here."""
        return first_sightings(self._held(), self.tables.state("seen", SIGHTINGS), self.horizon)

    def read(self) -> DataFrame:
        return self.emitted().unionByName(self.at_end())


def counted_rows(dedup: DataFrame, allowed_lateness: timedelta = DEFAULT_LATENESS) -> DataFrame:
    """Rows that count towards windows: dated, and arrived before day end plus the lateness."""
    booked = parse_iso_date(F.col("transaction_date"))
    close = F.to_timestamp_ntz(booked) + F.lit(timedelta(days=1) + allowed_lateness)
    amount = F.coalesce(F.nanvl(F.col("amount"), F.lit(0.0)), F.lit(0.0))
    return dedup.where(booked.isNotNull() & (F.col("extracted_at") < close)).select(
        "account_id", booked.alias("window_start"), amount.alias("amount")
    )


def daily_partials(counted: DataFrame) -> DataFrame:
    money = F.coalesce(as_money(F.col("amount")), F.lit(0).cast("decimal(20,2)"))
    spent = F.when(F.col("amount") < 0, -money).otherwise(F.lit(0).cast("decimal(20,2)"))
    sums = counted.groupBy("account_id", "window_start").agg(
        F.count(F.lit(1)).alias("tx_count"), F.sum(spent).alias("spend"), F.sum(money).alias("net")
    )
    return sums.select(*[F.col(f.name).cast(f.dataType) for f in PARTIALS])


def summed(partials: DataFrame) -> DataFrame:
    """One row per account and day (null is one account)."""
    sums = partials.groupBy("account_id", "window_start").agg(
        *[F.sum(c).alias(c) for c in ("tx_count", "spend", "net")]
    )
    return sums.select(*[F.col(f.name).cast(f.dataType) for f in PARTIALS])


class DailyWindows:
    """Daily spend per account over a de-duplicated feed."""

    def __init__(self, feed: DeduplicatedFeed, allowed_lateness: timedelta = DEFAULT_LATENESS):
        self.feed, self.tables, self.lateness = feed, feed.tables, allowed_lateness

    def _closed(self, batch_id: int):
        """Whether a day could no longer change after a batch."""
        decided = self.feed.decided_before(batch_id) if batch_id >= 0 else None
        if decided is None:
            return F.lit(False)
        last = (decided - self.lateness - timedelta(days=1)).date()
        return F.col("window_start") <= F.lit(last)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.feed.apply(batch, batch_id)
        partials = daily_partials(counted_rows(self.feed.emitted(batch_id), self.lateness))
        self.tables.put(partials, "daily_partials", batch_id)
        stored = self.tables.get("daily_partials", PARTIALS).where(F.col(BATCH) <= batch_id)
        closing = stored.where(self._closed(batch_id) & ~self._closed(batch_id - 1))
        self.tables.put(summed(closing), "daily_windows", batch_id)

    def read(self) -> DataFrame:
        """All windows, those still open as if the input had ended."""
        closed = self.tables.get("daily_windows", PARTIALS)
        stored = self.tables.get("daily_partials", PARTIALS)
        last = stored.agg(F.max(BATCH)).first()[0]
        held = daily_partials(counted_rows(self.feed.at_end(), self.lateness))
        still_open = stored.where(~self._closed(-1 if last is None else last)).drop(BATCH)
        return closed.drop(BATCH).unionByName(summed(still_open.unionByName(held))).select(
            "account_id", "window_start", "tx_count", *[F.col(c).cast("double").alias(c) for c in ("spend", "net")]
        )


def sliding_weekly(daily: DataFrame) -> DataFrame:
    """Seven-day windows sliding by one day: each day's sums land in the seven windows that
    cover it. Days move to their account's partition before they are repeated, not after."""
    starts = F.sequence(F.date_sub("window_start", 6), F.col("window_start"))
    exact = F.col("spend").cast(PARTIALS["spend"].dataType)
    return (
        daily.repartition("account_id")
        .select("account_id", F.explode(starts).alias("start"), "tx_count", "spend")
        .groupBy("account_id", "start")
        .agg(F.sum("tx_count").cast("bigint").alias("tx_count"), F.sum(exact).alias("spend"))
        .select(
            "account_id",
            F.col("start").alias("window_start"),
            F.date_add("start", 7).alias("window_end"),
            "tx_count",
            F.col("spend").cast("double").alias("spend"),
        )
    )


def activity_sessions(daily: DataFrame, gap_days: int = DEFAULT_SESSION_GAP_DAYS) -> DataFrame:
    """Runs of booking days per account, split where consecutive days are more than
    `gap_days` apart. The window runs over one row per active day of an account."""
    by_day = Window.partitionBy("account_id").orderBy("window_start")
    gaps = daily.withColumn(
        "__new",
        F.coalesce(
            (F.datediff("window_start", F.lag("window_start").over(by_day)) > gap_days).cast("int"),
            F.lit(1),
        ),
    ).withColumn("__session", F.sum("__new").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    return gaps.groupBy("account_id", "__session").agg(
        F.min("window_start").alias("session_start"),
        F.max("window_start").alias("session_last"),
        F.count(F.lit(1)).cast("bigint").alias("active_days"),
        F.sum("tx_count").cast("bigint").alias("tx_count"),
        F.sum("spend").cast("double").alias("spend"),
    ).drop("__session")
