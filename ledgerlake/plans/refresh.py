"""The full refresh: version every source into history, clean, rebuild serving tables, check.

Layers live in a `LayerStore`: `bronze/<source>` (append-only histories), `silver/<source>`
(clean current state, replaced each run), `gold/risk_features` and `gold/analytics_monthly`
(replaced each run) and `checks/<check>`. Silver is stored once and read by both serving
builders. Each step reports a row: layer, table_name, source_rows, rows_written, passed.

Re-running is safe: history ingest skips extracts already applied to a key, so a rerun after a
failed step, or on unchanged sources, inserts no history rows and rebuilds the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlake.functions.names import normalise_column_name
from ledgerlake.operators import checks
from ledgerlake.operators.clean import clean_table
from ledgerlake.operators.erasure import without_erased
from ledgerlake.operators.history import IngestResult, VersionedHistory
from ledgerlake.operators.monthly import analytics_monthly
from ledgerlake.operators.risk import risk_features
from ledgerlake.session import stored
from ledgerlake.sources.layers import LayerStore
from ledgerlake.specs import CLEAN_SPECS, SOURCES, TableSpec

DEFAULT_RUN_AT = datetime(2025, 1, 1, 6, 0, 0)
DEFAULT_AS_OF = date(2024, 12, 31)

STEP_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("source_rows", T.LongType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)

RISK_TABLE = "risk_features"
MONTHLY_TABLE = "analytics_monthly"


@dataclass
class Step:
    layer: str
    table_name: str
    source_rows: int | None = None
    rows_written: int | None = None
    passed: bool | None = None

    def as_tuple(self):
        return (self.layer, self.table_name, self.source_rows, self.rows_written, self.passed)


def steps_frame(spark: SparkSession, steps: list[Step]) -> DataFrame:
    return spark.createDataFrame([s.as_tuple() for s in steps], STEP_SCHEMA)


class Platform:
    """The three layers of one deployment, stored in a `LayerStore`."""

    def __init__(self, store: LayerStore):
        self.store = store
        self.spark = store.spark

    # -- bronze ---------------------------------------------------------------------------
    def history(self, source: str, spec: TableSpec | None = None) -> VersionedHistory:
        return VersionedHistory(self.store, spec or SOURCES[source], table=source)

    def ingest(
        self, source: str, extracts: DataFrame, run_at: datetime | None = None,
        spec: TableSpec | None = None,
    ) -> IngestResult:
        """Version one source's extract(s) into its history, without rows of erased customers."""
        return self.history(source, spec).ingest(without_erased(self.store, source, extracts), run_at)

    # -- silver ---------------------------------------------------------------------------
    def clean(self, source: str, processed_at: datetime, spec: TableSpec | None = None) -> Step:
        """Replace the clean table of a source from its current history rows.

        With no history rows the previous clean table is kept.
        """
        history = self.history(source, spec)
        versions = history.stored()
        if versions is None or versions.isEmpty():
            return Step("silver", source, 0, 0)
        current = history.current()
        cleaned = clean_table(current, CLEAN_SPECS[source], processed_at)
        # Current rows counted on the way into the write: one pass over the history.
        # The clean table takes over the buckets of its history, whose rows are then not moved at all.
        key = normalise_column_name(history.spec.key) if self.store.in_buckets("bronze", source) else None
        written = self.store.write(cleaned, "silver", source, mode="replace", bucket_by=key)
        return Step("silver", source, written, written)

    def silver(self, source: str) -> DataFrame:
        """The clean table of a source; one that is not built yet has no rows."""
        if not self.store.exists("silver", source):
            return clean_table(self.history(source).current().limit(0), CLEAN_SPECS[source], DEFAULT_RUN_AT)
        return self.store.scan("silver", source)

    def stale_clean_rows(self, source: str, processed_at: datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
        """What the clean table lacks: (its outdated rows, their replacements, the updated table).

        History and clean table are compared, so an update that failed half-way is made up for.
        """
        spec, clean = CLEAN_SPECS[source], self.silver(source)
        cleaned = clean_table(self.history(source).current(), spec, processed_at)
        version = [normalise_column_name(spec.key), "row_hash", "ingested_at"]
        fresh = cleaned.join(clean.select(version), version, "left_anti")
        fresh = stored(fresh, "fresh-rows")
        outdated = stored(clean.join(fresh.select(version[0]), version[0], "left_semi"), "outdated-rows")
        kept = clean.join(fresh.select(version[0]), version[0], "left_anti")
        return outdated, fresh, stored(kept.unionByName(fresh), "updated-rows")

    # -- gold -----------------------------------------------------------------------------
    def clean_inputs(self):
        return (
            self.silver("customer_accounts"),
            self.silver("transactions"),
            self.silver("risk_flags"),
            self.silver("monthly_summaries"),
        )

    def build_risk_features(self, as_of: date) -> Step:
        accounts, transactions, flags, summaries = self.clean_inputs()
        table = risk_features(accounts, transactions, flags, summaries, as_of)
        return Step("gold", RISK_TABLE, None, self.store.write(table, "gold", RISK_TABLE, "replace"))

    def build_analytics_monthly(self) -> Step:
        accounts, transactions, flags, summaries = self.clean_inputs()
        table = analytics_monthly(accounts, transactions, flags, summaries)
        return Step(
            "gold", MONTHLY_TABLE, None, self.store.write(table, "gold", MONTHLY_TABLE, "replace")
        )

    def gold(self, table: str) -> DataFrame:
        return self.store.scan("gold", table)

    # -- checks ---------------------------------------------------------------------------
    def check_risk_features(self) -> DataFrame:
        if not self.store.exists("gold", RISK_TABLE):
            return _missing_table_check(self.spark, "required_fields_not_null")
        return checks.required_fields_not_null(self.gold(RISK_TABLE))

    def check_analytics_monthly(self) -> DataFrame:
        if not self.store.exists("gold", MONTHLY_TABLE):
            return _missing_table_check(self.spark, "monthly_rows_valid")
        return checks.monthly_rows_valid(self.gold(MONTHLY_TABLE))

    def run_checks(self) -> list[Step]:
        steps = []
        for result in (self.check_risk_features(), self.check_analytics_monthly()):
            row = result.first()
            self.store.write(result, "checks", row["check_name"], mode="append")
            steps.append(Step("check", row["check_name"], None, None, bool(row["passed"])))
        return steps

    # -- whole job ------------------------------------------------------------------------
    def full_refresh(
        self,
        sources: dict[str, DataFrame],
        run_at: datetime = DEFAULT_RUN_AT,
        as_of: date = DEFAULT_AS_OF,
        processed_at: datetime | None = None,
    ) -> list[Step]:
        """Bronze for all four sources, then silver, gold and the checks, in that order."""
        processed_at = processed_at or run_at
        steps: list[Step] = []
        for source in ("customer_accounts", "risk_flags", "monthly_summaries", "transactions"):
            result = self.ingest(source, sources[source], run_at)
            steps.append(Step("bronze", source, result.source_rows, result.inserted_rows))
        for source in SOURCES:
            steps.append(self.clean(source, processed_at))
        steps.append(self.build_risk_features(as_of))
        steps.append(self.build_analytics_monthly())
        steps.extend(self.run_checks())
        return steps


def _missing_table_check(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame(
        [(name, False, 0, 0, datetime.utcnow().isoformat())], checks.CHECK_COLUMNS
    )
