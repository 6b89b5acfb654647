"""Change-gated refresh: run the full refresh only when a source fingerprint changed.

The saved state is a small table (one row per source) in the layer store. It is written only
after the refresh succeeds, so a failed run is retried on the next evaluation. A missing source
skips the run instead of failing.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators import fingerprint as FP
from ledgerlake.plans.refresh import Platform

GATE_COLUMNS = "table_name string, row_count bigint, recent_checksum string, changed boolean, run_requested boolean"


class ChangeGate:
    def __init__(self, platform: Platform, n: int = FP.DEFAULT_DEPTH):
        self.platform = platform
        self.store = platform.store
        self.n = n

    def saved_state(self) -> DataFrame:
        return self.store.scan(
            "state", "source_fingerprints",
            schema=self.platform.spark.createDataFrame([], FP.FINGERPRINT_COLUMNS).schema,
        )

    def evaluate(self, sources: dict[str, DataFrame | None]) -> DataFrame:
        """One row per source: fingerprint, changed, and whether a run is requested."""
        if any(df is None for df in sources.values()):
            return self.platform.spark.createDataFrame([], GATE_COLUMNS)
        current = FP.fingerprints(sources, self.n).checkpoint(eager=True)
        compared = FP.compare_state(current, self.saved_state())
        any_changed = compared.agg(F.bool_or("changed")).scalar()
        return compared.select(
            "table_name",
            "row_count",
            "recent_checksum",
            "changed",
            F.coalesce(any_changed, F.lit(False)).alias("run_requested"),
        ).checkpoint(eager=True)

    def run_if_changed(
        self, sources, decision: DataFrame, run_at: datetime, as_of: date
    ) -> bool:
        """Run the full refresh when requested; save the state only after it succeeds."""
        first = decision.first()
        if first is None or not first["run_requested"]:
            return False
        self.platform.full_refresh(sources, run_at, as_of)
        state = decision.select("table_name", "row_count", "recent_checksum")
        self.store.write(state, "state", "source_fingerprints", mode="replace")
        return True
