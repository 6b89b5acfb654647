"""Current-state table kept up to date by merging extracts (insert, update, keep).

The stored table holds the changes of every merge: one row per key that is new or whose content
differs from the stored one. A read keeps each key's latest row. So a merge writes only what
changed and touches no stored file, a merge that failed half-way is completed by running it again,
and merging an applied extract again adds nothing. Keys missing from an extract are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.names import normalise_column_name
from ledgerlake.operators.history import (
    INGESTED_AT,
    VersionedHistory,
    current_versions,
    new_versions,
    stamp_extract,
)
from ledgerlake.sources.layers import LayerStore
from ledgerlake.specs import TableSpec


class CurrentStateTable:
    def __init__(self, store: LayerStore, spec: TableSpec, table: str = "current_accounts"):
        self.store, self.spec, self.table = store, spec, table
        self.changes = VersionedHistory(store, spec, layer="current", table=table)

    def merge(self, extracts: DataFrame) -> int:
        """Merge the rows of one or more extracts; returns the number of keys that changed."""
        stamped = stamp_extract(extracts, self.spec, None)
        versions = new_versions(stamped, self.spec, self.changes.stored())
        return self.store.write(current_versions(versions, self.spec.key), "current", self.table)

    def read(self) -> DataFrame:
        """One row per key; `updated_at` is the extract that last inserted or changed it."""
        columns = [F.col(c).alias(normalise_column_name(c)) for c in self.spec.content_columns]
        return self.changes.current().select(*columns, F.col(INGESTED_AT).alias("updated_at"))
