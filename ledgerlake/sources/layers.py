"""Layer tables: Parquet tables grouped into layers (bronze, silver, gold, ...).

A store is a root folder; table `t` of layer `l` lives at `<root>/<l>/<t>`. Layers and tables
are created on demand. A table's folder holds one numbered folder per replacement, and the last one
whose write succeeded is the table. So a failed replacement leaves the table as it was, and readers
of the previous rows are not disturbed. Replaced folders stay until someone clears them, or `remove_replaced` does. Scanning a table that does
not exist gives an empty DataFrame (with the requested columns when a schema is known) instead of an
error. A finished write is told by Spark's success marker, so
`mapreduce.fileoutputcommitter.marksuccessfuljobs` must stay on.

A large table can be stored in buckets by its key. Grouping it by that key, or joining it on it, then moves
none of its rows. The session's catalog knows the buckets, as an external table over the folder; any other
session reads the same files without them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.session import new_run_folder

_WRITE_MODES = ("replace", "append", "fail")
# Row hashes, half of a stored row, shrink to half their size with this codec and not at all with snappy.
CODEC = "zstd"
# Its encodings keep text apart from its length and store what sorted keys have in common once: a tenth less.
ENCODINGS = "v2"


@dataclass
class LayerStore:
    spark: SparkSession
    root: str
    # Folders that this object wrote; only these does it ever remove.
    _written: set[str] = field(default_factory=set, repr=False)

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "layers") -> "LayerStore":
        """A new, empty store under the session's checkpoint folder."""
        return cls(spark, new_run_folder(spark, purpose))

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def _last_number(self, layer: str, table: str, mark: str = "") -> int:
        """The greatest number of the table's folders that hold `mark`; 0 if there is none."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path(layer, table)}/[0-9]*{mark}")
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = [status.getPath() for status in fs.globStatus(pattern) or []]
        return max((int((p.getParent() if mark else p).getName()) for p in found), default=0)

    def _current(self, layer: str, table: str) -> str | None:
        """The folder with the table's rows, or None without a finished write."""
        number = self._last_number(layer, table, "/_SUCCESS")
        return f"{self.path(layer, table)}/{number}" if number else None

    def _next(self, layer: str, table: str) -> str:
        return f"{self.path(layer, table)}/{self._last_number(layer, table) + 1}"

    def exists(self, layer: str, table: str) -> bool:
        """True once a write of the table has succeeded (even an empty one)."""
        return self._current(layer, table) is not None

    @staticmethod
    def _catalog_name(folder: str) -> str:
        return f"spark_catalog.default.ledgerlake_{hashlib.md5(folder.encode()).hexdigest()}"

    def _has_buckets(self, folder: str | None) -> bool:
        return folder is not None and self.spark.catalog.tableExists(self._catalog_name(folder))

    def in_buckets(self, layer: str, table: str) -> bool:
        """Whether this session knows the table to be stored in buckets."""
        return self._has_buckets(self._current(layer, table))

    def _forget_buckets(self, folder: str) -> None:
        """Have the folder read without buckets from now on; its files stay."""
        if self._has_buckets(folder):
            self.spark.sql(f"DROP TABLE {self._catalog_name(folder)}")

    def scan(
        self,
        layer: str,
        table: str,
        columns: Sequence[str] | None = None,
        where: str | None = None,
        schema: T.StructType | None = None,
    ) -> DataFrame:
        """Read a table with an optional column list and SQL filter.

        A missing table yields no rows: with the requested columns typed from `schema` when
        given, else as strings.
        """
        df = self._stored(layer, table, schema)
        if df is None:
            df = self.spark.createDataFrame([], self._empty_schema(columns, schema))
        elif where:
            df = df.where(where)
        if columns:
            df = df.select(*columns)
        return df

    def _stored(self, layer: str, table: str, schema: T.StructType | None) -> DataFrame | None:
        folder = self._current(layer, table)
        if folder is None:
            return None
        if schema is not None:
            return self.spark.read.schema(schema).parquet(folder)
        if self._has_buckets(folder):
            self.spark.catalog.refreshTable(self._catalog_name(folder))
            return self.spark.table(self._catalog_name(folder))
        try:
            return self.spark.read.parquet(folder)
        except AnalysisException as error:
            # A partitioned table without rows has no file to read the columns from.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return None

    @staticmethod
    def _empty_schema(
        columns: Sequence[str] | None, schema: T.StructType | None
    ) -> T.StructType:
        if schema is not None:
            if not columns:
                return schema
            by_name = {f.name: f for f in schema.fields}
            return T.StructType(
                [by_name.get(c, T.StructField(c, T.StringType())) for c in columns]
            )
        return T.StructType([T.StructField(c, T.StringType()) for c in (columns or [])])

    def write(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        mode: str = "append",
        partition_by: Sequence[str] | None = None,
        bucket_by: str | None = None,
    ) -> int:
        """Write rows by 'replace', 'append' or 'fail'; returns the number of rows written.

        `bucket_by` names the key by which a new table is stored in buckets, as many as a shuffle has
        partitions. Rows that were just grouped by that key give one file per bucket. What is appended
        follows the table: with the same `bucket_by` its buckets are kept, without it they are given up.

        The row count is observed during the write itself, so the data is scanned once.
        `replace` recreates the table even from an empty input; `append` of an empty input
        leaves an existing table untouched but still creates a missing one.
        """
        if mode not in _WRITE_MODES:
            raise ValueError(f"mode must be one of {_WRITE_MODES}, got {mode!r}")
        current = self._current(layer, table)
        if mode == "fail" and current:
            raise FileExistsError(f"table {layer}.{table} exists")
        observation = Observation(f"rows_written_{layer}_{table}")
        counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        writer = counted.write.mode("append").options(**{"compression": CODEC, "parquet.writer.version": ENCODINGS})
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        folder = current if current and mode == "append" else self._next(layer, table)
        if folder != current:
            self._written.add(folder)
        if bucket_by and folder != current:
            buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            writer = writer.format("parquet").bucketBy(buckets, bucket_by).sortBy(bucket_by)
            writer.option("path", folder).saveAsTable(self._catalog_name(folder))
        elif bucket_by and self._has_buckets(folder):
            name = self._catalog_name(folder)
            counted.select(*self.spark.table(name).columns).write.insertInto(name)
        else:
            self._forget_buckets(folder)
            writer.parquet(folder)
        return int(observation.get.get("rows", 0))

    def replace_partitions(
        self, df: DataFrame, layer: str, table: str, partition_by: Sequence[str]
    ) -> int:
        """Overwrite only the partitions present in `df`, keeping all others."""
        current = self._current(layer, table)
        if current is None:
            return self.write(df, layer, table, "append", partition_by)
        self._forget_buckets(current)
        observation = Observation(f"rows_written_{layer}_{table}")
        counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        (
            counted.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", CODEC)
            .partitionBy(*partition_by)
            .parquet(current)
        )
        return int(observation.get.get("rows", 0))

    def remove_replaced(self, layer: str, table: str) -> list[str]:
        """Remove the table's replaced folders, as far as this object wrote them.

        Returns those that other runs wrote. They stay, and whoever keeps the storage has to clear them.
        """
        jvm = self.spark.sparkContext._jvm
        left = []
        for number in range(1, self._last_number(layer, table, "/_SUCCESS")):
            folder = f"{self.path(layer, table)}/{number}"
            path = jvm.org.apache.hadoop.fs.Path(folder)
            files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            if folder in self._written:
                self._forget_buckets(folder)
                files.delete(path, True)
                self._written.discard(folder)
            elif files.exists(path):
                left.append(folder)
        return left

    def count(self, layer: str, table: str) -> int:
        return self.scan(layer, table).count()
