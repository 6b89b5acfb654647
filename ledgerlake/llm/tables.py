"""Intermediate tables in the shared scratch folder, and joins against small tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import new_run_folder

# A broadcast table may hold so many rows of a few numbers each; larger ones are shuffled.
BROADCAST_ROWS = 300_000


class Scratch:
    """Tables of one run, written to the session's shared checkpoint folder and read back.

    A written table cuts the lineage: losing an executor costs no more than the running stage.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = new_run_folder(spark, purpose)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))


def small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table of narrow rows, marked for broadcast if it has at most `max_rows` rows.

    Beyond that it is returned as it is and Spark joins it with a shuffle.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
