"""Where jobs keep the tables they write.

Jobs write their layer tables (history, clean, serving) and cut long lineages into the shared
folder the cluster names in `spark.checkpoint.dir`. The setting is read from the session; only
when it is unset (a bare local session) is a folder under the session's warehouse set instead.
Every run gets its own sub-folder, so concurrent runs never share files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting one under the warehouse if it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.conf.get("spark.master", "local").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    try:
        sc = spark.sparkContext
    except Exception:  # a Spark Connect session has no SparkContext to configure
        sc = None
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str = "run") -> str:
    """A fresh folder for one run's tables, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/ledgerlake/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of `df`, written once to a folder of their own and read back.

    Like a checkpoint this cuts the lineage, but columns are stored compressed, and Spark knows the
    size, so that small tables can be broadcast.
    """
    folder = new_run_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
