"""Exact duplicates of arriving documents, by stateful streaming de-duplication.

Documents arrive as files. A streaming aggregation keeps one state per content digest: the smallest
id with that content, the file that holds it, and a count. The state lives on disk (RocksDB) and
never expires, so a copy is recognised however late it comes. Each micro-batch appends the states
it changed to an index.

A digest hit is only a candidate: its text is compared in full with the text at the state's
locator. Should different texts ever share a digest, their documents are grouped by the texts.

Texts are equal if they are identical after replacing every run of white space (space, tab, line
feed, vertical tab, form feed, carriage return) by one space. A null text counts as empty, and
empty texts are equal. Columns other than the id and the text are ignored. Ids must be unique.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import Scratch, small

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Without this every state partition reserves megabytes of disk ahead of need.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
BATCH_BYTES = 64 << 30


def one_spaced(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def index_arrivals(
    spark: SparkSession,
    path: str,
    id_column: str,
    text_column: str,
    folder: str,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Take in all files at `path` that `folder` has not seen; returns the index so far.

    The index is (digest, first, group_size), `first` being the id and file of the smallest id.
    `folder` holds the stream's progress and state, and the index; later runs go on from there.
    """
    schema = spark.read.parquet(path).select(id_column, text_column).schema
    # A glob: the file source takes a plain path for a folder.
    head, _, name = path.rstrip("/").rpartition("/")
    arrivals = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(f"{head}/{{{name}}}")
    first = F.struct(F.col(id_column).alias("id"), F.col("_metadata.file_path").alias("file"))
    states = (
        arrivals.select(digest(one_spaced(F.col(text_column))).alias("digest"), first.alias("first"))
        .groupBy("digest")
        .agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("group_size"))
    )

    def append(batch: DataFrame, number: int) -> None:
        # A batch that is run again replaces its own states.
        batch.write.mode("overwrite").parquet(f"{folder}/index/batch={number}")

    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        writer = states.writeStream.outputMode("update").foreachBatch(append).trigger(availableNow=True)
        writer.option("checkpointLocation", f"{folder}/progress").start().awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    # A digest's id only falls and its count only grows, so its states merge in any order.
    index = spark.read.schema(states.schema).parquet(f"{folder}/index")
    return index.groupBy("digest").agg(F.min("first").alias("first"), F.max("group_size").alias("group_size"))


def exact_duplicates(
    spark: SparkSession,
    path: str,
    id_column: str,
    text_column: str,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """(id, digest, keep_id, group_size) of every document in the Parquet files at `path`."""
    scratch = Scratch(spark, "exact-duplicates")
    index = index_arrivals(spark, path, id_column, text_column, scratch.path("arrivals"), digest)
    docs = spark.read.parquet(path)
    text = one_spaced(F.col(text_column))
    texts = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.col("_metadata.file_path").alias("file"))
    grouped = scratch.keep(texts.select("id", digest(F.col("text")).alias("digest")).join(index, "digest"), "grouped")

    hits = grouped.where("id <> first.id").select("id", "digest", "first")
    copies = texts.join(small(hits), "id").select("digest", "first", F.col("text").alias("copy"))
    located = hits.select(F.col("first.id").alias("id"), F.col("first.file").alias("file")).distinct()
    originals = texts.join(small(located), ["id", "file"]).select(F.struct("id", "file").alias("first"), "text")
    disputed = scratch.keep(
        copies.join(originals, "first").where("copy <> text").select("digest").distinct(), "disputed"
    )
    agreed = grouped.select("id", "digest", F.col("first.id").alias("keep_id"), "group_size")
    if disputed.isEmpty():
        return agreed
    apart = texts.join(grouped.join(disputed, "digest", "left_semi").select("id", "digest"), "id")
    groups = apart.groupBy("digest", "text").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    regrouped = apart.join(groups, ["digest", "text"]).select("id", "digest", "keep_id", "group_size")
    return agreed.join(disputed, "digest", "left_anti").select(regrouped.columns).unionByName(regrouped)
