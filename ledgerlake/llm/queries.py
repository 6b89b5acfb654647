"""Corpus operators applied to the stored tables `<source_dir>/<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    decontamination,
    exact_duplicates,
    fill_in_middle,
    language,
    near_duplicates,
    packing,
    quality,
    ranked_search,
    repeated_lines,
    repeated_passages,
    sharding,
    word_table_bpe,
)
from ledgerlake.llm.tables import Scratch


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def held_out(key: Column) -> Column:
    """A fixed fifth of all documents, which models do not learn from."""
    return F.crc32(key.cast("string")) % 5 == 0


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their shingles; the smallest id of each is kept."""
    found = near_duplicates.near_duplicates(read(spark, source_dir, "documents"), "doc_id", "text", percent=85)
    return found.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one holds."""
    removal = repeated_passages.remove_repeated_passages(
        read(spark, source_dir, "documents"), "doc_id", "text", window=50
    )
    return removal.documents.select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.col("digest").alias("kept_sha256")
    )


def documents_in_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard of 16, its slot there, and its shard once a 17th has joined."""
    tree = sharding.even_tree(regions=4, racks=2, shards=2)
    scratch = Scratch(spark, "sharding")
    sizes = read(spark, source_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = sharding.place(sizes, "doc_id", tree)
    placed = sharding.place(placed, "doc_id", sharding.with_new_region(tree, 16), "grown_shard")
    return sharding.number_slots(scratch.keep(placed, "placed"), "doc_id", scratch)


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    digests = word_table_bpe.round_trip_digests(
        read(spark, source_dir, "documents"), "doc_id", "text", word_table_bpe.read_vocabulary()
    )
    return digests.withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read(spark, source_dir, "documents")
    model = language.fit(docs.where(~held_out(F.col("doc_id"))), "doc_id", "text", "lang")
    return language.identify(docs, "doc_id", "text", model).select(
        F.col("id").alias("doc_id"),
        held_out(F.col("id")).alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
        "ambiguous",
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document; 0.3 or more counts as good."""
    docs = read(spark, source_dir, "documents")
    labels = read(spark, source_dir, "labels").where(~held_out(F.col("doc_id")))
    word_vectors = quality.word_vectors(docs, "text")
    vectors = Scratch(spark, "quality").keep(
        quality.document_vectors(docs, "doc_id", "text", word_vectors), "document-vectors"
    )
    labels = labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    return quality.score(vectors, quality.fit_labelled(vectors, labels)).select(
        F.col("id").alias("doc_id"),
        held_out(F.col("id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with equal texts but for white space; the smallest id of each is kept."""
    path = f"{source_dir.rstrip('/')}/documents.parquet"
    return exact_duplicates.exact_duplicates(spark, path, "doc_id", "text").select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        (F.col("id") == F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that an earlier line of the corpus nearly equals."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    return repeated_lines.without_repeated_lines(docs, "doc_id", "text")


def benchmark_items_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the item, its place and the similarity."""
    docs, items = read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark")
    found = decontamination.contained_items(docs, "doc_id", "text", items, "item_id", "text")
    return found.toDF("doc_id", "item_id", "first_word", "similarity")


def documents_with_a_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document rearranged for learning to fill in its middle, as digests, and read back again."""
    changed = fill_in_middle.fill_in_middle(read(spark, source_dir, "documents"), "doc_id", "text")
    return changed.select(
        F.col("id").alias("doc_id"),
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.original_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )


def documents_like_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item, by the terms that they share."""
    docs, items = read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark")
    found = ranked_search.best_documents(docs, "doc_id", "text", items, "item_id", "text", k=10)
    return found.toDF("item_id", "rank", "doc_id", "score")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of up to 4,096 tokens."""
    docs = read(spark, source_dir, "documents")
    pieces = packing.pack_documents(docs, "doc_id", "text", word_table_bpe.read_vocabulary(), end_id=2)
    return pieces.select(
        F.col("id").alias("doc_id"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )
