"""Benchmark items that documents contain, also with a few words changed.

A document contains an item if a window of as many words as the item has is at least 0.8 similar to
it. Similarity is over five-word shingles weighted by how often they occur: the common weight
divided by the weight of either side. Words are runs of letters and digits in lower case, or single
letters in scripts without spaces.

1. Windows are placed by anchors, words of an item that few items share, long ones first. At
   similarity 0.8 a window lacks at most one in nine of the item's shingles, and no more of its
   words. So of two more anchors than that, two at least are in the window, each within as many
   words of its place.
2. The exact similarity of every window so placed decides.

Items with fewer than five words are not searched for; they would match ordinary phrases. Null and
empty texts and items match nothing. A document shorter than an item is one window. Repeated items
are reported each. Ids must be unique; columns other than those named are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.tables import Scratch, small
from ledgerlake.llm.words import words_in

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Anchors that every window must have.
SUPPORT = 2


def _most_lost(length: Column) -> Column:
    """Shingles that an item of `length` words can lack in a window that is similar enough."""
    return F.floor((length - SHINGLE_WORDS + 1) * (1 - SIMILARITY) / (1 + SIMILARITY)).cast("int")


def _anchors(items: DataFrame) -> DataFrame:
    """(word, item, length, offset, slack): rare and long words of each item."""
    placed = items.select("item", F.size("words").alias("length"), F.posexplode("words").alias("offset", "word"))
    placed = placed.join(placed.groupBy("word").agg(F.countDistinct("item").alias("items")), "word")
    rarest = Window.partitionBy("item").orderBy("items", F.length("word").desc(), "offset")
    ranked = placed.withColumn("slack", _most_lost(F.col("length"))).withColumn("rank", F.row_number().over(rarest))
    return ranked.where(F.col("rank") <= F.col("slack") + SUPPORT).drop("rank", "items")


def _shingles(windows: DataFrame, keys: list[str]) -> DataFrame:
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - SHINGLE_WORDS + 1, F.lit(1)))
    shingles = F.transform(starts, lambda start: F.array_join(F.slice("words", start, SHINGLE_WORDS), " "))
    return windows.select(*keys, F.explode(shingles).alias("shingle")).groupBy(*keys, "shingle").agg(
        F.count(F.lit(1)).alias("weight")
    )


def contained_items(
    docs: DataFrame, id_column: str, text_column: str, items: DataFrame, item_id: str, item_text: str
) -> DataFrame:
    """(id, item, start, similarity): items in documents, with the first word of the best window."""
    scratch = Scratch(docs.sparkSession, "decontamination")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), words_in(F.col(text_column)).alias("words"))
    items = items.select(F.col(item_id).alias("item"), words_in(F.col(item_text)).alias("words"))
    items = scratch.keep(items.where(F.size("words") >= SHINGLE_WORDS), "items")

    anchors = small(scratch.keep(_anchors(items), "anchors"))
    found = texts.select("id", F.size("words").alias("n"), F.posexplode("words").alias("at", "word")).join(anchors, "word")
    shifts = F.sequence(F.col("at") - F.col("offset") - F.col("slack"), F.col("at") - F.col("offset") + F.col("slack"))
    last = F.greatest(F.col("n") - F.col("length"), F.lit(0))
    starts = found.select("id", "item", "length", last.alias("last"), F.explode(shifts).alias("start"))
    starts = starts.groupBy("id", "item", "length", "last", "start").agg(F.count(F.lit(1)).alias("anchors"))
    starts = starts.where(F.col("anchors") >= SUPPORT).select(
        "id", "length", F.greatest(F.least("start", "last"), F.lit(0)).alias("start"), "item"
    ).distinct()
    pairs = scratch.keep(starts, "pairs")
    ids = small(scratch.keep(pairs.select("id").distinct(), "ids"))
    place = ["id", "length", "start"]
    # One row per document until its windows are cut out, so that texts are not multiplied.
    own = pairs.groupBy("id").agg(F.collect_set(F.struct("length", "start")).alias("starts"))
    cut = F.transform(
        "starts",
        lambda s: F.struct(s["length"], s["start"], F.slice("words", s["start"] + 1, s["length"]).alias("words")),
    )
    windows = texts.join(ids, "id", "left_semi").join(own, "id").select("id", F.inline(cut))
    windows = scratch.keep(windows.toDF(*place, "words"), "windows")

    pair = [*place, "item"]
    left = _shingles(pairs.join(windows, place), pair)
    right = _shingles(items, ["item"]).withColumnRenamed("weight", "item_weight")
    common = left.join(right, ["item", "shingle"]).groupBy(*pair).agg(F.sum(F.least("weight", "item_weight")).alias("common"))
    weight = left.groupBy(*pair).agg(F.sum("weight").alias("weight"))
    item_weight = F.col("length") - SHINGLE_WORDS + 1
    similarity = F.col("common") / (F.col("weight") + item_weight - F.col("common"))
    scored = common.join(weight, pair).withColumn("similarity", similarity).where(F.col("similarity") >= SIMILARITY)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("start"))).alias("best")
    return scored.groupBy("id", "item").agg(best).select(
        "id", "item", (-F.col("best.start")).alias("start"), F.col("best.similarity").alias("similarity")
    )
