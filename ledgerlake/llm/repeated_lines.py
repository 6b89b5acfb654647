"""Removal of lines that repeat across a corpus, also with small changes.

A line is compared by its words: runs of letters and digits in lower case, or single letters in
scripts without spaces. Lines with equal words are one class; lines without any word are equal if
their signs are. Of two classes, one line each is linked if their edit similarity is 0.8 or more:
1 - the fewest words to insert, delete or replace / the words of the longer line. Of every connected
group one occurrence stays: the one in the document with the smallest id, first line.

The longer of two similar lines is cut into blocks of neighbouring words, one more than the edits
allowed. Every edit changes at most one block, so one of them stands unchanged somewhere in the
shorter line. Lines therefore meet in the runs of up to four words that are a block of one of them.
Runs are hashed and shuffled as packed numbers; a clash of hashes only adds a pair to compare.
Lengths and a bit set of the words rule out most candidates before any line is moved; neither rules
out a similar line.

Lines with fewer than five words are dropped only as exact repeats, as one word is too much of them.
Blank lines stay. A null text stays null, an empty one empty. Ids must be unique and not null; other
columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import group_by_stars, rarest
from ledgerlake.llm.hashing import WORD_STEP, Words, mix, powers, text_slices, words_of
from ledgerlake.llm.tables import BROADCAST_ROWS, Scratch, small
from ledgerlake.llm.words import spaced_words

LEAST_WORDS = 5
SIMILARITY = 0.8
# At this similarity, one edit is allowed for so many words of the longer line.
WORDS_PER_EDIT = 5
# Places of lines: the document id and the line number in one sortable number.
PLACE = "decimal(38,0)"
# Words of a block, and the fewest and most words of a line cut into such blocks. A line of n words
# has at least n // WORDS_PER_EDIT + 1 of them.
BLOCKS = [(2, 5, 5), (3, 6, 15), (4, 16, 1 << 62)]
# Runs of words that one task compares at a time.
RUNS_PER_PART = 2_000_000
# Words are runs of these bytes once other signs than ASCII are left in words only.
_WORD_BYTES = np.array([chr(b).isalnum() or b > 127 for b in range(256)]).astype(np.int8)
WORD_CODES, FIRST_SIGN = 20_000, 0x4E00


def _place(document: Column, line: Column) -> Column:
    return (document.cast(PLACE) * F.lit(1 << 32).cast("decimal(11,0)") + line).cast(PLACE)


def _most_edits(longer: Column) -> Column:
    return F.floor(longer / WORDS_PER_EDIT).cast("int")


def _pairs_needed(words: Column) -> Column:
    """One more than the word pairs of a line that the edits to any similar line can break."""
    # With four words left over, a line one word longer allows one more edit, which breaks one pair.
    return 2 * _most_edits(words) + F.when(words % WORDS_PER_EDIT == WORDS_PER_EDIT - 1, 2).otherwise(1)


def _neighbours(words: Column, combine) -> Column:
    """`combine` of each element and the next."""
    last = F.size(words) - 1
    return F.zip_with(F.slice(words, F.lit(1), last), F.slice(words, F.lit(2), last), combine)


def word_codes(words: Column) -> Column:
    """A number under 20,000 for each word, by its hash."""
    return F.transform(words, lambda word: F.pmod(F.xxhash64(word), F.lit(WORD_CODES)).cast("int"))


def _signs(codes: Column) -> Column:
    return F.decode(F.unhex(F.array_join(F.transform(codes, lambda code: F.hex(code + FIRST_SIGN)), "")), "UTF-16BE")


def word_signs(words: Column) -> Column:
    """A string with one ideograph per word, so that edits of characters are edits of words."""
    return _signs(word_codes(words))


def _possible(a: Column, b: Column) -> Column:
    """Whether neither the lengths nor the words missing on one side need too many edits."""
    most = _most_edits(F.greatest(a["n"], b["n"]))

    def missing(x: Column, y: Column) -> Column:
        return F.bit_count(x["mask"].bitwiseAND(F.bitwise_not(y["mask"])))

    return (F.abs(a["n"] - b["n"]) <= most) & (missing(a, b) <= most) & (missing(b, a) <= most)


def edit_similarity(a: Column, b: Column) -> Column:
    """Edit similarity of two strings of word signs; 0 if it is below SIMILARITY."""
    longer = F.greatest(F.length(a), F.length(b))
    most = _most_edits(longer)
    # Counting takes as long as the words times the edits allowed, which is short for short lines. Of
    # the others most copies need few, and lines that lack too many of each other's words need no count.
    few = F.call_function("levenshtein", a, b, F.floor(most / 16).cast("int"))
    missing = F.greatest(*[F.size(F.array_except(F.split(x, ""), F.split(y, ""))) for x, y in ((a, b), (b, a))])
    all_ = F.when(missing <= most, F.call_function("levenshtein", a, b, most)).otherwise(-1)
    edits = F.when(most < 16, F.call_function("levenshtein", a, b, most)).when(few >= 0, few).otherwise(all_)
    return F.when(edits >= 0, 1 - edits / F.greatest(longer, F.lit(1))).otherwise(0.0)


LINE = "id long, line int, key long, n int, mask long, signs binary"


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line that is not blank: a key of its words, their number, a bit set and a sign for each.

    `plain` holds the texts as `spaced_words` gives them, `text` the original where it may differ.
    """
    for batch in batches:
        for rows, texts in text_slices(batch, "plain"):
            ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
            breaks = np.flatnonzero(data == 10) + 1
            edges = np.sort(np.concatenate([ends - ends[0], breaks]))
            document = np.repeat(np.arange(len(texts)), 1 + np.diff(np.searchsorted(breaks, ends - ends[0], "right")))
            line = np.arange(len(document)) - np.searchsorted(document, document)
            split = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(document), [None, pa.py_buffer(edges), pa.py_buffer(data)]
            )
            words = words_of(split, lower=True, kinds=_WORD_BYTES)
            n = np.diff(words.offsets)
            keys = _line_keys(words)
            keep = n > 0
            # Lines without words may hold signs, unless they are empty but for the line break.
            breaks_after = np.append(document[1:] == document[:-1], False)
            for at in np.flatnonzero(~keep & (np.diff(edges) > breaks_after)).tolist():
                original = rows.column("text")[document[at]].as_py()
                text = texts[document[at]].as_py() if original is None else original.encode()
                signs = re.sub(rb"\s+", b" ", text.split(b"\n")[line[at]])
                if signs.strip():
                    keys[at] = int.from_bytes(hashlib.blake2b(signs, digest_size=8).digest(), "little")
                    keep[at] = True
            long_enough = n >= LEAST_WORDS
            compared = np.repeat(long_enough, n)
            masks = np.zeros(len(n), np.uint64)
            if len(words.hashes):
                bits = np.uint64(1) << (words.hashes >> np.uint64(58))
                masks[n > 0] = np.bitwise_or.reduceat(bits, words.offsets[:-1][n > 0])
            signs = (words.hashes[compared] % np.uint64(WORD_CODES) + np.uint64(FIRST_SIGN)).astype(">u2")
            places = np.cumsum(np.concatenate([[0], 2 * n * long_enough])).astype(np.int32)
            signs = pa.BinaryArray.from_buffers(
                pa.binary(), len(n), [None, pa.py_buffer(places), pa.py_buffer(signs.tobytes())]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("id").take(pa.array(document)),
                    pa.array(line.astype(np.int32)),
                    pa.array(keys.view(np.int64)),
                    pa.array(n.astype(np.int32)),
                    pa.array(masks.view(np.int64)),
                    signs,
                ],
                names=["id", "line", "key", "n", "mask", "signs"],
            ).filter(pa.array(keep))


def _line_keys(words: Words) -> np.ndarray:
    """One hash of all words of each line."""
    total = len(words.hashes)
    sums = np.zeros(total + 1, np.uint64)
    np.cumsum(words.hashes * powers(WORD_STEP, total), out=sums[1:])
    start, stop = words.offsets[:-1], words.offsets[1:]
    return mix((sums[stop] - sums[start]) * powers(pow(WORD_STEP, -1, 2**64), total + 1)[start])


def _runs(parts: int):
    """Packs the runs of words in which lines may meet, by the part of all runs that they belong to.

    A run is 32 bits of its hash, 31 bits of its line's key, and whether it is a block of the line.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, signs in text_slices(batch, "signs"):
                ends = np.frombuffer(signs.buffers()[1], np.int64)[signs.offset : signs.offset + len(signs) + 1]
                codes = np.frombuffer(signs.buffers()[2], np.uint8)[ends[0] : ends[-1]].view(">u2")
                words = Words(mix(codes.astype(np.uint64)), (ends - ends[0]) // 2)
                n = np.repeat(np.diff(words.offsets), np.diff(words.offsets))
                at = np.arange(len(n)) - np.repeat(words.offsets[:-1], np.diff(words.offsets))
                keys = rows.column("key").to_numpy().view(np.uint64) >> np.uint64(33)
                keys = np.repeat(keys, np.diff(words.offsets)) << np.uint64(1)
                hashes, packed = [], []
                for size, fewest, most in BLOCKS:
                    # A line may be shorter than the one whose blocks it holds by a fifth of that one.
                    least = fewest - fewest // WORDS_PER_EDIT
                    found = np.flatnonzero((n >= max(least, LEAST_WORDS)) & (n <= most) & (at + size <= n))
                    block = (n >= fewest) & (at % size == 0) & (at // size <= n // WORDS_PER_EDIT)
                    run = words.windows(size)[found]
                    hashes.append(run >> np.uint64(32))
                    packed.append(run << np.uint64(32) | keys[found] | block[found].astype(np.uint64))
                part = (np.concatenate(hashes) % np.uint64(parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                edges = np.searchsorted(part[order], np.arange(parts + 1)).astype(np.int32)
                values = np.concatenate(packed)[order]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(parts, dtype=np.int32)),
                        pa.BinaryArray.from_buffers(
                            pa.binary(), parts, [None, pa.py_buffer(edges * 8), pa.py_buffer(values)]
                        ),
                    ],
                    names=["part", "runs"],
                ).filter(pa.array(np.diff(edges) > 0))

    return runs


def _meetings(table: pa.Table) -> pa.Table:
    """(bucket, short_key): the lines of each run that several lines hold, one of them as a block.

    A bucket is named by its lines, so runs that the same lines share are one bucket.
    """
    runs = np.unique(np.concatenate([np.frombuffer(r.as_buffer(), np.uint64) for r in table.column("runs")]))
    starts = np.flatnonzero(np.diff(runs >> np.uint64(32), prepend=~runs[:1] >> np.uint64(32)))
    new_line = np.diff(runs >> np.uint64(1), prepend=~runs[:1] >> np.uint64(1)) != 0
    keys = runs >> np.uint64(1) & np.uint64(0x7FFFFFFF)
    lines = np.add.reduceat(new_line.astype(np.int64), starts)
    shared = (lines > 1) & (np.bitwise_or.reduceat(runs & np.uint64(1), starts) > 0)
    names = np.add.reduceat(mix(keys + np.uint64(1)) * new_line, starts)
    sizes = np.diff(starts, append=len(runs))
    members = np.repeat(shared, sizes) & new_line
    buckets, keys = np.repeat(names, sizes)[members], keys[members]
    order = np.lexsort((keys, buckets))
    buckets, keys = buckets[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (buckets[1:] != buckets[:-1]) | (keys[1:] != keys[:-1])
    return pa.table({"bucket": buckets[new].view(np.int64), "short_key": keys[new].view(np.int64)})


def repeated_lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, lines): the numbers, from 0, of the lines to drop from each document that loses any."""
    scratch = Scratch(docs.sparkSession, "repeated-lines")
    text = F.col(text_column)
    ascii_only = F.octet_length(text) == F.length(text)
    texts = docs.where(text.isNotNull()).select(
        F.col(id_column).cast("long").alias("id"),
        F.when(ascii_only, text).otherwise(spaced_words(text)).alias("plain"),
        F.when(~ascii_only, text).alias("text"),
    )
    lines = scratch.keep(texts.mapInArrow(_lines, LINE), "lines")
    place = _place(F.col("id"), F.col("line"))
    classes = scratch.keep(
        lines.groupBy("key").agg(
            F.min(place).alias("first"), F.count(F.lit(1)).alias("n"), F.max("n").alias("words"), F.max("mask").alias("mask")
        ),
        "classes",
    )

    comparable = lines.where(F.col("n") >= LEAST_WORDS)
    words = comparable.agg(F.sum("n")).first()[0] or 0
    runs = comparable.select("key", "signs").mapInArrow(_runs(words // RUNS_PER_PART + 1), "part int, runs binary")
    met = runs.groupBy("part").applyInArrow(_meetings, "bucket long, short_key long").distinct()
    traits = F.struct(F.col("words").alias("n"), "mask")
    own = classes.where(F.col("words") >= LEAST_WORDS).select(
        F.col("key").alias("id"), traits.alias("traits"), F.shiftrightunsigned("key", 33).alias("short_key")
    )
    members = scratch.keep(scratch.keep(met, "met").join(own, "short_key").drop("short_key"), "members")
    firsts = classes.join(members.select(F.col("id").alias("key")).distinct(), "key", "left_semi")
    signs = comparable.select("key", place.alias("first"), "signs").join(firsts.select("key", "first"), ["key", "first"])
    signs = scratch.keep(signs.select(F.col("key").alias("id"), F.decode("signs", "UTF-16BE").alias("signs")), "signs")

    def confirm(pairs: DataFrame) -> DataFrame:
        sides = pairs.join(signs.toDF("a", "left"), "a").join(signs.toDF("b", "right"), "b")
        return sides.where(edit_similarity(F.col("left"), F.col("right")) >= SIMILARITY).select("a", "b")

    def narrow(ids: DataFrame) -> DataFrame:
        split = signs.join(ids, "id", "left_semi").select("id", F.split("signs", "").alias("signs"))
        pairs = _neighbours(F.col("signs"), lambda a, b: F.xxhash64(a, b))
        features = split.select("id", F.size("signs").alias("n"), F.explode(pairs).alias("feature"))
        return rarest(scratch.keep(features, "features"), _pairs_needed(F.col("n")), F.col("n") - 1)

    groups = group_by_stars(members, confirm, scratch, narrow, _possible)
    repeated = classes.select("key", "n", "first", F.col("first").alias("kept"))
    if groups is not None:
        grouped = scratch.keep(groups.withColumnRenamed("id", "key").join(classes.select("key", "first"), "key"), "grouped")
        earliest = grouped.groupBy("component").agg(F.min("first").alias("kept"))
        repeated = repeated.drop("kept").join(grouped.join(earliest, "component").select("key", "kept"), "key", "left")
        repeated = repeated.withColumn("kept", F.coalesce("kept", "first"))
    repeated = scratch.keep(repeated.where("n > 1 OR kept <> first").select("key", "kept"), "repeated")
    dropped = lines.select("id", "line", "key").join(small(repeated), "key").where(place != F.col("kept"))
    return scratch.keep(dropped.groupBy("id").agg(F.collect_list("line").alias("lines")), "dropped")


def without_repeated_lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """`docs` with their own columns, the text without its repeated lines, and `lines_dropped`."""
    dropped = repeated_lines(docs, id_column, text_column).toDF("__id", "__lines")
    size = dropped.agg(F.sum(F.size("__lines"))).first()[0] or 0
    dropped = F.broadcast(dropped) if size <= BROADCAST_ROWS else dropped
    kept = F.filter(
        F.split(text_column, "\n"), lambda content, line: ~F.array_contains(F.col("__lines"), line)
    )
    return (
        docs.join(dropped, docs[id_column].cast("long") == F.col("__id"), "left")
        .withColumn(
            text_column, F.when(F.col("__id").isNull(), F.col(text_column)).otherwise(F.array_join(kept, "\n"))
        )
        .withColumn("lines_dropped", F.coalesce(F.size("__lines"), F.lit(0)))
        .drop("__id", "__lines")
    )
