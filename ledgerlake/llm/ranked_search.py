"""The best documents of a corpus for each of a set of texts, ranked by shared terms.

Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A to Z are folded. A
document scores for each distinct term of the query text by how rare the term is and how often the
document has it for its length. All scores are whole numbers, so they don't depend on partitioning.

The corpus is read twice: once for the counts of documents and terms, once for the search. Each task
searches its own documents, a block at a time, and brings only its best ones to the final ranking.
Within a block the short posting lists of a query are first summed into accumulators. These then
take part as one more list with a known upper bound in a search that goes through the documents in
order: lists whose bounds together can't reach the score that is needed bring no candidates, and are
only looked up for documents that can still make it.

Queries are taken in blocks with a bounded number of terms. Rows that share a query id form one
query with the terms of all; a query or document without text or terms finds nothing and is never
found. Documents without an id are left out, repeated rows rank next to each other, and other columns
are ignored. Terms are told apart by hashes of 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.hashing import Words, text_slices, words_of

# Terms of all queries that are searched together.
BLOCK_TERMS = 500_000
# Text whose posting lists are in memory at a time.
BLOCK_BYTES = 8 << 20
# A posting list is short if it has at most this share of a block's documents.
SHORT_SHARE = 1 / 16
# Documents that are compared with the same needed score.
STRIDE = 1024
TERM_BYTES = np.array([b > 127 or chr(b).isalnum() for b in range(256)]).astype(np.int8)
DOCUMENTS, LENGTH = -1, -2


@dataclass
class Queries:
    """Distinct terms of a block of queries: `members[offsets[q]:offsets[q + 1]]` index into `terms`."""

    ids: pa.Array
    offsets: np.ndarray
    members: np.ndarray
    terms: np.ndarray


def _terms(texts: pa.Array) -> Words:
    return words_of(texts, lower=True, kinds=TERM_BYTES)


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_slices(batch, "text"):
            words = _terms(texts)
            owner = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
            yield pa.RecordBatch.from_arrays(
                [rows.column("id").take(pa.array(owner)), pa.array(words.hashes.view(np.int64))], names=["id", "term"]
            )


def query_blocks(queries: DataFrame, id_column: str, text_column: str) -> Iterator[Queries]:
    """The queries in blocks of about BLOCK_TERMS terms."""
    texts = queries.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    terms = texts.mapInArrow(_query_terms, "id long, term long").distinct()
    blocks = 1 + terms.count() // BLOCK_TERMS
    for block in range(blocks):
        rows = terms.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id", "term").toArrow()
        if not rows.num_rows:
            continue
        ids = rows["id"].combine_chunks().dictionary_encode(null_encoding="encode")
        known, members = np.unique(rows["term"].to_numpy().view(np.uint64), return_inverse=True)
        offsets = np.searchsorted(ids.indices.to_numpy(), np.arange(len(ids.dictionary) + 1))
        yield Queries(ids.dictionary, offsets, members, known)


@dataclass
class Postings:
    """Which documents of a block have which of the known terms, ordered by term and document."""

    term: np.ndarray
    doc: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, words: Words, known: np.ndarray) -> Postings:
        n = len(words.offsets) - 1
        at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
        found = known[at] == words.hashes
        doc = np.repeat(np.arange(n), np.diff(words.offsets))
        pairs, count = np.unique(at[found] * n + doc[found], return_counts=True)
        return cls(pairs // max(n, 1), pairs % max(n, 1), count)


def _count(known: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = length = 0
        holders = np.zeros(len(known), np.int64)
        for batch in batches:
            for _, texts in text_slices(batch, "text"):
                words = _terms(texts)
                documents += int(np.count_nonzero(np.diff(words.offsets)))
                length += len(words.hashes)
                holders += np.bincount(Postings.of(words, known).term, minlength=len(known))
        held = np.flatnonzero(holders)
        keys, values = np.append(held, [DOCUMENTS, LENGTH]), np.append(holders[held], [documents, length])
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values)], names=["key", "n"])

    return count


class Best:
    """The k best documents so far: highest score first, then smallest id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def needed(self) -> int:
        """The least score with which a further document can enter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.needed
        scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]


def search_block(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, best: Best, short: int) -> None:
    """Add a block's documents to `best`.

    Each list holds ascending places of documents in `ids` and what its term adds to their scores.
    """
    brief = [entry for entry in lists if len(entry[0]) <= short]
    lists = [entry for entry in lists if len(entry[0]) > short]
    if brief:
        docs, values = (np.concatenate(column) for column in zip(*brief))
        order = np.argsort(docs, kind="stable")
        docs, first = np.unique(docs[order], return_index=True)
        lists.append((docs, np.add.reduceat(values[order], first)))
    lists.sort(key=lambda entry: int(entry[1].max()))
    reach = np.cumsum([0, *(int(values.max()) for _, values in lists)])
    for start in range(0, len(ids), STRIDE):
        # The first `optional` lists can't lift a document to the needed score by themselves.
        optional = int(np.searchsorted(reach, best.needed, "left")) - 1
        if optional == len(lists):
            return
        scores = np.zeros(min(STRIDE, len(ids) - start), np.int64)
        for docs, values in lists[optional:]:
            a, b = np.searchsorted(docs, (start, start + STRIDE))
            scores[docs[a:b] - start] += values[a:b]
        candidates = np.flatnonzero(scores)
        scores, candidates = scores[candidates], candidates + start
        for k in reversed(range(optional)):
            able = scores + reach[k + 1] >= best.needed
            scores, candidates = scores[able], candidates[able]
            if not len(candidates):
                break
            docs, values = lists[k]
            at = np.minimum(np.searchsorted(docs, candidates), len(docs) - 1)
            scores = scores + np.where(docs[at] == candidates, values[at], 0)
        best.add(scores, ids[candidates])


def _search(queries: Queries, weights: np.ndarray, documents: int, length: int, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in range(len(queries.ids))]
        for batch in batches:
            for rows, texts in text_slices(batch, "text", BLOCK_BYTES):
                words, ids = _terms(texts), rows.column("id").to_numpy()
                found = Postings.of(words, queries.terms)
                size = 10 + 90 * np.diff(words.offsets) * documents // max(length, 1)
                values = 1_000_000_000 * found.count // (1000 * found.count + 8 * size[found.doc])
                values *= weights[found.term]
                bounds = np.searchsorted(found.term, np.arange(len(queries.terms) + 1))
                short = int(len(ids) * SHORT_SHARE)
                for q, top in enumerate(best):
                    members = queries.members[queries.offsets[q] : queries.offsets[q + 1]]
                    spans = [(a, b) for a, b in zip(bounds[members], bounds[members + 1]) if a < b]
                    search_block([(found.doc[a:b], values[a:b]) for a, b in spans], ids, top, short)
        owner = np.repeat(np.arange(len(best)), [len(top.ids) for top in best])
        yield pa.RecordBatch.from_arrays(
            [
                queries.ids.take(pa.array(owner)),
                pa.array(np.concatenate([top.ids for top in best])),
                pa.array(np.concatenate([top.scores for top in best])),
            ],
            names=["query_id", "id", "score"],
        )

    return search


def best_documents(
    docs: DataFrame, id_column: str, text_column: str, queries: DataFrame, query_id: str, query_text: str, k: int = 10
) -> DataFrame:
    """(query_id, rank, id, score): the k documents with the highest scores above 0 for each query.

    Equal scores rank by ascending id.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    texts = texts.where("id IS NOT NULL")
    schema = "query_id long, id long, score long"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in query_blocks(queries, query_id, query_text):
        counted = texts.mapInArrow(_count(block.terms), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        counts = {row.key: row.n for row in counted.toLocalIterator()}
        documents, length = counts.pop(DOCUMENTS, 0), counts.pop(LENGTH, 0)
        weights = np.zeros(len(block.terms), np.int64)
        for term, holders in counts.items():
            weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
        found = found.unionAll(texts.mapInArrow(_search(block, weights, documents, length, k), schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")
