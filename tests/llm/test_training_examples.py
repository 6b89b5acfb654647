"""Gaps, packing and ranked search against brute force and exact round trips.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm import fill_in_middle, packing, queries, ranked_search, word_table_bpe

# Extra columns carry names that operators use themselves.
SCHEMA = "doc_id long, text string, id string, score long, term string"


def frame(spark, texts, parts=3):
    return spark.createDataFrame([(k, t, "x", 7, "y") for k, t in texts], SCHEMA).repartition(parts)


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéßAB", k=rng.randint(1, 7))) for _ in range(300)]
    signs = [" ", " ", " ", "\n", ", ", ".", "　", "日本", "🙂", "\x00", "-7 ", "'s ", "é"]
    odd = [None, "", " ", "a", "é", "abc", "x<P>y", "<S>", "<M", "a<|endoftext|>b", "<|ENDOFTEXT|>", "İstanbul İ, it's"]
    long = "".join(rng.choice(words) + rng.choice(signs) for _ in range(60_000))
    mixed = [
        "".join(rng.choice(words[: rng.choice([5, 300])]) + rng.choice(signs) for _ in range(rng.randint(1, 400)))
        for _ in range(150)
    ]
    found = [*odd, long, *mixed, *mixed[:5]]
    return list(enumerate(found, start=-3))


def test_gaps_match_a_plain_search_for_units(spark, texts):
    got = fill_in_middle.fill_in_middle(frame(spark, texts), "doc_id", "text")
    got = got.withColumn("restored", fill_in_middle.original_text(F.col("text"), F.col("form"))).collect()
    expected = {}
    for doc, text in texts:
        text = text or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{doc}".encode()).hexdigest()
        h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
        a, b = sorted(draw % (len(units) + 1) for draw in h[:2])
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            expected[doc] = (len(units), "plain", None, None, text, text)
        elif h[3] % 100 < 20:
            expected[doc] = (len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text)
        else:
            expected[doc] = (len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text)
    assert {row.id: tuple(row)[1:] for row in got} == expected
    assert {form for _, form, *_ in expected.values()} == {"plain", "spm", "psm"}


def test_ranks_count_every_class():
    rng = np.random.default_rng(1)
    for n in (0, 1, 63, 64, 65, 1000):
        numbers = rng.integers(0, 8, n)
        matrix = fill_in_middle.WaveletMatrix(numbers, bits=3)
        for number in range(8):
            expected = np.concatenate([[0], np.cumsum(numbers == number)])
            assert (matrix.rank(number, np.arange(n + 1)) == expected).all()


def ranking(texts, items, k):
    """Every document scored for every item."""
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = [(doc, Counter(re.findall(pattern, (text or "").translate(lower)))) for doc, text in texts]
    documents, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(re.findall(pattern, (text or "").translate(lower)))
    rows = set()
    for item, terms in wanted.items():
        scores = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * documents // length if length else 0
            score = sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1)))
                * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms & c.keys()
            )
            scores += [(-score, doc)] if score else []
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], start=1)}
    return rows


@pytest.mark.parametrize("stride", [7, 1024])
def test_ranked_search_matches_scoring_every_document(spark, texts, monkeypatch, stride):
    monkeypatch.setattr(ranked_search, "STRIDE", stride)
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 200)
    rng = random.Random(8)
    items = [(k, " ".join((t or "").split()[:40])) for k, t in rng.sample(texts, 25)]
    items += [(900, None), (901, "nowhere_else"), (None, "abc é"), (902, "abc"), (902, "日本 ABC abc"), items[0]]
    given = spark.createDataFrame(items, "item_id long, text string")
    found = ranked_search.best_documents(frame(spark, texts), "doc_id", "text", given, "item_id", "text", k=5)
    got = [tuple(row) for row in found.collect()]
    assert len(got) == len(set(got)) and set(got) == ranking(texts, items, 5)


def test_search_of_nothing_finds_nothing(spark, texts):
    docs, none = frame(spark, texts), spark.createDataFrame([], "doc_id long, text string")
    assert ranked_search.best_documents(docs, "doc_id", "text", none, "doc_id", "text").count() == 0
    assert ranked_search.best_documents(none, "doc_id", "text", docs, "doc_id", "text").count() == 0


def assert_sequences_hold(rows, limits, ids):
    """Every token lies in one piece, and every sequence is full and within its limits."""
    of_example, of_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        of_example[row.id].append((row.start, np.frombuffer(row.ids, "<u4").tolist()))
        of_sequence[row.sequence_id].append(row)
    assert {k: [i for _, part in sorted(parts) for i in part] for k, parts in of_example.items()} == ids
    for parts in of_sequence.values():
        parts.sort(key=lambda row: row.offset)
        ends = np.cumsum([row.length for row in parts]).tolist()
        assert [row.offset for row in parts] == [0, *ends[:-1]]
        assert ends[-1] == limits.tokens or (ends[-1] < limits.tokens and ends[-1].bit_count() == 1)
        assert len(parts) <= limits.segments and sum(row.loss_tokens for row in parts) <= limits.loss_tokens


def test_packed_documents_hold_the_library_tokens(spark, texts):
    vocabulary = word_table_bpe.read_vocabulary()
    tokenizer = Tokenizer.from_str(vocabulary)
    ids = {doc: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for doc, text in texts}
    rows = packing.pack_documents(frame(spark, texts), "doc_id", "text", vocabulary, end_id=2).collect()
    assert all(row.example_tokens == len(ids[row.id]) and row.loss_tokens == row.length for row in rows)
    assert_sequences_hold(rows, packing.Limits(), ids)


def test_packed_examples_keep_all_three_limits(spark):
    rng = random.Random(3)
    examples = []
    for k in range(900):
        n = rng.choice([0, 1, 2, 10, 60, 150, 700])
        prompt = rng.randint(0, n)
        mask = rng.choice([[False] * prompt + [True] * (n - prompt), [False] * n, None])
        examples.append((k, [rng.randrange(2**31) for _ in range(n)], mask))
    given = spark.createDataFrame(examples, "id long, ids array<int>, loss array<boolean>").repartition(2)
    for limits in (packing.Limits(256, 8, 100), packing.Limits(300, 2, 300), packing.Limits(64, 64, 1)):
        rows = packing.pack_examples(given, "id", "ids", "loss", limits).collect()
        assert_sequences_hold(rows, limits, {k: ids for k, ids, _ in examples if ids})
    empty = given.where("id < 0")
    assert packing.pack_examples(empty, "id", "ids").count() == 0


def test_whole_examples_fit_side_by_side_where_they_can():
    packer = packing.Packer(packing.Limits(16, 4, 16))
    packer.add([packing.Example(k, np.zeros(n)) for k, n in enumerate([10, 9, 7, 6, 5, 5, 3, 3])])
    packed = [[(e.id, stop - start) for e, start, stop in sequence] for sequence in packer.sequences()]
    assert packed == [[(0, 10), (3, 6)], [(1, 9), (2, 7)], [(4, 5), (5, 5), (6, 3), (7, 3)]]


def test_registered_functions_read_stored_tables(spark, texts, tmp_path):
    frame(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    items = spark.createDataFrame([(k, t) for k, t in texts[:40]], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    gaps = {row.doc_id: row for row in queries.documents_with_a_gap(spark, str(tmp_path)).collect()}
    for doc, text in texts:
        assert gaps[doc].restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    found = queries.documents_like_benchmark_items(spark, str(tmp_path))
    assert {tuple(row) for row in found.collect()} == ranking(texts, texts[:40], 10)
    pieces = queries.packed_documents(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in pieces} == {doc for doc, _ in texts}
    assert sum(row.length for row in pieces) == sum({row.doc_id: row.doc_tokens for row in pieces}.values())
