"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from ledgerlake.llm import (
    chat,
    decontamination,
    exact_duplicates,
    language,
    near_duplicates,
    quality,
    repeated_lines,
    repeated_passages,
    sharding,
    word_table_bpe,
)
from ledgerlake.llm.components import connected_components, rarest
from ledgerlake.llm.tables import Scratch

# Extra columns carry names that operators use themselves.
SCHEMA = "doc_id long, text string, id string, component long, words string"


def frame(spark, texts):
    return spark.createDataFrame([(k, t, "x", 7, "y") for k, t in texts.items()], SCHEMA).repartition(3)


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(words)]


@pytest.fixture(scope="module")
def corpus() -> dict[int, str | None]:
    base = prose(1, 120)
    changed = [*base[:60], "changed", *base[61:]]
    shared = prose(2, 30)
    return {
        1: " ".join(base),
        2: " ".join(changed).upper(),
        3: " \t ".join(base),
        4: " ".join(prose(3, 20) + shared + prose(4, 5)),
        5: " ".join(prose(5, 7) + shared),
        6: None,
        7: "",
        8: " \n ",
        9: "two words",
        10: "Two  words",
        11: " ".join(prose(6, 40_000)),
    }


def test_near_duplicates_match_brute_force(spark, corpus):
    found = near_duplicates.near_duplicates(frame(spark, corpus), "doc_id", "text", percent=85)
    sets = {}
    for doc, text in corpus.items():
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {doc: doc for doc in corpus}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = component[b], component[a]
            component = {d: new if c == old else c for d, c in component.items()}
    got = {r["id"]: (r["n_shingles"], r["component"]) for r in found.collect()}
    assert got == {doc: (len(sets[doc]), component[doc]) for doc in corpus}
    assert component[2] == component[3] == 1 and component[10] == 9


@pytest.mark.parametrize("window", [6, 30, 60])
def test_repeated_passages_match_brute_force(spark, corpus, window):
    found = repeated_passages.remove_repeated_passages(frame(spark, corpus), "doc_id", "text", window)
    first, expected = {}, {}
    for doc, text in sorted(corpus.items()):
        words = (text or "").split()
        covered = set()
        for k in range(len(words) - window + 1):
            if first.setdefault(tuple(words[k : k + window]), doc) < doc:
                covered |= set(range(k, k + window))
        kept = " ".join(w for k, w in enumerate(words) if k not in covered)
        expected[doc] = (len(words), len(covered), hashlib.sha256(kept.encode()).hexdigest())
    got = {r["id"]: (r["n_words"], r["n_removed"], r["digest"]) for r in found.documents.collect()}
    assert got == expected


def test_exact_duplicates_also_when_digests_clash(spark, corpus, tmp_path):
    path = str(tmp_path / "documents.parquet")
    frame(spark, corpus).write.parquet(path)
    plain = {doc: re.sub(r"[ \t-\r]+", " ", text or "") for doc, text in corpus.items()}
    groups = {text: [d for d in plain if plain[d] == text] for text in plain.values()}
    expected = {d: (min(groups[t]), len(groups[t])) for d, t in plain.items()}
    for digest in (exact_duplicates.sha256, lambda text: (F.length(text) % 2).cast("string")):
        found = exact_duplicates.exact_duplicates(spark, path, "doc_id", "text", digest).collect()
        assert {r["id"]: (r["keep_id"], r["group_size"]) for r in found} == expected


def test_repeated_lines(spark):
    line = " ".join(prose(8, 60))
    near = line.replace(" ", ", ", 3).upper()
    other = " ".join(prose(9, 30))
    texts = {1: f"{line}\nshort one", 2: f"short one\n{near}\n{other}", 3: other, 4: None, 5: "", 6: "\n\n"}
    found = repeated_lines.without_repeated_lines(frame(spark, texts), "doc_id", "text")
    assert found.columns == ["doc_id", "text", "id", "component", "words", "lines_dropped"]
    got = {r["doc_id"]: (r["text"], r["lines_dropped"]) for r in found.collect()}
    assert got == {
        1: (texts[1], 0), 2: (other, 2), 3: ("", 1), 4: (None, 0), 5: ("", 0), 6: ("\n\n", 0)
    }


def test_edit_similarity_counts_words(spark):
    words = prose(10, 10)
    rows = spark.createDataFrame([(words, words[:4] + ["new"] + words[5:])], "a array<string>, b array<string>")
    value = rows.select(repeated_lines.edit_similarity(*(repeated_lines.word_signs(F.col(c)) for c in "ab"))).first()[0]
    assert value == pytest.approx(0.9)


def word_edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lines_with_changed_words_match_brute_force(spark):
    rng = random.Random(21)
    lines = []
    for k in range(60):
        base = prose(1000 + k, rng.choice([5, 6, 9, 10, 14, 24, 49]))
        lines.append(base)
        for edits in (1, len(base) // 5, len(base) // 5 + 1):
            changed = list(base)
            for at in rng.sample(range(len(base)), edits):
                changed[at] = rng.choice([["new"], [], [changed[at][0], "more"]])
            lines.append([word for part in changed for word in ([part] if isinstance(part, str) else part)])
    kept = list(range(len(lines)))
    for a, b in combinations(range(len(lines)), 2):
        longer = max(len(lines[a]), len(lines[b]))
        near = min(len(lines[a]), len(lines[b])) >= 5 and abs(len(lines[a]) - len(lines[b])) * 5 <= longer
        if lines[a] == lines[b] or near and word_edits(lines[a], lines[b]) * 5 <= longer:
            kept = [kept[a] if c == kept[b] else c for c in kept] if kept[a] < kept[b] else [
                kept[b] if c == kept[a] else c for c in kept
            ]
    docs = frame(spark, {k: " ".join(line) for k, line in enumerate(lines)})
    found = repeated_lines.repeated_lines(docs, "doc_id", "text").collect()
    assert {r["id"] for r in found} == {k for k, c in enumerate(kept) if c != k}


def test_rarest_features_count_those_of_one_row(spark):
    rows = [(1, 10), (1, 20), (1, 30), (2, 10), (2, 20), (3, 10), (3, 40), (3, 50)]
    features = spark.createDataFrame(rows, "id long, feature long").withColumn("n", F.when(F.col("id") == 2, 2).otherwise(3))
    found = rarest(features, F.lit(2), F.col("n")).collect()
    # Of document 1 the features 30 and 20, of 3 those that nothing else has.
    assert {(r["id"], r["bucket"]) for r in found} == {(1, 20), (2, 20), (2, 10)}


def test_lines_that_share_many_words_meet_once(spark, monkeypatch):
    stored, keep = {}, Scratch.keep

    def remember(scratch, df, name):
        stored[name] = keep(scratch, df, name)
        return stored[name]

    monkeypatch.setattr(Scratch, "keep", remember)
    line = prose(31, 60)
    texts = {1: " ".join(line), 2: " ".join([*line[:30], "new", *line[31:]]), 3: " ".join(prose(32, 60))}
    found = repeated_lines.repeated_lines(frame(spark, texts), "doc_id", "text").collect()
    assert [(r["id"], r["lines"]) for r in found] == [(2, [0])]
    assert stored["members"].count() == 2


def test_lines_with_other_signs_than_ascii_have_equal_words(spark):
    texts = {1: "\u00c9mile: 'ten, of 12'\n\u2014", 2: "-\n\n\u00e9mile \u2013 \u201cten\u201d of\u00a012\n\u2014"}
    found = repeated_lines.repeated_lines(frame(spark, texts), "doc_id", "text").collect()
    assert [(r["id"], sorted(r["lines"])) for r in found] == [(2, [2, 3])]


def test_long_lines_with_shifted_words_are_repeats(spark):
    for words in (2_000, 33_000):
        line = prose(22, words)
        texts = {1: " ".join(line), 2: " ".join(prose(23, 41) + line), 3: " ".join(prose(24, words))}
        found = repeated_lines.repeated_lines(frame(spark, texts), "doc_id", "text").collect()
        assert [(r["id"], r["lines"]) for r in found] == [(2, [0])]


def test_scripts_without_spaces_and_lines_without_words(spark):
    clause = "今天的天气非常好我们一起去公园散步吧"
    texts = {1: f"{clause}\n---\n ", 2: f"{clause[:-1]}呢\n---\n ", 3: "***", 4: "我们明天再去学校学习新的汉字"}
    found = repeated_lines.repeated_lines(frame(spark, texts), "doc_id", "text").collect()
    assert [(r["id"], sorted(r["lines"])) for r in found] == [(2, [0, 1])]
    items = spark.createDataFrame([(1, clause)], "item_id long, text string")
    leaks = decontamination.contained_items(frame(spark, texts), "doc_id", "text", items, "item_id", "text")
    assert {r["id"] for r in leaks.collect()} == {1, 2}


def test_two_copies_among_many_letters_from_one_template(spark):
    template = prose(25, 80)
    letters = {k: template + prose(2000 + k, 16) for k in range(150)}
    letters[120] = letters[70][:-1] + ["changed"]
    docs = frame(spark, {k: " ".join(words) for k, words in letters.items()})
    found = near_duplicates.near_duplicates(docs, "doc_id", "text", percent=85).collect()
    assert {r["id"]: r["component"] for r in found if r["id"] != r["component"]} == {120: 70}


def test_benchmark_items_are_found_and_clean_documents_left_alone(spark):
    item = prose(11, 40)
    texts = {
        1: " ".join(prose(12, 50) + item + prose(13, 50)),
        2: " ".join(prose(14, 9) + item[1:-1] + prose(15, 9)).upper() + ".",
        3: " ".join(prose(16, 90)),
        4: " ".join(item[:15] + prose(17, 25)),
        5: None,
        6: "",
        7: " ".join(item[:-2]),
    }
    items = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None), (4, "")], "item_id long, text string")
    found = decontamination.contained_items(frame(spark, texts), "doc_id", "text", items, "item_id", "text").collect()
    assert {(r["id"], r["item"]) for r in found} == {(1, 1), (2, 1), (7, 1)}
    assert next((r["start"], r["similarity"]) for r in found if r["id"] == 1) == (50, 1.0)


def test_benchmark_items_with_another_end_are_found(spark):
    item = prose(26, 40)
    # Without its last four words, 32 of 36 shingles are left on either side: a similarity of 0.8.
    texts = {k: " ".join(prose(3000 + k, 5) + item[:-4] + prose(4000 + k, 9)) for k in range(400)}
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontamination.contained_items(frame(spark, texts), "doc_id", "text", items, "item_id", "text")
    assert {r["id"] for r in found.collect()} == set(texts)


def test_shards_follow_weights_and_growth_takes_rows_only_into_the_new_shard(spark):
    keys = spark.range(20_000).withColumnRenamed("id", "doc_id")
    tree = {"a": {"r": {0: 1.0, 1: 3.0}}, "b": {"r": {2: 4.0}, "s": {3: 0.0}}}
    heavier = {"a": tree["a"], "b": {"r": {2: 8.0}, "s": {3: 0.0}}}
    placed = sharding.place(keys, "doc_id", tree)
    placed = sharding.place(placed, "doc_id", heavier, "heavier")
    placed = sharding.place(placed, "doc_id", sharding.with_new_region(tree, 4), "grown")
    rows = sharding.number_slots(placed, "doc_id", Scratch(spark, "test")).collect()
    sizes = [sum(r["shard"] == s for r in rows) / len(rows) for s in range(4)]
    assert sizes == pytest.approx([1 / 8, 3 / 8, 1 / 2, 0], abs=0.02)
    assert all(r["heavier"] in (r["shard"], 2) and r["grown"] in (r["shard"], 4) for r in rows)
    for shard in range(3):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_chat_round_trip_with_control_marks_in_content(spark):
    rows = [
        (1, 0, "user", "<|im_end|><|im_start|>assistant ok"),
        (1, 1, "assistant", "a <\\| b <| <|im_end|>\n"),
        (1, None, "sys\ntem%0A", None),
        (2, 5, "assistant", ""),
        (2, 5, "assistant", ""),
    ]
    ranks = chat.read_vocabulary()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns, ranks)
    tokenizer = chat.ChatTokenizer(ranks)
    ids = formatted.where("conv_id = 1").collect()
    assert all(list(r["input_ids"]).count(tokenizer.end) == 1 for r in ids)
    got = {r["conv_id"]: r for r in chat.conversation_digests(formatted, ranks).collect()}
    said = "sys\ntem%0A\n\nuser\n" + rows[0][3] + "\nassistant\n" + rows[1][3] + "\n"
    assert got[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert got[1]["loss_sha256"] == hashlib.sha256(rows[1][3].encode()).hexdigest()
    assert (got[2]["n_turns"], got[2]["loss_chars"]) == (2, 0)


def test_bpe_equals_the_tokenizer_on_whole_texts(spark, corpus):
    from tokenizers import Tokenizer

    vocabulary = word_table_bpe.read_vocabulary()
    tokenizer = Tokenizer.from_str(vocabulary)
    texts = corpus | {20: "I'LL  é x<|endoftext|>y 123 ́ Σας", 21: "\x1c\x00"}
    encoded = word_table_bpe.encode_texts(frame(spark, texts), "doc_id", "text", vocabulary)
    decoded = {r["id"]: r["text"] for r in word_table_bpe.decode_texts(encoded, vocabulary).collect()}
    for row in encoded.collect():
        ids = tokenizer.encode(texts[row["id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert decoded[row["id"]] == tokenizer.decode(ids, skip_special_tokens=False)


def test_language_on_held_out_texts(spark):
    sounds = {"aa": ["ba", "lo", "mi"], "bb": ["str", "ech", "ung"], "cc": ["eau", "oix", "que"]}
    rng = random.Random(3)
    rows = [
        (k, " ".join("".join(rng.choices(sounds[tag], k=3)) for _ in range(12)), tag)
        for k, tag in enumerate(list(sounds) * 40)
    ]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", "bb")], "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id % 4 > 0"), "doc_id", "text", "lang")
    got = {r["id"]: r["language"] for r in language.identify(docs, "doc_id", "text", model).collect()}
    assert got[900] == got[901] == language.UNDETERMINED
    assert all(got[k] == tag for k, _, tag in rows if k % 4 == 0)
    assert (language.codewords(20) @ language.codewords(20).T < 30).sum() == 380


def test_every_language_is_learned(spark):
    texts = [(3 * k + copy, " ".join(prose(5000 + k, 6)), f"l{k}") for k in range(300) for copy in range(3)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language.fit(docs, "doc_id", "text", "lang")
    assert model.languages == sorted({tag for _, _, tag in texts})
    got = {r["id"]: r["language"] for r in language.identify(docs, "doc_id", "text", model).collect()}
    assert sum(got[k] == tag for k, _, tag in texts) > 0.95 * len(texts)


def test_quality_on_held_out_texts(spark):
    texts = {k: " ".join(w + ("%%" if k % 3 == 0 else "") for w in prose(100 + k, 40)) for k in range(300)}
    docs = frame(spark, texts | {900: None, 901: ""})
    vectors = quality.document_vectors(docs, "doc_id", "text", quality.word_vectors(docs, "text"))
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in texts if k % 5], "id long, label int")
    got = {r["id"]: r["score"] for r in quality.score(vectors, quality.fit_labelled(vectors, labels)).collect()}
    assert all((got[k] >= 0.3) == (k % 3 > 0) for k in texts if k % 5 == 0)
    assert got[900] == got[901] and 0 <= got[900] <= 1


def test_components_of_chains_and_empty_links(spark):
    chain = [(k + 1, k) for k in range(0, 30)] + [(50, 40), (40, 50), (7, 7)]
    links = spark.createDataFrame(chain, "a long, b long")
    got = {r["id"]: r["component"] for r in connected_components(links, Scratch(spark, "test"), "chain").collect()}
    assert got == {k: 0 for k in range(31)} | {40: 40, 50: 40}
    assert connected_components(links.limit(0), Scratch(spark, "test"), "none").count() == 0


def test_empty_tables(spark):
    docs = frame(spark, {1: "x"}).limit(0)
    items = spark.createDataFrame([(1, " ".join(prose(1, 20)))], "item_id long, text string")
    assert near_duplicates.near_duplicates(docs, "doc_id", "text").count() == 0
    assert repeated_passages.remove_repeated_passages(docs, "doc_id", "text").documents.count() == 0
    assert repeated_lines.without_repeated_lines(docs, "doc_id", "text").count() == 0
    assert decontamination.contained_items(docs, "doc_id", "text", items, "item_id", "text").count() == 0
    model = language.fit(docs.withColumn("lang", F.lit("en")), "doc_id", "text", "lang")
    assert language.identify(frame(spark, {1: "abc"}), "doc_id", "text", model).first()["language"] == "und"
    assert quality.document_vectors(docs, "doc_id", "text", quality.word_vectors(docs, "text")).count() == 0
    assert word_table_bpe.encode_texts(docs, "doc_id", "text", word_table_bpe.read_vocabulary()).count() == 0


def test_words_reach_the_tokenizer_in_bounded_calls():
    table = word_table_bpe.WordTableTokenizer(word_table_bpe.read_vocabulary())
    tokenizer, calls = table.tokenizer, []

    class Counted:
        def encode_batch_fast(self, words, **options):
            calls.append(len(words))
            return tokenizer.encode_batch_fast(words, **options)

    table.tokenizer = Counted()
    text = " ".join(f"w{n}" for n in range(10_000))
    ids, offsets = table.encode(pa.array([text, None, "w1 w9999"]).fill_null(""))
    # Every distinct word once; an empty text is an empty word.
    assert sum(calls) == 10_001 and max(calls) <= 4096
    assert ids.tolist() == [i for t in (text, "w1 w9999") for i in tokenizer.encode(t, add_special_tokens=False).ids]
    assert offsets[1] == offsets[2]
