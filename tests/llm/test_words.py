"""Words of texts in several scripts. All texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.llm.words import words_in


def test_words_of_spaced_unspaced_and_mixed_scripts(spark):
    expected = {
        "Été, the 2nd day!": ["été", "the", "2nd", "day"],
        "Привет мир": ["привет", "мир"],
        "한국어 문장": ["한국어", "문장"],
        "漢字 and ไทย": ["漢", "字", "and", "ไ", "ท", "ย"],
        "x𠀀𠀁y": ["x", "𠀀", "𠀁", "y"],
        "… —": [],
        "": [],
    }
    texts = spark.createDataFrame([(text,) for text in expected], "text string")
    found = texts.select("text", words_in(F.col("text")).alias("words")).collect()
    assert {r.text: r.words for r in found} == expected
