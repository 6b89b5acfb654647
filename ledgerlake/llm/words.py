"""Words of a text as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scripts that put no space between words.
# All of them lie above this sign; most texts have none above it, which is quick to find.
ABOVE = r"[\x{0E00}-\x{10FFFF}]"
UNSPACED = (
    r"[\x{0E00}-\x{10FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]"
)


def _spaced(text: Column) -> Column:
    may_have = (F.octet_length(text) > F.length(text)) & text.rlike(ABOVE)
    return F.lower(F.when(may_have, F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(text))


def words_in(text: Column) -> Column:
    """Runs of letters and digits in lower case; in scripts without spaces every letter is a word."""
    return F.array_remove(F.split(_spaced(text), r"[^\p{L}\p{N}]+"), "")


def spaced_words(text: Column) -> Column:
    """The text with the words of `words_in` as its runs of ASCII letters, digits and other signs than ASCII."""
    return F.regexp_replace(_spaced(text), r"[^\x00-\x7F\p{L}\p{N}]+", " ")
