"""Lower snake case for column names.

A name's words are its runs of ASCII letters and digits, and a capital after a lower-case letter or
a digit begins a new word. They are joined by `_` in lower case, so `AccountId` becomes
`account_id`, while the capitals of `HTTPStatus` stay in one word. Only names are read, on the
driver.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

WORD = re.compile("[A-Z]+[a-z0-9]*|[a-z0-9]+")


def normalise_column_name(name: str) -> str:
    return "_".join(word.lower() for word in WORD.findall(name))


def normalise_columns(df: DataFrame) -> DataFrame:
    """Rename every column of `df`; fails when two columns would get the same name."""
    renamed = [normalise_column_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, renamed):
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {original!r} both normalise to {new!r}"
            )
        seen[new] = original
    return df.toDF(*renamed)
