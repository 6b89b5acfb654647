"""Column expressions shared by the jobs: hashing, date rules, name rules, ordering, money."""

from ledgerlake.functions.dates import month_label, parse_iso_date
from ledgerlake.functions.hashing import content_hash, row_hash_columns
from ledgerlake.functions.money import money_sum
from ledgerlake.functions.names import normalise_column_name, normalise_columns
from ledgerlake.functions.ordering import greatest_row

__all__ = [
    "content_hash",
    "greatest_row",
    "money_sum",
    "month_label",
    "normalise_column_name",
    "normalise_columns",
    "parse_iso_date",
    "row_hash_columns",
]
