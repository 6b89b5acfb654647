"""The date rule of the cleaning step and month labels.

A text date is read as follows: trim outer spaces; the text must be `YYYY-MM-DD`, optionally
followed by `T` or a space and a time of day; the calendar part must be a real date. Anything
else (other layouts such as `DD/MM/YYYY`, impossible dates, empty text, null) gives null.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO calendar date, optionally followed by 'T' or ' ' and a time of day.
ISO_DATE_TEXT = r"^(\d{4}-\d{2}-\d{2})([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?\z"

# Label used for the month of a missing date.
MISSING_MONTH = "NaT"


def parse_iso_date(c: Column | str) -> Column:
    """Read a text column by the date rule; unreadable values become null."""
    text = F.trim(F.col(c) if isinstance(c, str) else c)
    calendar = F.regexp_extract(text, ISO_DATE_TEXT, 1)
    return F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(calendar, "yyyy-MM-dd"))


def zone_free(at: datetime) -> Column:
    """A timestamp literal without zone, as written, whatever zone the driver or session is in."""
    return F.lit(at.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def month_label(d: Column | str) -> Column:
    """`YYYY-MM` of a date column, `NaT` when the date is null."""
    d = F.col(d) if isinstance(d, str) else d
    return F.coalesce(F.date_format(d, "yyyy-MM"), F.lit(MISSING_MONTH))
