"""Strict parsing of day-first date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly two digits, hyphen, two digits, hyphen, four digits.
DAY_FIRST_PATTERN = "^[0-9]{2}-[0-9]{2}-[0-9]{4}$"


def day_first_date(text: Column | str, fmt: str = "dd-MM-yyyy") -> Column:
    """Parse `dd-MM-yyyy` text to a DATE, NULL unless it names a real day.

    The shape check rejects leading or trailing spaces, single-digit fields and
    ISO order before parsing; `try_to_date` then rejects impossible days such as
    month 13 or 31 February.  Both are JVM built-ins, so the expression stays in
    whole-stage codegen and never raises, whatever the session's ANSI setting.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(DAY_FIRST_PATTERN), F.try_to_date(col, fmt))
