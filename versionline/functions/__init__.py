"""Column expressions shared by the operators and queries."""

from versionline.functions.dates import day_first_date, DAY_FIRST_PATTERN

__all__ = [
    "day_first_date",
    "DAY_FIRST_PATTERN",
]
