"""Number expressions for raw values that arrive as doubles or text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of digits: the only text read as a whole number.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(value: Column | str, to: str = "int") -> Column:
    """A double truncated toward zero to ``int`` or ``bigint``; null when out of range."""
    return _col(value).try_cast(to)


def integer_text_to_long(text: Column | str) -> Column:
    """Trimmed text as bigint when it is an integer, else null (``12.7``, ``n/a``)."""
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("bigint"))


def text_to_double(text: Column | str) -> Column:
    """Text as a double, null when it is not a number."""
    return _col(text).try_cast("double")
