"""Date expressions: SAS day counts, text dates, calendar parts."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of SAS date values.
SAS_EPOCH = datetime.date(1960, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sas_days_to_date(days: Column | str) -> Column:
    """1960-01-01 plus the day count truncated toward zero; null stays null."""
    return F.date_add(F.lit(SAS_EPOCH), _col(days).try_cast("int"))


def parse_date_text(text: Column | str, pattern: str) -> Column:
    """Text in ``pattern`` (such as ``yyyyMMdd``) as a date; anything else is null."""
    return F.try_to_date(_col(text), pattern)


def period_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0: ``year * 12 + month``; differences count months."""
    return _col(year) * 12 + _col(month)
