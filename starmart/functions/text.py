"""Text expressions: pieces of delimited fields, keys, labels and lookups."""

from __future__ import annotations

import re
from pyspark.sql import Column
from pyspark.sql import functions as F

# A single-quoted string in which a doubled quote stands for one quote.
QUOTED = r"'((?:[^']|'')*)'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_piece(text: Column | str, delimiter: str, index: int) -> Column:
    """Piece ``index`` (0-based) of ``text`` split at a literal delimiter; null if missing."""
    return F.get(F.split(_col(text), re.escape(delimiter)), index)


def split_coordinates(text: Column | str, latitude_first: bool = True) -> tuple[Column, Column]:
    """``'lat, lon'`` as ``(latitude, longitude)`` doubles; a missing or bad piece is null."""
    first = split_piece(text, ", ", 0).try_cast("double")
    second = split_piece(text, ", ", 1).try_cast("double")
    return (first, second) if latitude_first else (second, first)


def split_region(text: Column | str) -> tuple[Column, Column]:
    """``'US-NY'`` as ``(country_code, state_code)``; later pieces are ignored."""
    return split_piece(text, "-", 0), split_piece(text, "-", 1)


def composite_key(*parts: Column | str, sep: str = "_") -> Column:
    """Parts joined by ``sep``; null when any part is null (unlike concat_ws)."""
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(_col(part))
    return F.concat(*pieces)


def replace_spaces(text: Column | str) -> Column:
    """Every space becomes an underscore; case and hyphens stay."""
    return F.replace(_col(text), F.lit(" "), F.lit("_"))


def strip_whitespace(text: Column | str) -> Column:
    """Leading and trailing white space (spaces, tabs, line ends) removed."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def quoted_text(raw: Column | str) -> Column:
    """The inside of a quoted string with each doubled quote turned into one."""
    return F.replace(_col(raw), F.lit("''"), F.lit("'"))


def label_city(label: Column | str) -> Column:
    """Upper-cased, trimmed text before the last ', ' of a label; null without one."""
    c = _col(label)
    before = F.regexp_extract(c, r"^([\s\S]*), ", 1)
    return F.when(F.instr(c, ", ") > 0, F.upper(F.trim(before)))


def label_state(label: Column | str) -> Column:
    """Trimmed text after the last ', ' of a label; null without one."""
    c = _col(label)
    return F.when(F.instr(c, ", ") > 0, F.trim(F.substring_index(c, ", ", -1)))
