"""Lookup tables from the code-description file.

The file holds several code lists. Each starts with a ``value NAME`` line and
holds entry lines ``CODE = 'LABEL'``, where the code is quoted text or digits.
The port list sits on a fixed line range. Both lookups here are built by Spark
from the ``(line_no, line)`` rows of the file, and both are bounded by the
size of that file, never by the arrival data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.text import QUOTED, quoted_text, strip_whitespace
from starmart.operators.joins import broadcast_if_small

# Line range of the port list in the code-description file (inclusive).
PORT_FIRST_LINE = 303
PORT_LAST_LINE = 961

# A port entry: quoted code, '=', quoted label.
PORT_ENTRY = rf"^\s*{QUOTED}\s*=\s*{QUOTED}"
# A list entry: quoted code or digits, '=', quoted label, optional ';'.
LIST_ENTRY = rf"^\s*('(?:[^']|'')*'|[0-9]+)\s*=\s*{QUOTED}(?:\s*;)?\s*$"
# The start of a list: 'value' and its name.
LIST_START = r"^\s*value\s+(\S+)\s*$"

# The most rows a port list can have: one per line of its range.
MAX_PORT_CODES = PORT_LAST_LINE - PORT_FIRST_LINE + 1


def port_labels(
    label_lines: DataFrame, first_line: int = PORT_FIRST_LINE, last_line: int = PORT_LAST_LINE
) -> DataFrame:
    """Port code to label, ``(code, label, line_no)``; one row per code.

    Lines outside the range and lines that are not entries are skipped. The
    label loses its surrounding white space and doubled quotes. For a code on
    several lines the highest line number wins.
    """
    entries = (
        label_lines.where(F.col("line_no").between(first_line, last_line))
        .where(F.col("line").rlike(PORT_ENTRY))
        .select(
            F.regexp_extract("line", PORT_ENTRY, 1).alias("code"),
            strip_whitespace(quoted_text(F.regexp_extract("line", PORT_ENTRY, 2))).alias("label"),
            F.col("line_no").cast("bigint").alias("line_no"),
        )
    )
    return entries.groupBy("code").agg(
        F.max_by("label", "line_no").alias("label"), F.max("line_no").alias("line_no")
    )


def decode_label_lists(label_lines: DataFrame) -> DataFrame:
    """Every code list as ``(list_name, code, label, line_no)``.

    An entry belongs to the nearest ``value NAME`` line above it. The list name
    is lower-cased without a leading ``$``; a quoted code keeps its text, a
    digit code is kept as written. For a repeated (list, code) the highest
    line number wins.
    """
    starts = label_lines.where(F.col("line").rlike(LIST_START)).select(
        F.col("line_no").alias("start_line"),
        F.lower(F.regexp_replace(F.regexp_extract("line", LIST_START, 1), r"^\$", "")).alias(
            "list_name"
        ),
    )
    # Each list covers the lines up to the next list start. The starts are a
    # handful of rows (one per list), so ordering them in one partition is
    # cheap and the range join below is a broadcast lookup after a size check.
    spans = starts.withColumn("end_line", F.lead("start_line").over(Window.orderBy("start_line")))
    raw_code = F.regexp_extract("line", LIST_ENTRY, 1)
    entries = label_lines.where(F.col("line").rlike(LIST_ENTRY)).select(
        F.col("line_no").cast("bigint").alias("line_no"),
        F.when(raw_code.startswith("'"), F.regexp_extract(raw_code, r"^'([\s\S]*)'$", 1))
        .otherwise(raw_code)
        .alias("code"),
        strip_whitespace(quoted_text(F.regexp_extract("line", LIST_ENTRY, 2))).alias("label"),
    )
    located = entries.join(
        broadcast_if_small(spans),
        (entries.line_no > spans.start_line)
        & (spans.end_line.isNull() | (entries.line_no < spans.end_line)),
        "inner",
    )
    return located.groupBy("list_name", "code").agg(
        F.max_by("label", "line_no").alias("label"), F.max("line_no").alias("line_no")
    )


def list_codes(lists: DataFrame, list_name: str) -> DataFrame:
    """``(code, label)`` of one decoded list."""
    return lists.where(F.col("list_name") == list_name).select("code", "label")
