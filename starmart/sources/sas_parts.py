"""Reads large sas7bdat files in many tasks, each decoding some of a file's pages.

A sas7bdat file is a header and pages of one size. The first pages describe the
columns, the others hold rows. A part of the file is a run of row pages; put
behind the header and the describing pages, it is a small file of its own that pandas
decodes. So a task reads and holds one part, however large the file is.

Compressed files keep their rows in a way that page headers don't tell, and are read as one part.
Files are opened by tasks through ``pyarrow.fs``: on a mounted folder, HDFS or an object store.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import storage
from starmart.sources.arrival_files import raw_layout, type_arrivals
from starmart.sources.tables import ARRIVAL_SCHEMA

#: Bytes of row pages in one part.
PART_BYTES = 64 << 20
#: Rows decoded at once.
CHUNK_ROWS = 100_000
#: Most tasks that the parts are dealt to.
MOST_TASKS = 10_000

_PART = "path string, part long, first_page long, pages long, records long, mixed boolean, compressed boolean"
# Kinds of pages that hold rows: rows alone, or rows behind descriptions.
_ROWS, _MIXED = 0x100, 0x200


class Layout(NamedTuple):
    """Where the pages of a file lie. ``head`` pages come before the first page with rows alone."""

    header: int
    page: int
    pages: int
    order: str
    page_header: int
    head: int

    def start(self, page: int) -> int:
        return self.header + page * self.page


def _page_rows(file: BinaryIO, layout: Layout, page: int) -> tuple[int, int]:
    """A page's kind, and its number of rows if it holds rows alone."""
    file.seek(layout.start(page) + layout.page_header)
    kind, blocks = struct.unpack(f"{layout.order}HH", file.read(4))
    return kind & 0xF00, blocks if kind & 0xF00 == _ROWS else 0


def read_layout(file: BinaryIO) -> Layout:
    """The layout that a file's header states."""
    head = file.read(288)
    if len(head) < 288:
        raise ValueError("the file ends inside its header")
    order = "<" if head[37] == 1 else ">"
    wide, shift = head[32] == 0x33, 4 if head[35] == 0x33 else 0
    header, page = struct.unpack_from(f"{order}ii", head, 196 + shift)
    pages = struct.unpack_from(f"{order}{'q' if wide else 'i'}", head, 204 + shift)[0]
    layout = Layout(header, page, pages, order, 32 if wide else 16, 0)
    first = 0
    while first < pages and _page_rows(file, layout, first)[0] != _ROWS:
        first += 1
    return layout._replace(head=first)


def _reader(file: BinaryIO, layout: Layout, first: int, pages: int):
    """A pandas reader over the descriptions and the pages from ``first`` on."""
    file.seek(0)
    content = file.read(layout.start(layout.head))
    file.seek(layout.start(first))
    content += file.read(pages * layout.page)
    return pd.read_sas(io.BytesIO(content), format="sas7bdat", encoding="infer", iterator=True)


def _open(path: str) -> BinaryIO:
    system, at = fs.FileSystem.from_uri(path)
    return system.open_input_file(at)


def file_parts(files: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """The parts of each file of column ``path``, with the file's number of records and how it keeps them."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                with _open(path) as file:
                    layout = read_layout(file)
                    mixed = any(_page_rows(file, layout, page)[0] == _MIXED for page in range(layout.head))
                    with _reader(file, layout, layout.head, 0) as reader:
                        records, compressed = reader.row_count, bool(reader.compression)
                step = max(1, layout.pages if compressed else part_bytes // layout.page)
                starts = list(range(layout.head, layout.pages, step)) or [layout.head]
                yield pd.DataFrame({
                    "path": path, "part": range(len(starts)), "first_page": starts,
                    "pages": [min(step, layout.pages - start) for start in starts],
                    "records": records, "mixed": mixed, "compressed": compressed,
                })

    return files.select("path").distinct().mapInPandas(run, _PART)


def _dealt(parts: DataFrame) -> DataFrame:
    """Parts spread over tasks by number: their rows are tiny, but the work behind each is not."""
    return parts.repartition(max(1, min(parts.count(), MOST_TASKS)))


def _with_rows(parts: DataFrame) -> DataFrame:
    """``parts`` with ``rows``, ``head_rows`` (those on a mixed page, which part 0 gives) and ``before``, the rows of earlier parts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for one in batch.itertuples(index=False):
                with _open(one.path) as file:
                    layout = read_layout(file)
                    rows.append(sum(_page_rows(file, layout, page)[1] for page in range(one.first_page, one.first_page + one.pages)))
            yield batch.assign(rows=rows)

    counted = storage.checkpointed(_dealt(parts).mapInPandas(run, f"{_PART}, rows long"))
    file = Window.partitionBy("path")
    head_rows = F.when(F.col("mixed") & ~F.col("compressed"), F.col("records") - F.sum("rows").over(file)).otherwise(0)
    first = F.col("part") == 0
    rows = F.when(F.col("compressed"), F.col("records")).otherwise(F.col("rows") + F.when(first, F.col("head_rows")).otherwise(0))
    earlier = file.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return counted.withColumn("head_rows", head_rows).withColumn("rows", rows).withColumn(
        "before", F.coalesce(F.sum("rows").over(earlier), F.lit(0))
    )


def read_sas_in_parts(files: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Every record of the arrival files in column ``path``: ``path, record_no`` and the raw arrival columns.

    ``record_no`` is the record's place in its file, from 1. The result is the
    same for every ``part_bytes``. A file without records gives no rows, and
    one that lacks a required column fails the load.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for one in batch.itertuples(index=False):
                with _open(one.path) as file:
                    reader = _reader(file, read_layout(file), one.first_page, one.pages)
                with reader:
                    left = one.rows
                    if one.part > 0 and one.head_rows:
                        reader.read(one.head_rows)  # they belong to the first part
                    record = one.before + 1
                    while left > 0:
                        decoded = reader.read(min(left, CHUNK_ROWS))
                        rows = raw_layout(decoded, one.path.rsplit("/", 1)[-1])
                        rows.insert(0, "record_no", range(record, record + len(rows)))
                        rows.insert(0, "path", one.path)
                        yield rows
                        left, record = left - len(rows), record + len(rows)

    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("record_no", T.LongType()), *ARRIVAL_SCHEMA.fields])
    return _dealt(_with_rows(storage.checkpointed(file_parts(files, part_bytes)))).mapInPandas(run, schema)


def stage_arrival_files(files: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """The columns of ``files``, ``record_no``, and each record with declared types.

    ``files`` names one arrival file per row in column ``path``. Blank text is null.
    """
    raw = read_sas_in_parts(files, part_bytes)
    text = [F.nullif(F.rtrim(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in ARRIVAL_SCHEMA]
    typed = type_arrivals(raw.select("path", "record_no", *text), keep=["path", "record_no"]).drop("source_file")
    # One row per file, while the records are many: adaptive execution broadcasts the small side.
    return files.join(typed, "path")
