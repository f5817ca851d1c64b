"""Web archives that can be read record by record.

A WARC file compressed as one gzip stream can only be read from its start.
The normaliser inflates such a stream once, writes every record again as a
gzip member of its own, and puts an index of offsets beside the file. Any
record can then be read alone, by any task.

Archives lie in a folder that all executors share. Tasks write under names of
their own and report what they finished, so a task that runs again after a
lost executor leaves at most an unlisted file.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, functions as F

from starmart.llm.tables import fresh_folder, written

#: Uncompressed bytes after which a writer starts the next archive.
ARCHIVE_BYTES = 64 << 20
#: Smallest payload that is stored once for several equal records.
LEAST_SHARED_BYTES = 100

_INDEX = "path string, offset long, length long, record_id string, record_type string"
_RECORD = "record_id string, target_uri string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def record_bytes(fields: list[tuple[str, str]], block: bytes) -> bytes:
    """One WARC record; control characters and spaces in field values are percent-encoded."""
    lines = [f"{name}: {re.sub(r'[\x00-\x20\x7f]', lambda m: quote(m[0]), value)}" for name, value in fields]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return head.encode() + block + b"\r\n\r\n"


def response_record(record_id: str, uri: str | None, date: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """A page as a response record, or as a revisit of the record ``refers_to`` that holds the same payload."""
    fields = [
        ("WARC-Type", "revisit" if refers_to else "response"),
        ("WARC-Record-ID", f"<{record_id}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http;msgtype=response"),
    ]
    if uri:
        fields.append(("WARC-Target-URI", uri))
    if refers_to:
        fields.append(("WARC-Refers-To", f"<{refers_to}>"))
        fields.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return record_bytes(fields, head if refers_to else head + payload)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an inflated archive: field names in lower case, and the block."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should begin: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise EOFError("the archive ends inside a record")
        yield fields, block


def _shared(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path)
    return system, path


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Writes ``pages`` (``record_id, uri, payload, digest, refers_to``) as archives of one gzip stream each.

    Returns the archives' paths in column ``path``. Writing happens when the result is used.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = _shared(folder)
        out, path, size = None, "", 0
        for batch in batches:
            for page in batch.itertuples(index=False):
                if out is None:
                    path, size = f"{base}/{uuid.uuid4().hex}.warc.gz", 0
                    raw = system.open_output_stream(path, compression=None)
                    out = gzip.GzipFile(filename="", mode="wb", fileobj=raw, compresslevel=4, mtime=0)
                record = response_record(page.record_id, page.uri, date, bytes(page.payload), page.digest, page.refers_to)
                out.write(record)
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    raw.close()
                    out = None
                    yield pd.DataFrame({"path": [path]})
        if out is not None:
            out.close()
            raw.close()
            yield pd.DataFrame({"path": [path]})

    return pages.select("record_id", "uri", "payload", "digest", "refers_to").mapInPandas(run, "path string")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Writes each archive of column ``path`` again with one gzip member per record, and an index beside it.

    The index has a JSON line per record and is also returned: ``path, offset,
    length`` of the member, ``record_id`` and ``record_type``. Archives that
    have several members already are read alike. Null paths are skipped.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = _shared(folder)
        for batch in batches:
            for source in batch["path"].dropna():
                path, rows, offset = f"{base}/{uuid.uuid4().hex}.warc.gz", [], 0
                with system.open_input_stream(source, compression=None) as raw, system.open_output_stream(path, compression=None) as out:
                    for fields, block in read_records(io.BufferedReader(gzip.GzipFile(fileobj=raw))):
                        kept = [(k, v) for k, v in fields.items() if k != "content-length"]
                        member = gzip.compress(record_bytes(kept, block), 4, mtime=0)
                        out.write(member)
                        rows.append((path, offset, len(member), fields["warc-record-id"].strip("<>"), fields["warc-type"]))
                        offset += len(member)
                index = pd.DataFrame(rows, columns=["path", "offset", "length", "record_id", "record_type"])
                with system.open_output_stream(f"{path}.index.jsonl", compression=None) as side:
                    side.write("".join(json.dumps(row) + "\n" for row in index.to_dict("records")).encode())
                yield index

    return archives.select("path").mapInPandas(run, _INDEX)


def read_archived(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists, each read from its own member.

    ``payload`` is what follows the HTTP head, null for revisits, whose
    ``payload_bytes`` and ``payload_digest`` are those of the page they refer to.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, members in batch.groupby("path", sort=False):
                system, at = fs.FileSystem.from_uri(path)
                with system.open_input_file(at) as file:
                    rows += [_record(gzip.decompress(file.read_at(m.length, m.offset))) for m in members.itertuples(index=False)]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in _RECORD.split(", ")])

    return index.select("path", "offset", "length").mapInPandas(run, _RECORD)


def _record(member: bytes) -> tuple:
    fields, block = next(read_records(io.BytesIO(member)))
    head, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    if revisit:
        size = int(re.search(rb"(?im)^content-length:\s*(\d+)", head)[1])
        digest = fields["warc-payload-digest"].partition(":")[2]
    else:
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    refers_to = fields.get("warc-refers-to", "").strip("<>") or None
    return fields["warc-record-id"].strip("<>"), fields.get("warc-target-uri"), fields["warc-type"], refers_to, size, digest, None if revisit else payload


def archived_pages(pages: DataFrame, date: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Archives ``pages``, normalises the archives and reads every record back.

    Returns ``id_col`` and ``url_col`` with the columns of ``read_archived``;
    ``record_id`` and ``refers_to`` hold page ids. Of pages with equal payloads
    of LEAST_SHARED_BYTES or more, the one with the smallest id is stored and the
    others revisit it, pages without an id too. A null page has an empty payload, and a null URL stays null. Rows repeated with
    one id are all archived. An empty table gives no rows.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    kind = pages.schema[id_col].dataType.simpleString()
    own = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("uri"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    large = own.where(F.octet_length("payload") >= LEAST_SHARED_BYTES)
    first = large.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    urn = "urn:page:"
    marked = own.join(first, "digest", "left").select(
        F.concat(F.lit(urn), F.coalesce(F.col("id").cast("string"), F.lit(""))).alias("record_id"), "uri", "payload", "digest",
        F.when(F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first")), F.concat(F.lit(urn), F.col("first").cast("string"))).alias("refers_to"),
    )
    streams = written(write_archives(marked, fresh_folder(pages, "archives"), date), "archive_list")
    index = written(normalise_archives(streams, fresh_folder(pages, "archives")), "archive_index")

    def page(column: str) -> Column:
        return F.nullif(F.regexp_replace(column, f"^{urn}", ""), F.lit("")).cast(kind)

    return read_archived(index).select(
        page("record_id").alias(id_col), F.col("target_uri").alias(url_col), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "payload",
    )
