"""Ingest of the monthly arrival files into one typed staging table.

Two readers produce the raw layout of ``tables.ARRIVAL_SCHEMA``:

- ``read_arrival_parquet`` for files already converted to Parquet, and
- ``read_arrival_sas`` for the original sas7bdat files. Each file is decoded
  inside a task by ``mapInPandas`` in bounded chunks, so files are ingested in
  parallel, one task per file, and no file passes through the driver.

``type_arrivals`` then gives every column its declared type.
"""

from __future__ import annotations

import io
import posixpath
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import parse_date_text, sas_days_to_date
from starmart.functions.numbers import whole_number
from starmart.sources.tables import ARRIVAL_COLUMNS, ARRIVAL_SCHEMA, MissingColumnsError

# Columns every arrival file must carry; the rest may be absent and read as null.
REQUIRED_ARRIVAL_COLUMNS = ["cicid", "i94yr", "i94mon", "i94port", "arrdate", "i94addr"]
# Most tasks that read the schemas of Parquet files.
FOOTER_TASKS = 1000

_INT_COLUMNS = ["i94yr", "i94mon", "i94cit", "i94res", "i94mode", "i94bir", "i94visa", "biryear", "count"]
_LONG_COLUMNS = ["cicid", "admnum"]
_DAY_COLUMNS = ["arrdate", "depdate"]
# Text dates of the arrival files and their layouts.
_TEXT_DATES = {"dtadfile": "yyyyMMdd", "dtaddto": "MMddyyyy"}

Decoder = Callable[[bytes], Iterator[pd.DataFrame]]


def read_arrival_parquet(
    spark: SparkSession, path: str, required: list[str] = REQUIRED_ARRIVAL_COLUMNS
) -> DataFrame:
    """Arrival files stored as Parquet, read with the declared raw schema.

    Fails when any file lacks a required column; tasks read the files' schemas
    through ``pyarrow.fs``. Rows without a ``source_file`` get the name of the
    file that they came from.
    """

    def lacking(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            problems = []
            for file in batch["file"]:
                system, at = fs.FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
                with system.open_input_file(at) as opened:
                    found = set(pq.read_schema(opened).names)
                missing = [c for c in required if c not in found]
                if missing:
                    problems.append(f"{posixpath.basename(file)} lacks required columns: {', '.join(missing)}")
            yield pd.DataFrame({"problem": problems}, dtype=object)

    names = [(file,) for file in spark.read.schema(ARRIVAL_SCHEMA).parquet(path).inputFiles()]
    if names:
        files = spark.createDataFrame(names, "file string").repartition(min(len(names), FOOTER_TASKS))
        problem = files.mapInPandas(lacking, "problem string").agg(F.min("problem")).first()[0]
        if problem:
            raise MissingColumnsError(problem)
    df = spark.read.schema(ARRIVAL_SCHEMA).parquet(path)
    return df.withColumn("source_file", F.coalesce("source_file", F.col("_metadata.file_name")))


def sas7bdat_decoder(chunk_rows: int = 200_000) -> Decoder:
    """Decode sas7bdat bytes with pandas in chunks of ``chunk_rows`` rows.

    Text is decoded by the character set that the file names.
    """

    def decode(content: bytes) -> Iterator[pd.DataFrame]:
        reader = pd.read_sas(io.BytesIO(content), format="sas7bdat", encoding="infer", chunksize=chunk_rows)
        for chunk in reader:
            yield chunk

    return decode


def _as_text(value: object) -> str | None:
    if value is None or (isinstance(value, float) and pd.isna(value)):
        return None
    if isinstance(value, bytes):
        return value.decode("utf-8", errors="replace")
    return str(value)


def raw_layout(decoded: pd.DataFrame, file_name: str, required: list[str] = REQUIRED_ARRIVAL_COLUMNS) -> pd.DataFrame:
    """Rows decoded from an arrival file, with the columns of ``tables.ARRIVAL_SCHEMA``.

    Fails when a required column is absent; other absent columns are null.
    """
    decoded = decoded.rename(columns=lambda c: str(c).strip().lower())
    missing = [c for c in required if c not in decoded.columns]
    if missing:
        raise MissingColumnsError(f"{file_name} lacks required columns: {', '.join(missing)}")
    out = pd.DataFrame(index=decoded.index)
    for name, kind in ARRIVAL_COLUMNS:
        if name == "source_file":
            out[name] = file_name
        elif name not in decoded.columns:
            out[name] = None
        elif pd.api.types.is_datetime64_any_dtype(decoded[name]):
            # Columns with a date format are decoded as times; the raw layout counts days.
            out[name] = (decoded[name] - pd.Timestamp("1960-01-01")) / pd.Timedelta(days=1)
        elif kind.typeName() == "double":
            out[name] = pd.to_numeric(decoded[name], errors="coerce").astype("float64")
        else:
            out[name] = decoded[name].map(_as_text)
    return out


def read_arrival_sas(
    spark: SparkSession,
    path: str,
    decoder: Decoder | None = None,
    required: list[str] = REQUIRED_ARRIVAL_COLUMNS,
) -> DataFrame:
    """Monthly sas7bdat files below ``path`` in the declared raw layout.

    Each file is one task. A file lacking a required column fails the batch;
    other absent columns read as null. Every row keeps its file name in
    ``source_file``.
    """
    decode = decoder or sas7bdat_decoder()

    def decode_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                file_name = posixpath.basename(str(file_path))
                for chunk in decode(bytes(content)):
                    yield raw_layout(chunk, file_name, required)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(decode_files, schema=ARRIVAL_SCHEMA)


def type_arrivals(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The raw layout with declared types, behind the columns ``keep``; one row per input row.

    Whole-number doubles become int or bigint by truncation, day counts become
    dates from 1960-01-01, text dates parse to dates (``D/S`` and other
    non-dates give null), strings stay as they are.
    """
    typed: list[Column] = []
    for name, _ in ARRIVAL_COLUMNS:
        c = F.col(name)
        if name in _LONG_COLUMNS:
            c = whole_number(c, "bigint")
        elif name in _INT_COLUMNS:
            c = whole_number(c, "int")
        elif name in _DAY_COLUMNS:
            c = sas_days_to_date(c)
        elif name in _TEXT_DATES:
            c = parse_date_text(c, _TEXT_DATES[name])
        typed.append(c.alias(name))
    return raw.select(*keep, *typed)


def ingest_arrival_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed staging table of all arrival Parquet files below ``path``."""
    return type_arrivals(read_arrival_parquet(spark, path))
