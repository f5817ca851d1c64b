"""Readers for the raw file formats: header CSV, delimited CSV and text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.tables import require_columns


def scan_csv(
    spark: SparkSession, path: str, columns: list[str] | None = None, sep: str = ",", multi_line: bool = False
) -> DataFrame:
    """A CSV file with a header, every value read as a string.

    Columns bind by header name: ``columns`` lists the ones the job needs, in
    the order wanted, and a missing one raises. No schema inference, so the
    scan is a single pass. A doubled quote inside a quoted field is one quote,
    white space around a value is kept, and empty text is null, quoted or not.
    Set ``multi_line`` for files whose quoted fields can hold line breaks: Spark
    then reads each file in one task.
    """
    df = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    if columns:
        df = require_columns(df, columns, path)
    return df.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])


def scan_csv_delimited(
    spark: SparkSession, path: str, sep: str = ";", columns: list[str] | None = None, multi_line: bool = False
) -> DataFrame:
    """A delimited text file with a header (the demographics file uses ``;``)."""
    return scan_csv(spark, path, columns=columns, sep=sep, multi_line=multi_line)


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A small text file as ``(line_no bigint, line string)``, numbered from 1.

    The file is read whole, so line order is known; only for bounded files such
    as the code-description file.
    """
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(F.posexplode(F.split(F.col("value"), r"\r?\n", -1)).alias("pos", "line"))
    return lines.select((F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
