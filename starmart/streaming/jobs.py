"""Streaming jobs over monthly arrival files as they land.

Each job reads the arrival files with ``readStream`` (declared schema, all
files that have landed since the last micro-batch) and selects its columns before
``foreachBatch``, since a micro-batch is read with every column it has. It keeps its progress in a checkpoint
folder and writes through ``foreachBatch`` with the idempotent merges of
``streaming.merge``. Stopping and restarting from the checkpoint neither loses
nor repeats rows: a replayed micro-batch finds its rows already stored.

``run_to_end`` drives a job over all files present now (``availableNow``)
and waits for it; a deployment would start the same job with a processing
time trigger instead.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starmart import storage
from starmart.functions.dates import period_index, sas_days_to_date
from starmart.functions.numbers import whole_number
from starmart.operators.sinks import read_parquet
from starmart.plans.warehouse import FACT_IMMIGRATION_SCHEMA, add_port_city, fact_keys, port_lookup
from starmart.sources.tables import ARRIVAL_SCHEMA
from starmart.streaming.merge import append_new_rows, recount_partitions

PORT_MONTH_KEYS = T.StructType(
    [
        T.StructField("cicid", T.DoubleType()),
        T.StructField("i94addr", T.StringType()),
        T.StructField("port", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)
PORT_MONTH_COUNTS = T.StructType(
    [
        T.StructField("port", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("arrivals", T.LongType()),
    ]
)
ARRIVAL_MONTH_KEYS = T.StructType(
    [
        T.StructField("arrival_year", T.IntegerType()),
        T.StructField("arrival_month", T.IntegerType()),
        T.StructField("port", T.StringType()),
        T.StructField("cicid", T.DoubleType()),
    ]
)
ARRIVAL_MONTH_COUNTS = T.StructType(
    [
        T.StructField("arrival_year", T.IntegerType()),
        T.StructField("arrival_month", T.IntegerType()),
        T.StructField("port", T.StringType()),
        T.StructField("arrivals", T.LongType()),
    ]
)


def arrival_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Arrival files as a stream with the declared raw schema.

    ``source`` is the folder the monthly files land in. A single file path is
    watched through its folder, filtered to that file name. A micro-batch takes
    all files that have landed, or at most ``files_per_batch``: each one compares
    its rows with the stored months it touches, so many small ones read these again and again.
    """
    reader = spark.readStream.schema(ARRIVAL_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if storage.is_directory(spark, source):
        return reader.parquet(source)
    folder, name = posixpath.split(source.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def start_fact_stream(
    spark: SparkSession,
    source: str,
    label_lines: DataFrame,
    sink: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the fact table at ``sink`` from arrival files landing in ``source``."""
    ports = port_lookup(label_lines)

    def merge(batch: DataFrame, batch_id: int) -> None:
        append_new_rows(
            batch, sink, FACT_IMMIGRATION_SCHEMA, ["year", "month"], lambda keys: add_port_city(keys, "port", ports)
        )

    writer = fact_keys(arrival_stream(spark, source, files_per_batch)).writeStream.foreachBatch(merge)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def stream_fact_immigration(
    spark: SparkSession, source: str, label_lines: DataFrame, sink: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the fact stream over all files present and return the fact table it holds."""
    run_to_end(start_fact_stream(spark, source, label_lines, sink, checkpoint, files_per_batch))
    return read_parquet(spark, sink, FACT_IMMIGRATION_SCHEMA)


def start_port_month_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Counts of distinct records per port and reporting month, updated per micro-batch.

    A record is ``(cicid, i94addr, i94port, i94mon, i94yr)``; its distinct
    occurrences are kept in ``<sink>/keys``, the counts in ``<sink>/counts``.
    """
    keys_path, counts_path = f"{sink}/keys", f"{sink}/counts"

    def merge(batch: DataFrame, batch_id: int) -> None:
        touched = append_new_rows(batch, keys_path, PORT_MONTH_KEYS, ["year", "month"])
        recount_partitions(
            batch.sparkSession, keys_path, PORT_MONTH_KEYS, touched, ["year", "month"],
            ["port", "year", "month"], counts_path,
        )

    keys = arrival_stream(spark, source, files_per_batch).select(
        "cicid", "i94addr", F.col("i94port").alias("port"),
        whole_number("i94yr").alias("year"), whole_number("i94mon").alias("month"),
    )
    writer = keys.writeStream.foreachBatch(merge)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def stream_port_month_arrivals(
    spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Run the port-month count stream over all files present and return the counts."""
    run_to_end(start_port_month_stream(spark, source, sink, checkpoint, files_per_batch))
    return read_parquet(spark, f"{sink}/counts", PORT_MONTH_COUNTS)


def start_arrival_month_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_months_late: int = 4,
    files_per_batch: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Distinct record numbers per actual arrival month and port.

    Rows without an arrival date are ignored. A row counts only when it is
    reported 0 to ``max_months_late`` months after its arrival month; later or
    misdated rows are dropped.
    """
    keys_path, counts_path = f"{sink}/keys", f"{sink}/counts"

    def merge(batch: DataFrame, batch_id: int) -> None:
        parts = ["arrival_year", "arrival_month"]
        touched = append_new_rows(batch, keys_path, ARRIVAL_MONTH_KEYS, parts)
        recount_partitions(
            batch.sparkSession, keys_path, ARRIVAL_MONTH_KEYS, touched, parts,
            ["arrival_year", "arrival_month", "port"], counts_path,
        )

    arrival = sas_days_to_date("arrdate")
    lag = period_index(whole_number("i94yr"), whole_number("i94mon")) - period_index(
        F.year(arrival), F.month(arrival)
    )
    counted = F.col("arrdate").isNotNull() & lag.between(0, max_months_late)
    keys = arrival_stream(spark, source, files_per_batch).where(counted).select(
        F.year(arrival).alias("arrival_year"), F.month(arrival).alias("arrival_month"),
        F.col("i94port").alias("port"), "cicid",
    )
    writer = keys.writeStream.foreachBatch(merge)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def stream_arrivals_by_arrival_month(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_months_late: int = 4,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the arrival-month count stream over all files present and return the counts."""
    run_to_end(start_arrival_month_stream(spark, source, sink, checkpoint, max_months_late, files_per_batch))
    return read_parquet(spark, f"{sink}/counts", ARRIVAL_MONTH_COUNTS)
