"""Building, publishing and refreshing the warehouse.

``build_warehouse`` is the entry point: it builds the port lookup once, then
writes each table to a fresh version folder, checks the rows written there, and
publishes the version in one step. A failed check or a stop before that leaves
the published table as it was. Earlier versions are kept; remove them by the
storage's own retention rules once no query reads them.

``resume_warehouse_build`` finishes an interrupted build. A table counts as
done only when its published version names the fingerprint of these inputs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from starmart import storage
from starmart.operators.quality import MissingTableError, require_non_empty, require_not_null, require_table
from starmart.operators.sinks import (
    read_json,
    read_parquet,
    refresh_periods,
    sink_json,
    sink_parquet,
    sink_parquet_partitioned,
    sink_sql_table,
)
from starmart.plans.warehouse import (
    FACT_IMMIGRATION_SCHEMA,
    NOT_NULL_COLUMNS,
    PARTITIONS,
    SCHEMAS,
    build_tables,
    fact_immigration,
    port_lookup,
)

# Order of the build: demographics, immigration, airports, temperatures.
BUILD_ORDER = ["dim_demographics", "dim_immigrant", "fact_immigration", "dim_airport", "dim_temperature"]
# File in a version's folder: the fingerprint of the inputs it was built from.
DONE_MARKER = "_BUILT_FROM"
# Bumped when a change to the build changes what it writes.
BUILD_VERSION = "1"


def table_folder(out_root: str, table: str) -> str:
    return f"{out_root.rstrip('/')}/{table}"


def write_table(df: DataFrame, table: str, path: str) -> None:
    """Write one warehouse table to ``path`` in its folder layout."""
    parts = PARTITIONS.get(table)
    if parts:
        sink_parquet_partitioned(df, path, parts)
    else:
        sink_parquet(df, path)


def read_back(spark: SparkSession, out_root: str, table: str) -> DataFrame:
    """The published version of a warehouse table, with its declared schema."""
    version = storage.published_version(spark, table_folder(out_root, table))
    if version is None:
        raise MissingTableError(f"{table} has no published version below {out_root}")
    return read_parquet(spark, version, SCHEMAS[table])


def checked_write(name: str, df: DataFrame | None, folder: str, built_from: str | None = None) -> None:
    """Publish ``df`` in ``folder`` if it is built, holds rows and has no null keys.

    The table is computed once, by its write; the checks read what was written
    and scan only the key columns. A failed check raises before the new
    version is published, so readers keep the previous one.
    """
    df = require_table(name, df)
    spark = df.sparkSession
    version = storage.new_version(folder)
    write_table(df, name, version)
    written = read_parquet(spark, version, df.schema)
    require_non_empty(name, written)
    require_not_null(name, written, [c for c in NOT_NULL_COLUMNS.get(name, []) if c in df.columns])
    if built_from is not None:
        storage.write_text(spark, f"{version}/{DONE_MARKER}", built_from)
    storage.publish_version(spark, version)


def _each_table(work: Callable[[str], object], names: list[str]) -> list[object]:
    """Run ``work`` for every table as concurrent Spark jobs; re-raise the first failure.

    Each table is checked and written on its own, so a failing table never
    touches the output of another, and small dimensions do not leave the
    cluster idle while the fact table is written.
    """
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        futures = [pool.submit(work, name) for name in names]
        return [f.result() for f in futures]


def _counts(spark: SparkSession, out_root: str, tables: list[str], extra: dict | None = None) -> DataFrame:
    rows = []
    for table in tables:
        n = read_back(spark, out_root, table).count()
        rows.append((table, n) if extra is None else (table, n, extra[table]))
    schema = "table_name string, rows bigint" + (", rebuilt boolean" if extra is not None else "")
    return spark.createDataFrame(rows, schema)


def build_warehouse(
    spark: SparkSession,
    inputs: Mapping[str, DataFrame],
    out_root: str,
    input_paths: list[str] | None = None,
) -> DataFrame:
    """Build, check and write the five tables; ``(table_name, rows)`` read back from disk.

    With ``input_paths`` each table also names the inputs it was built from,
    by which ``resume_warehouse_build`` skips it.
    """
    tables = build_tables(dict(inputs))
    fp = input_fingerprint(spark, input_paths) if input_paths else None

    _each_table(lambda name: checked_write(name, tables.get(name), table_folder(out_root, name), fp), BUILD_ORDER)
    return _counts(spark, out_root, BUILD_ORDER)


def input_fingerprint(spark: SparkSession, input_paths: list[str]) -> str:
    return storage.fingerprint(spark, input_paths, salt=f"build-{BUILD_VERSION}")


def is_done(spark: SparkSession, out_root: str, table: str, fingerprint: str) -> bool:
    version = storage.published_version(spark, table_folder(out_root, table))
    return version is not None and storage.read_text(spark, f"{version}/{DONE_MARKER}") == fingerprint


def resume_warehouse_build(
    spark: SparkSession,
    inputs: Mapping[str, DataFrame],
    input_paths: list[str],
    out_root: str,
) -> DataFrame:
    """Complete a build: rebuild only tables not fully written from these inputs.

    Returns ``(table_name, rows, rebuilt)``; the published tables end up as one
    uninterrupted ``build_warehouse`` leaves them.
    """
    fp = input_fingerprint(spark, input_paths)
    tables = build_tables(dict(inputs))

    def complete(name: str) -> bool:
        if is_done(spark, out_root, name, fp):
            return False
        checked_write(name, tables.get(name), table_folder(out_root, name), fp)
        return True

    rebuilt = dict(zip(BUILD_ORDER, _each_table(complete, BUILD_ORDER)))
    return _counts(spark, out_root, BUILD_ORDER, rebuilt)


def register_warehouse_tables(
    spark: SparkSession, inputs: Mapping[str, DataFrame], out_root: str, database: str | None = None
) -> DataFrame:
    """Save the five tables as catalog tables stored below ``out_root``.

    Returns ``(table_name, rows)`` counted by querying each table by name.
    """
    tables = build_tables(dict(inputs))
    prefix = f"{database}." if database else ""

    def publish(name: str) -> tuple[str, int]:
        sink_sql_table(tables[name], f"{prefix}{name}", table_folder(out_root, name), lambda written: require_non_empty(name, written))
        return name, spark.sql(f"SELECT count(*) AS n FROM {prefix}{name}").first()[0]

    rows = _each_table(publish, BUILD_ORDER)
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def export_fact_json(spark: SparkSession, arrivals: DataFrame, label_lines: DataFrame, path: str) -> DataFrame:
    """Write the fact table as line-delimited JSON and read it back with its schema."""
    fact = fact_immigration(arrivals, port_lookup(label_lines))
    sink_json(fact, path)
    return read_json(spark, path, FACT_IMMIGRATION_SCHEMA)


def refresh_fact_months(
    spark: SparkSession, batch: DataFrame, label_lines: DataFrame, fact_path: str
) -> DataFrame:
    """Load one batch of raw arrival rows into the fact table stored at ``fact_path``.

    The fact is stored partitioned by year and month. The months present in
    the batch are replaced by the fact rows built from the batch; all other
    months stay as they are, so loading the same batch again changes nothing.
    Returns the whole table as it is after the load.
    """
    fact = fact_immigration(batch, port_lookup(label_lines))
    refresh_periods(fact, fact_path, ["year", "month"])
    return read_parquet(spark, fact_path, FACT_IMMIGRATION_SCHEMA)


def write_quarantine(
    spark: SparkSession, arrivals: DataFrame, quarantine_path: str, staging_path: str
) -> DataFrame:
    """Split arrival rows: failures to the quarantine table, valid rows to staging.

    Returns the quarantine table as written.
    """
    from starmart.plans.arrival_reports import quarantined_arrivals, valid_arrivals

    sink_parquet(quarantined_arrivals(arrivals), quarantine_path)
    sink_parquet(valid_arrivals(arrivals), staging_path)
    return spark.read.parquet(quarantine_path)


__all__ = [
    "BUILD_ORDER",
    "build_warehouse",
    "checked_write",
    "export_fact_json",
    "input_fingerprint",
    "read_back",
    "refresh_fact_months",
    "register_warehouse_tables",
    "resume_warehouse_build",
    "table_folder",
    "write_quarantine",
    "write_table",
]
