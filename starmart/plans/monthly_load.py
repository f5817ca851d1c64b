"""Monthly loads that keep the fact table and the person dimension in step.

Both tables are stored by reporting month, in one folder:

- ``fact_immigration``, partitioned by year and month, and
- ``persons_by_month``, the person rows that each month's records give.

A load replaces its own months in both and leaves all others alone, so it costs
what the delivered months cost, and a load that was stopped halfway is mended
by running it again. ``dim_immigrant`` is the distinct person rows over all
months: a person row stays as long as any month gives it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.numbers import whole_number
from starmart.operators.quality import require_non_empty
from starmart.operators.relational import distinct_rows
from starmart.operators.sinks import read_parquet, refresh_periods, sink_parquet_partitioned
from starmart.plans.warehouse import (
    DIM_IMMIGRANT_SCHEMA,
    FACT_IMMIGRATION_SCHEMA,
    fact_rows,
    person_attributes,
    port_lookup,
)

PERIOD = ["year", "month"]
PERSONS_SCHEMA = T.StructType(
    [*DIM_IMMIGRANT_SCHEMA.fields, *[T.StructField(name, T.IntegerType()) for name in PERIOD]]
)


def _tables(records: DataFrame, label_lines: DataFrame) -> dict[str, DataFrame]:
    """The rows that ``records`` give in each table, repeats included."""
    persons = records.select(
        *person_attributes(), whole_number("i94yr").alias("year"), whole_number("i94mon").alias("month")
    )
    return {
        "fact_immigration": fact_rows(records, port_lookup(label_lines)),
        "persons_by_month": persons,
    }


def start_monthly_tables(records: DataFrame, label_lines: DataFrame, root: str) -> None:
    """Write both tables below ``root`` from ``records`` alone, replacing what was there."""
    require_non_empty("arrival records", records)
    for name, df in _tables(records, label_lines).items():
        sink_parquet_partitioned(distinct_rows(df), f"{root}/{name}", PERIOD, files_per_partition=False)


def load_months(records: DataFrame, label_lines: DataFrame, root: str) -> None:
    """Replace the reporting months found in ``records``, which must hold all of their records.

    Fails on an empty batch before anything is replaced. Loading a batch again
    changes nothing.
    """
    require_non_empty("arrival records", records)
    for name, df in _tables(records, label_lines).items():
        refresh_periods(df.distinct(), f"{root}/{name}", PERIOD)


def of_month(records: DataFrame, year: float | None, month: float | None) -> DataFrame:
    """The records of one reporting month; records without one form a month of their own."""
    return records.where(F.col("i94yr").eqNullSafe(F.lit(year)) & F.col("i94mon").eqNullSafe(F.lit(month)))


def load_each_month(records: DataFrame, label_lines: DataFrame, root: str) -> list[tuple[float | None, float | None]]:
    """Load ``records`` month by month, oldest first; returns the months (year, month) in that order."""
    found = records.select("i94yr", "i94mon").distinct().orderBy("i94yr", "i94mon").collect()
    for year, month in found:
        load_months(of_month(records, year, month), label_lines, root)
    return [(year, month) for year, month in found]


def stored_fact(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet(spark, f"{root}/fact_immigration", FACT_IMMIGRATION_SCHEMA)


def stored_persons(spark: SparkSession, root: str) -> DataFrame:
    """``dim_immigrant`` as it is after the last load."""
    persons = read_parquet(spark, f"{root}/persons_by_month", PERSONS_SCHEMA)
    return distinct_rows(persons.select(*DIM_IMMIGRANT_SCHEMA.fieldNames()))


def records_with_persons(spark: SparkSession, root: str) -> DataFrame:
    """Every stored fact row beside the person rows of its record number."""
    return stored_fact(spark, root).join(stored_persons(spark, root), "immigration_number")
