"""How far the ages, stays and reporting delays of a month stray from all earlier months.

Each month is kept as a profile: how many records have each value. Values are
whole numbers of years or days, so a profile stays small however many records
the month has, and months are compared exactly. A new month is judged from the
profiles alone; records of older months are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import parse_date_text, sas_days_to_date
from starmart.functions.numbers import whole_number
from starmart.operators.sinks import refresh_periods

_PROFILE = "measure string, value int, records bigint, year int, month int"


def store_profiles(records: DataFrame, folder: str) -> None:
    """Store the profile of each reporting month found in ``records``, which must hold all of its records.

    Profiles of other months stay as they are.
    """
    arrived, left = whole_number("arrdate"), whole_number("depdate")
    delay = F.date_diff(parse_date_text("dtadfile", "yyyyMMdd"), sas_days_to_date("arrdate"))
    measures = {"age": whole_number("i94bir"), "stay": left - arrived, "delay": delay}
    values = F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("int").alias("value")) for name, value in measures.items()])
    profile = (
        records.select(whole_number("i94yr").alias("year"), whole_number("i94mon").alias("month"), F.explode(values).alias("m"))
        .groupBy("m.measure", "m.value", "year", "month").agg(F.count(F.lit(1)).alias("records"))
    )
    refresh_periods(profile.select("measure", "value", "records", "year", "month"), folder, ["year", "month"])


def drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """``measure, year, month, records, null_share, drift`` for every stored month.

    Drift is the largest difference between the shares of values up to any
    number in the month and in all earlier months together; null if either has no values.
    """
    stored = spark.read.schema(_PROFILE).parquet(folder)
    months = stored.groupBy("measure", "year", "month").agg(
        F.sum("records").alias("records"), (F.sum(F.when(F.col("value").isNull(), F.col("records")).otherwise(0)) / F.sum("records")).alias("null_share")
    )
    # Each profile row counts for its own month and, as an earlier one, for all later months.
    periods = months.select(F.col("measure").alias("of"), F.col("year").alias("y"), F.col("month").alias("m"))
    own = (F.col("year") == F.col("y")) & (F.col("month") == F.col("m"))
    earlier = (F.col("year") < F.col("y")) | ((F.col("year") == F.col("y")) & (F.col("month") < F.col("m")))
    counted = stored.where("value is not null").join(periods, (F.col("measure") == F.col("of")) & (own | earlier)).groupBy("measure", "y", "m", "value").agg(
        F.sum(F.when(own, F.col("records")).otherwise(0)).alias("now"), F.sum(F.when(earlier, F.col("records")).otherwise(0)).alias("before")
    )
    of_month = Window.partitionBy("measure", "y", "m")
    up_to = of_month.orderBy("value")

    def share(column: str):
        return F.sum(column).over(up_to) / F.nullif(F.sum(column).over(of_month), F.lit(0))

    drift = counted.select("measure", F.col("y").alias("year"), F.col("m").alias("month"), F.abs(share("now") - share("before")).alias("gap"))
    return months.join(drift.groupBy("measure", "year", "month").agg(F.max("gap").alias("drift")), ["measure", "year", "month"], "left")
