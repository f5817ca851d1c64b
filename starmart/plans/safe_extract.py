"""An extract of arrivals for many users in which no row stands for few persons.

Records are published in as much detail as their number allows: those that
share all shown values with enough others go first; the rest are shown with
less detail, step by step, and those that stay rare to the end are withheld.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numbers import whole_number
from starmart.operators.relational import union_all
from starmart.storage import checkpointed

_SHOWN = ["year", "country_code", "state_code", "gender", "birth_year"]
#: Columns that each level hides. From level 3 on, years of birth are shown by decade.
HIDDEN = [[], ["state_code"], ["state_code"], ["state_code", "country_code"], _SHOWN[1:]]
DECADES_FROM = 3


class ExposedRecordsError(ValueError):
    """A published row stands for fewer records than allowed."""


def safe_extract(records: DataFrame, least: int = 10) -> DataFrame:
    """``level``, the shown values and ``records``, their number, which is ``least`` or more in every row.

    ``records`` are raw arrival rows, each counted once. Hidden values are
    null; nulls equal each other. The rows are counted by all shown values first,
    so the levels work on these counts, however many records there are.
    """
    left = records.select(
        whole_number("i94yr").alias("year"), whole_number("i94cit").alias("country_code"), F.col("i94addr").alias("state_code"),
        "gender", whole_number("biryear").alias("birth_year"),
    ).groupBy(*_SHOWN).agg(F.count(F.lit(1)).alias("records"))
    published = []
    for level, hidden in enumerate(HIDDEN, 1):
        for column in hidden:
            left = left.withColumn(column, F.lit(None).cast(left.schema[column].dataType))
        if level >= DECADES_FROM:
            left = left.withColumn("birth_year", (F.floor(F.col("birth_year") / 10) * 10).cast("int"))
        alike = checkpointed(left.withColumn("_all", F.sum("records").over(Window.partitionBy(*_SHOWN))))
        enough = alike.where(F.col("_all") >= least)
        published.append(enough.groupBy(*_SHOWN).agg(F.sum("records").alias("records")).select(F.lit(level).alias("level"), *_SHOWN, "records"))
        left = alike.where(F.col("_all") < least).drop("_all")
    return union_all(published)


def require_safe(extract: DataFrame, least: int = 10) -> None:
    """Fail if a row of ``extract`` stands for fewer than ``least`` records."""
    exposed = extract.where(F.col("records") < least).first()
    if exposed is not None:
        raise ExposedRecordsError(f"{exposed.asDict()} stands for fewer than {least} records")
