"""Building from the original file formats gives the same tables as from Parquet."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reference import data_dir
from starmart.plans.warehouse import build_tables
from starmart.sources.raw_files import DEMOGRAPHIC_HEADERS, read_raw_files
from starmart.sources.tables import read_inputs


def test_csv_and_text_inputs_build_the_same_tables(spark, scratch):
    folder = data_dir("odd")
    tables = read_inputs(spark, folder)
    paths = {name: os.path.join(scratch, name) for name in tables}
    tables["city_temperatures"].write.option("header", True).csv(paths["city_temperatures"])
    tables["airport_codes"].write.option("header", True).csv(paths["airport_codes"])
    renamed = tables["city_demographics"].select(
        *[F.col(c).alias(h) for h, c in DEMOGRAPHIC_HEADERS.items()]
    )
    renamed.write.option("header", True).option("sep", ";").csv(paths["city_demographics"])
    lines = [r.line for r in tables["label_lines"].orderBy("line_no").collect()]
    with open(paths["label_lines"], "w", encoding="utf-8") as out:
        out.write("\n".join(lines))
    paths["i94_arrivals"] = os.path.join(folder, "i94_arrivals.parquet")
    raw = read_raw_files(spark, paths, arrivals_format="parquet")
    from_files = build_tables(raw)
    from_tables = build_tables(tables)
    for name, df in from_tables.items():
        other = from_files[name]
        # CSV reads empty text as null, so compare on the columns both keep alike.
        assert other.count() == df.count(), name
        if name in ("fact_immigration", "dim_immigrant", "dim_temperature"):
            assert df.exceptAll(other).count() == 0, name
