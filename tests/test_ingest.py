"""Ingest of monthly arrival files: declared schema, required columns, file names."""

from __future__ import annotations

import io
import os

import pandas as pd
import pytest

from reference import data_dir
from starmart.sources.arrival_files import read_arrival_parquet, read_arrival_sas, type_arrivals
from starmart.sources.tables import MissingColumnsError


def csv_decoder(content: bytes):
    # Stand-in for the sas7bdat codec: the made-up test files are CSV text.
    yield pd.read_csv(io.BytesIO(content))


def test_files_are_decoded_in_tasks_and_keep_their_names(spark, scratch):
    files = os.path.join(scratch, "landing")
    os.makedirs(files)
    # Made-up arrival records.
    rows = {
        "arr_201604.sas7bdat": "CICID,I94YR,I94MON,I94PORT,ARRDATE,I94ADDR,GENDER\n1,2016,4,AAA,20545,NY,F\n2,2016,4,,,,\n",
        "arr_201605.sas7bdat": "cicid,i94yr,i94mon,i94port,arrdate,i94addr\n3,2016,5,BBB,20575.0,CA\n",
    }
    for name, text in rows.items():
        with open(os.path.join(files, name), "w") as out:
            out.write(text)
    raw = read_arrival_sas(spark, files, decoder=csv_decoder)
    typed = {r.cicid: r for r in type_arrivals(raw).collect()}
    assert set(typed) == {1, 2, 3}
    assert typed[1].source_file == "arr_201604.sas7bdat" and typed[1].gender == "F"
    assert typed[2].i94port is None and typed[2].arrdate is None
    assert typed[3].source_file == "arr_201605.sas7bdat" and typed[3].gender is None
    assert str(typed[1].arrdate) == "2016-04-01"


def test_missing_required_column_fails_the_batch(spark, scratch):
    files = os.path.join(scratch, "landing")
    os.makedirs(files)
    with open(os.path.join(files, "arr_bad.sas7bdat"), "w") as out:
        out.write("cicid,i94yr\n1,2016\n")
    with pytest.raises(Exception, match="lacks required columns"):
        read_arrival_sas(spark, files, decoder=csv_decoder).collect()


def test_parquet_files_without_required_columns_fail(spark, scratch):
    path = os.path.join(scratch, "bad.parquet")
    spark.createDataFrame([(1.0,)], "cicid double").write.parquet(path)
    with pytest.raises(MissingColumnsError):
        read_arrival_parquet(spark, path)


def test_parquet_ingest_keeps_every_row(spark):
    path = os.path.join(data_dir("odd"), "i94_arrivals.parquet")
    raw = spark.read.parquet(path)
    typed = type_arrivals(read_arrival_parquet(spark, path))
    assert typed.count() == raw.count()
    assert dict(typed.dtypes)["dtaddto"] == "date" and dict(typed.dtypes)["cicid"] == "bigint"
