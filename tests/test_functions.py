"""Column expressions on small hand-made rows, including nulls and bad text."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from starmart.functions import (
    composite_key,
    haversine_km,
    integer_text_to_long,
    label_city,
    label_state,
    parse_date_text,
    parse_hemisphere_degrees,
    replace_spaces,
    sas_days_to_date,
    split_piece,
    whole_number,
)


def one_column(spark, values, type_name):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_sas_days_truncate_toward_zero(spark):
    df = one_column(spark, [0.0, 20545.0, 20545.9, -1.5, None], "double")
    got = [r[0] for r in df.select(sas_days_to_date("v")).collect()]
    assert got == [
        datetime.date(1960, 1, 1),
        datetime.date(2016, 4, 1),
        datetime.date(2016, 4, 1),
        datetime.date(1959, 12, 31),
        None,
    ]


def test_split_coordinates_missing_pieces_are_null(spark):
    df = one_column(spark, ["40.5, -73.25", "40.5", None, "x, 1"], "string")
    rows = df.select(
        split_piece("v", ", ", 0).try_cast("double"), split_piece("v", ", ", 1).try_cast("double")
    ).collect()
    assert [tuple(r) for r in rows] == [(40.5, -73.25), (40.5, None), (None, None), (None, 1.0)]


def test_split_region_ignores_later_pieces(spark):
    df = one_column(spark, ["US-NY", "ZZ-U-A", "US"], "string")
    rows = df.select(split_piece("v", "-", 0), split_piece("v", "-", 1)).collect()
    assert [tuple(r) for r in rows] == [("US", "NY"), ("ZZ", "U"), ("US", None)]


def test_integer_text(spark):
    df = one_column(spark, ["x", "12.7", " 12 ", "-3", "n/a", None, "99999999999999999999"], "string")
    got = [r[0] for r in df.select(integer_text_to_long("v")).collect()]
    assert got == [None, None, 12, -3, None, None, None]


def test_whole_number_truncates(spark):
    df = one_column(spark, [2016.0, 5.9, -5.9, None], "double")
    assert [r[0] for r in df.select(whole_number("v")).collect()] == [2016, 5, -5, None]


def test_composite_key_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None), (None, "b")], "x string, y string")
    assert [r[0] for r in df.select(composite_key("x", "y")).collect()] == ["a_b", None, None]


def test_replace_spaces_keeps_case_and_hyphens(spark):
    df = one_column(spark, ["Black or African-American"], "string")
    assert df.select(replace_spaces("v")).first()[0] == "Black_or_African-American"


def test_label_city_and_state_split_at_last_comma(spark):
    df = one_column(spark, ["NEW YORK, NY", "a, b, c", "NO CODE ASSIGNED (ZZZ)", None, " x , Y "], "string")
    rows = df.select(label_city("v"), label_state("v")).collect()
    assert [tuple(r) for r in rows] == [
        ("NEW YORK", "NY"), ("A, B", "c"), (None, None), (None, None), ("X", "Y"),
    ]


def test_hemisphere_degrees(spark):
    df = one_column(spark, ["32.95N", "100.53W", "10.00S", "5E", "junk", None], "string")
    got = [r[0] for r in df.select(parse_hemisphere_degrees("v")).collect()]
    assert got == [32.95, -100.53, -10.0, 5.0, None, None]


def test_haversine_known_distance(spark):
    # One degree of latitude on the mean sphere.
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 0.0)], "a double, b double, c double, d double")
    got = df.select(haversine_km("a", "b", "c", "d")).first()[0]
    assert math.isclose(got, 6371.0 * math.pi / 180, rel_tol=1e-12)


def test_text_dates_reject_non_dates(spark):
    df = one_column(spark, ["20120113", "D/S", "20120230", None], "string")
    got = [r[0] for r in df.select(parse_date_text("v", "yyyyMMdd")).collect()]
    assert got == [datetime.date(2012, 1, 13), None, None, None]


@pytest.mark.parametrize("bad", ["", "abc"])
def test_bad_number_text_is_null_not_error(spark, bad):
    df = one_column(spark, [bad], "string")
    assert df.select(F.col("v").try_cast("double")).first()[0] is None


def test_split_coordinates_in_either_token_order(spark):
    from starmart.functions import split_coordinates

    df = one_column(spark, ["-73.25, 40.5", "1.0", None], "string")
    lat, lon = split_coordinates("v", latitude_first=False)
    assert [tuple(r) for r in df.select(lat, lon).collect()] == [(40.5, -73.25), (None, 1.0), (None, None)]
    lat, lon = split_coordinates("v")
    assert [tuple(r) for r in df.select(lat, lon).collect()] == [(-73.25, 40.5), (1.0, None), (None, None)]
