"""The warehouse tables: four dimensions, the fact table and the staging table.

Each builder takes raw DataFrames and returns a DataFrame with the table's
declared schema; nothing here writes. ``build.py`` checks and writes them.

Scale notes. The fact and person tables dedup on narrow projections, so the
shuffle carries only the columns kept, hashed on all of them (a hot port does
not skew it). Port labels come from a fixed line range of the code file, at
most 659 rows, so that lookup is broadcast and the arrival rows never shuffle
for it. The demographics and temperature tables are per city, bounded by the
number of places, not by time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import sas_days_to_date
from starmart.functions.numbers import integer_text_to_long, text_to_double, whole_number
from starmart.functions.text import composite_key, split_coordinates, split_region
from starmart.operators.joins import lookup_enrich
from starmart.operators.keys import surrogate_key
from starmart.operators.relational import pivot_sum
from starmart.sources.labels import MAX_PORT_CODES, port_labels

# Race values of the demographics file and the column each one becomes.
RACE_COLUMNS = {
    "American Indian and Alaska Native": "american_indian_and_alaskan_native_population",
    "Asian": "asian_population",
    "Black or African-American": "black_or_african_american_population",
    "Hispanic or Latino": "hispanic_or_latino_population",
    "White": "white_population",
}
RACE_COLUMN_NAMES = list(RACE_COLUMNS.values())

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DIM_TEMPERATURE_SCHEMA = _schema(
    ("temperature_id", _L), ("city", _S), ("country", _S), ("latitude", _S),
    ("longitude", _S), ("month", _I), ("average_temperature", _D),
)
DIM_DEMOGRAPHICS_SCHEMA = _schema(
    ("city_id", _S), ("city_name", _S), ("state_name", _S), ("state_code", _S),
    ("median_age", _D), ("male_population", _L), ("female_population", _L),
    ("total_population", _L), ("veteran_population", _L), ("foreign_born_population", _L),
    ("average_household_size", _D), *[(c, _L) for c in RACE_COLUMN_NAMES],
)
DIM_AIRPORT_SCHEMA = _schema(
    ("airport_id", _S), ("name", _S), ("city", _S), ("country_code", _S),
    ("state_code", _S), ("iata_code", _S), ("latitude", _D), ("longitude", _D),
)
DIM_IMMIGRANT_SCHEMA = _schema(
    ("immigration_number", _L), ("age", _I), ("visa_type", _I), ("birth_year", _I),
    ("gender", _S),
)
FACT_IMMIGRATION_SCHEMA = _schema(
    ("immigration_number", _L), ("city", _S), ("state_code", _S), ("port", _S),
    ("month", _I), ("year", _I),
)

SCHEMAS = {
    "dim_temperature": DIM_TEMPERATURE_SCHEMA,
    "dim_demographics": DIM_DEMOGRAPHICS_SCHEMA,
    "dim_airport": DIM_AIRPORT_SCHEMA,
    "dim_immigrant": DIM_IMMIGRANT_SCHEMA,
    "fact_immigration": FACT_IMMIGRATION_SCHEMA,
}
# Declared key of each table.
KEYS = {
    "dim_temperature": "temperature_id",
    "dim_demographics": "city_id",
    "dim_airport": "airport_id",
    "dim_immigrant": "immigration_number",
    "fact_immigration": "immigration_number",
}
# Columns that must never be null; lookup and pivot columns may be.
NOT_NULL_COLUMNS = {
    "dim_temperature": ["temperature_id", "city", "month"],
    "dim_demographics": ["city_id"],
    "dim_airport": ["airport_id"],
    "dim_immigrant": ["immigration_number"],
    "fact_immigration": ["immigration_number", "year", "month"],
}
# Folder layout of the written tables.
PARTITIONS = {
    "dim_temperature": ["country", "city"],
    "dim_demographics": ["state_name", "city_name"],
}


def port_lookup(label_lines: DataFrame) -> DataFrame:
    """Port code to label from the port section of the code file."""
    return port_labels(label_lines).select("code", "label")


def add_port_city(df: DataFrame, port_column: str, ports: DataFrame, alias: str = "city") -> DataFrame:
    """Add the port label of ``port_column`` as ``alias``; every row is kept."""
    return lookup_enrich(df, port_column, ports, "code", "label", alias, max_lookup_rows=MAX_PORT_CODES)


def dim_temperature(
    temperatures: DataFrame, since: str = "1990-01-01", country: str = "United States"
) -> DataFrame:
    """Mean reading per location and calendar month since ``since``, one country.

    A reading counts when it parses as a number and its date parses. Equal
    readings of one year and month count once (after the cast, so ``1.0`` and
    ``1.00`` are equal); equal readings of different years each count. Rows
    are numbered from 1 by country, city, latitude, longitude, month.
    """
    value = text_to_double("AverageTemperature")
    readings = temperatures.select(
        F.col("dt").try_cast("date").alias("day"),
        value.alias("reading"),
        F.col("City").alias("city"),
        F.col("Country").alias("country"),
        F.col("Latitude").alias("latitude"),
        F.col("Longitude").alias("longitude"),
    ).where(
        F.col("reading").isNotNull()
        & (F.col("day") >= F.lit(since).cast("date"))
        & (F.col("country") == F.lit(country))
    )
    counted = readings.select(
        F.year("day").alias("year"), F.month("day").alias("month"),
        "reading", "city", "country", "latitude", "longitude",
    ).distinct()
    means = counted.groupBy("city", "country", "latitude", "longitude", "month").agg(
        F.avg("reading").alias("average_temperature")
    )
    keyed = surrogate_key(means, "temperature_id", ["country", "city", "latitude", "longitude", "month"])
    return keyed.select(*DIM_TEMPERATURE_SCHEMA.fieldNames())


def dim_demographics(demographics: DataFrame, races: dict[str, str] | None = None) -> DataFrame:
    """One wide row per city: attributes joined to the race sums.

    Numbers are cast first (integers only from integer text). Attributes are
    deduplicated on all their columns; race counts are deduplicated and then
    summed per city and race, and pivoted on a fixed race list, so the schema
    never depends on the data. City and state are joined by ``_``. Cities whose
    rows disagree on an attribute give several rows, which the key check
    reports.
    """
    mapping = races or RACE_COLUMNS
    attrs = demographics.select(
        F.col("city").alias("city_name"),
        F.col("state").alias("state_name"),
        text_to_double("median_age").alias("median_age"),
        integer_text_to_long("male_population").alias("male_population"),
        integer_text_to_long("female_population").alias("female_population"),
        integer_text_to_long("total_population").alias("total_population"),
        integer_text_to_long("number_of_veterans").alias("veteran_population"),
        integer_text_to_long("foreign_born").alias("foreign_born_population"),
        text_to_double("average_household_size").alias("average_household_size"),
        F.col("state_code").alias("attr_state_code"),
    ).distinct()
    attrs = attrs.withColumn("city_id", composite_key("city_name", "state_name")).drop(
        "city_name", "state_name", "attr_state_code"
    )
    race_rows = demographics.select(
        F.col("city").alias("city_name"),
        F.col("state").alias("state_name"),
        "state_code",
        "race",
        integer_text_to_long("count").alias("count"),
    ).distinct()
    wide = pivot_sum(
        race_rows, ["city_name", "state_name", "state_code"], "race", "count",
        values=list(mapping), names=mapping,
    ).withColumn("city_id", composite_key("city_name", "state_name"))
    joined = attrs.where(F.col("city_id").isNotNull()).join(
        wide.where(F.col("city_id").isNotNull()), "city_id", "inner"
    )
    return joined.select(*DIM_DEMOGRAPHICS_SCHEMA.fieldNames())


def dim_airport(airports: DataFrame, ports: DataFrame, latitude_first: bool = True) -> DataFrame:
    """Airports of every country with split coordinates, split region and port label.

    ``coordinates`` splits at ', ' into latitude and longitude (swap the order
    with ``latitude_first=False``); ``iso_region`` splits at '-' into country
    and state code. A missing or non-numeric piece is null.
    """
    lat, lon = split_coordinates("coordinates", latitude_first)
    country, state = split_region("iso_region")
    shaped = airports.select(
        F.col("ident").alias("airport_id"),
        "name",
        country.alias("country_code"),
        state.alias("state_code"),
        "iata_code",
        lat.alias("latitude"),
        lon.alias("longitude"),
    )
    labelled = add_port_city(shaped, "iata_code", ports)
    return labelled.select(*DIM_AIRPORT_SCHEMA.fieldNames()).distinct()


def stage_immigration(arrivals: DataFrame, ports: DataFrame) -> DataFrame:
    """Every raw arrival row with ``arrival_date`` and port label ``city`` added."""
    dated = arrivals.withColumn("arrival_date", sas_days_to_date("arrdate"))
    return add_port_city(dated, "i94port", ports)


def person_attributes() -> list[Column]:
    """The columns of the person dimension, from raw arrival columns."""
    return [
        whole_number("cicid", "bigint").alias("immigration_number"),
        whole_number("i94bir").alias("age"),
        whole_number("i94visa").alias("visa_type"),
        whole_number("biryear").alias("birth_year"),
        F.col("gender"),
    ]


def dim_immigrant(arrivals: DataFrame) -> DataFrame:
    """Five person attributes per arrival record, deduplicated; codes stay codes."""
    return arrivals.select(*person_attributes()).distinct()


def fact_keys(arrivals: DataFrame) -> DataFrame:
    """The columns of the fact table but the port label, from raw arrival columns."""
    return arrivals.select(
        whole_number("cicid", "bigint").alias("immigration_number"),
        F.col("i94addr").alias("state_code"),
        F.col("i94port").alias("port"),
        whole_number("i94mon").alias("month"),
        whole_number("i94yr").alias("year"),
    )


def fact_rows(arrivals: DataFrame, ports: DataFrame) -> DataFrame:
    """The fact row of each arrival record, repeats included."""
    return add_port_city(fact_keys(arrivals), "port", ports).select(*FACT_IMMIGRATION_SCHEMA.fieldNames())


def fact_immigration(arrivals: DataFrame, ports: DataFrame) -> DataFrame:
    """One row per distinct (record, port label, state, port, month, year).

    The label is a function of the port, so the dedup runs on the five narrow
    raw columns first and the (broadcast) label lookup runs on the deduplicated
    rows. Month and year are the reporting fields.
    """
    return add_port_city(fact_keys(arrivals).distinct(), "port", ports).select(*FACT_IMMIGRATION_SCHEMA.fieldNames())


def build_tables(inputs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All five warehouse tables from the raw inputs, sharing one port lookup."""
    ports = port_lookup(inputs["label_lines"])
    return {
        "dim_demographics": dim_demographics(inputs["city_demographics"]),
        "dim_immigrant": dim_immigrant(inputs["i94_arrivals"]),
        "fact_immigration": fact_immigration(inputs["i94_arrivals"], ports),
        "dim_airport": dim_airport(inputs["airport_codes"], ports),
        "dim_temperature": dim_temperature(inputs["city_temperatures"]),
    }


__all__ = [
    "DIM_AIRPORT_SCHEMA",
    "DIM_DEMOGRAPHICS_SCHEMA",
    "DIM_IMMIGRANT_SCHEMA",
    "DIM_TEMPERATURE_SCHEMA",
    "FACT_IMMIGRATION_SCHEMA",
    "KEYS",
    "NOT_NULL_COLUMNS",
    "PARTITIONS",
    "RACE_COLUMNS",
    "SCHEMAS",
    "add_port_city",
    "build_tables",
    "dim_airport",
    "dim_demographics",
    "dim_immigrant",
    "dim_temperature",
    "fact_immigration",
    "fact_keys",
    "fact_rows",
    "person_attributes",
    "port_lookup",
    "stage_immigration",
]
