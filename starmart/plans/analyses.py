"""Analyses over the star schema: arrivals against airports, climate and population.

The star has no conformed keys, so the analyses join by name:

- a fact row's city and state come from its port label ``CITY, ST``;
- demographics are matched on ``(upper(trim(city_name)), state_code)``;
- temperatures are matched on ``upper(trim(city))``, leaving out names with
  several locations;
- airports are matched on ``iata_code``, taking the lowest ``airport_id``.

Each side is reduced to one row per join key before it is joined, and the
fact table is aggregated to per-key counts first, so no join sees fact rows.
Geographic matches use the grid join ``within_radius``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import period_index
from starmart.functions.geo import parse_hemisphere_degrees
from starmart.functions.text import label_city, label_state
from starmart.operators.joins import broadcast_if_small, within_radius
from starmart.operators.nearest import nearest_in_groups
from starmart.operators.stats import guarded_corr, least_squares_two, two_way_effect
from starmart.plans.warehouse import RACE_COLUMN_NAMES
from starmart.storage import checkpointed


def _count(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("arrivals"))


def fact_with_label_keys(fact: DataFrame) -> DataFrame:
    """Fact rows whose city label holds ', ', with ``label_city`` and ``label_state``."""
    return fact.where(F.instr("city", ", ") > 0).withColumns(
        {"label_city": label_city("city"), "label_state": label_state("city")}
    )


def _count_by_label(fact: DataFrame, *keys: str) -> DataFrame:
    """Arrivals per ``keys``, among them the ``label_city`` or ``label_state`` of the port label.

    Rows are counted per whole label first, and labels taken apart once per count, not once per arrival. These few
    counts are kept in the shared checkpoint folder: else a join on the parts would look for missing ones in each arrival.
    """
    counted = checkpointed(_count(fact, "city", *[k for k in keys if k not in ("label_city", "label_state")]))
    return fact_with_label_keys(counted).groupBy(*keys).agg(F.sum("arrivals").alias("arrivals"))


def _location_count() -> Column:
    # Distinct (latitude, longitude) pairs; a struct keeps pairs with a null part.
    return F.count_distinct(F.struct("latitude", "longitude"))


def single_location_temperatures(temperature: DataFrame) -> DataFrame:
    """dim_temperature rows named ``name`` = upper(trim(city)), only names with one location."""
    named = temperature.withColumn("name", F.upper(F.trim("city")))
    single = named.groupBy("name").agg(_location_count().alias("_locations")).where(
        F.col("_locations") == 1
    )
    return named.join(single.select("name"), "name", "left_semi")


def city_locations(temperature: DataFrame) -> DataFrame:
    """``(name, latitude, longitude)`` in signed degrees for single-location names."""
    return (
        single_location_temperatures(temperature)
        .select(
            "name",
            parse_hemisphere_degrees("latitude").alias("latitude"),
            parse_hemisphere_degrees("longitude").alias("longitude"),
        )
        .distinct()
    )


def unique_cities(demographics: DataFrame) -> DataFrame:
    """dim_demographics rows keyed ``(city_key, state_code)``; keys with several rows left out."""
    keyed = demographics.withColumn("city_key", F.upper(F.trim("city_name")))
    once = Window.partitionBy("city_key", "state_code")
    return keyed.withColumn("_rows", F.count(F.lit(1)).over(once)).where(F.col("_rows") == 1).drop("_rows")


def diversity(race_columns: list[str] = RACE_COLUMN_NAMES) -> tuple[Column, Column]:
    """``(race_total, diversity)``: 1 minus the sum of squared race shares; nulls as 0."""
    parts = [F.coalesce(F.col(c), F.lit(0)) for c in race_columns]
    total = sum(parts[1:], parts[0])
    squares = sum(((p / total) * (p / total) for p in parts[1:]), (parts[0] / total) * (parts[0] / total))
    return total, F.when(total != 0, 1 - squares)


def lowest_airport_per_code(airport: DataFrame) -> DataFrame:
    """One airport per ``iata_code``: the lowest ``airport_id`` holding it."""
    first = Window.partitionBy("iata_code").orderBy("airport_id")
    return (
        airport.where(F.col("iata_code").isNotNull())
        .withColumn("_pos", F.row_number().over(first))
        .where(F.col("_pos") == 1)
        .drop("_pos")
    )


def temperature_vs_arrivals(fact: DataFrame, temperature: DataFrame) -> DataFrame:
    """Per year, correlation of city-month arrivals with the city's mean temperature for the month."""
    # One pass over the deduplicated fact rows: every year keeps a row (with 0
    # pairs when none of its cities has a single temperature location), so
    # the list of years needs no second dedup of the fact.
    arrivals = (
        _count(fact, "year", "month", "city")
        .withColumn("label_city", label_city("city"))
        .groupBy("year", "month", "label_city")
        .agg(F.sum("arrivals").alias("arrivals"))
    )
    temps = single_location_temperatures(temperature).select(
        F.col("name").alias("label_city"), "month", "average_temperature", F.lit(1).alias("_matched")
    )
    pairs = arrivals.join(temps, ["label_city", "month"], "left")
    return pairs.groupBy("year").agg(
        F.count("_matched").cast("bigint").alias("pairs"),
        guarded_corr("arrivals", "average_temperature").cast("double").alias("correlation"),
    )


def _diverse_cities_by_month(fact: DataFrame, demographics: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The diversity of each city, and the monthly arrivals of each port city."""
    _, div = diversity()
    cities = unique_cities(demographics).select(
        "city_key", "state_code", div.alias("diversity")
    )
    return cities, _count_by_label(fact, "label_city", "label_state", "year", "month")


def diversity_vs_growth(fact: DataFrame, demographics: DataFrame) -> DataFrame:
    """Correlation of each city's racial diversity with the slope of its monthly arrivals."""
    cities, monthly = _diverse_cities_by_month(fact, demographics)
    growth = monthly.groupBy("label_city", "label_state").agg(
        F.regr_slope("arrivals", period_index("year", "month")).alias("growth")
    )
    joined = cities.join(
        growth,
        (cities.city_key == growth.label_city) & (cities.state_code == growth.label_state),
        "inner",
    ).where(F.col("diversity").isNotNull() & F.col("growth").isNotNull())
    return joined.agg(
        F.count(F.lit(1)).alias("cities"),
        guarded_corr("diversity", "growth").cast("double").alias("correlation"),
    )


def diversity_growth_effect(fact: DataFrame, demographics: DataFrame) -> DataFrame:
    """How much faster arrivals grow per unit of a city's diversity, lasting differences and common swings removed.

    Least squares of the logarithm of a city's monthly arrivals on one effect
    per city, one per reporting month, and diversity times time in years. The
    coefficient is null where the data do not determine it.
    """
    cities, monthly = _diverse_cities_by_month(fact, demographics)
    at = (F.col("city_key") == F.col("label_city")) & (F.col("state_code") == F.col("label_state"))
    # Time counts from 2000; another start only shifts the cities' own effects.
    years = F.col("year") - 2000 + F.col("month") / 12
    observed = cities.where(F.col("diversity").isNotNull()).join(monthly, at).select(
        F.struct("city_key", "state_code").alias("city"),
        F.struct("year", "month").alias("period"),
        F.log("arrivals").alias("y"),
        (F.col("diversity") * years).alias("x"),
    )
    observed = checkpointed(observed)
    sizes = observed.agg(
        F.count(F.lit(1)).alias("observations"), F.count_distinct("city").alias("cities"), F.count_distinct("period").alias("months")
    )
    coefficient = two_way_effect(observed, "city", "period", "x", "y")
    return sizes.select(F.lit(coefficient).cast("double").alias("coefficient"), "observations", "cities", "months")


def busiest_airports(fact: DataFrame, airport: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` airports with the most average monthly arrivals at their code."""
    # The fact rows are deduplicated and counted once, per (port, year, month);
    # those counts (ports x months rows) are kept in the shared checkpoint
    # folder, and both the month count and the per-port totals read them.
    monthly = checkpointed(_count(fact, "port", "year", "month"))
    months = monthly.select("year", "month").distinct().agg(F.count(F.lit(1))).scalar()
    per_port = (
        monthly.where(F.col("port").isNotNull())
        .groupBy("port")
        .agg(F.sum("arrivals").alias("arrivals"))
    )
    airports = lowest_airport_per_code(airport).select("airport_id", "name", "iata_code")
    joined = airports.join(per_port, airports.iata_code == per_port.port, "inner")
    scored = joined.select(
        "airport_id", "name", "iata_code", "arrivals",
        (F.col("arrivals") / months).cast("double").alias("avg_monthly_arrivals"),
    )
    order = Window.orderBy(F.desc("avg_monthly_arrivals"), F.asc("airport_id"))
    # Only the k best rows reach the single ordering task: a top-k per
    # partition runs first.
    top = scored.orderBy(F.desc("avg_monthly_arrivals"), F.asc("airport_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.select("rank", "airport_id", "name", "iata_code", "arrivals", "avg_monthly_arrivals")


def arrivals_vs_foreign_born(
    fact: DataFrame,
    airport: DataFrame,
    demographics: DataFrame,
    temperature: DataFrame,
    radius_km: float = 100.0,
) -> DataFrame:
    """Correlation of airport arrivals with the foreign-born population within ``radius_km``."""
    per_port = _count(fact.where(F.col("port").isNotNull()), "port")
    # One row per airport with arrivals (bounded by the port list); kept in the
    # shared checkpoint folder because the radius join and the final left join
    # both read it, and the fact rows should be deduplicated only once.
    airports = checkpointed(
        lowest_airport_per_code(airport)
        .join(per_port, F.col("iata_code") == F.col("port"), "inner")
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("airport_id", "arrivals", F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lon"))
    )
    named = demographics.where(F.col("foreign_born_population").isNotNull()).withColumn(
        "name", F.upper(F.trim("city_name"))
    )
    by_name = Window.partitionBy("name")
    single = (
        named.withColumn("_rows", F.count(F.lit(1)).over(by_name))
        .where(F.col("_rows") == 1)
        .select("name", "foreign_born_population")
    )
    places = single.join(city_locations(temperature), "name", "inner").where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select("name", "foreign_born_population", F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon"))
    near = within_radius(airports, places, radius_km, ("a_lat", "a_lon"), ("c_lat", "c_lon"))
    nearby = near.groupBy("airport_id").agg(F.sum("foreign_born_population").alias("_fb"))
    scored = airports.join(nearby, "airport_id", "left").withColumn(
        "foreign_born_nearby", F.coalesce(F.col("_fb"), F.lit(0))
    )
    return scored.agg(
        F.count(F.lit(1)).alias("airports"),
        guarded_corr("arrivals", "foreign_born_nearby").cast("double").alias("correlation"),
    )


def state_population(demographics: DataFrame) -> DataFrame:
    """Per state: cities and sums of population, foreign-born and race columns.

    Each city_id counts once; city_ids with several rows are left out.
    """
    once = Window.partitionBy("city_id")
    cities = (
        demographics.withColumn("_rows", F.count(F.lit(1)).over(once))
        .where((F.col("_rows") == 1) & F.col("state_code").isNotNull())
    )
    sums = [F.sum(c).cast("bigint").alias(c) for c in ["total_population", "foreign_born_population", *RACE_COLUMN_NAMES]]
    return cities.groupBy("state_code").agg(F.count(F.lit(1)).alias("cities"), *sums)


def state_demographic_summary(demographics: DataFrame) -> DataFrame:
    """Per state: cities, population, foreign-born share and race totals."""
    states = state_population(demographics)
    share = F.when(
        F.col("total_population") != 0,
        F.col("foreign_born_population") / F.col("total_population"),
    ).cast("double")
    return states.select(
        "state_code", "cities", "total_population", "foreign_born_population",
        share.alias("foreign_born_share"), *RACE_COLUMN_NAMES,
    )


def state_arrivals_vs_foreign_born(fact: DataFrame, demographics: DataFrame) -> DataFrame:
    """Per address state: arrivals, population, foreign-born population, arrivals per 1000."""
    arrivals = _count(fact.where(F.col("state_code").isNotNull()), "state_code")
    states = state_population(demographics).select("state_code", "total_population", "foreign_born_population")
    joined = arrivals.join(states, "state_code", "inner")
    per_1000 = F.when(F.col("total_population") != 0, F.col("arrivals") * 1000 / F.col("total_population"))
    return joined.select(
        "state_code", "arrivals", "total_population", "foreign_born_population",
        per_1000.cast("double").alias("arrivals_per_1000"),
    )


def airports_by_state_demographics(airport: DataFrame, demographics: DataFrame) -> DataFrame:
    """Per US state: airports, and the population and foreign-born population of its cities."""
    airports = (
        airport.where((F.col("country_code") == "US") & F.col("state_code").isNotNull())
        .groupBy("state_code")
        .agg(F.count_distinct("airport_id").alias("airports"))
    )
    states = state_population(demographics).select("state_code", "total_population", "foreign_born_population")
    return airports.join(states, "state_code", "inner").select(
        "state_code", "airports", "total_population", "foreign_born_population"
    )


def airport_nearest_climate(airport: DataFrame, temperature: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """Per airport, the nearest temperature location within ``radius_km`` and its distance."""
    places = temperature.select("city", "latitude", "longitude").distinct().select(
        F.col("city").alias("t_city"),
        F.col("latitude").alias("t_lat_text"),
        F.col("longitude").alias("t_lon_text"),
        parse_hemisphere_degrees("latitude").alias("t_lat"),
        parse_hemisphere_degrees("longitude").alias("t_lon"),
    ).where(F.col("t_lat").isNotNull() & F.col("t_lon").isNotNull())
    airports = airport.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "airport_id", F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lon")
    ).distinct()
    near = within_radius(airports, places, radius_km, ("a_lat", "a_lon"), ("t_lat", "t_lon"))
    best = near.groupBy("airport_id").agg(
        F.min(F.struct("distance_km", "t_city", "t_lat_text", "t_lon_text")).alias("_best")
    )
    return best.select(
        "airport_id", F.col("_best.t_city").alias("city"), F.col("_best.distance_km").alias("distance_km")
    )


def airport_climate(airport: DataFrame, temperature: DataFrame, k: int = 3) -> DataFrame:
    """Each airport's monthly temperature: the mean of its ``k`` nearest locations with a value for the month.

    Airports of all countries with valid coordinates take part, and locations
    count at any distance. Also returns the distances of the nearest and the
    farthest location taken.
    """
    places = temperature.select(
        "month",
        "average_temperature",
        F.col("city").alias("t_city"),
        F.col("latitude").alias("t_lat_text"),
        F.col("longitude").alias("t_lon_text"),
        parse_hemisphere_degrees("latitude").alias("t_lat"),
        parse_hemisphere_degrees("longitude").alias("t_lon"),
    ).where(F.col("t_lat").isNotNull() & F.col("t_lon").isNotNull())
    airports = airport.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).select(
        "airport_id", F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lon")
    )
    nearest = nearest_in_groups(
        airports, places, k, "airport_id", "month", ["t_city", "t_lat_text", "t_lon_text"], ("a_lat", "a_lon"), ("t_lat", "t_lon")
    )
    return nearest.groupBy("airport_id", "month").agg(
        F.avg("average_temperature").alias("average_temperature"),
        F.min("distance_km").alias("nearest_km"),
        F.max("distance_km").alias("farthest_km"),
    )


def city_arrivals_vs_population(fact: DataFrame, demographics: DataFrame) -> DataFrame:
    """Arrivals per thousand residents for cities that are the city of their port."""
    cities = unique_cities(demographics)
    arrivals = _count_by_label(fact, "label_city", "label_state")
    joined = cities.join(
        arrivals,
        (cities.city_key == arrivals.label_city) & (cities.state_code == arrivals.label_state),
        "inner",
    )
    per_1000 = F.when(F.col("total_population") != 0, F.col("arrivals") * 1000 / F.col("total_population"))
    return joined.select(
        "city_id", "city_name", "state_code", "arrivals", "total_population",
        per_1000.cast("double").alias("arrivals_per_1000"),
    )


def city_diversity_index(demographics: DataFrame) -> DataFrame:
    """Per dim_demographics row: race total, diversity index and the largest group."""
    total, div = diversity()
    parts = [F.coalesce(F.col(c), F.lit(0)) for c in RACE_COLUMN_NAMES]
    largest = F.greatest(*parts)
    # The first column (in the fixed race order) holding the largest value.
    first_largest = F.coalesce(*[F.when(p == largest, F.lit(name)) for p, name in zip(parts, RACE_COLUMN_NAMES)])
    return demographics.select(
        "city_id", "state_code", total.cast("bigint").alias("race_total"),
        div.cast("double").alias("diversity"),
        F.when(total != 0, first_largest).alias("largest_group"),
    )


def temperature_location_conflicts(temperature: DataFrame) -> DataFrame:
    """City names with several temperature locations, with location and row counts."""
    named = temperature.withColumn("city_name", F.upper(F.trim("city")))
    per_name = named.groupBy("city_name").agg(
        _location_count().alias("locations"), F.count(F.lit(1)).alias("rows")
    )
    return per_name.where(F.col("locations") > 1).select("city_name", "locations", "rows")


def arrival_drivers_regression(fact: DataFrame, temperature: DataFrame, demographics: DataFrame) -> DataFrame:
    """Least-squares fit of city-month arrivals on mean temperature and foreign-born population."""
    arrivals = _count_by_label(fact, "year", "month", "label_city")
    temps = single_location_temperatures(temperature).select(
        F.col("name").alias("label_city"), "month", "average_temperature"
    )
    named = demographics.withColumn("label_city", F.upper(F.trim("city_name")))
    by_name = Window.partitionBy("label_city")
    fb = (
        named.withColumn("_rows", F.count(F.lit(1)).over(by_name))
        .where((F.col("_rows") == 1) & F.col("foreign_born_population").isNotNull())
        .select("label_city", "foreign_born_population")
    )
    obs = arrivals.join(temps, ["label_city", "month"], "inner").join(fb, "label_city", "inner")
    fit = least_squares_two(obs, "arrivals", "average_temperature", "foreign_born_population")
    terms = fit.select(
        F.explode(
            F.array(
                F.struct(F.lit("intercept").alias("term"), F.col("b0").alias("coefficient")),
                F.struct(F.lit("average_temperature").alias("term"), F.col("b1").alias("coefficient")),
                F.struct(F.lit("foreign_born_population").alias("term"), F.col("b2").alias("coefficient")),
            )
        ).alias("t"),
        "observations",
    )
    return terms.select("t.term", F.col("t.coefficient").cast("double").alias("coefficient"),
                        F.col("observations").cast("bigint"))


def conform_fact_keys(fact: DataFrame, airport: DataFrame, demographics: DataFrame) -> DataFrame:
    """Fact rows with the key of their airport and of their port city.

    ``airport_id`` is the lowest airport holding the port code. ``city_id`` is
    the demographics city matching the label's city and state, null when none
    or several distinct ones match. Both lookups hold one row per key before
    the join, so the fact row count never changes.
    """
    return with_star_keys(fact, airport, demographics).select(
        "immigration_number", "city", "state_code", "port", "month", "year", "airport_id", "city_id"
    )


def with_star_keys(rows: DataFrame, airport: DataFrame, demographics: DataFrame) -> DataFrame:
    """``rows`` (with ``port`` and its label ``city``) with ``airport_id`` and ``city_id`` added."""
    airports = airport.where(F.col("iata_code").isNotNull()).groupBy("iata_code").agg(
        F.min("airport_id").alias("airport_id")
    )
    cities = (
        demographics.withColumn("_key", F.upper(F.trim("city_name")))
        .groupBy("_key", F.col("state_code").alias("_state"))
        .agg(F.count_distinct("city_id").alias("_ids"), F.min("city_id").alias("city_id"))
        .where(F.col("_ids") == 1)
        .drop("_ids")
    )
    # One row per port and label: the keys are found for these, and the rows themselves are not shuffled.
    places = rows.select("port", "city").distinct().withColumns({"_lc": label_city("city"), "_ls": label_state("city")})
    with_airport = places.join(airports, places.port == airports.iata_code, "left")
    with_city = with_airport.join(
        cities, (F.col("_lc") == F.col("_key")) & (F.col("_ls") == F.col("_state")), "left"
    )
    keys = broadcast_if_small(checkpointed(
        with_city.select(F.col("port").alias("_port"), F.col("city").alias("_city"), "airport_id", "city_id")
    ))
    at = rows.port.eqNullSafe(keys._port) & rows.city.eqNullSafe(keys._city)
    return rows.join(keys, at, "left").select(*rows.columns, "airport_id", "city_id")


def arrivals_mart(
    fact: DataFrame, airport: DataFrame, demographics: DataFrame, temperature: DataFrame
) -> DataFrame:
    """Arrivals per port and reporting month with airport, city and climate columns beside them.

    Fact rows are counted first, so all lookups join to a table of port-months.
    Every lookup holds one row per key: cities with several demographic rows,
    and city names with several temperature locations or several readings for
    a month, are left out and give null. No port-month is dropped or repeated.
    """
    months = with_star_keys(checkpointed(_count(fact, "year", "month", "port", "city")), airport, demographics)
    airports = airport.groupBy("airport_id").agg(
        F.min(F.struct("name", "latitude", "longitude")).alias("_airport")
    )
    once = F.count(F.lit(1)) == 1
    cities = (
        demographics.withColumn("diversity", diversity()[1].cast("double"))
        .groupBy("city_id")
        .agg(
            once.alias("_once"),
            *[F.first(c).alias(c) for c in ("total_population", "foreign_born_population", "diversity")],
        )
        .where("_once")
        .drop("_once")
    )
    climate = (
        single_location_temperatures(temperature)
        .groupBy("name", "month")
        .agg(once.alias("_once"), F.first("average_temperature").alias("average_temperature"))
        .where("_once")
        .select(F.col("name").alias("_name"), F.col("month").alias("_month"), "average_temperature")
    )
    return (
        months.withColumn("_lc", label_city("city"))
        .join(airports, "airport_id", "left")
        .join(cities, "city_id", "left")
        .join(climate, (F.col("_lc") == F.col("_name")) & (F.col("month") == F.col("_month")), "left")
        .select(
            "year", "month", "port", "city", "arrivals", "airport_id",
            F.col("_airport.name").alias("airport_name"), "_airport.latitude", "_airport.longitude",
            "city_id", "total_population", "foreign_born_population", "diversity", "average_temperature",
        )
    )
