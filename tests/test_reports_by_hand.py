"""Reports on a few made-up rows, against results worked out by hand from what each report promises."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from starmart.plans import jobs
from starmart.sources.tables import AIRPORT_COLUMNS, ARRIVAL_SCHEMA, DEMOGRAPHIC_COLUMNS, TEMPERATURE_COLUMNS

LABELS = {
    10: "  value cntry_l", 11: "  100 = 'NORLAND'", 12: "  200 = 'SUDLAND'", 302: "  value $port_l", 303: "'AAA' = 'ALPHA, NY  '",
    304: "'BBB' = 'BETA, CA'", 305: "'CCC' = 'GAMMA CITY'", 965: "  value mode_l", 966: "  1 = 'Air'", 967: "  2 = 'Sea'",
    972: "  value addr_l", 973: "'NY' = 'NEW YORK'", 974: "'CA' = 'CALIFORNIA'", 1028: "  value visa_l", 1029: "  1 = 'Business'",
    1030: "  2 = 'Pleasure' ;",
}

FIELDS = "cicid i94yr i94mon i94port i94addr i94cit i94mode i94visa i94bir biryear gender airline arrdate depdate source_file".split()
# Day 20454 is 2016-01-01. The first record is delivered twice; number 3 stands on two different records.
ARRIVALS = [
    (1, 2016, 1, "AAA", "NY", 100, 1, 1, 30, 1986, "F", "XX", 20454, 20464, "jan"),
    (1, 2016, 1, "AAA", "NY", 100, 1, 1, 30, 1986, "F", "XX", 20454, 20464, "jan"),
    (2, 2016, 1, "AAA", "CA", 100, 1, 2, 45, 1961, "M", "YY", 20460, 20458, "jan"),
    (3, 2016, 1, "BBB", "NY", 200, 2, 2, None, None, None, "YY", 20400, None, "jan"),
    (3, 2016, 2, "BBB", "NY", 200, 2, 2, 9, 2007, "f", "YY", 20490, 20500, "feb"),
    (5, 2016, 2, None, None, None, None, None, 30, 1986, "F", None, None, None, "feb"),
    (None, 2016, 2, "ZZZ", "XX", 100, 9, 3, 10, 2005, "M", "YY", 20500, 20503.9, "feb"),
    (8, 2016, 2, "CCC", "CA", 200, 2, 1, 30, 1986, "M", "YY", 20489, 20489, "feb"),
    (7, 2015, 1, "AAA", "NY", 200, 1, 1, 60, 1955, "F", "XX", 20089, 20099, "old"),
]
AIRPORTS = [
    dict(ident="K1", name="Second", iata_code="AAA", iso_region="US-NY", coordinates="60.0, -70.0"),
    dict(ident="K0", name="First", iata_code="AAA", iso_region="US-NY", coordinates="40.0, -70.0"),
    dict(ident="K2", name="Beta", iata_code="BBB", iso_region="US-CA", coordinates="10.0, -70.0"),
    dict(ident="K3", name="No code"),
    dict(ident="K4", name="Abroad", iata_code="QQQ", iso_region="CA-ON"),
]
# Two cities differ only in case, so a label that names one of them is ambiguous.
CITIES = [
    dict(city="Alpha", state="New York", state_code="NY", total_population="1000", foreign_born="200", race=race, count=n)
    for race, n in [("White", "600"), ("Asian", "200"), ("Hispanic or Latino", "200")]
] + [
    dict(city="Beta", state="California", state_code="CA", total_population="500", race="White", count="300"),
    dict(city="BETA", state="California", state_code="CA", total_population="100", foreign_born="10", race="White", count="100"),
]
READINGS = [
    dict(dt="2000-01-01", AverageTemperature="5", City=city, Country="United States", Latitude=latitude, Longitude="70.00W")
    for city, latitude in [("Alpha", "40.00N"), ("Beta", "10.50N"), ("Beta", "11.00N")]
]

THIRD = 1 / 3
EXPECTED = {
    "age_birth_year_mismatches": [(2, 2016, 45, 1961)],
    "age_distribution_by_visa": [
        (1, 30, 2, 2 * THIRD), (1, 60, 1, THIRD), (2, 40, 1, THIRD), (2, None, 1, THIRD), (2, 0, 1, THIRD), (3, 10, 1, 1.0), (None, 30, 1, 1.0)
    ],
    "airline_share_by_port": [
        ("AAA", 2016, "XX", 1, 0.5), ("AAA", 2016, "YY", 1, 0.5), ("BBB", 2016, "YY", 2, 1.0), (None, 2016, None, 1, 1.0),
        ("ZZZ", 2016, "YY", 1, 1.0), ("CCC", 2016, "YY", 1, 1.0), ("AAA", 2015, "XX", 1, 1.0),
    ],
    "airport_nearest_climate": [("K0", "Alpha", 0.0), ("K2", "Beta", 55.597463)],
    "airports_by_state_demographics": [("NY", 2, 1000, 200), ("CA", 1, 600, 10)],
    "arrivals_by_citizenship_country": [
        (2016, 100, "NORLAND", 3), (2016, 200, "SUDLAND", 3), (2016, None, None, 1), (2015, 200, "SUDLAND", 1)
    ],
    "arrivals_by_destination_city": [
        ("ALPHA, NY", 2016, 2, 1), ("BETA, CA", 2016, 2, 1), ("GAMMA CITY", 2016, 1, 3), ("ALPHA, NY", 2015, 1, 1)
    ],
    "arrivals_by_mode": [(2016, 1, "Air", 2), (2016, 2, "Sea", 3), (2016, None, None, 1), (2016, 9, None, 1), (2015, 1, "Air", 1)],
    "arrivals_by_port_month": [
        ("AAA", 2016, 1, "ALPHA, NY", 2), ("BBB", 2016, 1, "BETA, CA", 1), ("BBB", 2016, 2, "BETA, CA", 1), (None, 2016, 2, None, 1),
        ("ZZZ", 2016, 2, None, 1), ("CCC", 2016, 2, "GAMMA CITY", 1), ("AAA", 2015, 1, "ALPHA, NY", 1),
    ],
    "arrivals_by_state_month": [
        ("NY", "NEW YORK", 2016, 1, 2), ("CA", "CALIFORNIA", 2016, 1, 1), ("NY", "NEW YORK", 2016, 2, 1), (None, None, 2016, 2, 1),
        ("XX", None, 2016, 2, 1), ("CA", "CALIFORNIA", 2016, 2, 1), ("NY", "NEW YORK", 2015, 1, 1),
    ],
    "arrivals_by_visa_category_year": [
        (2016, 1, "Business", 2), (2016, 2, "Pleasure", 3), (2016, 3, None, 1), (2016, None, None, 1), (2015, 1, "Business", 1)
    ],
    "arrivals_rollup_dashboard": [
        (0, 2016, 1, "AAA", 2), (0, 2016, 1, "BBB", 1), (0, 2016, 2, "BBB", 1), (0, 2016, 2, None, 1), (0, 2016, 2, "ZZZ", 1),
        (0, 2016, 2, "CCC", 1), (0, 2015, 1, "AAA", 1), (1, 2016, 1, None, 3), (1, 2016, 2, None, 4), (1, 2015, 1, None, 1),
        (2, 2016, None, None, 7), (2, 2015, None, None, 1), (3, None, None, None, 8),
    ],
    "arrivals_vs_foreign_born": [(2, 1.0)],
    "average_stay_by_country": [(100, 2, 6.5, 10), (200, 3, 20 / 3, 10)],
    "busiest_airports": [(1, "K0", "First", "AAA", 3, 1.0), (2, "K2", "Beta", "BBB", 2, 2 * THIRD)],
    "check_referential_integrity": [
        ("fact_immigration", "port", 1, 1, False), ("fact_immigration", "state_code", 1, 1, False), ("dim_airport", "iata_code", 1, 1, False)
    ],
    "city_arrivals_vs_population": [("Alpha_New York", "Alpha", "NY", 3, 1000, 3.0)],
    "city_diversity_index": [
        ("Alpha_New York", "NY", 1000, 0.56, "white_population"), ("Beta_California", "CA", 300, 0.0, "white_population"),
        ("BETA_California", "CA", 100, 0.0, "white_population"),
    ],
    "conform_fact_keys": [
        (1, "ALPHA, NY", "NY", "AAA", 1, 2016, "K0", "Alpha_New York"), (2, "ALPHA, NY", "CA", "AAA", 1, 2016, "K0", "Alpha_New York"),
        (7, "ALPHA, NY", "NY", "AAA", 1, 2015, "K0", "Alpha_New York"), (3, "BETA, CA", "NY", "BBB", 1, 2016, "K2", None),
        (3, "BETA, CA", "NY", "BBB", 2, 2016, "K2", None), (5, None, None, None, 2, 2016, None, None),
        (None, None, "XX", "ZZZ", 2, 2016, None, None), (8, "GAMMA CITY", "CA", "CCC", 2, 2016, None, None),
    ],
    "daily_arrivals_by_port": [
        (date(2016, 1, 1), "AAA", 1), (date(2016, 1, 7), "AAA", 1), (date(2015, 11, 8), "BBB", 1), (date(2016, 2, 6), "BBB", 1),
        (date(2016, 2, 16), "ZZZ", 0), (date(2016, 2, 5), "CCC", 1), (date(2015, 1, 1), "AAA", 1),
    ],
    "dim_port": [
        ("AAA", "ALPHA, NY", "ALPHA", "NY", "us"), ("BBB", "BETA, CA", "BETA", "CA", "us"), ("CCC", "GAMMA CITY", None, None, "unknown")
    ],
    "diversity_vs_growth": [(1, None)],
    "duplicate_record_ids": [(3, 2, 2)],
    "gender_mix_by_port": [
        ("AAA", 3, 2, 1, 0, 2 * THIRD), ("BBB", 2, 0, 0, 2, None), (None, 1, 1, 0, 0, 1.0), ("ZZZ", 1, 0, 1, 0, 0.0), ("CCC", 1, 0, 1, 0, 0.0)
    ],
    "late_arrival_report": [("jan", 4, 1, 0, 0.25), ("feb", 4, 0, 1, 0.0), ("old", 1, 0, 0, 0.0)],
    "port_monthly_running_total": [
        ("AAA", 2016, 1, 2, 2), ("BBB", 2016, 1, 1, 1), ("BBB", 2016, 2, 1, 2), ("ZZZ", 2016, 2, 1, 1), ("CCC", 2016, 2, 1, 1), ("AAA", 2015, 1, 1, 1)
    ],
    "port_rank_by_month": [
        (2016, 1, "AAA", 2, 1, 2 * THIRD), (2016, 1, "BBB", 1, 2, THIRD), (2016, 2, "BBB", 1, 1, THIRD), (2016, 2, "ZZZ", 1, 1, THIRD),
        (2016, 2, "CCC", 1, 1, THIRD), (2015, 1, "AAA", 1, 1, 1.0),
    ],
    "port_to_state_flows": [
        (2016, "AAA", "NY", 1, 0.5), (2016, "AAA", "CA", 1, 0.5), (2016, "BBB", "NY", 2, 1.0), (2016, None, None, 1, 1.0),
        (2016, "ZZZ", "XX", 1, 1.0), (2016, "CCC", "CA", 1, 1.0), (2015, "AAA", "NY", 1, 1.0),
    ],
    "port_yoy_growth": [
        ("AAA", 2015, 1, None, None), ("AAA", 2016, 2, 1, 1.0), ("BBB", 2016, 2, None, None), ("ZZZ", 2016, 1, None, None), ("CCC", 2016, 1, None, None)
    ],
    "quarantine_arrivals": [(None, 2016.0, 2.0, "ZZZ", "feb", "missing_id")],
    "reconcile_fact_to_raw": [(2016, 1, 4, 3, 3, 1), (2016, 2, 4, 4, 4, 0), (2015, 1, 1, 1, 1, 0)],
    "seasonal_arrival_index": [
        ("AAA", 1, 1.5, 1.0), ("BBB", 1, 1.0, 1.0), ("BBB", 2, 1.0, 1.0), ("ZZZ", 2, 1.0, 1.0), ("CCC", 2, 1.0, 1.0)
    ],
    "state_arrivals_vs_foreign_born": [("NY", 4, 1000, 200, 4.0), ("CA", 2, 600, 10, 10 * THIRD)],
    "state_demographic_summary": [
        ("NY", 1, 1000, 200, 0.2, None, 200, None, 200, 600), ("CA", 2, 600, 10, 1 / 60, None, None, None, None, 400)
    ],
    "temperature_location_conflicts": [("BETA", 2, 2)],
    "temperature_vs_arrivals": [(2016, 1, None), (2015, 1, None)],
    "top_origin_countries_per_port": [
        ("AAA", 1, 100, 2, 2 * THIRD), ("AAA", 2, 200, 1, THIRD), ("BBB", 1, 200, 2, 1.0), ("ZZZ", 1, 100, 1, 1.0), ("CCC", 1, 200, 1, 1.0)
    ],
    "top_ports_per_state": [("NY", 1, "AAA", 2), ("NY", 2, "BBB", 2), ("CA", 1, "AAA", 1), ("CA", 2, "CCC", 1), ("XX", 1, "ZZZ", 1)],
    "unknown_port_codes": [("ZZZ", 1, 2016, 2016)],
    "unmatched_airport_codes": [("airport_only", "QQQ", 1), ("port_only", "CCC", 0)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")

    def texts(name, rows, columns):
        save(name, [tuple(row.get(c) for c in columns) for row in rows], ", ".join(f"`{c}` string" for c in columns))

    arrivals = [dict(zip(FIELDS, (float(v) if isinstance(v, int) else v for v in row), strict=True)) for row in ARRIVALS]
    save("i94_arrivals", [tuple(row.get(c) for c in ARRIVAL_SCHEMA.fieldNames()) for row in arrivals], ARRIVAL_SCHEMA)
    save("label_lines", list(LABELS.items()), "line_no bigint, line string")
    texts("airport_codes", AIRPORTS, AIRPORT_COLUMNS)
    texts("city_demographics", CITIES, DEMOGRAPHIC_COLUMNS)
    texts("city_temperatures", READINGS, TEMPERATURE_COLUMNS)
    return path


def _rounded(rows):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report_gives_the_rows_worked_out_by_hand(spark, folder, name):
    assert _rounded(getattr(jobs, name)(spark, folder).collect()) == _rounded(EXPECTED[name])
