"""Jobs: each reads the raw tables of an input folder and returns its result.

Every function here takes ``(spark, folder)``, where ``folder`` holds one
Parquet dataset per raw table (``i94_arrivals``, ``label_lines``,
``airport_codes``, ``city_demographics``, ``city_temperatures``). Jobs that
write keep their output below the shared folder of ``spark.checkpoint.dir``,
in a subfolder named for the job and its input folder, and return what they
wrote as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart import storage
from starmart.operators.sinks import sink_parquet, sink_sql_table
from starmart.plans import analyses, arrival_reports, build, checks, drift, port_reports, safe_extract, warehouse
from starmart.sources import labels
from starmart.sources.arrival_files import ingest_arrival_files as _ingest
from starmart.sources.tables import (
    AIRPORTS,
    ARRIVALS,
    DEMOGRAPHICS,
    LABEL_LINES,
    RAW_TABLES,
    TEMPERATURES,
    read_inputs,
    read_table,
    table_path,
)
from starmart.streaming import jobs as streams


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _ports(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.port_lookup(_t(spark, folder, LABEL_LINES))


def _lists(spark: SparkSession, folder: str) -> DataFrame:
    return labels.decode_label_lists(_t(spark, folder, LABEL_LINES))


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.fact_immigration(_t(spark, folder, ARRIVALS), _ports(spark, folder))


def stored_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table, deduplicated once per input file and kept in the shared folder.

    The reports over the fact table read it from there, so its dedup shuffle
    runs once for all of them.
    """
    ports = _ports(spark, folder)
    return storage.stored_distinct(
        _t(spark, folder, ARRIVALS),
        table_path(folder, ARRIVALS),
        lambda arrivals: warehouse.fact_rows(arrivals, ports),
        "fact",
        within=["year", "month"],
        others=[table_path(folder, LABEL_LINES)],
        version=build.BUILD_VERSION,
    )


def distinct_records(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct whole arrival rows, stored once per input in the shared folder."""
    return arrival_reports.stored_records(_t(spark, folder, ARRIVALS), table_path(folder, ARRIVALS))


def _dim_airport(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.dim_airport(_t(spark, folder, AIRPORTS), _ports(spark, folder))


def _dim_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.dim_demographics(_t(spark, folder, DEMOGRAPHICS))


def _dim_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.dim_temperature(_t(spark, folder, TEMPERATURES))


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return warehouse.build_tables(read_inputs(spark, folder))


def _report_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five tables for the check reports, the fact table read from its stored copy."""
    tables = _tables(spark, folder)
    tables["fact_immigration"] = stored_fact(spark, folder)
    return tables


def _out(spark: SparkSession, job: str, *inputs: str) -> str:
    return storage.job_folder(spark, job, *inputs)


def _kept_out(spark: SparkSession, job: str, folder: str) -> str:
    """A job's folder that stays the same while arrival files are only added."""
    return storage.progress_folder(spark, _out(spark, job, folder), table_path(folder, ARRIVALS))


# Lookups from the code-description file.

def port_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Port code to label from the port section of the code file."""
    return labels.port_labels(_t(spark, folder, LABEL_LINES))


def decode_label_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Every code list of the code file as (list, code, label)."""
    return _lists(spark, folder)


def dim_port(spark: SparkSession, folder: str) -> DataFrame:
    """Port dimension with city, region and kind parsed from the label."""
    from starmart.plans.ports import dim_port as build_dim_port

    return build_dim_port(labels.port_labels(_t(spark, folder, LABEL_LINES)), _lists(spark, folder))


# Warehouse tables.

def dim_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return _dim_temperature(spark, folder)


def dim_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return _dim_demographics(spark, folder)


def dim_airport(spark: SparkSession, folder: str) -> DataFrame:
    return _dim_airport(spark, folder)


def dim_immigrant(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.dim_immigrant(_t(spark, folder, ARRIVALS))


def fact_immigration(spark: SparkSession, folder: str) -> DataFrame:
    return _fact(spark, folder)


def stage_immigration(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows written as Parquet (replacing the previous staging) and read back."""
    staged = warehouse.stage_immigration(_t(spark, folder, ARRIVALS), _ports(spark, folder))
    path = f"{_out(spark, 'stage_immigration', folder)}/stage_immigration"
    sink_parquet(staged, path)
    return spark.read.parquet(path).select(*staged.columns)


def ingest_arrival_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed staging table of the arrival files."""
    return _ingest(spark, table_path(folder, ARRIVALS))


def pivot_races_discovered(spark: SparkSession, folder: str) -> DataFrame:
    """City race counts pivoted to one column per race value found in the data."""
    from starmart.plans.ports import pivot_races_discovered as pivot

    return pivot(_t(spark, folder, DEMOGRAPHICS))


# Build, publish, refresh.

def _input_paths(folder: str) -> list[str]:
    return [table_path(folder, name) for name in RAW_TABLES]


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    out = _out(spark, "build_warehouse", folder)
    return build.build_warehouse(spark, read_inputs(spark, folder), out, _input_paths(folder))


def resume_warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    out = _out(spark, "resume_warehouse_build", folder)
    return build.resume_warehouse_build(spark, read_inputs(spark, folder), _input_paths(folder), out)


def register_warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    out = _out(spark, "register_warehouse_tables", folder)
    return build.register_warehouse_tables(spark, read_inputs(spark, folder), out)


def export_fact_json(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{_out(spark, 'export_fact_json', folder)}/fact_immigration_json"
    return build.export_fact_json(spark, _t(spark, folder, ARRIVALS), _t(spark, folder, LABEL_LINES), path)


def quarantine_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    out = _out(spark, "quarantine_arrivals", folder)
    return build.write_quarantine(spark, _t(spark, folder, ARRIVALS), f"{out}/quarantine", f"{out}/staging")


# Quality.

def check_non_empty(spark: SparkSession, folder: str) -> DataFrame:
    return checks.non_empty_report(_report_tables(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return checks.not_null_report(_report_tables(spark, folder))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return checks.primary_key_report(_report_tables(spark, folder))


def discover_table_keys(spark: SparkSession, folder: str) -> DataFrame:
    return checks.discovered_keys(_report_tables(spark, folder))


def check_referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    return checks.referential_integrity_report(
        stored_fact(spark, folder), _dim_airport(spark, folder), _ports(spark, folder), _lists(spark, folder)
    )


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return checks.null_profile(read_inputs(spark, folder))


def profile_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return checks.duplicate_profile(read_inputs(spark, folder))


def unmatched_airport_codes(spark: SparkSession, folder: str) -> DataFrame:
    return checks.unmatched_airport_codes(_dim_airport(spark, folder), _ports(spark, folder))


def unknown_port_codes(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_reports.unknown_port_codes(_t(spark, folder, ARRIVALS), _ports(spark, folder))


def duplicate_record_ids(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_reports.duplicate_record_ids(_t(spark, folder, ARRIVALS), distinct_records(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_reports.late_arrival_report(_t(spark, folder, ARRIVALS))


def reconcile_fact_to_raw(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_reports.reconcile_fact_to_raw(
        _t(spark, folder, ARRIVALS), distinct_records(spark, folder), stored_fact(spark, folder)
    )


def age_birth_year_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_reports.age_birth_year_mismatches(_t(spark, folder, ARRIVALS))


# Reports over arrival records.

def age_distribution_by_visa(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_reports.age_distribution_by_visa(distinct_records(spark, folder))


def airline_share_by_port(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_reports.airline_share_by_port(distinct_records(spark, folder))


def approx_age_quantiles_by_port(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_reports.approx_age_quantiles_by_port(distinct_records(spark, folder))


def approx_distinct_travellers_by_port(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_reports.approx_distinct_travellers_by_port(_t(spark, folder, ARRIVALS))


def arrivals_by_citizenship_country(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_reports.arrivals_by_citizenship_country(distinct_records(spark, folder), _lists(spark, folder))


def arrivals_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_reports.arrivals_by_mode(distinct_records(spark, folder), _lists(spark, folder))


def arrivals_by_visa_category_year(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_reports.arrivals_by_visa_category_year(distinct_records(spark, folder), _lists(spark, folder))


def average_stay_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_reports.average_stay_by_country(distinct_records(spark, folder))


def port_arrival_mode_shift(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_reports.port_arrival_mode_shift(distinct_records(spark, folder))


def stay_length_by_visa(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_reports.stay_length_by_visa(distinct_records(spark, folder), _lists(spark, folder))


def gender_mix_by_port(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_reports.gender_mix_by_port(distinct_records(spark, folder))


def top_origin_countries_per_port(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_reports.top_origin_countries_per_port(distinct_records(spark, folder))


def daily_arrivals_by_port(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_reports.daily_arrivals_by_port(_t(spark, folder, ARRIVALS))


def heavy_hitter_ports(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_reports.heavy_hitter_ports(_t(spark, folder, ARRIVALS))


def overstay_report(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_reports.overstay_report(distinct_records(spark, folder))


def visitors_present_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_reports.visitors_present_by_month(distinct_records(spark, folder))


def visa_class_mix_by_port(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_reports.visa_class_mix_by_port(distinct_records(spark, folder))


def residence_vs_citizenship(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_reports.residence_vs_citizenship(distinct_records(spark, folder), _lists(spark, folder))


def sample_arrivals_by_port(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_reports.sample_arrivals_by_port(_t(spark, folder, ARRIVALS))


def arrival_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each month's ages, stays and delays stray from earlier months, from stored profiles."""
    profiles = f"{_kept_out(spark, 'arrival_drift', folder)}/profiles"
    drift.store_profiles(distinct_records(spark, folder), profiles)
    return drift.drift_report(spark, profiles)


def publish_safe_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals without exposed persons, saved as catalog table ``safe_arrivals`` and read back."""
    extract = safe_extract.safe_extract(distinct_records(spark, folder))
    return sink_sql_table(extract, "safe_arrivals", f"{_out(spark, 'publish_safe_extract', folder)}/safe_arrivals", safe_extract.require_safe)


# Reports over the fact table.

def arrivals_by_port_month(spark: SparkSession, folder: str) -> DataFrame:
    return port_reports.arrivals_by_port_month(stored_fact(spark, folder), _ports(spark, folder))


def arrivals_by_state_month(spark: SparkSession, folder: str) -> DataFrame:
    return port_reports.arrivals_by_state_month(stored_fact(spark, folder), _lists(spark, folder))


def arrivals_by_destination_city(spark: SparkSession, folder: str) -> DataFrame:
    return port_reports.arrivals_by_destination_city(stored_fact(spark, folder))


def arrivals_rollup_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return port_reports.arrivals_rollup_dashboard(stored_fact(spark, folder))


def port_monthly_running_total(spark: SparkSession, folder: str) -> DataFrame:
    return port_reports.port_monthly_running_total(stored_fact(spark, folder))


def port_rank_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return port_reports.port_rank_by_month(stored_fact(spark, folder))


def port_to_state_flows(spark: SparkSession, folder: str) -> DataFrame:
    return port_reports.port_to_state_flows(stored_fact(spark, folder))


def port_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    return port_reports.port_yoy_growth(stored_fact(spark, folder))


def seasonal_arrival_index(spark: SparkSession, folder: str) -> DataFrame:
    return port_reports.seasonal_arrival_index(stored_fact(spark, folder))


def top_ports_per_state(spark: SparkSession, folder: str) -> DataFrame:
    return port_reports.top_ports_per_state(stored_fact(spark, folder))


def arrival_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return port_reports.arrival_volume_forecast(stored_fact(spark, folder))


def port_month_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return port_reports.port_month_anomalies(stored_fact(spark, folder))


def port_arrival_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return port_reports.port_arrival_profile_clusters(stored_fact(spark, folder))


# Analyses over the star.

def temperature_vs_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.temperature_vs_arrivals(stored_fact(spark, folder), _dim_temperature(spark, folder))


def diversity_vs_growth(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.diversity_vs_growth(stored_fact(spark, folder), _dim_demographics(spark, folder))


def busiest_airports(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.busiest_airports(stored_fact(spark, folder), _dim_airport(spark, folder))


def arrivals_vs_foreign_born(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.arrivals_vs_foreign_born(
        stored_fact(spark, folder), _dim_airport(spark, folder), _dim_demographics(spark, folder),
        _dim_temperature(spark, folder),
    )


def airports_by_state_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.airports_by_state_demographics(_dim_airport(spark, folder), _dim_demographics(spark, folder))


def airport_nearest_climate(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.airport_nearest_climate(_dim_airport(spark, folder), _dim_temperature(spark, folder))


def airport_climate(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.airport_climate(_dim_airport(spark, folder), _dim_temperature(spark, folder))


def diversity_growth_effect(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.diversity_growth_effect(stored_fact(spark, folder), _dim_demographics(spark, folder))


def city_arrivals_vs_population(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.city_arrivals_vs_population(stored_fact(spark, folder), _dim_demographics(spark, folder))


def city_diversity_index(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.city_diversity_index(_dim_demographics(spark, folder))


def state_demographic_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.state_demographic_summary(_dim_demographics(spark, folder))


def state_arrivals_vs_foreign_born(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.state_arrivals_vs_foreign_born(stored_fact(spark, folder), _dim_demographics(spark, folder))


def temperature_location_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.temperature_location_conflicts(_dim_temperature(spark, folder))


def arrival_drivers_regression(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.arrival_drivers_regression(
        stored_fact(spark, folder), _dim_temperature(spark, folder), _dim_demographics(spark, folder)
    )


def conform_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.conform_fact_keys(
        stored_fact(spark, folder), _dim_airport(spark, folder), _dim_demographics(spark, folder)
    )


def arrivals_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The flat monthly table, saved as catalog table ``arrivals_mart`` and read back."""
    mart = analyses.arrivals_mart(
        stored_fact(spark, folder), _dim_airport(spark, folder), _dim_demographics(spark, folder),
        _dim_temperature(spark, folder),
    )
    return sink_sql_table(mart, "arrivals_mart", f"{_out(spark, 'arrivals_mart', folder)}/arrivals_mart")


# Streams over the arrival files.

def stream_fact_immigration(spark: SparkSession, folder: str) -> DataFrame:
    out = _kept_out(spark, "stream_fact_immigration", folder)
    return streams.stream_fact_immigration(
        spark, table_path(folder, ARRIVALS), _t(spark, folder, LABEL_LINES), f"{out}/fact", f"{out}/progress"
    )


def stream_port_month_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    out = _kept_out(spark, "stream_port_month_arrivals", folder)
    return streams.stream_port_month_arrivals(spark, table_path(folder, ARRIVALS), f"{out}/sink", f"{out}/progress")


def stream_arrivals_by_arrival_month(spark: SparkSession, folder: str) -> DataFrame:
    out = _kept_out(spark, "stream_arrivals_by_arrival_month", folder)
    return streams.stream_arrivals_by_arrival_month(
        spark, table_path(folder, ARRIVALS), f"{out}/sink", f"{out}/progress"
    )
