"""Reusable DataFrame steps of the warehouse."""

from starmart.operators.joins import lookup_enrich, within_radius
from starmart.operators.keys import surrogate_key
from starmart.operators.quality import (
    EmptyTableError,
    MissingTableError,
    check_foreign_key,
    check_non_empty,
    check_not_null,
    check_primary_key,
    profile_duplicates,
    profile_nulls,
    require_non_empty,
)
from starmart.operators.relational import (
    pivot_sum,
    rename_by_mapping,
    union_all,
)
from starmart.operators.sinks import (
    read_json,
    read_parquet,
    refresh_periods,
    sink_json,
    sink_parquet,
    sink_parquet_partitioned,
    sink_sql_table,
)
from starmart.operators.sketches import heavy_hitters, uniform_hash
from starmart.operators.stats import guarded_corr, least_squares_two

__all__ = [
    "EmptyTableError",
    "MissingTableError",
    "check_foreign_key",
    "check_non_empty",
    "check_not_null",
    "check_primary_key",
    "guarded_corr",
    "heavy_hitters",
    "least_squares_two",
    "lookup_enrich",
    "pivot_sum",
    "profile_duplicates",
    "profile_nulls",
    "read_json",
    "read_parquet",
    "refresh_periods",
    "rename_by_mapping",
    "require_non_empty",
    "sink_json",
    "sink_parquet",
    "sink_parquet_partitioned",
    "sink_sql_table",
    "surrogate_key",
    "uniform_hash",
    "union_all",
    "within_radius",
]
