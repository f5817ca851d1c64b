"""Column expressions used by the warehouse: all built-in Spark functions.

Every function takes and returns a ``Column``, so the whole pipeline stays in
the JVM and inside whole-stage code generation. Bad input gives null, never an
error, also with ANSI mode on.
"""

from starmart.functions.dates import (
    parse_date_text,
    period_index,
    sas_days_to_date,
)
from starmart.functions.geo import haversine_km, parse_hemisphere_degrees
from starmart.functions.numbers import integer_text_to_long, text_to_double, whole_number
from starmart.functions.text import (
    composite_key,
    label_city,
    label_state,
    quoted_text,
    replace_spaces,
    split_coordinates,
    split_piece,
    split_region,
    strip_whitespace,
)

__all__ = [
    "composite_key",
    "haversine_km",
    "integer_text_to_long",
    "label_city",
    "label_state",
    "parse_date_text",
    "parse_hemisphere_degrees",
    "period_index",
    "quoted_text",
    "replace_spaces",
    "sas_days_to_date",
    "split_coordinates",
    "split_piece",
    "split_region",
    "strip_whitespace",
    "text_to_double",
    "whole_number",
]
