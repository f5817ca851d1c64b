"""Geographic expressions: hemisphere coordinates and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres.
EARTH_RADIUS_KM = 6371.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_hemisphere_degrees(text: Column | str) -> Column:
    """``32.95N`` or ``100.53W`` as signed degrees: N and E positive, S and W negative."""
    c = F.upper(F.trim(_col(text)))
    number = F.regexp_extract(c, r"^([0-9]+(?:\.[0-9]*)?)\s*[NSEW]$", 1).try_cast("double")
    hemisphere = F.substring(c, -1, 1)
    return F.when(hemisphere.isin("S", "W"), -number).when(hemisphere.isin("N", "E"), number)


def haversine_km(
    lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str
) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
