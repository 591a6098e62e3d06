"""Numeric helpers: decimal fitting and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fit_decimal(c, precision: int, scale: int) -> Column:
    """Round half away from zero to the decimal type; NULL when it does not fit or is NaN."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def great_circle_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance on a sphere; NULL when any coordinate is NULL or NaN."""
    cols = [_col(x) for x in (lat1, lon1, lat2, lon2)]
    ok = None
    for x in cols:
        cond = x.isNotNull() & ~F.isnan(x)
        ok = cond if ok is None else ok & cond
    la1, lo1, la2, lo2 = [F.radians(x) for x in cols]
    a = (F.pow(F.sin((la2 - la1) / 2), 2)
         + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2))
    dist = F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
    return F.when(ok, dist)
