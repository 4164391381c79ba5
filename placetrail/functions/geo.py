"""Great-circle geometry as Spark column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for every distance, in kilometres.
EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees.

    ``a = sin^2(dphi/2) + cos(phi1) cos(phi2) sin^2(dlambda/2)`` and
    ``d = 2 R asin(sqrt(a))``.  Rounding can push ``a`` slightly above 1 near
    antipodes, so it is capped at 1 (with ``when``, which keeps NULL inputs
    NULL, unlike ``least``).  Any NULL input gives NULL.
    """
    phi1 = F.radians(_col(lat1))
    phi2 = F.radians(_col(lat2))
    dphi = phi2 - phi1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def haversine_km_py(lat1: float, lon1: float, lat2: float, lon2: float,
                    radius_km: float = EARTH_RADIUS_KM) -> float:
    """The same formula in plain Python, for small driver-side checks."""
    phi1, phi2 = math.radians(lat1), math.radians(lat2)
    dphi = phi2 - phi1
    dlmb = math.radians(lon2) - math.radians(lon1)
    a = math.sin(dphi / 2) ** 2 + math.cos(phi1) * math.cos(phi2) * math.sin(dlmb / 2) ** 2
    return 2.0 * radius_km * math.asin(math.sqrt(min(a, 1.0)))


def unit_xyz_km(lat, lon, radius_km: float = EARTH_RADIUS_KM) -> tuple[Column, Column, Column]:
    """Cartesian coordinates (km) of a point on the sphere.

    The straight-line (chord) distance between two such points never exceeds
    their great-circle distance, which makes a cube grid over them a safe
    candidate filter for radius searches, at the poles and across the
    antimeridian alike.
    """
    phi = F.radians(_col(lat))
    lmb = F.radians(_col(lon))
    return (F.lit(radius_km) * F.cos(phi) * F.cos(lmb),
            F.lit(radius_km) * F.cos(phi) * F.sin(lmb),
            F.lit(radius_km) * F.sin(phi))


def valid_position(lat, lon) -> Column:
    """True when both coordinates are present, finite numbers and in range."""
    lat, lon = _col(lat), _col(lon)
    return (lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
            & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))
