"""Great-circle geometry on a spherical earth, as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in kilometres (IUGG).
EARTH_RADIUS_KM = 6371.0088


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                    radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km; correct across the poles and the antimeridian."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))))


def unit_vector(lat: Column, lon: Column) -> list[Column]:
    """Earth-centred unit vector (x, y, z) of a position in degrees."""
    p, l_ = F.radians(lat), F.radians(lon)
    return [F.cos(p) * F.cos(l_), F.cos(p) * F.sin(l_), F.sin(p)]


def chord_for_km(km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Straight-line distance between two unit-sphere points ``km`` apart on the surface."""
    if km >= math.pi * radius_km:
        return 2.0
    return 2.0 * math.sin(km / (2.0 * radius_km))


def valid_position(lat: Column, lon: Column) -> Column:
    """Latitude and longitude present, not NaN, and within [-90, 90] and [-180, 180]."""
    return (lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
            & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))
