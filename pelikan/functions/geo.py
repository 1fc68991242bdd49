"""Great-circle distance, speed and spherical averaging as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, digits: int = 2) -> Column:
    """Haversine distance in km, rounded to ``digits`` decimals (before any speed is derived)."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    c = F.lit(2.0) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))
    return F.round(F.lit(EARTH_RADIUS_KM) * c, digits)


def speed_kmh(distance_km: Column, seconds: Column) -> Column:
    """round(km / hours, 2); NULL for a NULL or zero gap."""
    return F.round(F.try_divide(distance_km, seconds / F.lit(3600.0)), 2)


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """(x, y, z) of a point on the unit sphere."""
    la, lo = F.radians(lat), F.radians(lon)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def centroid_lat_lon(x: Column, y: Column, z: Column, digits: int = 6) -> tuple[Column, Column]:
    """Latitude and longitude of a mean unit vector, rounded."""
    lat = F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))
    lon = F.degrees(F.atan2(y, x))
    return F.round(lat, digits), F.round(lon, digits)
