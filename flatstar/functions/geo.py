"""Coordinates and distances on a spherical Earth. Angles are in degrees and lengths in kilometres."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def distance_km(
    longitude_a: Column, latitude_a: Column, longitude_b: Column, latitude_b: Column
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat_term = F.sin(F.radians(latitude_b - latitude_a) / 2) ** 2
    lon_term = F.sin(F.radians(longitude_b - longitude_a) / 2) ** 2
    haversine = (
        lat_term
        + F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b)) * lon_term
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.greatest(F.lit(0.0), F.least(F.lit(1.0), haversine))))
    )


def cartesian_km(longitude: Column, latitude: Column) -> tuple[Column, Column, Column]:
    """Convert longitude and latitude to Earth-centred Cartesian coordinates."""
    axis_distance = EARTH_RADIUS_KM * F.cos(F.radians(latitude))
    return (
        axis_distance * F.cos(F.radians(longitude)),
        axis_distance * F.sin(F.radians(longitude)),
        EARTH_RADIUS_KM * F.sin(F.radians(latitude)),
    )
