"""Expressions over `latitude` and `longitude` columns, in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates() -> Column:
    """Check that both coordinates are in range. Nulls follow SQL three-valued logic."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def cartesian_position() -> dict[str, Column]:
    """Return Earth-centred x, y and z in km, avoiding edge cases at the poles and date line."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    return {
        "x": EARTH_RADIUS_KM * F.cos(latitude) * F.cos(longitude),
        "y": EARTH_RADIUS_KM * F.cos(latitude) * F.sin(longitude),
        "z": EARTH_RADIUS_KM * F.sin(latitude),
    }


def chord_km(great_circle_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_KM * math.sin(great_circle_km / (2 * EARTH_RADIUS_KM))
