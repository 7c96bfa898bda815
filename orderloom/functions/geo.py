"""Coordinate validation, weather grid cells and distances. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

CELL_COLUMNS = ("cell_lat", "cell_lon")


def valid_coordinates(latitude: str, longitude: str) -> Column:
    """Check that coordinates are in range, bounds inclusive. NaN and infinity are invalid."""
    return F.expr(
        f"`{latitude}` BETWEEN -90 AND 90 AND `{longitude}` BETWEEN -180 AND 180"
    )


def weather_cell(latitude: str, longitude: str) -> dict[str, Column]:
    """Return the ``CELL_COLUMNS`` of a point's one-degree grid cell, for ``withColumns``."""
    return {
        "cell_lat": F.floor(latitude).cast("int"),
        "cell_lon": F.floor(longitude).cast("int"),
    }


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance between two points, or null if any coordinate is null."""
    sin_half_dlat = F.sin((F.radians(lat_b) - F.radians(lat_a)) / 2)
    sin_half_dlon = F.sin((F.radians(lon_b) - F.radians(lon_a)) / 2)
    haversine = F.pow(sin_half_dlat, 2) + F.cos(F.radians(lat_a)) * F.cos(
        F.radians(lat_b)
    ) * F.pow(sin_half_dlon, 2)
    # Rounding error can push the value slightly above 1 for antipodal points.
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )
