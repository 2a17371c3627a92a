"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    from_lat: ColumnOrName,
    from_lng: ColumnOrName,
    to_lat: ColumnOrName,
    to_lng: ColumnOrName,
) -> Column:
    """Return the haversine distance between two points given in degrees; null if either is null."""
    lat1 = F.radians(from_lat)
    lat2 = F.radians(to_lat)
    sin_half_dlat = F.sin((lat2 - lat1) / 2)
    sin_half_dlng = F.sin((F.radians(to_lng) - F.radians(from_lng)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(lat1) * F.cos(lat2) * sin_half_dlng * sin_half_dlng
    )
    # For antipodal points, floating-point error can push the value just above 1.
    return (
        2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    )
