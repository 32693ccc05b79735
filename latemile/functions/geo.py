"""Geospatial expressions for coordinates in degrees: bounds checks, means and great-circle distance."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    coalesce,
    col,
    cos,
    lit,
    radians,
    rint,
    sin,
    sqrt,
    when,
)


class BoundingBox(NamedTuple):
    south: float
    north: float
    west: float
    east: float


# The Earth's mean radius, and the bounding box of the country that the marketplace serves.
EARTH_RADIUS_KM = 6371
SERVICE_AREA = BoundingBox(south=-34, north=6, west=-74, east=-32)

MICRODEGREES_PER_DEGREE = 1e6


def within_bounds(lat: str, lng: str, bbox: BoundingBox = SERVICE_AREA) -> Column:
    """Return whether a point is within the bounding box, inclusive. False, not null, if a coordinate is null."""
    in_bounds = col(lat).between(bbox.south, bbox.north) & col(lng).between(
        bbox.west, bbox.east
    )
    return coalesce(in_bounds, lit(False))


def mean_degrees(coordinate: Column) -> Column:
    """Aggregate coordinates with six decimal places into an unrounded mean.

    Integer microdegrees sum exactly in a double, so the mean does not depend on row order and points
    on the edge of a bounding box stay on it. Decimal sums would do the same at several times the cost.
    """
    return (
        avg(rint(coordinate.cast("double") * MICRODEGREES_PER_DEGREE))
        / MICRODEGREES_PER_DEGREE
    )


def haversine_km(from_lat: str, from_lng: str, to_lat: str, to_lng: str) -> Column:
    """Return the great-circle distance between two points in km, or null if a coordinate is null."""

    def haversine(start: str, end: str) -> Column:
        return F.pow(sin(radians(col(end) - col(start)) / 2), 2)

    cos_lat_product = cos(radians(from_lat)) * cos(radians(to_lat))
    hav_angle = haversine(from_lat, to_lat) + cos_lat_product * haversine(
        from_lng, to_lng
    )
    # Floating-point error can push the value outside [0, 1] and give NaN. `least` would turn a null into a distance.
    clamped = when(hav_angle > 1, 1.0).otherwise(F.abs(hav_angle))
    return asin(sqrt(clamped)) * (2 * EARTH_RADIUS_KM)
