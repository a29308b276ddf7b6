"""Geospatial column expressions."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_MILES = 3958.8
# Each grid cell is about a kilometre wide.
CELLS_PER_DEGREE = 100


@dataclass(frozen=True)
class BoundingBox:
    """A geographic bounding box with inclusive bounds in degrees. Defaults to the fleet's service area."""

    west: float = -74.5
    east: float = -73.5
    south: float = 40.3
    north: float = 41.2

    def holds(self, endpoint: str) -> Column:
        """Return whether the box contains the trip's `endpoint` ('pickup' or 'dropoff')."""
        longitude = col(f"{endpoint}_longitude")
        latitude = col(f"{endpoint}_latitude")
        return longitude.between(self.west, self.east) & latitude.between(
            self.south, self.north
        )

    def place(self, endpoint: str) -> Column:
        """Return the trip's 'pickup' or 'dropoff' as a (`longitude`, `latitude`) struct, or null if outside the box."""
        coordinates = (
            col(f"{endpoint}_{axis}").alias(axis) for axis in ("longitude", "latitude")
        )
        return when(self.holds(endpoint), struct(*coordinates))


SERVICE_AREA = BoundingBox()


def grid_cell_index(
    degrees: Column, cells_per_degree: int = CELLS_PER_DEGREE
) -> Column:
    """Return the grid cell index for a longitude or latitude."""
    return floor(degrees * cells_per_degree).cast("int")


def haversine_miles(
    origin: Column, destination: Column, radius: float = EARTH_RADIUS_MILES
) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""

    def haversine(axis: str) -> Column:
        return F.pow(sin(radians(destination[axis] - origin[axis]) / 2), 2)

    cos_lat_product = cos(radians(origin["latitude"])) * cos(
        radians(destination["latitude"])
    )
    return (
        2
        * radius
        * asin(sqrt(haversine("latitude") + cos_lat_product * haversine("longitude")))
    )
