"""Positions on the sphere: great-circle distance and the proximity box."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Equatorial radius in metres used for stop distances.
EARTH_RADIUS_M = 6378137.0

# Half-width, in degrees of latitude and of longitude, of the box around a
# stop inside which a ping counts as being at that stop.
STOP_TOLERANCE_DEG = 0.00005


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlam = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(a))


def within_box(lat: Column, lon: Column, stop_lat: Column, stop_lon: Column,
               tolerance: float = STOP_TOLERANCE_DEG) -> Column:
    """Both coordinate gaps strictly below the tolerance (a box in degrees, not a radius)."""
    return (F.abs(stop_lat - lat) < F.lit(tolerance)) & (F.abs(stop_lon - lon) < F.lit(tolerance))


def cell_size(tolerance: float) -> float:
    """Grid cell edge used to turn the box condition into an equi-join key."""
    return 4.0 * tolerance


def point_cell(coord: Column, tolerance: float) -> Column:
    """Grid cell of a ping coordinate."""
    return F.floor(coord / F.lit(cell_size(tolerance)))


def box_cells(coord: Column, tolerance: float) -> Column:
    """Grid cells a stop's box can reach along one axis (one or two cells).

    The box is widened by half a tolerance on each side so that rounding in
    the cell arithmetic can never miss a ping; the exact box test follows the
    join.
    """
    size = F.lit(cell_size(tolerance))
    margin = F.lit(1.5 * tolerance)
    lo = F.floor((coord - margin) / size)
    hi = F.floor((coord + margin) / size)
    return F.sequence(lo, hi)
