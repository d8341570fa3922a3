"""City box, grid cells, distances and directions as Column expressions.

All arithmetic widens the stored FLOAT coordinates to DOUBLE first, exactly,
so results do not depend on float rounding of intermediate values. The
expressions stay inside whole-stage code generation (no Python UDFs).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# City bounding box: longitude and latitude ranges (degrees).
LON_WEST, LON_EAST = -74.05, -73.7
LAT_SOUTH, LAT_NORTH = 40.5, 41.0

# City grid: 250 columns of 0.0014 degrees longitude east of 74.05 W, and rows
# of 0.00125 degrees latitude south of 41 N.
GRID_COLUMNS = 250
CELL_DEG_LON = 0.0014
CELL_DEG_LAT = 0.00125

# Kilometres per degree in the distance formulas.
KM_PER_DEGREE = 110.25


def _d(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("double")


def in_city_box(lon: Column | str, lat: Column | str) -> Column:
    """True when the point lies in the city box (bounds inclusive).

    The FLOAT value is compared exactly, so FLOAT -73.7 and -74.05 (which
    round just outside) fail. A null coordinate gives false.
    """
    lo, la = _d(lon), _d(lat)
    inside = lo.between(F.lit(LON_WEST), F.lit(LON_EAST)) & la.between(F.lit(LAT_SOUTH), F.lit(LAT_NORTH))
    return F.coalesce(inside, F.lit(False))


def ride_in_city_box(prefix_start: str = "start", prefix_end: str = "end") -> Column:
    """Both pick-up and drop-off of a ride row lie in the city box."""
    return in_city_box(f"{prefix_start}_lon", f"{prefix_start}_lat") & in_city_box(
        f"{prefix_end}_lon", f"{prefix_end}_lat"
    )


def grid_x(lon: Column | str) -> Column:
    return F.floor((F.lit(74.05) - F.abs(_d(lon))) / F.lit(CELL_DEG_LON))


def grid_y(lat: Column | str) -> Column:
    return F.floor((F.lit(41.0) - _d(lat)) / F.lit(CELL_DEG_LAT))


def grid_cell(lon: Column | str, lat: Column | str) -> Column:
    """Cell id ``x + 250 y`` of a point; no range check, so points outside
    the box alias cells too. Null when a coordinate is null."""
    return (grid_x(lon) + F.lit(GRID_COLUMNS) * grid_y(lat)).cast("int")


def cell_center_lon(cell: Column | str) -> Column:
    """Longitude of a cell's centre as FLOAT."""
    c = F.col(cell) if isinstance(cell, str) else cell
    x = F.pmod(c, F.lit(GRID_COLUMNS)).cast("double")
    return (F.lit(-74.05) + F.lit(CELL_DEG_LON) * (x + F.lit(0.5))).cast("float")


def cell_center_lat(cell: Column | str) -> Column:
    """Latitude of a cell's centre as FLOAT."""
    c = F.col(cell) if isinstance(cell, str) else cell
    y = F.floor(c / F.lit(GRID_COLUMNS)).cast("double")
    return (F.lit(41.0) - F.lit(CELL_DEG_LAT) * (y + F.lit(0.5))).cast("float")


def center_lon_from_x(x: Column) -> Column:
    return (F.lit(-74.05) + F.lit(CELL_DEG_LON) * (x.cast("double") + F.lit(0.5))).cast("float")


def center_lat_from_y(y: Column) -> Column:
    return (F.lit(41.0) - F.lit(CELL_DEG_LAT) * (y.cast("double") + F.lit(0.5))).cast("float")


def legacy_km(lon1, lat1, lon2, lat2) -> Column:
    """The project's historical distance: ``110.25 * sqrt(dlat^2 + (dlon *
    cos(lat2))^2)`` with the latitude number passed to cos as radians.

    Kept because the nearest-taxi and travel-time jobs are defined by it.
    """
    dlat = _d(lat1) - _d(lat2)
    dlon = (_d(lon1) - _d(lon2)) * F.cos(_d(lat2))
    return F.lit(KM_PER_DEGREE) * F.sqrt(dlat * dlat + dlon * dlon)


def equirect_km(lon1, lat1, lon2, lat2) -> Column:
    """Equirectangular distance with the latitude converted to radians."""
    dlat = _d(lat1) - _d(lat2)
    dlon = (_d(lon1) - _d(lon2)) * F.cos(F.radians(_d(lat2)))
    return F.lit(KM_PER_DEGREE) * F.sqrt(dlat * dlat + dlon * dlon)


def direction_angle(lon1, lat1, lon2, lat2) -> Column:
    """Bearing from point 1 to point 2 in whole degrees shifted by 179.

    ``trunc(degrees(atan2(lat2 - lat1, (lon2 - lon1) * cos(lat1)))) + 179``,
    with the latitude number passed to cos as radians.
    """
    dy = _d(lat2) - _d(lat1)
    dx = (_d(lon2) - _d(lon1)) * F.cos(_d(lat1))
    return (F.degrees(F.atan2(dy, dx)).cast("int") + F.lit(179)).cast("int")


def direction_sector(angle: Column) -> Column:
    """One of eight 45-degree sectors, truncating toward zero (0 to 7)."""
    return (angle / F.lit(45)).cast("int")


def degree_distance(lat_a, lon_a, lat_b, lon_b) -> Column:
    """Straight-line distance in plain degrees."""
    dlat = _d(lat_a) - _d(lat_b)
    dlon = _d(lon_a) - _d(lon_b)
    return F.sqrt(dlat * dlat + dlon * dlon)


def haversine_km(lat_a, lon_a, lat_b, lon_b, radius_km: float = 6371.0) -> Column:
    """Great-circle distance in kilometres."""
    p1, p2 = F.radians(_d(lat_a)), F.radians(_d(lat_b))
    dphi = p2 - p1
    dl = F.radians(_d(lon_b)) - F.radians(_d(lon_a))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(h))
