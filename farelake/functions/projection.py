"""Coordinate reference systems (CRS) for zone outlines, and reprojection to Web Mercator (EPSG:3857).

The formulas follow Snyder, "Map Projections: A Working Manual" (1987), chapter 15, expressed in
terms of isometric latitude. The datum shift (about one metre) is ignored.
"""

import math
import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from farelake.schemas import struct_of
from farelake.session import pickle_module_by_value

pickle_module_by_value(__name__)

MERCATOR_RADIUS = 6378137.0

# Each iteration adds more than two digits of latitude precision.
_LATITUDE_ITERATIONS = 7


class CoordinateSystem(NamedTuple):
    """Inverse projection parameters for a CRS. If `cone` is None, coordinates are longitude and latitude."""

    unit: float  # metres per coordinate unit (radians for a geographic CRS)
    meridian: float  # radians east of Greenwich
    cone: float | None = None
    equator_radius: float | None = None  # metres from the cone's apex to the equator
    apex_x: float | None = None
    apex_y: float | None = None
    eccentricity: float | None = None

    def column(self) -> Column:
        """Return the CRS parameters as a literal struct column."""
        return F.struct(
            *(
                F.lit(value).cast("double").alias(name)
                for name, value in self._asdict().items()
            )
        )


SYSTEM_TYPE = struct_of(**dict.fromkeys(CoordinateSystem._fields, DoubleType()))


def lambert_conic(
    *,
    semi_major_axis: float,
    inverse_flattening: float,
    parallels: tuple[float, float],
    origin_latitude: float,
    origin_longitude: float,
    false_easting: float = 0.0,
    false_northing: float = 0.0,
    unit: float = 1.0,
) -> CoordinateSystem:
    """Build a Lambert conformal conic CRS with two standard parallels. Angles are in degrees, lengths in metres."""
    flattening = 1 / inverse_flattening if inverse_flattening else 0.0
    eccentricity = math.sqrt(flattening * (2 - flattening))

    def isometric_lat(latitude: float) -> float:
        sin_lat = math.sin(math.radians(latitude))
        return math.asinh(math.tan(math.radians(latitude))) - eccentricity * math.atanh(
            eccentricity * sin_lat
        )

    def parallel_radius(latitude: float) -> float:
        lat_rad = math.radians(latitude)
        return (
            semi_major_axis
            * math.cos(lat_rad)
            / math.sqrt(1 - (eccentricity * math.sin(lat_rad)) ** 2)
        )

    lat_1, lat_2 = parallels
    if lat_1 == lat_2:
        cone = math.sin(math.radians(lat_1))
    else:
        cone = math.log(parallel_radius(lat_1) / parallel_radius(lat_2)) / (
            isometric_lat(lat_2) - isometric_lat(lat_1)
        )
    equator_radius = (
        parallel_radius(lat_1) * math.exp(cone * isometric_lat(lat_1)) / cone
    )
    apex_y = false_northing + equator_radius * math.exp(
        -cone * isometric_lat(origin_latitude)
    )
    meridian = math.radians(origin_longitude)
    return CoordinateSystem(
        unit, meridian, cone, equator_radius, false_easting, apex_y, eccentricity
    )


LONGITUDE_LATITUDE = CoordinateSystem(unit=math.radians(1), meridian=0.0)

# EPSG:2263, the State Plane CRS (in feet) of the published zone map.
CITY_PLANE_FEET = lambert_conic(
    semi_major_axis=6378137.0,
    inverse_flattening=298.257222101,
    parallels=(41 + 2 / 60, 40 + 40 / 60),
    origin_latitude=40 + 10 / 60,
    origin_longitude=-74.0,
    false_easting=300000.0,
    unit=1200 / 3937,
)


def system_from_wkt(wkt: str) -> CoordinateSystem:
    """Parse a CRS from .prj WKT. Raises ValueError unless it is geographic (degrees) or a two-parallel conic."""
    normalised_wkt = "".join(wkt.lower().split())

    def parse_entries(keyword: str) -> list[tuple[str, list[float]]]:
        matches = re.findall(
            rf'\b{keyword}[\[(]"([^"]*)"((?:,[-+.\d][-+.\de]*)+)', normalised_wkt
        )
        return [
            (name, [float(number) for number in numbers.split(",")[1:]])
            for name, numbers in matches
        ]

    units = [numbers[0] for _, numbers in parse_entries("unit")]
    prime_meridian = next((numbers[0] for _, numbers in parse_entries("primem")), 0.0)
    if not units or not math.isclose(units[0], math.radians(1), rel_tol=1e-6):
        raise ValueError("the coordinate system does not measure angles in degrees")
    if normalised_wkt.startswith("geogcs"):
        return LONGITUDE_LATITUDE._replace(meridian=math.radians(prime_meridian))
    if not re.match(
        r'projcs.*projection[\[(]"lambert_conformal_conic(_2sp)?"', normalised_wkt
    ):
        raise ValueError(
            "the coordinate system is neither geographic nor a Lambert conformal conic"
        )
    params = {name: numbers[0] for name, numbers in parse_entries("parameter")}
    try:
        semi_major_axis, inverse_flattening = parse_entries("spheroid")[0][1]
        return lambert_conic(
            semi_major_axis=semi_major_axis * params.get("scale_factor", 1.0),
            inverse_flattening=inverse_flattening,
            parallels=(params["standard_parallel_1"], params["standard_parallel_2"]),
            origin_latitude=params["latitude_of_origin"],
            origin_longitude=params["central_meridian"] + prime_meridian,
            false_easting=params.get("false_easting", 0.0) * units[1],
            false_northing=params.get("false_northing", 0.0) * units[1],
            unit=units[1],
        )
    except (LookupError, ArithmeticError) as error:
        raise ValueError(f"the conic system is not fully stated: {error}") from error


def to_web_mercator(x: Column, y: Column, crs: Column) -> tuple[Column, Column]:
    """Reproject a point to Web Mercator metres. `crs` is a struct column, so the source CRS can vary by row."""
    easting = x * crs["unit"]
    northing = y * crs["unit"]
    cone = crs["cone"]
    eccentricity = crs["eccentricity"]
    dx = (easting - crs["apex_x"]) / crs["equator_radius"]
    dy = (crs["apex_y"] - northing) / crs["equator_radius"]

    ellipsoid_iso_lat = -F.log(F.hypot(dx, dy)) / cone
    correction = F.lit(0.0)
    for _ in range(_LATITUDE_ITERATIONS):
        correction = eccentricity * F.atanh(
            eccentricity * F.tanh(ellipsoid_iso_lat + correction)
        )

    longitude = (
        F.when(cone.isNull(), easting).otherwise(F.atan2(dx, dy) / cone)
        + crs["meridian"]
    )
    sphere_iso_lat = F.when(cone.isNull(), F.atanh(F.sin(northing))).otherwise(
        ellipsoid_iso_lat + correction
    )
    return MERCATOR_RADIUS * longitude, MERCATOR_RADIUS * sphere_iso_lat


def to_degrees(x: Column, y: Column) -> tuple[Column, Column]:
    """Convert a Web Mercator point to longitude and latitude, rounded to nine decimal places."""
    return F.round(F.degrees(x / MERCATOR_RADIUS), 9), F.round(
        F.degrees(F.atan(F.sinh(y / MERCATOR_RADIUS))), 9
    )


def mercator_scale_factor(y: Column) -> Column:
    """Return the Web Mercator scale factor (projected metres per ground metre) at `y`."""
    return F.cosh(y / MERCATOR_RADIUS)


def ground_distance_km(start: Column, end: Column) -> Column:
    """Return the ground distance in kilometres between two nearby Web Mercator points, given as (x, y) structs."""
    projected_distance = F.hypot(end["x"] - start["x"], end["y"] - start["y"])
    return (
        projected_distance / 1000 / mercator_scale_factor((start["y"] + end["y"]) / 2)
    )
