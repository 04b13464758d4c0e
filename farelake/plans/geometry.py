"""Zone geometry for web maps: reprojected outlines, centroids and areas.

`vertices` are in their source coordinate system; `outlines` are the same rows in Web Mercator metres.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.projection import (
    CITY_PLANE_FEET,
    CoordinateSystem,
    mercator_scale_factor,
    to_web_mercator,
)
from farelake.operators.centroids import area_centroids
from farelake.operators.joins import skew_join
from farelake.sources.shapefiles import RECORD_KEY


def reproject(
    vertices: DataFrame, source_crs: CoordinateSystem = CITY_PLANE_FEET
) -> DataFrame:
    """Reproject vertices from a single coordinate system to Web Mercator."""
    return _to_web_mercator(vertices.withColumn("system", source_crs.column()))


def reproject_bundles(shapes: DataFrame, vertices: DataFrame) -> DataFrame:
    """Reproject landed shapefiles from each bundle's coordinate system. `x` and `y` are null if a bundle has none."""
    return _to_web_mercator(
        skew_join(vertices, shapes.select("bundle", "system").distinct(), ["bundle"])
    )


def with_shape_id(rows: DataFrame) -> DataFrame:
    """Replace the bundle and record number of landed shapes or vertices with a deterministic surrogate key, `shape_id`."""
    return rows.select(F.xxhash64(*RECORD_KEY).alias("shape_id"), "*").drop(*RECORD_KEY)


def zone_points(
    shapes: DataFrame, outlines: DataFrame, join_keys: Sequence[str] = ("shape_id",)
) -> DataFrame:
    """Return each shape with its centroid `x`, `y`, which is null if the shape has no area."""
    with_centroids = shapes.join(
        area_centroids(outlines, join_keys), list(join_keys), "left"
    )
    return with_centroids.select(*join_keys, "locationid", "zone", "borough", "x", "y")


def zone_areas(shapes: DataFrame, outlines: DataFrame) -> DataFrame:
    """Return the ground area `area_km2` of each zone id, summed over its shapes; null if none has an area."""
    ground_area_km2 = F.col("area") / mercator_scale_factor(F.col("y")) ** 2 / 1e6
    with_areas = shapes.join(area_centroids(outlines, ["shape_id"]), "shape_id", "left")
    return with_areas.groupBy("locationid").agg(
        F.sum(ground_area_km2).alias("area_km2")
    )


def _to_web_mercator(vertices: DataFrame) -> DataFrame:
    x, y = to_web_mercator(F.col("x"), F.col("y"), F.col("system"))
    return vertices.withColumns({"x": x, "y": y}).drop("system")
