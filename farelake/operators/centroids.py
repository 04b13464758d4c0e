"""Areas and centroids of polygons stored as one row per vertex."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERTICES_PER_TASK = 100_000

_MOMENTS = ("area", "moment_x", "moment_y")


def area_centroids(
    vertices: DataFrame, shape_key: Sequence[str], min_area: float = 1.0
) -> DataFrame:
    """Compute each shape's `area` and centroid (`x`, `y`). The centroid is null if the area is below `min_area`.

    `vertices` must contain the shape key, polygon_no, ring_no, seq, x and y. Ring 0 is a polygon's
    exterior and all other rings are subtracted as holes, regardless of winding order.

    Rings are split into chunks so that no task has to hold a whole ring. Each chunk is closed by a chord,
    and a ring's moments are the sum of those of its chunks and of the polygon through the chunk endpoints.
    """
    ring_key = [*shape_key, "polygon_no", "ring_no"]
    chunk_key = [*ring_key, "stretch"]
    moment_sums = [F.sum(moment).alias(moment) for moment in _MOMENTS]
    vertex = F.struct("seq", "x", "y")

    chunks = (
        _fan_triangles(
            vertices.withColumn("stretch", F.floor(F.col("seq") / VERTICES_PER_TASK)),
            chunk_key,
        )
        .groupBy(*chunk_key)
        .agg(
            F.struct(*moment_sums).alias("piece"),
            F.array(F.min(vertex), F.max(vertex)).alias("ends"),
        )
    )
    # A chunk's moments appear on both of its endpoint rows, so halve them to avoid double counting.
    rings = (
        _fan_triangles(chunks.select(*ring_key, "piece", F.inline("ends")), ring_key)
        .groupBy(*ring_key)
        .agg(
            *(
                F.sum(F.col(moment) + F.col("piece")[moment] / 2).alias(moment)
                for moment in _MOMENTS
            )
        )
    )
    sign = F.signum("area") * F.when(F.col("ring_no") == 0, 1).otherwise(-1)
    shapes = rings.groupBy(*shape_key).agg(
        *(F.sum(sign * F.col(moment)).alias(moment) for moment in _MOMENTS)
    )
    divisor = F.when(F.col("area") >= min_area, F.col("area"))
    return shapes.select(
        *shape_key,
        "area",
        F.try_divide("moment_x", divisor).alias("x"),
        F.try_divide("moment_y", divisor).alias("y"),
    )


def _fan_triangles(vertices: DataFrame, polygon_key: Sequence[str]) -> DataFrame:
    """Add the signed area and moments of the triangle formed by each edge and the polygon's first vertex.

    Using the first vertex as the origin avoids catastrophic cancellation with map coordinates in the millions.
    """
    window = Window.partitionBy(*polygon_key).orderBy("seq")
    point = F.struct("x", "y")
    triangles = vertices.withColumns(
        {"apex": F.first(point).over(window), "next": F.lead(point).over(window)}
    )
    area = F.expr(
        "coalesce(((x - apex.x) * (next.y - apex.y) - (next.x - apex.x) * (y - apex.y)) / 2, 0)"
    )
    return triangles.withColumn("area", area).withColumns(
        {
            f"moment_{axis}": F.expr(
                f"coalesce(area * (apex.{axis} + {axis} + next.{axis}) / 3, 0)"
            )
            for axis in "xy"
        }
    )
