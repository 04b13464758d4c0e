"""Zone adjacency and trip counts by hop distance between zones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.money import money_sum, rounded_money_sum
from farelake.functions.projection import CITY_PLANE_FEET
from farelake.operators.joins import broadcast_if_small
from farelake.operators.paths import shortest_path_lengths
from farelake.operators.ranking import in_order


def zone_neighbours(
    shapes: DataFrame,
    vertices: DataFrame,
    metres_per_unit: float = CITY_PLANE_FEET.unit,
) -> DataFrame:
    """Return `locationid`, `neighbour_id` and `border_m` for each pair of zones sharing a border, in both directions.

    Adjacent zones need not share a vertex, and point contact does not count. Instead of comparing edges pairwise,
    each line is split at the endpoints of all edges on it, and each segment is shared by the zones whose edges cover it.

    Edges are collinear if their slope and offset are equal. This comparison is exact for coordinates on a binary grid
    of up to 26 bits, such as sixteenths of a foot across a city. For other coordinates, identical edges still match.
    """
    line_key = ["is_steep", "slope", "offset"]
    edges = _edges(vertices).join(
        broadcast_if_small(shapes.select("shape_id", "locationid")), "shape_id"
    )
    events = (
        edges.selectExpr(
            *line_key, "locationid", "stack(2, low, 1, high, -1) AS (place, change)"
        )
        .withColumn(
            "cut_no",
            F.dense_rank().over(Window.partitionBy(*line_key).orderBy("place")),
        )
        .groupBy(*line_key, "locationid", "cut_no", "place")
        .agg(F.sum("change").alias("change"))
    )
    zone_window = Window.partitionBy(*line_key, "locationid").orderBy("cut_no")
    segment_zones = (
        events.withColumns(
            {
                "edges": F.sum("change").over(zone_window),
                "until": F.lead("cut_no").over(zone_window),
            }
        )
        .filter("edges > 0")
        .select(
            *line_key,
            "locationid",
            F.explode(F.expr("sequence(cut_no, until - 1)")).alias("cut_no")
        )
        .groupBy(*line_key, "cut_no")
        .agg(F.collect_set("locationid").alias("zones"))
    )
    delta_u = F.lead("place").over(
        Window.partitionBy(*line_key).orderBy("cut_no")
    ) - F.col("place")
    segments = (
        events.select(*line_key, "cut_no", "place")
        .distinct()
        .withColumn("length", delta_u * F.hypot(F.lit(1), "slope"))
    )
    zone_pairs = (
        segment_zones.filter(F.size("zones") > 1)
        .join(segments, [*line_key, "cut_no"])
        .withColumn("locationid", F.explode("zones"))
        .withColumn(
            "neighbour_id", F.explode(F.expr("array_remove(zones, locationid)"))
        )
    )
    borders = zone_pairs.groupBy("locationid", "neighbour_id").agg(
        (F.sum("length") * metres_per_unit).alias("border_m")
    )
    return in_order(borders, "locationid", "neighbour_id")


def trips_by_hop_count(bronze: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return trip count, revenue and trip share per pickup id by `zones_away`, the minimum number of border crossings.

    `zones_away` is 0 within a zone, and null if an id is missing or no path connects the two zones.
    """
    routes = bronze.groupBy(
        F.col("pulocationid").alias("source"), F.col("dolocationid").alias("target")
    ).agg(F.count("*").alias("trips"), money_sum("fare_amount").alias("revenue"))
    path_lengths = shortest_path_lengths(
        neighbours.selectExpr("locationid AS source", "neighbour_id AS target")
    )
    hop_totals = (
        routes.join(broadcast_if_small(path_lengths), ["source", "target"], "left")
        .groupBy(
            F.col("source").alias("pickup_id"),
            F.expr("if(source = target, 0, steps)").alias("zones_away"),
        )
        .agg(
            F.sum("trips").alias("trip_count"),
            rounded_money_sum("revenue").alias("total_revenue"),
        )
        .withColumn(
            "share_pct",
            100
            * F.col("trip_count")
            / F.sum("trip_count").over(Window.partitionBy("pickup_id")),
        )
    )
    return in_order(hop_totals, "pickup_id", "zones_away")


def _edges(vertices: DataFrame) -> DataFrame:
    """Return each edge as the interval `low` to `high` on the line v = slope * u + offset. u is y if steep, else x."""
    ring_key = ["shape_id", "polygon_no", "ring_no"]
    endpoints = vertices.withColumn(
        "next",
        F.lead(F.struct("x", "y")).over(Window.partitionBy(*ring_key).orderBy("seq")),
    )
    return (
        endpoints.filter("next.x != x OR next.y != y")
        .selectExpr(
            "shape_id",
            "abs(next.y - y) > abs(next.x - x) AS is_steep",
            "if(is_steep, struct(y AS u, x AS v), struct(x AS u, y AS v)) AS one",
            "if(is_steep, struct(next.y AS u, next.x AS v), struct(next.x AS u, next.y AS v)) AS other",
        )
        .selectExpr(
            "shape_id",
            "is_steep",
            "least(one, other) AS a",
            "greatest(one, other) AS b",
        )
        .selectExpr(
            "shape_id",
            "is_steep",
            "(b.v - a.v) / (b.u - a.u) AS slope",
            "if(a.v = b.v, a.v, (a.v * (b.u - a.u) - a.u * (b.v - a.v)) / (b.u - a.u)) + 0D AS offset",
            "a.u AS low",
            "b.u AS high",
        )
    )
