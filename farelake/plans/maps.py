"""Tables for map visualisations: markers, colour classes and straight-line distances.

`points` is always the output of `geometry.zone_points`: one row per shape, with its centroid.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from farelake.functions.calendar import month_start
from farelake.functions.projection import ground_distance_km
from farelake.operators.grids import explode_values
from farelake.operators.natural_breaks import natural_breaks, with_natural_class
from farelake.operators.ranking import in_order
from farelake.plans.airports import top_pickup_zones, zone_coverage
from farelake.rules import AIRPORT_IDS, AIRPORT_NAMES, LISTED_ZONE_IDS, NUM_MAP_CLASSES
from farelake.session import materialize
from farelake.sources.months import MONTH_COL, count_rows_by_month


def marker_points(
    points: DataFrame,
    airport_ids: Sequence[int] = AIRPORT_IDS,
    airport_names: Sequence[str] = AIRPORT_NAMES,
    listed_zone_ids: Sequence[int] = LISTED_ZONE_IDS,
) -> DataFrame:
    """Return one row per `marker_set` and member shape: airports by exact name or by id, non-airports and listed ids."""
    is_airport = F.coalesce(F.col("locationid").isin(*airport_ids), F.lit(False))
    marker_conditions = {
        "airport_by_name": F.col("zone").isin(*airport_names),
        "airport_by_id": is_airport,
        "not_airport": ~is_airport,
        "listed": F.col("locationid").isin(*listed_zone_ids),
    }
    marker_sets = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in marker_conditions.items())
        )
    )
    return points.select(F.explode(marker_sets).alias("marker_set"), "*")


def top_pickup_points(top_pickups: DataFrame, points: DataFrame) -> DataFrame:
    """Return a marker for every shape of each airport's top pickup zones, from `airports.top_pickup_zones`."""
    top_ids = top_pickups.selectExpr("airport_id", "pickup_id AS locationid").distinct()
    return points.join(top_ids, "locationid").select(
        "airport_id", "shape_id", "locationid", "zone", "x", "y"
    )


def overview_layer(
    points: DataFrame, top_zones: DataFrame, airport_ids: Sequence[int] = AIRPORT_IDS
) -> DataFrame:
    """Every shape, flagged if it is an airport or among `revenue.top_zones_by_revenue`."""
    top_ids = top_zones.select(
        "locationid", F.lit(True).alias("is_top_revenue")
    ).distinct()
    return (
        points.join(top_ids, "locationid", "left")
        .select(
            *points.columns,
            F.col("locationid").isin(*airport_ids).alias("is_airport"),
            "is_top_revenue"
        )
        .fillna(False)
    )


def airport_class_breaks(
    coverage: DataFrame, classes: int = NUM_MAP_CLASSES
) -> DataFrame:
    """Compute natural breaks of the `airports.zone_coverage` counts for each airport's map legend."""
    breaks = natural_breaks(coverage, "pickup_amount", classes, per=["airport_id"])
    return in_order(
        breaks.withColumnRenamed("row_count", "zone_count"), "airport_id", "class_no"
    )


def airport_layer(
    counts: DataFrame,
    points: DataFrame,
    airport_ids: Sequence[int] = AIRPORT_IDS,
    classes: int = NUM_MAP_CLASSES,
) -> DataFrame:
    """Return the pickup count, colour class, centroid and marker flags per airport and zone.

    `counts` is read several times, so pass a materialized DataFrame.
    """
    coverage = zone_coverage(counts, points, airport_ids)
    top_pickups = top_pickup_zones(counts, points).select(
        "airport_id", "pickup_id", F.lit(True).alias("is_top_pickup")
    )
    is_airport = F.col("pickup_id") == F.col("airport_id")
    return (
        with_natural_class(coverage, "pickup_amount", classes, per=["airport_id"])
        .join(points.select("shape_id", "x", "y"), "shape_id", "left")
        .join(top_pickups.distinct(), ["airport_id", "pickup_id"], "left")
        .select(
            *coverage.columns,
            "class_no",
            "x",
            "y",
            "is_top_pickup",
            is_airport.alias("is_airport")
        )
        .fillna({"is_top_pickup": False})
    )


def monthly_zone_classes(
    silver: DataFrame, shapes: DataFrame, classes: int = NUM_MAP_CLASSES
) -> DataFrame:
    """Return the pickup count and colour class of every map zone for each month that has trips."""
    counts = materialize(
        silver.groupBy(
            month_start("pickup_datetime").alias(MONTH_COL),
            F.col("pickup_location_id").alias("locationid"),
        ).agg(F.count("*").alias("trip_count"))
    )
    zone_months = explode_values(
        shapes.select("locationid").distinct(),
        MONTH_COL,
        list(count_rows_by_month(counts)),
        DateType(),
    )
    filled_counts = zone_months.join(counts, [MONTH_COL, "locationid"], "left").fillna(
        {"trip_count": 0}
    )
    return with_natural_class(filled_counts, "trip_count", classes, per=[MONTH_COL])


def pickup_density(
    silver: DataFrame, areas: DataFrame, classes: int = NUM_MAP_CLASSES
) -> DataFrame:
    """Compute pickups per square kilometre and a colour class for each zone in `geometry.zone_areas`.

    Raw counts make large zones look busy on a map. Both values are null for a zone without an area.
    """
    counts = silver.groupBy(F.col("pickup_location_id").alias("locationid")).agg(
        F.count("*").alias("trip_count")
    )
    densities = (
        areas.join(counts, "locationid", "left")
        .fillna({"trip_count": 0})
        .withColumn("trips_per_km2", F.round(F.try_divide("trip_count", "area_km2"), 1))
    )
    return with_natural_class(
        materialize(densities), "trips_per_km2", classes, decimals=1
    )


def distance_bands(trips: DataFrame, classes: int = NUM_MAP_CLASSES) -> DataFrame:
    """Bin trip distances using natural breaks."""
    breaks = natural_breaks(trips, "distance_km", classes, decimals=1)
    return breaks.toDF("class_no", "lower_km", "upper_km", "trip_count")


def route_detours(trips: DataFrame, points: DataFrame) -> DataFrame:
    """Compare the mean trip distance of each zone pair with the straight-line distance between their centroids.

    A zone with multiple shapes uses the first non-null centroid by `shape_id`.
    """
    centroids = (
        points.filter(F.col("x").isNotNull())
        .groupBy("locationid")
        .agg(F.min_by(F.struct("x", "y"), "shape_id"))
    )
    routes = (
        trips.filter(F.col("pickup_location_id") != F.col("dropoff_location_id"))
        .groupBy(
            F.col("pickup_location_id").alias("pickup_id"),
            F.col("dropoff_location_id").alias("dropoff_id"),
        )
        .agg(
            F.count("*").alias("trip_count"),
            F.avg("distance_km").alias("avg_distance_km"),
        )
    )
    return (
        routes.join(centroids.toDF("pickup_id", "start"), "pickup_id")
        .join(centroids.toDF("dropoff_id", "end"), "dropoff_id")
        .select(
            *routes.columns,
            ground_distance_km(F.col("start"), F.col("end")).alias("straight_km")
        )
        .withColumn("detour_ratio", F.try_divide("avg_distance_km", "straight_km"))
    )
