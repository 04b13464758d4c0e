"""Zone geometry and map layer queries."""

from pyspark.sql import DataFrame, SparkSession

from farelake.plans import airports, borders, geometry, maps, revenue
from farelake.queries.inputs import Inputs, new_location
from farelake.rules import AIRPORT_IDS
from farelake.session import materialize
from farelake.sources import geojson
from farelake.sources.storage import Folder


def reproject_zone_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Reproject zone vertices to Web Mercator metres for rendering on a web map."""
    return Inputs(spark, folder).outlines


def zone_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each shape's area-weighted Web Mercator centroid, accounting for holes and multipolygons."""
    return Inputs(spark, folder).points


def zone_marker_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the overview map's marker sets: airports by name, airports by ID, other zones and listed zones."""
    return maps.marker_points(Inputs(spark, folder).points)


def top_pickup_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return markers for each airport's top 20 pickup zones by trip count."""
    inputs = Inputs(spark, folder)
    return maps.top_pickup_points(
        airports.top_pickup_zones(inputs.pickup_counts, inputs.shapes), inputs.points
    )


def zone_overview_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Build the overview map layer: each shape with its centroid and flags for airports and top revenue zones."""
    inputs = Inputs(spark, folder)
    return maps.overview_layer(
        inputs.points, revenue.top_zones_by_revenue(inputs.gold, inputs.lookup)
    )


def airport_natural_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each airport map's legend: four natural breaks classes with their bounds and zone counts."""
    inputs = Inputs(spark, folder)
    return maps.airport_class_breaks(
        airports.zone_coverage(inputs.pickup_counts, inputs.shapes)
    )


def airport_pickup_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Build one layer for the three airport maps, with each zone's pickup count, colour class, centroid and markers."""
    inputs = Inputs(spark, folder)
    return maps.airport_layer(materialize(inputs.pickup_counts), inputs.points)


def export_airport_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Export the three airport maps as GeoJSON files and read back the coordinates of every feature."""
    layer_df = airport_pickup_layer(spark, folder)
    outlines_df = Inputs(spark, folder).outlines
    files = geojson.write_maps(
        layer_df,
        outlines_df,
        "airport_id",
        AIRPORT_IDS,
        Folder(spark, new_location(spark)[0]),
    )
    properties_df = layer_df.select(
        "airport_id", "pickup_id", "shape_id", "zone", "pickup_amount", "class_no"
    )
    return geojson.read_positions(spark, files, properties_df.schema)


def monthly_zone_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's pickup count and colour class per month, for monthly choropleth maps."""
    inputs = Inputs(spark, folder)
    return maps.monthly_zone_classes(inputs.silver, inputs.shapes)


def distance_natural_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute four distance bands for plausible trips using natural breaks."""
    return maps.distance_bands(Inputs(spark, folder).plausible)


def route_detours(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each route's driven distance with the straight-line distance between its zone centroids."""
    inputs = Inputs(spark, folder)
    return maps.route_detours(inputs.plausible, inputs.points)


def zone_pickup_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each zone's pickups per square kilometre and colour class, for an area-normalised map."""
    inputs = Inputs(spark, folder)
    return maps.pickup_density(
        inputs.silver, geometry.zone_areas(inputs.shapes, inputs.outlines)
    )


def zone_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return adjacent zone pairs with their shared border length in metres."""
    inputs = Inputs(spark, folder)
    return borders.zone_neighbours(inputs.shapes, inputs.read("zone_border_vertices"))


def trip_reach_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Count each pickup zone's trips that end in the same zone, in an adjacent zone, or several hops away."""
    return borders.trips_by_hop_count(
        Inputs(spark, folder).bronze, zone_neighbours(spark, folder)
    )
