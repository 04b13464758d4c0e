"""Ingestion of downloaded files into landing tables."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.joins import skew_join
from farelake.plans import geometry, landing
from farelake.queries.inputs import Inputs, new_lakehouse
from farelake.sources.shapefiles import RECORD_KEY


def land_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest trips from all valid Parquet files, normalising column names and types to handle schema drift."""
    files_df = Inputs(spark, folder).parquet_files("trip_files")
    return (
        landing.land_trip_files(new_lakehouse(spark), files_df)
        .landed.read()
        .drop("extra_columns")
    )


def land_trip_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the CSV trip exports as typed rows, quarantining malformed lines."""
    return landing.land_trip_csv(
        new_lakehouse(spark), Inputs(spark, folder).lines("trip_csv_lines")
    ).landed.read()


def land_lookup_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the well-formed lines of a zone lookup release, preserving names verbatim."""
    return landing.land_lookup_csv(
        new_lakehouse(spark), Inputs(spark, folder).lines("zone_lookup_lines")
    ).landed.read()


def load_zone_shapefiles(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the valid shapefile bundles and return each stored vertex with its shape's attributes."""
    landed = landing.land_shapefiles(
        new_lakehouse(spark), Inputs(spark, folder).files("zone_shape_files")
    )
    shapes_df = landed.shapes.read().drop("system")
    vertices_df = skew_join(landed.vertices.read(), shapes_df, RECORD_KEY)
    return vertices_df.select(
        *shapes_df.columns, "polygon_no", "ring_no", "seq", "x", "y"
    )


def shapefile_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each shape's Web Mercator centroid, reprojecting from its bundle's declared coordinate system."""
    files_df = Inputs(spark, folder).files("zone_shape_files")
    shapes, vertices, _ = landing.land_shapefiles(
        new_lakehouse(spark), files_df, needs_system=True
    )
    return geometry.zone_points(
        shapes.read(),
        geometry.reproject_bundles(shapes.read(), vertices.read()),
        RECORD_KEY,
    )
