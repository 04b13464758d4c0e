"""Read and write map layers as GeoJSON files (RFC 7946), for use in any map viewer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from farelake.functions.projection import to_degrees
from farelake.operators.grids import explode_values
from farelake.sources.storage import Folder


def to_multipolygons(outlines_df: DataFrame) -> DataFrame:
    """Build a GeoJSON `geometry` per `shape_id`. Rings are reversed, as shapefiles use the opposite winding order."""

    def collect_coordinates(
        df: DataFrame, sort_key: Column, *group_cols: str
    ) -> DataFrame:
        sorted_parts = F.sort_array(F.collect_list(F.struct(sort_key, "coordinates")))
        return df.groupBy("shape_id", *group_cols).agg(
            sorted_parts["coordinates"].alias("coordinates")
        )

    positions_df = outlines_df.withColumn(
        "coordinates", F.array(*to_degrees(F.col("x"), F.col("y")))
    )
    rings_df = collect_coordinates(positions_df, -F.col("seq"), "polygon_no", "ring_no")
    shapes_df = collect_coordinates(
        collect_coordinates(rings_df, F.col("ring_no"), "polygon_no"),
        F.col("polygon_no"),
    )
    return shapes_df.select(
        "shape_id",
        F.struct(F.lit("MultiPolygon").alias("type"), "coordinates").alias("geometry"),
    )


def write_maps(
    layer_df: DataFrame,
    outlines_df: DataFrame,
    partition_col: str,
    values: Sequence[int],
    folder: Folder,
) -> list[str]:
    """Write `<partition_col>_<value>.geojson` for each of `values` and return the URIs. Never overwrites a file.

    Each row of `layer_df` with that value becomes a feature, with the outline of its `shape_id` as the geometry and
    its columns as properties.
    """
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*layer_df.columns).alias("properties"),
        "geometry",
    )
    line_no = F.row_number().over(
        Window.partitionBy(partition_col).orderBy(*layer_df.columns)
    )
    features_df = (
        layer_df.filter(F.col(partition_col).isin(list(values)))
        .withColumn("_line_no", line_no)
        .join(to_multipolygons(outlines_df), "shape_id", "left")
        .withColumn("_json", F.to_json(feature, {"ignoreNullFields": "false"}))
        .selectExpr(partition_col, "_line_no", "if(_line_no > 1, ',', '') || _json")
    )
    envelope_df = layer_df.sparkSession.sql(
        """VALUES (0, '{"type":"FeatureCollection","features":['), (NULL, ']}')"""
    )
    envelope_df = explode_values(
        envelope_df.toDF("_line_no", "line"), partition_col, values, LongType()
    )
    lines_df = envelope_df.select(partition_col, "_line_no", "line").union(features_df)

    file_names = [f"{partition_col}_{value}.geojson" for value in values]
    staging_folder = folder.new_child("_writing_")
    try:
        sorted_df = lines_df.repartition(partition_col).sortWithinPartitions(
            partition_col, F.asc_nulls_last("_line_no")
        )
        writer = (
            sorted_df.drop("_line_no")
            .write.partitionBy(partition_col)
            .option("maxRecordsPerFile", 0)
        )
        writer.text(staging_folder.uri, compression="none")
        for value, name in zip(values, file_names):
            (part_suffix,) = (staging_folder / f"{partition_col}={value}").entries(
                "part-"
            )
            (staging_folder / f"{partition_col}={value}").move_file(
                f"part-{part_suffix}", folder, name
            )
    finally:
        staging_folder.release()
    return [(folder / name).uri for name in file_names]


def read_positions(
    spark: SparkSession, paths: Sequence[str], properties: StructType
) -> DataFrame:
    """Read one row per position of each feature, with the given properties and indexed in file order.

    A feature without a geometry produces a single row.
    """
    geometry_ddl = "struct<coordinates: array<array<array<array<double>>>>>"
    schema = f"features array<struct<properties: {properties.simpleString()}, geometry: {geometry_ddl}>>"
    df = spark.read.json(list(paths), schema, multiLine=True, mode="FAILFAST").select(
        F.inline("features")
    )
    df = df.select("properties", F.col("geometry.coordinates").alias("part"))
    index_cols = []
    for index_col in ("polygon_no", "ring_no", "position_no"):
        df = df.select(
            "properties",
            *index_cols,
            F.posexplode_outer("part").alias(index_col, "part"),
        )
        index_cols.append(index_col)
    return df.selectExpr(
        "properties.*", *index_cols, "part[0] AS longitude", "part[1] AS latitude"
    )
